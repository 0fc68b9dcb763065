"""Streaming queries that incrementally update bars and the features and scores derived from them."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlemill.assets import LOGISTIC, PENNY_COIN, STOCK, AssetClass, get_asset_class
from candlemill.errors import InvalidArgumentError
from candlemill.frames import union_by_name
from candlemill.jobs.digests import sync_digests
from candlemill.jobs.features import read_bars
from candlemill.jobs.prediction import DAILY_TAG, load_model, store_scores
from candlemill.models.registry import PRODUCTION, ModelVersion
from candlemill.operators.feature_joins import get_watchlist_symbols
from candlemill.operators.indicators import SERIES_WINDOW
from candlemill.operators.lookback import asof_join, lookback_start_sql
from candlemill.operators.snapshots import build_snapshots
from candlemill.runtime import run_concurrently, materialize
from candlemill.sources import tables
from candlemill.sources.bars import BAR_COLUMNS, BAR_HASH
from candlemill.sources.candles import coin_bars
from candlemill.sources.landing import repartition_payloads
from candlemill.sources.scope import FIRST_DAY, Scope
from candlemill.sources.stock_history import stock_bars
from candlemill.sources.store import Store
from candlemill.sources.tables import ROW_KEY, Table
from candlemill.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_landing_stream,
    start,
)


def stream_stock_bars(
    store: Store, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that updates ``stock_bars``. A late-arriving older response never overwrites a newer one."""
    return start(
        store,
        "stock_bars",
        read_landing_stream(store, tables.STOCK_HISTORY, pace),
        _update_stock_bars,
        pace,
    )


def stream_stock_scores(
    store: Store,
    pace: TriggerConfig = AVAILABLE_NOW,
    model: str = LOGISTIC,
    stage: str = PRODUCTION,
) -> StreamingQuery:
    """Start a stream that updates ``stock_bars`` and the active stocks' features, scores and digests for all dates.

    A new or revised bar recomputes exactly the rows whose lookback window contains it. ``scored_bars`` tracks the bars
    this stream has processed, so it does not matter whether another job wrote them to the bar table first.
    The model is loaded once at startup, and a stock that is activated later is scored from its next bar.
    After each batch, all digests are consistent with the stored predictions, including those written by other jobs.
    """
    process_batch = partial(
        _update_stock_scores, load_model(store, STOCK, model, stage)
    )
    return start(
        store,
        "stock_scores",
        read_landing_stream(store, tables.STOCK_HISTORY, pace),
        process_batch,
        pace,
    )


def stream_coin_scores(
    store: Store,
    pace: TriggerConfig = AVAILABLE_NOW,
    *,
    asset: AssetClass | str,
    stage: str = PRODUCTION,
) -> StreamingQuery:
    """Start a stream that updates ``coin_bars`` and the features and daily scores of an asset class's active coins.

    A coin's lookback is measured in bars, so a new or revised candle on any date recomputes its own row and those of
    the next 149 bars, regardless of date gaps. If a recomputed row is missing a model input, its existing daily score
    is deleted. The model is loaded once at startup, and a coin that is activated later is scored from its next candle.
    """
    asset = get_asset_class(asset)
    if asset.history is not tables.CANDLE_PAYLOADS:
        raise InvalidArgumentError(f"{asset.name} is not a class of coins")
    process_batch = partial(
        _update_coin_scores, asset, load_model(store, asset, LOGISTIC, stage)
    )
    return start(
        store,
        f"{asset.name.lower()}_scores",
        read_landing_stream(store, asset.history, pace),
        process_batch,
        pace,
    )


def stream_penny_features(
    store: Store, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that updates ``coin_bars`` and each watched penny coin's latest row in ``current_penny_features``.

    Each batch recomputes the coins it has candles for and the coins that have no row yet, so a coin added to the
    watchlist does not have to wait for its next candle. Rows for coins removed from the watchlist are deleted.
    """
    return start(
        store,
        "penny_features",
        read_landing_stream(store, tables.CANDLE_PAYLOADS, pace),
        _update_penny_features,
        pace,
    )


def _update_stock_bars(store: Store, responses: DataFrame) -> DataFrame:
    return _upsert_bars(store, tables.STOCK_BARS, stock_bars(responses))


def _update_coin_bars(store: Store, responses: DataFrame) -> DataFrame:
    return _upsert_bars(
        store, tables.COIN_BARS, materialize(coin_bars(repartition_payloads(responses)))
    )


def _find_unscored_bars(
    store: Store, scored_table: Table, bar_hashes: DataFrame, active_symbols: DataFrame
) -> DataFrame:
    """Return the active symbols' bars that are missing from ``scored_table`` or have a different hash there."""
    unscored_bars = bar_hashes.join(
        store.read_beside(scored_table, bar_hashes), bar_hashes.columns, "left_anti"
    )
    return materialize(unscored_bars.join(active_symbols, "symbol", "left_semi"))


def _update_stock_scores(
    current: ModelVersion, store: Store, responses: DataFrame
) -> None:
    active_symbols = get_watchlist_symbols(
        store.read(tables.WATCH_TARGETS), STOCK, active_only=True
    )
    lookback_days = STOCK.lookback.days
    changed_bars = _find_unscored_bars(
        store, tables.SCORED_BARS, _update_stock_bars(store, responses), active_symbols
    )
    scope = Scope.around(changed_bars, lookback_days, lookback_days)
    if not scope.count:
        sync_digests(store)
        return
    bars = asof_join(
        read_bars(store, STOCK, scope, stored=True).selectExpr(*BAR_COLUMNS),
        changed_bars.selectExpr(*ROW_KEY),
    )
    features = store.upsert_once(
        STOCK.features,
        build_snapshots(bars, STOCK, f"datediff(date, newest.date) <= {lookback_days}"),
    )
    writes = [
        partial(_score_and_digest, store, features, current),
        partial(store.upsert, tables.SCORED_BARS, changed_bars),
    ]
    run_concurrently(store.spark, writes)


def _score_and_digest(store: Store, features: DataFrame, current: ModelVersion) -> None:
    store_scores(store, STOCK, features, current)
    sync_digests(store)


def _update_coin_scores(
    asset: AssetClass, current: ModelVersion, store: Store, responses: DataFrame
) -> None:
    """Upsert a micro-batch of coin bars and recompute the affected features and scores.

    The spans table tracks each coin's last two lookback windows. If all changes fall within the ``recent`` window,
    bars before the span are not read.
    """
    scored_table = tables.SCORED_CANDLES[asset.features]
    spans_table = tables.SCORED_SPANS[asset.features]
    active_symbols = get_watchlist_symbols(
        store.read(tables.WATCH_TARGETS), asset, active_only=True
    )
    changed_bars = _find_unscored_bars(
        store, scored_table, _update_coin_bars(store, responses), active_symbols
    )
    first_changes = changed_bars.groupBy("symbol").agg(
        F.expr("min(date) AS first_change")
    )
    coins = materialize(
        active_symbols.join(store.read(spans_table), "symbol", "left").join(
            first_changes, "symbol", "left"
        )
    )
    # Drop the spans of deactivated coins, because older candles may arrive untracked while they are inactive.
    unchanged_spans = coins.filter(
        "first_change IS NULL AND recent IS NOT NULL"
    ).select(spans_table.columns)
    scope = Scope.of(
        coins.filter("first_change IS NOT NULL"),
        f"if(first_change >= recent, first_bar, {FIRST_DAY})",
    )
    if not scope.count:
        store.rebuild(spans_table, unchanged_spans)
        return
    bars = read_bars(store, asset, scope, stored=True).selectExpr(*BAR_COLUMNS)
    recent_start_sql, span_start_sql = (
        lookback_start_sql(num_windows * asset.lookback.bars) for num_windows in (1, 2)
    )
    affected_snapshots = build_snapshots(
        asof_join(bars, changed_bars.selectExpr(*ROW_KEY)),
        asset,
        f"newest.date >= {recent_start_sql}",
    )
    features = store.upsert_once(asset.features, affected_snapshots)
    window_starts = bars.selectExpr(
        "symbol", f"{span_start_sql} AS first_bar", f"{recent_start_sql} AS recent"
    )
    updated_spans = window_starts.groupBy("symbol").agg(
        F.expr("max(first_bar) AS first_bar"), F.expr("max(recent) AS recent")
    )
    writes = [
        partial(_replace_scores, store, asset, features, current),
        partial(store.upsert, scored_table, changed_bars),
        lambda: store.rebuild(
            spans_table, materialize(union_by_name([unchanged_spans, updated_spans]))
        ),
    ]
    run_concurrently(store.spark, writes)


def _replace_scores(
    store: Store, asset: AssetClass, features: DataFrame, current: ModelVersion
) -> None:
    scores = store_scores(store, asset, features, current)
    keys = features.selectExpr(
        *ROW_KEY, f"'{DAILY_TAG}' AS version", f"'{asset.code}' AS type"
    )
    unscored_keys = keys.join(scores, ROW_KEY, "left_anti")
    stale_scores = materialize(
        store.read_beside(tables.PREDICTION_RESULT, unscored_keys).join(
            unscored_keys, keys.columns, "left_semi"
        )
    )
    if not stale_scores.isEmpty():
        store.delete(tables.PREDICTION_RESULT, stale_scores)


def _update_penny_features(store: Store, responses: DataFrame) -> None:
    """Upsert a micro-batch of coin bars and refresh the latest features of the watched penny coins.

    ``penny_lookbacks`` tracks the start of each watched coin's lookback window, so older bars are not read again.
    """
    bar_hashes = _update_coin_bars(store, responses)
    watchlist = get_watchlist_symbols(store.read(tables.WATCH_TARGETS), PENNY_COIN)
    stored_lookbacks = store.read(tables.PENNY_LOOKBACKS).selectExpr(
        "*", "true AS is_known"
    )
    first_arrivals = bar_hashes.groupBy("symbol").agg(
        F.expr("min(date) AS first_arrival")
    )
    coins = materialize(
        watchlist.join(stored_lookbacks, "symbol", "left").join(
            first_arrivals, "symbol", "left"
        )
    )
    stale_coins = coins.filter("is_known IS NULL OR first_arrival IS NOT NULL")
    scope = Scope.of(
        stale_coins, f"if(is_known, least(first_bar, first_arrival), {FIRST_DAY})"
    )
    bars = read_bars(store, PENNY_COIN, scope, stored=True).selectExpr(*BAR_COLUMNS)

    latest_features = build_snapshots(
        bars, PENNY_COIN, f"lead(date) OVER ({SERIES_WINDOW}) IS NULL"
    )
    removed_symbols = (
        store.read(tables.CURRENT_PENNY_FEATURES)
        .select("symbol")
        .join(watchlist, "symbol", "left_anti")
    )
    changes = materialize(union_by_name([latest_features, removed_symbols]))
    store.merge(tables.CURRENT_PENNY_FEATURES, changes, delete_when="date IS NULL")

    window_starts = bars.selectExpr(
        "symbol", f"{lookback_start_sql(PENNY_COIN.lookback.bars)} AS start"
    )
    updated_lookbacks = coins.join(
        window_starts.groupBy("symbol").agg(F.expr("max(start) AS start")),
        "symbol",
        "left",
    )
    store.rebuild(
        tables.PENNY_LOOKBACKS,
        updated_lookbacks.selectExpr(
            "symbol", "coalesce(start, first_bar) AS first_bar"
        ),
    )


def _upsert_bars(store: Store, table: Table, incoming_bars: DataFrame) -> DataFrame:
    """Upsert bars that are new or newer than the stored ones. Return each incoming key with its current ``bar_hash``.

    The values of ``incoming_bars`` are evaluated once, and its keys once more for partition pruning.
    """
    version = f"struct({', '.join(name for name in table.columns if name not in BAR_COLUMNS)})"
    stored_versions = store.read_beside(table, incoming_bars).selectExpr(
        *ROW_KEY, f"{version} old_version", f"{BAR_HASH} old_hash"
    )
    is_newer = f"old_version IS NULL OR {version} > old_version"
    # Hashes do not compress, so materialize only those that cannot be recomputed from the incoming values.
    compared_bars = materialize(
        incoming_bars.join(stored_versions, ROW_KEY, "left").selectExpr(
            *table.columns,
            f"{is_newer} AS is_newer",
            f"if({is_newer}, null, old_hash) AS old_hash",
        )
    )
    store.upsert(table, compared_bars.filter("is_newer"))
    return compared_bars.selectExpr(
        *ROW_KEY, f"if(is_newer, {BAR_HASH}, old_hash) AS bar_hash"
    )
