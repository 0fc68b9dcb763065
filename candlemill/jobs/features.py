"""Populate the feature tables: backfills for labels without features, and daily builds for the watch lists.

By default these jobs derive bars from the raw responses in the landing zone, so they have no upstream job
dependencies. If a batch load or stream keeps the bar tables up to date, ``stored_bars`` reads those instead, which
avoids parsing and deduplicating the history again. Once the landed candle files are indexed, coin jobs read only the
files they need.
"""

import datetime as dt
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from candlemill.assets import AssetClass, get_asset_class, parse_asset_classes
from candlemill.errors import MissingInputError
from candlemill.frames import union_by_name
from candlemill.functions.dates import to_day, parse_date_keys
from candlemill.operators.feature_joins import (
    find_labels_without_features,
    filter_by_asset_class,
    get_watchlist_symbols,
)
from candlemill.operators.lookback import labels_to_requests
from candlemill.operators.snapshots import build_requested_snapshots
from candlemill.runtime import run_concurrently, materialize
from candlemill.sources.candle_index import read_responses_in_scope
from candlemill.sources.candles import coin_bars, coin_bars_in_scope
from candlemill.sources.scope import Scope
from candlemill.sources.stock_history import stock_bars, stock_bars_in_scope
from candlemill.sources.store import Store
from candlemill.sources.tables import (
    CANDLE_FILES,
    CANDLE_PAYLOADS,
    ROW_KEY,
    STOCK_HISTORY,
    TRADE_LABELS,
    WATCH_TARGETS,
)


def backfill(
    store: Store, asset: AssetClass | str, stored_bars: bool = False
) -> DataFrame:
    """Build and upsert feature rows for labels that have none. Returns the new rows.

    A label with an invalid date or insufficient history produces no row, so it is retried on the next run.
    """
    asset = get_asset_class(asset)
    features = _build_label_features(store, asset, stored_bars)
    store.upsert(asset.features, features)
    return features


def build_daily(
    store: Store,
    asset: AssetClass | str,
    dates: Sequence[str],
    stored_bars: bool = False,
) -> DataFrame:
    """Build and write features for every watch list symbol, active or not, on the given YYYYMMDD dates.

    Stock rows overwrite those dates entirely. Coin rows are upserted, possibly under an earlier date. Returns the new
    rows.
    """
    asset = get_asset_class(asset)
    features = _build_target_features(store, asset, parse_date_keys(dates), stored_bars)
    _write_daily_features(store, asset, features, dates)
    return features


def backfill_classes(
    store: Store, classes: str, stored_bars: bool = False
) -> DataFrame:
    """Backfill a comma-separated list of asset classes, and report row counts for each.

    Features are built concurrently, then written in the given order with a separate commit per asset class.
    """
    assets = parse_asset_classes(classes)
    batches = run_concurrently(
        store.spark,
        (partial(_build_label_features, store, asset, stored_bars) for asset in assets),
    )
    labels, reports = store.read(TRADE_LABELS), []
    for asset, features in zip(assets, batches, strict=True):
        before_df = store.read(asset.features)
        store.upsert(asset.features, features)
        after_df = store.read(asset.features)
        reports.append(
            _count_rows(
                asset,
                n_labels=filter_by_asset_class(labels, asset),
                n_missing_before=find_labels_without_features(labels, before_df, asset),
                n_written=features,
                n_missing_after=find_labels_without_features(labels, after_df, asset),
                n_rows_after=after_df,
            )
        )
    return union_by_name(reports)


def build_daily_classes(
    store: Store, classes: str, date: str, stored_bars: bool = False
) -> DataFrame:
    """Build one date's features for a comma-separated list of asset classes, and report watch list coverage.

    Features are built concurrently, then written in the given order with a separate commit per asset class.
    """
    assets = parse_asset_classes(classes)
    run_date = to_day(date)
    build_tasks = (
        partial(_build_target_features, store, asset, [run_date], stored_bars)
        for asset in assets
    )
    batches = run_concurrently(store.spark, build_tasks)
    targets, reports = store.read(WATCH_TARGETS), []
    for asset, features in zip(assets, batches, strict=True):
        # Only rows for the run date can be deleted, so limit the comparison to that date.
        before_df = store.read(asset.features, (run_date, run_date))
        _write_daily_features(store, asset, features, [date])
        reports.append(
            _count_rows(
                asset,
                n_targets=filter_by_asset_class(targets, asset),
                n_written=features,
                n_older=features.filter(f"date < '{date}'"),
                n_removed=before_df.join(
                    store.read(asset.features, (run_date, run_date)),
                    ROW_KEY,
                    "left_anti",
                ),
                n_rows_after=store.read(asset.features),
            )
        )
    return union_by_name(reports)


def read_bars(
    store: Store, asset: AssetClass, scope: Scope | None = None, stored: bool = False
) -> DataFrame:
    """Read an asset class's bars from raw responses, or its bar table if ``stored``, limited to ``scope`` if given."""
    if stored:
        if not store.holds(asset.bars):
            raise MissingInputError(f"{asset.bars.name} has not been loaded")
        return (
            scope.restrict(store.read(asset.bars, scope.span))
            if scope
            else store.read(asset.bars)
        )
    if scope and asset.history is CANDLE_PAYLOADS and store.holds(CANDLE_FILES):
        return coin_bars_in_scope(read_responses_in_scope(store, scope), scope)
    history = store.read(asset.history)
    if asset.history is STOCK_HISTORY:
        return stock_bars_in_scope(history, scope) if scope else stock_bars(history)
    return coin_bars_in_scope(history, scope) if scope else coin_bars(history)


def watch_list_scope(store: Store, asset: AssetClass, days: Sequence[dt.date]) -> Scope:
    """Return the scope covering the watch list over the lookback windows of ``days``. Raises if the list is empty."""
    symbols = get_watchlist_symbols(store.read(WATCH_TARGETS), asset)
    scope = Scope.between(symbols, asset.lookback.start(min(days)), max(days))
    if not scope.count:
        raise MissingInputError(f"the {asset.name} watch list is empty")
    return scope


def build_label_snapshots(
    store: Store,
    asset: AssetClass,
    labels: DataFrame,
    stored_bars: bool = False,
    exact: bool = False,
) -> DataFrame:
    """Build the feature rows for ``labels``, reading only the history they require."""
    requests = materialize(labels_to_requests(labels.selectExpr(*ROW_KEY)))
    bars = read_bars(
        store, asset, Scope.around(requests, asset.lookback.days), stored_bars
    )
    return build_requested_snapshots(bars, requests, asset, exact)


def _build_label_features(
    store: Store, asset: AssetClass, stored_bars: bool
) -> DataFrame:
    labels = find_labels_without_features(
        store.read(TRADE_LABELS), store.read(asset.features), asset
    )
    return materialize(build_label_snapshots(store, asset, labels, stored_bars))


def _build_target_features(
    store: Store, asset: AssetClass, days: Sequence[dt.date], stored_bars: bool
) -> DataFrame:
    scope = watch_list_scope(store, asset, days)
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    requests = scope.ranges.selectExpr(
        "symbol", f"explode(array({date_literals})) AS date"
    )
    return materialize(
        build_requested_snapshots(
            read_bars(store, asset, scope, stored_bars), requests, asset
        )
    )


def _write_daily_features(
    store: Store, asset: AssetClass, features: DataFrame, dates: Sequence[str]
) -> None:
    if asset.replaces_whole_day:
        store.replace(asset.features, features, dates)
    else:
        store.upsert(asset.features, features)


def _count_rows(asset: AssetClass, **named_dfs: DataFrame) -> DataFrame:
    """Return one report row with the asset class's ``type`` and a row count column for each named DataFrame."""
    tagged_df = union_by_name(
        df.selectExpr(f"{tag} AS tag") for tag, df in enumerate(named_dfs.values())
    )
    return tagged_df.selectExpr(
        f"'{asset.code}' AS type",
        *(f"count_if(tag = {tag}) AS {name}" for tag, name in enumerate(named_dfs)),
    )
