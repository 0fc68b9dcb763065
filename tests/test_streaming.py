"""Each stream must match its batch SQL result regardless of micro-batch boundaries, arrival order, or restarts."""

import math
from functools import partial

import pytest

from candlemill.assets import PENNY_COIN, STOCK, TOP_COIN
from candlemill.errors import InvalidArgumentError
from candlemill.plans import features_sql, instruments_sql, streams_sql
from candlemill.sources import store as store_module
from candlemill.sources import tables
from candlemill.streaming import bars as bar_streams
from candlemill.streaming.bars import (
    stream_coin_scores,
    stream_penny_features,
    stream_stock_bars,
    stream_stock_scores,
)
from candlemill.streaming.digests import stream_signal_digests
from candlemill.streaming.labels import stream_top_coin_training
from candlemill.streaming.runner import TriggerConfig
from candlemill.streaming.targets import stream_penny_targets
from tests.compare import assert_same_rows, run_sql
from tests.samples import (
    NOON,
    candle_response,
    day,
    make_history_rows,
    instrument,
    make_instrument_page,
    key,
    make_logistic_run,
    random_walk,
    collect_sorted_rows,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


@pytest.fixture
def crash(store, stopping):
    """Run a stream and fail its next micro-batch just before or just after the batch is committed."""

    def run_until_crash(start_stream, after_publishing: bool) -> None:
        with stopping(after_publishing):
            start_stream(store, ONE_FILE_PER_BATCH).awaitTermination()

    return run_until_crash


@pytest.fixture
def scopes(monkeypatch) -> list:
    """Record the scope of each ``read_bars`` call made by the streams."""
    recorded_scopes = []
    read_bars = bar_streams.read_bars

    def spy_read_bars(store, asset, scope, stored):
        recorded_scopes.append(scope)
        return read_bars(store, asset, scope, stored)

    monkeypatch.setattr(bar_streams, "read_bars", spy_read_bars)
    return recorded_scopes


def test_older_response_does_not_overwrite_newer_response(store, landed, crash):
    landed.add(
        tables.STOCK_HISTORY,
        make_history_rows(random_walk("A", range(20, 50), seed=5), fetch_id=5),
    )
    crash(stream_stock_bars, after_publishing=True)
    invalid_bars = [
        bar._replace(close=math.nan) for bar in random_walk("A", range(45, 55))
    ]
    landed.add(
        tables.STOCK_HISTORY,
        make_history_rows(random_walk("A", range(30), seed=1), fetch_id=1) * 2,
    )
    landed.add(
        tables.STOCK_HISTORY,
        make_history_rows(invalid_bars + random_walk("A", [3], seed=9), fetch_id=9),
    )
    stream_stock_bars(store, ONE_FILE_PER_BATCH).awaitTermination()
    bars_df = store.read(tables.STOCK_BARS).drop("time")
    assert_same_rows(bars_df, run_sql(streams_sql.STOCK_BARS_WITH_FETCH, landed.path))


def test_late_and_revised_bars_recompute_only_affected_scores(store, landed, crash):
    landed.add(
        tables.WATCH_TARGETS, [("LONG", "1", 1), ("SHORT", "1", 1), ("OFF", "1", 0)]
    )
    landed.add(tables.MODEL_RUNS, [make_logistic_run(STOCK, 1, "Production", coef=1.0)])
    long_bars = random_walk("LONG", range(420), seed=1)
    short_bars = random_walk("SHORT", range(110, 210), seed=2)
    responses = [
        long_bars,
        short_bars[:30] + short_bars[31:],
        random_walk("OFF", range(120)),
    ]
    landed.add(
        tables.STOCK_HISTORY,
        [row for n, bars in enumerate(responses) for row in make_history_rows(bars, n)],
    )
    stream_stock_scores(store).awaitTermination()
    assert collect_sorted_rows(
        store.read(tables.PREDICTION_RESULT).select("symbol").distinct()
    ) == [("LONG",)]
    unaffected_paths = {
        path
        for path in store.live_paths()
        if "prediction_result" in path and "part=2025" in path
    }

    revision = long_bars[120]._replace(close=1e6, high=1e6)
    landed.add(
        tables.STOCK_HISTORY,
        make_history_rows([revision, *long_bars[300:]], 7)
        + make_history_rows([short_bars[30]], 8),
    )
    crash(stream_stock_scores, after_publishing=False)
    stream_stock_scores(store).awaitTermination()
    scores_df = store.read(tables.PREDICTION_RESULT)
    assert_same_rows(scores_df, run_sql(streams_sql.STOCK_SCORE_HISTORY, landed.path))
    assert collect_sorted_rows(scores_df.filter("symbol = 'SHORT'"), "date") == [
        (key(209),)
    ]
    assert unaffected_paths and unaffected_paths <= set(store.live_paths())


def test_large_batches_of_bars_features_and_scores_are_written_without_shuffle(
    store, landed, monkeypatch
):
    unshuffled_tables = set()
    write = store_module.Store._write

    def spy_write(self, table, df, in_place=None):
        if in_place is not None:
            unshuffled_tables.add(table)
        return write(self, table, df, in_place)

    monkeypatch.setattr(store_module, "MIN_FILE_ROWS", 1)
    monkeypatch.setattr(store_module.Store, "_write", spy_write)
    landed.add(tables.WATCH_TARGETS, [("A", "1", 1)])
    landed.add(tables.MODEL_RUNS, [make_logistic_run(STOCK, 1, "Production", coef=1.0)])
    landed.add(
        tables.STOCK_HISTORY, make_history_rows(random_walk("A", range(160), seed=1), 1)
    )
    landed.add(
        tables.STOCK_HISTORY,
        make_history_rows(random_walk("A", range(130, 200), seed=2), 2),
    )
    stream_stock_scores(store, ONE_FILE_PER_BATCH).awaitTermination()
    assert unshuffled_tables >= {
        tables.STOCK_BARS,
        STOCK.features,
        tables.PREDICTION_RESULT,
        tables.SCORE_REVISIONS,
    }
    assert_same_rows(
        store.read(tables.PREDICTION_RESULT),
        run_sql(streams_sql.STOCK_SCORE_HISTORY, landed.path),
    )
    assert_same_rows(
        store.read(STOCK.features), run_sql(features_sql.STOCK_SNAPSHOTS, landed.path)
    )


def test_large_batches_do_not_materialize_features_or_model_inputs_twice(
    spark, store, landed, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    checkpointed_columns = []
    checkpoint = dataframe_cls.checkpoint

    def spy_checkpoint(df):
        checkpointed_columns.append(df.columns)
        return checkpoint(df)

    monkeypatch.setattr(store_module, "MIN_FILE_ROWS", 1)
    monkeypatch.setattr(dataframe_cls, "checkpoint", spy_checkpoint)
    landed.add(tables.WATCH_TARGETS, [("A", "1", 1)])
    landed.add(
        tables.MODEL_RUNS, [make_logistic_run(STOCK, 1, "Production", coef=0.01)]
    )
    landed.add(
        tables.STOCK_HISTORY, make_history_rows(random_walk("A", range(160), seed=1), 1)
    )
    landed.add(
        tables.STOCK_HISTORY,
        make_history_rows(random_walk("A", range(130, 200), seed=2), 2),
    )
    stream_stock_scores(store, ONE_FILE_PER_BATCH).awaitTermination()
    assert [
        sum(name in columns for columns in checkpointed_columns)
        for name in ("fetch_id", "adx", "inputs")
    ] == [2, 0, 0]
    assert [
        len(store.folder.names(f"{table.name}/*"))
        for table in (STOCK.features, tables.SCORE_REVISIONS)
    ] == [2, 2]
    assert_same_rows(
        store.read(tables.PREDICTION_RESULT),
        run_sql(streams_sql.STOCK_SCORE_HISTORY, landed.path),
    )
    expected_revisions = [(key(n), False) for n in range(99, 200)] + [
        (key(n), True) for n in range(130, 160)
    ]
    revisions_df = store.read(tables.SCORE_REVISIONS).filter(
        f"size(inputs) = {len(STOCK.inputs)}"
    )
    assert collect_sorted_rows(revisions_df, "date", "is_correction") == sorted(
        expected_revisions
    )


@pytest.fixture
def top_coin_scores(landed):
    """Add a production model for each coin asset class and return a function that starts the top coin scoring stream."""
    landed.add(
        tables.MODEL_RUNS,
        [
            make_logistic_run(asset, 1, "Production", coef=0.1)
            for asset in (TOP_COIN, PENNY_COIN)
        ],
    )
    return partial(stream_coin_scores, asset=TOP_COIN)


def test_revised_candle_propagates_to_later_bars_across_date_gap(
    store, landed, crash, scopes, top_coin_scores
):
    landed.add(tables.WATCH_TARGETS, [("A", "2", 1), ("OFF", "2", 0)])
    series = random_walk("A", [*range(60), *range(400, 740)])
    responses = [series[:50] + series[51:-1], random_walk("OFF", range(70))]
    landed.add(tables.CANDLE_PAYLOADS, map(candle_response, responses, [1, 2]))
    revisions = [
        series[249]._replace(close=1e4, high=1e4),
        series[390]._replace(open=0.0),
        series[-1],
    ]
    landed.add(tables.CANDLE_PAYLOADS, [candle_response(series[:9] + revisions, 3)])
    top_coin_scores(store, ONE_FILE_PER_BATCH).awaitTermination()
    assert (scopes[-1].count, scopes[-1].span[0]) == (1, day(439))
    assert store.read(tables.PREDICTION_RESULT).filter(f"date = '{key(730)}'").isEmpty()

    landed.add(tables.CANDLE_PAYLOADS, [candle_response([series[50]], 4)])
    crash(top_coin_scores, after_publishing=True)
    top_coin_scores(store).awaitTermination()
    assert_same_rows(
        store.read(tables.PREDICTION_RESULT),
        run_sql(streams_sql.COIN_SCORE_HISTORY, landed.path),
    )
    expected_features = run_sql(
        f"FROM ({features_sql.TOP_COIN_SNAPSHOTS}) WHERE symbol = 'A'", landed.path
    )
    assert_same_rows(store.read(TOP_COIN.features), expected_features)


def test_reactivated_coin_uses_candles_received_while_inactive(
    store, landed, top_coin_scores
):
    landed.add(tables.WATCH_TARGETS, [("A", "2", 1)])
    series = random_walk("A", range(70))
    targets_df = store.read(tables.WATCH_TARGETS)
    for fetch_id, (status, bars) in enumerate(
        [(1, series[60:69]), (0, series[:60]), (1, series[69:])]
    ):
        store.replace(
            tables.WATCH_TARGETS,
            targets_df.selectExpr("symbol", "type", f"{status} AS status"),
            ["2"],
        )
        landed.add(tables.CANDLE_PAYLOADS, [candle_response(bars, fetch_id)])
        top_coin_scores(store).awaitTermination()
    expected = run_sql(
        f"FROM ({streams_sql.COIN_SCORE_HISTORY}) WHERE date = '{key(69)}'", landed.path
    )
    assert len(expected) == 1
    assert_same_rows(store.read(tables.PREDICTION_RESULT), expected)


def test_coin_scoring_stream_rejects_stocks(store):
    with pytest.raises(InvalidArgumentError, match="not a class of coins"):
        stream_coin_scores(store, asset="STOCK")


def test_current_penny_features_reflect_late_candles_and_watch_list_changes(
    store, landed
):
    landed.add(
        tables.WATCH_TARGETS,
        [("A", "3", 0), ("B", "3", 1), ("C", "2", 1), ("D", "3", 1)],
    )
    final_targets_df = store.read(tables.WATCH_TARGETS).filter("type = '3'")
    store.replace(
        tables.WATCH_TARGETS, final_targets_df.replace("D", "C", "symbol"), ["3"]
    )
    a, b, c, d = (
        random_walk(coin, range(200), seed) for seed, coin in enumerate("ABCD")
    )
    landed.add(
        tables.CANDLE_PAYLOADS,
        [
            candle_response(bars, n)
            for n, bars in enumerate([a[120:], b, c, d], start=5)
        ],
    )
    stream_penny_features(store).awaitTermination()
    assert collect_sorted_rows(store.read(tables.CURRENT_PENNY_FEATURES), "symbol") == [
        ("A",),
        ("B",),
        ("C",),
    ]
    store.replace(tables.WATCH_TARGETS, final_targets_df, ["3"])
    # The second response is a synthetic error page.
    late_responses = [
        candle_response(random_walk("A", range(130), seed=7), 1),
        (9, "AUSDT", NOON, "<html>"),
    ]
    landed.add(tables.CANDLE_PAYLOADS, late_responses)
    stream_penny_features(store).awaitTermination()
    expected = run_sql(streams_sql.CURRENT_PENNY_FEATURES, landed.path)
    assert sorted(expected["symbol"].to_pylist()) == ["A", "B", "D"]
    assert_same_rows(store.read(tables.CURRENT_PENNY_FEATURES), expected)


def test_new_candle_reads_only_bars_within_coin_lookback_window(store, landed, scopes):
    landed.add(
        tables.WATCH_TARGETS, [("A", "3", 1), ("QUIET", "3", 1), ("UNKNOWN", "3", 1)]
    )
    series = random_walk("A", range(401))
    landed.add(
        tables.CANDLE_PAYLOADS,
        map(candle_response, [series[:400], random_walk("QUIET", [0])], [1, 2]),
    )
    landed.add(tables.CANDLE_PAYLOADS, [candle_response(series[400:], 3)])
    stream_penny_features(store, ONE_FILE_PER_BATCH).awaitTermination()
    assert (scopes[-1].count, scopes[-1].span[0]) == (1, day(250))
    expected = run_sql(streams_sql.CURRENT_PENNY_FEATURES, landed.path)
    assert_same_rows(store.read(tables.CURRENT_PENNY_FEATURES), expected)


def test_label_join_prefers_stored_features_and_never_falls_back_to_older_bars(
    store, landed, crash
):
    landed.add(
        tables.CANDLE_PAYLOADS, [candle_response(random_walk("A", range(60)), 1)]
    )
    landed.add(tables.TOP_COIN_FEATURE, [(key(10), "A", -1.0)])
    landed.add(
        tables.TRADE_LABELS,
        [("A", key(10), 1, "2"), ("A", key(59), 2, "2"), ("A", key(20), 1, "3")],
    )
    crash(stream_top_coin_training, after_publishing=True)
    landed.add(
        tables.TRADE_LABELS,
        [("A", key(5), 0, "2"), ("A", key(61), 0, "2"), ("A", "20240230", 0, "2")],
    )
    stream_top_coin_training(store).awaitTermination()
    training_df = store.read(tables.TOP_COIN_TRAINING)
    assert collect_sorted_rows(training_df.selectExpr("date", "volume < 0")) == [
        (key(5), False),
        (key(10), True),
        (key(59), False),
    ]
    assert_same_rows(training_df, run_sql(streams_sql.TOP_COIN_TRAINING, landed.path))


def test_latest_snapshot_pages_accumulate_across_batches(store, landed):
    landed.add(tables.WATCH_TARGETS, [("OLD", "1", 0), ("OLD", "3", 0)])
    batches = [
        (make_instrument_page(1, 9, body="{}"), ["OLD"]),
        (make_instrument_page(2, 1, instrument("A")), ["A"]),
        (make_instrument_page(3, 2, instrument("X", tick="1")), []),
        (make_instrument_page(4, 1, instrument("B")), []),
        (make_instrument_page(5, 2, instrument("C")), ["C"]),
        (make_instrument_page(6, 2, instrument("C"), instrument("D")), ["C", "D"]),
    ]
    for page, expected_symbols in batches:
        landed.add(tables.INSTRUMENT_PAYLOADS, [page])
        stream_penny_targets(store).awaitTermination()
        assert collect_sorted_rows(
            store.read(tables.WATCH_TARGETS).filter("type = '3'"), "symbol"
        ) == list(zip(expected_symbols))
    assert_same_rows(
        store.read(tables.WATCH_TARGETS),
        run_sql(instruments_sql.REFRESHED_TARGETS, landed.path),
    )


@pytest.mark.parametrize("after_publishing", [False, True])
def test_digest_counts_each_prediction_exactly_once_after_crash(
    store, landed, crash, after_publishing
):
    landed.add(
        tables.PREDICTION_RESULT,
        [("B", key(400), "v1", "1", 0.94), ("C", "no date", "v1", "1", math.nan)],
    )
    crash(stream_signal_digests, after_publishing)
    landed.add(
        tables.PREDICTION_RESULT,
        [("A", key(400), "v1", "1", 1.0), ("A", key(0), "v1", "1", 1.0)],
    )
    landed.add(
        tables.PREDICTION_RESULT,
        [("A", key(400), "v2", "1", 0.95), ("A", key(1), "v1", "2", 1.0)],
    )
    stream_signal_digests(store, ONE_FILE_PER_BATCH).awaitTermination()
    digests_df = store.read(tables.SIGNAL_DIGESTS).drop("display_date", "message")
    assert_same_rows(digests_df, run_sql(streams_sql.SIGNALS_BY_DATE, landed.path))
