"""Query tests on small synthetic datasets with hand-calculated expected results."""

import datetime as dt
import math

import pytest

from candlemill.assets import PENNY_COIN, STOCK, TOP_COIN, AssetClass
from candlemill.plans import (
    datasets,
    edits,
    evaluation,
    features,
    predictions,
    requests,
)
from candlemill.plans import landed as landed_plans
from candlemill.sources import tables
from tests.samples import (
    Bar,
    day,
    make_history_rows,
    key,
    make_logistic_run,
    random_walk,
    collect_sorted_rows,
)


@pytest.fixture
def run(spark, landed):
    """Create every market table in the ``landed`` folder and return a function that runs a query against it."""
    for table in tables.MARKET_TABLES:
        landed.add(table, [])
    return lambda query, *columns, **options: collect_sorted_rows(
        query(spark, landed.path, **options), *columns
    )


def make_feature_row(
    asset: AssetClass, symbol: str, date: str = key(0), **overrides
) -> dict:
    return (
        dict.fromkeys(asset.inputs, 1.0) | {"symbol": symbol, "date": date} | overrides
    )


def land_labelled_features(
    landed, asset: AssetClass, rows: list[dict], labels: list[int]
) -> None:
    landed.add(asset.features, rows)
    landed.add(
        tables.TRADE_LABELS,
        [
            (row["symbol"], row["date"], label, asset.code)
            for row, label in zip(rows, labels)
        ],
    )


def test_latest_features(run, landed):
    adx_history = [("20240102", math.nan), ("20240101", 5.0)]
    landed.add(
        STOCK.features,
        [make_feature_row(STOCK, "A", date, adx=adx) for date, adx in adx_history],
    )
    landed.add(
        PENNY_COIN.features,
        [make_feature_row(PENNY_COIN, "A", date) for date in ("20240103", "9")],
    )
    actual = run(features.latest_features, "type", "date", "adx", "ma26_trend")
    assert actual == [("1", "20240102", None, 1.0), ("3", "9", 1.0, None)]


def test_signal_hit_rate(run, landed):
    scores = {
        "HIT": 0.94,
        "MISS": 1.0,
        "OPEN": 0.99,
        "QUIET": 0.9399,
        "LOW": 0.1,
        "NAN": math.nan,
    }
    landed.add(
        tables.PREDICTION_RESULT,
        [(symbol, "20240131", "v1", "1", score) for symbol, score in scores.items()],
    )
    landed.add(
        tables.PREDICTION_RESULT,
        [("HIT", date, "v1", "1", 1.0) for date in ("20240201", "20240230")],
    )
    labels = {"HIT": 1, "MISS": 0, "OPEN": 2, "QUIET": 1, "LOW": 1, "NAN": 0}
    landed.add(
        tables.TRADE_LABELS,
        [(symbol, "20240131", label, "1") for symbol, label in labels.items()],
    )
    assert run(evaluation.signal_hit_rate) == [
        ("1", "v1", "202401", 5, 3, 2, 1, 0.5, 0.75),
        ("1", "v1", "202402", 1, 1, 0, 0, None, None),
    ]


def test_request_windows(run, landed):
    labels = [
        ("A", "20240719", "1"),
        ("B", "20230229", "1"),
        ("CUSDT", "19700102", "3"),
        ("F", "20240101", "4"),
    ]
    landed.add(
        tables.TRADE_LABELS,
        [(symbol, date, 0, asset_type) for symbol, date, asset_type in labels],
    )
    assert run(requests.request_windows) == [
        (
            "A",
            "20240719",
            "1",
            dt.date(2024, 7, 19),
            "2024-01-01",
            "2024-07-19",
            None,
            None,
        ),
        ("B", "20230229", "1", None, None, None, None, None),
        (
            "CUSDT",
            "19700102",
            "3",
            dt.date(1970, 1, 2),
            None,
            None,
            "CUSDTUSDT",
            172_799_999,
        ),
    ]


def test_fetch_market_dates(run, landed):
    bars = random_walk("A", [0, 1])
    rollover_time = dt.datetime(2024, 1, 2, 17)
    landed.add(
        tables.STOCK_HISTORY,
        make_history_rows(bars, 1, rollover_time - dt.timedelta(microseconds=1)) * 2,
    )
    landed.add(
        tables.STOCK_HISTORY,
        make_history_rows(bars, 2, rollover_time)
        + make_history_rows(random_walk("a", [2]), 3, rollover_time),
    )
    assert run(landed_plans.fetch_market_dates) == [
        (day(1), 1, 1, 2, 1),
        (day(2), 2, 2, 3, 2),
    ]


def test_watched_stock_history(run, landed):
    landed.add(
        tables.WATCH_TARGETS,
        [("A", "1", 0), ("A", "2", 1), ("COIN", "2", 1), ("NO BARS", "1", 1)],
    )
    bars = [
        Bar("A", day(offset), 1.0, 1.0, 1.0, 1.0, 1.0) for offset in (9, 10, 210, 211)
    ]
    landed.add(
        tables.STOCK_HISTORY,
        make_history_rows(bars, 1)
        + make_history_rows([bars[1]._replace(close=2.0)], 2),
    )
    landed.add(tables.STOCK_HISTORY, make_history_rows(random_walk("COIN", [100]), 3))
    actual = run(
        landed_plans.watched_stock_history, "symbol", "date", "close", date=key(210)
    )
    assert actual == [("A", day(10), 2.0), ("A", day(210), 1.0)]


def test_skipped_stock_targets(run, landed):
    day_offsets = {
        "ENOUGH": [10, *range(112, 211)],
        "SHORT": [9, *range(112, 211)],
        "STALE": range(110, 210),
        "UNKNOWN": [],
    }
    landed.add(tables.WATCH_TARGETS, [(symbol, "1", 1) for symbol in day_offsets])
    for fetch_id, series in enumerate(day_offsets.items()):
        landed.add(
            tables.STOCK_HISTORY, make_history_rows(random_walk(*series), fetch_id)
        )
    actual = run(
        requests.skipped_stock_targets, "symbol", "n_bars", "verdict", date=key(210)
    )
    assert actual == [
        ("SHORT", 99, "short_history"),
        ("STALE", 100, "stale"),
        ("UNKNOWN", 0, "short_history"),
    ]


def test_labels_with_and_without_features(run, landed):
    landed.add(
        STOCK.features,
        [make_feature_row(STOCK, "A", "no day", adx=math.inf), (key(0), "NULLS")],
    )
    labels = [
        ("A", "no day", 7, "1"),
        ("NULLS", key(0), 0, "1"),
        ("NULLS", key(0), 1, "2"),
        ("a", "no day", 0, "1"),
    ]
    landed.add(tables.TRADE_LABELS, [*labels, ("A", "no day", 0, "4")])
    actual = run(datasets.training_set, "symbol", "type", "label", "macd", "adx")
    assert actual == [("A", "1", 7, 1.0, None), ("NULLS", "1", 0, None, None)]
    assert run(requests.labels_without_features) == labels[2:]


def test_lookup_labels(run, landed):
    landed.add(
        tables.TRADE_LABELS,
        [("A", key(0), 0, "2"), ("A", key(0), 1, "10"), ("B", key(0), 1, "1")],
    )
    symbols = ["A", "A", "a", None]
    landed.add(
        tables.LABEL_EDITS,
        [(n, "delete", symbol, key(0), "2") for n, symbol in enumerate(symbols)],
    )
    assert run(edits.lookup_labels) == [
        ("A", key(0), 2, "10", 1),
        ("a", key(0), 0, None, None),
    ]


def test_outlier_rows(run, landed):
    """The finite values of both features have Q1 = 2 and Q3 = 4, so the IQR outlier bounds are -1 and 7."""
    values = [
        (-1.0, -1.5),
        (2.0, 2.0),
        (3.0, 3.0),
        (4.0, 4.0),
        (7.5, 8.0),
        (math.inf, None),
    ]
    rows = [
        make_feature_row(STOCK, f"S{n}", macd=macd, adx=adx)
        for n, (macd, adx) in enumerate(values)
    ]
    land_labelled_features(landed, STOCK, rows, [0] * 6)
    actual = run(datasets.outlier_rows, "symbol", "n_outlying", "features")
    assert actual == [("S0", 1, ["adx"]), ("S4", 2, ["adx", "macd"])]


def test_preview_and_class_weights(run, landed):
    keys = [
        ("NAN", 0),
        ("ODD", 0),
        ("b", 1),
        ("Z", 1),
        ("A", 2),
        ("B", 2),
        ("A", 3),
        ("A", 4),
    ]
    rows = [
        make_feature_row(
            TOP_COIN, symbol, key(n), adx=math.nan if symbol == "NAN" else 1.0
        )
        for symbol, n in keys
    ]
    land_labelled_features(landed, TOP_COIN, rows, [1, 2, 1, 1, 0, 0, 0, 0])
    land_labelled_features(landed, STOCK, [make_feature_row(STOCK, "S")], [1])
    expected_coin_rows = [
        ("2", row_no, symbol) for row_no, symbol in enumerate("ZbABA", 1)
    ]
    assert run(datasets.training_preview, "type", "row_no", "symbol") == [
        ("1", 1, "S"),
        *expected_coin_rows,
    ]
    assert run(datasets.class_weights) == [
        ("1", 1, 1, 1.0, 1.0),
        ("2", 0, 4, 4 / 6, 0.75),
        ("2", 1, 2, 2 / 6, 1.5),
    ]


@pytest.fixture
def stocks_with_gaps(landed) -> None:
    overrides = {
        "FULL": {"rsi": None},
        "GAPS": {"adx": None, "macd": -math.inf},
        "OFF": {"adx": None},
    }
    landed.add(
        STOCK.features,
        [
            make_feature_row(STOCK, symbol, **values)
            for symbol, values in overrides.items()
        ],
    )
    landed.add(
        tables.WATCH_TARGETS,
        [("FULL", "1", 1), ("GAPS", "1", 1), ("OFF", "1", 2), ("OFF", "2", 1)],
    )
    landed.add(
        tables.MODEL_RUNS, [make_logistic_run(STOCK, 1, "Production", 9.0, -1.0)]
    )
    landed.add(tables.MODEL_RUNS, [make_logistic_run(STOCK, 2, "Staging", 0, 1.0)])


def test_scoring_set_and_signals_from_filled_inputs(run, stocks_with_gaps):
    actual = run(predictions.scoring_set, "symbol", "n_filled", "macd", "adx")
    assert actual == [("FULL", 0, 1.0, 1.0), ("GAPS", 2, -1e11, -1e11)]
    assert run(predictions.signals_from_filled_inputs) == [("GAPS", key(0), 2, 1.0)]


def test_rescore_stock_history(run, landed, stocks_with_gaps):
    existing_scores = [
        ("FULL", "v1", math.nan),
        ("FULL", "v2", 0.9),
        ("OFF", "v2", 0.8),
    ]
    landed.add(
        tables.PREDICTION_RESULT,
        [
            (symbol, key(0), version, "1", score)
            for symbol, version, score in existing_scores
        ],
    )
    actual = run(predictions.rescore_stock_history, "symbol", "version", "prediction")
    assert actual == [
        ("FULL", "v1", None),
        ("FULL", "v2", 0.5),
        ("GAPS", "v2", 0.0),
        ("OFF", "v2", 0.8),
    ]


def test_model_version_without_weights_is_logged_and_has_null_roc_auc(
    run, landed, caplog
):
    land_labelled_features(
        landed,
        STOCK,
        [make_feature_row(STOCK, "A"), make_feature_row(STOCK, "B")],
        [0, 1],
    )
    landed.add(
        tables.MODEL_RUNS,
        [
            make_logistic_run(STOCK, 1, "Staging"),
            make_logistic_run(STOCK, 2, "None") | {"terms": None},
        ],
    )
    assert run(evaluation.roc_auc_approx, "version", "n_positive", "roc_auc") == [
        (1, 1, 0.5),
        (2, 1, None),
    ]
    assert (
        "version 2 of StockLogisticRegression" in caplog.text
        and "version 1" not in caplog.text
    )


def test_import_stored_tables(run, landed):
    landed.add(
        tables.TRADE_LABELS,
        [("A", "0099", 0, "1"), ("a", "3", 0, "1"), ("A", key(0), 1, "01")],
    )
    landed.add(tables.WATCH_TARGETS, [("A", "1", 1), ("A", "2", 1)])
    actual = {
        name: tuple(summary)
        for name, *summary in run(landed_plans.import_stored_tables)
    }
    expected = {
        "trade_labels": (0, 3, 2, "0099", "3"),
        "watch_targets": (0, 2, 1, None, None),
    }
    assert (
        actual
        == {table.name: (0, 0, 0, None, None) for table in tables.MARKET_TABLES}
        | expected
    )
