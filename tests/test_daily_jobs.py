import math

import pytest

from candlemill.assets import ASSET_CLASSES, DECISION_TREE, STOCK, TOP_COIN
from candlemill.errors import InvalidArgumentError, MissingInputError
from candlemill.jobs import features, loading
from candlemill.jobs.prediction import predict, write_digests
from candlemill.operators.signals import filter_signals
from candlemill.sources import tables
from candlemill.sources.store import Store
from tests.compare import assert_same_rows
from tests.samples import key, make_logistic_run, collect_sorted_rows

DAY = "20250819"


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop(*_):
    raise SimulatedCrash


@pytest.mark.parametrize(
    "job",
    [
        lambda store: features.backfill_classes(store, "STOCK, FUTURE"),
        lambda store: features.build_daily_classes(store, "STOCK,", DAY),
        lambda store: features.build_daily_classes(store, "STOCK", "20250230"),
        lambda store: features.build_daily(store, "STOCK", DAY),
        lambda store: predict(store, "TOP_COIN", [DAY], model=DECISION_TREE),
        lambda store: predict(store, "STOCK", [DAY], stage="Archived"),
        lambda store: predict(store, "STOCK", [DAY], missing="zero"),
    ],
)
def test_rejects_invalid_arguments_before_writing(market, job):
    with pytest.raises(InvalidArgumentError):
        job(market)
    assert not market.folder.exists("")


def test_empty_watch_list_raises(store, landed):
    landed.add(tables.WATCH_TARGETS, [("A", TOP_COIN.code, 1)])
    with pytest.raises(MissingInputError, match="STOCK watch list"):
        features.build_daily(store, STOCK, [DAY])


def test_predict_uses_latest_model_version_in_stage_and_preserves_other_tags(
    store, landed
):
    feature_row = dict.fromkeys(STOCK.inputs, 1.0) | {"date": DAY}
    landed.add(
        STOCK.features,
        [
            feature_row | {"symbol": "A"},
            feature_row | {"symbol": "GAP", "adx": math.nan},
        ],
    )
    landed.add(tables.WATCH_TARGETS, [("A", "1", 1), ("GAP", "1", 1)])
    landed.add(
        tables.PREDICTION_RESULT,
        [("A", DAY, "v0", "1", 0.1), ("A", DAY, "v1", "1", 0.1)],
    )
    runs = [(9, "Production", 5.0), (10, "Production", 0.0), (11, "None", -5.0)]
    landed.add(
        tables.MODEL_RUNS, [make_logistic_run(STOCK, *run, coef=-1.0) for run in runs]
    )
    with pytest.raises(MissingInputError, match="Staging"):
        predict(store, STOCK, [DAY], stage="Staging")
    predict(store, STOCK, [DAY])
    scores = collect_sorted_rows(
        store.read(tables.PREDICTION_RESULT), "symbol", "version", "prediction"
    )
    assert scores == [("A", "v0", 0.1), ("A", "v1", 0.5), ("GAP", "v1", 1.0)]


def test_predict_rejects_incomplete_model(store, landed):
    landed.add(
        tables.MODEL_RUNS,
        [make_logistic_run(STOCK, 1, "Production") | {"intercept": None}],
    )
    with pytest.raises(MissingInputError, match="no complete model"):
        predict(store, STOCK, [DAY])


def test_digest_lists_each_signal_and_is_written_for_days_without_signals(
    store, landed
):
    scores = [
        ("b", "v1", 0.94),
        ("Z", "v1", 1.0),
        ("Z", "v2", 0.99),
        ("LOW", "v1", 0.9399),
        ("NAN", "v1", math.nan),
    ]
    coin_row = ("COIN", DAY, "v1", TOP_COIN.code, 1.0)
    landed.add(
        tables.PREDICTION_RESULT,
        [coin_row, *((symbol, DAY, tag, "1", p) for symbol, tag, p in scores)],
    )
    write_digests(store, STOCK, [DAY, "20250820"])
    assert collect_sorted_rows(
        store.read(tables.SIGNAL_DIGESTS), "date", "n_signals", "message"
    ) == [
        (DAY, 3, "Stock signals for 19/08/2025\n- Z\n- Z\n- b"),
        (
            "20250820",
            0,
            "Stock signals for 20/08/2025\nNo stock reached the signal threshold.",
        ),
    ]
    assert collect_sorted_rows(
        filter_signals(
            store.read(tables.PREDICTION_RESULT), STOCK, threshold=1, date=DAY
        ),
        "symbol",
    ) == [("Z",)]


def test_rerun_completes_backfill_interrupted_between_asset_classes(market):
    reference_store = Store(
        market.spark, f"{market.folder.root}-unbroken", market.landing
    )
    features.backfill_classes(reference_store, "STOCK, TOP_COIN,PENNY_COIN")
    features.backfill(market, STOCK)
    report = features.backfill_classes(market, "STOCK, TOP_COIN,PENNY_COIN")
    assert collect_sorted_rows(report.filter("type = '1'"), "n_written") == [(0,)]
    for asset in ASSET_CLASSES:
        assert_same_rows(
            market.read(asset.features), reference_store.read(asset.features)
        )


@pytest.mark.parametrize(
    ("asset", "load"),
    [(STOCK, loading.load_stock_bars), (TOP_COIN, loading.load_coin_bars)],
)
def test_stored_bars_and_raw_responses_produce_same_features(market, asset, load):
    with pytest.raises(MissingInputError, match="has not been loaded"):
        features.build_daily(market, asset, [DAY], stored_bars=True)
    load(market)
    features_df = features.build_daily(market, asset, [DAY], stored_bars=True)
    assert not features_df.isEmpty()
    assert_same_rows(features_df, features.build_daily(market, asset, [DAY]))
