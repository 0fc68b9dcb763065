import numpy as np
import pandas as pd
import pytest

from candlemill.assets import STOCK, TOP_COIN
from candlemill.errors import InvalidArgumentError
from candlemill.frames import create_local_df
from candlemill.jobs.validation import backtest, walk_forward
from candlemill.models.drift import compute_monthly_drift
from candlemill.plans import validation, validation_sql
from candlemill.sources import tables
from tests import brute_force
from tests.compare import run_sql
from tests.samples import (
    Bar,
    candle_response,
    day,
    make_logistic_run,
    collect_sorted_rows,
)


def test_walk_forward_trains_only_on_earlier_quarters(store, landed):
    rng = np.random.default_rng(0)
    dates = np.repeat(
        ["20230331", "20230401", "20230930", "20231001", "20231131"],
        [8, 150, 60, 40, 5],
    )
    x = rng.uniform(size=(len(dates), len(STOCK.inputs)))
    y = (rng.random(len(dates)) < x[:, 0]).astype(int)
    outlier_index, incomplete_index = 170, 171
    x[outlier_index, 1], x[incomplete_index, 2] = 9.0, np.nan
    keys = [{"symbol": f"S{n:03d}", "date": date} for n, date in enumerate(dates)]
    landed.add(
        STOCK.features,
        [key | dict(zip(STOCK.inputs, values)) for key, values in zip(keys, x)],
    )
    landed.add(
        tables.TRADE_LABELS,
        [key | {"label": int(label), "type": "1"} for key, label in zip(keys, y)],
    )

    result = walk_forward(store, STOCK)
    report = result.report.collect()
    scores_pdf = result.scores.toPandas().sort_values("symbol")
    assert [(row.quarter, row.c is None) for row in report] == [
        (f"2023Q{n}", n < 3) for n in (1, 2, 3, 4)
    ]
    is_complete = np.arange(len(dates)) != incomplete_index
    for row, date in zip(report[2:], ("20230930", "20231001"), strict=True):
        train = (dates < date) & is_complete & (x[:, 1] < 9)
        test = (dates == date) & is_complete
        expected = brute_force.logistic_scores(x[train], y[train], row.c, x[test])
        np.testing.assert_allclose(
            scores_pdf[scores_pdf.quarter == row.quarter].probability,
            expected,
            atol=1e-7,
        )
        assert (row.n_train, row.accuracy) == (
            train.sum(),
            np.mean((expected > 0.5) == y[test]),
        )
        assert row.roc_auc == pytest.approx(
            np.mean(expected[y[test] == 1, None] > expected[y[test] == 0])
        )


def test_backtest_measures_returns_from_next_open_to_horizon_close(store, landed):
    prices = [(1.0, 1.0), (10.0, 11.0), (0.0, 20.0), (40.0, 30.0)]
    bars = [
        Bar("A", day(3 * n), open_price, 50.0, 0.0, close_price, 1.0)
        for n, (open_price, close_price) in enumerate(prices)
    ]
    landed.add(tables.CANDLE_PAYLOADS, [candle_response(bars, 1)])
    landed.add(tables.WATCH_TARGETS, [("A", TOP_COIN.code, 1)])
    landed.add(tables.MODEL_RUNS, [make_logistic_run(TOP_COIN, 1, "Production")])
    # The history is too short to compute every input, so the 'skip' rule produces no rows.
    assert collect_sorted_rows(
        backtest(store, "TOP_COIN", threshold=0.5, horizons=[1, 2])
    ) == [
        (
            "2",
            "sentinel",
            1,
            "202401",
            2,
            pytest.approx(-0.075),
            2,
            1,
            pytest.approx(-0.075),
        ),
        ("2", "sentinel", 2, "202401", 1, 1.0, 1, 1, 1.0),
    ]
    with pytest.raises(InvalidArgumentError):
        backtest(store, "TOP_COIN", horizons=[0])


def test_drift_handles_ties_constant_feature_and_empty_samples(spark):
    schema = "date string, a double, b double"
    baseline_df = create_local_df(
        spark, [("x", value, 5.0) for value in (0.0, 0.0, 4.0, 4.0)], schema
    )
    live_df = create_local_df(
        spark,
        [("20240101", 4.0, 5.0), ("20240131", 4.0, 7.0), ("20240201", np.inf, 4.0)],
        schema,
    )
    assert collect_sorted_rows(
        compute_monthly_drift(baseline_df, live_df, ["a", "b"])
    ) == [
        ("202401", "a", 2, 0, 1.0, 0.5),
        ("202401", "b", 2, 0, 1.0, 0.5),
        ("202402", "a", 1, 1, None, None),
        ("202402", "b", 1, 0, -1.0, 1.0),
    ]
    assert set(
        collect_sorted_rows(
            compute_monthly_drift(baseline_df.limit(0), live_df, ["a"]),
            "mean_shift",
            "distance",
        )
    ) == {(None, None)}


def test_approximate_drift_is_within_tolerance_of_exact_drift(spark, tiny_data_dir):
    approx_drift = validation.input_drift(spark, tiny_data_dir).toArrow()
    results = approx_drift, run_sql(validation_sql.EXACT_INPUT_DRIFT, tiny_data_dir)
    approx_pdf, exact_pdf = (
        table.to_pandas().set_index(["type", "month", "feature"]).sort_index()
        for table in results
    )
    pd.testing.assert_frame_equal(
        approx_pdf.drop(columns="distance"), exact_pdf.drop(columns="distance")
    )
    np.testing.assert_allclose(approx_pdf.distance, exact_pdf.distance, atol=0.006)
