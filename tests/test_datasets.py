import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from candlemill.assets import PENNY_COIN, STOCK, TOP_COIN
from candlemill.errors import InvalidArgumentError, TrainingError
from candlemill.models import datasets, splits
from candlemill.operators.quantiles import (
    compute_bin_edges,
    compute_exact_quantiles,
    compute_approx_quantiles,
)
from candlemill.plans.datasets import iqr_bounds_approx
from candlemill.plans.datasets_sql import labelled_rows_sql
from candlemill.sources.tables import TRADE_LABELS
from tests.compare import run_sql
from tests.samples import make_labelled_df, make_noisy_dataset, collect_sorted_rows


def make_edge_case_columns(n: int = 3001) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(0)
    normal = rng.normal(size=n)
    return {
        "normal": normal,
        "crowded": 1 + normal * 1e-13,
        "vast": np.sign(normal) * 10.0 ** rng.uniform(-300, 300, n),
        "mostly_zero": np.where(rng.random(n) < 0.6, np.copysign(0.0, normal), normal),
        "few_values": rng.integers(0, 4, n).astype(float),
        "constant": np.full(n, 0.1),
        "gappy": np.where(
            rng.random(n) < 0.5, rng.choice([np.nan, np.inf, -np.inf], n), normal
        ),
        "single": np.array([5.0, *[np.nan] * (n - 1)]),
    }


@pytest.mark.parametrize("fan_out", [4, 4096])
def test_exact_quantiles_match_numpy(spark, fan_out):
    columns = make_edge_case_columns()
    probabilities = (0, 0.25, 0.3333, 0.75, 1)
    df = spark.createDataFrame(pa.table(columns)).selectExpr(
        "*", "double(null) AS absent"
    )
    actual = compute_exact_quantiles(df, df.columns, probabilities, fan_out)
    assert actual.pop("absent") == (0, (None,) * 5)
    for name, (n, quantiles) in actual.items():
        values = columns[name][np.isfinite(columns[name])]
        assert n == len(values)
        np.testing.assert_allclose(
            quantiles, np.quantile(values, probabilities), rtol=1e-15, err_msg=name
        )


def test_approx_quantiles_stay_within_rank_error_on_edge_cases(spark):
    columns = make_edge_case_columns()
    probabilities = np.array([0.25, 0.75])
    rank_error = 0.02
    df = spark.createDataFrame(pa.table(columns))
    actual = compute_approx_quantiles(
        df, df.columns, probabilities.tolist(), rank_error, fan_out=16
    )
    for name, (n, quantiles) in actual.items():
        values = columns[name][np.isfinite(columns[name])]
        assert n == len(values)
        assert all(
            np.quantile(values, probabilities - rank_error, method="lower") <= quantiles
        ), name
        assert all(
            np.quantile(values, probabilities, method="higher") >= quantiles
        ), name
    assert any(
        np.quantile(columns["crowded"], probabilities) > actual["crowded"].values
    )
    with pytest.raises(InvalidArgumentError):
        compute_approx_quantiles(df, df.columns, [0.5], rank_error=1)


def test_bin_edges_produce_equal_frequency_bins(spark):
    columns = make_edge_case_columns()
    wide_range_edges, discrete_edges = compute_bin_edges(
        spark.createDataFrame(pa.table(columns)), ["vast", "few_values"], bins=10
    )
    assert np.bincount(
        np.searchsorted(wide_range_edges, columns["vast"])
    ) == pytest.approx([300] * 10, abs=2)
    assert discrete_edges.tolist() == [0, 1, 2, 3]


def test_approx_quartiles_stay_within_rank_error(spark, odd_dir):
    rows_by_asset = {
        asset.code: run_sql(labelled_rows_sql(asset), odd_dir)
        for asset in (STOCK, PENNY_COIN)
    }
    bounds = iqr_bounds_approx(spark, odd_dir).collect()
    assert len(bounds) == len(STOCK.inputs) + len(PENNY_COIN.inputs)
    for row in bounds:
        values = rows_by_asset[row.type][row.feature].to_numpy()
        values = np.sort(values[np.isfinite(values)])
        assert row.n == len(values)
        for p, estimate in ((0.25, row.q1), (0.75, row.q3)):
            assert (
                values[int((p - 0.00025) * row.n) - 1]
                <= estimate
                <= values[math.ceil((p + 0.00025) * row.n)]
            )
        assert row.upper_fence == pytest.approx(row.q3 + 1.5 * (row.q3 - row.q1))


@pytest.mark.parametrize(
    ("asset", "last", "kept"), [(STOCK, 7, 5), (STOCK, 7.01, 4), (TOP_COIN, 7.01, 5)]
)
def test_outlier_filter_drops_only_values_strictly_outside_iqr_bounds(
    store, landed, asset, last, kept
):
    values = [1, 2, 3, 4, last, None, math.inf, 1000]
    defaults = dict.fromkeys(asset.inputs, 1.0)
    landed.add(
        asset.features,
        [
            {**defaults, "date": "d", "symbol": f"S{i}", "adx": x}
            for i, x in enumerate(values)
        ],
    )
    landed.add(
        TRADE_LABELS,
        [
            (f"S{i}", "d", 2 if x == 1000 else 0, asset.code)
            for i, x in enumerate(values)
        ],
    )
    cleaned_df = datasets.clean_rows(
        store.read(TRADE_LABELS), store.read(asset.features), asset
    )
    assert collect_sorted_rows(cleaned_df, "adx") == list(zip(values[:kept]))


def test_dataset_preparation_handles_empty_input(store):
    cleaned_df = datasets.clean_rows(
        store.read(TRADE_LABELS), store.read(STOCK.features), STOCK
    )
    for df in (
        cleaned_df,
        datasets.preview_rows(cleaned_df),
        splits.compute_class_weights(cleaned_df),
        splits.stratified_split(cleaned_df),
    ):
        assert df.isEmpty()


@pytest.mark.parametrize(
    ("negatives", "positives", "tests"),
    [(70, 30, (14, 6)), (8, 3, (2, 1)), (6, 0, (2, 0))],
)
def test_stratified_split_preserves_class_proportions(
    spark, negatives, positives, tests
):
    y = np.repeat([0, 1], [negatives, positives])
    counts = Counter(
        collect_sorted_rows(
            splits.stratified_split(make_labelled_df(spark, y[:, None], y)),
            "label",
            "split",
            "fold",
        )
    )
    assert (counts[0, "test", None], counts[1, "test", None]) == tests
    assert counts.total() == len(y)
    for label in (0, 1):
        assert np.ptp([counts[label, "train", fold] for fold in range(5)]) <= 1


def test_split_is_random_but_depends_only_on_data_and_seed(spark, configure):
    def collect_test_rows(input_df, seed: int) -> list[tuple]:
        return collect_sorted_rows(
            splits.stratified_split(input_df, seed=seed).filter("split = 'test'"),
            "date",
            "symbol",
        )

    df = make_labelled_df(spark, *make_noisy_dataset(3000, 2))
    baseline = collect_test_rows(df, 42)
    assert (
        collect_test_rows(df.repartition(7).sortWithinPartitions("x0"), 42)
        == baseline
        != collect_test_rows(df, 43)
    )
    configure("spark.sql.shuffle.partitions", "3000")
    assert collect_test_rows(df, 42) == baseline
    median_key = collect_sorted_rows(df, "date", "symbol")[1500]
    assert 0.45 < np.mean([row < median_key for row in baseline]) < 0.55


def test_rejects_class_with_fewer_rows_than_folds(spark):
    y = np.repeat([0, 1], [20, 4])
    with pytest.raises(TrainingError, match="1 has 4"):
        splits.count_classes_by_fold(
            splits.stratified_folds(make_labelled_df(spark, y[:, None], y)), at_least=5
        )
