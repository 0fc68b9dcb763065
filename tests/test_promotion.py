import datetime as dt

import numpy as np
import pytest

from candlemill.assets import LOGISTIC, STOCK
from candlemill.errors import InvalidArgumentError
from candlemill.frames import create_local_df
from candlemill.jobs.prediction import load_model
from candlemill.jobs.promotion import promote_better_models
from candlemill.models.comparison import compare_roc_auc
from candlemill.operators import salting
from candlemill.sources import tables
from tests.samples import day, key, make_logistic_run, collect_sorted_rows


def reference_paired_test(
    labels: np.ndarray, old_scores: np.ndarray, new_scores: np.ndarray
) -> tuple:
    """Return the row count, both AUCs and their difference's DeLong standard error, using all positive-negative pairs."""
    concordance = [
        (1 + np.sign(scores[labels == 1][:, None] - scores[labels == 0])) / 2
        for scores in (old_scores, new_scores)
    ]
    placement_diffs = [
        (concordance[1] - concordance[0]).mean(axis=axis) for axis in (0, 1)
    ]
    return (
        len(labels),
        concordance[0].mean(),
        concordance[1].mean(),
        np.sqrt(sum(diff.var(ddof=1) / len(diff) for diff in placement_diffs)),
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [salting.BROADCAST_BYTES, 0], ids=["broadcast", "salted"]
)
def test_aucs_and_standard_error_match_pairwise_reference(
    spark, as_on_a_cluster, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(salting, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(salting, "ROWS_PER_SALT", 40)
    rng = np.random.default_rng(0)
    labels = rng.integers(2, size=500)
    old_scores = (labels + rng.normal(0, 1, 500)).round()
    new_scores = labels + rng.normal(0, 1, 500)
    rows = [
        ("full", *row)
        for row in zip(labels.tolist(), old_scores, new_scores, strict=True)
    ]
    rows += [("one positive", label, 0.1, 0.2) for label in (0, 0, 1)] + [
        ("no positive", 0, 0.1, 0.2)
    ] * 2
    scored_df = create_local_df(
        spark, rows, "name string, label int, old double, new double"
    )
    full_result, *undefined_results = collect_sorted_rows(
        compare_roc_auc(scored_df, ["name"], "old", "new")
    )
    assert full_result[1:] == pytest.approx(
        reference_paired_test(labels, old_scores, new_scores), abs=1e-12
    )
    assert undefined_results == [
        ("no positive", 2, None, None, None),
        ("one positive", 3, None, None, None),
    ]


def version(
    version_number: int,
    stage: str,
    coef: float,
    created_day_offset: int = 0,
    **overrides
) -> dict:
    created_at = dt.datetime.combine(day(created_day_offset), dt.time(23))
    return (
        make_logistic_run(STOCK, version_number, stage, coef=coef)
        | {"created_at": created_at}
        | overrides
    )


@pytest.fixture
def rising_inputs_mean_one(landed) -> None:
    """Set up 40 days of data where high feature values have label 1, except for two flipped labels."""
    feature_rows = [dict.fromkeys(STOCK.inputs, n % 2 + n / 100) for n in range(40)]
    landed.add(
        tables.STOCK_FEATURE,
        [{"symbol": "A", "date": key(n), **row} for n, row in enumerate(feature_rows)],
    )
    landed.add(
        tables.TRADE_LABELS,
        [("A", key(n), (n + (n in (20, 21))) % 2, "1") for n in range(40)],
    )
    landed.add(tables.STOCK_HISTORY, [])


def test_significantly_better_model_is_promoted_once_across_restarts(
    store, landed, rising_inputs_mean_one, stopping
):
    runs = [
        version(1, "Production", -1),
        version(2, "Staging", -1),
        version(3, "Staging", 1, 9),
        version(4, "None", 1),
    ]
    landed.add(tables.MODEL_RUNS, runs)
    assert collect_sorted_rows(
        promote_better_models(store, 100, "STOCK"), "n", "promoted"
    ) == [(30, False)]
    for after_publishing, expected_version in [(False, 1), (True, 3)]:
        with stopping(after_publishing, at_table=tables.MODEL_RUNS):
            promote_better_models(store, classes="STOCK")
        assert (
            load_model(store, STOCK, LOGISTIC, "Production").version == expected_version
        )

    report_df = promote_better_models(store.reopen(), classes="STOCK")
    assert collect_sorted_rows(
        report_df, "production_version", "staging_version", "n", "promoted"
    ) == [(1, 3, 30, True)]
    stages = [
        stage
        for _, stage in collect_sorted_rows(
            store.read(tables.MODEL_RUNS), "version", "stage"
        )
    ]
    assert stages == ["Production", "Staging", "Production", "None"]


def test_promotion_is_skipped_when_production_model_lacks_weights(
    store, landed, rising_inputs_mean_one
):
    landed.add(
        tables.MODEL_RUNS,
        [version(1, "Production", -1, intercept=None), version(2, "Staging", 1)],
    )
    report_df = promote_better_models(store, classes="STOCK")
    assert collect_sorted_rows(
        report_df, "n", "staging_auc", "std_error", "promoted"
    ) == [(39, None, None, False)]
    assert not store.holds(tables.MODEL_RUNS)
    with pytest.raises(InvalidArgumentError):
        promote_better_models(store, margin=-1)
