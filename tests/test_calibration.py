import math
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from candlemill.frames import create_local_df
from candlemill.jobs.calibration import (
    calibrate,
    apply_stored_calibration,
    calibrated_signals,
)
from candlemill.models import calibration
from candlemill.models.calibration import (
    ScoreBlock,
    apply_calibration,
    pool_adjacent_violators,
)
from candlemill.operators import salting
from candlemill.plans.upkeep_sql import CALIBRATED_PREDICTIONS
from candlemill.sources.tables import PREDICTION_RESULT, TRADE_LABELS
from tests.compare import assert_same_rows, run_sql
from tests.samples import key, collect_sorted_rows


@given(st.lists(st.integers(0, 1), max_size=20), st.integers(0, 20))
def test_pooling_matches_isotonic_regression_for_any_split(labels, split_index):
    def positive_rate(first: int, last: int) -> Fraction:
        return Fraction(sum(labels[first : last + 1]), last + 1 - first)

    indices = range(len(labels))
    blocks = [ScoreBlock(i, i, 1, labels[i]) for i in indices]
    pooled = pool_adjacent_violators(
        pool_adjacent_violators(blocks[:split_index])
        + pool_adjacent_violators(blocks[split_index:])
    )
    assert [
        Fraction(block.positives, block.n) for block in pooled for _ in range(block.n)
    ] == [
        max(
            min(positive_rate(first, last) for last in indices[i:])
            for first in indices[: i + 1]
        )
        for i in indices
    ]


def test_stored_calibration_applies_to_new_scores(spark, store, landed):
    labelled_scores = [
        (0.1, 0),
        (0.2, 1),
        (0.4, 0),
        (0.4, 1),
        (0.5, 0),
        (0.7, 1),
        (0.9, 7),
        (math.nan, 1),
    ]
    landed.add(
        PREDICTION_RESULT,
        [
            ("A", key(n), "v1", "1", score)
            for n, (score, _) in enumerate(labelled_scores)
        ],
    )
    landed.add(
        TRADE_LABELS,
        [("A", key(n), label, "1") for n, (_, label) in enumerate(labelled_scores)],
    )
    assert collect_sorted_rows(calibrate(store)) == [("1", "v1", 6, 3, 0.7)]

    expected = {
        -5.0: 0,
        0.1: 0,
        0.15: 0.25,
        0.3: 0.5,
        0.5: 0.5,
        0.65: 0.875,
        0.7: 1,
        1e308: 1,
    }
    new_rows = [("B", key(50), "v1", "1", score) for score in [*expected, math.inf]] + [
        ("B", key(50), "v2", "1", 0.5)
    ]
    calibrated_df = apply_stored_calibration(
        store.reopen(), create_local_df(spark, new_rows, PREDICTION_RESULT.schema)
    )
    assert [row[-1] for row in collect_sorted_rows(calibrated_df)] == pytest.approx(
        [*expected.values(), None]
    )
    assert collect_sorted_rows(
        calibrated_signals(store, [key(4), key(5)]), "prediction"
    ) == [(0.7,)]


def test_interpolates_across_extremely_wide_and_narrow_gaps(spark):
    bounds = {"narrow": 5e-324, "wide": 1.7e308}
    steps = [
        (name, sign * bound, sign * bound, (1 + sign) / 2)
        for name, bound in bounds.items()
        for sign in (-1, 1)
    ]
    steps = create_local_df(
        spark, steps, "name string, low double, high double, level double"
    )
    predictions_df = create_local_df(
        spark, [(name, -0.0) for name in bounds], "name string, prediction double"
    )
    assert collect_sorted_rows(
        apply_calibration(predictions_df, steps, ["name"]), "calibrated"
    ) == [(0.5,), (0.5,)]


def test_range_partitioned_pooling_matches_reference_sql(
    store, landed, as_on_a_cluster, monkeypatch
):
    """Use skewed data: one group spans most range partitions, and a third of its rows share a score."""
    monkeypatch.setattr(calibration, "FAN_IN", 3)
    monkeypatch.setattr(salting, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(salting, "ROWS_PER_SALT", 100)
    rng = np.random.default_rng(0)
    scores = np.where(rng.random(1200) < 1 / 3, 0.5, rng.random(1200))
    labels = (rng.random(1200) < scores).astype(int).tolist()
    landed.add(
        PREDICTION_RESULT,
        [("A", key(n), "v1" if n % 10 else "v2", "1", p) for n, p in enumerate(scores)],
    )
    landed.add(
        TRADE_LABELS,
        [("A", key(n), label, "1") for n, label in enumerate(labels[:900])],
    )
    calibrate(store)
    assert_same_rows(
        apply_stored_calibration(store, store.read(PREDICTION_RESULT)),
        run_sql(CALIBRATED_PREDICTIONS, landed.path),
    )
