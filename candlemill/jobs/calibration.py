"""Calibrate stored scores per asset class and version, so that one threshold applies to all of them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.jobs.prediction import read_dates
from candlemill.models.calibration import apply_calibration, fit_calibration
from candlemill.operators.signals import (
    SIGNAL_THRESHOLD,
    is_signal,
    join_labels_to_predictions,
)
from candlemill.sources.store import Store
from candlemill.sources.tables import CALIBRATIONS, PREDICTION_RESULT, TRADE_LABELS

_GROUP_KEYS = ["type", "version"]


def calibrate(store: Store, threshold: float = SIGNAL_THRESHOLD) -> DataFrame:
    """Fit a calibration per asset class and version on all its labelled scores, and write it to ``calibrations``.

    Returns one row per group with ``n_labelled``, ``n_steps`` and ``signal_from``: the lowest labelled score whose
    observed positive rate meets the threshold, or null if none does.
    """
    labelled_df = join_labels_to_predictions(
        store.read(PREDICTION_RESULT), store.read(TRADE_LABELS)
    )
    store.rebuild(CALIBRATIONS, fit_calibration(labelled_df, _GROUP_KEYS))
    min_signal_score = F.expr(
        f"min(low) FILTER (WHERE {is_signal(threshold, 'level')}) AS signal_from"
    )
    grouped = store.read(CALIBRATIONS).groupBy(_GROUP_KEYS)
    return grouped.agg(
        F.expr("sum(n) AS n_labelled"), F.expr("count(1) AS n_steps"), min_signal_score
    )


def apply_stored_calibration(store: Store, predictions: DataFrame) -> DataFrame:
    """Apply the stored calibration to ``predictions``, dropping rows with non-finite scores."""
    return apply_calibration(predictions, store.read(CALIBRATIONS), _GROUP_KEYS)


def calibrated_signals(
    store: Store, dates: Sequence[str], threshold: float = SIGNAL_THRESHOLD
) -> DataFrame:
    """List stored scores of all asset classes on the given dates whose calibrated probability meets the threshold."""
    return apply_stored_calibration(
        store, read_dates(store, PREDICTION_RESULT, dates)
    ).filter(is_signal(threshold, "calibrated"))
