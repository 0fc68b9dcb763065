"""Maintenance queries: model promotion, score calibration and missing bars to refetch."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.jobs import calibration, coverage, promotion
from candlemill.sources.store import Store
from candlemill.sources.tables import PREDICTION_RESULT


def promote_staging_models(
    spark: SparkSession, data_dir: str, margin: float = promotion.PROMOTION_MARGIN
) -> DataFrame:
    """Compare each staging model with production on labels newer than both, and report whether it was promoted."""
    return promotion.promote_better_models(Store.scratch(spark, data_dir), margin).drop(
        "margin"
    )


def calibrate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finite stored score with its probability of label 1, calibrated per type and version."""
    store = Store.scratch(spark, data_dir)
    calibration.calibrate(store)
    return calibration.apply_stored_calibration(store, store.read(PREDICTION_RESULT))


def missing_bar_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of consecutive trading days on which a watchlist symbol has no bar, with label counts."""
    return coverage.missing_bar_ranges(Store.scratch(spark, data_dir))
