"""Queries that validate models over time: walk-forward validation, backtesting and input drift."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.assets import ALL_CLASSES, STOCK
from candlemill.jobs import validation
from candlemill.sources.store import Store


def walk_forward_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each quarter's stock rows with a model trained only on earlier quarters, and add the quarter's metrics."""
    result = validation.walk_forward(Store.scratch(spark, data_dir), STOCK)
    report_columns = ("n_train", "c", "accuracy", "roc_auc")
    return result.scores.join(result.report, "quarter").selectExpr(
        *result.scores.columns, *report_columns
    )


def backtest_signals(
    spark: SparkSession, data_dir: str, classes: str = ALL_CLASSES
) -> DataFrame:
    """Compute forward returns of production signals by month, once imputing missing inputs and once skipping them."""
    return validation.backtest(Store.scratch(spark, data_dir), classes)


def input_drift(
    spark: SparkSession, data_dir: str, classes: str = ALL_CLASSES
) -> DataFrame:
    """Measure each model input's monthly drift from the training data, for the active targets."""
    return validation.input_drift(Store.scratch(spark, data_dir), classes)
