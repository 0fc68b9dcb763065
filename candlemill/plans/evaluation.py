"""Queries that evaluate and explain the registered models and their stored predictions."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.assets import ASSET_CLASSES, DECISION_TREE, STOCK
from candlemill.frames import create_local_df, union_by_name
from candlemill.functions.numbers import all_finite
from candlemill.jobs import explanation
from candlemill.jobs.prediction import load_model
from candlemill.jobs.training import load_training_data
from candlemill.models import evaluation, importance, metrics
from candlemill.models.registry import PRODUCTION
from candlemill.models.tree import TreeModel
from candlemill.operators.signals import (
    join_labels_to_predictions,
    compute_monthly_hit_rates,
)
from candlemill.sources.landing import LandingReader
from candlemill.sources.store import Store
from candlemill.sources.tables import MODEL_RUNS, PREDICTION_RESULT, TRADE_LABELS


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrices for each asset class's current production and staging logistic models."""
    return evaluation.compute_stage_confusion_matrices(
        *_load_evaluation_inputs(spark, data_dir)
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 for every registered logistic model version."""
    return evaluation.compute_version_metrics(*_load_evaluation_inputs(spark, data_dir))


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the ROC AUC of every registered logistic model version to within 0.005."""
    return evaluation.compute_version_roc_auc(*_load_evaluation_inputs(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of the stored predictions per asset class and version tag."""
    landing = LandingReader(spark, data_dir)
    labelled_predictions = join_labels_to_predictions(
        landing.read(PREDICTION_RESULT), landing.read(TRADE_LABELS)
    )
    return metrics.roc_auc(
        labelled_predictions.withColumnRenamed("prediction", "probability"),
        ["type", "version"],
    )


def signal_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly signal hit rate and the base rate of positive labels."""
    landing = LandingReader(spark, data_dir)
    return compute_monthly_hit_rates(
        landing.read(PREDICTION_RESULT), landing.read(TRADE_LABELS)
    )


def score_with_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production tree's leaf, probability and predicted label for stored stock rows with finite inputs."""
    store = Store.scratch(spark, data_dir)
    scored_rows = _load_production_tree(store).score(
        store.read(STOCK.features).filter(all_finite(STOCK.inputs))
    )
    predicted_sql = f"{metrics.predicted_label('probability')} AS predicted"
    return scored_rows.selectExpr(
        "symbol", "date", "leaf_id", "probability", predicted_sql
    )


def tree_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's share of the production tree's impurity decrease on the current training data."""
    store = Store.scratch(spark, data_dir)
    importances = importance.impurity_importance(
        _load_production_tree(store), load_training_data(store, STOCK), STOCK.inputs
    )
    return create_local_df(
        spark, importances, "feature string, n_splits bigint, importance double"
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production tree's accuracy drop on the current training data when each feature is permuted."""
    store = Store.scratch(spark, data_dir)
    importances = importance.permutation_importance(
        _load_production_tree(store), load_training_data(store, STOCK), STOCK.inputs
    )
    return create_local_df(
        spark, importances, "feature string, base_accuracy double, importance double"
    )


def explain_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature contributions for every signal that a production model generates from the stored features."""
    store = Store.scratch(spark, data_dir)
    asset_models = (
        (asset, model_type) for asset in ASSET_CLASSES for model_type in asset.models
    )
    return union_by_name(
        explanation.explain_signals(store, asset, model=model_type)
        for asset, model_type in asset_models
    )


def _load_evaluation_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, evaluation.Features]:
    landing = LandingReader(spark, data_dir)
    features = {asset: landing.read(asset.features) for asset in ASSET_CLASSES}
    return landing.read(MODEL_RUNS), landing.read(TRADE_LABELS), features


def _load_production_tree(store: Store) -> TreeModel:
    return load_model(store, STOCK, DECISION_TREE, PRODUCTION).model
