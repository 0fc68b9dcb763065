"""Evaluate registered logistic models on all labelled features, scoring multiple versions in one scan."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from candlemill.assets import LOGISTIC, AssetClass
from candlemill.frames import create_local_df, union_by_name
from candlemill.functions.numbers import all_finite
from candlemill.models import metrics
from candlemill.models.datasets import get_labelled_inputs
from candlemill.models.logistic import score_versions
from candlemill.models.registry import STAGES, ModelVersion, list_logistic_versions

_log = logging.getLogger(__name__)

Features = Mapping[AssetClass, DataFrame]

_MODEL_KEY = ["name", "version"]


def compute_stage_confusion_matrices(
    runs: DataFrame, labels: DataFrame, features: Features
) -> DataFrame:
    """Compute confusion matrices of each asset class's current production and staging versions, to inform promotion."""
    latest_by_stage = {
        (entry.name, entry.stage): entry
        for entry in _get_logistic_versions(runs, features)
    }
    versions = [entry for entry in latest_by_stage.values() if entry.stage in STAGES]
    models = _versions_to_df(runs, versions)
    counts = metrics.confusion_counts(
        _score_labelled_rows(versions, labels, features), _MODEL_KEY, models
    ).join(models, _MODEL_KEY)
    return metrics.confusion_matrix(counts).selectExpr(
        "name", "stage", "version", "label", "predicted", "n"
    )


def compute_version_metrics(
    runs: DataFrame, labels: DataFrame, features: Features
) -> DataFrame:
    """Compute accuracy, precision, recall and F1 for every version."""
    versions = _get_logistic_versions(runs, features)
    counts = metrics.confusion_counts(
        _score_labelled_rows(versions, labels, features),
        _MODEL_KEY,
        _versions_to_df(runs, versions),
    )
    return metrics.classification_metrics(counts).drop("tn", "fp", "fn", "tp")


def compute_version_roc_auc(
    runs: DataFrame, labels: DataFrame, features: Features
) -> DataFrame:
    """Compute the approximate ROC AUC for every version; null for versions without scores."""
    versions = _get_logistic_versions(runs, features)
    auc_df = metrics.approximate_roc_auc(
        _score_labelled_rows(versions, labels, features), _MODEL_KEY
    )
    joined_df = (
        _versions_to_df(runs, versions)
        .join(auc_df, _MODEL_KEY, "left")
        .fillna(0, ["n_positive", "n_negative"])
    )
    return joined_df.selectExpr(
        *_MODEL_KEY,
        "n_positive",
        "n_negative",
        "if(has_scores, roc_auc, null) AS roc_auc",
    )


def _get_logistic_versions(runs: DataFrame, features: Features) -> list[ModelVersion]:
    return list_logistic_versions(
        runs, [asset.model_name(LOGISTIC) for asset in features]
    )


def _versions_to_df(runs: DataFrame, versions: Sequence[ModelVersion]) -> DataFrame:
    rows = [
        (entry.name, entry.version, entry.stage, entry.model is not None)
        for entry in versions
    ]
    return create_local_df(
        runs.sparkSession,
        rows,
        "name string, version bigint, stage string, has_scores boolean",
    )


def _score_labelled_rows(
    versions: Sequence[ModelVersion], labels: DataFrame, features: Features
) -> DataFrame:
    """Score each complete labelled row with every version for its asset class. Outliers are kept, as at inference."""
    for entry in versions:
        if entry.model is None:
            _log.warning(
                "version %d of %s lacks its weights, and so has no scores",
                entry.version,
                entry.name,
            )
    scored_dfs = []
    for asset, features_df in features.items():
        name = asset.model_name(LOGISTIC)
        labelled_df = get_labelled_inputs(labels, features_df, asset).filter(
            all_finite(asset.inputs)
        )
        models = {
            entry.version: entry.model for entry in versions if entry.name == name
        }
        scores = score_versions(labelled_df, models, asset.inputs)
        scored_dfs.append(
            scores.selectExpr(f"'{name}' AS name", "version", "label", "probability")
        )
    return union_by_name(scored_dfs)
