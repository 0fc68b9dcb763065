"""Train a model end to end: clean, split, tune, evaluate, explain and register it.

The split is random rather than chronological, and the outlier bounds and scaler are fitted before cross-validation.
The metrics are therefore suitable for comparing models, but overestimate performance on future data.
"""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from candlemill.assets import LOGISTIC, AssetClass, get_asset_class
from candlemill.frames import create_local_df
from candlemill.models import registry
from candlemill.models.datasets import clean_rows, preview_rows
from candlemill.models.diagnostics import diagnose_inputs
from candlemill.models.importance import impurity_importance, permutation_importance
from candlemill.models.logistic_fitting import fit_logistic, tune_logistic
from candlemill.models.metrics import classification_metrics, confusion_counts, roc_auc
from candlemill.models.registry import STAGING, Model, ModelVersion
from candlemill.models.scaling import Scale, fit_scaler
from candlemill.models.splits import stratified_split
from candlemill.models.tree import TreeModel
from candlemill.models.tree_fitting import tune_tree
from candlemill.operators.feature_joins import filter_by_asset_class
from candlemill.runtime import run_concurrently, materialize
from candlemill.sources.store import Store
from candlemill.sources.tables import INPUT_SCALERS, TRADE_LABELS

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TunedModel:
    """A model that is ready to be registered. ``rows`` holds its cleaned dataset, with a ``split`` column."""

    name: str
    inputs: tuple[str, ...]
    model: Model
    params: dict
    metrics: dict[str, float | None]
    report: dict
    rows: DataFrame

    def register(self, store: Store, stage: str) -> ModelVersion:
        """Add the model to the registry as a new version in ``stage``."""
        registered = registry.register(
            store,
            self.name,
            stage,
            self.model,
            self.inputs,
            self.params,
            self.metrics,
            self.report,
        )
        _log.info(
            "%s version %d is in %s: %s %s",
            self.name,
            registered.version,
            stage,
            self.params,
            self.metrics,
        )
        return registered


def train_model(
    store: Store, asset: AssetClass | str, model: str = LOGISTIC, stage: str = STAGING
) -> tuple[ModelVersion, TunedModel]:
    """Tune and register a model. Returns the new version as loaded from the registry, and the tuning result."""
    registry.validate_stage(stage)
    tuned = tune_model(store, asset, model)
    return tuned.register(store, stage), tuned


def tune_model(store: Store, asset: AssetClass | str, model_type: str) -> TunedModel:
    """Tune hyperparameters by cross-validation on 80% of the rows, and evaluate the refitted model on the other 20%."""
    asset = get_asset_class(asset)
    name = asset.model_name(model_type)
    rows = materialize(stratified_split(load_training_data(store, asset)))
    train = rows.filter("split = 'train'")
    test = rows.filter("split = 'test'")
    search = partial(
        _search_logistic if model_type == LOGISTIC else _search_tree, train, asset
    )
    (model, params), summary = run_concurrently(
        store.spark, [search, partial(_summarize_training_data, rows, train, asset)]
    )
    (metrics, confusion_matrix), importances = run_concurrently(
        store.spark,
        [
            partial(_evaluate, model, test),
            partial(_compute_feature_importance, model, train, test, asset),
        ],
    )
    report = summary | {"confusion_matrix": confusion_matrix} | importances
    _log.info("%s: %s", name, report)
    return TunedModel(name, asset.inputs, model, params, metrics, report, rows)


def refit_logistic(
    store: Store, asset: AssetClass | str, stage: str, c: float = 1.0
) -> ModelVersion:
    """Fit and register the logistic model on all cleaned rows with fixed regularization, without tuning or evaluation."""
    asset = get_asset_class(asset)
    stage = registry.validate_stage(stage)
    model = fit_logistic(load_training_data(store, asset), asset.inputs, c)
    return registry.register(
        store, asset.model_name(LOGISTIC), stage, model, asset.inputs, {"c": c}
    )


def promote(
    store: Store, asset: AssetClass | str, model: str = LOGISTIC
) -> ModelVersion:
    """Move a model's current staging version to production."""
    return registry.promote(store, get_asset_class(asset).model_name(model))


def store_scaler(store: Store, asset: AssetClass) -> None:
    """Fit the scaler on all cleaned rows and save it to ``input_scalers``, so new rows can be scaled consistently."""
    scaler = fit_scaler(load_training_data(store, asset), asset.inputs)
    rows = [(asset.code, *scale) for scale in scaler]
    store.upsert(
        INPUT_SCALERS, create_local_df(store.spark, rows, INPUT_SCALERS.schema)
    )


def load_scaler(store: Store, asset: AssetClass) -> list[Scale]:
    """Load the stored scaler for an asset class."""
    return [
        Scale(row.feature, row.mean, row.scale)
        for row in filter_by_asset_class(store.read(INPUT_SCALERS), asset).collect()
    ]


def load_training_data(store: Store, asset: AssetClass) -> DataFrame:
    """Load the cleaned, labelled rows for an asset class."""
    return clean_rows(store.read(TRADE_LABELS), store.read(asset.features), asset)


def _search_logistic(train: DataFrame, asset: AssetClass) -> tuple[Model, dict]:
    search = tune_logistic(train, asset.inputs)
    return search.model, {"c": search.best.c}


def _search_tree(train: DataFrame, asset: AssetClass) -> tuple[Model, dict]:
    search = tune_tree(train, asset.inputs)
    return search.model, search.best._asdict()


def _summarize_training_data(
    rows: DataFrame, train: DataFrame, asset: AssetClass
) -> dict:
    """Report class counts and five example rows, plus input significance if outliers that could skew it are dropped."""
    report = {
        "class_counts": [
            row.asDict()
            for row in sorted(rows.groupBy("split", "label").count().collect())
        ],
        "input_example": [
            row.asDict() for row in preview_rows(train).select(*asset.inputs).collect()
        ],
    }
    if asset.drops_outliers:
        try:
            significance, vif = diagnose_inputs(train, asset.inputs)
        except Exception as error:
            # The model does not depend on these diagnostics, so an error here must not fail the training run.
            _log.exception(
                "the significance of the %s inputs could not be tested", asset.name
            )
            return report | {"significance_error": str(error)}
        report |= {
            "significance": _to_records(significance),
            "variance_inflation": _to_records(vif),
        }
    return report


def _evaluate(
    model: Model, test: DataFrame
) -> tuple[dict[str, float | None], dict[str, int]]:
    scored = materialize(model.score(test).selectExpr("split", "label", "probability"))
    metric_dfs = [
        classification_metrics(confusion_counts(scored, ["split"])),
        roc_auc(scored, ["split"]),
    ]
    metrics_row, auc_row = run_concurrently(
        test.sparkSession, (df.first for df in metric_dfs)
    )
    metrics = {
        name: metrics_row[name] for name in ("accuracy", "precision", "recall", "f1")
    } | {"roc_auc": auc_row.roc_auc}
    return metrics, {cell: metrics_row[cell] for cell in ("tn", "fp", "fn", "tp")}


def _compute_feature_importance(
    model: Model, train: DataFrame, test: DataFrame, asset: AssetClass
) -> dict:
    if not isinstance(model, TreeModel):
        return {}
    importance_fns = [
        partial(impurity_importance, model, train),
        partial(permutation_importance, model, test),
    ]
    impurity, permutation = run_concurrently(
        test.sparkSession, (partial(fn, asset.inputs) for fn in importance_fns)
    )
    return {
        "impurity_importance": _to_records(impurity),
        "permutation_importance": _to_records(permutation),
    }


def _to_records(results: list) -> list[dict]:
    return [result._asdict() for result in results]
