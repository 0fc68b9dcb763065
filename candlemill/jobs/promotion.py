"""Promote a staging model only if it significantly outperforms the production model on out-of-time labels."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.assets import ALL_CLASSES, AssetClass, parse_asset_classes
from candlemill.errors import InvalidArgumentError
from candlemill.frames import create_local_df, union_by_name
from candlemill.functions.dates import parse_day
from candlemill.functions.numbers import all_finite
from candlemill.jobs.features import backfill_classes
from candlemill.models.comparison import compare_roc_auc
from candlemill.models.datasets import get_labelled_inputs
from candlemill.models.registry import (
    PRODUCTION,
    STAGING,
    ModelVersion,
    get_current_versions,
    move_to_production,
)
from candlemill.runtime import materialize_as_table
from candlemill.sources.store import Store
from candlemill.sources.tables import MODEL_COMPARISONS, TRADE_LABELS

# In standard errors. A model that is no better exceeds this margin 10% of the time.
PROMOTION_MARGIN = 1.28

_log = logging.getLogger(__name__)


class _ModelComparison(NamedTuple):
    asset: AssetClass
    production: ModelVersion
    staging: ModelVersion


def promote_better_models(
    store: Store,
    margin: float = PROMOTION_MARGIN,
    classes: str = ALL_CLASSES,
    stored_bars: bool = False,
) -> DataFrame:
    """Backfill features, compare each staging model with its older production model, and promote it if it is better.

    Both models score the complete labelled rows dated after both creation dates. The staging version is promoted if
    its ROC AUC is higher by more than ``margin`` standard errors. If a class has fewer than two rows or a version has
    no weights, no AUC is reported and the model is not promoted.

    Returns one row per model. Results are written to ``model_comparisons`` in the same transaction as the promotions.
    Later runs keep reporting a version promoted this way until a newer staging version exists.
    """
    if not margin >= 0:
        raise InvalidArgumentError(
            f"the margin must be zero or more standard errors, not {margin}"
        )
    backfill_classes(store, classes, stored_bars)
    with store.atomic():
        current_versions = get_current_versions(store)
        comparisons = []
        without_candidate = []
        for asset in parse_asset_classes(classes):
            for name in asset.models.values():
                production, staging = current_versions.get(
                    (name, PRODUCTION)
                ), current_versions.get((name, STAGING))
                if production and staging and staging.version > production.version:
                    comparisons.append(_ModelComparison(asset, production, staging))
                elif production:
                    without_candidate.append((name, production.version))
        prod_keys = create_local_df(
            store.spark, without_candidate, "name string, staging_version bigint"
        )
        past_promotions = (
            store.read(MODEL_COMPARISONS)
            .filter("promoted")
            .join(prod_keys, prod_keys.columns, "left_semi")
        )
        results = _compare_models(store, comparisons, margin)
        report = create_local_df(store.spark, results, MODEL_COMPARISONS.schema)
        store.upsert(MODEL_COMPARISONS, report)
        move_to_production(
            store,
            {row["name"]: row["staging_version"] for row in results if row["promoted"]},
        )
    return report.unionByName(past_promotions)


def _compare_models(
    store: Store, comparisons: Sequence[_ModelComparison], margin: float
) -> list[dict]:
    """Build one ``model_comparisons`` row per comparison, evaluating all of them together in a few passes."""
    if not comparisons:
        return []
    scored = materialize_as_table(
        union_by_name(_paired_scores(store, comparison) for comparison in comparisons)
    )
    metrics_by_name = {
        row.name: row
        for row in compare_roc_auc(scored, ["name"], "production", "staging").collect()
    }
    results = []
    for _, production, staging in comparisons:
        metrics = metrics_by_name.get(staging.name)
        result = {
            "name": staging.name,
            "production_version": production.version,
            "staging_version": staging.version,
        }
        result |= {
            "n": metrics.n if metrics else 0,
            "margin": float(margin),
            "promoted": False,
        }
        if (
            metrics
            and metrics.std_error is not None
            and production.model
            and staging.model
        ):
            result |= metrics.asDict()
            result["promoted"] = (
                metrics.staging_auc
                > metrics.production_auc + margin * metrics.std_error
            )
        _log.info("compared %s", result)
        results.append(result)
    return results


def _paired_scores(store: Store, comparison: _ModelComparison) -> DataFrame:
    """Return ``name``, ``label`` and the ``production`` and ``staging`` scores for rows newer than both versions."""
    asset, production, staging = comparison
    cutoff_date = max(production.created_at, staging.created_at).date()
    date_range = cutoff_date, cutoff_date.max
    labels = store.read(TRADE_LABELS, date_range).filter(
        f"{parse_day('date')} > DATE '{cutoff_date}'"
    )
    df = get_labelled_inputs(
        labels, store.read(asset.features, date_range), asset
    ).filter(all_finite(asset.inputs))
    for stage, version in {"production": production, "staging": staging}.items():
        scored = (
            version.model.score(df)
            if version.model
            else df.withColumn("probability", F.lit(0.5))
        )
        df = scored.selectExpr(*df.columns, f"probability AS {stage}")
    return df.select(
        F.lit(staging.name).alias("name"), "label", "production", "staging"
    )
