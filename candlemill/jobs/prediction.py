"""Score the active targets from stored features and write signal digests."""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.assets import LOGISTIC, STOCK, AssetClass, get_asset_class
from candlemill.functions.dates import parse_date_keys
from candlemill.models.registry import (
    PRODUCTION,
    STAGING,
    ModelVersion,
    validate_stage,
    get_current_version,
)
from candlemill.operators.feature_joins import prepare_scoring_rows
from candlemill.operators.signals import build_digests
from candlemill.runtime import run_concurrently, materialize
from candlemill.sources.store import Store
from candlemill.sources.tables import (
    PREDICTION_RESULT,
    ROW_KEY,
    SCORE_REVISIONS,
    SIGNAL_DIGESTS,
    WATCH_TARGETS,
    Table,
)

# Predictions are stored under a caller-defined tag so that scores from multiple models can coexist.
DAILY_TAG = "v1"
CANDIDATE_TAG = "v2"


def predict(
    store: Store,
    asset: AssetClass | str,
    dates: Sequence[str],
    model: str = LOGISTIC,
    stage: str = PRODUCTION,
    tag: str = DAILY_TAG,
    missing: str | None = None,
) -> DataFrame:
    """Score the stored features for the given YYYYMMDD dates with a stage's current model, and upsert the scores.

    ``missing`` is 'sentinel' or 'skip', and overrides the asset class's missing-input rule. A skipped row keeps any
    existing score under the tag. Returns the new scores.
    """
    asset = get_asset_class(asset)
    model_version = load_model(store, asset, model, stage)
    return store_scores(
        store,
        asset,
        read_dates(store, asset.features, dates),
        model_version,
        tag,
        missing,
    )


def rescore(
    store: Store,
    asset: AssetClass | str,
    model: str = LOGISTIC,
    stage: str = STAGING,
    tag: str = CANDIDATE_TAG,
) -> DataFrame:
    """Score the stored features for all dates under a separate tag, to compare a candidate model with the daily scores.

    Returns the new scores.
    """
    asset = get_asset_class(asset)
    return store_scores(
        store,
        asset,
        store.read(asset.features),
        load_model(store, asset, model, stage),
        tag,
    )


def load_model(store: Store, asset: AssetClass, model: str, stage: str) -> ModelVersion:
    """Load the current model version for the given asset class, model type and stage."""
    name = asset.model_name(model)
    stage = validate_stage(stage)
    return get_current_version(store, name, stage)


def score_targets(
    store: Store,
    asset: AssetClass,
    features: DataFrame,
    model_version: ModelVersion,
    missing: str | None = None,
) -> DataFrame:
    """Score the feature rows of active targets. Returns ``symbol``, ``date``, ``prediction`` and the ``inputs`` used."""
    scored = model_version.model.score(
        prepare_scoring_rows(features, store.read(WATCH_TARGETS), asset, missing)
    )
    return scored.selectExpr(
        *ROW_KEY,
        "probability AS prediction",
        f"array({', '.join(asset.inputs)}) AS inputs",
    )


def store_scores(
    store: Store,
    asset: AssetClass,
    features: DataFrame,
    model_version: ModelVersion,
    tag: str = DAILY_TAG,
    missing: str | None = None,
    corrected: Collection[str] = (),
) -> DataFrame:
    """Score the feature rows of active targets, upsert the scores under ``tag``, and return them.

    Stock scores under the daily tag are logged to ``score_revisions`` in the same transaction, with their model and
    inputs. A score is flagged as a correction if it replaces a logged score or its date is in ``corrected``.
    Logging rescores ``features`` to avoid keeping a copy of all inputs, so they should be stored or materialized.
    """
    scores_with_inputs = score_targets(store, asset, features, model_version, missing)
    scores = materialize(
        scores_with_inputs.drop("inputs").withColumns(
            {"version": F.lit(tag), "type": F.lit(asset.code)}
        )
    )
    writes = [partial(store.upsert, PREDICTION_RESULT, scores)]
    if asset is STOCK and tag == DAILY_TAG:
        model_cols = {
            "model_name": F.lit(model_version.name),
            "model_version": F.lit(model_version.version),
        }
        writes.append(
            partial(
                _log_score_revisions,
                store,
                scores_with_inputs.withColumns(model_cols),
                scores,
                corrected,
            )
        )
    with store.atomic():
        run_concurrently(store.spark, writes)
    return scores


def write_digests(store: Store, asset: AssetClass, dates: Sequence[str]) -> None:
    """Write one digest per date from the stored predictions, including dates with no predictions."""
    with store.atomic():
        predictions = read_dates(store, PREDICTION_RESULT, dates, type=asset.code)
        store.upsert(
            SIGNAL_DIGESTS, materialize(build_digests(predictions, dates=dates))
        )


def read_digests(store: Store, dates: Sequence[str]) -> DataFrame:
    """Read the stored digest messages for the given YYYYMMDD dates, for downstream delivery."""
    return read_dates(store, SIGNAL_DIGESTS, dates).selectExpr(
        "date", "n_signals", "message"
    )


def read_dates(
    store: Store, table: Table, dates: Sequence[str], **filters: str
) -> DataFrame:
    """Read a table's rows for exactly the given YYYYMMDD dates, applying equality ``filters`` to other columns."""
    parsed_dates = parse_date_keys(dates)
    return store.read(table, (parsed_dates[0], parsed_dates[-1]), **filters).filter(
        f"date IN ({', '.join(map(repr, dates))})"
    )


def _log_score_revisions(
    store: Store, scores: DataFrame, keys: DataFrame, corrected: Collection[str]
) -> None:
    """Log scores that differ from their last logged value, using the pending commit's version as the revision.

    ``scores`` is evaluated once; the materialized ``keys`` determine which part of the log is read for comparison.
    """
    revision_cols = {
        "revision": F.lit(store.manifest.version + 1),
        "is_correction": F.col("date").isin(sorted(corrected)),
    }
    revisions = scores.withColumns(revision_cols)
    if store.holds(SCORE_REVISIONS):
        log_by_key = store.read_beside(SCORE_REVISIONS, keys).groupBy(*ROW_KEY)
        with_previous = revisions.join(
            log_by_key.agg(F.expr("max_by(prediction, revision) AS previous")),
            ROW_KEY,
            "left",
        )
        changed = with_previous.filter("prediction IS DISTINCT FROM previous")
        revisions = changed.withColumn(
            "is_correction", F.expr("is_correction OR previous IS NOT NULL")
        )
    store.upsert_once(SCORE_REVISIONS, revisions)
