"""Versioned model registry backed by the ``model_runs`` table.

A logistic model and its scaler are stored in one row, so weights are never paired with another version's scaler.
Trees can be arbitrarily large, so their nodes are stored in ``tree_nodes`` by run id; ingested rows may store them
inline instead. Versions increment per model name. A stage can hold several versions, and the highest is current.
"""

import datetime as dt
import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from candlemill.errors import InvalidArgumentError, MissingInputError
from candlemill.frames import create_local_df
from candlemill.models.logistic import LogisticModel, Term
from candlemill.models.tree import Node, TreeModel
from candlemill.sources.store import Store
from candlemill.sources.tables import MODEL_RUNS, TREE_NODES

PRODUCTION = "Production"
STAGING = "Staging"
STAGES = (PRODUCTION, STAGING)

Model = LogisticModel | TreeModel


@dataclass(frozen=True)
class ModelVersion:
    """A registry entry. ``model`` is None if the row is corrupt (missing its weights or nodes)."""

    name: str
    version: int
    stage: str
    model: Model | None
    created_at: dt.datetime


def validate_stage(stage: str) -> str:
    """Return ``stage`` if it is valid for training and scoring; otherwise raise ``InvalidArgumentError``."""
    if stage not in STAGES:
        raise InvalidArgumentError(
            f"unknown stage {stage!r}; choose from {', '.join(STAGES)}"
        )
    return stage


def get_current_version(store: Store, name: str, stage: str) -> ModelVersion:
    """Return the latest version of a model in the given stage."""
    runs = store.read(MODEL_RUNS, name=name, stage=stage)
    row = runs.orderBy(F.desc("version")).first()
    if row is None:
        raise MissingInputError(f"no version of {name} is in stage {stage}")
    return _load_version(store, row)


def get_version(store: Store, name: str, version: int) -> ModelVersion:
    """Return a specific model version, regardless of its current stage."""
    row = store.read(MODEL_RUNS, name=name).filter(F.col("version") == version).first()
    if row is None:
        raise MissingInputError(f"{name} has no version {version}")
    return _load_version(store, row)


def get_current_versions(store: Store) -> dict[tuple[str, str], ModelVersion]:
    """Return the latest version of every model in each stage, keyed by name and stage, including corrupt entries."""
    rank_expr = (
        "row_number() OVER (PARTITION BY name, stage ORDER BY version DESC) AS place"
    )
    runs = (
        store.read(MODEL_RUNS)
        .filter(F.col("stage").isin(*STAGES))
        .selectExpr("*", rank_expr)
        .filter("place = 1")
    )
    loaded = (
        (row, _load_logistic_model(row) or _load_tree_model(store, row))
        for row in runs.collect()
    )
    return {(row.name, row.stage): _row_to_version(row, model) for row, model in loaded}


def list_logistic_versions(runs: DataFrame, names: Sequence[str]) -> list[ModelVersion]:
    """Collect all versions of the named logistic models, oldest first. The result grows only with training runs."""
    rows = sorted(
        runs.filter(F.col("name").isin(list(names))).collect(),
        key=lambda row: row.version,
    )
    return [_row_to_version(row, _load_logistic_model(row)) for row in rows]


def register(
    store: Store,
    name: str,
    stage: str,
    model: Model,
    inputs: Sequence[str],
    params: dict,
    metrics: dict[str, float | None] | None = None,
    report: dict | None = None,
) -> ModelVersion:
    """Register a model as the next version of ``name`` and return the reloaded entry. Other versions are unchanged."""
    is_tree = isinstance(model, TreeModel)
    with store.atomic():
        latest_version = (
            store.read(MODEL_RUNS)
            .filter(F.col("name") == name)
            .selectExpr("max(version)")
            .first()[0]
        )
        row = {
            "run_id": uuid.uuid4().hex,
            "name": name,
            "version": (latest_version or 0) + 1,
            "stage": validate_stage(stage),
            "created_at": dt.datetime.now(dt.UTC).replace(tzinfo=None),
            "params": json.dumps(params),
            "intercept": None if is_tree else model.intercept,
            "terms": None if is_tree else [term._asdict() for term in model.terms],
            "inputs": list(inputs),
            "metrics": list((metrics or {}).items()),
            "report": json.dumps(report or {}),
        }
        store.append(MODEL_RUNS, create_local_df(store.spark, [row], MODEL_RUNS.schema))
        if is_tree:
            store.append(
                TREE_NODES, model.nodes.withColumn("run_id", F.lit(row["run_id"]))
            )
        return get_current_version(store, name, stage)


def promote(store: Store, name: str) -> ModelVersion:
    """Promote the current staging version to production. Fails if production already has a newer version."""
    with store.atomic():
        runs = store.read(MODEL_RUNS).filter(F.col("name") == name)
        version = get_current_version(store, name, STAGING).version
        if not runs.filter(f"stage = '{PRODUCTION}' AND version > {version}").isEmpty():
            raise InvalidArgumentError(
                f"{name} already has a newer version than {version} in production"
            )
        move_to_production(store, {name: version})
        return get_current_version(store, name, PRODUCTION)


def move_to_production(store: Store, versions: Mapping[str, int]) -> None:
    """Move the given version of each named model to production. Other versions are unchanged."""
    if versions:
        keys_df = create_local_df(
            store.spark, versions.items(), "name string, version bigint"
        )
        matched_runs = store.read(MODEL_RUNS).join(
            keys_df, keys_df.columns, "left_semi"
        )
        store.upsert(MODEL_RUNS, matched_runs.withColumn("stage", F.lit(PRODUCTION)))


def _row_to_version(row: Row, model: Model | None) -> ModelVersion:
    return ModelVersion(row.name, row.version, row.stage, model, row.created_at)


def _load_version(store: Store, row: Row) -> ModelVersion:
    model = _load_logistic_model(row) or _load_tree_model(store, row)
    if model is None:
        raise MissingInputError(
            f"version {row.version} of {row.name} holds no complete model"
        )
    return _row_to_version(row, model)


def _load_logistic_model(row: Row) -> LogisticModel | None:
    if row.terms and row.intercept is not None:
        return LogisticModel(row.intercept, tuple(Term(*term) for term in row.terms))
    return None


def _load_tree_model(store: Store, row: Row) -> TreeModel | None:
    if row.nodes:
        return TreeModel.from_nodes(store.spark, (Node(*node) for node in row.nodes))
    return TreeModel.from_table(
        store.read(TREE_NODES, run_id=row.run_id).drop("run_id")
    )
