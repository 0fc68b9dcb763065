"""End-to-end training tests on synthetic edge-case market data, compared with models fitted locally to the same rows."""

import json
import math

import numpy as np
import pandas as pd
import pytest

from candlemill.assets import DECISION_TREE, LOGISTIC, STOCK, TOP_COIN
from candlemill.errors import InvalidArgumentError, TrainingError
from candlemill.jobs.prediction import predict
from candlemill.jobs.training import promote, train_model
from candlemill.plans import evaluation
from candlemill.plans.datasets_sql import cleaned_rows_sql
from candlemill.plans.features_sql import (
    BACKFILLED_STOCK_FEATURES,
    DAILY_STOCK_FEATURES,
)
from candlemill.sources.store import Store
from candlemill.sources.tables import MODEL_RUNS, SIGNAL_DIGESTS
from tests import brute_force
from tests.compare import run_sql
from tests.odd_market import STORED_VERSIONS
from tests.samples import make_logistic_run, collect_sorted_rows

NEW_VERSION = STORED_VERSIONS + 1


def join_model_inputs(result_df, asset, odd_dir) -> pd.DataFrame:
    """Join a query result to its model inputs, asserting a one-to-one match with the cleaned rows."""
    result_pdf = result_df.toPandas()
    cleaned_pdf = run_sql(cleaned_rows_sql(asset), odd_dir).to_pandas()
    joined_pdf = result_pdf.merge(
        cleaned_pdf, on=["symbol", "date", "label"], validate="1:1"
    )
    assert len(joined_pdf) == len(result_pdf) == len(cleaned_pdf)
    return joined_pdf


def to_training_arrays(pdf: pd.DataFrame, asset=STOCK) -> tuple[np.ndarray, np.ndarray]:
    return pdf[list(asset.inputs)].to_numpy(), pdf.label.to_numpy()


@pytest.fixture(scope="module")
def stock_rows(odd_dir) -> tuple[np.ndarray, np.ndarray]:
    return to_training_arrays(run_sql(cleaned_rows_sql(STOCK), odd_dir).to_pandas())


def test_permutation_importance_matches_local_reference(spark, odd_dir, stock_rows):
    x, y = stock_rows
    sql = "SELECT nodes FROM model_runs WHERE name = 'StockDecisionTree' AND stage = 'Production' ORDER BY version DESC"
    nodes = {
        node.node_id: node
        for node in pd.DataFrame(run_sql(sql, odd_dir)["nodes"][0].as_py()).itertuples()
    }

    def compute_accuracy(inputs: np.ndarray) -> float:
        leaf_ids = brute_force.predict_leaf_ids(nodes, inputs, STOCK.inputs)
        return np.mean(
            np.array([nodes[leaf_id].probability > 0.5 for leaf_id in leaf_ids]) == y
        )

    rng = np.random.default_rng(0)
    for feature, baseline, importance in evaluation.permutation_importance(
        spark, odd_dir
    ).collect():
        permuted_inputs = [
            np.where(np.array(STOCK.inputs) == feature, rng.permutation(x), x)
            for _ in range(10)
        ]
        assert baseline == pytest.approx(compute_accuracy(x))
        assert importance == pytest.approx(
            baseline - np.mean(list(map(compute_accuracy, permuted_inputs))),
            abs=1 / math.sqrt(len(y)),
        )


def test_training_rejects_invalid_arguments_and_empty_data(store):
    for arguments in [
        ("FUTURE",),
        ("TOP_COIN", DECISION_TREE),
        ("STOCK", "FOREST"),
        ("STOCK", LOGISTIC, "None"),
    ]:
        with pytest.raises(InvalidArgumentError):
            train_model(store, *arguments)
    with pytest.raises(TrainingError):
        train_model(store, STOCK)
    assert store.live_paths() == []


def test_promote_moves_staging_version_to_production_unless_outdated(store, landed):
    stages = ["Staging", "Production", "Staging"]
    landed.add(
        MODEL_RUNS,
        [
            make_logistic_run(STOCK, version, stage)
            for version, stage in enumerate(stages, start=1)
        ],
    )
    assert promote(store, STOCK).version == 3
    with pytest.raises(InvalidArgumentError, match="newer version than 1"):
        promote(store, STOCK)
    assert collect_sorted_rows(store.read(MODEL_RUNS), "version", "stage") == [
        (1, "Staging"),
        (2, "Production"),
        (3, "Production"),
    ]
