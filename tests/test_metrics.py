import numpy as np
import pyarrow as pa
import pytest

from candlemill.assets import ASSET_CLASSES, STOCK
from candlemill.models import evaluation
from candlemill.plans.evaluation import roc_auc_approx
from candlemill.plans.evaluation_sql import EXACT_VERSION_ROC_AUC
from candlemill.sources.tables import MODEL_RUNS, TRADE_LABELS
from tests import brute_force
from tests.compare import run_sql
from tests.samples import make_logistic_run, collect_sorted_rows

SCORED_SCHEMA = "model string, label int, probability double"


@pytest.fixture(scope="module")
def score_shapes(spark):
    """Return spread, mostly tied, saturated and near-constant scores for the same labels, with their ROC AUCs."""
    rng = np.random.default_rng(0)
    labels = (rng.random(1500) < 0.3).astype(np.int32)
    z = rng.normal(size=len(labels)) + labels
    logits_by_model = {
        "spread": z,
        "tied": np.sign(z),
        "saturated": z * 1e3,
        "crowded": 0.001 + z * 1e-9,
    }
    scores = {
        name: (1 + np.tanh(logits / 2)) / 2 for name, logits in logits_by_model.items()
    }
    score_tables = [
        pa.table({"model": [name] * len(z), "label": labels, "probability": p})
        for name, p in scores.items()
    ]
    expected_aucs = {name: brute_force.roc_auc(labels, p) for name, p in scores.items()}
    return spark.createDataFrame(pa.concat_tables(score_tables)), expected_aucs


def test_model_without_labelled_rows_is_still_reported(store, landed):
    landed.add(
        MODEL_RUNS,
        [
            make_logistic_run(STOCK, 1, "Staging"),
            make_logistic_run(STOCK, 2, "Staging"),
        ],
    )
    inputs = (
        store.read(MODEL_RUNS),
        store.read(TRADE_LABELS),
        {asset: store.read(asset.features) for asset in ASSET_CLASSES},
    )
    assert (
        collect_sorted_rows(
            evaluation.compute_stage_confusion_matrices(*inputs), "version", "n"
        )
        == [(2, 0)] * 4
    )
    assert collect_sorted_rows(
        evaluation.compute_version_metrics(*inputs), "version", "n", "f1"
    ) == [(1, 0, 0), (2, 0, 0)]
    assert collect_sorted_rows(
        evaluation.compute_version_roc_auc(*inputs).drop("name")
    ) == [(1, 0, 0, None), (2, 0, 0, None)]


def test_approximate_roc_auc_of_registered_models_is_within_tolerance(spark, odd_dir):
    exact_rows = sorted(
        tuple(row.values())
        for row in run_sql(EXACT_VERSION_ROC_AUC, odd_dir).to_pylist()
    )
    assert collect_sorted_rows(roc_auc_approx(spark, odd_dir)) == [
        (*row[:-1], pytest.approx(row[-1], abs=0.005)) for row in exact_rows
    ]
