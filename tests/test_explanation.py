"""Tests for feature attribution. All models and feature rows are synthetic."""

import numpy as np
import pytest

from candlemill.assets import DECISION_TREE, STOCK
from candlemill.jobs.explanation import explain_corrections, explain_signals
from candlemill.models import tree
from candlemill.models.attribution import compute_feature_contributions
from candlemill.models.logistic import LogisticModel, Term
from candlemill.models.tree import Node, TreeModel
from candlemill.operators import salting
from candlemill.sources.tables import MODEL_RUNS, SCORE_REVISIONS, WATCH_TARGETS
from tests.samples import (
    NOON,
    input_names,
    key,
    make_labelled_df,
    make_logistic_run,
    collect_sorted_rows,
)

X = np.random.default_rng(0).normal(size=(120, 3))


def collect_attributions(spark, model) -> list[dict]:
    return (
        compute_feature_contributions(
            model, make_labelled_df(spark, X, np.zeros(len(X))), input_names(X)
        )
        .toArrow()
        .to_pylist()
    )


def test_logistic_contributions_sum_to_log_odds(spark):
    for row in collect_attributions(
        spark,
        LogisticModel(-0.5, (Term("x2", 1.0, 2.0, 3.0), Term("x0", 0.0, 1.0, -1.0))),
    ):
        assert row["contributions"] == pytest.approx(
            [-row["x0"], 0, 1.5 * (row["x2"] - 1)]
        )
        assert row["probability"] == pytest.approx(
            1 / (1 + np.exp(-row["baseline"] - sum(row["contributions"])))
        )


@pytest.mark.parametrize(
    "is_large", [False, True], ids=["one expression", "salted subtrees"]
)
def test_tree_contributions_match_reference_traversal(spark, monkeypatch, is_large):
    if is_large:
        monkeypatch.setattr(tree, "TOP_NODES", 3)
        monkeypatch.setattr(salting, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(salting, "ROWS_PER_SALT", 10)
    rng = np.random.default_rng(1)
    nodes = [
        Node(n, f"x{n % 2}", rng.normal(0, 0.5), 2 * n + 1, 2 * n + 2, rng.random())
        for n in range(15)
    ]
    nodes += [Node(n, None, None, None, None, rng.random()) for n in range(15, 31)]
    rows = collect_attributions(spark, TreeModel.from_nodes(spark, nodes))
    assert len(rows) == len(X)
    for row in rows:
        node = nodes[0]
        expected_contributions = dict.fromkeys(input_names(X), 0.0)
        while node.feature:
            child = nodes[
                node.left_id if row[node.feature] <= node.threshold else node.right_id
            ]
            expected_contributions[node.feature] += child.probability - node.probability
            node = child
        assert (row["baseline"], row["probability"]) == (
            nodes[0].probability,
            node.probability,
        )
        assert row["contributions"] == pytest.approx(
            list(expected_contributions.values())
        )


def test_tree_without_splits_has_zero_contributions(spark):
    rows = collect_attributions(
        spark, TreeModel.from_nodes(spark, [Node(0, None, None, None, None, 0.25)])
    )
    assert [(row["baseline"], row["contributions"]) for row in rows] == [
        (0.25, [0, 0, 0])
    ] * len(X)


def test_explain_signals_ranks_top_contributor_first_even_if_value_is_missing(
    store, landed
):
    base_row = dict.fromkeys(STOCK.inputs, 1.0) | {"date": key(0)}
    overrides_by_symbol = {
        "LOW": {"macd": -99.0},
        "GAP": {"adx": np.nan},
        "QUIET": {},
        "INACTIVE": {"macd": -99.0},
    }
    landed.add(
        STOCK.features,
        [
            base_row | overrides | {"symbol": symbol}
            for symbol, overrides in overrides_by_symbol.items()
        ],
    )
    landed.add(
        WATCH_TARGETS,
        [
            (symbol, STOCK.code, int(symbol != "INACTIVE"))
            for symbol in overrides_by_symbol
        ],
    )
    landed.add(MODEL_RUNS, [make_logistic_run(STOCK, 1, "Production", coef=-1.0)])
    explanations_df = explain_signals(store, STOCK)
    assert explanations_df.count() == 2 * len(STOCK.inputs)
    assert collect_sorted_rows(
        explanations_df.filter("rank <= 2"),
        "symbol",
        "rank",
        "feature",
        "value",
        "contribution",
    ) == [
        ("GAP", 1, "adx", None, pytest.approx(5e9)),
        ("GAP", 2, "ma26_ma50_ratio", 1.0, 0.0),
        ("LOW", 1, "macd", -99.0, 5.0),
        ("LOW", 2, "adx", 1.0, 0.0),
    ]
    assert collect_sorted_rows(
        explain_signals(store, STOCK, [key(0)], missing="skip").filter("rank = 1"),
        "symbol",
    ) == [("LOW",)]
    assert explain_signals(store, STOCK, [key(1)]).isEmpty()


def test_tree_correction_is_attributed_only_to_changed_feature(store, landed):
    """The new ``macd`` routes the row to a split on ``adx``, which drives most of the score shift but is unchanged."""
    nodes = [Node(0, "macd", 0.0, 1, 2, 0.5), Node(2, "adx", 0.0, 3, 4, 0.625)]
    nodes += [
        Node(leaf_id, None, None, None, None, probability)
        for leaf_id, probability in [(1, 0.375), (3, 0.0), (4, 1.0)]
    ]
    model_name = STOCK.models[DECISION_TREE]
    revised_inputs = [1.0] * len(STOCK.inputs)
    original_inputs = [-1.0 if feature == "macd" else 1.0 for feature in STOCK.inputs]
    landed.add(
        MODEL_RUNS,
        [
            (
                "run",
                model_name,
                3,
                "Archived",
                NOON,
                None,
                None,
                None,
                [node._asdict() for node in nodes],
            )
        ],
    )
    landed.add(
        SCORE_REVISIONS,
        [("BARE", key(0), 1, False, 0.375)],
        without=SCORE_REVISIONS.optional,
    )
    landed.add(
        SCORE_REVISIONS,
        [("A", key(0), 1, False, 0.375, model_name, 3, original_inputs)],
    )
    landed.add(
        SCORE_REVISIONS,
        [
            (symbol, key(0), 2, True, 1.0, model_name, 3, revised_inputs)
            for symbol in ("A", "BARE")
        ],
    )
    assert collect_sorted_rows(
        explain_corrections(store, key(0), key(0)),
        "symbol",
        "cause",
        "feature",
        "value",
        "shift",
    ) == [
        ("A", "inputs", "macd", 1.0, 0.25),
        ("BARE", None, None, None, None),
    ]
