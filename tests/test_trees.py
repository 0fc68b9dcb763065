import re

import numpy as np
import pytest
from candlemill.models import registry, tree
from candlemill.models.tree import Node, TreeModel
from candlemill.operators import salting
from tests.samples import make_labelled_df, make_noisy_dataset, collect_sorted_rows


def make_leaf(node_id: int, probability: float) -> Node:
    return Node(node_id, None, None, None, None, probability)


@pytest.fixture
def two_splits(spark) -> TreeModel:
    nodes = (
        make_leaf(7, 0.9),
        Node(3, "x1", 0.5, 9, 7, 0.6),
        make_leaf(5, 0.1),
        Node(0, "x0", 0.5, 5, 3, 0.5),
        make_leaf(9, 0.5),
    )
    return TreeModel.from_nodes(spark, nodes)


def make_low_cardinality_dataset(n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Build a dataset with few, evenly spaced feature values so that binning preserves every split threshold."""
    x, y = make_noisy_dataset(n_rows, 3)
    return (x.argsort(axis=0).argsort(axis=0) * 40 // n_rows).astype(float), y


def predict_probabilities(spark, model: TreeModel, x: np.ndarray) -> list[float]:
    scored_df = model.score(
        make_labelled_df(spark, x, np.zeros(len(x)), place=np.arange(len(x)))
    )
    return [
        probability
        for _, probability in collect_sorted_rows(scored_df, "place", "probability")
    ]


def test_value_equal_to_threshold_goes_to_left_child(spark, two_splits):
    df = make_labelled_df(
        spark, np.array([[0.5, 1.0], [0.6, 0.5], [0.6, 0.6]]), np.zeros(3)
    )
    assert collect_sorted_rows(
        two_splits.score(df), "symbol", "leaf_id", "probability"
    ) == [
        ("S0", 5, 0.1),
        ("S1", 9, 0.5),
        ("S2", 7, 0.9),
    ]
    assert (
        collect_sorted_rows(
            TreeModel.from_nodes(spark, [make_leaf(0, 0.3)]).score(df),
            "leaf_id",
            "probability",
        )
        == [(0, 0.3)] * 3
    )


def test_tree_too_large_to_broadcast_is_stored_reloaded_and_scored(
    spark, store, two_splits
):
    """Use a binary search tree with 262,143 splits that maps integer n to a leaf with probability n / 2 ** 18."""
    nodes_df = (
        spark.range(2**19 - 1)
        .selectExpr(
            "int(id) AS node_id",
            "length(bin(id + 1)) - 1 AS depth",
            "id + 1 - shiftleft(1, depth) AS place",
        )
        .selectExpr(
            "node_id",
            "depth",
            "if(depth < 18, 'x0', null) AS feature",
            "if(depth < 18, (place + 0.5D) * shiftleft(1, 18 - depth) - 1, null) AS threshold",
            "if(depth < 18, 2 * node_id + 1, null) AS left_id",
            "if(depth < 18, 2 * node_id + 2, null) AS right_id",
            "place / shiftleft(1, depth) AS probability",
        )
    )
    registry.register(
        store, "tree", "Production", TreeModel.from_table(nodes_df), ["x0"], {}
    )
    paths = [path for path in store.live_paths() if "tree_nodes" in path]
    assert (
        registry.register(
            store, "tree", "Staging", two_splits, ["x0", "x1"], {}
        ).model.depth
        == 2
    )
    assert set(paths) < set(store.live_paths())

    model = registry.get_current_version(store.reopen(), "tree", "Production").model
    x = np.array([0.0, 1.0, 131_071.0, 131_072.0, 200_001.0, 2**18 - 1])
    assert model.splits_on("x0") == 2**18 - 1
    assert predict_probabilities(spark, model, x[:, None]) == (x / 2**18).tolist()


def random_tree(x: np.ndarray, depth: int) -> list[Node]:
    """Build an unbalanced tree with random node IDs whose root split sends a third of the rows to a single leaf."""
    rng, nodes = np.random.default_rng(depth), []
    node_ids = iter((rng.permutation(10_000) + 1).tolist())

    def build_subtree(node_id: int, rows: np.ndarray, level: int) -> None:
        if level == depth or len(rows) < 2:
            nodes.append(make_leaf(node_id, rng.random()))
            return
        column = int(rng.integers(x.shape[1]))
        left_id = next(node_ids)
        right_id = next(node_ids)
        threshold = float(
            np.quantile(rows[:, column], 0.1 if level else 1 / 3, method="lower")
        )
        nodes.append(Node(node_id, f"x{column}", threshold, left_id, right_id, 0.5))
        build_subtree(
            left_id,
            rows[rows[:, column] <= threshold] if level else rows[:1],
            level + 1,
        )
        build_subtree(right_id, rows[rows[:, column] > threshold], level + 1)

    build_subtree(0, x, 0)
    return nodes


@pytest.mark.parametrize("depth", [4, 30])
def test_rows_are_cogrouped_with_subtrees_in_one_shuffle_at_any_depth(
    spark, monkeypatch, capsys, depth
):
    x = np.random.default_rng(0).random((600, 3))
    nodes_by_id = {node.node_id: node for node in random_tree(x, depth)}
    x[:5, 0], x[400:] = np.nan, 1.0

    def traverse_tree(row_index: int) -> tuple:
        path = [0]
        while (node := nodes_by_id[path[-1]]).feature:
            path.append(
                node.left_id
                if x[row_index, int(node.feature[1:])] <= node.threshold
                else node.right_id
            )
        return row_index, node.node_id, node.probability, path

    df = make_labelled_df(spark, x, np.zeros(len(x)), place=np.arange(len(x)))
    expected = list(map(traverse_tree, range(len(x))))
    monkeypatch.setattr(salting, "ROWS_PER_SALT", 50)
    for top_nodes, expected_shuffles in [(tree.TOP_NODES, 0), (9, 2)]:
        monkeypatch.setattr(tree, "TOP_NODES", top_nodes)
        model = TreeModel.from_nodes(spark, nodes_by_id.values())
        scored_df = model.score(df)
        scored_df.explain()
        plan = capsys.readouterr().out
        # One shuffle for rows not yet at a leaf and one for the nodes. Rows already at a leaf precede both in the union.
        assert (
            model.depth == depth
            and len(re.findall(r"Exchange hashpartitioning\(.*_salt", plan))
            == expected_shuffles
        )
        assert "Exchange" not in plan.partition("FlatMapCoGroups")[0]
        assert collect_sorted_rows(scored_df, "place", "leaf_id", "probability") == [
            row[:3] for row in expected
        ]
        assert (
            collect_sorted_rows(
                model.walk(df), "place", "leaf_id", "probability", "path"
            )
            == expected
        )
