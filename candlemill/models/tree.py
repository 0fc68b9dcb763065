"""A fitted decision tree model that supports scoring with trees of any size.

The top levels, which cover most trees entirely, are compiled into a single expression that needs no shuffle. Rows that
do not reach a leaf there are shuffled once to co-locate them with their subtree, regardless of its depth.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from candlemill.frames import create_local_df
from candlemill.functions.numbers import constant_literal
from candlemill.models.subtrees import traverse_subtrees, assign_subtrees
from candlemill.runtime import materialize_as_table

# Maximum number of nodes in the top levels. This covers at least 15 levels, so in a tree of depth 30 no subtree below
# them has more than 2 ** 17 nodes.
TOP_NODES = 2**15

_NODE_SCHEMA = "node_id int, feature string, threshold double, left_id int, right_id int, probability double, depth int"
_NODE_ENTRY_TYPE = "struct<id: int, probability: double, is_leaf: boolean, input: int, cut: double, low: int, high: int>"


class Node(NamedTuple):
    """A tree node. Rows go left if ``feature`` is at most ``threshold``. A leaf has only an id and a probability."""

    node_id: int
    feature: str | None
    threshold: float | None
    left_id: int | None
    right_id: int | None
    probability: float


@dataclass(frozen=True, eq=False)
class TreeModel:
    """A binary decision tree. ``nodes`` has the fields of :class:`Node` plus each node's ``depth``.

    Driver-side state is bounded: ``top`` holds the top levels, root first, and ``sizes`` holds the node count per
    depth and feature.
    """

    nodes: DataFrame
    top: Sequence[Node]
    sizes: Counter[tuple[int, str | None]]

    @classmethod
    def from_table(cls, nodes: DataFrame) -> "TreeModel | None":
        """Load a tree from a node table, or return None if it has no root. The table should be cheap to re-read."""
        sizes = Counter(
            {
                (depth, name): n
                for depth, name, n in nodes.groupBy("depth", "feature")
                .count()
                .collect()
            }
        )
        if not any(depth == 0 for depth, _ in sizes):
            return None
        top_rows = sorted(
            nodes.filter(f"depth <= {_get_top_depth(sizes)}")
            .select("depth", *Node._fields)
            .collect()
        )
        return cls(nodes, [Node(*row[1:]) for row in top_rows], sizes)

    @classmethod
    def from_nodes(cls, spark: SparkSession, nodes: Iterable[Node]) -> "TreeModel":
        """Build the tree rooted at node 0 from a node list, as stored in an externally written registry row."""
        nodes_by_id = {node.node_id: node for node in nodes}
        levels = [[nodes_by_id[0]]]
        while children := [
            nodes_by_id[i]
            for node in levels[-1]
            if node.feature
            for i in (node.left_id, node.right_id)
        ]:
            levels.append(children)
        node_depths = [
            (node, depth) for depth, level in enumerate(levels) for node in level
        ]
        nodes_df = create_local_df(
            spark, [(*node, depth) for node, depth in node_depths], _NODE_SCHEMA
        )
        sizes = Counter((depth, node.feature) for node, depth in node_depths)
        return cls(
            nodes_df,
            [node for level in levels[: _get_top_depth(sizes) + 1] for node in level],
            sizes,
        )

    @property
    def depth(self) -> int:
        return max(depth for depth, _ in self.sizes)

    @property
    def used_inputs(self) -> list[str]:
        return sorted({feature for _, feature in self.sizes if feature})

    def splits_on(self, name: str) -> int:
        return sum(
            count for (_, feature), count in self.sizes.items() if feature == name
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``leaf_id`` that each row reaches and that leaf's ``probability`` of label 1."""
        return self._route(df, with_path=False)

    def walk(self, df: DataFrame) -> DataFrame:
        """Score rows as in :meth:`score` and add ``path``, the ids of all nodes that each row visits."""
        return self._route(df, with_path=True)

    def _route(self, df: DataFrame, with_path: bool) -> DataFrame:
        passthrough_columns = [
            f"`{name}`"
            for name in df.columns
            if name not in ("leaf_id", "probability", "path")
        ]
        last_node = "element_at(_visited, -1)"
        routed = df.selectExpr(
            *passthrough_columns, f"{self._through_top(with_path)} AS _visited"
        ).selectExpr(
            *passthrough_columns,
            f"{last_node}.id AS leaf_id",
            f"{last_node}.probability AS probability",
            *(["_visited.id AS path"] if with_path else []),
            f"{last_node}.is_leaf AS _has_arrived",
        )
        if len(self.top) == self.sizes.total():
            return routed.drop("_has_arrived")
        routed = materialize_as_table(routed)
        scored, pending = (
            routed.filter(condition).drop("_has_arrived")
            for condition in ("_has_arrived", "NOT _has_arrived")
        )
        return scored.unionByName(
            traverse_subtrees(pending, self._subtrees, self.used_inputs)
        )

    def _through_top(self, with_path: bool) -> str:
        """Build SQL that traverses the top levels and returns either all visited nodes or only the last one.

        The nodes are stored in one array literal with one lookup per level, so code size is independent of the tree.
        """
        root, entries = self._literals
        feature_values = f"cast(array({', '.join(self.used_inputs)}) AS array<double>)"
        values_per_level = (
            f"array_repeat({feature_values}, {_get_top_depth(self.sizes)})"
        )

        def child_sql(node: str) -> str:
            return (
                f"{entries}[if(x[{node}.input] <= {node}.cut, {node}.low, {node}.high)]"
            )

        if not with_path:
            return f"array(aggregate({values_per_level}, {root}, (node, x) -> {child_sql('node')}))"
        extended_path = f"array_append(visited, {child_sql('element_at(visited, -1)')})"
        step = f"if(element_at(visited, -1).input IS NULL, visited, {extended_path})"
        return f"aggregate({values_per_level}, array({root}), (visited, x) -> {step})"

    @cached_property
    def _literals(self) -> tuple[str, str]:
        """SQL literals for the root and the array of top nodes. A node with no children there points to itself."""
        index_by_id = {node.node_id: index for index, node in enumerate(self.top)}
        inputs = self.used_inputs

        def to_entry(node: Node) -> dict:
            base_fields = {
                "id": node.node_id,
                "probability": node.probability,
                "is_leaf": not node.feature,
            }
            if not node.feature or node.left_id not in index_by_id:
                return base_fields | {"high": index_by_id[node.node_id]}
            split_fields = {"input": inputs.index(node.feature), "cut": node.threshold}
            return (
                base_fields
                | split_fields
                | {"low": index_by_id[node.left_id], "high": index_by_id[node.right_id]}
            )

        return constant_literal(
            to_entry(self.top[0]), _NODE_ENTRY_TYPE
        ), constant_literal(list(map(to_entry, self.top)), f"array<{_NODE_ENTRY_TYPE}>")

    @cached_property
    def _subtrees(self) -> DataFrame:
        return assign_subtrees(
            self.nodes.select(*Node._fields, "depth"),
            _get_top_depth(self.sizes),
            self.depth,
        )


def _get_top_depth(sizes: Counter[tuple[int, str | None]]) -> int:
    """Return the greatest depth at which the cumulative node count is at most ``TOP_NODES``."""
    nodes_per_level = Counter()
    for (depth, _), count in sizes.items():
        nodes_per_level[depth] += count
    return (
        sum(
            total <= TOP_NODES
            for total in accumulate(
                nodes_per_level[depth] for depth in sorted(nodes_per_level)
            )
        )
        - 1
    )
