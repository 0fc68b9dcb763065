"""Partition the lower levels of a large tree into subtrees and cogroup them with rows for scoring."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from candlemill.operators.salting import SALT_COLUMN, salted
from candlemill.runtime import materialize_as_table


def assign_subtrees(nodes: DataFrame, root_depth: int, max_depth: int) -> DataFrame:
    """Return nodes at ``root_depth`` or deeper, with ``subtree`` set to their ancestor at that depth, or their own id.

    Uses pointer jumping: each node initially points to its parent, and each self-join doubles the distance.
    """
    lower_df = nodes.filter(f"depth >= {root_depth}")
    roots = lower_df.filter(f"depth = {root_depth}").selectExpr(
        "node_id", "node_id AS subtree"
    )
    pointers = roots.union(
        lower_df.filter("feature IS NOT NULL").selectExpr(
            "stack(2, left_id, right_id)", "node_id"
        )
    )
    for _ in range((max_depth - root_depth - 1).bit_length()):
        ancestors = pointers.join(pointers.toDF("subtree", "above"), "subtree")
        pointers = materialize_as_table(
            ancestors.selectExpr("node_id", "above AS subtree")
        )
    return materialize_as_table(lower_df.join(pointers, "node_id").drop("depth"))


def traverse_subtrees(
    df: DataFrame, subtrees: DataFrame, inputs: Sequence[str]
) -> DataFrame:
    """Route rows from the subtree root in ``leaf_id`` to their leaf, extending ``path`` if present.

    Skewed subtrees are replicated across as many salts as needed to keep each group's size bounded.
    """
    root_ids = df.select("leaf_id").distinct()
    matched_subtrees = subtrees.withColumnRenamed("subtree", "leaf_id").join(
        root_ids, "leaf_id", "left_semi"
    )
    salted_df, nodes = salted(df, matched_subtrees, ["leaf_id"])

    def traverse(group: pa.Table, subtree: pa.Table) -> pa.Table:
        return _route_to_leaves(
            group.drop_columns(SALT_COLUMN), subtree.sort_by("node_id"), inputs
        )

    return (
        salted_df.groupBy("leaf_id", SALT_COLUMN)
        .cogroup(nodes.groupBy("leaf_id", SALT_COLUMN))
        .applyInArrow(traverse, df.schema)
    )


def _route_to_leaves(
    rows: pa.Table, nodes: pa.Table, inputs: Sequence[str]
) -> pa.Table:
    ids = nodes["node_id"].to_numpy()
    thresholds = nodes["threshold"].to_numpy()
    feature_idx = (
        pc.index_in(nodes["feature"], pa.array(inputs)).fill_null(-1).to_numpy()
    )
    left, right = (
        np.searchsorted(ids, nodes[side].fill_null(0).to_numpy())
        for side in ("left_id", "right_id")
    )
    values = np.column_stack(
        [rows[name].cast(pa.float64(), safe=False).to_numpy() for name in inputs]
    )

    current_idx = np.searchsorted(ids, rows["leaf_id"].to_numpy())
    steps = []
    while (active := np.flatnonzero(feature_idx[current_idx] >= 0)).size:
        node = current_idx[active]
        current_idx[active] = np.where(
            values[active, feature_idx[node]] <= thresholds[node],
            left[node],
            right[node],
        )
        steps.append((active, ids[current_idx[active]]))

    results = {
        "leaf_id": ids[current_idx],
        "probability": nodes["probability"].take(current_idx),
    }
    if "path" in rows.column_names:
        results["path"] = _extend_paths(rows["path"].combine_chunks(), steps)
    return pa.table({name: results.get(name, rows[name]) for name in rows.column_names})


def _extend_paths(
    paths: pa.ListArray, steps: Sequence[tuple[np.ndarray, np.ndarray]]
) -> pa.ListArray:
    """Append traversal steps to the decision paths. Each step holds row indices and the node ids those rows reached."""
    existing_steps = (
        pc.list_parent_indices(paths).to_numpy(),
        paths.flatten().to_numpy(),
    )
    row_indices, node_ids = map(
        np.concatenate, zip(existing_steps, *steps, strict=True)
    )
    end_offsets = np.cumsum(np.bincount(row_indices, minlength=len(paths)))
    return pa.ListArray.from_arrays(
        np.append(0, end_offsets), node_ids[np.argsort(row_indices, kind="stable")]
    )
