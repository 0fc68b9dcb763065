"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.frames import prepare_lookup_table
from candlemill.runtime import materialize_as_table


def connected_components(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``node`` and ``root``, the smallest node in its component, for every non-root node in the graph.

    The number of edges never grows, and the number of steps is logarithmic in the component size.
    """
    oriented_edges = edges_df.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    edges = materialize_as_table(oriented_edges.filter("node != root").distinct())
    steps = cycle((_large_star, _small_star))
    while not _is_star_forest(edges):
        edges = materialize_as_table(next(steps)(edges).distinct())
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return prepare_lookup_table(
        edges.groupBy(F.col("node").alias("centre")).agg(F.min("root").alias("lowest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = edges.join(
        _min_neighbours(edges), F.col("root") == F.col("centre"), "left"
    )
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    joined = edges.join(_min_neighbours(edges), F.col("node") == F.col("centre"))
    return joined.selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, is_larger)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("is_larger").alias("is_larger")
    )
    return degrees.filter("is_larger AND degree > 1").isEmpty()
