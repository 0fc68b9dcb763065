"""Exact k-means on integer vectors, using a zone map to prune most distance computations.

The vectors are shuffled into blocks once. Each iteration then reads the blocks and shuffles only each task's partial
sums per cluster. All arithmetic uses integers, so the result does not depend on how the rows are partitioned.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.errors import InvalidArgumentError
from candlemill.frames import create_local_df
from candlemill.llm.frames import seeded_digest
from candlemill.llm.zone_maps import read_blocks, build_zone_map
from candlemill.runtime import materialize_as_table

_LONG_MAX = 2**63 - 1


class ClusteringResult(NamedTuple):
    """The result of :func:`cluster_vectors`.

    ``members`` has each vector's ``vec_id``, ``cluster`` and squared ``distance``. ``clusters`` has each ``cluster``
    with its ``centroid``, ``size`` and ``inertia`` (sum of squared distances). ``inertia`` is the total over all clusters.
    """

    members: DataFrame
    clusters: DataFrame
    inertia: int


def cluster_vectors(
    vectors: DataFrame,
    dimensions: int,
    k: int,
    rounds: int,
    seed: int = 0,
    block_rows: int = 256,
) -> ClusteringResult:
    """Run k-means on rows of ``vec_id`` and ``vector`` (an integer array). Other columns are ignored.

    The initial centroids are the ``k`` vectors with the lowest SHA-256 of ``<seed>:<vec_id>``, or all vectors if there
    are fewer. Each iteration assigns every vector to its nearest centroid, breaking ties by lowest cluster id, and
    updates each non-empty cluster's centroid to its floored mean. A final assignment follows the last iteration.

    Vectors that are null, contain a null or do not have length ``dimensions`` are dropped; if none remain, both
    DataFrames are empty. Duplicate rows and rows with a null id are all counted and returned. Distances are compared
    exactly at any magnitude, but reported distances and their sums are capped at the maximum 64-bit integer.
    """
    if min(dimensions, k, block_rows) < 1 or rounds < 0:
        raise InvalidArgumentError(
            "dimensions, k and block_rows must be at least 1, and rounds at least 0"
        )
    valid_vectors = _filter_valid_vectors(vectors, dimensions)
    initial_rows = (
        valid_vectors.orderBy(seeded_digest(seed, "vec_id"), "vector")
        .limit(k)
        .collect()
    )
    centroids = np.array([row.vector for row in initial_rows], np.int64).reshape(
        -1, dimensions
    )
    return _run_kmeans(
        build_zone_map(valid_vectors, dimensions, block_rows), centroids, rounds
    )


def continue_clustering(
    vectors: DataFrame, clusters: DataFrame, rounds: int = 0, block_rows: int = 256
) -> ClusteringResult:
    """Like :func:`cluster_vectors`, but warm-start from the ``clusters`` of a previous result, preserving their ids.

    With ``rounds=0``, this assigns new vectors to the existing clusters. Resuming on the same vectors gives exactly the
    result of a single run with that many more iterations. With no vectors, every cluster is empty and keeps its centroid.
    """
    if block_rows < 1 or rounds < 0:
        raise InvalidArgumentError(
            "block_rows must be at least 1, and rounds at least 0"
        )
    existing = (
        clusters.select("cluster", "centroid").toArrow().sort_by("cluster").to_pydict()
    )
    lengths = {
        len(centroid) if centroid and None not in centroid else 0
        for centroid in existing["centroid"]
    }
    if (
        existing["cluster"] != list(range(len(existing["cluster"])))
        or len(lengths) != 1
        or 0 in lengths
    ):
        raise InvalidArgumentError(
            "the clusters must be numbered 0, 1, ... and have complete centroids of one length"
        )
    centroids, (dimensions,) = np.array(existing["centroid"], np.int64), lengths
    return _run_kmeans(
        build_zone_map(
            _filter_valid_vectors(vectors, dimensions), dimensions, block_rows
        ),
        centroids,
        rounds,
    )


def assign_clusters(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return the ``vec_id``, nearest ``cluster`` and squared ``distance`` for every vector in a zone map."""

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches):
            cluster_ids, distances = block.nearest(centroids)
            columns = [
                block.ids,
                cluster_ids.astype(np.int32),
                np.minimum(distances, _LONG_MAX).astype(np.int64),
            ]
            yield pa.record_batch(columns, names=["vec_id", "cluster", "distance"])

    return blocks.mapInArrow(
        assign_partition, "vec_id long, cluster int, distance long"
    )


def _filter_valid_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    valid_vectors = vectors.filter(
        f"size(vector) = {dimensions} AND forall(vector, x -> x IS NOT NULL)"
    )
    return materialize_as_table(
        valid_vectors.select(
            F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
        )
    )


def _run_kmeans(
    blocks: DataFrame, centroids: np.ndarray, rounds: int
) -> ClusteringResult:
    for _ in range(rounds):
        centroids, previous = _update_centroids(blocks, centroids), centroids
        if np.array_equal(centroids, previous):
            break
    return _summarize_clusters(
        materialize_as_table(assign_clusters(blocks, centroids)), centroids
    )


def _update_centroids(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(len(centroids), np.int64)
        totals = np.zeros(centroids.shape, object)
        for block in read_blocks(batches):
            block_cluster_ids, counts, sums = block.sums(block.nearest(centroids)[0])
            sizes[block_cluster_ids] += counts
            totals[block_cluster_ids] += sums
        cluster_ids, axes = np.nonzero(np.broadcast_to(sizes[:, None], totals.shape))
        columns = [
            cluster_ids,
            axes,
            sizes[cluster_ids],
            pa.array(totals[cluster_ids, axes].tolist(), pa.decimal128(38)),
        ]
        yield pa.record_batch(columns, names=["cluster", "axis", "size", "total"])

    partial_sums = blocks.mapInArrow(
        aggregate_partition, "cluster long, axis long, size long, total decimal(38, 0)"
    )
    cluster_sums = partial_sums.groupBy("cluster", "axis").agg(
        F.sum("size").alias("size"), F.sum("total").alias("total")
    )
    means = cluster_sums.selectExpr(
        "cluster", "axis", "(total - pmod(total, size)) div size"
    ).toArrow()
    cluster_ids, axes, values = (column.to_numpy() for column in means.columns)
    new_centroids = centroids.copy()
    new_centroids[cluster_ids, axes] = values
    return new_centroids


def _summarize_clusters(members: DataFrame, centroids: np.ndarray) -> ClusteringResult:
    totals = members.groupBy("cluster").agg(
        F.count("*"), F.sum(F.col("distance").cast("decimal(38, 0)"))
    )
    stats = {
        cluster: (size, min(int(inertia), _LONG_MAX))
        for cluster, size, inertia in totals.collect()
    }
    rows = [
        (cluster_id, centroid, *stats.get(cluster_id, (0, 0)))
        for cluster_id, centroid in enumerate(centroids.tolist())
    ]
    clusters = create_local_df(
        members.sparkSession,
        rows,
        "cluster int, centroid array<long>, size long, inertia long",
    )
    return ClusteringResult(
        members, clusters, min(sum(inertia for _, inertia in stats.values()), _LONG_MAX)
    )
