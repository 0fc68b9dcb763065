"""Exact top-k inner-product search using the threshold algorithm (Fagin, Lotem and Naor, 2001).

Candidates are partitioned into blocks by descending norm. Within a block they are sorted along every dimension, and
the sorted lists are scanned from their highest-scoring ends until no unseen vector can beat a query's k-th result.

The threshold carries across blocks. Blocks are searched in stages, starting with just the first, and a query is sent
only to blocks whose norms are large enough to reach its current k-th score. Pruning works best when norms vary widely
and few dimensions dominate the scores; with equal-norm, high-dimensional vectors it is close to a full scan.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.errors import InvalidArgumentError
from candlemill.frames import create_local_df, union_by_name
from candlemill.operators.running_totals import with_running_totals
from candlemill.runtime import materialize_as_table

_LONG_MAX = 2**63 - 1
_NO_SCORE = -(2**63)
# Number of queries that share one scan of the sorted lists.
_QUERY_BATCH_SIZE = 128
# Factor by which the cumulative number of searched blocks grows with each stage.
_STAGE_GROWTH = 64
# Norms are doubles, so a query's minimum required norm is lowered by this fraction to allow for rounding error.
_ROUNDING_TOLERANCE = 1e-9


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite value."""
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    skip_own_id: bool = True,
    query_block: int = 4096,
    candidate_block: int = 8192,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for up to ``k`` top candidates per query.

    Both inputs need ``vec_id`` and ``vector``, an array of integers; other columns are ignored. Ties are broken by the
    smaller id. Rows with a null id, vector or component are dropped. Duplicate ids are resolved by keeping the smallest
    vector. Shorter vectors are zero-padded, and scores that overflow 64 bits are clamped.
    The result is empty if either input is empty.
    """
    if min(k, query_block, candidate_block) < 1:
        raise InvalidArgumentError("k and the block sizes must be at least 1")
    query_df = _prepare_vectors(queries)
    candidate_df = _assign_blocks_by_norm(_prepare_vectors(candidates), candidate_block)
    n_blocks = math.ceil(candidate_df.count() / candidate_block)

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile.sort_by("vec_id"), k, skip_own_id)

    rank = (
        F.row_number()
        .over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        .alias("rank")
    )
    results = create_local_df(
        queries.sparkSession, [], "query_id long, rank int, vec_id long, score long"
    )
    start = 0
    stop = 1
    while start < n_blocks:
        thresholds = results.filter(F.col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS threshold"
        )
        stage_candidates = candidate_df.filter(f"block >= {start} AND block < {stop}")
        tiles = promising_tiles(
            query_df.join(thresholds, "vec_id", "left"),
            stage_candidates,
            start,
            query_block,
        )
        matches = tiles.groupBy("across", "block").applyInArrow(
            search, "query_id long, vec_id long, score long"
        )
        ranked = union_by_name([results, matches]).select(
            "query_id", rank, "vec_id", "score"
        )
        results = materialize_as_table(ranked.filter(F.col("rank") <= k))
        start = stop
        stop = stop * _STAGE_GROWTH
    return results


def promising_tiles(
    queries: DataFrame, candidates: DataFrame, first_block: int, query_block: int
) -> DataFrame:
    """Return the queries and candidates of each tile (keyed by ``across`` and ``block``) that could improve a result.

    A score is bounded by the product of the two norms, so a query's ``threshold`` implies a minimum candidate norm.
    Sorting these minimums together with the blocks' maximum norms gives the number of blocks each query must search,
    starting at ``first_block``, and the number of queries per block. Nothing else is replicated or shuffled.
    """
    min_norm = f"if(threshold > 0, threshold / norm * {1 - _ROUNDING_TOLERANCE}D, 0D)"
    query_bounds = queries.selectExpr(
        "*",
        f"struct({min_norm} AS norm, 0 AS kind, vec_id AS id) AS place",
        "1 AS queries",
    )
    max_norms = candidates.groupBy("block").agg(
        F.expr("struct(max(norm) AS norm, 1 AS kind, block AS id) AS place")
    )
    bounds = union_by_name(
        [query_bounds, max_norms.withColumn("blocks", F.lit(1))]
    ).fillna(0, ["queries", "blocks"])
    cumulative = materialize_as_table(
        with_running_totals(bounds, [], "place", ["queries", "blocks"])
    )

    block_ids = f"explode(sequence({first_block}L, {first_block} + blocks_total - blocks_before - 1)) AS block"
    query_rows = cumulative.filter(
        "queries = 1 AND blocks_before < blocks_total"
    ).selectExpr(
        "vec_id",
        "vector",
        "true AS is_query",
        "threshold",
        f"queries_before div {query_block} AS across",
        block_ids,
    )
    query_counts = cumulative.filter("blocks = 1 AND queries_before > 0").select(
        "block", "queries_before"
    )
    replicas = (
        f"explode(sequence(0L, (queries_before - 1) div {query_block})) AS across"
    )
    candidate_rows = candidates.join(query_counts, "block").selectExpr(
        "vec_id", "vector", "false AS is_query", "block", replicas
    )
    return union_by_name([query_rows, candidate_rows])


class SortedLists:
    """A block of vectors, with row indices sorted in ascending order along each dimension."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.rows = np.argsort(vectors, axis=0)
        self.values = np.take_along_axis(vectors, self.rows, axis=0)

    def search(
        self,
        queries: np.ndarray,
        excluded: np.ndarray,
        k: int,
        thresholds: np.ndarray | int = _NO_SCORE,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return each query's top rows and scores, omitting its ``excluded`` row, and the number of rows scanned.

        Rows that score below a query's threshold from other blocks may be pruned.
        """
        n_rows = len(self.vectors)
        rows = np.zeros((len(queries), k), np.int64)
        scores = np.full((len(queries), k), _NO_SCORE)
        seen = np.zeros(n_rows, bool)
        active = np.arange(len(queries))
        depth = 0
        while active.size and not seen.all():
            weights = queries[active]
            next_depth = min(2 * depth + 1, n_rows)
            next_seen = seen.copy()
            next_seen[
                self.rows[
                    n_rows - next_depth : n_rows - depth, (weights > 0).any(axis=0)
                ]
            ] = True
            next_seen[self.rows[depth:next_depth, (weights <= 0).any(axis=0)]] = True
            new_rows = np.flatnonzero(next_seen & ~seen)
            seen = next_seen
            depth = next_depth

            products = _as_longs(weights @ self.vectors[new_rows].T)
            products[excluded[active, None] == new_rows] = _NO_SCORE
            candidate_rows = np.hstack(
                [rows[active], np.broadcast_to(new_rows, products.shape)]
            )
            rows[active], scores[active] = _select_top_k(
                candidate_rows, np.hstack([scores[active], products]), k
            )

            bound = np.maximum(
                weights * self.values[depth - 1], weights * self.values[n_rows - depth]
            ).sum(axis=1)
            # An unseen vector that ties the k-th score could still win the tie-break on id.
            active = active[
                np.maximum(scores[:, -1], thresholds)[active] <= _as_longs(bound)
            ]
        return rows, scores, int(seen.sum())


def _prepare_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``vector`` and ``norm`` for valid rows, deduplicated by id."""
    valid_df = df.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    vector = F.min(F.col("vector").cast("array<long>")).alias("vector")
    deduplicated = valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        vector
    )
    return deduplicated.selectExpr(
        "*", "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x)) AS norm"
    )


def _assign_blocks_by_norm(vectors: DataFrame, block_size: int) -> DataFrame:
    """Add a ``block`` index, assigned in order of descending norm."""
    keyed = vectors.selectExpr(
        "*", "struct(-norm AS shortness, vec_id) AS place", "1 AS rows"
    )
    ranked = with_running_totals(keyed, [], "place", ["rows"])
    return materialize_as_table(
        ranked.selectExpr(*vectors.columns, f"rows_before div {block_size} AS block")
    )


def _search_tile(tile: pa.Table, k: int, skip_own_id: bool) -> pa.Table:
    ids = tile["vec_id"].to_numpy()
    is_query = tile["is_query"].to_numpy()
    vectors = _to_matrix(tile["vector"])
    query_ids = ids[is_query]
    queries = vectors[is_query]
    candidate_ids = ids[~is_query]
    index = SortedLists(vectors[~is_query])
    excluded = np.where(
        skip_own_id & np.isin(query_ids, candidate_ids),
        np.searchsorted(candidate_ids, query_ids),
        -1,
    )
    thresholds = tile["threshold"].fill_null(_NO_SCORE + 1).to_numpy()[is_query]
    rows, scores = np.empty((2, len(queries), k), np.int64)
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        rows[batch], scores[batch], _ = index.search(
            queries[batch], excluded[batch], k, thresholds[batch]
        )
    hits = np.nonzero(scores >= thresholds[:, None])
    return pa.table(
        {
            "query_id": query_ids[hits[0]],
            "vec_id": candidate_ids[rows[hits]],
            "score": scores[hits],
        }
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Stack the vectors as rows, using doubles if all inner products stay exact and Python integers otherwise."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    max_abs = max(int(matrix.max()), -int(matrix.min()))
    return matrix.astype(np.float64 if matrix.shape[1] * max_abs**2 < 2**53 else object)


def _as_longs(scores: np.ndarray) -> np.ndarray:
    return (
        scores.clip(-_LONG_MAX, _LONG_MAX) if scores.dtype == object else scores
    ).astype(np.int64)


def _select_top_k(
    rows: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` ``rows`` and ``scores`` by descending score, breaking ties by the smaller row."""
    query_indices, column_indices = np.nonzero(
        scores >= np.partition(scores, -k, axis=1)[:, [-k]]
    )
    rows = rows[query_indices, column_indices]
    scores = scores[query_indices, column_indices]
    starts = np.flatnonzero(np.diff(query_indices, prepend=-1))
    top_indices = np.lexsort((rows, ~scores, query_indices))[
        starts[:, None] + np.arange(k)
    ]
    return rows[top_indices], scores[top_indices]
