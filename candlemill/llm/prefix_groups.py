"""The filtering stage of the Jaccard join: compute prefixes, group equal prefixes and generate candidate pairs.

Order all shingles by ascending frequency. Two sets that meet a threshold t then share a shingle among the first
``size - ceil(t * size) + 1`` of each, their prefixes. Sets with the same size and prefix pass the same filters, so
they are filtered as one group (Bouros, Ge and Mamoulis, 2012). A shingle unique to one set can never match, so such
shingles are only counted, in ``own``. This lets near-duplicates that differ in them share a group.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.batches import group_values_by_row
from candlemill.llm.frames import prepare_lookup_table
from candlemill.llm.shingle_counts import (
    flatten_shingles,
    map_with_shingle_counts,
    shingle_row_indices,
)
from candlemill.operators.salting import join_pair_endpoints
from candlemill.runtime import materialize_as_table

# Size of the parity bitmap in 64-bit words. Each shared shingle flips one bit, so the Hamming distance between two
# bitmaps is a lower bound on the size of the sets' symmetric difference.
_PARITY_WORDS = 4
# Approximate rows per slice when comparing groups that share a prefix shingle, or sets within a group.
_SLICE_ROWS = 256


def shared_prefix_lengths(
    sets: pa.Table, counts: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return each set's prefix length minus the number of shingles unique to that set."""
    n_unique = np.bincount(shingle_row_indices(sets)[counts == 1], minlength=len(sets))
    return (
        sets["size"].to_numpy()
        * (1 - threshold).numerator
        // (1 - threshold).denominator
        + 1
        - n_unique
    )


def grouped_prefixes(
    sets: DataFrame, total_shingles: int, threshold: Fraction
) -> DataFrame:
    """Return the ``group`` and filter columns for each set that has a shared shingle in its prefix.

    ``shared`` lists the set's shared shingles by ascending frequency, and ``prefix`` lists those within the prefix.
    ``centrality`` is the number of sets containing the rarest one: among edited copies it is highest for the original.
    """

    def compute_filter_columns(block: pa.Table, counts: np.ndarray) -> pa.Table:
        lengths = shared_prefix_lengths(block, counts, threshold)
        rows = shingle_row_indices(block)
        hashes = flatten_shingles(block)
        shared = np.flatnonzero((counts > 1) & (lengths[rows] > 0))
        shared = shared[np.argsort(rows[shared] << 40 | counts[shared], kind="stable")]
        rows = (np.cumsum(lengths > 0) - 1)[rows[shared]]
        hashes = hashes[shared].view(np.int64)
        counts = counts[shared]
        members = block.select(["set_id", "size"]).filter(lengths > 0)
        parity = np.zeros(len(members) * _PARITY_WORDS, np.int64)
        np.bitwise_xor.at(
            parity,
            rows * _PARITY_WORDS + (hashes >> 6) % _PARITY_WORDS,
            1 << (hashes & 63),
        )
        columns = {
            "shared": group_values_by_row(rows, hashes, len(members)),
            "length": lengths[lengths > 0].astype(np.int32),
            "centrality": counts[np.diff(rows, prepend=-1) != 0],
            "parity": group_values_by_row(
                np.arange(len(parity)) // _PARITY_WORDS, parity, len(members)
            ),
        }
        return pa.table(
            {"set_id": members["set_id"], "size": members["size"]} | columns
        )

    schema = "set_id long, size long, shared array<long>, length int, centrality long, parity array<long>"
    members = map_with_shingle_counts(
        sets, total_shingles, compute_filter_columns, schema
    ).selectExpr(
        "* EXCEPT (length)",
        "size - size(shared) AS own",
        "slice(shared, 1, length) AS prefix",
    )
    return members.withColumn("group", F.xxhash64("size", "own", "prefix"))


def group_anchors(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return, for each ``group``, the two sets that its members are most likely to match.

    These are the group's own ``leader``, and its ``hub``: the leader of the most central group that shares a prefix
    shingle with it and passes the size and position filters.
    """
    sort_key = F.struct(
        (F.col("own") / F.col("size")).alias("oddness"),
        (-F.col("centrality")).alias("rim"),
        "set_id",
    )
    entries = _build_prefix_index(members, ["group"], F.min(sort_key).alias("leader"))
    hubs = prepare_lookup_table(
        entries.groupBy("shingle").agg(
            F.min(F.struct("leader", "size", "rest")).alias("hub")
        )
    )
    is_candidate = _meets_threshold(
        F.least("rest", "hub.rest"), F.col("size") + F.col("hub.size"), threshold
    )
    best_hub = F.min(
        F.when(is_candidate, F.col("hub.leader")).otherwise(F.col("leader"))
    )
    joined = entries.join(hubs, "shingle")
    return joined.groupBy("group").agg(
        F.min("leader.set_id").alias("leader"), best_hub["set_id"].alias("hub")
    )


def candidate_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all pairs (``set_id``, ``other_id``) with different ``cluster`` values that may meet the threshold.

    Pairs within a cluster are never generated, so the cost of a large component that is already known to be connected
    is linear in its size.
    """
    entries = _cross_cluster_entries(members, threshold)
    cell_key = F.struct("cluster", "group").alias("cell")
    fields = F.struct(
        cell_key, "size", "own", "rest", "all_set", "any_set", "in_largest"
    )
    probe_side = entries.filter("NOT in_largest").select(
        "shingle", _explode_slices(), fields.alias("a")
    )
    index_side = entries.select(
        "shingle",
        F.pmod(F.xxhash64(cell_key), "slices").alias("slice"),
        fields.alias("b"),
    )

    is_candidate = _meets_threshold(
        F.least("a.rest", "b.rest", _parity_overlap_bound()),
        F.expr("a.size + b.size"),
        threshold,
    )
    cell_pairs = (
        probe_side.join(index_side, ["shingle", "slice"])
        .filter(
            F.expr("b.in_largest OR a.cell.cluster < b.cell.cluster") & is_candidate
        )
        .selectExpr("a.cell", "b.cell AS other_cell")
        .distinct()
    )
    cell_members = members.select(cell_key, "set_id")
    set_pairs = cell_pairs.join(cell_members, "cell").join(
        cell_members.toDF("other_cell", "other_id"), "other_cell"
    )
    return set_pairs.select("set_id", "other_id")


def candidates_within_groups(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all pairs (``set_id``, ``other_id``) within the same ``group`` that may meet the threshold.

    Large groups are salted across multiple slices, and only pairs that pass the parity filter are emitted.
    """
    counts = members.groupBy("group").count().filter("count > 1")
    slice_counts = prepare_lookup_table(
        counts.select("group", F.ceil(F.col("count") / _SLICE_ROWS).alias("slices"))
    )
    entries = members.join(slice_counts, "group")
    fields = F.expr("struct(set_id, size, own, parity AS all_set, parity AS any_set)")
    probe_side = entries.select("group", _explode_slices(), fields.alias("a"))
    index_side = entries.select(
        "group", F.pmod("set_id", "slices").alias("slice"), fields.alias("b")
    )

    is_candidate = _meets_threshold(
        _parity_overlap_bound(), F.expr("a.size + b.size"), threshold
    )
    pairs = probe_side.join(index_side, ["group", "slice"]).filter(
        F.expr("a.set_id < b.set_id") & is_candidate
    )
    return pairs.selectExpr("a.set_id", "b.set_id AS other_id")


def verify_pairs(
    pairs: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the ``pairs`` that meet the threshold, with their exact Jaccard ``similarity``.

    One set, such as the hub of a large cluster, may appear in most pairs, so both joins are salted to handle the skew.
    """
    sets = members.select("set_id", "size", "shared")
    joined = join_pair_endpoints(
        pairs, {"set_id": "a", "other_id": "b"}, sets, "set_id"
    )
    overlap = F.size(F.array_intersect("a.shared", "b.shared")).cast("long")
    size_sum = F.expr("a.size + b.size")
    matches = joined.filter(_meets_threshold(overlap, size_sum, threshold))
    return matches.select(
        *pairs.columns, (overlap / (size_sum - overlap)).alias("similarity")
    )


def _meets_threshold(overlap: Column, size_sum: Column, threshold: Fraction) -> Column:
    """Check whether two sets with this overlap and size sum meet the Jaccard threshold, using integer arithmetic."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= size_sum * threshold.numerator
    )


def _explode_slices() -> Column:
    return F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice")


def _parity_overlap_bound() -> Column:
    """Return the parity bitmaps' upper bound on the overlap between any set of entry ``a`` and any of entry ``b``."""
    hamming_terms = (
        f"bit_count(a.all_set[{word}] & ~b.any_set[{word}] | b.all_set[{word}] & ~a.any_set[{word}])"
        for word in range(_PARITY_WORDS)
    )
    return F.expr(
        f"(a.size - a.own + b.size - b.own - {' - '.join(hamming_terms)}) div 2"
    )


def _build_prefix_index(
    members: DataFrame, keys: list[str], *extra_aggs: Column
) -> DataFrame:
    """Build an inverted index with one row per group and prefix shingle.

    ``rest`` counts the shingles from that position onward, which is an upper bound on the overlap.
    """
    base_aggs = [F.first(name).alias(name) for name in ("size", "own", "prefix")]
    groups = members.groupBy(keys).agg(*base_aggs, *extra_aggs)
    entries = groups.select("*", F.posexplode("prefix").alias("position", "shingle"))
    return entries.withColumn("rest", F.expr("size - own - position")).drop(
        "prefix", "position"
    )


def _cross_cluster_entries(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return index entries for shingles shared across clusters, pruning entries that cannot meet the threshold."""
    words = [F.col("parity")[word] for word in range(_PARITY_WORDS)]
    masks = F.array(*map(F.bit_and, words)).alias("all_set"), F.array(
        *map(F.bit_or, words)
    ).alias("any_set")
    entries = _build_prefix_index(members, ["cluster", "group"], *masks)
    by_cluster = entries.groupBy("shingle", "cluster").agg(
        F.count("*").alias("groups"),
        F.min("size").alias("size"),
        F.max("rest").alias("rest"),
    )
    by_shingle = by_cluster.groupBy("shingle").agg(
        F.count("*").alias("clusters"),
        F.max(F.struct("groups", "cluster"))["cluster"].alias("largest"),
        F.ceil(F.sum("groups") / _SLICE_ROWS).alias("slices"),
        F.min("size").alias("least_size"),
        F.max("rest").alias("most_rest"),
    )
    shared = entries.join(
        prepare_lookup_table(by_shingle.filter("clusters > 1")), "shingle"
    )
    candidates = shared.filter(
        _meets_threshold(
            F.least("rest", "most_rest"), F.expr("size + least_size"), threshold
        )
    )
    return materialize_as_table(
        candidates.selectExpr(
            *entries.columns, "slices", "cluster = largest AS in_largest"
        )
    )
