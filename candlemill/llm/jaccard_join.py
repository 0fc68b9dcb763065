"""An exact self-join of documents on the Jaccard similarity of their word shingles, using grouped prefix filtering.

Identical shingle sets are deduplicated. Sets are grouped by size and prefix, pairs of groups are filtered, and the
members of the remaining pairs are compared shingle by shingle. Shingles and sets are identified by 64-bit hashes.

In all functions, a null, empty or blank text has no shingles and matches nothing. Every row counts as a document,
even if its id is duplicated or null, and columns other than ``doc_id`` and ``text`` do not affect matching.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.errors import InvalidArgumentError
from candlemill.frames import broadcast_if_small
from candlemill.llm.components import connected_components
from candlemill.llm.frames import (
    join_null_safe,
    prepare_lookup_table,
    unnest_columns,
    nest_columns,
)
from candlemill.llm.prefix_groups import (
    candidate_pairs,
    candidates_within_groups,
    group_anchors,
    grouped_prefixes,
    shared_prefix_lengths,
    verify_pairs,
)
from candlemill.llm.shingle_counts import map_with_shingle_counts
from candlemill.llm.shingles import shingle_sets
from candlemill.runtime import materialize_as_table

# How many shingles to probe when looking for those unique to a set, as a multiple of its prefix length.
_PROBED_PREFIXES = 1.75


@dataclass(frozen=True)
class _Corpus:
    """``rows`` maps each document to its set, and ``members`` holds the candidate sets with their groups."""

    threshold: Fraction
    rows: DataFrame
    members: DataFrame


def similarity_components(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Two documents share an edge if their sets of ``width``-word shingles have a similarity of at least ``threshold``.
    Each set is first compared with its group's two anchors, which merges most related near-duplicates into one
    cluster. Every candidate pair across clusters is then verified, so no edge that affects connectivity is missed.
    """
    corpus = _prepare_corpus(docs, width, threshold)
    members = corpus.members
    min_similarity = corpus.threshold

    anchors = members.join(
        prepare_lookup_table(group_anchors(members, min_similarity)), "group"
    )
    anchor_pairs = anchors.select(
        "set_id",
        F.posexplode(F.array_distinct(F.array("hub", "leader"))).alias(
            "turn", "other_id"
        ),
    )
    anchor_edges = materialize_as_table(
        verify_pairs(
            anchor_pairs.filter("set_id != other_id"), members, min_similarity
        ).drop("similarity")
    )
    clusters = anchor_edges.groupBy("set_id").agg(
        F.min_by("other_id", "turn").alias("cluster")
    )
    clustered = members.join(clusters, "set_id", "left").withColumn(
        "cluster", F.coalesce("cluster", "set_id")
    )
    cross_edges = verify_pairs(
        candidate_pairs(materialize_as_table(clustered.drop("shared")), min_similarity),
        members,
        min_similarity,
    )

    edges = anchor_edges.select("set_id", "other_id").union(
        cross_edges.select("set_id", "other_id")
    )
    return _assign_component_ids(
        corpus.rows,
        connected_components(edges, "set_id", "other_id").toDF("set_id", "root"),
    )


def similar_pairs(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets, and the mapping from documents to sets.

    The first DataFrame has ``set_id``, ``other_id`` and ``similarity``, with one row per pair. The second has
    ``doc_id``, ``set_id`` and ``size`` for every input row. A cluster of n distinct near-duplicates can produce
    n * (n - 1) / 2 pairs; use :func:`similarity_components` if only the clusters are needed.
    """
    corpus = _prepare_corpus(docs, width, threshold)
    inter_group = candidate_pairs(
        corpus.members.withColumn("cluster", F.col("group")), corpus.threshold
    )
    intra_group = candidates_within_groups(corpus.members, corpus.threshold)
    return (
        verify_pairs(
            inter_group.unionByName(intra_group), corpus.members, corpus.threshold
        ),
        corpus.rows,
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each component, preserving all columns.

    If several rows share that id, one is kept per distinct text.
    """
    components = similarity_components(docs, width, threshold)
    id_stats = components.groupBy("doc_id").agg(
        F.count("*").alias("rows"),
        F.max(F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("stays"),
    )
    ids_to_dedupe = prepare_lookup_table(id_stats.filter("rows > 1 OR NOT stays"))
    nested_df = nest_columns(docs, doc_id=F.col("doc_id"), text_hash=F.xxhash64("text"))
    deduped_df = join_null_safe(nested_df, ids_to_dedupe, ["doc_id"], "left_anti")
    repeated_ids = ids_to_dedupe.filter("stays")
    if not repeated_ids.isEmpty():
        deduped_df = deduped_df.union(
            join_null_safe(nested_df, repeated_ids, ["doc_id"], "semi").dropDuplicates(
                ["doc_id", "text_hash"]
            )
        )
    return unnest_columns(deduped_df)


def _prepare_corpus(docs: DataFrame, width: int, threshold: float) -> _Corpus:
    if width < 1 or not 0 < threshold <= 1:
        raise InvalidArgumentError(
            "shingles need at least one word, and the threshold must lie above 0 and at most at 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    probe_fraction = min(1.0, _PROBED_PREFIXES * (1 - min_similarity))
    probes = materialize_as_table(shingle_sets(docs, width, probe_fraction))
    candidates = materialize_as_table(
        _find_candidate_sets(
            probes,
            int(probe_fraction * _count_sets_and_shingles(probes)[1]),
            min_similarity,
        )
    )
    num_sets, total_shingles = _count_sets_and_shingles(candidates)
    texts = join_null_safe(
        docs.select("doc_id", "text"),
        broadcast_if_small(candidates, num_sets),
        ["doc_id"],
        "semi",
    )
    members = grouped_prefixes(
        shingle_sets(texts, width).drop("doc_id"), total_shingles, min_similarity
    )
    return _Corpus(
        min_similarity, probes.drop("shingles"), materialize_as_table(members)
    )


def _count_sets_and_shingles(sets: DataFrame) -> tuple[int, int]:
    return sets.selectExpr("count(*)", "coalesce(sum(size), 0)").first()


def _find_candidate_sets(
    probes: DataFrame, total_shingles: int, threshold: Fraction
) -> DataFrame:
    """Return ``doc_id`` and ``size`` of one document per set, pruning sets whose prefix provably has no shared shingle.

    Most documents have far more unshared shingles than fit in a prefix, and counting a fixed slice of the hash range
    across all documents is enough to prove it. Sets that are not pruned here are counted in full later.
    """

    def filter_candidates(block: pa.Table, counts: np.ndarray) -> pa.Table:
        return block.select(["doc_id", "size"]).filter(
            shared_prefix_lengths(block, counts, threshold) > 0
        )

    return map_with_shingle_counts(
        probes.filter("size > 0"),
        total_shingles,
        filter_candidates,
        "doc_id long, size long",
    )


def _assign_component_ids(doc_sets: DataFrame, roots: DataFrame) -> DataFrame:
    """Assign each row the smallest document id among the sets that share its set's ``root``."""
    sets = (
        doc_sets.filter("size > 0")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("rows"))
    )
    set_roots = sets.join(roots, "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id")
    )
    components = set_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.sum("rows").alias("members")
    )
    labels = set_roots.join(
        prepare_lookup_table(components.filter("members > 1")), "root"
    ).select("set_id", "component_id")
    labelled_df = doc_sets.join(prepare_lookup_table(labels), "set_id", "left")
    return labelled_df.selectExpr(
        "doc_id", "size AS n_shingles", "coalesce(component_id, doc_id) AS component_id"
    )
