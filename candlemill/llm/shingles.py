"""Sets of word shingles, as sorted arrays of 64-bit hashes."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from candlemill.llm.batches import (
    from_bytes,
    group_values_by_row,
    raw_bytes,
    split_batches,
)
from candlemill.llm.frames import sanitize_text
from candlemill.operators.salting import join_lookup
from candlemill.runtime import materialize_as_table

# Multiplicative hashing constant: the odd number nearest to 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Words of up to this many bytes use vectorized hashing, eight bytes at a time; longer ones are hashed individually.
_SHORT_WORD_BYTES = 32


def shingle_sets(
    docs: DataFrame, width: int, sample_fraction: float = 1.0
) -> DataFrame:
    """Return ``doc_id``, ``set_id``, ``size`` and ``shingles`` for each row.

    Text is split on ASCII whitespace, with A to Z lowercased. Its shingle set holds the distinct n-grams of ``width``
    words; a shorter text yields a single shingle, and a text with no words yields none. ``set_id`` and ``size`` are the
    hash and size of the full set, while ``shingles`` keeps only the lowest ``sample_fraction`` of the hash range.
    """

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            rows, hashes = _distinct_shingles(batch["text"], width)
            offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
            set_ids = np.array(
                [
                    xxh3_64_intdigest(hashes[a:b].tobytes())
                    for a, b in pairwise(offsets)
                ],
                np.uint64,
            )
            is_sampled = hashes >> 32 < int(sample_fraction * 2**32)
            shingles = group_values_by_row(
                rows[is_sampled], hashes[is_sampled].view(np.int64), len(batch)
            )
            columns = [
                batch["doc_id"],
                set_ids.view(np.int64),
                np.diff(offsets),
                shingles,
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "set_id", "size", "shingles"]
            )

    texts = docs.select(
        docs["doc_id"].cast("long"), sanitize_text("text").alias("text")
    )
    return texts.mapInArrow(
        compute_shingles, "doc_id long, set_id long, size long, shingles array<long>"
    )


def filter_similar_pairs(
    docs: DataFrame, pairs: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Keep the id pairs (``one``, ``other``) whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Rows with the same id must have the same text. Parity sketches of one or two bits per shingle prune most dissimilar
    pairs, with no false negatives. Full sets are materialized and shuffled only for the remaining candidates.
    """
    min_jaccard = Fraction(str(threshold))

    def meets_threshold(overlap: str, union: str) -> str:
        return f"{overlap} > 0 AND {min_jaccard.denominator}L * ({overlap}) >= {min_jaccard.numerator}L * ({union})"

    def join_both_sides(df: DataFrame, lookup: DataFrame) -> DataFrame:
        for side in ("one", "other"):
            df = join_lookup(df, lookup.toDF(side, f"of_{side}"), [side])
        return df

    @F.arrow_udf("long")
    def sketch_distance(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(_min_symmetric_difference, left.to_pylist(), right.to_pylist()),
            pa.int64(),
        )

    sketched = join_both_sides(
        pairs, materialize_as_table(_build_parity_sketches(docs, width).distinct())
    )
    min_diff = F.greatest(
        F.expr("abs(of_one.size - of_other.size)"),
        sketch_distance("of_one.parity", "of_other.parity"),
    )
    bounded = sketched.select(
        "one",
        "other",
        F.expr("of_one.size + of_other.size AS sizes"),
        min_diff.alias("gap"),
    )
    candidates = materialize_as_table(
        bounded.filter(meets_threshold("sizes - gap", "sizes + gap")).select(
            "one", "other"
        )
    )
    candidate_ids = materialize_as_table(
        candidates.selectExpr("explode(array(one, other)) AS doc_id").distinct()
    )
    texts = join_lookup(
        docs.select("doc_id", "text"), candidate_ids, ["doc_id"]
    ).dropDuplicates(["doc_id"])
    sets = join_both_sides(
        candidates,
        materialize_as_table(shingle_sets(texts, width).select("doc_id", "shingles")),
    )
    # Counting inside a generator blocks predicate pushdown, so each pair's intersection is computed only once.
    overlaps = sets.selectExpr(
        "*", "explode(array(size(array_intersect(of_one, of_other)))) AS common"
    )
    return overlaps.filter(
        meets_threshold("common", "size(of_one) + size(of_other) - common")
    ).select("one", "other")


def _build_parity_sketches(docs: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id`` and ``sketch``: the set's ``size`` and the count ``parity`` of each of 2 ** n hash buckets."""

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            rows, hashes = _distinct_shingles(batch["text"], width)
            sizes = np.bincount(rows, minlength=len(batch))
            n_buckets = 1 << np.ceil(np.log2(np.maximum(sizes, 64))).astype(np.int64)
            offsets = np.append(0, np.cumsum(n_buckets))
            counts = np.bincount(
                offsets[rows] + hashes.view(np.int64) % n_buckets[rows],
                minlength=offsets[-1],
            )
            parity = from_bytes(np.packbits(counts & 1), offsets // 8).cast(pa.binary())
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "size": sizes, "parity": parity}
            )

    texts = docs.select(
        docs["doc_id"].cast("long"), sanitize_text("text").alias("text")
    )
    sketches = texts.mapInArrow(
        compute_sketches, "doc_id long, size long, parity binary"
    )
    return sketches.select("doc_id", F.struct("size", "parity").alias("sketch"))


def _min_symmetric_difference(one: bytes, other: bytes) -> int:
    """Return a lower bound on the size of two sets' symmetric difference: the number of buckets differing in parity."""
    chunks = np.frombuffer(one + other, np.uint8).reshape(-1, min(len(one), len(other)))
    return int(np.bitwise_count(np.bitwise_xor.reduce(chunks)).sum())


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values ^= values >> 32
        values *= _HASH_MULTIPLIER
    return values ^ values >> 29


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every word, in text order."""
    data, offsets = raw_bytes(
        pc.binary_join_element_wise(
            pc.ascii_lower(texts).cast(pa.string()), " " * 8, ""
        )
    )
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    starts, stops = (
        np.flatnonzero(np.diff(is_space, prepend=True)).reshape(-1, 2).T.copy()
    )
    windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths, pending = stops - starts, slice(None)
    hashes = lengths.view(np.uint64) * _HASH_MULTIPLIER
    for byte_offset in range(0, _SHORT_WORD_BYTES, 8):
        excess_bits = np.maximum(8 * (byte_offset + 8 - lengths[pending]), 0).view(
            np.uint64
        )
        hashes[pending] = _mix_hashes(
            hashes[pending] + (windows[starts[pending] + byte_offset] << excess_bits)
        )
        pending = np.flatnonzero(lengths > byte_offset + 8)
    for word_index in pending:
        hashes[word_index] = xxh3_64_intdigest(
            data[starts[word_index] : stops[word_index]].tobytes()
        )
    return (
        np.repeat(
            np.arange(len(texts), dtype=np.int32),
            np.diff(np.searchsorted(starts, offsets)),
        ),
        hashes,
    )


def _distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each text's distinct shingles, sorted by row and then by hash."""
    rows, word_hashes = hash_words(texts)
    n_words = len(word_hashes)
    padded_rows = np.pad(rows, (0, width), constant_values=-1)
    padded_hashes = np.pad(word_hashes, (0, width))
    hashes = np.zeros(n_words, np.uint64)
    for offset in range(width):
        hashes += padded_hashes[offset : offset + n_words] * (
            padded_rows[offset : offset + n_words] == rows
        )
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 29
    complete_or_first = (padded_rows[width - 1 : width - 1 + n_words] == rows) | (
        np.diff(rows, prepend=-1) != 0
    )
    rows = rows[complete_or_first]
    hashes = hashes[complete_or_first]
    for start, stop in pairwise(np.searchsorted(rows, np.arange(len(texts) + 1))):
        hashes[start:stop].sort()
    is_first_occurrence = np.ones(len(rows), bool)
    is_first_occurrence[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return rows[is_first_occurrence], hashes[is_first_occurrence]
