"""Sample documents that resemble a target corpus using importance resampling (Xie et al., 2023).

Both corpora are represented as hashed word n-gram counts. Each hash bucket gets the log ratio of its two smoothed
probabilities, and a document's weight is the mean log ratio of its n-grams. Taking the top weights after adding Gumbel
noise samples without replacement, in proportion to ``exp(weight)``. Log ratios, weights and noise are fixed-point
integers (thousandths), so sums are exact and the sample is reproducible.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.errors import InvalidArgumentError
from candlemill.frames import union_by_name
from candlemill.llm.batches import split_batches
from candlemill.llm.frames import (
    seeded_digest,
    unnest_columns,
    sanitize_text,
    nest_columns,
)
from candlemill.llm.hashed_ngrams import TokenizedTexts
from candlemill.llm.quickselect import rank_smallest_k
from candlemill.operators.salting import join_lookup
from candlemill.runtime import materialize_as_table

_FIXED_POINT_SCALE = 1000


@dataclass(frozen=True)
class NgramFeatures:
    """Hashed features for all n-grams of 1 to ``longest`` words, repeats included, using CRC-32 modulo ``buckets``."""

    longest: int = 2
    buckets: int = 10_000

    def __post_init__(self):
        if min(self.longest, self.buckets) < 1:
            raise InvalidArgumentError(
                "the run length and the number of buckets must be at least 1"
            )

    def count(self, docs: DataFrame) -> np.ndarray:
        """Count the n-grams per bucket over the full texts. Each task pre-aggregates to one count per bucket."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(self.buckets, np.int64)
            for batch in split_batches(batches, "text"):
                for _, checksums in TokenizedTexts(batch["text"]).runs(self.longest):
                    counts += np.bincount(
                        checksums % self.buckets, minlength=self.buckets
                    )
            yield pa.record_batch(
                {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
            )

        partial = docs.select(sanitize_text("text").alias("text")).mapInArrow(
            count_partition, "bucket long, count long"
        )
        buckets, sums = partial.groupBy("bucket").sum("count").toArrow().columns
        totals = np.zeros(self.buckets, np.int64)
        totals[buckets.to_numpy()] = sums.to_numpy()
        return totals

    def gains(self, docs: DataFrame, target: DataFrame) -> np.ndarray:
        """Return each bucket's floored log probability ratio of ``target`` to ``docs``, with add-one smoothing."""
        source_counts = self.count(docs) + 1
        target_counts = self.count(target) + 1
        ratios = (
            target_counts
            * float(source_counts.sum())
            / (source_counts * float(target_counts.sum()))
        )
        return np.array(
            [math.floor(_FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios]
        )

    def weigh(self, docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_features`` and ``weight`` (floored mean log ratio, 0 if no features)."""

        def compute_weights(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, "text"):
                words, (counts, sums) = TokenizedTexts(batch["text"]), np.zeros(
                    (2, len(batch)), np.int64
                )
                for rows, checksums in words.runs(self.longest):
                    counts += np.bincount(rows, minlength=len(batch))
                    np.add.at(sums, rows, log_ratios[checksums % self.buckets])
                columns = [
                    batch["doc_id"],
                    words.counts,
                    counts,
                    sums // np.maximum(counts, 1),
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", "n_words", "n_features", "weight"]
                )

        texts = docs.select(
            F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
        )
        return texts.mapInArrow(
            compute_weights, "doc_id long, n_words long, n_features long, weight long"
        )


BIGRAM_FEATURES = NgramFeatures()


def importance_resample(
    docs: DataFrame,
    target: DataFrame,
    share: float,
    min_words: int = 0,
    seed: int = 0,
    features: NgramFeatures = BIGRAM_FEATURES,
) -> DataFrame:
    """Return ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for every row of ``docs``.

    Among rows with at least ``min_words`` words, the top-scoring fraction ``share`` is sampled, rounded down to whole
    rows. Sampled rows are ranked from 1, with ties broken by the smaller id. All other rows have a null rank.

    Reads only ``doc_id`` and ``text`` from ``docs``, and only ``text`` from ``target``. Null text is treated as empty
    and has weight 0. An empty target gives a uniform target distribution, and empty ``docs`` return no rows. Duplicate
    rows are counted separately and get equal scores and consecutive ranks. Null ids sort first.
    """
    if not 0 <= share <= 1:
        raise InvalidArgumentError(f"cannot draw a share of {share}")
    weighted = features.weigh(docs, features.gains(docs, target))
    scored = weighted.withColumn("score", F.col("weight") + _gumbel_noise(seed))
    sort_keys = (
        (-F.col("score")).alias("shortfall"),
        "doc_id",
        "n_features",
        F.monotonically_increasing_id().alias("copy"),
    )
    keyed = materialize_as_table(scored.withColumn("key", F.struct(*sort_keys)))
    eligible = keyed.filter(f"n_words >= {min_words}")
    too_short = keyed.filter(f"n_words < {min_words}")
    ranked = rank_smallest_k(
        eligible, math.floor(Fraction(str(share)) * eligible.count())
    )
    return union_by_name([ranked, too_short]).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def select_sampled_documents(docs: DataFrame, resampled: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose id was ranked by :func:`importance_resample`, with that id's best ``rank``."""
    join_key = F.struct(F.col("doc_id").cast("long").alias("doc_id"))
    sampled = (
        resampled.filter("rank IS NOT NULL")
        .groupBy(join_key.alias("document"))
        .agg(F.min("rank").alias("rank"))
    )
    joined = join_lookup(
        nest_columns(docs, document=join_key),
        materialize_as_table(sampled),
        ["document"],
    )
    return unnest_columns(joined, rank=F.col("rank"))


def _gumbel_noise(seed: int) -> Column:
    bits = F.conv(F.substring(seeded_digest(seed, "doc_id"), 1, 8), 16, 10).cast("long")
    return F.floor(-_FIXED_POINT_SCALE * F.log(-F.log((bits + 0.5) / 2**32)))
