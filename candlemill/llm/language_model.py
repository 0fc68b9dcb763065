"""A table-backed naive Bayes model over hashed byte trigrams that supports any number of languages."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.frames import union_by_name
from candlemill.llm.batches import LETTER_BYTES, raw_bytes, split_batches, text_slices
from candlemill.llm.frames import sanitize_text
from candlemill.runtime import materialize_as_table

# Maximum number of languages a task holds in memory, at about 256 KB of weights each.
LANGUAGES_PER_BLOCK = 128
# ISO 639 code for an undetermined language.
UNDETERMINED = "und"
_BUCKETS = 1 << 16
# Multiplicative hashing constant: the odd number nearest to 2 ** 32 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B9
# Interpolation weight for smoothing each language's distribution towards the mean of all languages.
_SMOOTHING_WEIGHT = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, consisting of the sorted ``languages`` and a ``ratios`` table.

    The table has one row per observed ``lang`` and trigram ``bucket``. ``ratio`` is the bucket's relative frequency
    in that language divided by its mean relative frequency across all languages.
    """

    languages: tuple[str, ...]
    ratios: DataFrame

    def with_likelihoods(self, df: DataFrame) -> DataFrame:
        """Replace the non-null ``text`` column with ``likelihoods``, the full text's log-likelihood ratio per language.

        Text without letters scores all zeros. Each block of languages requires one pass over the texts.
        """
        blocks = list(batched(self.languages, LANGUAGES_PER_BLOCK))
        if len(blocks) == 1:
            return df.withColumn("likelihoods", self._evidence(blocks[0])).drop("text")
        indexed_df = materialize_as_table(
            df.withColumn("_row", F.monotonically_increasing_id())
        )
        scores_df = union_by_name(
            materialize_as_table(
                indexed_df.select(
                    "_row", F.lit(index).alias("block"), self._evidence(block)
                )
            )
            for index, block in enumerate(blocks)
        )
        likelihoods = F.expr(
            "flatten(sort_array(collect_list(struct(block, evidence))).evidence) AS likelihoods"
        )
        return (
            indexed_df.drop("text")
            .join(scores_df.groupBy("_row").agg(likelihoods), "_row")
            .drop("_row")
        )

    def _evidence(self, block: tuple[str, ...]) -> Column:
        log_ratios = self._log_ratios(block)

        def score_texts(texts: pa.Array) -> np.ndarray:
            buckets, offsets = _hash_trigrams(texts)
            sums = [
                np.add.reduceat(ratios[buckets], offsets[:-1], dtype=np.float64)
                for ratios in log_ratios
            ]
            # Each byte appears in three trigrams, so divide by 3 to avoid overcounting.
            return np.stack(sums, axis=1).ravel() / 3

        @F.arrow_udf("array<double>")
        def likelihoods_udf(texts: pa.Array) -> pa.Array:
            values = np.concatenate(
                [
                    [],
                    *(
                        score_texts(texts[row_slice])
                        for row_slice in text_slices(texts)
                    ),
                ]
            )
            return pa.ListArray.from_arrays(
                np.arange(len(texts) + 1, dtype=np.int32) * len(block), values
            )

        return likelihoods_udf("text").alias("evidence")

    def _log_ratios(self, block: tuple[str, ...]) -> np.ndarray:
        """Return smoothed log ratios, one row per language in ``block``. Buckets unseen in training score zero."""
        log_ratios = np.zeros((len(block), _BUCKETS + 1), np.float32)
        log_ratios[
            :, self.ratios.select("bucket").distinct().toArrow()["bucket"].to_numpy()
        ] = np.log(_SMOOTHING_WEIGHT)
        block_ratios = self.ratios.filter(F.col("lang").isin(*block)).toArrow()
        indices = (
            pc.index_in(block_ratios["lang"], pa.array(block)).to_numpy(),
            block_ratios["bucket"].to_numpy(),
        )
        log_ratios[indices] = np.log(
            _SMOOTHING_WEIGHT
            + (1 - _SMOOTHING_WEIGHT) * block_ratios["ratio"].to_numpy()
        )
        return log_ratios


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a model by counting ``text`` trigrams per ``lang``. Only language names are collected to the driver.

    Rows with a null in either column are dropped. If none remain, the model's only language is ``UNDETERMINED``.
    """
    max_buffered_languages = LANGUAGES_PER_BLOCK // 2

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lang_counts: dict[str, np.ndarray] = {}
        for batch in split_batches(batches, "text"):
            for language in pc.unique(batch["lang"]).to_pylist():
                buckets, _ = _hash_trigrams(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                )
                lang_counts[language] = lang_counts.pop(language, 0) + np.bincount(
                    buckets, minlength=_BUCKETS + 1
                )
                if len(lang_counts) > max_buffered_languages:
                    lru_language = next(iter(lang_counts))
                    yield _counts_to_batch(lru_language, lang_counts.pop(lru_language))
        yield from map(_counts_to_batch, lang_counts, lang_counts.values())

    labelled_df = docs.dropna(subset=["lang", "text"]).select(
        *(sanitize_text(c).alias(c) for c in ("lang", "text"))
    )
    partial_counts_df = labelled_df.mapInArrow(
        count_trigrams, "lang string, bucket long, n long"
    )
    counts_df = materialize_as_table(
        partial_counts_df.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    )
    languages = tuple(
        sorted(row.lang for row in counts_df.select("lang").distinct().collect())
    )
    freq_df = counts_df.filter(f"bucket < {_BUCKETS}").selectExpr(
        "*", "n / sum(n) OVER (PARTITION BY lang) AS share"
    )
    ratio = f"{len(languages)} * share / sum(share) OVER (PARTITION BY bucket) AS ratio"
    return LanguageModel(
        languages or (UNDETERMINED,),
        materialize_as_table(freq_df.selectExpr("lang", "bucket", ratio)),
    )


def _counts_to_batch(language: str, counts: np.ndarray) -> pa.RecordBatch:
    buckets = np.flatnonzero(counts)
    return pa.record_batch(
        {
            "lang": pa.repeat(language, len(buckets)),
            "bucket": buckets,
            "n": counts[buckets],
        }
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each trigram's hash bucket and each text's offsets. Trigrams without letters use a reserved bucket."""
    data, offsets = raw_bytes(
        pc.binary_join_element_wise("  ", texts.cast(pa.string()), "")
    )
    letters = np.pad(LETTER_BYTES[data], (0, 2), constant_values=ord(" ")).astype(
        np.uint32
    )
    codes = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    return (
        np.where(
            codes == int.from_bytes(b"   "), _BUCKETS, codes * _HASH_MULTIPLIER >> 16
        ),
        offsets,
    )
