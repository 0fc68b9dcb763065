"""Learn lexicons of words and stems that indicate toxic text, regardless of the corpus language."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.batches import group_values_by_row, split_batches
from candlemill.llm.voters import (
    ANY,
    RECURRING,
    LexiconVoter,
    TokenizedTexts,
    get_stem_marker,
)

LEARNT_LEXICONS = {
    "": "learnt words",
    ANY: "learnt stems",
    RECURRING: "learnt recurring stems",
}
# Cost of a false positive relative to a false negative.
_FALSE_POSITIVE_COST = 3

# Returns each text's probability of being toxic, given the texts and their labels (NaN if unlabelled).
PosteriorFn = Callable[[TokenizedTexts, np.ndarray], np.ndarray]


def term_counts(df: DataFrame, posterior_fn: PosteriorFn) -> DataFrame:
    """Return each ``term`` with its document frequency (``texts``) and expected number of ``toxic`` documents."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            texts = TokenizedTexts(batch["text"])
            # Use fixed-point thousandths so the result does not depend on summation order.
            scaled_probs = np.rint(
                1000
                * posterior_fn(texts, batch["label"].to_numpy(zero_copy_only=False))
            )
            for text_ids, term_ids, terms in texts.terms():
                sums = np.bincount(term_ids, scaled_probs[text_ids], len(terms)).astype(
                    np.int64
                )
                counts = np.bincount(term_ids, minlength=len(terms))
                yield pa.record_batch(
                    {"term": terms, "texts": counts, "toxic": sums}
                ).filter(counts > 0)

    partial_counts_df = df.mapInArrow(
        count_terms, "term string, texts long, toxic long"
    )
    return partial_counts_df.groupBy("term").agg(
        F.sum("texts").alias("texts"), (F.sum("toxic") / 1000).alias("toxic")
    )


def induce_lexicons(sample_df: DataFrame) -> list[LexiconVoter]:
    """Learn one lexicon voter per term type from a bounded sample with ``text`` and ``label`` columns.

    Many terms appear only in toxic texts by chance or because a toxic text was duplicated. Terms are therefore
    selected greedily, and each must cover at least two toxic texts that are not yet covered.
    """
    counts_df = term_counts(sample_df, lambda texts, labels: labels)
    precise_terms = (
        counts_df.filter("toxic >= 2 AND toxic >= 0.9 * texts")
        .selectExpr("term", "texts - toxic")
        .toArrow()
    )
    false_positives = dict(zip(*precise_terms.to_pydict().values(), strict=True))
    # Sort the most specific terms first, since ties in coverage go to the first candidate.
    candidates = sorted(
        false_positives,
        key=lambda t: (len(t) - len(get_stem_marker(t)), get_stem_marker(t) != ANY, t),
        reverse=True,
    )
    if not candidates:
        return []

    @F.arrow_udf("array<int>")
    def match_udf(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches(
            (pa.record_batch({"text": array}) for array in texts), "text"
        ):
            yield group_values_by_row(
                *TokenizedTexts(batch["text"]).find(candidates), len(batch)
            )

    matches = (
        sample_df.filter("label = 1")
        .select(match_udf("text").alias("terms"))
        .toArrow()["terms"]
        .combine_chunks()
    )
    text_ids = pc.list_parent_indices(matches).to_numpy()
    term_ids = matches.flatten().to_numpy()
    costs = _FALSE_POSITIVE_COST * np.array(
        [false_positives[term] for term in candidates]
    )
    selected = [
        candidates[index] for index in _greedy_set_cover(text_ids, term_ids, costs)
    ]
    lexicons = {
        name: tuple(t for t in selected if get_stem_marker(t) == marker)
        for marker, name in LEARNT_LEXICONS.items()
    }
    return [LexiconVoter(name, 0.9, terms) for name, terms in lexicons.items() if terms]


def _greedy_set_cover(
    text_ids: np.ndarray, term_ids: np.ndarray, costs: np.ndarray
) -> Iterator[int]:
    """Yield term indices by greedy set cover. A stem scores higher if it matches several distinct words in a text."""
    (text_ids, term_ids), variant_counts = np.unique(
        np.stack([text_ids, term_ids]), axis=1, return_counts=True
    )
    while len(term_ids):
        has_min_support = np.bincount(term_ids, minlength=len(costs)) >= 2
        gains = (
            np.bincount(term_ids, 1 + np.log(variant_counts), len(costs))
            * has_min_support
            - costs
        )
        if gains.max() <= 0:
            return
        yield (best_term_id := int(gains.round(6).argmax()))
        uncovered = ~np.isin(text_ids, text_ids[term_ids == best_term_id])
        text_ids = text_ids[uncovered]
        term_ids = term_ids[uncovered]
        variant_counts = variant_counts[uncovered]
