"""Score texts for toxicity with a linear classifier trained by weak supervision.

1. Lexicon and regex voters (labeling functions) are applied to every document. In addition to the built-in voters,
   lexicons are induced from any available labels, which extends the method to other languages.
2. A generative label model, fitted to the votes on all documents, estimates voter accuracies and correlations and
   assigns each document a probability of being toxic.
3. Terms associated with a high probability across all documents become the features of a logistic classifier, which
   is trained on those probabilities. This lets it learn terms that no voter covers.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.errors import InvalidArgumentError
from candlemill.frames import create_local_df
from candlemill.llm.batches import (
    count_pairs,
    group_values_by_row,
    split_batches,
    text_slices,
)
from candlemill.llm.frames import (
    bounded_sample,
    prepare_lookup_table,
    sample_by_hash,
    sanitize_text,
)
from candlemill.llm.label_model import (
    LabelModel,
    count_vote_patterns,
    fit_label_model,
    sigmoid,
)
from candlemill.llm.lexicons import PosteriorFn, induce_lexicons, term_counts
from candlemill.llm.optimize import minimize
from candlemill.llm.term_filter import SLOTS, TermFilter
from candlemill.llm.voters import (
    BUILT_IN_VOTERS,
    TokenizedTexts,
    Voter,
    build_vote_matrix,
)

_PENALTY = 0.1
_MAX_ITERATIONS = 200
_AUGMENTATION_WEIGHT = 0.25
# A term becomes a feature if the toxic fraction of its texts is at least three standard errors above this threshold.
_MIN_PRECISION = 0.4


@dataclass(frozen=True)
class ToxicityFeatures:
    """The classifier's binary features: the slots of the ``terms`` in a text and the ``rules`` that flag it."""

    terms: TermFilter
    rules: tuple[Voter, ...]

    def __len__(self) -> int:
        return SLOTS + len(self.rules)

    def of(self, texts: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (row index, feature index) pairs for the features present in each text."""
        (term_rows, term_slots), (rule_rows, rule_indices) = texts.look_up(
            self.terms.slots
        ), np.nonzero(build_vote_matrix(self.rules, texts))
        return count_pairs(
            np.append(term_rows, rule_rows), np.append(term_slots, rule_indices + SLOTS)
        )[:2]


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic classifier, with the voters and label model used to train it."""

    features: ToxicityFeatures
    weights: np.ndarray
    intercept: float
    voters: tuple[Voter, ...]
    label_model: LabelModel

    def score(self, column: str = "text") -> Column:
        """Return the toxicity probability of each full text. Null and empty texts are scored as having no features."""

        def predict_proba(texts: pa.Array) -> np.ndarray:
            row_indices, feature_indices = self.features.of(TokenizedTexts(texts))
            return sigmoid(
                self.intercept
                + np.bincount(row_indices, self.weights[feature_indices], len(texts))
            )

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [
                        [],
                        *(
                            predict_proba(texts[row_slice])
                            for row_slice in text_slices(texts)
                        ),
                    ]
                )
            )

        return toxicity(sanitize_text(column))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[Voter] = BUILT_IN_VOTERS,
    sample_rows: int = 50_000,
) -> ToxicityModel:
    """Train a toxicity model on ``docs``, optionally using ``labels`` (``doc_id``, ``toxic``) for a subset of them.

    At most ``sample_rows`` labels are used, and the classifier's weights are fitted on at most that many documents.
    Votes and term counts cover all documents. There is no limit on the number of ``voters``, and every qualifying
    term becomes a feature.

    Labels other than 0 and 1, labels with a null id and conflicting labels are ignored. Null text is treated as empty,
    every row counts as a document, and no other columns are read. With no training documents, every text scores 0.5.
    """
    if not voters:
        raise InvalidArgumentError("there must be at least one voter")
    training_df = _join_labels(docs, labels, sample_rows)
    induced_lexicons = induce_lexicons(training_df.filter("label IS NOT NULL"))
    all_voters = (*voters, *induced_lexicons)
    label_model = _fit_voters(training_df, all_voters)

    def compute_posterior(
        texts: TokenizedTexts, known_labels: np.ndarray
    ) -> np.ndarray:
        return np.where(
            np.isnan(known_labels),
            label_model.posterior(build_vote_matrix(all_voters, texts)),
            known_labels,
        )

    expected_toxic = F.col("texts") * _MIN_PRECISION
    selected_terms_df = term_counts(training_df, compute_posterior).filter(
        F.col("toxic")
        >= expected_toxic + 3 * F.sqrt(expected_toxic * (1 - _MIN_PRECISION))
    )
    lexicon_terms_df = create_local_df(
        docs.sparkSession,
        [(term,) for lexicon in induced_lexicons for term in lexicon.terms],
        "term string",
    )
    features = ToxicityFeatures(
        TermFilter.of(selected_terms_df.select("term").union(lexicon_terms_df)),
        tuple(voters),
    )
    weights = _fit_classifier(
        _build_training_examples(training_df, features, compute_posterior, sample_rows),
        len(features),
    )
    return ToxicityModel(
        features, weights[:-1], float(weights[-1]), all_voters, label_model
    )


def _join_labels(docs: DataFrame, labels: DataFrame | None, limit: int) -> DataFrame:
    """Left-join up to ``limit`` labels, returning ``doc_id``, ``text`` and ``label`` (null if unlabeled)."""
    texts_df = docs.select("doc_id", sanitize_text("text").alias("text"))
    if labels is None:
        return texts_df.withColumn("label", F.lit(None).cast("double"))
    valid_labels_df = labels.selectExpr("doc_id", "double(toxic) AS label").filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    consistent_labels_df = (
        valid_labels_df.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    return texts_df.join(
        prepare_lookup_table(
            bounded_sample(consistent_labels_df, F.xxhash64("doc_id"), limit)
        ),
        "doc_id",
        "left",
    )


def _fit_voters(df: DataFrame, voters: Sequence[Voter]) -> LabelModel:
    def compute_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            votes = build_vote_matrix(voters, TokenizedTexts(batch["text"])).ravel()
            offsets = np.arange(len(batch) + 1) * len(voters)
            yield pa.record_batch(
                {
                    "votes": pa.ListArray.from_arrays(offsets, votes),
                    "label": batch["label"],
                }
            )

    patterns = count_vote_patterns(
        df.mapInArrow(compute_votes, "votes array<boolean>, label double"), len(voters)
    )
    return fit_label_model(patterns, np.array([voter.trust for voter in voters]))


def _build_training_examples(
    df: DataFrame, features: ToxicityFeatures, posterior_fn: PosteriorFn, limit: int
) -> pa.Table:
    """Collect the ``features`` and ``target`` probability for a sample of at most ``limit`` documents."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            texts = TokenizedTexts(batch["text"])
            target = posterior_fn(texts, batch["label"].to_numpy(zero_copy_only=False))
            feature_lists = group_values_by_row(*features.of(texts), len(texts))
            yield pa.record_batch(
                {"draw": batch["draw"], "features": feature_lists, "target": target}
            )

    sample_df = sample_by_hash(
        df.withColumn("draw", F.xxhash64("doc_id", "text")), F.col("draw"), limit
    )
    examples_df = sample_df.mapInArrow(
        featurize, "draw long, features array<long>, target double"
    )
    return examples_df.orderBy("draw").limit(limit).toArrow()


def _fit_classifier(examples: pa.Table, feature_count: int) -> np.ndarray:
    """Fit a logistic regression and return the feature weights followed by the intercept.

    Each example is augmented with a down-weighted copy that has only one of its features. Otherwise the terms the
    voters already cover would fully explain the targets, and co-occurring terms would get no weight.
    """
    feature_lists, targets = (
        examples["features"].combine_chunks(),
        examples["target"].to_numpy(),
    )
    row_indices = pc.list_parent_indices(feature_lists).to_numpy()
    active_features, feature_indices = np.unique(
        feature_lists.flatten().to_numpy(), return_inverse=True
    )
    sizes = np.bincount(row_indices, minlength=len(targets))
    sampled_indices = (
        np.cumsum(sizes) - sizes + examples["draw"].to_numpy() % sizes.clip(1)
    )[sizes > 0]
    row_indices, feature_indices = np.append(
        row_indices, row_indices[sampled_indices] + len(targets)
    ), np.append(feature_indices, feature_indices[sampled_indices])
    targets, sample_weights = np.tile(targets, 2), np.repeat(
        [1, _AUGMENTATION_WEIGHT], len(targets)
    )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = weights[-1] + np.bincount(
            row_indices, weights[feature_indices], len(targets)
        )
        errors = sample_weights * (sigmoid(logits) - targets)
        loss = (
            sample_weights @ (np.logaddexp(0.0, logits) - targets * logits)
            + _PENALTY / 2 * weights @ weights
        )
        return (
            loss,
            np.append(
                np.bincount(feature_indices, errors[row_indices], len(active_features)),
                errors.sum(),
            )
            + _PENALTY * weights,
        )

    fitted_weights = np.zeros(feature_count + 1)
    fitted_weights[np.append(active_features, -1)] = minimize(
        objective, np.zeros(len(active_features) + 1), _MAX_ITERATIONS
    )
    return fitted_weights
