"""A generative label model that combines noisy votes into a class probability (Ratner et al., 2016).

The joint probability of a binary class y and binary votes v is proportional to

    exp(y * (bias + weights . v) + v . couplings . v).

A voter's weight represents its accuracy. The diagonal of the coupling matrix is each voter's propensity to vote. The
off-diagonal entries model correlation not explained by the class, so redundant voters are not double-counted.

The model is fitted by pseudo-likelihood (Bach et al., 2017): the probability of each vote given the item's other
votes, marginalized over the class, and, for labelled items, the probability of the class given all votes. This avoids
enumerating all possible vote patterns, so the cost is quadratic in the number of voters.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candlemill.llm.optimize import minimize
from candlemill.runtime import materialize_as_table

# Maximum votes (patterns * voters) to collect to the driver. Larger tables are aggregated in Spark on every iteration.
FETCHED_VOTES = 500_000

# Prior probability that an item with no votes is positive.
_NO_VOTE_PRIOR = 0.01
# Per-vote L2 penalty on deviating from a voter's prior accuracy. Needed because votes alone cannot always distinguish
# voters that agree on the right answer from voters with correlated errors.
_ACCURACY_PENALTY = 0.002
# Per-vote smoothed L1 penalty on the couplings, so that only strong correlations remain.
_COUPLING_PENALTY = 0.02
_MAX_ITERATIONS = 1000


class Patterns(NamedTuple):
    """In-memory rows of ``votes`` with their ``counts``. ``labels`` is 0 or 1, or NaN if unlabelled."""

    votes: np.ndarray
    counts: np.ndarray
    labels: np.ndarray

    @classmethod
    def from_arrow(cls, table: pa.Table, voters: int) -> "Patterns":
        votes = table["votes"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return cls(
            votes.reshape(-1, voters),
            table["count"].to_numpy(),
            table["label"].to_numpy(),
        )

    def total(self, summary_fn: "Summary") -> np.ndarray:
        return summary_fn(self)


# Computes statistics that are additive across any partitioning of the patterns.
Summary = Callable[[Patterns], np.ndarray]


class PatternTable(NamedTuple):
    """Vote patterns backed by a DataFrame with ``votes``, ``label`` and ``count`` columns."""

    rows: DataFrame
    voters: int

    def total(self, summary_fn: Summary) -> np.ndarray:
        voters = self.voters

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.atleast_1d(
                sum(
                    (
                        summary_fn(Patterns.from_arrow(pa.table(b), voters))
                        for b in batches
                    ),
                    0.0,
                )
            )
            yield pa.record_batch({"place": np.arange(len(sums)), "value": sums})

        sums_df = (
            self.rows.mapInArrow(sum_partition, "place long, value double")
            .groupBy("place")
            .sum("value")
        )
        return sums_df.toArrow().sort_by("place")[1].to_numpy()


@dataclass(frozen=True)
class LabelModel:
    """Fitted model parameters, the positive class prior, and each voter's estimated fraction of correct votes."""

    bias: float
    weights: np.ndarray
    couplings: np.ndarray
    prior: float
    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of the positive class for each row of votes."""
        return sigmoid(self.bias + votes @ self.weights)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-_softplus(-logits))


def count_vote_patterns(votes_df: DataFrame, voters: int) -> Patterns | PatternTable:
    """Count rows grouped by ``votes`` (a boolean array) and ``label`` (nullable)."""
    counts_df = materialize_as_table(votes_df.groupBy("votes", "label").count())
    if counts_df.count() * voters > FETCHED_VOTES:
        return PatternTable(counts_df, voters)
    return Patterns.from_arrow(
        counts_df.coalesce(1).sortWithinPartitions("votes", "label").toArrow(), voters
    )


def fit_label_model(
    patterns: Patterns | PatternTable, voter_priors: np.ndarray
) -> LabelModel:
    """Fit the label model to all ``patterns``.

    ``voter_priors`` is each voter's prior accuracy when it votes alone. A voter that never votes keeps its prior.
    Labelled items are upweighted so that their total weight is at least that of the unlabelled items.
    """
    n_unlabelled, n_labelled = patterns.total(
        lambda batch: np.bincount(~np.isnan(batch.labels), batch.counts, 2)
    )
    labelled_weight = max(n_unlabelled / max(n_labelled, 1), 1)

    def weighted_sum(
        summary_fn: Summary, voters: np.ndarray | slice = np.s_[:]
    ) -> np.ndarray:
        def summarize_batch(batch: Patterns) -> np.ndarray:
            counts = batch.counts * np.where(
                np.isnan(batch.labels), 1.0, labelled_weight
            )
            return summary_fn(
                Patterns(batch.votes[:, voters].astype(float), counts, batch.labels)
            )

        return patterns.total(summarize_batch)

    def count_expected_positives(batch: Patterns) -> np.ndarray:
        posterior = np.where(
            np.isnan(batch.labels), sigmoid(bias + batch.votes @ weights), batch.labels
        )
        return (
            batch.counts
            * posterior
            @ np.column_stack([np.ones(len(posterior)), batch.votes])
        )

    # Weighted item counts: with any vote, with no votes, then one count per voter.
    totals = weighted_sum(
        lambda b: b.counts @ np.column_stack([b.votes.any(1), ~b.votes.any(1), b.votes])
    )
    n_items = max(totals[:2].sum(), 1)
    is_active = totals[2:] > 0
    # Log odds for an item with no votes, followed by the log odds when each voter votes alone.
    odds = np.log((priors := np.append(_NO_VOTE_PRIOR, voter_priors)) / (1 - priors))
    couplings = np.zeros((len(voter_priors), len(voter_priors)))
    mask = np.append(True, is_active)
    solution = _maximize_likelihood(
        partial(weighted_sum, voters=is_active), odds[mask], totals[1:][mask], n_items
    )
    odds[mask], couplings[np.ix_(is_active, is_active)] = solution

    bias, weights = odds[0], odds[1:] - odds[0]
    n_positive = weighted_sum(count_expected_positives)
    return LabelModel(
        bias,
        weights,
        couplings,
        n_positive[0] / n_items,
        (n_positive[1:] + voter_priors) / (totals[2:] + 1),
    )


def pseudo_likelihood(
    odds: np.ndarray, couplings: np.ndarray, patterns: Patterns
) -> np.ndarray:
    """Return the negative log pseudo-likelihood, then its gradient w.r.t. log ``odds`` and symmetric ``couplings``."""
    votes, counts, labels = patterns
    weights = odds[1:] - odds[0]
    propensity = np.diag(couplings)
    log_odds = odds[0] + votes @ weights
    # Class log odds with each vote set to 0 (off) or 1 (on), holding the other votes fixed.
    log_odds_off = log_odds[:, None] - votes * weights
    log_odds_on = log_odds_off + weights
    log_z_off = _softplus(log_odds_off)
    log_z_on = _softplus(log_odds_on)
    logits = (
        propensity + 2 * (votes @ couplings - votes * propensity) + log_z_on - log_z_off
    )
    log_z = _softplus(logits)
    n_labelled = counts * ~np.isnan(labels)
    labels = np.nan_to_num(labels)
    loss = counts @ (log_z - votes * logits).sum(axis=1) + n_labelled @ (
        _softplus(log_odds) - labels * log_odds
    )

    residuals = counts[:, None] * (np.exp(logits - log_z) - votes)
    posterior_on = np.exp(log_odds_on - log_z_on)
    grad_class = residuals * (posterior_on - np.exp(log_odds_off - log_z_off))
    grad_log_odds = grad_class.sum(axis=1) + n_labelled * (sigmoid(log_odds) - labels)
    grad_weights = grad_log_odds @ votes + (
        residuals * posterior_on - grad_class * votes
    ).sum(axis=0)
    grad_couplings = residuals.T @ votes
    grad_couplings = grad_couplings + grad_couplings.T
    np.fill_diagonal(grad_couplings, residuals.sum(axis=0))
    return np.concatenate(
        [
            [loss, grad_log_odds.sum() - grad_weights.sum()],
            grad_weights,
            grad_couplings.ravel(),
        ]
    )


def _maximize_likelihood(
    sum_fn: Callable[[Summary], np.ndarray],
    prior_log_odds: np.ndarray,
    support: np.ndarray,
    n_items: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the log odds and couplings. ``support`` holds the count of items with no votes, then votes per voter."""
    voters = len(prior_log_odds) - 1
    vote_counts = support[1:]
    initial_params = np.append(
        prior_log_odds,
        np.diag(np.log(vote_counts / n_items * sigmoid(-prior_log_odds[1:]))),
    )
    min_counts = np.minimum.outer(vote_counts, vote_counts)
    l1_penalty = np.append(
        0 * prior_log_odds, _COUPLING_PENALTY * min_counts * (1 - np.eye(voters))
    )
    l2_penalty = 0.1 + np.append(_ACCURACY_PENALTY * support, 0 * min_counts)
    # Precondition so that the loss has similar curvature in all directions, even when vote counts differ widely.
    scale = (1 + np.append(support, min_counts)) ** -0.5

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[: voters + 1], params[voters + 1 :].reshape(voters, voters)

    def objective(scaled_delta: np.ndarray) -> tuple[float, np.ndarray]:
        delta = scaled_delta * scale
        params = initial_params + delta
        loss_and_grad = sum_fn(partial(pseudo_likelihood, *unpack_params(params)))
        smooth_abs = np.hypot(params, 0.05)
        gradient = (
            loss_and_grad[1:] + l2_penalty * delta + l1_penalty * params / smooth_abs
        )
        return (
            loss_and_grad[0] + l2_penalty @ delta**2 / 2 + l1_penalty @ smooth_abs,
            gradient * scale,
        )

    return unpack_params(
        initial_params
        + scale * minimize(objective, 0 * initial_params, _MAX_ITERATIONS)
    )


def _softplus(logits: np.ndarray) -> np.ndarray:
    return np.maximum(logits, 0) + np.log1p(np.exp(-np.abs(logits)))
