"""Tests for toxicity scoring. The abusive texts and the language with the stems "zorg" and "quax" are synthetic."""

import re
import zlib
from collections import Counter
from functools import partial
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from candlemill.errors import InvalidArgumentError
from candlemill.frames import create_local_df
from candlemill.llm import label_model
from candlemill.llm.label_model import (
    Patterns,
    PatternTable,
    count_vote_patterns,
    fit_label_model,
    pseudo_likelihood,
)
from candlemill.llm.queries import toxicity_scores
from candlemill.llm.term_filter import SLOTS, TermFilter
from candlemill.llm.toxicity import ToxicityModel, train_toxicity
from candlemill.llm.voters import (
    BUILT_IN_VOTERS,
    LexiconVoter,
    TokenizedTexts,
    build_vote_matrix,
)
from tests.llm.samples import make_df, random_text, random_words
from tests.samples import collect_sorted_rows

INSULTS = ["idiot", "moron", "stupid", "scum"]


def make_corpus(num_docs: int) -> list[tuple[int, str, int]]:
    """Generate ``(doc_id, text, toxic)`` rows where 10% contain English insults and another 10% foreign insults."""
    rng, rows = Random(0), []
    for doc_id in range(num_docs):
        foreign_insults = [
            stem + suffix
            for stem, suffix in zip(("zorg", "zorg", "quax"), random_words(rng, 3))
        ]
        toxic_words = {0: rng.sample(INSULTS, 2), 1: foreign_insults}.get(
            doc_id % 10, []
        )
        rows.append(
            (
                doc_id,
                " ".join([*random_words(rng, rng.randint(3, 60)), *toxic_words]),
                int(bool(toxic_words)),
            )
        )
    return rows


def predict_toxic(spark, model: ToxicityModel, texts: list[str | None]) -> list[bool]:
    scores = [
        score
        for _, score in collect_sorted_rows(
            make_df(spark, enumerate(texts)).select("doc_id", model.score())
        )
    ]
    assert all(0 <= score <= 1 for score in scores)
    return [score >= 0.3 for score in scores]


def make_unlabelled_patterns(votes: np.ndarray) -> Patterns:
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    return Patterns(patterns, counts, np.full(len(counts), np.nan))


def test_voters_match_whole_words_stems_and_patterns():
    voters = [*BUILT_IN_VOTERS, LexiconVoter("foreign", 0.9, ("ébrû*",))]
    cases = {
        "An oxymoron, with trashy foolscap.": [],
        "": [],
        "“IDIOTS”—all of them": ["insults"],
        "you're so dumb, shut up": ["belittling", "personal attack", "dismissal"],
        "ÉBRÛLE2": ["foreign"],
    }
    votes = build_vote_matrix(voters, TokenizedTexts(pa.array(list(cases))))
    assert [
        [voter.name for voter, vote in zip(voters, row) if vote] for row in votes
    ] == list(cases.values())


def test_label_model_recovers_accuracies_without_double_counting_duplicate_voter():
    rng = np.random.default_rng(0)
    y_true = rng.random(100_000) < 0.2
    vote_probs = np.where(
        y_true[:, None], [0.8, 0.7, 0.6, 0.7, 0.8, 0.5], [0.02] * 5 + [0.2]
    )
    votes = rng.random(vote_probs.shape) < vote_probs
    votes = np.column_stack([votes, votes[:, 5]])
    model = fit_label_model(
        make_unlabelled_patterns(votes), np.array([0.7] * 5 + [0.2] * 2)
    )
    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        votes[y_true].sum(axis=0) / votes.sum(axis=0), abs=0.03
    )
    assert np.argwhere(np.triu(model.couplings, 1) > 1).tolist() == [[5, 6]]
    assert model.posterior(np.array([[False] * 5 + [True] * 2]))[0] < 0.05


def test_label_model_scales_to_fifty_voters_and_downweights_duplicate_voter():
    rng = np.random.default_rng(1)
    y_true = rng.random(10_000) < 0.2
    vote_probs = np.where(
        y_true[:, None], rng.uniform(0.05, 0.2, 49), rng.uniform(0.001, 0.01, 49)
    )
    vote_probs[:, -1] = np.where(y_true, 0.6, 0.05)
    votes = rng.random(vote_probs.shape) < vote_probs
    votes = np.column_stack([votes, votes[:, -1]])
    model = fit_label_model(make_unlabelled_patterns(votes), np.full(50, 0.5))
    assert model.accuracies == pytest.approx(
        votes[y_true].sum(axis=0) / votes.sum(axis=0), abs=0.05
    )
    assert np.argwhere(np.triu(model.couplings, 1) > 1).tolist() == [[48, 49]]
    assert model.weights[48:].sum() == pytest.approx(
        np.log(0.6 / 0.4 * 0.95 / 0.05), rel=0.25
    )
    assert np.mean((model.posterior(votes) > 0.5) == y_true) > 0.98


def test_pseudo_likelihood_and_gradient_match_joint_distribution_reference():
    rng = np.random.default_rng(2)
    votes = np.array(list(product((0.0, 1.0), repeat=3)))
    patterns = Patterns(votes, rng.integers(1, 9, 8), rng.choice([0, 1, np.nan], 8))

    def reference_loss(params: np.ndarray) -> float:
        log_odds = params[:4]
        couplings = params[4:].reshape(3, 3)
        joint = np.exp(
            [
                [
                    y * (log_odds[0] + v @ (log_odds[1:] - log_odds[0]))
                    + v @ couplings @ v
                    for y in (0, 1)
                ]
                for v in votes
            ]
        )
        marginal = joint.sum(axis=1)
        labels = patterns.labels
        conditional_probs = np.prod(
            [marginal / (marginal + marginal[np.arange(8) ^ bit]) for bit in (1, 2, 4)],
            axis=0,
        )
        label_probs = np.where(
            np.isnan(labels),
            1,
            np.where(labels == 1, joint[:, 1], joint[:, 0]) / marginal,
        )
        return -patterns.counts @ np.log(conditional_probs * label_probs)

    log_odds = rng.normal(size=4)
    asymmetric = rng.normal(size=(3, 3))
    params = np.append(log_odds, asymmetric + asymmetric.T)
    numerical_gradient = [
        (reference_loss(params + step) - reference_loss(params - step)) / 2e-6
        for step in 1e-6 * np.eye(13)
    ]
    assert pseudo_likelihood(
        log_odds, asymmetric + asymmetric.T, patterns
    ) == pytest.approx([reference_loss(params), *numerical_gradient], abs=1e-5)


def test_distributed_and_collected_patterns_give_the_same_totals(spark, monkeypatch):
    rng = np.random.default_rng(3)
    rows = [
        ((rng.random(70) < 0.02).tolist(), [None, 0.0, 1.0][n % 3]) for n in range(900)
    ]
    votes_df = create_local_df(spark, rows, "votes array<boolean>, label double")
    objective = partial(pseudo_likelihood, rng.normal(size=71), -np.eye(70))
    collected = count_vote_patterns(votes_df, 70)
    monkeypatch.setattr(label_model, "FETCHED_VOTES", 0)
    assert (
        isinstance(distributed := count_vote_patterns(votes_df, 70), PatternTable)
        and collected.counts.sum() == 900
    )
    assert distributed.total(objective) == pytest.approx(collected.total(objective))


def test_term_filter_matches_all_indexed_terms_and_no_others(spark):
    terms = [f"term{number}*" for number in range(20_000)] + ["é" * 5000]
    term_filter = TermFilter.of(create_local_df(spark, zip(terms), "term string"))
    assert term_filter.slots(pa.array(terms)).null_count == 0
    unknown_terms = pa.array([None, "", *(f"{term}s" for term in terms)])
    assert term_filter.slots(unknown_terms).null_count == len(
        unknown_terms
    ) and not term_filter.slots(unknown_terms[:0])


def test_scores_match_reference_implementation(spark):
    def reference_score(text: str) -> float:
        words = set(re.findall("[a-z]+", text.lower()))
        stem_counts = Counter(
            word[:length]
            for word in words
            for length in (3, 4, 5, 6)
            if len(word) >= length
        )
        terms = (
            words
            | {f"{stem}*" for stem in stem_counts}
            | {f"{stem}+" for stem, count in stem_counts.items() if count >= 2}
        )
        slots = set(
            model.features.terms.slots(pa.array(terms, pa.string())).to_pylist()
        ) - {None}
        slots |= {
            SLOTS + index
            for index, voter in enumerate(voters)
            if terms & set(voter.terms)
        }
        return 1 / (
            1 + np.exp(-model.intercept - sum(model.weights[slot] for slot in slots))
        )

    voters = [LexiconVoter(term, 0.9, (term,)) for term in [*INSULTS, "quax*"]]
    rows = [row[:2] for row in make_corpus(300)] + [
        (300, ""),
        (301, "Zorga, ZORGB!"),
        (302, "zorga"),
    ]
    labels = make_df(
        spark,
        [(doc_id, toxic) for doc_id, _, toxic in make_corpus(100)],
        "doc_id long, toxic int",
    )
    model = train_toxicity(make_df(spark, rows), labels, voters)
    scores = [
        score
        for _, score in collect_sorted_rows(
            make_df(spark, rows).select("doc_id", model.score())
        )
    ]
    assert (
        scores == pytest.approx([reference_score(text) for _, text in rows])
        and scores[300] < 0.3 < scores[301]
    )


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    rows, results = make_corpus(200), []
    for dataset_dir, flip_held_out in [
        (tmp_path / "true", False),
        (tmp_path / "flipped", True),
    ]:
        labels = [
            (n, toxic ^ (flip_held_out and zlib.crc32(b"%d" % n) % 4 == 2))
            for n, _, toxic in rows
        ]
        make_df(spark, [row[:2] for row in rows]).write.parquet(
            str(dataset_dir / "documents.parquet")
        )
        make_df(spark, labels, "doc_id long, toxic int").write.parquet(
            str(dataset_dir / "labels.parquet")
        )
        results.append(collect_sorted_rows(toxicity_scores(spark, str(dataset_dir))))
    assert results[0] == results[1]


def test_learns_foreign_lexicon_from_few_labels_and_generalizes_beyond_it(spark):
    rows = make_corpus(600)
    docs = make_df(
        spark,
        [
            *(row[:2] for row in rows),
            rows[0][:2],
            (None, "no id"),
            (600, None),
            (601, ""),
        ],
    )
    dirty_labels = [
        (None, 1),
        (100, None),
        (102, 7),
        (103, 0),
        (103, 1),
        (1, 1),
        (999, 1),
    ]
    labels = make_df(
        spark,
        [*((row[0], row[2]) for row in rows[:100]), *dirty_labels],
        "doc_id long, toxic int",
    )
    model = train_toxicity(docs, labels)
    learned_terms = {
        term for voter in model.voters[len(BUILT_IN_VOTERS) :] for term in voter.terms
    }
    assert learned_terms - set(INSULTS) == {"zorg*"}
    long_text = random_text(Random(1), 200_000)
    assert (
        predict_toxic(
            spark,
            model,
            ["ba zorgunseen", "quaxunseen de", "a moron", f"{long_text} idiot"],
        )
        == [True] * 4
    )
    assert (
        predict_toxic(spark, model, [None, "", "?", "bade kilo", long_text])
        == [False] * 5
    )


def test_training_allows_missing_labels_and_empty_input_but_requires_voters(spark):
    model = train_toxicity(
        make_df(spark, [row[:2] for row in make_corpus(300)]), sample_rows=200
    )
    assert predict_toxic(spark, model, ["stupid idiot", "bade kilo"]) == [True, False]
    assert (
        train_toxicity(
            make_df(spark, []), make_df(spark, [], "doc_id long, toxic int")
        ).intercept
        == 0
    )
    with pytest.raises(InvalidArgumentError):
        train_toxicity(make_df(spark, []), voters=())
