"""Tests for language identification. The three test languages and all pages and hosts are synthetic."""

from collections import Counter
from random import Random
from string import ascii_lowercase

import numpy as np
import pytest

from candlemill.errors import InvalidArgumentError
from candlemill.llm.language_id import identify_document_languages, identify_languages
from candlemill.llm.language_model import (
    UNDETERMINED,
    LanguageModel,
    train_language_model,
)
from candlemill.llm.queries import read_table
from tests.llm.samples import make_df, random_text
from tests.samples import collect_sorted_rows

SYLLABLES = {
    "de": "sch ein ung ber keit ä",
    "en": "th ing ed ly wh ea",
    "fr": "eau que é ment oi ç",
}
PAGE_SCHEMA = "page_id long, url string, html string"
DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def make_language_text(language: str, seed: int, num_words: int = 30) -> str:
    return random_text(Random(seed), num_words, syllables=SYLLABLES[language])


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [
        (language, make_language_text(language, seed))
        for language in SYLLABLES
        for seed in range(20)
    ]
    rows += [(None, "x"), ("en", None), ("en", "")]
    return train_language_model(make_df(spark, rows, "lang string, text string"))


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(spark, model):
    hosts_by_language = {
        "en": ["a.example.com"] * 30,
        "fr": ["blog.site.com"] * 10,
        "de": [f"site{n}.de" for n in range(10)],
    }
    crawl = [
        (language, host)
        for language, hosts in hosts_by_language.items()
        for host in hosts
    ]
    cases = [
        (
            f"http://{host}/",
            f"<html lang={language}><p>{make_language_text(language, 100 + n)}",
            language,
            language,
            language,
        )
        for n, (language, host) in enumerate(crawl)
    ]
    french_boilerplate = f"<script>{make_language_text('fr', 1, 99)}</script><nav>{make_language_text('fr', 2, 99)}</nav>"
    cases += [
        (
            "http://blog.site.com/",
            f'<html lang="fr">{french_boilerplate}{make_language_text("de", 3, 20)}',
            "de",
            "de",
            "fr",
        ),
        ("http://new.org/", "<HTML class=x LANG='FR-ca'>12345", "fr", None, "fr"),
        ("HTTPS://user@Blog.Site.com:8080?q", "", "fr", None, None),
        ("http://shop.site.com/", None, "fr", None, None),
        ("http://never-seen.de/", "<p>42</p>", "de", None, None),
        (None, None, "en", None, None),
        (
            "not an address",
            "0 " * 200_000 + make_language_text("de", 4),
            "de",
            "de",
            None,
        ),
    ]
    pages = [(page_id, url, html) for page_id, (url, html, *_) in enumerate(cases)]
    actual = collect_sorted_rows(
        identify_languages(make_df(spark, [*pages, pages[-1]], PAGE_SCHEMA), model)
    )
    assert [
        (lang, text_lang, declared_lang)
        for _, _, lang, _, text_lang, declared_lang in actual
    ] == [tuple(case[2:]) for case in (*cases, cases[-1])]
    assert all(0.99 < row[3] <= 1 if row[4] else 1 / 3 < row[3] < 1 for row in actual)


def test_detects_language_of_text_inside_unusual_markup(spark, model):
    german_text = make_language_text("de", 7)
    edge_cases = [
        f"<nav-menu>1</nav-menu><p>{german_text}",
        f"<div><nav>{make_language_text('en', 8, 99)}</div><p>{german_text}",
        f"<body><nav><p>{german_text}</body>",
        "".join(f"&#{ord(char)};" for char in german_text),
        f"<title>{german_text}</title>",
    ]
    pages = [
        (n, "http://a.example.com/", html)
        for n, html in enumerate(edge_cases + [make_language_text("en", 9)] * 20)
    ]
    actual = [
        lang
        for _, lang in collect_sorted_rows(
            identify_languages(make_df(spark, pages, PAGE_SCHEMA), model),
            "page_id",
            "lang",
        )
    ]
    assert actual == ["de"] * len(edge_cases) + ["en"] * 20


def reference_log_likelihoods(
    training_rows: list[tuple[str, str]], texts: list[str]
) -> np.ndarray:
    """Compute log-likelihoods one trigram at a time. Texts must contain only lowercase letters and spaces."""

    def hash_trigrams(text: str) -> list[int]:
        padded = f"  {text}  ".encode()
        trigrams = (padded[start : start + 3] for start in range(len(padded) - 2))
        return [
            int.from_bytes(trigram) * 0x9E3779B9 % 2**32 >> 16
            for trigram in trigrams
            if trigram.strip()
        ]

    counts_by_language = [
        Counter(hash_trigrams(text)) for _, text in sorted(training_rows)
    ]
    log_likelihoods = np.zeros((len(texts), len(counts_by_language)))
    for row, text in enumerate(texts):
        for bucket in hash_trigrams(text):
            frequencies = np.array(
                [counts[bucket] / counts.total() for counts in counts_by_language]
            )
            log_likelihoods[row] += (
                np.log(0.01 + 0.99 * frequencies / frequencies.mean()) / 3
                if frequencies.any()
                else 0
            )
    return log_likelihoods


def test_posteriors_match_reference_implementation(spark):
    rng = Random(0)
    training_rows = [
        (language, make_language_text(language, 1)) for language in SYLLABLES
    ]
    hosts = [rng.choice(["a.x.com", "b.x.com", "c.y.com", "d.z.de"]) for _ in range(30)]
    declared_langs = [rng.choice([*SYLLABLES, "xx", ""]) for _ in hosts]
    texts = [rng.choice(["", "e", "ein", "ed", "ment", "que th"]) for _ in hosts]
    likelihoods = np.exp(reference_log_likelihoods(training_rows, texts))
    soft_counts = (
        likelihoods
        / likelihoods.sum(axis=1, keepdims=True)
        * (likelihoods != 1).any(axis=1, keepdims=True)
    )

    def posterior(page_id: int) -> np.ndarray:
        def leave_one_out_counts(keys: list) -> np.ndarray:
            return (
                soft_counts[[key == keys[page_id] for key in keys]].sum(axis=0)
                - soft_counts[page_id]
            )

        prior = np.full(3, 1 / 3)
        for skipped_labels in (3, 2, 1, 0):
            prior = (
                leave_one_out_counts(
                    [host.split(".")[skipped_labels:] for host in hosts]
                )
                + 5 * prior
            )
            prior /= prior.sum()
        markup_prior = np.where(
            np.array(list(SYLLABLES)) == declared_langs[page_id], 0.9, 0.1 / 3
        )
        markup_likelihood = (
            (leave_one_out_counts(declared_langs) + 5 * markup_prior)
            / (soft_counts.sum(axis=0) - soft_counts[page_id] + 5)
            if declared_langs[page_id]
            else 1
        )
        joint = likelihoods[page_id] * markup_likelihood * prior
        return joint / joint.sum()

    pages = [
        (n, f"http://{hosts[n]}/", f'<html lang="{declared_langs[n]}">{texts[n]}')
        for n in range(30)
    ]
    model = train_language_model(
        make_df(spark, training_rows, "lang string, text string")
    )
    actual = collect_sorted_rows(
        identify_languages(make_df(spark, pages, PAGE_SCHEMA), model),
        "page_id",
        "lang",
        "confidence",
    )
    assert actual == [
        (n, model.languages[posterior(n).argmax()], pytest.approx(posterior(n).max()))
        for n in range(30)
    ]


def test_ties_are_broken_alphabetically(spark):
    tied_model = train_language_model(
        make_df(spark, [("zz", "same"), ("aa", "same")], "lang string, text string")
    )
    docs = make_df(spark, [(1, "same", None)], DOCUMENT_SCHEMA)
    assert collect_sorted_rows(
        identify_document_languages(docs, tied_model), "lang", "confidence"
    ) == [("aa", 0.5)]


def test_scores_hundreds_of_languages_in_blocks(spark):
    rng = Random(1)
    training_rows = [
        (f"l{n:03d}", "".join(rng.choices(ascii_lowercase, k=40))) for n in range(513)
    ]
    model = train_language_model(
        make_df(spark, training_rows, "lang string, text string")
    )
    docs = make_df(
        spark,
        [(n, training_rows[n][1][5:35], None) for n in (0, 128, 512)],
        DOCUMENT_SCHEMA,
    )
    assert collect_sorted_rows(identify_document_languages(docs, model), "lang") == [
        ("l000",),
        ("l128",),
        ("l512",),
    ]


def test_identifies_language_of_held_out_documents(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    held_out_df = docs.filter("doc_id % 4 = 0")
    predictions_df = identify_document_languages(
        held_out_df, train_language_model(docs.join(held_out_df, "text", "left_anti"))
    )
    assert (
        predictions_df.join(held_out_df, ["doc_id", "lang"]).count()
        > 0.97 * held_out_df.count()
    )


def test_document_without_text_falls_back_to_source_language(spark, model):
    language_sources = [("en", "big")] * 12 + [("fr", "small")] * 6
    rows = [
        (make_language_text(language, 50 + n), source)
        for n, (language, source) in enumerate(language_sources)
    ]
    rows += [(None, "small"), ("", None)]
    docs = make_df(spark, [(n, *row) for n, row in enumerate(rows)], DOCUMENT_SCHEMA)
    actual = [
        lang
        for _, lang in collect_sorted_rows(
            identify_document_languages(docs, model), "doc_id", "lang"
        )
    ]
    assert actual == [*(language for language, _ in language_sources), "fr", "en"]


def test_empty_input_and_invalid_smoothing(spark, model):
    assert identify_languages(make_df(spark, [], PAGE_SCHEMA), model).isEmpty()
    assert train_language_model(
        make_df(spark, [], "lang string, text string")
    ).languages == (UNDETERMINED,)
    with pytest.raises(InvalidArgumentError):
        identify_languages(make_df(spark, [], PAGE_SCHEMA), model, smoothing=0)
