"""Identify the language of web pages by combining evidence from their text, markup and URL.

For each language, the posterior is proportional to

    P(text | language) * P(declared | language) * P(language | host).

The last two factors are estimated from the input pages by summing their text-only posteriors. Priors are smoothed
hierarchically (host, domain, top-level domain, whole crawl), so a host seen only once still benefits from its top-level
domain. The sums are leave-one-out: a page does not contribute to its own estimates.
"""

import re
from collections.abc import Sequence
from itertools import compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.errors import InvalidArgumentError
from candlemill.llm.dom import extract_lines, parse_html
from candlemill.llm.frames import let, prepare_lookup_table, sanitize_text
from candlemill.llm.language_model import LanguageModel
from candlemill.runtime import materialize_as_table

SMOOTHING = 5.0
DECLARATION_TRUST = 0.9

# Elements that tend to be in the language of the site rather than that of the page.
_BOILERPLATE_TAGS = ("nav", "footer", "aside")
_LETTER = re.compile(r"[^\W\d_]")
_HTML_LANG_PATTERN = (
    r"(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*[\"']?([a-z]{2,3})(?![a-z])"
)
_HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*?)\.?(?:[/?#:\s]|$)"
)
# Match the last two labels, or three for country-code second-level domains such as co.uk.
_DOMAIN_PATTERN = r"([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"
# URL hierarchy, from least to most specific.
_URL_LEVELS = ("suffix", "domain", "host")


def identify_languages(
    pages: DataFrame,
    model: LanguageModel,
    smoothing: float = SMOOTHING,
    declaration_trust: float = DECLARATION_TRUST,
) -> DataFrame:
    """Return ``page_id``, ``url``, the most probable ``lang`` and its ``confidence`` for each row of ``pages``.

    ``text_lang`` is the prediction from the full text alone and ``declared_lang`` comes from the ``html`` element;
    each is null if unavailable. ``smoothing`` is the pseudo-count, in pages, given to the parent level's prior.
    ``declaration_trust`` is the prior probability that a declared language is correct.

    Null HTML or a null URL contributes no evidence. Pages with no evidence default to the crawl's most common
    language. Ties are broken by language sort order. Duplicate rows are all counted and returned, extra columns are
    ignored, and empty input produces empty output.
    """
    html = sanitize_text("html")
    host = F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1)
    features_df = pages.select(
        "page_id",
        "url",
        F.nullif(
            F.lower(F.regexp_extract(html, _HTML_LANG_PATTERN, 1)), F.lit("")
        ).alias("declared"),
        _hash_key(F.regexp_extract(host, r"\.([^.\d][^.]*)$", 1)).alias("suffix"),
        _hash_key(F.regexp_extract(host, _DOMAIN_PATTERN, 1)).alias("domain"),
        _hash_key(host).alias("host"),
        _page_text_column(html).alias("text"),
    )
    return _combine_evidence(
        features_df,
        ["page_id", "url"],
        _URL_LEVELS,
        model,
        smoothing,
        declaration_trust,
    )


def identify_document_languages(
    docs: DataFrame, model: LanguageModel, smoothing: float = SMOOTHING
) -> DataFrame:
    """Identify plain-text languages by ``doc_id``, using ``source`` as the host and no declared language."""
    features_df = docs.select(
        "doc_id",
        F.lit(None).cast("string").alias("declared"),
        _hash_key(F.col("source")).alias("host"),
        sanitize_text("text").alias("text"),
    )
    return _combine_evidence(
        features_df, ["doc_id"], ["host"], model, smoothing, DECLARATION_TRUST
    )


def _combine_evidence(
    features_df: DataFrame,
    id_cols: Sequence[str],
    levels: Sequence[str],
    model: LanguageModel,
    smoothing: float,
    declaration_trust: float,
) -> DataFrame:
    """Predict each row's language. ``own`` holds the text-only posterior, or zeros if the text gives no evidence."""
    if smoothing <= 0 or not 0 < declaration_trust < 1:
        raise InvalidArgumentError(
            "smoothing must be positive, and the trust must lie strictly between 0 and 1"
        )
    n_langs = len(model.languages)
    languages = F.lit(list(model.languages))
    has_evidence = F.exists("likelihoods", lambda value: value != 0)
    text_posterior = F.when(has_evidence, _softmax(F.col("likelihoods"))).otherwise(
        F.col("likelihoods")
    )
    evidence_df = materialize_as_table(
        model.with_likelihoods(features_df).withColumn("own", text_posterior)
    )
    sums = F.array(
        *(
            F.coalesce(F.sum(F.col("own")[index]), F.lit(0.0))
            for index in range(n_langs)
        )
    )
    crawl_counts = _leave_one_out_sums(F.lit(evidence_df.agg(sums).first()[0]))

    joined_df = evidence_df
    for key in ("declared", *levels):
        totals_df = (
            evidence_df.dropna(subset=[key]).groupBy(key).agg(sums.alias(f"{key}_sums"))
        )
        joined_df = joined_df.join(
            prepare_lookup_table(totals_df, width=n_langs), key, "left"
        )

    prior = _smooth_counts(crawl_counts, F.lit([1 / n_langs] * n_langs), smoothing)
    for level in levels:
        prior = _smooth_counts(
            F.coalesce(
                _leave_one_out_sums(F.col(f"{level}_sums")), F.lit([0.0] * n_langs)
            ),
            prior,
            smoothing,
        )

    def declared_likelihood(lang: Column, index: Column) -> Column:
        prior_prob = F.when(lang == F.col("declared"), declaration_trust).otherwise(
            (1 - declaration_trust) / n_langs
        )
        declared_count = F.greatest(
            F.col("declared_sums")[index] - F.col("own")[index], F.lit(0.0)
        )
        likelihood = (declared_count + smoothing * prior_prob) / (
            F.col("crawl")[index] + smoothing
        )
        return F.when(F.col("declared").isNull(), 1.0).otherwise(likelihood)

    context_logits = F.zip_with(
        prior, F.transform(languages, declared_likelihood), lambda a, b: F.log(a * b)
    )
    posterior = _softmax(F.zip_with("likelihoods", context_logits, lambda a, b: a + b))
    return (
        joined_df.withColumn("crawl", crawl_counts)
        .withColumn("posterior", posterior)
        .select(
            *id_cols,
            _most_probable_language(languages, F.col("posterior")).alias("lang"),
            F.array_max("posterior").alias("confidence"),
            F.when(
                F.array_max("own") > 0, _most_probable_language(languages, F.col("own"))
            ).alias("text_lang"),
            F.col("declared").alias("declared_lang"),
        )
    )


def extract_page_text(html: str) -> str:
    """Extract the title and visible text. Nav, footer and aside text is included only if the rest has no letters."""
    nodes = parse_html(html)
    is_content = [True] * len(nodes)
    for index, node in enumerate(nodes[1:], 1):
        is_content[index] = (
            is_content[node.parent] and node.tag not in _BOILERPLATE_TAGS
        )
    content = extract_lines(compress(nodes, is_content))
    return "\n".join(
        [
            nodes[0].text,
            *(content if any(map(_LETTER.search, content)) else extract_lines(nodes)),
        ]
    )


def _page_text_column(html: Column) -> Column:
    @F.arrow_udf("string")
    def extract_text_udf(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page.as_py()) for page in pages], pa.string()
        )

    return extract_text_udf(html)


def _hash_key(key: Column) -> Column:
    return F.when(key != "", F.xxhash64(key))


def _leave_one_out_sums(sums: Column) -> Column:
    return F.zip_with(
        sums,
        "own",
        lambda total, contribution: F.greatest(total - contribution, F.lit(0.0)),
    )


def _normalize(values: Column) -> Column:
    def divide_by_sum(array: Column) -> Column:
        total = F.aggregate(array, F.lit(0.0), lambda acc, value: acc + value)
        return let(
            total, lambda divisor: F.transform(array, lambda value: value / divisor)
        )

    return let(values, divide_by_sum)


def _smooth_counts(counts: Column, prior: Column, smoothing: float) -> Column:
    return _normalize(
        F.zip_with(counts, prior, lambda count, prob: count + smoothing * prob)
    )


def _softmax(logits: Column) -> Column:
    def shifted_exp(array: Column) -> Column:
        return let(
            F.array_max(array),
            lambda max_logit: F.transform(
                array, lambda value: F.exp(value - max_logit)
            ),
        )

    return _normalize(let(logits, shifted_exp))


def _most_probable_language(languages: Column, probabilities: Column) -> Column:
    return F.element_at(
        languages,
        F.array_position(probabilities, F.array_max(probabilities)).cast("int"),
    )
