"""Document fingerprints by consistent weighted sampling (Ioffe, 2010), in pure Spark SQL.

A document is a bag of lower-cased words, each weighted by its count. Two fingerprints match in any given sample with a
probability equal to the generalised Jaccard similarity of the bags: the sum of the minimum counts divided by the sum
of the maximum counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.errors import InvalidArgumentError
from candlemill.llm.frames import sanitize_text

# Hex digits kept per sample. Different samples collide with probability 1 / 16 ** HEX_DIGITS_PER_SAMPLE.
HEX_DIGITS_PER_SAMPLE = 4
# The minimum key is exponentially distributed with mean 1 / word count. It exceeds this multiple of its mean once in
# 10 ** 13 samples, so keys whose lower bound is above that cutoff are not computed.
_PRUNING_THRESHOLD = 30


def compute_fingerprints(
    docs: DataFrame,
    text_col: str = "text",
    samples: int = 32,
    seed: int = 0,
    ids: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``ids`` columns and a ``fingerprint`` of each full text: a string of ``samples`` hex digit groups.

    Words are counted within each row and sampled before the shuffle, so only one small row per document is shuffled.

    Null, empty and blank texts share one fingerprint. Rows are deduplicated by id and text, so an id with two texts
    yields two rows. A null id is treated like any other id, other columns are ignored, and empty input yields an
    empty result.
    """
    if samples < 1:
        raise InvalidArgumentError("a fingerprint needs at least one sample")
    min_keys = [
        F.min(F.expr(_sample_key(sample_index, seed)))
        for sample_index in range(samples)
    ]
    id_aliases = {f"id_{index}": name for index, name in enumerate(ids)}
    sampled = (
        _weighted_terms(docs, text_col, id_aliases)
        .groupBy(*id_aliases, "text_hash")
        .agg(F.array(*min_keys).alias("keys"))
    )
    digits = F.transform(
        "keys",
        lambda key: F.lpad(
            F.hex(F.pmod(F.xxhash64(key), F.lit(16**HEX_DIGITS_PER_SAMPLE))),
            HEX_DIGITS_PER_SAMPLE,
            "0",
        ),
    )
    return sampled.select(*id_aliases, F.lower(F.array_join(digits, ""))).toDF(
        *ids, "fingerprint"
    )


def estimate_similarity(first: Column | str, second: Column | str) -> Column:
    """Estimate text similarity, from 0 to 1, as the fraction of samples in which two fingerprints match."""
    left, right = (
        F.regexp_extract_all(column, F.lit(f".{{{HEX_DIGITS_PER_SAMPLE}}}"), 0)
        for column in (first, second)
    )
    return (
        F.size(F.array_remove(F.zip_with(left, right, lambda a, b: a == b), False))
        * HEX_DIGITS_PER_SAMPLE
        / F.length(first)
    )


def _weighted_terms(
    docs: DataFrame, text_col: str, id_aliases: dict[str, str]
) -> DataFrame:
    """Return one row per document and distinct word, with its hash and count. A text without words gets term 0."""
    words = F.array_remove(F.split(F.lower(sanitize_text(text_col)), r"\s+"), "")
    terms = F.sort_array(F.transform(words, lambda word: F.xxhash64(word)))
    run_starts = "filter(transform(terms, (term, i) -> i), i -> i = 0 OR terms[i] != terms[i - 1])"
    ids = (F.col(name).alias(alias) for alias, name in id_aliases.items())
    return (
        docs.select(*ids, F.xxhash64(text_col).alias("text_hash"), terms.alias("terms"))
        .withColumn("starts", F.expr(run_starts))
        .select("*", F.posexplode_outer("starts").alias("run", "start"))
        .selectExpr(
            *id_aliases,
            "text_hash",
            "coalesce(get(terms, start), 0) AS term",
            "greatest(double(coalesce(get(starts, run + 1), size(terms)) - start), 1) AS weight",
            f"coalesce({_PRUNING_THRESHOLD}D / greatest(size(terms), 1), 0) AS hopeless",
        )
    )


def _sample_key(sample_index: int, seed: int) -> str:
    """Build the SQL for a weighted term's key in one sample; the term with the minimum key is selected.

    With r and c drawn from Gamma(2, 1) and b uniform, the weight is quantised to t = floor(ln(weight) / r + b), and
    the key is c / exp(r * (t + 1 - b)). It depends only on the term and t, so it also identifies the selected pair.

    r * b and r * (1 - b) are independent exponential variables, and are drawn as -ln(u_lower) and -ln(u_upper), while
    c is -ln(u_product), using the product of two more uniform variables. Then t is 0 if and only if
    weight * u_upper < 1, and the key has a lower bound that needs no logarithm.
    """
    hash_a, hash_b = (
        f"xxhash64(term ^ xxhash64({seed}L, {sample_index}L, {salt}L))"
        for salt in (0, 1)
    )
    u_upper = _uniform(hash_a, 36, 28)
    u_lower = _uniform(hash_b, 0, 28)
    u_product = f"{_uniform(hash_a, 0, 18)} * {_uniform(hash_a, 18, 18)}"
    level = f"floor(ln(weight / {u_lower}) / -ln({u_lower} * {u_upper}))"
    lower_bound = f"(1 - {u_product}) * {u_upper} * if(weight * {u_upper} < 1, 1D, {u_lower} / weight)"
    key = f"-ln({u_product}) * {u_upper} * if(weight * {u_upper} < 1, 1D, pow({u_lower} * {u_upper}, {level}))"
    return f"if({lower_bound} > hopeless, float('inf'), float({key}))"


def _uniform(hash_expr: str, offset: int, num_bits: int) -> str:
    """Build the SQL for a uniform value in (0, 1) from ``num_bits`` bits of ``hash_expr``, starting at ``offset``."""
    return f"((({hash_expr} >> {offset} & {2**num_bits - 1}) + 0.5D) * {2**-num_bits}D)"
