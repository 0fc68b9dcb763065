"""Mix sources to target weights using entropy balancing (Hainmueller, 2012), implemented entirely in Spark SQL.

Each document gets a sampling rate, its expected number of copies. Entropy balancing picks the rates that meet every
source's target word count while minimizing relative entropy from a uniform rate of 1. The rates have the form
``min(max_repeats, exp(tilt * size))``, with one tilt per source, solved by Newton's method on the convex dual.
Upsampling and downsampling therefore fall mostly on long documents, affecting as few documents as possible.

The solver runs on a per-source histogram of document sizes. The texts are scanned twice and never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.errors import InvalidArgumentError, TrainingError
from candlemill.frames import broadcast_if_small
from candlemill.llm.frames import (
    add_exclusive_prefix_sum,
    join_null_safe,
    prepare_lookup_table,
    unnest_columns,
    nest_columns,
)
from candlemill.runtime import materialize_as_table

_TOLERANCE = 1e-6
# Newton steps that leave the bracket fall back to bisection, so the solver converges well before this limit.
_MAX_ITERATIONS = 200
# Rates are rounded within log-scale size bands, with this many bands per doubling in size.
_BANDS_PER_DOUBLING = 16


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` (word count), ``source_size``, the source's ``target``, ``rate`` and ``copies`` to ``docs``.

    ``weights`` has ``source`` and ``weight`` columns. A budget of ``volume`` times the total word count is allocated
    by weight. Each target is capped at ``max_repeats`` times the source's size, and the excess is redistributed.
    Rates are rounded deterministically to whole copies so that each source's word count is close to its target.

    Null is treated as a regular source. Sources without a positive weight get no copies. Null or blank text has size
    0 and rate 1. Rows with the same id and text are all counted and rounded identically. Other columns pass through
    unless they collide with an output column. Empty input produces empty output. Documents are never split, so if one
    is larger than the rest of its source combined, the word count can miss the target by up to half its size.
    """
    if volume < 0 or max_repeats < 1:
        raise InvalidArgumentError(
            "the volume cannot be negative, and a document must be allowed one copy"
        )
    size = F.coalesce(
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("long")
    nested_df = nest_columns(
        docs,
        source=F.col("source"),
        size=size,
        draw=F.xxhash64(F.lit(seed), "doc_id", "text"),
    )
    sizes_df = materialize_as_table(nested_df.drop("row"))
    histogram = materialize_as_table(sizes_df.groupBy("source", "size").count())
    sources_df = _solve_tilts(
        histogram,
        _compute_source_targets(histogram, weights, volume, max_repeats),
        max_repeats,
    )

    def add_rates(df: DataFrame) -> DataFrame:
        rates_df = join_null_safe(df, sources_df, ["source"]).withColumn(
            "rate", _sampling_rate(max_repeats)
        )
        band = F.floor(F.log2("size") * _BANDS_PER_DOUBLING).alias("band")
        stratum = F.struct(
            "source", band, F.floor("rate").alias("low"), F.ceil("rate").alias("high")
        )
        return rates_df.withColumn("stratum", stratum)

    cutoffs_df = prepare_lookup_table(
        _compute_stratum_cutoffs(
            add_rates(sizes_df),
            prepare_lookup_table(_compute_stratum_quotas(add_rates(histogram))),
        )
    )
    copies = F.when(F.col("draw") <= F.col("cutoff"), F.col("stratum.high")).otherwise(
        F.col("stratum.low")
    )
    output_cols = {
        name: F.col(name) for name in ("size", "source_size", "target", "rate")
    }
    return unnest_columns(
        add_rates(nested_df).join(cutoffs_df, "stratum", "left"),
        **output_cols,
        copies=copies,
    )


def explode_copies(mixed_df: DataFrame, seed: int = 0) -> DataFrame:
    """Repeat each row from :func:`mix_sources` ``copies`` times, then shuffle to spread the duplicates apart."""
    df = nest_columns(mixed_df).select(
        "row",
        F.posexplode(F.expr("array_repeat(0, int(row.copies))")).alias(
            "copy", "filler"
        ),
    )
    sort_key = F.xxhash64(F.lit(seed), "copy", "row.doc_id", "row.text")
    return unnest_columns(
        df.select("row", sort_key.alias("place"))
        .repartition("place")
        .sortWithinPartitions("place")
    )


def _sampling_rate(max_repeats: int) -> Column:
    capped_rate = F.least(
        F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_repeats))
    )
    is_saturated = F.expr(f"size > 0 AND target >= {max_repeats} * source_size")
    is_excluded = F.expr("weight = 0 OR target = 0 AND source_size > 0")
    return (
        F.when(is_excluded, 0.0)
        .when(is_saturated, float(max_repeats))
        .otherwise(capped_rate)
    )


def _compute_source_targets(
    histogram: DataFrame, weights: DataFrame, volume: float, max_repeats: int
) -> DataFrame:
    """Compute each source's ``target`` by water-filling: raise words per unit weight until the budget is allocated."""
    sizes_df = histogram.groupBy("source").agg(
        F.expr("sum(size * count) AS source_size"),
        F.expr("min(nullif(size, 0)) AS shortest"),
        F.expr("nullif(max(size), 0) AS longest"),
        F.expr(
            "try_divide(sum(double(size) * size * count), sum(size * count)) AS typical"
        ),
    )
    valid_weights_df = weights.filter("weight > 0 AND weight < double('inf')")
    totals_df = valid_weights_df.groupBy("source").agg(
        F.expr("sum(double(weight)) AS weight")
    )
    sources_df = materialize_as_table(
        join_null_safe(sizes_df, totals_df, ["source"], "left").fillna({"weight": 0.0})
    )
    max_words = F.col("source_size") * float(max_repeats)
    level = 0.0
    while True:
        is_capped = F.col("weight") * level >= max_words
        remaining = F.sum("source_size") * volume - F.sum(
            F.when(is_capped, max_words).otherwise(0.0)
        )
        next_level = sources_df.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources_df.withColumn(
                "target", F.least(F.col("weight") * level, max_words)
            )
        level = next_level


def _solve_tilts(
    histogram: DataFrame, sources_df: DataFrame, max_repeats: int
) -> DataFrame:
    """Solve for each source's ``tilt``, computing all dual gradients and curvatures in one aggregation per iteration.

    The rate cap makes the gradient non-smooth, so each source maintains a bracket around its root.
    """
    n_sources = sources_df.count()
    log_ratio = F.log(F.try_divide("target", "source_size"))
    tilts = [
        F.coalesce(log_ratio / F.col(size_col), F.lit(0.0))
        for size_col in ("shortest", "typical", "longest")
    ]
    key_cols = ["source", "weight", "source_size", "target"]
    state_df = sources_df.select(
        *key_cols,
        F.least(*tilts).alias("low"),
        tilts[1].alias("tilt"),
        F.greatest(*tilts).alias("high"),
    )
    for _ in range(_MAX_ITERATIONS):
        joined_df = join_null_safe(
            histogram, broadcast_if_small(state_df, n_sources), ["source"]
        )
        derivatives_df = (
            joined_df.withColumn("rate", _sampling_rate(max_repeats))
            .groupBy(*key_cols, "low", "tilt", "high")
            .agg(
                F.expr("sum(rate * size * count) - target AS gradient"),
                F.expr(
                    f"sum(if(rate < {max_repeats}, rate * size * size * count, 0)) AS curvature"
                ),
            )
        )
        brackets_df = derivatives_df.selectExpr(
            *key_cols,
            "tilt",
            "if(gradient < 0, tilt, low) AS low",
            "if(gradient > 0, tilt, high) AS high",
            "tilt - try_divide(gradient, curvature) AS newton",
            f"abs(gradient) <= {_TOLERANCE}D * target AS solved",
        )
        next_tilt = F.expr(
            "CASE WHEN solved THEN tilt WHEN newton > low AND newton < high THEN newton"
            " ELSE sign(low) * sqrt(low * high) END"
        )
        state_df = materialize_as_table(
            brackets_df.withColumn("tilt", next_tilt).drop("newton")
        )
        if state_df.filter("NOT solved").isEmpty():
            return broadcast_if_small(state_df.select(*key_cols, "tilt"), n_sources)
    raise TrainingError(f"the sources' rates did not settle in {_MAX_ITERATIONS} steps")


def _compute_stratum_quotas(histogram: DataFrame) -> DataFrame:
    """Compute the ``quota`` for each ``stratum``: the number of documents whose rate is rounded up.

    A source has at most a few hundred strata, processed in descending order of document size. Each compensates for
    the accumulated rounding error while keeping the remaining word count within what later strata can supply.
    """
    strata_df = (
        histogram.filter("stratum.low < stratum.high")
        .groupBy("stratum")
        .agg(
            F.expr("sum(count) AS docs"),
            F.expr("double(sum(size * count)) AS words"),
            F.expr("sum((rate - stratum.low) * size * count) AS wanted"),
        )
    )

    def allocate_quota(acc: Column, stratum: Column) -> Column:
        avg_size = stratum["words"] / stratum["docs"]
        remaining_words = acc["later"] - stratum["words"]
        lower = F.ceil((acc["due"] - remaining_words) / avg_size)
        upper = F.floor(acc["due"] / avg_size)
        clamped = F.greatest(
            lower, F.least(upper, F.round((stratum["wanted"] + acc["owed"]) / avg_size))
        )
        candidate = F.when(lower <= upper, clamped).otherwise(
            F.round((acc["due"] - remaining_words / 2) / avg_size)
        )
        quota = F.greatest(F.lit(0), F.least(stratum["docs"], candidate)).cast("long")
        return F.struct(
            (acc["due"] - quota * avg_size).alias("due"),
            remaining_words.alias("later"),
            (acc["owed"] + stratum["wanted"] - quota * avg_size).alias("owed"),
            F.array_append(acc["quotas"], quota).alias("quotas"),
        )

    by_source_df = strata_df.groupBy("stratum.source").agg(
        F.sort_array(
            F.collect_list(F.struct("stratum", "docs", "words", "wanted")), asc=False
        ).alias("steps"),
        F.expr(
            "struct(sum(wanted) due, sum(words) later, 0D owed, cast(array() AS array<long>) quotas) AS start"
        ),
    )
    quotas = F.aggregate("steps", F.col("start"), allocate_quota)["quotas"]
    quotas_df = by_source_df.select(
        F.inline(F.arrays_zip(F.col("steps.stratum"), quotas)).alias("stratum", "quota")
    )
    return quotas_df.filter("quota > 0")


def _compute_stratum_cutoffs(df: DataFrame, quotas_df: DataFrame) -> DataFrame:
    """Compute the ``cutoff`` for each ``stratum`` such that documents with ``draw <= cutoff`` fill its quota."""
    draws_df = df.join(quotas_df, "stratum").groupBy("stratum", "quota", "draw").count()
    cumulative_df = add_exclusive_prefix_sum(
        draws_df, ["stratum"], F.shiftright("draw", 52), "draw"
    )
    return (
        cumulative_df.filter("before + count / 2 <= quota")
        .groupBy("stratum")
        .agg(F.max("draw").alias("cutoff"))
    )
