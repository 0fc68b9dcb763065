"""A suffix array and its longest-common-prefix (LCP) array over many sequences, built by prefix doubling.

A symbol that occurs only once cannot be part of a repeat. Such symbols are dropped and split their sequence into
*segments*; each suffix ends at the end of its segment. The ``stretch`` column holds the segment length.
"""

from math import isqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.frames import union_by_name
from candlemill.llm.frames import add_exclusive_prefix_sum, prepare_lookup_table
from candlemill.runtime import materialize_as_table

_SYMBOL_SECTIONS = 4096
# Classes of up to this many tied suffixes are sorted in one task. Larger ones are pre-aggregated to avoid skew.
LARGE_CLASS = 1024


def sort_suffixes(symbols: DataFrame) -> DataFrame:
    """Rank the suffixes of ``symbols``, which has one ``symbol`` per ``sequence`` and ``position``.

    ``rank`` is the index in the suffix array; equal suffixes share their lowest index. ``symbol`` is encoded as an
    integer, ``length`` is the suffix length, and ``bound`` is an upper bound on the LCP with the next smaller suffix.
    It is 0 if and only if there is no common prefix.

    Each pass doubles the length of the prefix by which suffixes are compared (Manber and Myers, 1993), and only
    reads the segments that are at least that long.
    """
    active = materialize_as_table(_rank_by_first_symbol(symbols))
    n_suffixes, max_length = active.agg(F.count("*"), F.max("stretch")).first()
    finished, prefix_len, has_skew = [], 1, True
    while n_suffixes and prefix_len < max_length:
        finished.append(active.filter(F.col("stretch") < prefix_len))
        has_skew = (
            has_skew
            and not active.filter(
                f"length >= {prefix_len} AND tied > {LARGE_CLASS}"
            ).isEmpty()
        )
        active = materialize_as_table(
            _prefix_doubling_step(
                active.filter(F.col("stretch") >= prefix_len),
                prefix_len,
                n_suffixes,
                has_skew,
            )
        )
        prefix_len *= 2
    return union_by_name([*finished, active]).drop("stretch", "tied")


def lcp_array(suffixes: DataFrame) -> DataFrame:
    """Return one row per distinct suffix: ``rank``, ``first`` occurrence, and ``lcp`` with the previous suffix by rank.

    If a suffix and its predecessor both continue the pair one position earlier, their LCP is that pair's LCP minus
    one. Only the remaining (irreducible) pairs are compared, in O(n log n) total steps (Kärkkäinen, Manzini and
    Puglisi, 2009).
    """
    entries = materialize_as_table(
        suffixes.groupBy("rank", "length", "bound").agg(
            F.count("*").alias("count"),
            F.min(F.struct("sequence", "position")).alias("first"),
        )
    )
    positions = entries.selectExpr("rank", "bound", "first.*", "length")
    predecessors = entries.selectExpr(
        "rank + count AS rank",
        "struct(first.sequence, first.position, length) AS other",
    )
    window = Window.partitionBy("sequence").orderBy("position")
    pair = F.struct("position", "other.sequence", "other.position")
    next_pair = F.struct(
        F.col("position") + 1, "other.sequence", F.col("other.position") + 1
    )
    pairs = positions.filter("bound > 0").join(predecessors, "rank")
    pairs = materialize_as_table(
        pairs.withColumn("continues", F.lag(next_pair).over(window).eqNullSafe(pair))
    )

    all_pairs = union_by_name(
        [
            _find_first_mismatch(pairs.filter("NOT continues"), suffixes),
            pairs.filter("continues"),
        ]
    )
    lcp = F.last("match_end", ignorenulls=True).over(window) - F.col("position")
    matched = all_pairs.select(
        "rank",
        F.struct("sequence", "position").alias("first"),
        lcp.cast("long").alias("lcp"),
    )
    return matched.unionByName(
        entries.filter("bound = 0").selectExpr("rank", "first", "0L AS lcp")
    )


def _rank_by_first_symbol(symbols: DataFrame) -> DataFrame:
    repeated = symbols.groupBy("symbol").count().filter("count > 1")
    ranks = add_exclusive_prefix_sum(
        repeated, [], F.pmod(F.xxhash64("symbol"), F.lit(_SYMBOL_SECTIONS)), "symbol"
    )
    ranked = symbols.join(prepare_lookup_table(ranks), "symbol")
    segment_id = F.col("position") - F.row_number().over(
        Window.partitionBy("sequence").orderBy("position")
    )
    segment_window = Window.partitionBy("sequence", "skipped")
    return ranked.withColumn("skipped", segment_id).select(
        "sequence",
        "position",
        F.col("before").alias("symbol"),
        F.col("before").alias("rank"),
        F.col("count").alias("tied"),
        (F.max("position").over(segment_window) - F.col("position") + 1).alias(
            "length"
        ),
        F.count("*").over(segment_window).alias("stretch"),
        F.lit(0).cast("long").alias("bound"),
    )


def _prefix_doubling_step(
    suffixes: DataFrame, prefix_len: int, n_suffixes: int, has_skew: bool
) -> DataFrame:
    """Break ties on the first ``prefix_len`` symbols using the rank of the suffix ``prefix_len`` positions later."""
    next_rank = F.lead("rank", prefix_len).over(
        Window.partitionBy("sequence").orderBy("position")
    )
    paired = suffixes.withColumn(
        "next_rank", F.when(F.col("length") > prefix_len, next_rank).otherwise(-1)
    )
    is_active = F.col("length") >= prefix_len
    is_large = is_active & (F.col("tied") > LARGE_CLASS)

    # A fully compared suffix keeps its rank and gets its own window partition, separate from others of that rank.
    window = Window.partitionBy("rank", "on_its_own").orderBy("next_rank")
    refined = (
        paired.filter(~is_large)
        .withColumn("on_its_own", F.when(~is_active, F.struct("sequence", "position")))
        .withColumns(
            {
                "before": F.rank().over(window) - 1,
                "count": F.count("*").over(window.rangeBetween(0, 0)),
            }
        )
    )
    if has_skew:
        classes = paired.filter(is_large).groupBy("rank", "next_rank").count()
        offsets = add_exclusive_prefix_sum(
            classes, ["rank"], F.expr(f"next_rank div {isqrt(n_suffixes)}"), "next_rank"
        )
        refined = union_by_name(
            [
                refined,
                paired.filter(is_large).join(
                    prepare_lookup_table(offsets), ["rank", "next_rank"]
                ),
            ]
        )
    lcp_bound = F.expr(f"if(before > 0, {2 * prefix_len}, bound)")
    reranked = refined.withColumns(
        {"rank": F.expr("rank + before"), "tied": F.col("count"), "bound": lcp_bound}
    )
    return reranked.select(suffixes.columns)


def _find_first_mismatch(pairs: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Add ``match_end``, the first position at which a suffix differs from the ``other`` one."""
    symbols = F.sort_array(F.collect_list(F.struct("position", "symbol")))["symbol"]
    segments = suffixes.groupBy(
        "sequence", F.expr("position + length").alias("end")
    ).agg(symbols.alias("symbols"))
    segments = materialize_as_table(segments)
    max_lcp = "int(least(bound, length, other.length))"
    left = (
        pairs.withColumn("end", F.expr("position + length"))
        .join(segments, ["sequence", "end"])
        .selectExpr(*pairs.columns, f"slice(symbols, -length, {max_lcp}) AS opening")
    )
    right = segments.toDF("other_sequence", "other_end", "symbols")
    joined = left.join(
        right,
        F.expr(
            "other_sequence = other.sequence AND other_end = other.position + other.length"
        ),
    )
    matches = (
        f"zip_with(opening, slice(symbols, -other.length, {max_lcp}), (a, b) -> a = b)"
    )
    match_end = f"position + array_position(array_append({matches}, false), false) - 1 AS match_end"
    return joined.selectExpr(*pairs.columns, match_end)
