"""Deduplicate runs of lines across the corpus using a line-level suffix array.

Lines are split on line feeds and matched exactly using a 96-bit hash. Documents are ordered by ``doc_id``, nulls
first. Rows with the same id and text are treated as one document and get the same result. Rows with the same id but
different texts are separate documents, ordered by text hash.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.llm.frames import let, unnest_columns, nest_columns
from candlemill.llm.lcp_intervals import find_earlier_matches
from candlemill.llm.shingles import filter_similar_pairs
from candlemill.operators.salting import join_lookup
from candlemill.runtime import materialize_as_table

_SHINGLE_WORDS = 5
# Upper bound on the number of lines in a document.
_ALL_LINES = 2**31 - 2


def find_repeated_runs(docs: DataFrame) -> DataFrame:
    """Return the maximal runs of lines that also occur earlier in the same or another document.

    Each run has ``doc_id``, ``start`` (zero-based line offset) and ``length`` (line count), plus the ``source_doc_id``
    and ``source_start`` of an earlier occurrence. Runs may overlap, but no run is contained in another.
    """
    return _find_maximal_runs(docs).selectExpr(
        "sequence.doc_id",
        "start",
        "length",
        "source.sequence.doc_id AS source_doc_id",
        "source.position source_start",
    )


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 20, near_copy_from: float | None = None
) -> DataFrame:
    """Remove duplicate runs of lines from ``text`` and add a ``lines_removed`` count.

    A run is removed if it has at least ``min_chars`` characters, including internal line feeds. Short lines, such as
    blank lines or closing braces, are therefore removed only as part of a longer run. First occurrences are kept.

    This reduces a near-duplicate to its few edited lines, which downstream deduplication cannot detect. To avoid
    that, set ``near_copy_from`` to a similarity threshold: all of a document's lines are removed if its 5-word shingle
    similarity to the source document of one of its runs meets the threshold.

    All rows are preserved, and empty input produces empty output. Null text stays null, and fully duplicated text
    becomes empty. Other columns pass through, except that an existing ``lines_removed`` is overwritten.
    """
    runs_df = _find_maximal_runs(docs)
    if near_copy_from is not None:
        runs_df = _expand_near_duplicate_runs(
            docs, materialize_as_table(runs_df), near_copy_from
        )
    doc_runs_df = runs_df.groupBy("sequence").agg(
        F.collect_list(F.struct("start", "length")).alias("runs")
    )
    joined_df = nest_columns(docs, sequence=_document_key()).join(
        materialize_as_table(doc_runs_df), "sequence", "left"
    )
    deduped = let(
        F.split("row.text", "\n"),
        lambda lines: _remove_runs(lines, F.sort_array("runs"), min_chars),
    )
    deduped_df = joined_df.withColumn(
        "edited", F.when(F.col("runs").isNotNull(), deduped)
    )
    removed_count = F.coalesce("edited.removed", F.lit(0)).cast("long")
    return unnest_columns(
        deduped_df,
        text=F.coalesce("edited.text", "row.text"),
        lines_removed=removed_count,
    )


def _document_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _find_maximal_runs(docs: DataFrame) -> DataFrame:
    keyed_df = docs.select(_document_key().alias("sequence"), "text")
    lines_df = keyed_df.select(
        "sequence", F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    line_hash = F.struct(F.xxhash64("line").alias("high"), F.hash("line").alias("low"))
    symbols_df = materialize_as_table(
        lines_df.select("sequence", "position", line_hash.alias("symbol")).distinct()
    )
    end = F.col("position") + F.col("length")
    is_maximal = end > F.lag(end, default=0).over(
        Window.partitionBy("sequence").orderBy("position")
    )
    maximal_df = (
        find_earlier_matches(symbols_df)
        .withColumn("is_maximal", is_maximal)
        .filter("is_maximal")
    )
    return maximal_df.selectExpr(
        "sequence", "position AS start", "int(length) AS length", "source"
    )


def _expand_near_duplicate_runs(
    docs: DataFrame, runs_df: DataFrame, threshold: float
) -> DataFrame:
    """Replace a document's runs with one whole-document run if it is a near-duplicate of any of their sources."""
    pairs_df = runs_df.selectExpr(
        "sequence.text_hash AS one", "source.sequence.text_hash AS other"
    ).filter("one != other")
    texts_df = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    dups_df = filter_similar_pairs(
        texts_df, pairs_df.distinct(), _SHINGLE_WORDS, threshold
    ).selectExpr("one", "true AS is_copy")
    keyed_df = runs_df.selectExpr(
        "sequence", "start", "length", "sequence.text_hash AS one"
    )
    flagged_df = join_lookup(
        keyed_df, materialize_as_table(dups_df.distinct()), ["one"], "left"
    )
    expanded_df = (
        flagged_df.filter("is_copy")
        .selectExpr("sequence", "0 AS start", f"{_ALL_LINES} AS length")
        .distinct()
    )
    return expanded_df.unionByName(
        flagged_df.filter("is_copy IS NULL").select(expanded_df.columns)
    )


def _remove_runs(lines: Column, sorted_runs: Column, min_chars: int) -> Column:
    """Remove runs of at least ``min_chars`` characters. Return the remaining ``text`` and ``removed`` line count."""

    def meets_min_length(run: Column) -> Column:
        run_prefix = F.slice(
            lines, run["start"] + 1, F.least(run["length"], F.lit(min_chars + 1))
        )
        return F.length(F.array_join(run_prefix, "\n")) >= min_chars

    def get_remaining_lines(runs: Column) -> Column:
        starts = F.array_prepend(
            F.transform(runs, lambda run: run["start"] + run["length"]), 0
        )
        stops = F.array_append(runs["start"], F.size(lines))
        return F.flatten(
            F.zip_with(
                starts,
                stops,
                lambda a, b: F.slice(lines, a + 1, F.greatest(b - a, F.lit(0))),
            )
        )

    def build_result(remaining: Column) -> Column:
        return F.struct(
            F.array_join(remaining, "\n").alias("text"),
            (F.size(lines) - F.size(remaining)).alias("removed"),
        )

    return let(
        let(F.filter(sorted_runs, meets_min_length), get_remaining_lines), build_result
    )
