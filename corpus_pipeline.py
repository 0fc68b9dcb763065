"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All stages but the last
return the ``documents`` columns. Every stage processes texts without truncation, ignores extra columns, and returns
an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm.batches import configure_arrow_batch_size
from candlemill.llm.jaccard_join import drop_near_duplicates
from candlemill.llm.line_dedup import drop_repeated_lines
from candlemill.llm.mixing import explode_copies
from candlemill.llm.queries import (
    TOXICITY_THRESHOLD,
    read_table,
    standard_mix,
    standard_pieces,
    toxicity_score,
)
from candlemill.runtime import materialize_as_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
NEAR_DUPLICATE_THRESHOLD = 0.8


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring at or above the toxicity threshold. Null and empty texts are kept as non-toxic."""
    configure_arrow_batch_size(spark)
    is_empty = F.coalesce("text", F.lit("")) == ""
    return docs.filter(
        is_empty | (toxicity_score(spark, docs, sf_dir) < TOXICITY_THRESHOLD)
    ).select(*COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate spans of lines, keeping the first occurrence, and drop documents left with only whitespace.

    A document that is a near-duplicate of the one it repeats is dropped entirely, since the next stage could not match
    the remaining fragment. Null and empty texts pass through unchanged. Rows with the same ID and text are kept or
    dropped together.
    """
    configure_arrow_batch_size(spark)
    deduplicated_df = drop_repeated_lines(
        docs.select(*COLUMNS), near_copy_from=NEAR_DUPLICATE_THRESHOLD
    )
    filtered_df = deduplicated_df.filter(
        (F.col("lines_removed") == 0) | F.col("text").rlike(r"\S")
    )
    return filtered_df.withColumn("n_chars", F.length("text").cast("long")).select(
        *COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, along with all blank documents.

    Documents are near-duplicates if their 5-word shingles have a Jaccard similarity of at least 0.8.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(
        docs.select(*COLUMNS), width=5, threshold=NEAR_DUPLICATE_THRESHOLD
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target source weights. Copies keep their ``doc_id``.

    Rows with null or empty text are emitted once, and a null source is treated as its own source. Duplicate rows are
    counted separately and sampled identically.
    """
    return explode_copies(
        standard_mix(docs.select(*COLUMNS)).select(*COLUMNS, "copies")
    ).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row, treating null text as empty, and return the chunks with their token IDs.

    Chunks from the same copy of a document share a ``row_id``.
    """
    configure_arrow_batch_size(spark)
    return standard_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs
