"""Queries that apply each operator to a full table in ``data_dir``, using our production settings.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic), ``pages`` (page_id,
url, html), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding), each in ``<name>.parquet``.
Queries that send text to Python workers configure the session's Arrow batch size first.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.errors import MissingInputError
from candlemill.frames import create_local_df, union_by_name
from candlemill.llm.batches import configure_arrow_batch_size
from candlemill.llm.clustering import cluster_vectors
from candlemill.llm.extraction import (
    extract_main_text,
    label_by_markup,
    train_extractor,
)
from candlemill.llm.fingerprints import compute_fingerprints
from candlemill.llm.frames import add_exclusive_prefix_sum, prepare_lookup_table
from candlemill.llm.jaccard_join import similarity_components
from candlemill.llm.language_id import identify_document_languages, identify_languages
from candlemill.llm.language_model import train_language_model
from candlemill.llm.line_dedup import drop_repeated_lines
from candlemill.llm.mixing import mix_sources
from candlemill.llm.packing import pack_sequences, explode_pieces
from candlemill.llm.page_links import extract_declared_links
from candlemill.llm.resampling import importance_resample
from candlemill.llm.top_k import quantize, top_k
from candlemill.llm.toxicity import train_toxicity
from candlemill.llm.url_filter import classify_urls
from candlemill.llm.urls import RULE_SCHEMA
from candlemill.llm.warc import read_warc, write_warc
from candlemill.runtime import materialize_as_table, new_scratch_path

TOXICITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER = "byte_bpe_50k.json"
# Each rule is (action, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_score(spark: SparkSession, docs: DataFrame, data_dir: str) -> Column:
    """Train a toxicity model on ``docs``, excluding held-out labels, and return a column that scores ``text``."""
    return train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~_is_held_out())
    ).score()


def standard_mix(docs: DataFrame) -> DataFrame:
    """Upsample the corpus by 50%, using each document at most twice. Source weights cycle 5, 2, 1 in name order."""
    source_order = F.asc_nulls_last("source")
    partitioned = docs.select("source").distinct().repartitionByRange(source_order)
    sources = materialize_as_table(
        partitioned.selectExpr("source", "spark_partition_id() AS range", "1 AS count")
    )
    weight = F.lit(list(SOURCE_WEIGHTS))[
        (F.col("before") % len(SOURCE_WEIGHTS)).cast("int")
    ]
    weights = add_exclusive_prefix_sum(
        sources, [], F.col("range"), source_order
    ).select("source", weight.alias("weight"))
    return mix_sources(docs, weights, volume=1.5, max_repeats=2)


def standard_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into 1,024-token sequences and return each piece with its ``ids``, checksum and input row id."""
    base_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not base_dir:
        raise MissingInputError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER}"
        )
    pieces = explode_pieces(
        pack_sequences(
            docs,
            os.path.join(base_dir, TOKENIZER),
            capacity=1024,
            pad_powers_of_two=False,
        )
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "row_id",
        "ids",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint for every document."""
    return compute_fingerprints(read_table(spark, data_dir, "documents"))


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a connected component of near-duplicates (3-word shingles, Jaccard at least 0.9)."""
    configure_arrow_batch_size(spark)
    return similarity_components(
        read_table(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any runs of lines that occur earlier in the corpus."""
    deduplicated = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.withColumn("n_chars", F.length("text").cast("long"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back, and return each record with its resolved payload's size and digest."""
    configure_arrow_batch_size(spark)
    warc_dir = new_scratch_path(spark)
    write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    records = materialize_as_table(
        read_warc(spark, warc_dir).selectExpr(
            "bigint(headers['warc-page-id']) AS page_id",
            "bigint(length(payload)) AS payload_bytes",
            "sha2(payload, 256) AS payload_digest",
            "record_type",
            "record_id",
            "headers['warc-refers-to'] AS original_id",
        )
    )
    referenced_ids = (
        records.dropna(subset=["original_id"])
        .select(F.col("original_id").alias("record_id"))
        .distinct()
    )
    originals = records.join(referenced_ids, "record_id").selectExpr(
        "record_id AS original_id",
        "struct(page_id, payload_bytes, payload_digest) AS original",
    )
    responses = records.filter("original_id IS NULL").drop("record_id", "original_id")
    revisits = records.join(
        prepare_lookup_table(originals.distinct()), "original_id"
    ).select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        "original.page_id",
    )
    return responses.withColumn("refers_to", F.lit(None).cast("long")).union(revisits)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every tokenized document piece in the packed sequences."""
    configure_arrow_batch_size(spark)
    return standard_pieces(read_table(spark, data_dir, "documents")).drop(
        "row_id", "ids"
    )


def main_texts(
    spark: SparkSession, data_dir: str, labelled: DataFrame | None = None
) -> DataFrame:
    """Extract the main text of every page.

    The model is trained on up to 150 pages whose markup identifies the article, plus any ``labelled`` rows of
    ``html`` and ``main_text``. It only learns the layouts present in that training data.
    """
    configure_arrow_batch_size(spark)
    pages = read_table(spark, data_dir, "pages")
    examples = materialize_as_table(label_by_markup(pages, sample_pages=150))
    extractor = train_extractor(
        examples if labelled is None else union_by_name([examples, labelled])
    )
    return extract_main_text(pages, extractor).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. Labels for a quarter of the ids are held out for evaluation."""
    configure_arrow_batch_size(spark)
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        toxicity_score(spark, docs, data_dir).alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours by quantized inner product for each vector whose id is a multiple of 50."""
    vectors = _read_quantized_embeddings(spark, data_dir)
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that the standard mix samples from each document."""
    mixed = standard_mix(read_table(spark, data_dir, "documents"))
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "rate",
        "copies",
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every page and document, using a text model trained on the documents' ``lang``.

    Each row has either a ``page_id`` or a ``doc_id``. Document rows are used to detect incorrect ``lang`` labels.
    """
    configure_arrow_batch_size(spark)
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs)
    pages = identify_languages(read_table(spark, data_dir, "pages"), model)
    return union_by_name([pages, identify_document_languages(docs, model)]).select(
        "doc_id", *pages.columns
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest rule matching its URL, or else by the rules matching its aliases."""
    configure_arrow_batch_size(spark)
    pages = read_table(spark, data_dir, "pages")
    rules = create_local_df(spark, URL_RULES, RULE_SCHEMA)
    return classify_urls(
        pages.select("page_id", "url"), rules, extract_declared_links(pages)
    ).drop("url")


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight against the benchmark texts, and its rank if in the 25% resampled."""
    configure_arrow_batch_size(spark)
    docs = read_table(spark, data_dir, "documents")
    target = read_table(spark, data_dir, "benchmark")
    return importance_resample(docs, target, share=0.25, min_words=20, seed=7)


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five k-means iterations with k=40 and return each quantized vector's cluster and centroid digest."""
    members, clusters, inertia = cluster_vectors(
        _read_quantized_embeddings(spark, data_dir),
        dimensions=64,
        k=40,
        rounds=5,
        seed=2,
    )
    cluster_stats = clusters.selectExpr(
        "cluster",
        "inertia AS cluster_inertia",
        f"{inertia}L AS inertia",
        "sha2(array_join(cast(centroid AS array<string>), ','), 256) AS centroid_sha256",
    )
    return members.join(cluster_stats.hint("broadcast"), "cluster").select(
        *members.columns, *cluster_stats.columns[1:]
    )


def _read_quantized_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
