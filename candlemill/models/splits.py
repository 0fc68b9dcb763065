"""Class counts, class weights, and exact stratified splits and folds.

Rows are ordered pseudo-randomly by a seeded hash of symbol and date, so splits are deterministic regardless of input
order, partitioning or task retries.
"""

import math
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.errors import TrainingError
from candlemill.functions.numbers import constant_literal

SEED = 42
NUM_FOLDS = 5
# Sentinel fold id meaning that no rows are held out.
NO_FOLD = -1
TEST_FRACTION = Fraction(1, 5)

_MIN_HASH_RANGE_BITS = 10


def compute_class_weights(df: DataFrame) -> DataFrame:
    """Return each label's row count, ``share`` of all rows and balanced class ``weight``."""
    class_counts = df.groupBy("label").agg(F.expr("count(1) AS n"))
    return (
        class_counts.selectExpr(
            "sum(n) AS total", "collect_list(struct(label, n)) AS classes"
        )
        .selectExpr("total", "size(classes) AS n_classes", "inline(classes)")
        .selectExpr(
            "label", "n", "n / total AS share", "total / (n_classes * n) AS weight"
        )
    )


def class_weights_from_counts(class_counts: np.ndarray) -> np.ndarray:
    """Compute balanced class weights from the counts of labels 0 and 1 along the last axis."""
    return class_counts.sum(axis=-1, keepdims=True) / (2 * class_counts)


def count_classes_by_fold(df: DataFrame, at_least: int) -> np.ndarray:
    """Return row counts indexed by ``fold`` and ``label``. Fails if a label has fewer than ``at_least`` total rows."""
    count_rows = df.groupBy("fold", "label").count().collect()
    counts = np.zeros(
        (max((row.fold for row in count_rows), default=0) + 1, 2), dtype=np.int64
    )
    for fold, label, n in count_rows:
        counts[fold, label] = n
    negatives, positives = counts.sum(axis=0)
    if min(negatives, positives) < at_least:
        raise TrainingError(
            f"too few training rows: label 0 has {negatives}, 1 has {positives}; each needs {at_least}"
        )
    return counts


def stratified_split(
    df: DataFrame,
    test_fraction: Fraction = TEST_FRACTION,
    num_folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split`` ('train' or 'test') and, for training rows, a cross-validation ``fold``.

    The test set has exactly ``ceil(n * test_fraction)`` rows, allocated proportionally between labels 0 and 1. Within
    a label, fold sizes differ by at most one.
    """
    ranked_df, (negatives, positives) = _add_shuffled_positions(df, seed)
    total = negatives + positives
    n_test = math.ceil(total * test_fraction)
    n_test_positive = round(Fraction(n_test * positives, total or 1))
    test_cutoff = f"if(label = 1, {n_test_positive}L, {n_test - n_test_positive}L)"
    return ranked_df.selectExpr(
        *df.columns,
        f"if(place < {test_cutoff}, 'test', 'train') AS split",
        f"if(place < {test_cutoff}, null, int((place - {test_cutoff}) % {num_folds})) AS fold",
    )


def stratified_folds(
    df: DataFrame, num_folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a ``fold`` to every row. Within a label, fold sizes differ by at most one."""
    return stratified_split(df, Fraction(0), num_folds, seed).drop("split")


def _add_shuffled_positions(df: DataFrame, seed: int) -> tuple[DataFrame, list[int]]:
    """Add ``place``, each row's zero-based shuffled position within its label, and count the rows per label.

    A window partitioned by label would run on only two tasks. Instead, each label is split into more hash-range
    buckets than there are shuffle partitions. Rows are numbered within their bucket and offset by the sizes of the
    preceding buckets. Positions are independent of the number of buckets.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = max(_MIN_HASH_RANGE_BITS, num_partitions.bit_length() + 1)
    num_buckets = 1 << bits
    hash_expr = f"xxhash64({seed}, symbol, date)"
    bucket_expr = (
        f"int(label * {num_buckets} + shiftrightunsigned({hash_expr}, {64 - bits}))"
    )
    bucketed_df = df.selectExpr("*", f"{hash_expr} AS draw", f"{bucket_expr} AS slot")
    bucket_counts = bucketed_df.groupBy("slot").count().toArrow()
    sizes = np.zeros((2, num_buckets), dtype=np.int64)
    sizes.flat[bucket_counts["slot"].to_numpy()] = bucket_counts["count"].to_numpy()
    offsets = constant_literal(
        (sizes.cumsum(axis=1) - sizes).ravel().tolist(), "array<bigint>"
    )
    rank_expr = "row_number() OVER (PARTITION BY slot ORDER BY draw, symbol, date) - 1"
    return (
        bucketed_df.selectExpr("*", f"{offsets}[slot] + {rank_expr} AS place"),
        sizes.sum(axis=1).tolist(),
    )
