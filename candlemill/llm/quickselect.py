"""Find the k smallest rows of a table using quickselect (Hoare, 1961), without sorting the remaining rows."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlemill.errors import InvalidArgumentError
from candlemill.llm.frames import add_exclusive_prefix_sum
from candlemill.runtime import materialize_as_table

PIVOTS = 32


def kth_key(keys: DataFrame, k: int, n_pivots: int = PIVOTS) -> Row:
    """Return the ``k``-th smallest value (1-based) of the struct ``key``. Duplicates count, and null fields sort first.

    Each pass samples about ``n_pivots`` random keys, and counts exactly how many keys are below, equal to and above
    each. Either a pivot is the result, or only the keys between two adjacent pivots are kept for the next pass. Only
    the pivots and their counts are shuffled or collected, and the result does not depend on the sample.
    """
    keys, count = keys.select("key"), keys.count()
    if not 1 <= k <= count or n_pivots < 1:
        raise InvalidArgumentError(
            f"cannot select key {k} of {count} with {n_pivots} pivots"
        )
    while True:
        sample = (
            keys.sample(min(n_pivots / count, 1.0)).orderBy("key").limit(4 * n_pivots)
        )
        pivots = list(dict.fromkeys(row.key for row in sample.collect()))
        bucket = _pivot_bucket(
            [_struct_literal(pivot, keys.schema["key"].dataType) for pivot in pivots]
        )
        for bucket_id, count in sorted(keys.groupBy(bucket).count().collect()):
            if k <= count:
                break
            k -= count
        if bucket_id % 2:
            return pivots[bucket_id // 2]
        keys = materialize_as_table(keys.filter(bucket == bucket_id))


def rank_smallest_k(df: DataFrame, k: int) -> DataFrame:
    """Add a ``rank`` column: 1 to ``k`` for the rows with the smallest struct ``key``, and null for all others.

    Keys must be unique, and ``df`` must be cheap to scan repeatedly. Only the ``k`` selected rows are shuffled.
    """
    unranked = df.withColumn("rank", F.lit(None).cast("long"))
    if k == 0:
        return unranked
    in_top_k = F.col("key") <= _struct_literal(
        kth_key(df, k), df.schema["key"].dataType
    )
    top_k = (
        df.filter(in_top_k)
        .repartitionByRange("key")
        .selectExpr("*", "spark_partition_id() AS range", "1 AS count")
    )
    ranked = add_exclusive_prefix_sum(
        materialize_as_table(top_k), [], F.col("range"), "key"
    )
    return ranked.select(*df.columns, (F.col("before") + 1).alias("rank")).union(
        unranked.filter(~in_top_k)
    )


def _pivot_bucket(pivots: list[Column], offset: int = 0) -> Column:
    """Return bucket ``2 * i + 1`` for a key equal to sorted pivot ``i``, and ``2 * i`` for the range just below it."""
    if not pivots:
        return F.lit(2 * offset).cast("long")
    middle, key = len(pivots) // 2, F.col("key")
    return (
        F.when(key < pivots[middle], _pivot_bucket(pivots[:middle], offset))
        .when(
            key > pivots[middle],
            _pivot_bucket(pivots[middle + 1 :], offset + middle + 1),
        )
        .otherwise(2 * (offset + middle) + 1)
    )


def _struct_literal(key: Row, data_type: StructType) -> Column:
    fields = zip(key, data_type.fields, strict=True)
    return F.struct(
        *(
            F.lit(value).cast(field.dataType).alias(field.name)
            for value, field in fields
        )
    )
