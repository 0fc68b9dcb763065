"""DataFrame helpers shared by several operators. None of them runs Python on an executor."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.frames import broadcast_if_small
from candlemill.runtime import materialize_as_table


def sanitize_text(column: str) -> Column:
    """Replace nulls with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def seeded_digest(seed: int, id_column: str) -> Column:
    """Return the hex SHA-256 of ``<seed>:<id>`` as a deterministic random key. A null id is treated as empty."""
    return F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col(id_column).cast("string")), 256
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it for each array element."""
    return F.transform(F.array(value), body)[0]


def nest_columns(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in the struct ``row`` so that ``temp_columns`` can be added without name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_columns.items()),
    )


def unnest_columns(df: DataFrame, **outputs: Column) -> DataFrame:
    """Restore the columns nested by :func:`nest_columns`. ``outputs`` replace same-named columns or are appended."""
    names = df.schema["row"].dataType.names
    restored_columns = [
        outputs.pop(name.lower(), F.col("row").getField(name)).alias(name)
        for name in names
    ]
    return df.select(
        *restored_columns, *(column.alias(name) for name, column in outputs.items())
    )


def prepare_lookup_table(df: DataFrame, width: int = 1) -> DataFrame:
    """Prepare the lookup side of a join whose other side may have hot keys.

    The rows are materialized once and counted. A small table is broadcast. A larger one is shuffled directly from its
    files, which lets adaptive query execution split the join's skewed partitions. Each row counts ``width`` times
    towards the broadcast threshold.
    """
    table = materialize_as_table(df)
    return broadcast_if_small(table, width * table.count())


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the key columns from ``left``."""
    right_aliases = {key: f"other_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def add_exclusive_prefix_sum(
    counts: DataFrame, group_cols: Sequence[str], section: Column, order: Column | str
) -> DataFrame:
    """Add ``before``: the sum of ``count`` over the group's preceding rows, ordered by ``section`` and then ``order``.

    Sections are summed separately and then offset by the preceding totals, so no task has to process a whole group.
    """
    keys = [*group_cols, "section"]
    df = counts.withColumn("section", section)

    def sum_preceding(partition_by: Sequence[str], order_by: Column | str) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum("count").over(window) - F.col("count")

    totals = df.groupBy(keys).agg(F.sum("count").alias("count"))
    offsets = totals.select(
        *keys, sum_preceding(group_cols, "section").alias("section_start")
    ).filter("section_start > 0")
    joined = df.withColumn("before", sum_preceding(keys, order)).join(
        offsets, keys, "left"
    )
    return joined.select(
        *counts.columns,
        (F.col("before") + F.coalesce("section_start", F.lit(0))).alias("before"),
    )


def sample_by_hash(df: DataFrame, hash_col: Column, size: int) -> DataFrame:
    """Deterministically sample about ``size`` rows by ``hash_col``, or return all rows if there are fewer."""
    num_buckets = 1 << 40
    return df.filter(
        F.pmod(hash_col, F.lit(num_buckets))
        < num_buckets * size // max(df.count(), size)
    )


def bounded_sample(df: DataFrame, hash_col: Column, size: int) -> DataFrame:
    """Sample like :func:`sample_by_hash`, but return at most ``size`` rows."""
    return sample_by_hash(df, hash_col, size).orderBy(hash_col).limit(size)
