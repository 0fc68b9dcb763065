"""Running totals within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.runtime import materialize_as_table


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_column: str, value_columns: Sequence[str]
) -> DataFrame:
    """For each of ``value_columns``, add its sum over the group's preceding rows and over the whole group.

    The new columns are ``<column>_before`` and ``<column>_total``. Keys must be non-null, and ``order_column`` must be
    unique within a group. To avoid sorting a whole group in one task, rows are range-partitioned and only the
    per-partition subtotals are accumulated across partitions.
    """
    partitioned = materialize_as_table(
        df.repartitionByRange(*keys, order_column).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_keys = [*keys, "_range"]

    def sum_preceding(
        column: str, partition_by: Sequence[str], order_by: str
    ) -> Column:
        running_window = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum(column).over(running_window) - F.col(column)

    subtotals = partitioned.groupBy(range_keys).agg(
        *(F.sum(name).alias(name) for name in value_columns)
    )
    offsets = subtotals.select(
        *range_keys,
        *(
            sum_preceding(name, keys, "_range").alias(f"{name}_offset")
            for name in value_columns
        ),
        *(
            F.sum(name).over(Window.partitionBy(*keys)).alias(f"{name}_total")
            for name in value_columns
        ),
    )
    return partitioned.join(offsets, range_keys).select(
        *df.columns,
        *(
            (
                F.col(f"{name}_offset") + sum_preceding(name, range_keys, order_column)
            ).alias(f"{name}_before")
            for name in value_columns
        ),
        *(f"{name}_total" for name in value_columns),
    )
