"""Helpers for creating and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Row limit for broadcasting a DataFrame of keys (tens of bytes per row). Larger ones are shuffled.
BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``row_count`` is within the limit; otherwise return it as is."""
    return df.hint("broadcast") if row_count <= BROADCAST_ROWS else df


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as fitted coefficients. Reading it starts no Python worker.

    Each row is either a sequence of all values in schema order, or a mapping in which omitted columns are null.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(struct_type.names, row, strict=True))
        )
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
