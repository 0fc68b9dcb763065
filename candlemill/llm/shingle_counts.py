"""Annotate each shingle of each set with the number of sets containing it, shuffling arrays, not a row per shingle.

The sets are hash-partitioned into blocks. Each block sends its distinct shingles and their local counts to the bucket
that owns their hash range; the bucket sums the counts and returns the totals in request order. This limits skew:
however frequent a shingle is, its bucket receives it at most once per block.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Approximate number of shingles per block and per bucket.
BLOCK_SHINGLES = 500_000


def map_with_shingle_counts(
    sets: DataFrame,
    total_shingles: int,
    map_block: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``map_block`` to each block of distinct ``sets`` and the global counts of its flattened ``shingles``."""
    n_blocks = total_shingles // BLOCK_SHINGLES + 1

    def count_block(block: pa.Table) -> pa.Table:
        distinct, counts = np.unique(flatten_shingles(block), return_counts=True)
        buckets, starts = np.unique(
            (distinct >> 32) * n_blocks >> 32, return_index=True
        )
        offsets = np.append(starts, len(distinct)).astype(np.int32)
        lists = (
            pa.ListArray.from_arrays(offsets, values)
            for values in (distinct.view(np.int64), counts)
        )
        block_ids = np.full(len(buckets), block["block"][0].as_py())
        return pa.table(
            [block_ids, buckets.astype(np.int64), *lists],
            ["sender", "bucket", "shingles", "counts"],
        )

    def sum_counts(requests: pa.Table) -> pa.Table:
        counts = requests["counts"].combine_chunks()
        _, shingle_indices = np.unique(flatten_shingles(requests), return_inverse=True)
        totals = np.bincount(shingle_indices, counts.flatten().to_numpy()).astype(
            np.int64
        )[shingle_indices]
        return requests.select(["sender", "bucket"]).append_column(
            "totals",
            pa.ListArray.from_arrays(
                pc.subtract(counts.offsets, counts.offsets[0]), totals
            ),
        )

    def map_with_totals(block: pa.Table, responses: pa.Table) -> pa.Table:
        totals = pc.list_flatten(responses.sort_by("bucket")["totals"]).to_numpy()
        return map_block(
            block, totals[np.unique(flatten_shingles(block), return_inverse=True)[1]]
        )

    grouped = (
        sets.dropDuplicates(["set_id"])
        .withColumn("block", F.pmod("set_id", F.lit(n_blocks)))
        .groupBy("block")
    )
    requests = grouped.applyInArrow(
        count_block,
        "sender long, bucket long, shingles array<long>, counts array<long>",
    )
    responses = requests.groupBy("bucket").applyInArrow(
        sum_counts, "sender long, bucket long, totals array<long>"
    )
    return grouped.cogroup(responses.groupBy("sender")).applyInArrow(
        map_with_totals, schema
    )


def flatten_shingles(table: pa.Table) -> np.ndarray:
    """Flatten the ``shingles`` column into a single array, in row order."""
    return pc.list_flatten(table["shingles"]).to_numpy().view(np.uint64)


def shingle_row_indices(table: pa.Table) -> np.ndarray:
    """Return the row index of each element of :func:`flatten_shingles`."""
    return np.repeat(
        np.arange(len(table)), pc.list_value_length(table["shingles"]).to_numpy()
    )
