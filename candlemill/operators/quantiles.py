"""Compute quantiles of multiple columns at once, using histograms instead of a sort.

Spark's exact ``percentile`` collects every distinct value in one task. Here, each pass over the data only counts
values into a bounded number of buckets, and the next pass refines the buckets that contain the target ranks.
Null and non-finite values are ignored. Results do not depend on row order or partitioning.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.errors import InvalidArgumentError
from candlemill.functions.numbers import constant_literal, is_finite, log_bucket

_FIRST_PASS_BUCKETS_PER_OCTAVE = 128
_CUT_POINT_BUCKETS_PER_OCTAVE = 2048
_FAN_OUT = 4096


class Quantiles(NamedTuple):
    """A column's count of finite values and its quantiles, which are None if the count is zero."""

    n: int
    values: tuple[float | None, ...]


class _Bucket(NamedTuple):
    """A histogram bucket of ``n`` values in ``[low, high]``. ``below`` counts the column's values less than ``low``."""

    column: int
    low: float
    high: float
    n: int
    below: int


def compute_exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    fan_out: int = _FAN_OUT,
) -> dict[str, Quantiles]:
    """Compute exact quantiles, interpolating linearly between the sorted values around position ``p * (n - 1)``.

    Every pass after the first splits the unresolved buckets ``fan_out`` ways, so a trillion rows take about four
    passes. ``df`` is scanned once per pass.
    """
    return compute_approx_quantiles(df, columns, probabilities, 0.0, fan_out)


def compute_approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float,
    fan_out: int = _FAN_OUT,
) -> dict[str, Quantiles]:
    """Compute quantiles that are at most ``rank_error * n`` ranks below the exact ones, and never above them.

    Splitting stops once a bucket holds at most that many values, so the number of passes (typically two) depends on
    the distribution of the data rather than its size.
    """
    if not 0 <= rank_error < 1:
        raise InvalidArgumentError("the rank error must be at least 0 and below 1")
    values = _unpivot_finite_values(df, columns)
    initial_histograms = _collect_histograms(
        values, "column", log_bucket("value", _FIRST_PASS_BUCKETS_PER_OCTAVE)
    )
    counts = {
        column: int(histogram["n"].sum())
        for column, histogram in initial_histograms.items()
    }
    rank_buckets = {
        (column, rank): _find_bucket_by_rank(
            rank, initial_histograms[column], column, 0
        )
        for column, n in counts.items()
        for p in probabilities
        for rank in (math.floor(p * (n - 1)), math.ceil(p * (n - 1)))
    }

    def needs_split(bucket: _Bucket) -> bool:
        return (
            bucket.low < bucket.high and bucket.n > rank_error * counts[bucket.column]
        )

    while buckets_to_split := sorted(set(filter(needs_split, rank_buckets.values()))):
        refined_histograms = _split_buckets(
            values, len(columns), buckets_to_split, fan_out
        )
        for (column, rank), bucket in rank_buckets.items():
            if bucket in refined_histograms:
                rank_buckets[column, rank] = _find_bucket_by_rank(
                    rank, refined_histograms[bucket], column, bucket.below
                )

    def interpolate_quantile(column: int, p: float) -> float | None:
        if column not in counts:
            return None
        position = p * (counts[column] - 1)
        low = rank_buckets[column, math.floor(position)].low
        high = rank_buckets[column, math.ceil(position)].low
        return low + (high - low) * (position % 1)

    return {
        name: Quantiles(
            counts.get(column, 0),
            tuple(interpolate_quantile(column, p) for p in probabilities),
        )
        for column, name in enumerate(columns)
    }


def compute_bin_edges(
    df: DataFrame, columns: Sequence[str], bins: int
) -> list[np.ndarray]:
    """Compute the ascending upper edges of up to ``bins`` roughly equal-frequency bins per column, in one pass."""
    buckets = (
        _unpivot_finite_values(df, columns)
        .groupBy("column", F.expr(log_bucket("value", _CUT_POINT_BUCKETS_PER_OCTAVE)))
        .agg(F.expr("count(1) AS n"), F.expr("max(value) AS high"))
    )
    cumulative_fraction = "sum(n) OVER (PARTITION BY column ORDER BY high) / sum(n) OVER (PARTITION BY column)"
    edges = (
        buckets.selectExpr(
            "column", "high", f"ceil({bins} * {cumulative_fraction}) AS bin"
        )
        .groupBy("column", "bin")
        .agg(F.expr("max(high) AS high"))
        .collect()
    )
    return [
        np.sort([edge.high for edge in edges if edge.column == column])
        for column in range(len(columns))
    ]


def _unpivot_finite_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.selectExpr(
        f"posexplode(array({', '.join(columns)})) AS (column, value)"
    ).filter(is_finite("value"))


def _collect_histograms(
    values: DataFrame, group_column: str, bucket_expr: str
) -> dict[int, dict[str, np.ndarray]]:
    """Collect one histogram per group, with the count, min and max of each bucket in ascending order."""
    table = (
        values.groupBy(group_column, F.expr(f"{bucket_expr} AS bucket"))
        .agg(
            F.expr("count(1) AS n"),
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
        )
        .toArrow()
        .sort_by("low")
    )
    group_keys = table[group_column].to_numpy()
    return {
        int(key): {
            name: table[name].to_numpy()[group_keys == key]
            for name in ("n", "low", "high")
        }
        for key in np.unique(group_keys)
    }


def _split_buckets(
    values: DataFrame, n_columns: int, buckets: list[_Bucket], fan_out: int
) -> dict[_Bucket, dict]:
    """Build a histogram within each bucket: by distinct value for small buckets, otherwise with equal-width bins."""
    ranges = [[] for _ in range(n_columns)]
    for index, bucket in enumerate(buckets):
        ranges[bucket.column].append(
            {"number": index, "low": bucket.low, "high": bucket.high, "n": bucket.n}
        )
    lookup = constant_literal(
        ranges,
        "array<array<struct<number: int, low: double, high: double, n: bigint>>>",
    )
    values_in_range = values.selectExpr("value", f"inline({lookup}[column])").filter(
        "value BETWEEN low AND high"
    )
    bucket_expr = (
        f"if(n <= {fan_out}, value, floor((value - low) / (high - low) * {fan_out}))"
    )
    return {
        buckets[index]: histogram
        for index, histogram in _collect_histograms(
            values_in_range, "number", bucket_expr
        ).items()
    }


def _find_bucket_by_rank(
    rank: int, histogram: dict[str, np.ndarray], column: int, rank_offset: int
) -> _Bucket:
    """Return the bucket containing ``rank``. ``rank_offset`` counts the column's values below the histogram's range."""
    cumulative_counts = rank_offset + np.cumsum(histogram["n"])
    index = int(np.searchsorted(cumulative_counts, rank, side="right"))
    n = int(histogram["n"][index])
    return _Bucket(
        column,
        float(histogram["low"][index]),
        float(histogram["high"][index]),
        n,
        int(cumulative_counts[index]) - n,
    )
