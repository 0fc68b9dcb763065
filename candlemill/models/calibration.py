"""Calibrate scores to observed positive rates using exact isotonic regression (Ayer et al., 1955).

Adjacent score blocks are pooled when their positive rates do not increase. The result is independent of pooling
order, so each range partition is pooled separately and adjacent runs are then merged. Pooled blocks have distinct
rational rates, so a range of n rows yields at most about n ** (2 / 3) blocks, and usually far fewer.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from candlemill.functions.numbers import is_finite
from candlemill.operators.salting import join_lookup
from candlemill.runtime import materialize_as_table

# Number of pooled runs merged into one in each pass.
FAN_IN = 64
# Number of score bins over [0, 1]. Each row is compared only with the blocks that overlap its bin.
_CELLS = 1024


class ScoreBlock(NamedTuple):
    """A block of ``n`` rows with scores from ``low`` to ``high``, of which ``positives`` have label 1."""

    low: float
    high: float
    n: int
    positives: int


def pool_adjacent_violators(blocks: Iterable[ScoreBlock]) -> list[ScoreBlock]:
    """Pool adjacent blocks until their positive rates strictly increase. ``blocks`` must be sorted by score."""
    pooled: list[ScoreBlock] = []
    for block in blocks:
        while (
            pooled and pooled[-1].positives * block.n >= block.positives * pooled[-1].n
        ):
            previous = pooled.pop()
            block = ScoreBlock(
                previous.low,
                block.high,
                previous.n + block.n,
                previous.positives + block.positives,
            )
        pooled.append(block)
    return pooled


def fit_calibration(labelled_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit an increasing step function of ``prediction`` per group, minimizing squared error against ``label``.

    Each step has its prediction bounds ``low`` and ``high``, row count ``n`` and positive rate ``level``.
    """
    num_runs = int(labelled_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = _pool_within_partitions(
        labelled_df.groupBy(*keys, "prediction")
        .agg(F.expr("count(1) AS n"), F.expr("count_if(label = 1) AS positives"))
        .repartitionByRange(*keys, "prediction")
        .selectExpr(
            *keys,
            "spark_partition_id() AS run",
            "prediction AS low",
            "prediction AS high",
            "n",
            "positives",
        )
    )
    while (num_runs := math.ceil(num_runs / FAN_IN)) > 1:
        blocks = _pool_within_partitions(
            blocks.withColumn("run", F.expr(f"run div {FAN_IN}")).repartition(
                *keys, "run"
            )
        )
    steps = _pool_within_partitions(blocks.drop("run").repartition(*keys))
    return steps.selectExpr(*keys, "low", "high", "n", "positives / n AS level")


def apply_calibration(
    df: DataFrame, steps: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows with a finite ``prediction``, adding a ``calibrated`` score from their group's ``steps``.

    The score equals the step's level within a step, is linearly interpolated between steps and is clamped beyond the
    first and last steps. It is null for a group without steps.
    """
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY low)"
    segments = steps.selectExpr(
        *keys,
        f"if(lag(low) {window} IS NULL, double('-inf'), low) AS start",
        f"coalesce(lead(low) {window}, double('inf')) AS stop",
        f"coalesce(lead(level) {window} - level, 0D) AS rise",
        "high",
        "level",
    )
    bins_expr = f"explode(sequence({_cell('start')}, {_cell('stop')})) AS _cell"
    lookup = materialize_as_table(
        segments.selectExpr(
            *keys, bins_expr, "struct(start, stop, rise, high, level) AS _s"
        )
    )
    scores = df.where(is_finite("prediction")).withColumn(
        "_cell", F.expr(_cell("prediction"))
    )
    joined_df = join_lookup(scores, lookup, [*keys, "_cell"], "left")
    # Halve the operands if needed so that subtracting extreme doubles does not overflow.
    scale = f"if({is_finite('_s.stop - _s.high')}, 1, 0.5D)"
    fraction = f"({scale} * prediction - {scale} * _s.high) / ({scale} * _s.stop - {scale} * _s.high)"
    return joined_df.where(
        "_s IS NULL OR prediction >= _s.start AND prediction < _s.stop"
    ).selectExpr(
        *df.columns,
        f"_s.level + if(prediction > _s.high, _s.rise * ({fraction}), 0D) AS calibrated",
    )


def _pool_within_partitions(blocks: DataFrame) -> DataFrame:
    """Pool blocks within each partition. Expects the run's key columns followed by the ``ScoreBlock`` fields."""
    num_keys = len(blocks.columns) - len(ScoreBlock._fields)
    schema = to_arrow_schema(blocks.schema)

    def pool_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for key, group in groupby(rows, lambda row: row[:num_keys]):
            pooled = [
                (*key, *block)
                for block in pool_adjacent_violators(
                    ScoreBlock(*row[num_keys:]) for row in group
                )
            ]
            yield pa.record_batch(list(zip(*pooled, strict=True)), schema=schema)

    return blocks.sortWithinPartitions(blocks.columns[: num_keys + 1]).mapInArrow(
        pool_partition, blocks.schema
    )


def _cell(score: str) -> str:
    return f"floor(least(greatest({score}, 0D), 1D) * {_CELLS})"
