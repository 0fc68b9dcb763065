"""Recursively smoothed indicators (RSI, MACD and ADX), where each value depends on the previous one.

Window functions cannot express a recurrence, and each point-in-time row restarts it at the first bar of its own
lookback, which takes about 150 steps per row. Spark partitions and sorts the bars; each task then vectorizes the
recurrence across many lookbacks, using a matrix with one column per lookback and consecutive bars as rows.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WILDER_LENGTH = 14
MACD_FAST, MACD_SLOW, MACD_SIGNAL = 12, 26, 9

# Approximate cell limit per matrix, which keeps task memory small and constant.
_MATRIX_CELLS = 1 << 18


class _LookbackGrid(NamedTuple):
    """A matrix of bar indices with one column per lookback, and the (row, column) positions where lookbacks end."""

    bars: np.ndarray
    ends: tuple[np.ndarray, np.ndarray]


def _smooth(values: np.ndarray, offset: int, length: int, alpha: float) -> np.ndarray:
    """Apply exponential smoothing with factor ``alpha``, seeded with the mean of ``length`` rows from ``offset``.

    Modifies ``values`` in place, because allocation costs more than the arithmetic. Rows before the seed become NaN.
    """
    seed_index = offset + length - 1
    if seed_index < len(values):
        values[seed_index] = sum(values[offset : seed_index + 1]) / length
        for previous_row, row in pairwise(values[seed_index:]):
            row -= previous_row
            row *= alpha
            row += previous_row
    values[:seed_index] = np.nan
    return values


def _wilder_smooth(values: np.ndarray, offset: int) -> np.ndarray:
    return _smooth(values, offset, WILDER_LENGTH, 1 / WILDER_LENGTH)


def _ema(values: np.ndarray, offset: int, length: int) -> np.ndarray:
    return _smooth(values, offset, length, 2 / (length + 1))


def _diff(values: np.ndarray) -> np.ndarray:
    """Return first differences. The value at a series' first bar is meaningless, and smoothing always skips it."""
    return np.diff(values, prepend=values[0])


def _percent(part: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Return ``part`` as a percentage of ``total``, or 0 if both are 0. Assumes ``part <= total``."""
    return part / np.maximum(total, np.finfo(float).smallest_subnormal) * 100


def _rsi(bars: pa.RecordBatch, grid: _LookbackGrid) -> list[np.ndarray]:
    """Compute the relative strength index (Wilder, 1978): smoothed gains as a percentage of all smoothed movement."""
    change = _diff(bars["close"].to_numpy())
    gains, losses = (
        _wilder_smooth(np.maximum(delta, 0)[grid.bars], 1)[grid.ends]
        for delta in (change, -change)
    )
    return [_percent(gains, gains + losses)]


def _macd(bars: pa.RecordBatch, grid: _LookbackGrid) -> list[np.ndarray]:
    """Compute moving average convergence/divergence (Appel, 2005): the MACD line, signal line and histogram."""
    close = bars["close"].to_numpy()
    macd_matrix = _ema(close[grid.bars], 0, MACD_FAST) - _ema(
        close[grid.bars], 0, MACD_SLOW
    )
    macd_line = macd_matrix[grid.ends]
    signal_line = _ema(macd_matrix, MACD_SLOW - 1, MACD_SIGNAL)[grid.ends]
    return [macd_line, signal_line, macd_line - signal_line]


def _adx(bars: pa.RecordBatch, grid: _LookbackGrid) -> list[np.ndarray]:
    """Compute the average directional index (Wilder, 1978). True range divides both +DI and -DI, so it cancels out."""
    up = _diff(bars["high"].to_numpy())
    down = -_diff(bars["low"].to_numpy())
    plus_dm = _wilder_smooth(np.where((up > down) & (up > 0), up, 0)[grid.bars], 1)
    minus_dm = _wilder_smooth(np.where((down > up) & (down > 0), down, 0)[grid.bars], 1)
    return [
        _wilder_smooth(
            _percent(np.abs(plus_dm - minus_dm), plus_dm + minus_dm), WILDER_LENGTH
        )[grid.ends]
    ]


class SmoothedIndicator(NamedTuple):
    """An indicator's formula, input columns and output columns."""

    formula: Callable[[pa.RecordBatch, _LookbackGrid], list[np.ndarray]]
    reads: tuple[str, ...]
    adds: tuple[str, ...]


RSI = SmoothedIndicator(_rsi, reads=("close",), adds=("rsi",))
MACD = SmoothedIndicator(
    _macd, reads=("close",), adds=("macd", "macd_signal", "macd_hist")
)
ADX = SmoothedIndicator(_adx, reads=("high", "low"), adds=("adx",))


def with_smoothed_indicators(
    bars: DataFrame,
    *indicators: SmoothedIndicator,
    since: str = "null",
    wanted: str = "true",
) -> DataFrame:
    """Add the indicator columns to ``bars``, which must be unique by symbol and date.

    ``since`` is a SQL expression for the start date of a row's lookback, where smoothing restarts for that row. If it
    is null, smoothing starts at the symbol's first bar. Rows that do not match the ``wanted`` predicate are used only
    as history and are not returned.
    """
    input_columns = dict.fromkeys(
        name for indicator in indicators for name in indicator.reads
    )
    output_columns = [name for indicator in indicators for name in indicator.adds]

    def smooth(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _rebatch_by_symbol(map(pa.RecordBatch.from_struct_array, structs)):
            values = np.full((len(output_columns), len(batch)), np.nan)
            for row_indices, grid in _build_lookback_grids(
                *_find_lookback_positions(batch)
            ):
                values[:, row_indices] = [
                    column
                    for indicator in indicators
                    for column in indicator.formula(batch, grid)
                ]
            yield pa.StructArray.from_arrays(
                [pa.array(column, mask=np.isnan(column)) for column in values],
                output_columns,
            )

    # Only the required columns are serialized to Python. Each result depends on the preceding rows, so the UDF is
    # marked nondeterministic to stop Spark from pushing filters below it or eliminating the sort.
    smoothing_udf = F.arrow_udf(
        smooth, ", ".join(f"{name} double" for name in output_columns)
    ).asNondeterministic()
    input_sql = f"struct(symbol, date, date({since}) AS since, ({wanted}) IS TRUE AS wanted, {', '.join(input_columns)})"
    # Spark eliminates both the shuffle and the sort when the bars come directly from a per-symbol window.
    return (
        bars.repartition("symbol")
        .sortWithinPartitions("symbol", "date")
        .withColumn("smoothed", smoothing_udf(F.expr(input_sql)))
        .filter(wanted)
        .selectExpr("* EXCEPT (smoothed)", "smoothed.*")
    )


def _assign_series_ids(batch: pa.RecordBatch) -> np.ndarray:
    """Return each row's zero-based series ID, with one ID per symbol. The batch must be sorted by symbol."""
    symbols = batch["symbol"]
    is_new_symbol = pc.not_equal(symbols[1:], symbols[:-1]).to_numpy(
        zero_copy_only=False
    )
    return np.concatenate([[0], np.cumsum(is_new_symbol)])


def _rebatch_by_symbol(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign sorted batches to symbol boundaries, buffering only the last, possibly incomplete symbol."""
    buffer = []
    for batch in batches:
        series_ids = _assign_series_ids(batch)
        last_series_start = int(np.searchsorted(series_ids, series_ids[-1]))
        if last_series_start or (
            buffer and buffer[0]["symbol"][0] != batch["symbol"][0]
        ):
            yield pa.concat_batches([*buffer, batch.slice(0, last_series_start)])
            buffer = []
        buffer.append(batch.slice(last_series_start))
    if buffer:
        yield pa.concat_batches(buffer)


def _find_lookback_positions(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the rows flagged ``wanted`` and the start index of each row's lookback."""
    series_ids = _assign_series_ids(batch)

    def sort_key(dates: pa.Array) -> np.ndarray:
        return (series_ids << 32) + dates.cast(pa.int32()).fill_null(
            np.iinfo(np.int32).min
        ).to_numpy()

    row_indices = np.flatnonzero(batch["wanted"].to_numpy(zero_copy_only=False))
    return row_indices, np.searchsorted(
        sort_key(batch["date"]), sort_key(batch["since"])[row_indices]
    )


def _build_lookback_grids(
    row_indices: np.ndarray, start_indices: np.ndarray
) -> Iterator[tuple[np.ndarray, _LookbackGrid]]:
    """Arrange lookbacks as matrix columns; rows whose lookbacks start at the same bar share a column.

    Yields each grid with the row indices it covers. Columns are ordered longest first to minimize padding.
    """
    col_starts, row_to_col = np.unique(start_indices, return_inverse=True)
    col_ends = np.zeros_like(col_starts)
    np.maximum.at(col_ends, row_to_col, row_indices)
    order = np.argsort(col_starts - col_ends, kind="stable")
    col_starts = col_starts[order]
    col_ends = col_ends[order]
    row_to_col = np.argsort(order)[row_to_col]
    chunk_start = 0
    while chunk_start < len(col_starts):
        height = col_ends[chunk_start] - col_starts[chunk_start] + 1
        chunk_end = chunk_start + max(1, _MATRIX_CELLS // height)
        bar_indices = np.minimum(
            col_starts[chunk_start:chunk_end] + np.arange(height)[:, None],
            col_ends[chunk_start:chunk_end],
        )
        selected = np.flatnonzero(
            (row_to_col >= chunk_start) & (row_to_col < chunk_end)
        )
        yield row_indices[selected], _LookbackGrid(
            bar_indices,
            (
                row_indices[selected] - start_indices[selected],
                row_to_col[selected] - chunk_start,
            ),
        )
        chunk_start = chunk_end
