"""Technical indicators over a fixed number of trailing bars, as Spark window expressions.

Each function defines an indicator as a list of stages. A stage maps new column names to SQL that may reference
columns from earlier stages. :func:`with_indicators` merges the stages of multiple indicators, so together they cost
one shuffle, one sort and three passes of the window operator.

Windows are measured in bars, not days, and include the current bar. A value is null until its window is full.
"""

from collections.abc import Sequence
from itertools import combinations, zip_longest

from pyspark.sql import DataFrame

from candlemill.functions.numbers import percent

Stages = list[dict[str, str]]

SERIES_WINDOW = "PARTITION BY symbol ORDER BY date"

# Spark recomputes a sliding frame for every row, so long rolling sums are built from lagged partial sums of this
# many bars. This takes a third of the time and, unlike a running total, depends on no bar outside the window.
_BLOCK_SIZE = 7


def with_indicators(bars: DataFrame, *indicators: Stages) -> DataFrame:
    """Add the indicator columns and their intermediate columns. ``bars`` must be unique by symbol and date."""
    for stage in _merge_stages(
        [{"bar_no": f"row_number() OVER ({SERIES_WINDOW})"}], *indicators
    ):
        bars = bars.selectExpr(
            "*", *(f"{sql} AS {name}" for name, sql in stage.items())
        )
    return bars


def price_change() -> Stages:
    """Define ``price_change_ratio``, the change from open to close as a fraction of the open."""
    return [{"price_change_ratio": "try_divide(close - open, open)"}]


def volume_ratios(periods: Sequence[int] = (7, 20, 50)) -> Stages:
    """Define ``volume_mean_N_days_ratio``, the volume divided by its rolling mean."""
    block_sums, means = _build_rolling_means("volume", periods)
    return [
        block_sums,
        {
            f"volume_mean_{n}_days_ratio": f"try_divide(volume, {means[n]})"
            for n in periods
        },
    ]


def moving_averages(periods: Sequence[int] = (7, 9, 14, 18, 20, 26, 50, 52)) -> Stages:
    """Define ``maN``, the simple moving average of the close."""
    block_sums, means = _build_rolling_means("close", periods)
    return [block_sums, {f"ma{n}": means[n] for n in periods}]


def price_to_averages(periods: Sequence[int] = (7, 20, 50)) -> Stages:
    """Define ``maN`` for penny coins: the close divided by its moving average, comparable across price levels."""
    block_sums, means = _build_rolling_means("close", periods)
    return [block_sums, {f"ma{n}": f"try_divide(close, {means[n]})" for n in periods}]


def average_trends(periods: Sequence[int] = (9, 26, 50), lag_bars: int = 7) -> Stages:
    """Define the moving average ratios ``maA_maB_ratio`` (short / long) and ``maN_trend`` (current / lagged)."""
    ratios = {
        f"ma{a}_ma{b}_ratio": f"try_divide(ma{a}, ma{b})"
        for a, b in combinations(periods, 2)
    }
    trends = {
        f"ma{n}_trend": f"try_divide(ma{n}, {_lag(f'ma{n}', lag_bars)})"
        for n in periods
    }
    return [*moving_averages(periods), ratios | trends]


def money_flow_index(length: int = 14) -> Stages:
    """Define ``mfi``, the percentage of money flow on bars with a rising typical price (Quong and Soudack, 1989)."""
    typical_price = "(high + low + close) / 3"
    inflow = _rolling_aggregate(
        "sum(if(typical > last_typical, typical * volume, 0D))", length
    )
    outflow = _rolling_aggregate(
        "sum(if(typical < last_typical, typical * volume, 0D))", length
    )
    return [
        {"typical": typical_price, "last_typical": _lag(typical_price, 1)},
        {"inflow": inflow, "outflow": outflow},
        {"mfi": _null_before_bar(length + 1, percent("inflow", "inflow + outflow"))},
    ]


def stochastic(length: int = 14, smooth_k: int = 3, smooth_d: int = 3) -> Stages:
    """Define the stochastic oscillator (Lane, 1984).

    The close's position within its recent range is smoothed once for ``stoch_k`` and twice for ``stoch_d``.
    """
    raw_k = percent("close - lowest", "highest - lowest")
    first_k_bar = length + smooth_k - 1
    return [
        {
            "highest": _rolling_aggregate("max(high)", length),
            "lowest": _rolling_aggregate("min(low)", length),
        },
        {
            "stoch_k": _null_before_bar(
                first_k_bar, _rolling_aggregate(f"avg({raw_k})", smooth_k)
            )
        },
        {
            "stoch_d": _null_before_bar(
                first_k_bar + smooth_d - 1, _rolling_aggregate("avg(stoch_k)", smooth_d)
            )
        },
    ]


def _merge_stages(*indicators: Stages) -> Stages:
    return [
        {name: sql for stage in stages for name, sql in stage.items()}
        for stages in zip_longest(*indicators, fillvalue={})
    ]


def _build_rolling_means(
    column: str, periods: Sequence[int]
) -> tuple[dict[str, str], dict[int, str]]:
    """Return a stage of block sums of ``column`` and the SQL that derives each period's rolling mean from them."""
    block_sums, means = {}, {}
    for period in periods:
        block_sizes = {
            offset: min(_BLOCK_SIZE, period - offset)
            for offset in range(0, period, _BLOCK_SIZE)
        }
        for size in block_sizes.values():
            block_sums[f"{column}_sum{size}"] = (
                _rolling_aggregate(f"sum({column})", size) if size > 1 else column
            )
        total = " + ".join(
            _lag(f"{column}_sum{size}", offset) for offset, size in block_sizes.items()
        )
        means[period] = _null_before_bar(period, f"({total}) / {period}")
    return block_sums, means


def _rolling_aggregate(aggregate: str, window_size: int) -> str:
    return f"{aggregate} OVER ({SERIES_WINDOW} ROWS {window_size - 1} PRECEDING)"


def _lag(expr: str, offset: int) -> str:
    return f"lag({expr}, {offset}) OVER ({SERIES_WINDOW})" if offset else expr


def _null_before_bar(first_bar: int, expr: str) -> str:
    return f"if(bar_no >= {first_bar}, {expr}, null)"
