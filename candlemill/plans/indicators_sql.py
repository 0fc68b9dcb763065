"""DuckDB SQL equivalents of the queries in :mod:`candlemill.plans.indicators`."""

from candlemill.plans.landed_sql import COIN_BARS, STOCK_BARS
from candlemill.sources.tables import AVERAGES, TRENDS, VOLUME_RATIOS


def _rolling_aggregate(agg_func: str, value: str, window_size: int) -> str:
    """Build a rolling aggregate expression that is null unless the window has ``window_size`` non-null values."""
    window = (
        f"OVER (PARTITION BY symbol ORDER BY date ROWS {window_size - 1} PRECEDING)"
    )
    return f"CASE WHEN count({value}) {window} = {window_size} THEN {agg_func}({value}) {window} END"


def _lag(value: str, offset: int = 1) -> str:
    return f"lag({value}, {offset}) OVER (PARTITION BY symbol ORDER BY date)"


def _percent(numerator: str, denominator: str) -> str:
    return f"CASE WHEN {denominator} = 0 THEN 0 ELSE 100 * ({numerator}) / ({denominator}) END"


def _smoothing_step(state: str, value: str, step: str, period: int, weight: str) -> str:
    """Build the exponential smoothing update for the 1-based ``step``, seeded with the mean of the first ``period`` values."""
    return f"""CASE WHEN {step} < 1 THEN 0 WHEN {step} < {period} THEN {state} + {value}
        WHEN {step} = {period} THEN ({state} + {value}) / {period} ELSE {state} + ({value} - {state}) {weight} END"""


def with_window_indicators(bars_sql: str) -> str:
    """Build a query that adds all fixed-window indicators to the bars."""
    volume_ratios = (
        f"volume / nullif({_rolling_aggregate('avg', 'volume', n)}, 0) AS volume_mean_{n}_days_ratio"
        for n in (7, 20, 50)
    )
    return f"""
        WITH means AS (
            SELECT *, (close - open) / nullif(open, 0) AS price_change_ratio, {", ".join(volume_ratios)},
                {", ".join(f"{_rolling_aggregate('avg', 'close', n)} AS ma{n}" for n in (7, 9, 14, 18, 20, 26, 50, 52))},
                (high + low + close) / 3 AS typical, sign(typical - {_lag("(high + low + close) / 3")}) AS direction,
                {_rolling_aggregate("max", "high", 14)} AS top, {_rolling_aggregate("min", "low", 14)} AS bottom
            FROM ({bars_sql})
        ),
        derived AS (
            SELECT *, ma9 / nullif(ma26, 0) AS ma9_ma26_ratio, ma9 / nullif(ma50, 0) AS ma9_ma50_ratio,
                ma26 / nullif(ma50, 0) AS ma26_ma50_ratio,
                {", ".join(f"ma{n} / nullif({_lag(f'ma{n}', 7)}, 0) AS ma{n}_trend" for n in (9, 26, 50))},
                {_rolling_aggregate("sum", "(direction > 0)::INT * typical * volume", 14)} AS rising,
                {_rolling_aggregate("sum", "(direction < 0)::INT * typical * volume", 14)} AS falling,
                {_rolling_aggregate("avg", _percent("close - bottom", "top - bottom"), 3)} AS stoch_k
            FROM means
        )
        SELECT *, {_percent("rising", "rising + falling")} AS mfi, {_rolling_aggregate("avg", "stoch_k", 3)} AS stoch_d FROM derived
    """


def with_smoothed_indicators(
    bars_sql: str, lookback: str = "ROWS UNBOUNDED PRECEDING"
) -> str:
    """Build a query that adds RSI, MACD and ADX, recomputed over each bar's ``lookback`` frame of ``n_bars`` bars."""
    return f"""
        WITH RECURSIVE moves AS MATERIALIZED (
            SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS n,
                count(*) OVER (PARTITION BY symbol ORDER BY date {lookback}) AS n_bars,
                close - {_lag("close")} AS change, high - {_lag("high")} AS up, {_lag("low")} - low AS down
            FROM ({bars_sql})
        ),
        walk(symbol, n, k, gain, loss, fast, slow, signal, plus, minus, dx) AS (
            SELECT DISTINCT symbol, n - n_bars, 0, {", ".join(["0::DOUBLE"] * 8)} FROM moves
            UNION ALL
            SELECT m.symbol, m.n, k + 1,
                {_smoothing_step("gain", "greatest(change, 0)", "k", 14, "/ 14")},
                {_smoothing_step("loss", "greatest(-change, 0)", "k", 14, "/ 14")},
                {_smoothing_step("fast", "close", "k + 1", 12, "* 2 / 13")} AS f,
                {_smoothing_step("slow", "close", "k + 1", 26, "* 2 / 27")} AS s,
                {_smoothing_step("signal", "(f - s)", "k - 24", 9, "* 2 / 10")},
                {_smoothing_step("plus", "if(up > down AND up > 0, up, 0)", "k", 14, "/ 14")} AS p,
                {_smoothing_step("minus", "if(down > up AND down > 0, down, 0)", "k", 14, "/ 14")} AS q,
                {_smoothing_step("dx", _percent("abs(p - q)", "p + q"), "k - 13", 14, "/ 14")}
            FROM walk w JOIN moves m ON m.symbol = w.symbol AND m.n = w.n + 1
        )
        SELECT m.*, CASE WHEN k >= 15 THEN {_percent("gain", "gain + loss")} END AS rsi,
            CASE WHEN k >= 26 THEN fast - slow END AS macd, CASE WHEN k >= 34 THEN signal END AS macd_signal,
            macd - macd_signal AS macd_hist, CASE WHEN k >= 28 THEN dx END AS adx
        FROM moves m JOIN walk w ON w.symbol = m.symbol AND w.n = m.n AND w.k = m.n_bars
    """


RELATIVE_AVERAGES = ", ".join(f"close / nullif(ma{n}, 0) AS ma{n}" for n in (7, 20, 50))

_WINDOWED = with_window_indicators(STOCK_BARS)
_SMOOTHED = with_smoothed_indicators(STOCK_BARS)

PRICE_VOLUME_RATIOS = f"SELECT symbol, date, price_change_ratio, {', '.join(VOLUME_RATIOS)} FROM ({_WINDOWED})"
MOVING_AVERAGES = f"SELECT symbol, date, {', '.join(AVERAGES)} FROM ({_WINDOWED})"
AVERAGE_TRENDS = f"SELECT symbol, date, {', '.join(TRENDS)} FROM ({_WINDOWED})"
PRICE_TO_AVERAGE = f"SELECT symbol, date, {RELATIVE_AVERAGES} FROM ({with_window_indicators(COIN_BARS)})"
MFI = f"SELECT symbol, date, mfi FROM ({_WINDOWED})"
STOCHASTIC = f"SELECT symbol, date, stoch_k, stoch_d FROM ({_WINDOWED})"
RSI = f"SELECT symbol, date, rsi FROM ({_SMOOTHED})"
MACD = f"SELECT symbol, date, macd, macd_signal, macd_hist FROM ({_SMOOTHED})"
ADX = f"SELECT symbol, date, adx FROM ({_SMOOTHED})"
