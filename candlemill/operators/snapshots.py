"""Point-in-time feature rows per symbol and date, computed only from the bars in each row's lookback."""

from pyspark.sql import DataFrame

from candlemill.assets import AssetClass, CalendarDayLookback
from candlemill.functions.dates import format_day_key
from candlemill.operators import indicators
from candlemill.operators.indicators import SERIES_WINDOW
from candlemill.operators.lookback import lookback_start_sql, flag_requested
from candlemill.operators.smoothing import ADX, MACD, RSI, with_smoothed_indicators
from candlemill.sources.bars import BAR_COLUMNS


def build_snapshots(
    bars: DataFrame, asset: AssetClass, wanted: str | None = None
) -> DataFrame:
    """Build a row of the asset class's feature table for each bar that has enough history and matches ``wanted``.

    ``wanted`` is a SQL predicate on ``bars`` and may contain window functions. The fixed windows span at most
    57 bars, fewer than any truncated lookback, so they are computed once per series. Only the smoothed indicators
    depend on the lookback start. The whole computation needs a single shuffle, by symbol.
    """
    indicator_exprs = [
        indicators.price_change(),
        indicators.volume_ratios(),
        indicators.money_flow_index(),
        indicators.stochastic(),
    ]
    if asset.relative_averages:
        indicator_exprs.append(indicators.price_to_averages())
    else:
        indicator_exprs += [indicators.moving_averages(), indicators.average_trends()]
    if wanted is None:
        indicator_exprs.append([_build_lookback_exprs(asset, "true")])
    else:
        bars = _prune_bars(bars, _build_lookback_exprs(asset, wanted))
    features = with_smoothed_indicators(
        indicators.with_indicators(bars, *indicator_exprs),
        RSI,
        MACD,
        ADX,
        since="since",
        wanted="wanted",
    )
    return features.selectExpr(
        f"{format_day_key('date')} AS date", *asset.features.columns[1:]
    )


def build_requested_snapshots(
    bars: DataFrame, requests: DataFrame, asset: AssetClass, exact: bool = False
) -> DataFrame:
    """Build deduplicated feature rows for the requested symbols and dates.

    A stock request requires a bar on the requested date. Unless ``exact`` is set, a coin request falls back to the
    latest earlier bar, and the resulting row has that bar's date.
    """
    exact = exact or isinstance(asset.lookback, CalendarDayLookback)
    return build_snapshots(
        flag_requested(bars.selectExpr(*BAR_COLUMNS), requests, exact),
        asset,
        "is_requested",
    )


def _build_lookback_exprs(asset: AssetClass, predicate: str) -> dict[str, str]:
    """Return SQL for ``since`` (a bar's lookback start date) and ``wanted`` (whether it produces a feature row)."""
    lookback = asset.lookback
    if isinstance(lookback, CalendarDayLookback):
        start_date = f"date_sub(date, {lookback.days})"
        has_min_bars = (
            f"lag(date, {lookback.min_bars - 1}) OVER ({SERIES_WINDOW}) >= {start_date}"
        )
        return {"since": start_date, "wanted": f"({predicate}) AND {has_min_bars}"}
    return {"since": lookback_start_sql(lookback.bars), "wanted": predicate}


def _prune_bars(bars: DataFrame, lookback_exprs: dict[str, str]) -> DataFrame:
    """Drop bars outside the lookback of every ``wanted`` row, to avoid computing indicators for them."""
    next_lookback_start = (
        f"lead(if(wanted, since, null)) IGNORE NULLS OVER ({SERIES_WINDOW})"
    )
    return (
        bars.selectExpr(
            "*", *(f"{sql} AS {name}" for name, sql in lookback_exprs.items())
        )
        .selectExpr("*", f"wanted OR date >= {next_lookback_start} AS is_needed")
        .filter("is_needed")
    )
