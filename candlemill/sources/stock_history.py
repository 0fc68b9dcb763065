"""Daily stock bars from the provider's overlapping, revised and sometimes broken responses."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.dates import market_day
from candlemill.functions.numbers import all_finite, is_finite
from candlemill.sources.bars import get_latest_versions
from candlemill.sources.scope import Scope
from candlemill.sources.tables import BAR_VALUES

_IS_VALID = all_finite(BAR_VALUES)


def stock_bars(
    history: DataFrame, span: tuple[dt.date, dt.date] | None = None
) -> DataFrame:
    """The newest usable row of each symbol and day; a newer unusable row does not hide an older usable one.

    ``span`` gives the first and last day to read. It is stated on the raw timestamp so that it reaches the scan.
    """
    if span is not None:
        first, last = span
        history = history.filter(
            f"time BETWEEN TIMESTAMP_NTZ '{first}' AND TIMESTAMP_NTZ '{last} 23:59:59.999999'"
        )
    return get_latest_versions(
        history.filter(_IS_VALID).selectExpr("*", "date(time) AS date"), "time"
    )


def stock_bars_in_scope(history: DataFrame, scope: Scope) -> DataFrame:
    """The bars in a scope. Other symbols and days are dropped before anything is aggregated."""
    return stock_bars(scope.restrict(history, day="date(time)"), scope.span)


def get_invalid_rows(history: DataFrame) -> DataFrame:
    """The rows that cannot be bars, once each, with a ``reason`` that names their null or non-finite values."""
    broken = ", ".join(f"if({is_finite(name)}, null, '{name}')" for name in BAR_VALUES)
    rejects = history.filter(f"NOT {_IS_VALID}").distinct()
    return rejects.selectExpr(
        "*", f"concat('missing ', concat_ws(', ', {broken})) AS reason"
    )


def fetches_by_market_day(history: DataFrame) -> DataFrame:
    """How much landed on each day of the market's calendar, and how much of that concerns earlier days."""
    rows = history.selectExpr(
        "fetch_id", "time", "symbol", f"{market_day('fetched_at')} AS market_date"
    ).distinct()
    # Down to one row per response first, because two distinct counts at once multiply their input.
    responses = rows.groupBy("market_date", "fetch_id", "symbol").agg(
        F.expr("count(1) AS n"),
        F.expr("count_if(date(time) < market_date) AS n_earlier"),
    )
    return responses.groupBy("market_date").agg(
        F.expr("count(DISTINCT fetch_id) AS n_fetches"),
        F.expr("count(DISTINCT symbol) AS n_symbols"),
        F.expr("sum(n) AS n_rows"),
        F.expr("sum(n_earlier) AS n_earlier_rows"),
    )


def bars_changed_since(history: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """The bars that responses fetched after ``cutoff`` (UTC) added or gave other values; ``is_new`` tells which.

    One aggregate finds both the present version of each bar and the one that was current at the cutoff.
    """
    version = f"struct(fetch_id, time, struct({', '.join(BAR_VALUES)}) AS bar)"
    return (
        history.filter(_IS_VALID)
        .groupBy("symbol", F.expr("date(time) AS date"))
        .agg(
            F.expr(f"max({version}) AS present"),
            F.expr(
                f"max({version}) FILTER (WHERE fetched_at <= TIMESTAMP_NTZ '{cutoff}') AS earlier"
            ),
        )
        .filter("earlier IS NULL OR earlier.bar != present.bar")
        .selectExpr("symbol", "date", "earlier IS NULL AS is_new")
    )
