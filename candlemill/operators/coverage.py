"""Detect missing bars for watchlist symbols, relative to the rest of their market."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.frames import broadcast_if_small, union_by_name
from candlemill.functions.dates import parse_day
from candlemill.runtime import materialize_as_table

_TARGET_KEY = ["type", "symbol"]
_NO_PREVIOUS_BAR = 0


def find_missing_ranges(
    bars: DataFrame, targets: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return one row per target and maximal range of consecutive market days on which its symbol has no bar.

    A market day is any date in ``bars``. Days before a symbol's first bar do not count as missing, unless it has no
    bars at all. Each range has ``first_day``, ``last_day``, ``n_days``, ``n_labels`` (labels dated on those days) and
    ``kind``: 'gap' if a bar follows it, 'stale' if none does, or 'no_bars' if the symbol has no bars.

    Individual bars are never shuffled or sorted. Islands of consecutive bars are unioned with the labels, rather than
    joined to them, and sorted into one timeline per target, whose size is bounded by the calendar.
    """
    bars = _rank_within_blocks(bars)
    market_days = (
        bars.select("date")
        .distinct()
        .selectExpr("date", "bigint(row_number() OVER (ORDER BY date)) AS day")
    )
    market_days = materialize_as_table(market_days)
    n_days = market_days.count()
    market_days = broadcast_if_small(market_days, n_days)
    target_keys = targets.select(_TARGET_KEY)

    label_dates = labels.join(target_keys, _TARGET_KEY, "left_semi").selectExpr(
        *_TARGET_KEY, f"{parse_day('date')} AS date"
    )
    # Gaps and islands: day - rank is constant across a block's bars on consecutive market days.
    islands = (
        bars.join(market_days, "date")
        .groupBy("symbol", "block", F.expr("day - rank"))
        .agg(F.expr("min(day) AS day"), F.expr("max(day) AS through"))
        .join(target_keys.hint("merge"), "symbol")
        .select(*_TARGET_KEY, "day", "through")
    )
    sentinels = target_keys.selectExpr(
        "*", f"{_NO_PREVIOUS_BAR}L AS day", f"{_NO_PREVIOUS_BAR}L AS through"
    )
    timeline = union_by_name(
        [islands, sentinels, label_dates.join(market_days, "date").drop("date")]
    )
    window_prefix = "PARTITION BY type, symbol ORDER BY"
    missing_ranges = (
        timeline.selectExpr("*", f"max(through) OVER ({window_prefix} day) AS last_bar")
        .groupBy(*_TARGET_KEY, "last_bar")
        .agg(
            F.expr("min(day) AS first_bar"),
            F.expr("count_if(day > last_bar) AS n_labels"),
        )
        .selectExpr("*", f"lead(first_bar) OVER ({window_prefix} last_bar) AS next_bar")
        .selectExpr(
            "*", "last_bar + 1 AS first", f"coalesce(next_bar - 1, {n_days}) AS last"
        )
        .filter(
            f"first <= last AND (last_bar != {_NO_PREVIOUS_BAR} OR next_bar IS NULL)"
        )
    )
    kind = f"CASE WHEN next_bar IS NOT NULL THEN 'gap' WHEN last_bar = {_NO_PREVIOUS_BAR} THEN 'no_bars' ELSE 'stale' END"
    return (
        missing_ranges.join(market_days.toDF("first_day", "first"), "first")
        .join(market_days.toDF("last_day", "last"), "last")
        .selectExpr(
            *_TARGET_KEY,
            "first_day",
            "last_day",
            "last - first + 1 AS n_days",
            f"{kind} AS kind",
            "n_labels",
        )
    )


def _rank_within_blocks(bars: DataFrame) -> DataFrame:
    """Return each bar's symbol, date, ``block`` of 64 calendar days and ``rank`` within that symbol and block.

    Each block is shuffled and materialized as a bitmap with one bit per day, so the result is cheap to re-read.
    """
    blocks = bars.groupBy("symbol", F.expr("shiftright(unix_date(date), 6) AS block"))
    bitmaps = materialize_as_table(
        blocks.agg(F.expr("bit_or(shiftleft(1L, unix_date(date) & 63)) AS bits"))
    )
    return (
        bitmaps.selectExpr("*", "explode(sequence(0, 63)) AS place")
        .filter("bit_get(bits, place) IS DISTINCT FROM 0")
        .selectExpr(
            "symbol",
            "block",
            "date_from_unix_date(64 * block + place) AS date",
            "bit_count(shiftleft(bits, 63 - place)) AS rank",
        )
    )
