"""Symbol and date filters that prune a job's history before it is decoded, aggregated or shuffled."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.frames import BROADCAST_ROWS

FIRST_DAY = f"DATE '{dt.date.min}'"
LAST_DAY = f"DATE '{dt.date.max}'"
_NUM_SALTS = 256


@dataclass(frozen=True)
class Scope:
    """The date range to read for each symbol.

    ``ranges`` holds the ``first`` and ``last`` date for each of ``count`` symbols. ``span`` is the overall date range.
    """

    ranges: DataFrame
    count: int
    span: tuple[dt.date, dt.date]

    @classmethod
    def between(
        cls,
        symbols: DataFrame,
        first: dt.date = dt.date.min,
        last: dt.date = dt.date.max,
    ) -> "Scope":
        """Build a scope with the same date range for all ``symbols``, which must be distinct."""
        ranges = symbols.selectExpr(
            "symbol", f"DATE '{first}' AS first", f"DATE '{last}' AS last"
        )
        return cls(ranges, symbols.count(), (first, last))

    @classmethod
    def of(cls, symbols: DataFrame, first: str, last: str = LAST_DAY) -> "Scope":
        """Build a scope from distinct ``symbols`` and SQL expressions for each symbol's first and last date."""
        bound_exprs = (
            f"greatest({first}, {FIRST_DAY}) AS first",
            f"least({last}, {LAST_DAY}) AS last",
        )
        ranges = symbols.selectExpr("symbol", *bound_exprs)
        count, earliest, latest = ranges.selectExpr(
            "count(1)", "min(first)", "max(last)"
        ).first()
        return cls(ranges, count, (earliest or dt.date.max, latest or dt.date.min))

    @classmethod
    def around(
        cls, requests: DataFrame, days_before: int | None, days_after: int = 0
    ) -> "Scope":
        """Build a scope that pads each symbol's requested date range. ``days_before=None`` means no lower bound."""
        by_symbol = requests.filter("date IS NOT NULL").groupBy("symbol")
        date_bounds = by_symbol.agg(
            F.expr("min(date) AS earliest"), F.expr("max(date) AS latest")
        )
        first = (
            FIRST_DAY if days_before is None else f"date_sub(earliest, {days_before})"
        )
        return cls.of(date_bounds, first, f"date_add(latest, {days_after})")

    def restrict(
        self, df: DataFrame, symbol: str = "symbol", day: str | None = "date"
    ) -> DataFrame:
        """Filter fetched rows to this scope, using the SQL expressions ``symbol`` and ``day``.

        Pass ``day=None`` for rows without a single date. A scope too large to broadcast uses a salted join, because
        the history may be heavily skewed toward one symbol.
        """
        ranges = self.ranges.selectExpr("symbol AS wanted", "first", "last")
        condition = f"{symbol} = wanted" + (
            f" AND {day} BETWEEN first AND last" if day else ""
        )
        if self.count <= BROADCAST_ROWS:
            return df.join(ranges.hint("broadcast"), F.expr(condition), "left_semi")
        salted_ranges = ranges.selectExpr(
            "*", f"explode(sequence(0, {_NUM_SALTS - 1})) AS salt"
        )
        return df.join(
            salted_ranges,
            F.expr(f"{condition} AND pmod(hash(fetch_id), {_NUM_SALTS}) = salt"),
            "left_semi",
        )
