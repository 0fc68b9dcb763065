"""Conversions between dates, YYYYMMDD date keys, epoch milliseconds and market-local dates."""

import datetime as dt
import re
from collections.abc import Sequence

from candlemill.errors import InvalidArgumentError

MILLIS_PER_DAY = 86_400_000
MARKET_UTC_OFFSET_HOURS = 7
_DAY_KEY_PATTERN = "[1-9][0-9]{7}"


def parse_day(key: str) -> str:
    """Parse a YYYYMMDD key; null unless it is eight ASCII digits forming a valid date in year 1000 or later."""
    iso_date = (
        f"concat_ws('-', substr({key}, 1, 4), substr({key}, 5, 2), substr({key}, 7, 2))"
    )
    return f"if(length({key}) = 8 AND {key} RLIKE '{_DAY_KEY_PATTERN}', try_cast({iso_date} AS date), null)"


def format_day_key(date_expr: str) -> str:
    """Format a date as YYYYMMDD. Unlike ``date_format``, this does not use the session time zone."""
    return f"replace(string({date_expr}), '-', '')"


def format_display_date(key: str) -> str:
    """Format a YYYYMMDD key as DD/MM/YYYY."""
    return (
        f"concat_ws('/', substr({key}, 7, 2), substr({key}, 5, 2), substr({key}, 1, 4))"
    )


def epoch_day(epoch_millis: str) -> str:
    """Convert epoch milliseconds to a UTC date."""
    return f"date_from_unix_date(try_cast(floor({epoch_millis} / {MILLIS_PER_DAY}) AS int))"


def end_of_day_millis(date_expr: str) -> str:
    """Return the last millisecond of a UTC date as epoch milliseconds."""
    return f"((unix_date({date_expr}) + 1L) * {MILLIS_PER_DAY} - 1)"


def market_day(utc_time: str, offset_hours: int = MARKET_UTC_OFFSET_HOURS) -> str:
    """Convert a timezone-naive UTC timestamp to the market-local date."""
    return f"date({utc_time} + INTERVAL {offset_hours} HOURS)"


def market_date(utc_time: dt.datetime) -> str:
    """Convert a UTC datetime to the market-local date, formatted as YYYYMMDD."""
    return to_date_key((utc_time + dt.timedelta(hours=MARKET_UTC_OFFSET_HOURS)).date())


def to_day(key: str) -> dt.date:
    """Parse a YYYYMMDD job argument into a date."""
    try:
        if re.fullmatch(_DAY_KEY_PATTERN, key):
            return dt.date(int(key[:4]), int(key[4:6]), int(key[6:]))
    except ValueError as error:
        raise InvalidArgumentError(f"{key!r} is not a real day: {error}") from error
    raise InvalidArgumentError(f"{key!r} is not a date in the form YYYYMMDD")


def validate_date(key: str) -> None:
    """Validate a YYYYMMDD argument up front, so a job that only uses it later fails fast."""
    to_day(key)


def parse_date_keys(keys: Sequence[str]) -> list[dt.date]:
    """Parse one or more YYYYMMDD job arguments into distinct dates in ascending order."""
    if not keys or isinstance(keys, str):
        raise InvalidArgumentError(f"expected a list of YYYYMMDD dates, got {keys!r}")
    return sorted(set(map(to_day, keys)))


def to_date_key(date: dt.date) -> str:
    """Format a date as the YYYYMMDD key used in stored tables."""
    return date.isoformat().replace("-", "")
