"""Partition naming for stored tables.

A partition name has one value for each of the table's ``partition_by`` columns, such as ``202508-1`` for a month
and a type.
"""

from collections.abc import Iterable

from candlemill.functions.dates import format_day_key, parse_day
from candlemill.sources.tables import DATE, Table

# Length of the YYYYMMDD prefix used as the date partition value.
PERIOD_DIGITS = {"year": 4, "month": 6, "day": 8}
DEFAULT_PERIOD = "month"
UNPARTITIONED = "all"
# Fallback partition value for malformed input, so bad data cannot inflate the number of folders.
OTHER_PARTITION = "other"

_PARTITION_VALUE_PATTERNS = {"type": "[0-9]", "run_id": "[0-9a-f]{32}"}


def partition_sql(table: Table, period: str) -> str:
    """Return the SQL expression for a row's partition name."""

    def partition_value_sql(column: str) -> str:
        if column != "date":
            return rf"if({column} RLIKE r'\A{_PARTITION_VALUE_PATTERNS[column]}\z', {column}, '{OTHER_PARTITION}')"
        if table.fields["date"] == DATE:
            date_key = format_day_key("date")
            is_valid = "year(date) BETWEEN 1000 AND 9999"
        else:
            date_key = "date"
            is_valid = f"{parse_day('date')} IS NOT NULL"
        return f"if({is_valid}, left({date_key}, {PERIOD_DIGITS[period]}), '{OTHER_PARTITION}')"

    return (
        " || '-' || ".join(map(partition_value_sql, table.partition_by))
        or f"'{UNPARTITIONED}'"
    )


def get_partition_value(column: str, period: str, value: str) -> str:
    """Return the partition value for a valid YYYYMMDD date, type code or run ID."""
    return value[: PERIOD_DIGITS[period]] if column == "date" else value


def parse_partition_name(table: Table, name: str) -> dict[str, str]:
    """Parse a partition name into values by column. Legacy names omit partition columns that were added later."""
    return dict(zip(table.partition_by, name.split("-"), strict=False))


def with_legacy_partitions(names: Iterable[str]) -> set[str]:
    """Return the partition names plus their legacy names from before the second partition column was added."""
    return {variant for name in names for variant in (name, name.partition("-")[0])}
