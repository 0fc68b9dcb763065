"""Numeric helpers that treat null, NaN and infinity as missing values."""

import json
import math
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType

# Stricter than a cast, which also accepts "1d", "0x1p3", "NaN" and whitespace-padded strings.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# Bias that keeps the binary exponent positive even for the smallest double.
_EXPONENT_OFFSET = 1080


def literal(value: float | None) -> str:
    """Format ``value`` as a SQL double literal without losing precision."""
    if value is None:
        return "double(null)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def constant_literal(values: list | dict, data_type: str) -> str:
    """Encode a numeric array or struct as a single literal, so generated code does not grow with its size."""
    return f"from_json('{json.dumps(values, separators=(',', ':'))}', '{data_type}')"


def is_finite(value: str) -> str:
    """Check whether ``value`` is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return f"abs({value}) < double('inf')"


def all_finite(values: Iterable[str]) -> str:
    """Check whether all values are finite. The result is never null."""
    return f"({' AND '.join(map(is_finite, values))}) IS TRUE"


def finite(value: str, otherwise: float | None = None) -> str:
    """Return ``value`` if it is finite, else ``otherwise``."""
    return f"if({is_finite(value)}, {value}, {literal(otherwise)})"


def percent(numerator: str, denominator: str) -> str:
    """Express a ratio as a percentage. A zero denominator gives 0, which is the convention for oscillators."""
    return f"if(({denominator}) = 0, 0D, 100 * ({numerator}) / ({denominator}))"


def parse_decimal(text: str) -> str:
    """Parse a decimal string with an optional exponent as a double; null for any other input."""
    return f"if({text} RLIKE r'{DECIMAL_PATTERN}', try_cast({text} AS double), null)"


def log_bucket(value: str, buckets_per_octave: int) -> str:
    """Map a finite ``value`` to a non-decreasing log-scale bucket ID, with ``buckets_per_octave`` per doubling.

    This bounds the size of a histogram without knowing the value range in advance.
    """
    return f"if({value} = 0, 0D, sign({value}) * floor((log2(abs({value})) + {_EXPONENT_OFFSET}) * {buckets_per_octave}))"


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in every double column."""
    return df.selectExpr(
        *(
            f"{finite(f.name)} AS {f.name}" if f.dataType == DoubleType() else f.name
            for f in df.schema.fields
        )
    )
