"""Daily coin bars from the exchange's JSON candle responses.

A response body is an array of candles. Each candle is an array of 12 values: the open time in epoch milliseconds,
then open, high, low, close and volume as decimal strings, then six unused fields.
"""

from pyspark.sql import DataFrame

from candlemill.functions.dates import epoch_day
from candlemill.functions.numbers import all_finite, parse_decimal
from candlemill.functions.pairs import base_symbol, has_quote_asset, pair_name
from candlemill.functions.payloads import parse_json_strict
from candlemill.sources.bars import get_latest_versions
from candlemill.sources.scope import Scope
from candlemill.sources.tables import BAR_VALUES

CANDLE_LENGTH = 12

_CANDLES = parse_json_strict("body", "array<array<string>>")
_DAY = epoch_day("try_cast(get(candle, 0) AS bigint)")
_VALUES = {
    name: parse_decimal(f"get(candle, {index})")
    for index, name in enumerate(BAR_VALUES, start=1)
}


def decode_candles(payloads: DataFrame) -> DataFrame:
    """Parse responses for pairs in the quote asset into one row per candle, plus one per empty or unreadable body.

    ``problem`` is null for a valid candle. ``content`` keeps the raw text of invalid candles and unreadable bodies.
    """
    bodies = payloads.filter(has_quote_asset("pair")).selectExpr(
        "*", f"{_CANDLES} AS candles"
    )
    bodies = bodies.selectExpr(
        "fetch_id",
        f"{base_symbol('pair')} AS symbol",
        "candles",
        "if(candles IS NULL, 'unreadable_body', 'empty_body') AS body_problem",
        "if(candles IS NULL, body, null) AS body",
    )
    exploded = bodies.selectExpr("*", "posexplode_outer(candles) AS (position, candle)")
    # Parse inside a generator to block predicate pushdown, so each value is parsed only once.
    values_sql = ", ".join(f"{expr} AS {name}" for name, expr in _VALUES.items())
    parsed = exploded.selectExpr(
        "*", f"inline(array(struct({_DAY} AS date, {values_sql})))"
    )
    is_valid = f"size(candle) = {CANDLE_LENGTH} AND date IS NOT NULL AND {all_finite(BAR_VALUES)}"
    return parsed.selectExpr(
        "symbol",
        "date",
        *BAR_VALUES,
        "fetch_id",
        "position",
        f"CASE WHEN position IS NULL THEN body_problem WHEN {is_valid} THEN null ELSE 'unusable_candle' END AS problem",
        f"CASE WHEN position IS NULL THEN body WHEN {is_valid} THEN null ELSE string(candle) END AS content",
    )


def get_latest_valid_bars(candles: DataFrame) -> DataFrame:
    """Return the latest valid decoded candle per coin and UTC day, breaking ties by last position in the response."""
    return get_latest_versions(candles.filter("problem IS NULL"), "position")


def coin_bars(payloads: DataFrame) -> DataFrame:
    """Decode raw responses into one bar per coin and UTC day."""
    return get_latest_valid_bars(decode_candles(payloads))


def coin_bars_in_scope(payloads: DataFrame, scope: Scope) -> DataFrame:
    """Return the bars for the scope's coins and date range, without decoding responses for other pairs."""
    start_date, end_date = scope.span
    candles = decode_candles(scope.restrict(payloads, base_symbol("pair"), day=None))
    return get_latest_valid_bars(
        candles.filter(f"date BETWEEN DATE '{start_date}' AND DATE '{end_date}'")
    )


def get_invalid_candles(candles: DataFrame) -> DataFrame:
    """Return the distinct unreadable bodies and invalid candles from the decoded rows."""
    return (
        candles.filter("problem != 'empty_body'")
        .selectExpr(
            "fetch_id",
            f"{pair_name('symbol')} AS pair",
            "position",
            "problem AS reason",
            "content",
        )
        .distinct()
    )


def audit_payloads(payloads: DataFrame) -> DataFrame:
    """Classify each response as unreadable, empty, damaged or ok, regardless of its quote asset.

    Responses are summarized map-side, so only the summaries are shuffled for deduplication.
    """
    is_valid = f"size(candle) = {CANDLE_LENGTH} AND {all_finite(_VALUES.values())}"
    return (
        payloads.selectExpr("fetch_id", "pair", f"{_CANDLES} AS candles")
        .selectExpr(
            "*",
            f"transform(filter(candles, candle -> {is_valid}), candle -> {_DAY}) AS days",
        )
        .selectExpr(
            "fetch_id",
            "pair",
            """CASE WHEN candles IS NULL THEN 'unreadable'
                    WHEN size(candles) = 0 THEN 'empty'
                    WHEN size(days) < size(candles) THEN 'damaged'
                    ELSE 'ok' END AS status""",
            "bigint(coalesce(array_size(candles), 0)) AS n_candles",
            "bigint(coalesce(array_size(days), 0)) AS n_usable",
            "array_min(days) AS first_date",
            "array_max(days) AS last_date",
        )
        .distinct()
    )
