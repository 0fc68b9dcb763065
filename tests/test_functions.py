import datetime as dt
import math

import pytest
from hypothesis import given
from hypothesis import strategies as st

from candlemill.errors import InvalidArgumentError
from candlemill.frames import create_local_df
from candlemill.functions import dates, numbers, pairs
from candlemill.functions.payloads import parse_json_strict


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(spark, configure, request):
    """Evaluate a SQL expression over the values of column ``x``, with ANSI mode on and off."""
    configure("spark.sql.ansi.enabled", request.param)

    def evaluate_expr(sql: str, data_type: str, values) -> list:
        return [
            row[0]
            for row in create_local_df(spark, zip(values), f"x {data_type}")
            .selectExpr(sql)
            .collect()
        ]

    return evaluate_expr


def test_date_parsing_accepts_only_valid_yyyymmdd(evaluate):
    valid_cases = {
        "20240229": dt.date(2024, 2, 29),
        "10000101": dt.date(1000, 1, 1),
        "99991231": dt.date(9999, 12, 31),
    }
    invalid_inputs = [
        "20230229",
        "20241301",
        "00000000",
        "09991231",
        "2024-3-7",
        "2024011",
        "202401011",
        " 2024011",
    ]
    invalid_inputs += ["20240101\n", "２０２４０１０１", "", None]
    assert evaluate(
        dates.parse_day("x"), "string", [*valid_cases, *invalid_inputs]
    ) == [*valid_cases.values(), *[None] * len(invalid_inputs)]
    for date_key in filter(None, invalid_inputs):
        with pytest.raises(InvalidArgumentError):
            dates.to_day(date_key)


@given(st.dates(min_value=dt.date(1000, 1, 1)))
def test_date_key_round_trip(day):
    assert dates.to_day(dates.to_date_key(day)) == day


def test_epoch_conversions_use_utc(evaluate):
    expected_dates = [
        dt.date(1969, 12, 31),
        dt.date(1970, 1, 1),
        dt.date(1970, 1, 1),
        dt.date(1970, 1, 2),
        None,
    ]
    assert (
        evaluate(dates.epoch_day("x"), "bigint", [-1, 0, 86_399_999, 86_400_000, 2**62])
        == expected_dates
    )
    assert evaluate(dates.end_of_day_millis("x"), "date", [dt.date(2023, 10, 1)]) == [
        1_696_204_799_999
    ]


def test_market_date_rolls_over_at_17_utc(evaluate):
    timestamps = [
        dt.datetime(2024, 3, 10, 16, 59, 59, 999_999),
        dt.datetime(2024, 3, 10, 17),
    ]
    assert evaluate(
        dates.format_day_key(dates.market_day("x")), "timestamp_ntz", timestamps
    ) == ["20240310", "20240311"]
    assert [dates.market_date(timestamp) for timestamp in timestamps] == [
        "20240310",
        "20240311",
    ]


def test_parse_decimal_accepts_only_decimal_and_scientific_notation(evaluate):
    valid_cases = {"1.50": 1.5, "-2": -2.0, "1e-4": 0.0001, "1E+7": 1e7, ".5": 0.5}
    invalid_inputs = [
        "",
        "n/a",
        "NaN",
        "Infinity",
        "1d",
        "1f",
        "0x10",
        " 1",
        "1\n",
        "1,5",
        None,
    ]
    assert evaluate(
        numbers.parse_decimal("x"), "string", [*valid_cases, *invalid_inputs]
    ) == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_non_finite_values_count_as_missing(evaluate):
    values = [-1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate(numbers.finite("x", 7), "double", values) == [-1.5, 7, 7, 7, 7]
    assert evaluate(numbers.all_finite(["x"]), "double", values) == [
        True,
        False,
        False,
        False,
        False,
    ]


def test_literals_preserve_full_double_precision(evaluate):
    values = [0.1 + 0.2, -1e-300, 5e-324, 1.7976931348623157e308, 1e22]
    assert evaluate(
        f"array({', '.join(map(numbers.literal, values))})", "int", [0]
    ) == [values]
    assert evaluate(numbers.constant_literal(values, "array<double>"), "int", [0]) == [
        values
    ]


def test_log_buckets_increase_monotonically(evaluate):
    values = [-1.7e308, -2.0, -1.0, -5e-324, 0.0, 5e-324, 1e-9, 1.0, 1.01, 1.7e308]
    buckets = evaluate(numbers.log_bucket("x", 128), "double", values)
    assert buckets == sorted(set(buckets))


def test_base_symbol_strips_quote_suffix_only_once(evaluate):
    assert evaluate(
        pairs.base_symbol("x"), "string", ["AUSDTUSDT", "霧USDT", "USDT", "AB"]
    ) == ["AUSDT", "霧", "", ""]


def test_parse_json_strict_returns_null_for_malformed_payloads(evaluate):
    valid_cases = {' [[1, "2"]]\n': [["1", "2"]], "[]": []}
    # Synthetic payloads, intentionally malformed.
    invalid_inputs = [
        "[[1]] x",
        "[[1]]]",
        "[[1]],[[2]]",
        "[[1],[2",
        "[['1']]",
        "[[NaN]]",
        "[[1,]]",
        '{"a": 1}',
        "null",
        "",
        None,
    ]
    parsed = evaluate(
        parse_json_strict("x", "array<array<string>>"),
        "string",
        [*valid_cases, *invalid_inputs],
    )
    assert parsed == [*valid_cases.values(), *[None] * len(invalid_inputs)]
