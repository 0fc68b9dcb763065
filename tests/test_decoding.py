"""Tests for decoding landed responses into bars and quarantining invalid records. All malformed input is synthetic."""

import datetime as dt
import json
import math

import pytest

from candlemill.errors import MissingColumnsError, MissingInputError
from candlemill.jobs.loading import load_coin_bars, load_stock_bars
from candlemill.sources import tables
from candlemill.sources.candles import audit_payloads
from candlemill.sources.stock_history import bars_changed_since, stock_bars
from tests.samples import (
    NOON,
    Bar,
    make_candle,
    day,
    make_history_rows,
    collect_sorted_rows,
)


def make_bar(offset: int, close: float, symbol: str = "A") -> Bar:
    return Bar(symbol, day(offset), 1.0, 2.0, 0.5, close, 10.0)


def test_load_stock_bars_keeps_latest_valid_row(store, landed):
    later_same_day_row = (
        2,
        "A",
        dt.datetime(2024, 1, 3, 23, 59),
        1.0,
        2.0,
        0.5,
        23.0,
        10.0,
        NOON,
    )
    first_fetch = make_history_rows(
        [make_bar(0, 10), make_bar(1, 11), make_bar(2, 12), make_bar(0, 99, "a")],
        fetch_id=1,
    )
    second_fetch = make_history_rows(
        [
            make_bar(0, 20),
            make_bar(1, math.nan),
            make_bar(2, 22),
            make_bar(3, 1)._replace(volume=None),
        ],
        fetch_id=2,
    )
    landed.add(
        tables.STOCK_HISTORY,
        [later_same_day_row, *second_fetch, *first_fetch, *first_fetch],
    )
    load_stock_bars(store)
    assert collect_sorted_rows(
        store.read(tables.STOCK_BARS), "symbol", "date", "close"
    ) == [
        ("A", day(0), 20),
        ("A", day(1), 11),
        ("A", day(2), 23),
        ("a", day(0), 99),
    ]
    assert collect_sorted_rows(store.read(tables.STOCK_QUARANTINE), "reason") == [
        ("missing close",),
        ("missing volume",),
    ]


def test_date_range_includes_full_start_and_end_days(store, landed):
    end_of_day_row = (
        1,
        "A",
        dt.datetime(2024, 1, 3, 23, 59, 59, 999_999),
        1.0,
        2.0,
        0.5,
        1.0,
        10.0,
        NOON,
    )
    landed.add(
        tables.STOCK_HISTORY,
        [
            end_of_day_row,
            *make_history_rows(
                [make_bar(0, 1), make_bar(1, 1), make_bar(3, 1)], fetch_id=1
            ),
        ],
    )
    assert collect_sorted_rows(
        stock_bars(store.read(tables.STOCK_HISTORY), (day(1), day(2))), "date"
    ) == [(day(1),), (day(2),)]


def test_missing_ohlcv_column_raises_instead_of_emptying_table(store, landed):
    landed.add(
        tables.STOCK_HISTORY,
        make_history_rows([make_bar(0, 1)], fetch_id=1),
        without=["volume"],
    )
    with pytest.raises(MissingColumnsError, match="volume"):
        load_stock_bars(store)


def test_missing_candle_payloads_raise_error(store):
    with pytest.raises(MissingInputError, match="candle_payloads"):
        load_coin_bars(store)


def test_change_detection_ignores_identical_refetched_values(store, landed):
    landed.add(
        tables.STOCK_HISTORY,
        make_history_rows(
            [make_bar(0, 1), make_bar(1, 1), make_bar(2, math.inf), make_bar(3, 1)],
            1,
            NOON,
        ),
    )
    refetched_bars = [
        make_bar(0, 1),
        make_bar(1, 2),
        make_bar(2, 1),
        make_bar(3, math.nan),
        make_bar(4, 1),
    ]
    landed.add(
        tables.STOCK_HISTORY,
        make_history_rows(refetched_bars, 2, NOON + dt.timedelta(microseconds=1)),
    )
    changed_df = bars_changed_since(store.read(tables.STOCK_HISTORY), NOON)
    assert collect_sorted_rows(changed_df, "date", "is_new") == [
        (day(1), False),
        (day(2), True),
        (day(4), True),
    ]


@pytest.fixture
def candle_responses(landed):
    unquoted_candle = [
        make_candle(make_bar(2, 0))[0],
        1,
        2.0,
        5e-1,
        1.25e1,
        10,
        *[0] * 6,
    ]
    partially_valid_candles = [
        make_candle(make_bar(0, 20)),
        make_candle(make_bar(0, 21)),
        make_candle(make_bar(1, math.nan)),
        unquoted_candle,
        make_candle(make_bar(3, 1))[:6],
    ]
    rows = [
        (
            1,
            "AUSDT",
            NOON,
            json.dumps([make_candle(make_bar(0, 10)), make_candle(make_bar(1, 11))]),
        ),
        (2, "AUSDT", NOON, f"\n {json.dumps(partially_valid_candles)} "),
        (
            3,
            "AUSDT",
            NOON,
            json.dumps([make_candle(make_bar(0, 30)), make_candle(make_bar(1, 31))])[
                :-9
            ],
        ),
        (4, "AUSDT", NOON, None),
        (5, "AUSDT", NOON, "[]"),
        (6, "ausdt", NOON, json.dumps([make_candle(make_bar(0, 60))])),
    ]
    landed.add(tables.CANDLE_PAYLOADS, rows * 2)


def test_invalid_candles_are_quarantined_without_dropping_valid_ones(
    store, candle_responses
):
    load_coin_bars(store)
    bars = collect_sorted_rows(store.read(tables.COIN_BARS), "symbol", "date", "close")
    assert bars == [("A", day(0), 21), ("A", day(1), 11), ("A", day(2), 12.5)]
    assert collect_sorted_rows(
        store.read(tables.CANDLE_QUARANTINE), "fetch_id", "position", "reason"
    ) == [
        (2, 2, "unusable_candle"),
        (2, 4, "unusable_candle"),
        (3, None, "unreadable_body"),
        (4, None, "unreadable_body"),
    ]


def test_audit_reports_one_status_per_response(store, candle_responses):
    assert collect_sorted_rows(
        audit_payloads(store.read(tables.CANDLE_PAYLOADS)).drop("pair")
    ) == [
        (1, "ok", 2, 2, day(0), day(1)),
        (2, "damaged", 5, 3, day(0), day(2)),
        (3, "unreadable", 0, 0, None, None),
        (4, "unreadable", 0, 0, None, None),
        (5, "empty", 0, 0, None, None),
        (6, "ok", 1, 1, day(0), day(0)),
    ]
