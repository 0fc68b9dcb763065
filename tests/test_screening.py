"""Tests for penny-coin screening. All instruments and failed responses are synthetic."""

import pytest
from candlemill.plans import instruments as plans
from candlemill.sources.tables import INSTRUMENT_PAYLOADS, WATCH_TARGETS
from tests.samples import NOON, instrument, make_instrument_page, collect_sorted_rows

OLD_TARGETS = [("OLD", "1", 0), ("OLD", "3", 0)]
PRICE, LOT = instrument("A")["filters"]
LARGE_TICK_FILTER = {"filterType": "PRICE_FILTER", "tickSize": "1"}

SCREENING_CASES = [
    (instrument("A"), "kept"),
    (instrument("A", tick="0.00010000"), "kept"),
    (instrument("A", tick="1e-4"), "kept"),
    (instrument("A", tick="0.00010001"), "tick_size"),
    (instrument("A", tick=None, lot=()), "kept"),
    (instrument("A", tick="n/a"), "bad_number"),
    (instrument("A", tick="1", lot=("1", "1", "1e999")), "bad_number"),
    (instrument("A", lot=("1.0", "1", "1e7")), "lot_size"),
    (instrument("A", lot=("0.1", "1", "10000000")), "kept"),
    (instrument("A", filters=[LOT, PRICE, LARGE_TICK_FILTER]), "kept"),
    (instrument("A", filters=[LARGE_TICK_FILTER, PRICE, LOT]), "tick_size"),
    (instrument("A", filters=[PRICE]), "no_filter"),
    (instrument("A", filters=None), "no_filter"),
    (instrument("A", isSpotTradingAllowed=None), "no_spot"),
    (instrument("A", quoteAsset="usdt"), "other_quote"),
    (instrument("A", status=None, quoteAsset=None), "not_trading"),
    ({}, "no_symbol"),
]


def test_screening_reports_first_failed_check(spark, landed):
    landed.add(
        INSTRUMENT_PAYLOADS,
        [make_instrument_page(1, 0, *(entry for entry, _ in SCREENING_CASES))] * 2,
    )
    actual = collect_sorted_rows(
        plans.instrument_screen(spark, landed.path), "entry_index", "verdict"
    )
    assert actual == [
        (index, verdict) for index, (_, verdict) in enumerate(SCREENING_CASES)
    ]


def test_decoding_distinguishes_missing_from_empty_filters(spark, landed):
    landed.add(
        INSTRUMENT_PAYLOADS,
        [make_instrument_page(1, 0, {"symbol": "霧"}, {"filters": []})] * 2,
    )
    assert collect_sorted_rows(
        plans.decode_instruments(spark, landed.path), "symbol", "filters"
    ) == [(None, []), ("霧", None)]


def test_penny_list_changes_skip_failed_fetches_but_not_empty_lists(spark, landed):
    truncated_body = make_instrument_page(0, 0, instrument("X"), instrument("Y"))[2][
        :-40
    ]
    pages = [
        make_instrument_page(
            1, 0, instrument("A"), instrument("B"), instrument("B", status="HALT")
        ),
        make_instrument_page(2, 1, body=truncated_body),
        make_instrument_page(3, 2, instrument("B")),
        make_instrument_page(4, 3, instrument("B", tick="1")),
        make_instrument_page(5, 4, instrument("A")),
    ]
    landed.add(INSTRUMENT_PAYLOADS, pages)
    changes = collect_sorted_rows(plans.penny_list_changes(spark, landed.path))
    assert [
        ((fetched_at - NOON).days // 7, *change) for fetched_at, *change in changes
    ] == [
        (0, "A", "added"),
        (0, "B", "added"),
        (2, "A", "removed"),
        (3, "B", "removed"),
        (4, "A", "added"),
    ]
