import math

from candlemill.frames import create_local_df
from candlemill.jobs.coverage import missing_bar_ranges
from candlemill.operators import coverage
from candlemill.runtime import materialize_as_table
from candlemill.sources import tables
from tests.samples import (
    candle_response,
    day,
    make_history_rows,
    key,
    random_walk,
    collect_sorted_rows,
)


def test_missing_ranges_span_holidays_and_exclude_days_before_first_bar(store, landed):
    invalid_bar = random_walk("HALTED", [3])[0]._replace(close=math.nan)
    bars = [
        *random_walk("UNWATCHED", [0, 1, 2, 3, 7, 8, 9]),
        *random_walk("HALTED", [1, 2, 8]),
        invalid_bar,
    ]
    landed.add(
        tables.STOCK_HISTORY,
        make_history_rows(bars + random_walk("NEW", [8, 9]), 1) * 2,
    )
    landed.add(
        tables.CANDLE_PAYLOADS,
        map(candle_response, [random_walk("A", [4, 6]), random_walk("B", [5])], [1, 2]),
    )
    stocks = [("HALTED", "1", 0), ("NEW", "1", 1), ("A", "1", 1)]
    landed.add(
        tables.WATCH_TARGETS, [*stocks, ("A", "2", 1), ("A", "3", 2), ("A", "4", 1)]
    )
    labels = [
        ("HALTED", date, 5, "1") for date in [*map(key, [0, 2, 3, 5, 7]), "2024014"]
    ]
    landed.add(
        tables.TRADE_LABELS,
        [*labels, ("A", key(0), 1, "1"), ("A", key(5), 0, "3"), ("B", key(6), 0, "3")],
    )
    assert collect_sorted_rows(missing_bar_ranges(store)) == [
        ("1", "A", day(0), day(9), 7, "no_bars", 1),
        ("1", "HALTED", day(3), day(7), 2, "gap", 2),
        ("1", "HALTED", day(9), day(9), 1, "stale", 0),
        ("2", "A", day(5), day(5), 1, "gap", 0),
        ("3", "A", day(5), day(5), 1, "gap", 1),
    ]


def test_market_without_bars_has_no_missing_ranges(store, landed):
    landed.add(tables.STOCK_HISTORY, [])
    landed.add(tables.WATCH_TARGETS, [("A", "1", 1)])
    assert missing_bar_ranges(store, "STOCK").isEmpty()


def test_materializes_long_histories_as_day_blocks_and_finds_gaps_across_blocks(
    spark, monkeypatch
):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize_as_table(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(coverage, "materialize_as_table", materialize_spy)
    trading_days = [*range(-20_070, -20_000), *range(300)]
    missing_days = {
        "FULL": [],
        "HALTED": range(20, 170),
        "THIN": range(1, 299, 2),
        "OLD": range(-20_005, 3),
    }
    bars = [
        (symbol, day(n))
        for symbol, days in missing_days.items()
        for n in trading_days
        if n not in days
    ]
    ranges_df = coverage.find_missing_ranges(
        create_local_df(spark, bars, "symbol string, date date"),
        create_local_df(
            spark,
            [(symbol, "1", 1) for symbol in missing_days],
            tables.WATCH_TARGETS.schema,
        ),
        create_local_df(
            spark,
            [("HALTED", key(n), 1, "1") for n in (19, 20, 169, 170, 171)],
            tables.TRADE_LABELS.schema,
        ),
    )
    assert collect_sorted_rows(ranges_df) == [
        ("1", "HALTED", day(20), day(169), 150, "gap", 2),
        ("1", "OLD", day(-20_005), day(2), 8, "gap", 0),
        *(("1", "THIN", day(n), day(n), 1, "gap", 0) for n in missing_days["THIN"]),
    ]
    assert max(df.count() for df in materialized_dfs) == len(trading_days)
