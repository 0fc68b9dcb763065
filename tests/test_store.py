import datetime as dt
from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql import functions as F

from candlemill.errors import (
    InvalidArgumentError,
    ConcurrentWriteError,
    ConstraintViolationError,
    MissingColumnsError,
)
from candlemill.frames import create_local_df
from candlemill.runtime import run_concurrently
from candlemill.sources import store as store_module
from candlemill.sources.store import Store
from candlemill.sources.tables import PREDICTION_RESULT, TRADE_LABELS, WATCH_TARGETS
from tests.samples import collect_sorted_rows

JANUARY_ROWS = [
    ("A", "20240101", 0, "01"),
    ("B", "20240101", 1, "1"),
    ("B", "20240102", 1, "1"),
]
LATER_ROWS = [("C", "20240201", 0, "1"), ("D", "2024/3=7", 0, "1")]


@pytest.fixture
def labels(spark):
    return lambda *rows: create_local_df(spark, rows, TRADE_LABELS.schema)


@pytest.fixture
def filled(store, labels):
    store.append(TRADE_LABELS, labels(*JANUARY_ROWS, *LATER_ROWS))
    return store


def test_missing_table_reads_as_empty_with_declared_schema(store):
    assert store.read(TRADE_LABELS).schema == TRADE_LABELS.schema
    assert store.read(TRADE_LABELS).isEmpty()


@pytest.mark.parametrize(
    ("period", "partitions"), [("year", 2), ("month", 3), ("day", 4)]
)
def test_round_trip_preserves_string_values(
    spark, tmp_path, labels, period, partitions
):
    reordered_df = labels(*JANUARY_ROWS, *LATER_ROWS).selectExpr(
        "type AS TYPE", "label", "7 AS extra", "date", "symbol"
    )
    Store(spark, str(tmp_path), period=period).append(TRADE_LABELS, reordered_df)
    reopened_store = Store(spark, str(tmp_path))
    assert (
        collect_sorted_rows(reopened_store.read(TRADE_LABELS))
        == JANUARY_ROWS + LATER_ROWS
    )
    assert len(reopened_store.live_paths()) == partitions


def test_first_write_copies_landed_rows_into_store(store, landed, labels):
    landed.add(TRADE_LABELS, JANUARY_ROWS)
    store.upsert(TRADE_LABELS, labels(*LATER_ROWS))
    assert collect_sorted_rows(store.read(TRADE_LABELS)) == JANUARY_ROWS + LATER_ROWS
    assert all("/store/" in file for file in store.read(TRADE_LABELS).inputFiles())
    assert collect_sorted_rows(store.landing.read(TRADE_LABELS)) == JANUARY_ROWS


def test_upsert_rewrites_only_affected_partitions(filled, labels):
    original_paths = set(filled.live_paths())
    snapshot_df = filled.read(TRADE_LABELS)
    assert filled.upsert(TRADE_LABELS, labels(("C", "20240201", 1, "1"))) == 1
    assert collect_sorted_rows(filled.read(TRADE_LABELS)) == [
        *JANUARY_ROWS,
        ("C", "20240201", 1, "1"),
        LATER_ROWS[1],
    ]
    assert [
        path.rsplit("=")[-1] for path in original_paths - set(filled.live_paths())
    ] == ["202402"]
    assert collect_sorted_rows(snapshot_df) == JANUARY_ROWS + LATER_ROWS


@pytest.mark.parametrize(
    ("n_rows", "n_files"),
    [(30_000, 3), (12_000, 1)],
    ids=["written in place", "merged first"],
)
def test_upsert_shuffles_batch_only_to_avoid_small_files(
    spark, filled, labels, n_rows, n_files
):
    filled.append(TRADE_LABELS, labels(("7", "20240201", 0, "1")))
    batch_df = spark.range(0, n_rows, 1, 3).selectExpr(
        "id AS symbol", "'20240201' AS date", "5 AS label", "'1' AS type"
    )
    assert filled.upsert(TRADE_LABELS, batch_df) == n_rows
    stored_df = filled.read(TRADE_LABELS)
    assert (
        collect_sorted_rows(stored_df.filter("label != 5")) == JANUARY_ROWS + LATER_ROWS
    )
    rows_per_file_df = (
        stored_df.filter("label = 5").groupBy("_metadata.file_path").count()
    )
    assert (
        collect_sorted_rows(rows_per_file_df, "count")
        == [(n_rows // n_files,)] * n_files
    )


@pytest.mark.parametrize(
    ("period", "partition_by", "min_file_rows", "n_writes"),
    [
        ("month", ("date",), 1, 1),
        ("month", (), 1, 1),
        ("month", ("date",), 100, 2),
        ("day", ("date",), 100, 1),
    ],
    ids=["files kept", "unpartitioned", "small files merged", "by day"],
)
def test_upsert_once_evaluates_batch_once_and_returns_only_batch_rows(
    spark, tmp_path, labels, monkeypatch, period, partition_by, min_file_rows, n_writes
):
    monkeypatch.setattr(store_module, "MIN_FILE_ROWS", min_file_rows)
    store = Store(spark, str(tmp_path), period=period)
    table = replace(TRADE_LABELS, partition_by=partition_by)
    store.append(table, labels(*JANUARY_ROWS, *LATER_ROWS, ("7", "20240201", 0, "1")))
    udf_calls = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda _: udf_calls.add(1) or 5, "int")
    keys_df = spark.range(0, 9, 1, 3).selectExpr(
        "id AS symbol", "'20240201' AS date", "'1' AS type"
    )
    batch_df = store.upsert_once(
        table, keys_df.withColumn("label", counting_udf("symbol"))
    )
    expected = [(str(n), "20240201", 5, "1") for n in range(9)]
    assert collect_sorted_rows(batch_df) == expected
    assert (
        collect_sorted_rows(store.read(table)) == expected + JANUARY_ROWS + LATER_ROWS
    )
    assert (udf_calls.value, len(store.folder.names(f"{table.name}/*"))) == (
        9,
        1 + n_writes,
    )


def test_post_write_validation_enforces_table_constraints(
    store, landed, labels, monkeypatch
):
    monkeypatch.setattr(store_module, "MIN_FILE_ROWS", 1)
    landed.add(TRADE_LABELS, JANUARY_ROWS)
    for reason, row in {
        "null key": ("E", None, 0, "1"),
        "repeated keys": LATER_ROWS[0],
    }.items():
        with pytest.raises(ConstraintViolationError, match=reason):
            store.upsert_once(TRADE_LABELS, labels(*LATER_ROWS, row))
    assert not store.holds(TRADE_LABELS)
    assert (
        collect_sorted_rows(store.upsert_once(TRADE_LABELS, labels(*LATER_ROWS)))
        == LATER_ROWS
    )
    assert store.upsert_once(TRADE_LABELS, labels()).isEmpty()
    assert collect_sorted_rows(store.read(TRADE_LABELS)) == JANUARY_ROWS + LATER_ROWS


def test_filtered_reads_prune_partitions(filled, labels):
    date_range_df = filled.read(
        TRADE_LABELS, (dt.date(2024, 1, 2), dt.date(2024, 1, 9))
    )
    assert collect_sorted_rows(date_range_df) == JANUARY_ROWS[2:]
    for df in (
        date_range_df,
        filled.read_beside(TRADE_LABELS, labels(JANUARY_ROWS[0])),
    ):
        assert all("part=202401" in file for file in df.inputFiles())


def test_replacing_date_deletes_rows_missing_from_batch(filled, labels):
    filled.replace(TRADE_LABELS, labels(("A", "20240101", 1, "1")), ["20240101"])
    assert collect_sorted_rows(filled.read(TRADE_LABELS)) == [
        ("A", "20240101", 1, "1"),
        *JANUARY_ROWS[2:],
        *LATER_ROWS,
    ]
    filled.replace(TRADE_LABELS, labels(), ["20240101", "20240201"])
    assert collect_sorted_rows(filled.read(TRADE_LABELS)) == [
        *JANUARY_ROWS[2:],
        LATER_ROWS[1],
    ]


def test_invalid_batches_are_rejected_without_partial_writes(filled, labels):
    valid_row = ("E", "20240301", 0, "1")
    invalid_writes = {
        "null key": partial(
            filled.upsert, TRADE_LABELS, labels(valid_row, (None, "20240301", 0, "1"))
        ),
        "required value": partial(
            filled.upsert, TRADE_LABELS, labels(valid_row, ("F", "20240301", None, "1"))
        ),
        "repeated keys": partial(
            filled.upsert, TRADE_LABELS, labels(valid_row, valid_row)
        ),
        "already stored": partial(
            filled.append, TRADE_LABELS, labels(valid_row, LATER_ROWS[1])
        ),
        "outside the range": partial(
            filled.replace, TRADE_LABELS, labels(valid_row), ["20240302"]
        ),
    }
    for reason, write in invalid_writes.items():
        with pytest.raises(ConstraintViolationError, match=reason):
            write()
    with pytest.raises(MissingColumnsError):
        filled.append(TRADE_LABELS, labels(valid_row).drop("label"))
    with pytest.raises(InvalidArgumentError):
        filled.replace(TRADE_LABELS, labels(), ["2024-01-01"])
    assert collect_sorted_rows(filled.read(TRADE_LABELS)) == JANUARY_ROWS + LATER_ROWS


def test_interrupted_transaction_rolls_back(spark, filled, labels):
    with pytest.raises(KeyboardInterrupt), filled.atomic():
        filled.delete(TRADE_LABELS, labels(*JANUARY_ROWS))
        filled.append(
            WATCH_TARGETS, create_local_df(spark, [("A", "1", 1)], WATCH_TARGETS.schema)
        )
        assert collect_sorted_rows(filled.read(TRADE_LABELS)) == LATER_ROWS
        assert (
            collect_sorted_rows(filled.reopen().read(TRADE_LABELS))
            == JANUARY_ROWS + LATER_ROWS
        )
        raise KeyboardInterrupt
    assert collect_sorted_rows(filled.read(TRADE_LABELS)) == JANUARY_ROWS + LATER_ROWS
    assert filled.read(WATCH_TARGETS).isEmpty()


def test_concurrent_writes_to_different_tables_succeed(spark, filled, labels):
    with filled.atomic():
        filled.delete(TRADE_LABELS, labels(*JANUARY_ROWS))
        filled.reopen().append(
            WATCH_TARGETS, create_local_df(spark, [("A", "1", 1)], WATCH_TARGETS.schema)
        )
    assert collect_sorted_rows(filled.read(TRADE_LABELS)) == LATER_ROWS
    assert collect_sorted_rows(filled.read(WATCH_TARGETS)) == [("A", "1", 1)]


def test_concurrent_writes_to_same_table_fail_on_second_commit(filled, labels):
    with pytest.raises(ConcurrentWriteError, match="trade_labels"), filled.atomic():
        filled.delete(TRADE_LABELS, labels(*JANUARY_ROWS))
        filled.reopen().delete(TRADE_LABELS, labels(*LATER_ROWS))
    assert collect_sorted_rows(filled.read(TRADE_LABELS)) == JANUARY_ROWS


def test_concurrent_upserts_in_one_transaction_do_not_lose_rows(store, labels):
    with store.atomic():
        run_concurrently(
            store.spark,
            (partial(store.upsert, TRADE_LABELS, labels(row)) for row in JANUARY_ROWS),
        )
    assert collect_sorted_rows(store.read(TRADE_LABELS)) == JANUARY_ROWS


def test_date_partitioned_predictions_gain_type_partitions_on_next_write(spark, store):
    stock_row = ("A", "20240101", "v1", "1", 0.1)
    coin_row = ("A", "20240101", "v1", "2", 0.2)
    date_partitioned_table = replace(PREDICTION_RESULT, partition_by=("date",))
    store.append(
        date_partitioned_table,
        create_local_df(spark, [stock_row, coin_row], date_partitioned_table.schema),
    )
    assert collect_sorted_rows(store.read(PREDICTION_RESULT, type="2")) == [coin_row]
    store.upsert(
        PREDICTION_RESULT,
        create_local_df(spark, [(*stock_row[:-1], 0.9)], date_partitioned_table.schema),
    )
    assert collect_sorted_rows(store.read(PREDICTION_RESULT)) == [
        (*stock_row[:-1], 0.9),
        coin_row,
    ]
    assert [
        "part=202401-2" in file
        for file in store.read(PREDICTION_RESULT, type="2").inputFiles()
    ] == [True]
