"""Queries that validate or apply the label and watch-list edit logs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from candlemill.jobs import labels, targets
from candlemill.operators import edits
from candlemill.sources.landing import LandingReader
from candlemill.sources.store import Store
from candlemill.sources.tables import (
    LABEL_EDITS,
    REFUSED_LABELS,
    TRADE_LABELS,
    WATCH_TARGETS,
    Table,
)


def label_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label inserts that a load would reject, with the rejection reason. Nothing is written."""
    landing = LandingReader(spark, data_dir)
    validated_inserts = edits.validate_inserts(
        landing.read(LABEL_EDITS).filter("op = 'insert'"), landing.read(TRADE_LABELS)
    )
    return REFUSED_LABELS.conform(validated_inserts.filter("reason IS NOT NULL"))


def lookup_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored labels for each symbol and date with a pending edit."""
    landing = LandingReader(spark, data_dir)
    return edits.lookup_labels(landing.read(TRADE_LABELS), landing.read(LABEL_EDITS))


def append_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels after appending inserts that satisfy the key and not-null constraints.

    Rejected inserts are written to a separate table.
    """
    return _run_job_and_read(spark, data_dir, labels.append_labels, TRADE_LABELS)


def merge_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels after upserting the latest correction for each key."""
    return _run_job_and_read(spark, data_dir, labels.merge_labels, TRADE_LABELS)


def delete_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels that remain after applying the deletes."""
    return _run_job_and_read(spark, data_dir, labels.delete_labels, TRADE_LABELS)


def replay_label_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels after replaying all inserts, merges and deletes in order."""
    return _run_job_and_read(spark, data_dir, labels.replay_label_edits, TRADE_LABELS)


def merge_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watch lists after upserting the latest edit for each key."""
    return _run_job_and_read(spark, data_dir, targets.merge_target_edits, WATCH_TARGETS)


def _run_job_and_read(
    spark: SparkSession, data_dir: str, job: Callable[[Store], object], table: Table
) -> DataFrame:
    store = Store.scratch(spark, data_dir)
    job(store)
    return store.read(table)
