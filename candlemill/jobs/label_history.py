"""Maintain labels from an edit log, to support late-arriving edits and point-in-time reconstruction.

``label_edit_log`` stores the edits, and ``unedited_labels`` the labels of each symbol and date before its first edit.
Both are partitioned by date like the labels, and are updated in the same transaction. The labels always match a full
replay of the log, regardless of arrival order or duplicate delivery.
"""

import datetime as dt

from pyspark.sql import DataFrame

from candlemill.errors import InvalidArgumentError
from candlemill.functions.dates import to_day
from candlemill.operators.edits import LABEL_KEY
from candlemill.operators.replay import IS_EFFECTIVE, replay_edits
from candlemill.operators.salting import join_lookup
from candlemill.runtime import materialize, materialize_as_table
from candlemill.sources.store import Store
from candlemill.sources.tables import (
    APPLIED_LABEL_EDITS,
    LABEL_EDIT_LOG,
    LAST_EDITS,
    ROW_KEY,
    TRADE_LABELS,
    UNEDITED_LABELS,
    Table,
)


def log_label_edits(store: Store, edits: DataFrame) -> DataFrame:
    """Add ``edits`` to the log and recompute the labels of the affected symbols and dates.

    Only the affected date partitions are read. Edits applied by :mod:`candlemill.jobs.labels` before logging began are
    not reapplied, and older edits cannot override them. Returns the recomputed labels, with a null label for deleted
    rows.
    """
    with store.atomic():
        incoming = LABEL_EDIT_LOG.conform(edits.filter(IS_EFFECTIVE)).distinct()
        incoming = materialize(
            incoming.join(store.read(APPLIED_LABEL_EDITS), "edit_id", "left_anti")
        )
        if incoming.isEmpty():
            return TRADE_LABELS.conform(incoming)
        affected_keys = materialize_as_table(incoming.select(ROW_KEY).distinct())

        def read_affected(table: Table) -> DataFrame:
            return join_lookup(
                store.read_beside(table, affected_keys), affected_keys, ROW_KEY
            )

        logged_keys = read_affected(LABEL_EDIT_LOG).select(ROW_KEY).distinct()
        store.upsert(
            UNEDITED_LABELS,
            materialize(
                read_affected(TRADE_LABELS).join(logged_keys, ROW_KEY, "left_anti")
            ),
        )
        store.upsert(LABEL_EDIT_LOG, incoming)
        last_edits = store.read_beside(LAST_EDITS[TRADE_LABELS], affected_keys)
        replayed = materialize(
            _replay_edits(
                read_affected(LABEL_EDIT_LOG),
                read_affected(UNEDITED_LABELS),
                last_edits,
            )
        )
        store.merge(TRADE_LABELS, replayed, delete_when="label IS NULL")
    return replayed


def labels_as_of(store: Store, date: str) -> DataFrame:
    """Return the labels as of a YYYYMMDD date (UTC), excluding logged edits made after it.

    Use this to reproduce a past training run or test without leaking later corrections. Edits applied before logging
    began cannot be reverted.
    """
    edit_log = store.read(LABEL_EDIT_LOG)
    cutoff = to_day(date) + dt.timedelta(1)
    edits_as_of = edit_log.filter(f"edited_at < TIMESTAMP_NTZ '{cutoff}'")
    replayed = _replay_edits(
        edits_as_of, store.read(UNEDITED_LABELS), store.read(LAST_EDITS[TRADE_LABELS])
    )
    never_edited = store.read(TRADE_LABELS).join(
        edit_log.select(ROW_KEY).distinct(), ROW_KEY, "left_anti"
    )
    return replayed.filter("label IS NOT NULL").unionByName(never_edited)


def require_no_edit_log(store: Store) -> None:
    """Raise if the store has a label edit log, since the next replay could overwrite changes that bypass it."""
    if store.holds(LABEL_EDIT_LOG):
        raise InvalidArgumentError(
            "this store logs its label edits; change its labels through the label edit stream"
        )


def _replay_edits(
    edit_log: DataFrame, unedited: DataFrame, last_edits: DataFrame
) -> DataFrame:
    """Return the current label, or null if there is none, for every key in ``unedited`` or affected by the log.

    Unchanged keys are included, since a late edit can change what an untyped delete matches and restore a deleted label.
    """
    changes = replay_edits(edit_log, unedited).withColumnRenamed("label", "edited")
    is_newer_edit = "edit_id IS NOT NULL AND (last_id IS NULL OR edit_id > last_id)"
    return (
        unedited.join(changes, LABEL_KEY, "full")
        .join(last_edits.withColumnRenamed("edit_id", "last_id"), LABEL_KEY, "left")
        .selectExpr(*ROW_KEY, f"if({is_newer_edit}, edited, label) AS label", "type")
    )
