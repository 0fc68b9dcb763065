"""Apply landed label edits, either one operation type at a time or all of them in order.

Inserts and deletes are not idempotent, so their ids are recorded in ``applied_label_edits`` in the same transaction
that applies them, and later runs skip them. Regardless of which jobs run and in what order, an edit has no effect on
a key that has already received a newer edit.

Once a store has a label edit log (:mod:`candlemill.jobs.label_history`), these jobs raise rather than bypass it.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame

from candlemill.jobs.edit_order import apply_newer_edits
from candlemill.jobs.label_history import require_no_edit_log
from candlemill.operators import edits
from candlemill.operators.replay import replay_edits
from candlemill.runtime import Result, materialize
from candlemill.sources.store import Store
from candlemill.sources.tables import (
    APPLIED_LABEL_EDITS,
    LABEL_EDITS,
    REFUSED_LABELS,
    TRADE_LABELS,
    Table,
)


def append_labels(store: Store) -> int:
    """Insert new labels, routing constraint violations to ``refused_labels``. Returns the number inserted."""
    with _pending_edits(store, "op = 'insert'") as inserts:
        validated = materialize(
            edits.validate_inserts(inserts, store.read_beside(TRADE_LABELS, inserts))
        )
        store.append(REFUSED_LABELS, validated.filter("reason IS NOT NULL"))
        return _apply_label_changes(
            store, validated.filter("reason IS NULL"), store.append
        )


def merge_labels(store: Store) -> int:
    """Upsert the latest correction for each label. Returns the number of labels upserted."""
    corrections = edits.get_latest_edits(
        store.read(LABEL_EDITS).filter("op = 'merge'"), TRADE_LABELS
    )
    return _apply_label_changes(store, corrections, store.upsert)


def delete_labels(store: Store) -> None:
    """Apply pending label deletes. All deletes are matched against the table as of the start of the run."""
    with _pending_edits(store, "op = 'delete'") as deletes:
        keys = edits.resolve_delete_keys(
            deletes, store.read_beside(TRADE_LABELS, deletes)
        )
        _apply_label_changes(store, keys, store.delete)


def replay_label_edits(store: Store) -> None:
    """Apply inserts, merges and deletes as if executed sequentially in ``edit_id`` order."""
    with _pending_edits(store, "true") as pending:
        changes = replay_edits(pending, store.read_beside(TRADE_LABELS, pending))
        _apply_label_changes(
            store, changes, partial(store.merge, delete_when="label IS NULL")
        )


def _apply_label_changes(
    store: Store, changes: DataFrame, write: Callable[[Table, DataFrame], Result]
) -> Result:
    require_no_edit_log(store)
    return apply_newer_edits(store, TRADE_LABELS, changes, write)


@contextmanager
def _pending_edits(store: Store, condition: str) -> Iterator[DataFrame]:
    """Yield the unapplied edits, and mark them as applied if and only if the block's changes are committed."""
    with store.atomic():
        pending = store.read(LABEL_EDITS).filter(condition).distinct()
        pending = pending.join(store.read(APPLIED_LABEL_EDITS), "edit_id", "left_anti")
        yield pending
        store.append(APPLIED_LABEL_EDITS, pending)
