"""Track the last edit applied to each key of a table, so that stale, out-of-order edits are ignored."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from candlemill.runtime import Result, run_concurrently, materialize
from candlemill.sources.store import Store
from candlemill.sources.tables import LAST_EDITS, Table


def apply_newer_edits(
    store: Store,
    table: Table,
    edits: DataFrame,
    write_fn: Callable[[Table, DataFrame], Result],
) -> Result:
    """Write the ``edits`` (one per key) whose ``edit_id`` exceeds the key's high-water mark, and advance the mark."""
    state_table = LAST_EDITS[table]
    with store.atomic():
        newer_edits = materialize(edits)
        if store.holds(state_table):
            last_applied = store.read_beside(
                state_table, newer_edits
            ).withColumnRenamed("edit_id", "last_id")
            newer_edits = newer_edits.join(
                last_applied, list(table.key), "left"
            ).filter("last_id IS NULL OR edit_id > last_id")
            newer_edits = materialize(newer_edits.drop("last_id"))
        return run_concurrently(
            store.spark,
            [
                partial(write_fn, table, newer_edits),
                partial(store.upsert, state_table, newer_edits),
            ],
        )[0]
