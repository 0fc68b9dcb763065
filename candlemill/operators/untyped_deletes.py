"""Resolve each untyped delete to the label it removes: the one with the lowest type at that point in the edit log.

The state at any point depends on all earlier edits for the symbol and date, which may be too many for one task.
However, a log segment can be compacted without knowing its initial state. Most of its deletes can be resolved within
the segment, and most other edits are overwritten before an unresolved delete can depend on them. The result is a
shorter, equivalent log whose length is bounded by the number of types rather than the number of edits. Compacted
segments are merged and compacted again, until a final step starts from the stored labels and resolves the rest.
"""

from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from candlemill.frames import union_by_name
from candlemill.operators.edits import LABEL_KEY
from candlemill.operators.running_totals import with_running_totals
from candlemill.operators.salting import join_lookup
from candlemill.runtime import materialize_as_table
from candlemill.sources.tables import ROW_KEY

# Maximum number of types a task tracks per symbol and date. Unmatched deletes carry over to the next pass.
TYPES_PER_PASS = 2**14
# Number of compacted segments merged into one at each level.
FAN_IN = 32

# Event outcomes: retained in the compacted log, a delete resolved to a type, or a delete that matched no type.
KEPT = "kept"
RESOLVED = "resolved"
MISSED = "missed"

_STORED_SLICE = -1
_ROWS_PER_BATCH = 10_000


class EditEvent(NamedTuple):
    """An edit, with the ``rank`` of its type among the ``n_types`` distinct types seen for its symbol and date."""

    symbol: str
    date: str
    slice: int
    edit_id: int
    op: str
    type: str | None
    rank: int
    n_types: int


def resolve_untyped_deletes(edit_log: DataFrame, labels: DataFrame) -> list[DataFrame]:
    """Return the untyped deletes that remove a label, with ``type`` set to that label's type.

    ``edit_log`` must be range-partitioned by symbol, date and ``edit_id``, with each row's partition ID in ``slice``.
    """
    events = materialize_as_table(_get_events_for_untyped_deletes(edit_log, labels))
    edits_by_key = events.where(f"slice != {_STORED_SLICE}").groupBy(*ROW_KEY)
    key_stats = edits_by_key.agg(
        F.expr("max(slice) - min(slice) + 1 AS slices"),
        F.expr("max(n_types) AS n_types"),
    )
    max_slices, max_types = key_stats.selectExpr("max(slices)", "max(n_types)").first()

    resolved_deletes = []
    unresolved_deletes = events.where("type IS NULL")
    for min_rank in range(0, max_types or 0, TYPES_PER_PASS):
        typed_events = events.where(
            f"type IS NOT NULL AND rank BETWEEN {min_rank} AND {min_rank + TYPES_PER_PASS - 1}"
        )
        unresolved_deletes = unresolved_deletes.where(f"n_types > {min_rank}")
        if min_rank and unresolved_deletes.isEmpty():
            break
        outcomes = _resolve_outcomes(
            typed_events.unionByName(unresolved_deletes), min_rank, max_slices
        )
        resolved_deletes.append(
            outcomes.where(f"fate = '{RESOLVED}'").drop("fate", "rank", "n_types")
        )
        unresolved_deletes = outcomes.where(f"fate = '{MISSED}'").drop("fate")
    return resolved_deletes


def compact_events(
    events: Iterable[EditEvent], unknown_mask: int, min_rank: int = 0
) -> Iterator[tuple[str, EditEvent]]:
    """Yield ``(outcome, event)`` pairs for consecutive events of one symbol and date, dropping redundant events.

    Sets of types are bitmasks whose lowest bit represents ``min_rank``. ``unknown_mask`` holds the types whose initial
    presence is unknown; all other types start out absent.
    """
    present_mask, pending_mask, latest_events = 0, 0, {}
    for event in events:
        if event.type is None:
            candidate_bit = _lowest_set_bit(present_mask | unknown_mask)
            if not candidate_bit:
                yield MISSED, event
                continue
            if candidate_bit & unknown_mask:
                # The lowest candidate is now absent either way. The deleted type is at most the lowest known present.
                present_bit = _lowest_set_bit(present_mask)
                flush_mask = (
                    pending_mask & (2 * present_bit - 1)
                    if present_bit
                    else pending_mask
                )
                yield from (
                    (KEPT, latest_events[position])
                    for position in _iter_set_bit_positions(flush_mask)
                )
                yield KEPT, event
                present_mask, unknown_mask, pending_mask = (
                    present_mask ^ present_bit,
                    unknown_mask ^ candidate_bit | present_bit,
                    pending_mask ^ flush_mask,
                )
                continue
            target_event = latest_events[candidate_bit.bit_length() - 1]
            event = event._replace(type=target_event.type, rank=target_event.rank)
            yield RESOLVED, event
        latest_events[event.rank - min_rank], type_bit = (
            event,
            1 << event.rank - min_rank,
        )
        present_mask = (
            present_mask & ~type_bit
            if event.op == "delete"
            else present_mask | type_bit
        )
        unknown_mask, pending_mask = unknown_mask & ~type_bit, pending_mask | type_bit
    yield from (
        (KEPT, latest_events[position])
        for position in _iter_set_bit_positions(pending_mask)
    )


def _get_events_for_untyped_deletes(
    edit_log: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return all events for each symbol and date with an untyped delete.

    Stored labels are represented as merges that precede the log.
    """
    affected_keys = materialize_as_table(
        edit_log.where("type IS NULL").select(ROW_KEY).distinct()
    )
    stored_events = labels.selectExpr(
        *LABEL_KEY, "'merge' AS op", "0L AS edit_id", f"{_STORED_SLICE} AS slice"
    )
    events = join_lookup(
        union_by_name([edit_log.drop("label"), stored_events]), affected_keys, ROW_KEY
    )
    type_slices = events.groupBy(*LABEL_KEY).agg(F.collect_set("slice").alias("slices"))
    ranked_types = with_running_totals(
        type_slices.selectExpr("*", "int(type IS NOT NULL) AS types"),
        ROW_KEY,
        "type",
        ["types"],
    )
    rank_lookup = ranked_types.selectExpr(
        *ROW_KEY,
        "array(type) AS kind",
        "explode(slices) AS slice",
        "types_before AS rank",
        "types_total AS n_types",
    )
    return (
        events.withColumn("kind", F.array("type"))
        .join(rank_lookup, [*ROW_KEY, "kind", "slice"])
        .select(*EditEvent._fields)
    )


def _resolve_outcomes(events: DataFrame, min_rank: int, max_slices: int) -> DataFrame:
    """Compact events until every untyped delete is resolved or missed, recording each outcome in ``fate``."""
    levels, width = [], 1
    # Even a small key can span two slices, so only keys spanning more benefit from compaction before the final step.
    while max_slices > 2 * width:
        levels.append(_compact_slices(events, min_rank, width))
        events = levels[-1].where(f"fate = '{KEPT}'").drop("fate")
        width = width * FAN_IN
    return union_by_name([*levels, _compact_slices(events, min_rank, width=None)])


def _compact_slices(events: DataFrame, min_rank: int, width: int | None) -> DataFrame:
    """Compact each key's log in segments of ``width`` slices, or in full from an empty state if ``width`` is None."""
    schema = events.withColumn("fate", F.lit(KEPT)).schema
    types_per_pass = TYPES_PER_PASS
    arrow_schema = to_arrow_schema(schema)

    def segment_key(event: EditEvent) -> tuple:
        return event.n_types, event.symbol, event.date, width and event.slice // width

    def compact_segments(rows: Iterable[EditEvent]) -> Iterator[tuple]:
        for (n_types, *_), segment in groupby(rows, segment_key):
            unknown_mask = (
                (1 << min(n_types - min_rank, types_per_pass)) - 1 if width else 0
            )
            for outcome, event in compact_events(segment, unknown_mask, min_rank):
                if width or outcome != KEPT:
                    yield *event, outcome

    def compact_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            event
            for batch in batches
            for event in map(EditEvent, *batch.to_pydict().values())
        )
        for chunk in batched(compact_segments(rows), _ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk, strict=True)), schema=arrow_schema)

    partitioned = (
        events.repartition(*ROW_KEY, F.floor(F.col("slice") / width))
        if width
        else events.repartition(*ROW_KEY)
    )
    return materialize_as_table(
        partitioned.sortWithinPartitions(*ROW_KEY, "slice", "edit_id").mapInArrow(
            compact_partition, schema
        )
    )


def _lowest_set_bit(mask: int) -> int:
    return mask & -mask


def _iter_set_bit_positions(mask: int) -> Iterator[int]:
    while mask:
        yield _lowest_set_bit(mask).bit_length() - 1
        mask &= mask - 1
