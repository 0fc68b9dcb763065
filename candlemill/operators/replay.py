"""Replay a mixed log of label edits in parallel, with the same result as applying them sequentially.

The log is range-partitioned by symbol, date and ``edit_id`` into slices. Most (symbol, date) keys stay in one slice,
while a hot key is split across consecutive slices. Order-dependent steps run within each slice first and then on one
summary row per slice, so no single task processes all edits for a hot key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.frames import union_by_name
from candlemill.operators.edits import LABEL_KEY
from candlemill.operators.untyped_deletes import resolve_untyped_deletes
from candlemill.runtime import materialize
from candlemill.sources.constraints import has_null_sql
from candlemill.sources.tables import ROW_KEY, TRADE_LABELS

# True for an edit with a supported operation and all the fields that operation requires.
IS_EFFECTIVE = (
    f"op IN ('insert', 'merge') AND NOT {has_null_sql(TRADE_LABELS)} "
    "OR op = 'delete' AND symbol IS NOT NULL AND date IS NOT NULL"
)


def replay_edits(edits: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the net changes to ``labels`` from applying inserts, merges and deletes in ``edit_id`` order.

    Returns one row per affected key, with the id of the edit that determines its state. A null label marks a delete.
    """
    edit_log = materialize(
        edits.filter(IS_EFFECTIVE)
        .selectExpr("edit_id", "op", *TRADE_LABELS.columns)
        .distinct()
        .repartitionByRange(*ROW_KEY, "edit_id")
        .selectExpr("*", "spark_partition_id() AS slice")
    )
    typed_edits = union_by_name(
        [
            edit_log.filter("type IS NOT NULL"),
            *resolve_untyped_deletes(edit_log, labels),
        ]
    )
    net_edits = _compact_edits(
        _compact_edits(typed_edits, [*LABEL_KEY, "slice"]), LABEL_KEY
    )
    return (
        net_edits.join(
            labels.selectExpr(*LABEL_KEY, "label AS stored"), LABEL_KEY, "left"
        )
        .filter("op != 'insert' OR stored IS NULL")
        .selectExpr(*TRADE_LABELS.columns, "edit_id")
    )


def _compact_edits(edits: DataFrame, group_columns: list[str]) -> DataFrame:
    """Compact each group of consecutive edits to one key into a single equivalent edit."""
    last_delete = f"max(if(op = 'delete', edit_id, null)) OVER (PARTITION BY {', '.join(group_columns)}) AS last_delete"
    winning_edit_id = "coalesce(max(if(op = 'merge', edit_id, null)), min(if(op = 'insert', edit_id, null)), max(edit_id))"
    return (
        edits.selectExpr("*", last_delete)
        .filter("last_delete IS NULL OR edit_id >= last_delete")
        .groupBy(*group_columns)
        .agg(
            F.expr(f"{winning_edit_id} AS edit_id"),
            F.expr("bool_or(op = 'delete') AS deleted"),
            F.expr("max_by(label, edit_id) FILTER (WHERE op = 'merge') AS merged"),
            F.expr("min_by(label, edit_id) FILTER (WHERE op = 'insert') AS inserted"),
        )
        .selectExpr(
            *group_columns,
            "edit_id",
            """CASE WHEN merged IS NULL AND inserted IS NULL THEN 'delete'
                    WHEN merged IS NULL AND NOT deleted THEN 'insert'
                    ELSE 'merge' END AS op""",
            "coalesce(merged, inserted) AS label",
        )
    )
