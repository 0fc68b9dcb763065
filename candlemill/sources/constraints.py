"""Primary-key and not-null constraints that a batch must satisfy before it is written."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.errors import ConstraintViolationError
from candlemill.sources.tables import Table

_log = logging.getLogger(__name__)


def has_null_sql(table: Table) -> str:
    """True for a row that lacks part of its key or a required value."""
    return (
        "("
        + " OR ".join(f"{name} IS NULL" for name in table.key + table.required)
        + ")"
    )


def validate_batch(
    table: Table, df: DataFrame, partition_expr: str, allowed: str = "true"
) -> dict[str, int]:
    """Refuse rows with nulls, repeated keys or a false ``allowed``; else count them by ``partition``, in one job.

    Both expressions may use key columns only.
    """
    key_counts = df.groupBy(*table.key).agg(
        F.expr("count(1) AS n"), F.expr(f"count_if({has_null_sql(table)}) AS n_null")
    )
    partition_stats = (
        key_counts.groupBy(F.expr(f"{partition_expr} AS part"))
        .agg(
            F.expr("sum(n) AS n"),
            F.expr(
                f"array(sum(n_null), count_if(n > 1), count_if(NOT ({allowed}))) AS faults"
            ),
        )
        .collect()
    )
    violation_kinds = (
        "rows with a null key or required value",
        "repeated keys",
        "keys outside the range being replaced",
    )
    violations = [
        f"{n} {kind}"
        for i, kind in enumerate(violation_kinds)
        if (n := sum(row.faults[i] for row in partition_stats))
    ]
    if violations:
        raise ConstraintViolationError(
            f"refused a batch for {table.name}: {', '.join(violations)}"
        )
    _log.info(
        "accepted a batch of %d rows for %s",
        sum(row.n for row in partition_stats),
        table.name,
    )
    return {row.part: row.n for row in partition_stats}
