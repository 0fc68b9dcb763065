"""Resolve edits of a single operation type against the label and watchlist tables.

An edit log may contain duplicate rows and any number of edits per key. To avoid sending all edits for a key to one
task, they are either aggregated before the shuffle or salted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.sources.constraints import has_null_sql
from candlemill.sources.tables import ROW_KEY, TRADE_LABELS, Table

LABEL_KEY = list(TRADE_LABELS.key)
_SALT_EXPR = "pmod(xxhash64(edit_id), 1024)"


def get_latest_edits(edits: DataFrame, table: Table) -> DataFrame:
    """Return the latest edit's values and id for each key of ``table``. Edits with a null field are ignored."""
    latest_values = (
        F.expr(f"max_by({name}, edit_id) AS {name}")
        for name in table.fields
        if name not in table.key
    )
    return (
        edits.filter(f"NOT {has_null_sql(table)}")
        .groupBy(*table.key)
        .agg(*latest_values, F.expr("max(edit_id) AS edit_id"))
    )


def validate_inserts(inserts: DataFrame, labels: DataFrame) -> DataFrame:
    """Deduplicate label inserts and add a rejection ``reason``, which is null for valid inserts.

    The reasons are ``null_field``, ``key_stored`` and ``key_repeated``. If a new key is inserted more than once, the
    earliest insert is accepted.
    """
    inserts = inserts.selectExpr("edit_id", *TRADE_LABELS.columns).distinct()
    incomplete = inserts.filter(has_null_sql(TRADE_LABELS)).selectExpr(
        "*", "'null_field' AS reason"
    )
    complete = inserts.filter(f"NOT {has_null_sql(TRADE_LABELS)}").selectExpr(
        "*", f"{_SALT_EXPR} AS salt"
    )
    # Force a sort-merge join: labels take two bytes each in Parquet, so Spark would otherwise broadcast millions.
    existing_keys = labels.selectExpr(*LABEL_KEY, "true AS is_stored").hint("merge")
    # Replicate each key's summary only for the salts its edits use, so rare keys do not fan out.
    key_summaries = (
        complete.groupBy(*LABEL_KEY)
        .agg(F.expr("min(edit_id) AS first_edit"), F.expr("collect_set(salt) AS salts"))
        .join(existing_keys, LABEL_KEY, "left")
        .selectExpr(*LABEL_KEY, "first_edit", "is_stored", "explode(salts) AS salt")
    )
    reason = "CASE WHEN is_stored THEN 'key_stored' WHEN edit_id > first_edit THEN 'key_repeated' END AS reason"
    # Force a sort-merge join: edit logs also compress well, and a broadcast would send all inserts to every task.
    joined = complete.join(key_summaries.hint("merge"), [*LABEL_KEY, "salt"])
    return joined.selectExpr(*inserts.columns, reason).unionByName(incomplete)


def lookup_labels(labels: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Return the label count and the label with the lowest type for each distinct symbol and date."""
    return (
        lookup_keys.selectExpr(*ROW_KEY)
        .dropna()
        .distinct()
        .join(labels, ROW_KEY, "left")
        .groupBy(*ROW_KEY)
        .agg(
            F.expr("count(type) AS n_matches"),
            F.expr("min(type) AS type"),
            F.expr("min_by(label, type) AS label"),
        )
    )


def resolve_delete_keys(deletes: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the label keys targeted by ``deletes``, each with its latest ``edit_id``.

    A delete without a type targets the lowest type stored for its symbol and date.
    """
    latest_edit_id = F.expr("max(edit_id) AS edit_id")
    untyped = (
        deletes.filter("type IS NULL")
        .groupBy(*ROW_KEY)
        .agg(latest_edit_id)
        .join(labels, ROW_KEY)
    )
    resolved = untyped.groupBy(*ROW_KEY).agg(
        F.expr("min(type) AS type"), latest_edit_id
    )
    return (
        deletes.selectExpr(*resolved.columns)
        .unionByName(resolved)
        .dropna()
        .groupBy(*LABEL_KEY)
        .agg(latest_edit_id)
    )
