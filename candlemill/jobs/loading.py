"""Load landed data into the store: bar tables, their quarantine tables, and exports from external systems."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.frames import union_by_name
from candlemill.jobs.label_history import require_no_edit_log
from candlemill.runtime import run_concurrently, materialize
from candlemill.sources import candles, stock_history, tables
from candlemill.sources.store import Store
from candlemill.sources.tables import Table


def load_stock_bars(store: Store) -> None:
    """Rebuild ``stock_bars`` from all landed responses, writing invalid rows to ``stock_quarantine``."""
    history = store.read(tables.STOCK_HISTORY)
    bars = stock_history.stock_bars(history)
    rejects = stock_history.get_invalid_rows(history)
    _rebuild_atomically(
        store, {tables.STOCK_BARS: bars, tables.STOCK_QUARANTINE: rejects}
    )


def load_coin_bars(store: Store) -> None:
    """Rebuild ``coin_bars`` from all landed responses, writing invalid records to ``candle_quarantine``."""
    decoded = materialize(candles.decode_candles(store.read(tables.CANDLE_PAYLOADS)))
    bars = candles.get_latest_valid_bars(decoded)
    rejects = candles.get_invalid_candles(decoded)
    _rebuild_atomically(
        store, {tables.COIN_BARS: bars, tables.CANDLE_QUARANTINE: rejects}
    )


def import_tables(store: Store, sources: Mapping[Table, DataFrame]) -> DataFrame:
    """Create any missing tables and append the given rows to all tables in a single transaction.

    The rows may come from any reader, such as ``spark.read.jdbc``. Returns one summary row per table, comparing full
    scans from before and after the import.
    """
    with store.atomic():
        if tables.TRADE_LABELS in sources:
            require_no_edit_log(store)
        for table in sources:
            store.create(table)
        before = {table: store.read(table) for table in sources}
        run_concurrently(
            store.spark,
            (partial(store.append, table, df) for table, df in sources.items()),
        )
    return union_by_name(
        _scan_summary(table, before[table], store.read(table)) for table in sources
    )


def import_landed_tables(store: Store) -> DataFrame:
    """Import the labels, watchlists, feature tables and predictions from the landing directory."""
    return import_tables(
        store, {table: store.landing.read(table) for table in tables.MARKET_TABLES}
    )


def _rebuild_atomically(store: Store, sources: Mapping[Table, DataFrame]) -> None:
    with store.atomic():
        run_concurrently(
            store.spark,
            (partial(store.rebuild, table, df) for table, df in sources.items()),
        )


def _scan_summary(table: Table, before: DataFrame, after: DataFrame) -> DataFrame:
    date_expr = "date" if "date" in table.fields else "string(null) AS date"
    scans = union_by_name(
        [
            after.selectExpr("symbol", date_expr, "true AS is_after"),
            before.selectExpr("false AS is_after"),
        ]
    )
    return scans.agg(
        F.expr(f"'{table.name}' AS table_name"),
        F.expr("count_if(NOT is_after) AS n_before"),
        F.expr("count_if(is_after) AS n_rows"),
        F.expr("count(DISTINCT symbol) AS n_symbols"),
        F.expr("min(date) AS min_date"),
        F.expr("max(date) AS max_date"),
    )
