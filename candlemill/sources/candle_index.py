"""File-skipping index of the pairs in each landed file, so a job for a few coins reads only their files.

The index is never assumed to be complete. A file that is not indexed, or whose size or modification time has changed,
is always read.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.frames import broadcast_if_small
from candlemill.functions.pairs import pair_name
from candlemill.runtime import materialize
from candlemill.sources.landing import FILE_IDENTITY, repartition_payloads
from candlemill.sources.scope import Scope
from candlemill.sources.store import Store
from candlemill.sources.tables import CANDLE_FILES, CANDLE_PAYLOADS

# Maximum number of pairs to push down as a filter, which also lets Parquet skip row groups within a file.
PUSHED_PAIRS = 1000

_FILE_ID_COLUMNS = list(FILE_IDENTITY)
# Sentinel pair recorded for every indexed file, so files with no responses are tracked too.
_ANY_PAIR = ""


def index_candle_files(store: Store) -> int:
    """Index the landed candle files not yet indexed, reading only their ``pair`` column, and return their count."""
    with store.atomic():
        new_files = materialize(
            store.landing.files(CANDLE_PAYLOADS).join(
                _read_indexed_files(store), _FILE_ID_COLUMNS, "left_anti"
            )
        )
        if paths := _collect_paths(new_files):
            file_id_exprs = (
                F.expr(expr).alias(name) for name, expr in FILE_IDENTITY.items()
            )
            pairs = (
                store.landing.read_files(CANDLE_PAYLOADS, paths)
                .select(*file_id_exprs, "pair")
                .dropna()
            )
            entries = pairs.union(
                new_files.select(*_FILE_ID_COLUMNS, F.lit(_ANY_PAIR))
            ).distinct()
            store.upsert(CANDLE_FILES, materialize(entries))
    return len(paths)


def read_responses_in_scope(store: Store, scope: Scope) -> DataFrame:
    """Read a superset of the landed responses for the scope's coins, skipping files known to contain none of them."""
    scope_pairs = scope.ranges.selectExpr(f"{pair_name('symbol')} AS pair")
    if scope.count <= PUSHED_PAIRS:
        pair_filter = F.col("pair").isin([row.pair for row in scope_pairs.collect()])
        matching_entries = store.read(CANDLE_FILES).filter(pair_filter)
    else:
        pair_filter = F.lit(True)
        matching_entries = store.read(CANDLE_FILES).join(
            broadcast_if_small(scope_pairs, scope.count), "pair", "left_semi"
        )
    skipped_files = _read_indexed_files(store).join(
        matching_entries.select(_FILE_ID_COLUMNS).distinct(),
        _FILE_ID_COLUMNS,
        "left_anti",
    )
    paths = _collect_paths(
        store.landing.files(CANDLE_PAYLOADS).join(
            skipped_files, _FILE_ID_COLUMNS, "left_anti"
        )
    )
    return repartition_payloads(
        store.landing.read_files(CANDLE_PAYLOADS, paths).filter(pair_filter)
    )


def _read_indexed_files(store: Store) -> DataFrame:
    return store.read(CANDLE_FILES, pair=_ANY_PAIR).select(_FILE_ID_COLUMNS)


def _collect_paths(files: DataFrame) -> list[str]:
    """Collect file paths to the driver, where Spark already lists at least as many for any read of the table."""
    return [row.path for row in files.select("path").collect()]
