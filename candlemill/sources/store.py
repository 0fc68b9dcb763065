"""Keyed Parquet tables with atomic, copy-on-write commits.

Overwriting Parquet in place loses rows if the job fails midway. Instead, each change writes the affected partitions
to a new folder, then commits a small manifest that maps each partition to its current folder::

    <root>/_manifests/0000000007.json
    <root>/<table>/<write id>/part=202508/*.parquet

Readers see the previous version until the commit. Unaffected partitions are neither read nor rewritten. Files are
never modified or deleted, so a DataFrame is a stable snapshot of its table at the time it was read.
"""

import datetime as dt
import logging
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from candlemill.errors import (
    InvalidArgumentError,
    ConstraintViolationError,
    MissingInputError,
)
from candlemill.frames import broadcast_if_small, create_local_df
from candlemill.functions.dates import to_date_key
from candlemill.runtime import new_scratch_path
from candlemill.sources.constraints import validate_batch
from candlemill.sources.folder import Folder
from candlemill.sources.landing import LandingReader
from candlemill.sources.manifests import (
    Manifest,
    TableFolders,
    read_latest_manifest,
    publish,
)
from candlemill.sources.partitions import (
    DEFAULT_PERIOD,
    OTHER_PARTITION,
    PERIOD_DIGITS,
    UNPARTITIONED,
    get_partition_value,
    partition_sql,
    parse_partition_name,
    with_legacy_partitions,
)
from candlemill.sources.tables import DATE, RAW_TABLES, Table

_log = logging.getLogger(__name__)

# Write a batch without a shuffle if its output files would average at least this many rows.
MIN_FILE_ROWS = 10_000
# The data is mostly doubles, which Snappy compresses poorly.
_COMPRESSION = "zstd"


class Store:
    """A per-job handle for reading and writing the tables under ``root``.

    Reading a table that has never been written falls back to its rows in ``landing``, or to an empty DataFrame if
    there are none; the first write copies those rows into the store. ``period`` ('year', 'month' or 'day') sets the
    date partition granularity of a new store and defaults to 'month'.

    Jobs with separate handles can write different tables concurrently; if two write the same table, the later commit
    fails. Most write methods evaluate ``df`` more than once, so materialize expensive DataFrames first or use
    :meth:`upsert_once`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        landing: LandingReader | None = None,
        period: str | None = None,
    ):
        if period is not None and period not in PERIOD_DIGITS:
            raise InvalidArgumentError(
                f"unknown period {period!r}; choose from {', '.join(PERIOD_DIGITS)}"
            )
        self.spark = spark
        self.landing = landing
        self.folder = Folder(spark, root)
        self.manifest = read_latest_manifest(self.folder) or Manifest(
            period or DEFAULT_PERIOD
        )
        self._staged: TableFolders | None = None
        self._table_locks = defaultdict(threading.RLock)

    @classmethod
    def scratch(cls, spark: SparkSession, data_dir: str) -> "Store":
        """Create a temporary store in the shared checkpoint folder, seeded from the tables in ``data_dir``.

        Its tables are written in full and then discarded, so it uses a few large partitions.
        """
        return cls(
            spark, new_scratch_path(spark), LandingReader(spark, data_dir), "year"
        )

    def reopen(self) -> "Store":
        """Return a separate handle on the same tables for a concurrent job."""
        return Store(self.spark, self.folder.root, self.landing, self.manifest.period)

    @contextmanager
    def atomic(self) -> Iterator[None]:
        """Commit all writes in the block atomically, including those from its threads. Reads see the staged writes."""
        if self._staged is not None:
            yield
            return
        self._refresh()
        self._staged = {}
        try:
            yield
            if self._staged:
                self.manifest = publish(self.folder, self.manifest, self._staged)
                _log.info(
                    "published version %d, changing %s",
                    self.manifest.version,
                    ", ".join(self._staged),
                )
        finally:
            self._staged = None

    def holds(self, table: Table) -> bool:
        """Return whether the table has been created or written in this store."""
        self._refresh()
        return self._folders(table) is not None

    def read(
        self,
        table: Table,
        date_range: tuple[dt.date, dt.date] | None = None,
        **filters: str,
    ) -> DataFrame:
        """Read a table, applying an optional ``date_range`` and equality ``filters`` with partition pruning."""
        self._refresh()
        partition_bounds = [
            get_partition_value("date", self.manifest.period, to_date_key(day))
            for day in date_range or ()
        ]

        def should_scan(name: str) -> bool:
            values = parse_partition_name(table, name)
            may_match = all(
                values.get(column, OTHER_PARTITION) in (value, OTHER_PARTITION)
                for column, value in filters.items()
            )
            return may_match and (
                not partition_bounds
                or partition_bounds[0]
                <= values.get("date", partition_bounds[0])
                <= partition_bounds[1]
            )

        df = self._scan(table, should_scan)
        for column, value in filters.items():
            df = df.filter(df[column] == value)
        if date_range is None:
            return df
        date_literals = (
            f"DATE '{day}'" if table.fields["date"] == DATE else f"'{to_date_key(day)}'"
            for day in date_range
        )
        return df.filter(f"date BETWEEN {' AND '.join(date_literals)}")

    def read_beside(self, table: Table, df: DataFrame) -> DataFrame:
        """Read the partitions that may contain the keys in ``df``. The result can include rows with other keys."""
        self._refresh()
        counts = self._count_by_partition(table, df) if self._folders(table) else {}
        return self._scan(table, with_legacy_partitions(counts).__contains__)

    def partitions(self, table: Table) -> dict[str, str]:
        """Return the folder of each stored partition. A partition has changed if and only if its folder has."""
        self._refresh()
        return dict(self._folders(table) or {})

    def read_partitions(self, table: Table, wanted: Callable[[str], bool]) -> DataFrame:
        """Read the stored partitions whose names satisfy the ``wanted`` predicate."""
        self._refresh()
        return self._scan(table, wanted)

    def create(self, table: Table) -> None:
        """Start a table empty, whatever has landed for it. A table that is already stored is left alone."""
        with self._changing(table):
            if self._folders(table) is None:
                self._staged[table.name] = {}

    def append(self, table: Table, df: DataFrame) -> int:
        """Append rows and return their count. Reject the whole batch if any of its keys already exists."""
        df = table.conform(df)
        with self._changing(table):
            counts = validate_batch(table, df, self._partition(table))
            if self._folders(table) or self._is_landed(table):
                stored = self._scan(table, with_legacy_partitions(counts).__contains__)
                if num_conflicts := _filter_by_batch_keys(
                    table, stored, df, counts, "left_semi"
                ).count():
                    raise ConstraintViolationError(
                        f"refused a batch for {table.name}: {num_conflicts} keys are already stored"
                    )
            self._rewrite(table, counts, lambda stored: stored.unionByName(df))
        return sum(counts.values())

    def upsert(self, table: Table, df: DataFrame) -> int:
        """Upsert rows by the table's key and return their count."""
        df = table.conform(df)
        with self._changing(table):
            counts = validate_batch(table, df, self._partition(table))
            if _can_skip_repartition(df, counts):
                self._rewrite(
                    table,
                    counts,
                    lambda stored: _filter_by_batch_keys(table, stored, df, counts),
                    in_place=df,
                )
            else:
                self._rewrite(
                    table,
                    counts,
                    lambda stored: _filter_by_batch_keys(
                        table, stored, df, counts
                    ).unionByName(df),
                )
        return sum(counts.values())

    def upsert_once(self, table: Table, df: DataFrame) -> DataFrame:
        """Upsert ``df`` with a single evaluation and return the batch as read back from the written files.

        The batch is written first and validated before the commit. A large batch's files are reused as table files,
        which avoids a second copy. Small files are compacted with the existing rows instead.
        """
        df = table.conform(df)
        with self._changing(table):
            # Without a shuffle, a task with rows for every date would write a tiny file to each daily partition.
            is_daily = self.manifest.period == "day"
            folder = (
                self._write(table, df)
                if is_daily
                else self._write(table, self._open(table, []), in_place=df)
            )
            # Spark lists the files here, so existing rows appended to the folder later are not part of the batch.
            batch = self._open(table, self._partitions_in(table, folder).values())
            counts = validate_batch(table, batch, self._partition(table))
            if is_daily or sum(counts.values()) >= MIN_FILE_ROWS * len(
                batch.inputFiles()
            ):
                self._rewrite(
                    table,
                    counts,
                    lambda stored: _filter_by_batch_keys(table, stored, batch, counts),
                    folder=folder,
                )
            else:
                self._rewrite(
                    table,
                    counts,
                    lambda stored: _filter_by_batch_keys(
                        table, stored, batch, counts
                    ).unionByName(batch),
                )
        return batch

    def delete(self, table: Table, keys: DataFrame) -> None:
        """Delete the rows with the given keys, ignoring keys that do not exist."""
        with self._changing(table):
            counts = self._count_by_partition(table, keys)
            self._rewrite(
                table,
                counts,
                lambda stored: _filter_by_batch_keys(table, stored, keys, counts),
            )

    def merge(self, table: Table, changes: DataFrame, delete_when: str) -> None:
        """Apply ``changes`` in a single rewrite: rows matching ``delete_when`` are deletes, the rest are upserts."""
        upserts = table.conform(changes.filter(f"({delete_when}) IS NOT TRUE"))
        with self._changing(table):
            validate_batch(table, upserts, self._partition(table))
            counts = self._count_by_partition(table, changes)
            self._rewrite(
                table,
                counts,
                lambda stored: _filter_by_batch_keys(
                    table, stored, changes, counts
                ).unionByName(upserts),
            )

    def replace(self, table: Table, df: DataFrame, values: Sequence[str]) -> int:
        """Overwrite the given dates or types with ``df`` and return its row count. An empty batch clears them."""
        if (
            len(table.partition_by) != 1
            or not values
            or not all(value.isdigit() for value in values)
        ):
            raise InvalidArgumentError(
                f"{values!r} are not YYYYMMDD dates or type codes of {table.name}"
            )
        df, (column,) = table.conform(df), table.partition_by
        replace_where = f"{column} IN ({', '.join(map(repr, values))})"
        with self._changing(table):
            counts = validate_batch(
                table, df, self._partition(table), allowed=replace_where
            )
            affected_partitions = {
                get_partition_value(column, self.manifest.period, value)
                for value in values
            } | set(counts)
            self._rewrite(
                table,
                affected_partitions,
                lambda stored: stored.filter(f"NOT {replace_where}").unionByName(df),
            )
        return sum(counts.values())

    def rebuild(self, table: Table, df: DataFrame) -> None:
        """Overwrite a whole derived table in one pass. Rows are assumed to be unique and are not validated."""
        with self._changing(table):
            self._staged[table.name] = self._partitions_in(
                table, self._write(table, table.conform(df))
            )

    def live_paths(self) -> list[str]:
        """Return the folders referenced by the current manifest. A retention job may delete older data folders."""
        self._refresh()
        return sorted(
            self.folder.path(path)
            for folders in self.manifest.tables.values()
            for path in folders.values()
        )

    def _refresh(self) -> None:
        """Load the latest manifest to pick up other jobs' commits, unless a transaction is in progress."""
        if self._staged is None:
            self.manifest = read_latest_manifest(self.folder, self.manifest)

    @contextmanager
    def _changing(self, table: Table) -> Iterator[None]:
        with self.atomic(), self._table_locks[table.name]:
            yield

    def _folders(self, table: Table) -> dict[str, str] | None:
        """Return the path of each partition, or None if the table has never been written."""
        return (self._staged or {}).get(
            table.name, self.manifest.tables.get(table.name)
        )

    def _is_landed(self, table: Table) -> bool:
        return (
            self._folders(table) is None
            and self.landing is not None
            and self.landing.holds(table)
        )

    def _partition(self, table: Table) -> str:
        return partition_sql(table, self.manifest.period)

    def _count_by_partition(self, table: Table, df: DataFrame) -> dict[str, int]:
        return dict(
            df.selectExpr(f"{self._partition(table)} AS part")
            .groupBy("part")
            .count()
            .collect()
        )

    def _scan(self, table: Table, wanted: Callable[[str], bool]) -> DataFrame:
        """Read the partitions matching ``wanted``, or all landing rows if the table is not stored yet."""
        if self._is_landed(table):
            return self.landing.read(table)
        if table in RAW_TABLES:
            raise MissingInputError(f"nothing has landed for {table.name}")
        return self._open(
            table,
            (
                path
                for name, path in (self._folders(table) or {}).items()
                if wanted(name)
            ),
        )

    def _open(self, table: Table, folders: Iterable[str]) -> DataFrame:
        paths = [self.folder.path(folder) for folder in folders]
        if not paths:
            return create_local_df(self.spark, [], table.schema)
        return (
            self.spark.read.schema(table.schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def _rewrite(
        self,
        table: Table,
        affected_partitions: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        in_place: DataFrame | None = None,
        folder: str | None = None,
    ) -> None:
        """Rewrite the affected partitions into a new folder, or into an existing uncommitted ``folder``."""
        folders, affected_partitions = self._folders(table), with_legacy_partitions(
            affected_partitions
        )
        if affected_partitions or folders is None:
            unchanged_paths = {
                name: path
                for name, path in (folders or {}).items()
                if name not in affected_partitions
            }
            df = transform(self._scan(table, affected_partitions.__contains__))
            if folder is None:
                folder = self._write(table, df, in_place)
            else:
                self._add_files(table, folder, df, in_place)
            self._staged[table.name] = unchanged_paths | self._partitions_in(
                table, folder
            )

    def _write(
        self, table: Table, df: DataFrame, in_place: DataFrame | None = None
    ) -> str:
        """Write to a new folder and return its relative path. Rows in ``in_place`` are written without a shuffle."""
        folder = f"{table.name}/{uuid.uuid4().hex}"
        self._add_files(table, folder, df, in_place)
        return folder

    def _add_files(
        self, table: Table, folder: str, df: DataFrame, in_place: DataFrame | None
    ) -> None:
        # Rebalancing coalesces small date or type partitions into one task and splits skewed ones across tasks.
        df = df.hint("rebalance", *table.partition_by)
        if in_place is not None:
            df = df.unionByName(in_place)
        if not table.partition_by:
            df.write.parquet(
                self.folder.path(folder), mode="append", compression=_COMPRESSION
            )
            return
        (
            df.selectExpr("*", f"{self._partition(table)} AS part")
            .sortWithinPartitions("part", *table.partition_by)
            .write.partitionBy("part")
            .parquet(self.folder.path(folder), mode="append", compression=_COMPRESSION)
        )

    def _partitions_in(self, table: Table, folder: str) -> dict[str, str]:
        """Return the path of each partition written under ``folder``."""
        if not table.partition_by:
            return {UNPARTITIONED: folder}
        return {
            name.removeprefix("part="): f"{folder}/{name}"
            for name in self.folder.names(f"{folder}/part=*")
        }


def _can_skip_repartition(batch: DataFrame, counts: dict[str, int]) -> bool:
    """Return whether files would average at least ``MIN_FILE_ROWS`` even if every task wrote to every partition."""
    max_files_per_partition = sum(counts.values()) // (
        MIN_FILE_ROWS * max(len(counts), 1)
    )
    return (
        max_files_per_partition > 0
        and batch.rdd.getNumPartitions() <= max_files_per_partition
    )


def _filter_by_batch_keys(
    table: Table,
    stored: DataFrame,
    batch: DataFrame,
    counts: dict[str, int],
    how: str = "left_anti",
) -> DataFrame:
    """Filter stored rows by the batch's keys. The default anti join keeps rows whose key is not in the batch."""
    return stored.join(
        broadcast_if_small(batch.selectExpr(*table.key), sum(counts.values())),
        list(table.key),
        how,
    )
