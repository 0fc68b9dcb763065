"""Read-only access to the landing zone for provider responses, edit logs and exported tables."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from candlemill.frames import create_local_df
from candlemill.functions.dates import epoch_day
from candlemill.sources.folder import Folder
from candlemill.sources.tables import Table

# Identifies a landed file and distinguishes it from earlier versions at the same path. ``date`` is the day it landed.
_MODIFIED_MILLIS = "unix_millis(_metadata.file_modification_time)"
FILE_IDENTITY = {
    "file": "_metadata.file_path",
    "stamp": f"concat_ws('@', _metadata.file_size, {_MODIFIED_MILLIS})",
    "date": epoch_day(_MODIFIED_MILLIS),
}
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


class LandingReader:
    """Reads ``<root>/<table>.parquet``, either a single file or a directory, with the table's declared schema."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = Folder(spark, root)
        self._checked: set[str] = set()

    def holds(self, table: Table) -> bool:
        return self._folder.exists(_file_name(table))

    def size(self, table: Table) -> int:
        """Return the size in bytes of the table's landed data."""
        return self._folder.size(_file_name(table)) if self.holds(table) else 0

    def read(self, table: Table) -> DataFrame:
        """Read all of the table's landed rows. Fails if a declared column is missing."""
        self._check_columns(table)
        df = self.spark.read.schema(table.schema).parquet(
            self._folder.path(_file_name(table))
        )
        return repartition_payloads(df) if "body" in table.fields else df

    def files(self, table: Table) -> DataFrame:
        """List the ``path`` and ``FILE_IDENTITY`` of each of the table's files without opening them."""
        listing = self.spark.read.format("binaryFile").load(
            self._folder.path(_file_name(table))
        )
        return listing.selectExpr(
            "path", *(f"{expr} AS {name}" for name, expr in FILE_IDENTITY.items())
        )

    def read_files(self, table: Table, paths: Sequence[str]) -> DataFrame:
        """Read a subset of the table's :meth:`files`. Fails if a declared column is missing."""
        if not paths:
            return create_local_df(self.spark, [], table.schema)
        name = _file_name(table)
        escaped_paths = [_GLOB_CHARACTER.sub(r"\\\g<0>", path) for path in paths]
        # Set basePath so that partition columns are still discovered from directories such as pair=...
        options = (
            {}
            if paths[0].endswith(f"/{name}")
            else {"basePath": self._folder.path(name)}
        )
        table.require_columns(
            self.spark.read.options(**options).parquet(escaped_paths[0]).columns
        )
        return (
            self.spark.read.options(**options)
            .schema(table.schema)
            .parquet(*escaped_paths)
        )

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream that picks up files as they land."""
        name = _file_name(table)
        if self.size(table):
            self._check_columns(table)
        reader = self.spark.readStream.schema(table.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A streaming file source requires a directory or a glob, so use a glob that matches only this table.
        return reader.parquet(self._folder.path(f"{{{name}}}"))

    def _check_columns(self, table: Table) -> None:
        if table.name not in self._checked:
            table.require_columns(
                self.spark.read.parquet(self._folder.path(_file_name(table))).columns
            )
            self._checked.add(table.name)


def repartition_payloads(payloads: DataFrame) -> DataFrame:
    """Repartition small inputs so that responses are decoded on all cores.

    JSON compresses so well that a modest input has fewer file splits than there are cores. Larger inputs
    pass through without a shuffle.
    """
    parallelism = payloads.sparkSession.sparkContext.defaultParallelism
    return (
        payloads.repartition(parallelism)
        if 2 * payloads.rdd.getNumPartitions() <= parallelism
        else payloads
    )


def _file_name(table: Table) -> str:
    return f"{table.name}.parquet"
