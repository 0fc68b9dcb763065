"""Session-level helpers: shared scratch space, lineage truncation and concurrent actions."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from candlemill.errors import MissingInputError

Result = TypeVar("Result")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CONF_LOCK = threading.Lock()


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the shared directory for intermediate results, configured by ``spark.checkpoint.dir``.

    The setting is optional only for local sessions, which fall back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        # Spark creates its own subdirectory and reports it as a full URI.
        if (
            current_dir is None
            or f"{urlparse(configured_dir).path.rstrip('/')}/" not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise MissingInputError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="candlemill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_root(spark)}/candlemill-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, so it is computed once and survives executor loss."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but backed by Parquet files, for results that feed iterative joins.

    A checkpoint preserves Spark's size estimate, which each such join squares. After about 20 iterations, computing
    the estimate stalls query planning. Parquet files are estimated by their actual size instead.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    with _shuffle_cleanup_enabled(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run a few independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Within the block, delete shuffle files as each query finishes instead of waiting for garbage collection."""
    with _CONF_LOCK:
        was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "false"
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if was_disabled:
            with _CONF_LOCK:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
