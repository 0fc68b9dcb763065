import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from candlemill.sources import store as store_module
from candlemill.sources.landing import LandingReader
from candlemill.sources.store import Store
from candlemill.sources.tables import Table
from tests.odd_market import land_edge_case_market
from tests.samples import LandingFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Create a session with a large UTC offset and Arrow batches small enough that most series span several."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        # Disable the JVM's optimizing JIT compiler: its overhead outweighs the benefit for thousands of tiny queries.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "400")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def tiny_data_dir() -> str:
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Create a landing directory of synthetic market data with edge-case rows."""
    folder = LandingFolder(tmp_path_factory.mktemp("odd"))
    land_edge_case_market(folder)
    return folder.path


@pytest.fixture
def landed(tmp_path) -> LandingFolder:
    """Return an empty landing directory for the test to populate."""
    return LandingFolder(tmp_path / "landing")


@pytest.fixture
def store(spark, tmp_path, landed) -> Store:
    """Return a store with monthly partitions that reads from the ``landed`` directory."""
    return Store(
        spark,
        str(tmp_path / "store"),
        LandingReader(spark, landed.path),
        period="month",
    )


@pytest.fixture
def market(spark, tmp_path, tiny_data_dir) -> Store:
    """Return a store backed by a small but complete market dataset."""
    return Store(spark, str(tmp_path / "market"), LandingReader(spark, tiny_data_dir))


@pytest.fixture
def stopping(monkeypatch) -> Callable[..., AbstractContextManager]:
    """Provide a context manager that injects and expects a failure just before or after the next store commit."""
    original_publish = store_module.publish

    @contextmanager
    def inject_failure(
        after_publishing: bool, at_table: Table | None = None
    ) -> Iterator[None]:
        def publish_with_failure(folder, base, changed):
            if at_table and at_table.name not in changed:
                return original_publish(folder, base, changed)
            if after_publishing:
                original_publish(folder, base, changed)
            raise ConnectionError("lost")

        with monkeypatch.context() as patcher, pytest.raises(
            (ConnectionError, StreamingQueryException), match="lost"
        ):
            patcher.setattr(store_module, "publish", publish_with_failure)
            yield

    return inject_failure


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Override Spark configuration for one test and restore it on teardown."""
    original_values = {}

    def set_conf(key: str, value: str) -> None:
        original_values.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(configure) -> None:
    """Force large-scale execution paths on small inputs: many partitions, shuffle joins and spillable windows."""
    configure("spark.sql.windowExec.buffer.in.memory.threshold", "64")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
