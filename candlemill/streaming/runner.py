"""Helpers for running streaming queries that write micro-batches to the store."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from candlemill.errors import MissingInputError
from candlemill.sources.store import Store
from candlemill.sources.tables import Table


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming query.

    Without an ``interval`` (such as "5 minutes"), the query processes all available data and stops.
    ``files_per_batch`` limits the files per micro-batch; remaining files are deferred to later batches.
    """

    interval: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = TriggerConfig()


def read_landing_stream(
    store: Store, table: Table, trigger_config: TriggerConfig
) -> DataFrame:
    """Read a landing table as a streaming DataFrame."""
    if store.landing is None:
        raise MissingInputError("a stream needs a store with a landing folder")
    return store.landing.stream(table, trigger_config.files_per_batch)


def start(
    store: Store,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[Store, DataFrame], object],
    trigger_config: TriggerConfig,
) -> StreamingQuery:
    """Start a query that commits each micro-batch atomically and resumes from a checkpoint in the store on restart."""
    stream_store = store.reopen()

    def process_batch_atomically(batch_df: DataFrame, _batch_id: int) -> None:
        with stream_store.atomic():
            process_batch(stream_store, batch_df)

    trigger = (
        {"availableNow": True}
        if trigger_config.interval is None
        else {"processingTime": trigger_config.interval}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch_atomically)
        .option("checkpointLocation", store.folder.path(f"_streams/{name}"))
        .trigger(**trigger)
        .start()
    )
