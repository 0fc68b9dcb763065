"""Streaming job that syncs the penny-coin watch list with the exchange's instrument pages."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from candlemill.jobs.targets import replace_penny_targets
from candlemill.operators.screening import newest_listing, penny_listings
from candlemill.sources.instruments import decode_instruments
from candlemill.sources.landing import repartition_payloads
from candlemill.sources.store import Store
from candlemill.sources.tables import CURRENT_PENNY_LISTING, INSTRUMENT_PAYLOADS
from candlemill.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_landing_stream,
    start,
)


def stream_penny_targets(
    store: Store, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Refresh the penny-coin watch list from the latest parseable snapshot received so far.

    The snapshot is persisted in ``current_penny_listing``, so its pages accumulate across micro-batches.
    A newer snapshot replaces it, and pages from older snapshots are ignored.
    """
    return start(
        store,
        "penny_targets",
        read_landing_stream(store, INSTRUMENT_PAYLOADS, pace),
        _apply_snapshot,
        pace,
    )


def _apply_snapshot(store: Store, pages: DataFrame) -> None:
    incoming_listings = penny_listings(decode_instruments(repartition_payloads(pages)))
    latest_listing = newest_listing(
        incoming_listings.unionByName(store.read(CURRENT_PENNY_LISTING)).distinct()
    )
    if latest_listing is not None:
        store.rebuild(CURRENT_PENNY_LISTING, latest_listing)
        replace_penny_targets(store, latest_listing)
