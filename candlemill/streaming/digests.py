"""Streaming query that maintains the daily digests of stock signals."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlemill.assets import STOCK
from candlemill.jobs.digests import sync_digests
from candlemill.operators.feature_joins import filter_by_asset_class
from candlemill.operators.signals import SIGNAL_THRESHOLD
from candlemill.runtime import materialize
from candlemill.sources.store import Store
from candlemill.sources.tables import PREDICTION_RESULT
from candlemill.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_landing_stream,
    start,
)


def stream_signal_digests(
    store: Store,
    pace: TriggerConfig = AVAILABLE_NOW,
    threshold: float = SIGNAL_THRESHOLD,
) -> StreamingQuery:
    """Start a stream that ingests stock predictions of any age and syncs ``signal_digests`` with all stored ones.

    Ingestion is insert-only, so signals from the daily runs are preserved even if an older score with the same key
    arrives late or a file is reprocessed.
    """
    predictions = filter_by_asset_class(
        read_landing_stream(store, PREDICTION_RESULT, pace), STOCK
    )
    return start(
        store,
        "stock_digests",
        predictions,
        partial(_add_predictions_and_sync_digests, threshold),
        pace,
    )


def _add_predictions_and_sync_digests(
    threshold: float, store: Store, arrived: DataFrame
) -> None:
    key_columns = list(PREDICTION_RESULT.key)
    new_predictions = arrived.join(
        store.read_beside(PREDICTION_RESULT, arrived), key_columns, "left_anti"
    )
    store.upsert(
        PREDICTION_RESULT,
        materialize(
            new_predictions.groupBy(key_columns).agg(
                F.max("prediction").alias("prediction")
            )
        ),
    )
    sync_digests(store, threshold)
