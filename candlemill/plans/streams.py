"""Queries that run a stream over all landed data and return the resulting table."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.assets import PENNY_COIN, TOP_COIN
from candlemill.functions.dates import parse_day
from candlemill.functions.numbers import nullify_non_finite
from candlemill.jobs import label_history
from candlemill.jobs.digests import sync_digests
from candlemill.plans import RUN_DATE
from candlemill.sources import tables
from candlemill.sources.store import Store
from candlemill.streaming import bars, digests, labels, targets


def stream_stock_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stock bars and return each with the ID of its source response."""
    store = Store.scratch(spark, data_dir)
    bars.stream_stock_bars(store).awaitTermination()
    return store.read(tables.STOCK_BARS).drop("time")


def stream_stock_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each active stock and day with the production model, starting from empty feature and prediction tables."""
    store = Store.scratch(spark, data_dir)
    with store.atomic():
        store.create(tables.STOCK_FEATURE)
        store.create(tables.PREDICTION_RESULT)
    bars.stream_stock_scores(store).awaitTermination()
    return store.read(tables.PREDICTION_RESULT)


def stream_coin_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each active coin and day with the production models, starting from empty feature and prediction tables."""
    store = Store.scratch(spark, data_dir)
    with store.atomic():
        for table in (TOP_COIN.features, PENNY_COIN.features, tables.PREDICTION_RESULT):
            store.create(table)
    for asset in (TOP_COIN, PENNY_COIN):
        bars.stream_coin_scores(store, asset=asset).awaitTermination()
    return store.read(tables.PREDICTION_RESULT)


def stream_penny_coin_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest feature row for each penny coin on the watchlist."""
    store = Store.scratch(spark, data_dir)
    bars.stream_penny_features(store).awaitTermination()
    return store.read(tables.CURRENT_PENNY_FEATURES)


def stream_label_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-coin training table: each label joined to its stored or backfilled features."""
    store = Store.scratch(spark, data_dir)
    labels.stream_top_coin_training(store).awaitTermination()
    return nullify_non_finite(store.read(tables.TOP_COIN_TRAINING))


def stream_label_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all label edits into the edit log and return the resulting labels."""
    store = Store.scratch(spark, data_dir)
    labels.stream_label_edits(store).awaitTermination()
    return store.read(tables.TRADE_LABELS)


def labels_as_of(spark: SparkSession, data_dir: str, date: str = RUN_DATE) -> DataFrame:
    """Stream all label edits into a store, then reconstruct the labels as of the end of ``date``."""
    store = Store.scratch(spark, data_dir)
    labels.stream_label_edits(store).awaitTermination()
    return label_history.labels_as_of(store, date)


def stream_penny_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all watchlists after syncing the penny-coin watchlist to the latest readable snapshot."""
    store = Store.scratch(spark, data_dir)
    targets.stream_penny_targets(store).awaitTermination()
    return store.read(tables.WATCH_TARGETS)


def stream_signal_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock prediction count and list of signals for each date."""
    store = Store.scratch(spark, data_dir)
    digests.stream_signal_digests(store).awaitTermination()
    return store.read(tables.SIGNAL_DIGESTS).drop("display_date", "message")


def stream_stock_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bars into a store with existing features and scores, and return the digests for all valid dates."""
    store = Store.scratch(spark, data_dir)
    sync_digests(store)
    bars.stream_stock_scores(store).awaitTermination()
    return (
        store.read(tables.SIGNAL_DIGESTS)
        .filter(f"{parse_day('date')} IS NOT NULL")
        .drop("display_date", "message")
    )
