"""Feature queries: full-history snapshots, backfills for unmatched labels, and daily watchlist builds."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.assets import (
    ALL_CLASSES,
    ASSET_CLASSES,
    PENNY_COIN,
    STOCK,
    TOP_COIN,
    AssetClass,
)
from candlemill.frames import union_by_name
from candlemill.functions.numbers import nullify_non_finite
from candlemill.jobs import features
from candlemill.operators.feature_joins import get_latest_rows
from candlemill.operators.snapshots import build_snapshots
from candlemill.plans import RUN_DATE
from candlemill.sources.landing import LandingReader
from candlemill.sources.store import Store


def stock_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all 29 features for each stock and trading day with at least 100 bars in its 200-day lookback."""
    return _build_all_snapshots(spark, data_dir, STOCK)


def top_coin_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all 29 top-coin features for each coin and day, using a 150-bar lookback."""
    return _build_all_snapshots(spark, data_dir, TOP_COIN)


def penny_coin_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all 18 penny-coin features for each coin and day, using a 150-bar lookback."""
    return _build_all_snapshots(spark, data_dir, PENNY_COIN)


def backfill_stock_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill features for unmatched labels and return the updated stock feature table."""
    return _run_backfill_and_read(spark, data_dir, STOCK)


def backfill_top_coin_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill features for unmatched labels and return the updated top-coin feature table."""
    return _run_backfill_and_read(spark, data_dir, TOP_COIN)


def backfill_penny_coin_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill features for unmatched labels and return the updated penny-coin feature table."""
    return _run_backfill_and_read(spark, data_dir, PENNY_COIN)


def backfill_all_types(
    spark: SparkSession, data_dir: str, classes: str = ALL_CLASSES
) -> DataFrame:
    """Backfill the given asset classes and report each one's unmatched label count before and after."""
    return features.backfill_classes(Store.scratch(spark, data_dir), classes)


def daily_stock_features(
    spark: SparkSession, data_dir: str, date: str = RUN_DATE
) -> DataFrame:
    """Overwrite the rows for ``date`` with new watchlist features and return the stock feature table."""
    return _run_daily_build_and_read(spark, data_dir, STOCK, date)


def daily_top_coin_features(
    spark: SparkSession, data_dir: str, date: str = RUN_DATE
) -> DataFrame:
    """Upsert each watchlist coin's latest row as of ``date`` and return the top-coin feature table."""
    return _run_daily_build_and_read(spark, data_dir, TOP_COIN, date)


def daily_penny_coin_features(
    spark: SparkSession, data_dir: str, date: str = RUN_DATE
) -> DataFrame:
    """Upsert each watchlist coin's latest row as of ``date`` and return the penny-coin feature table."""
    return _run_daily_build_and_read(spark, data_dir, PENNY_COIN, date)


def daily_features_all_types(
    spark: SparkSession, data_dir: str, classes: str = ALL_CLASSES, date: str = RUN_DATE
) -> DataFrame:
    """Build features for ``date`` and report watchlist coverage for each of the given asset classes."""
    return features.build_daily_classes(Store.scratch(spark, data_dir), classes, date)


def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row per symbol from each of the three feature tables."""
    landing = LandingReader(spark, data_dir)
    features_df = union_by_name(
        landing.read(asset.features).selectExpr(f"'{asset.code}' AS type", "*")
        for asset in ASSET_CLASSES
    )
    return nullify_non_finite(get_latest_rows(features_df, ["type", "symbol"]))


def _build_all_snapshots(
    spark: SparkSession, data_dir: str, asset: AssetClass
) -> DataFrame:
    return build_snapshots(
        features.read_bars(Store.scratch(spark, data_dir), asset), asset
    )


def _run_backfill_and_read(
    spark: SparkSession, data_dir: str, asset: AssetClass
) -> DataFrame:
    store = Store.scratch(spark, data_dir)
    features.backfill(store, asset)
    return nullify_non_finite(store.read(asset.features))


def _run_daily_build_and_read(
    spark: SparkSession, data_dir: str, asset: AssetClass, date: str
) -> DataFrame:
    store = Store.scratch(spark, data_dir)
    features.build_daily(store, asset, [date])
    return nullify_non_finite(store.read(asset.features))
