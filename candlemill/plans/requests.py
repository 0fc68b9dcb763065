"""Queries that report the price history and feature rows available to each label."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from candlemill.assets import ASSET_CLASSES, PENNY_COIN, STOCK, TOP_COIN
from candlemill.frames import union_by_name
from candlemill.functions.dates import to_day
from candlemill.jobs.daily import FIRING_TIME
from candlemill.operators import lookback
from candlemill.operators.feature_joins import (
    find_labels_without_features,
    filter_by_asset_class,
    get_watchlist_symbols,
)
from candlemill.plans import RUN_DATE
from candlemill.sources.candles import coin_bars
from candlemill.sources.landing import LandingReader
from candlemill.sources.stock_history import bars_changed_since, stock_bars
from candlemill.sources.tables import (
    CANDLE_PAYLOADS,
    STOCK_HISTORY,
    TRADE_LABELS,
    WATCH_TARGETS,
)


def request_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market data request parameters for each label."""
    return lookback.build_request_parameters(
        LandingReader(spark, data_dir).read(TRADE_LABELS)
    )


def stock_request_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock label's history range and whether it passes the length and freshness checks."""
    landing = LandingReader(spark, data_dir)
    labels = filter_by_asset_class(landing.read(TRADE_LABELS), STOCK)
    return lookback.check_stock_eligibility(
        labels, stock_bars(landing.read(STOCK_HISTORY)), STOCK.lookback
    )


def skipped_stock_targets(
    spark: SparkSession, data_dir: str, date: str = RUN_DATE
) -> DataFrame:
    """Return the watchlist stocks that feature generation skips on ``date`` because of short or stale history."""
    landing = LandingReader(spark, data_dir)
    day = to_day(date)
    requests = get_watchlist_symbols(landing.read(WATCH_TARGETS), STOCK).selectExpr(
        "symbol", f"'{date}' AS date"
    )
    bars = stock_bars(landing.read(STOCK_HISTORY), (STOCK.lookback.start(day), day))
    return lookback.check_stock_eligibility(requests, bars, STOCK.lookback).filter(
        "verdict != 'ok'"
    )


def coin_request_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the as-of bar and lookback range for each coin label."""
    landing = LandingReader(spark, data_dir)
    labels = landing.read(TRADE_LABELS).filter(
        f"type IN ('{TOP_COIN.code}', '{PENNY_COIN.code}')"
    )
    return lookback.resolve_coin_lookbacks(
        labels, coin_bars(landing.read(CANDLE_PAYLOADS)), TOP_COIN.lookback
    )


def asof_stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each label to the close, RSI and ADX of the latest stored feature row on or before its date."""
    landing = LandingReader(spark, data_dir)
    labels = landing.read(TRADE_LABELS)
    return union_by_name(
        lookback.join_latest_features(
            filter_by_asset_class(labels, asset),
            landing.read(asset.features),
            ["close", "rsi", "adx"],
        )
        for asset in ASSET_CLASSES
    )


def labels_without_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels to backfill: those with no row in their asset class's feature table."""
    landing = LandingReader(spark, data_dir)
    labels = landing.read(TRADE_LABELS)
    return union_by_name(
        find_labels_without_features(labels, landing.read(asset.features), asset)
        for asset in ASSET_CLASSES
    )


def revised_bar_impact(
    spark: SparkSession, data_dir: str, date: str = RUN_DATE
) -> DataFrame:
    """Return the stock labels with stale features because bars arrived or were revised after the run on ``date``."""
    landing = LandingReader(spark, data_dir)
    changed_bars = bars_changed_since(
        landing.read(STOCK_HISTORY), dt.datetime.combine(to_day(date), FIRING_TIME)
    )
    return lookback.find_affected_labels(
        filter_by_asset_class(landing.read(TRADE_LABELS), STOCK),
        changed_bars,
        STOCK.lookback,
    )
