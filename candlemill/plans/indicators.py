"""Queries for individual technical indicators over each symbol's full history, one row per bar."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import indicators
from candlemill.operators.indicators import with_indicators
from candlemill.operators.smoothing import ADX, MACD, RSI, with_smoothed_indicators
from candlemill.sources.candles import coin_bars
from candlemill.sources.landing import LandingReader
from candlemill.sources.stock_history import stock_bars
from candlemill.sources.tables import (
    AVERAGES,
    CANDLE_PAYLOADS,
    PENNY_MOVING_AVERAGES,
    ROW_KEY,
    STOCK_HISTORY,
    TRENDS,
    VOLUME_RATIOS,
)


def price_volume_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock bar's price change ratio and its volume relative to the 7, 20 and 50-bar averages."""
    bars_df = with_indicators(
        _read_stock_bars(spark, data_dir),
        indicators.price_change(),
        indicators.volume_ratios(),
    )
    return bars_df.selectExpr(*ROW_KEY, "price_change_ratio", *VOLUME_RATIOS)


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute eight simple moving averages of each stock's closing price."""
    return with_indicators(
        _read_stock_bars(spark, data_dir), indicators.moving_averages()
    ).selectExpr(*ROW_KEY, *AVERAGES)


def average_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratios between each stock's moving averages and each average's change over seven bars."""
    return with_indicators(
        _read_stock_bars(spark, data_dir), indicators.average_trends()
    ).selectExpr(*ROW_KEY, *TRENDS)


def price_to_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of each coin's closing price to its 7, 20 and 50-bar moving averages."""
    bars_df = coin_bars(LandingReader(spark, data_dir).read(CANDLE_PAYLOADS))
    return with_indicators(bars_df, indicators.price_to_averages()).selectExpr(
        *ROW_KEY, *PENNY_MOVING_AVERAGES
    )


def mfi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's 14-bar money flow index."""
    return with_indicators(
        _read_stock_bars(spark, data_dir), indicators.money_flow_index()
    ).selectExpr(*ROW_KEY, "mfi")


def stochastic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's slow stochastic oscillator (14, 3, 3)."""
    bars_df = with_indicators(
        _read_stock_bars(spark, data_dir), indicators.stochastic()
    )
    return bars_df.selectExpr(*ROW_KEY, "stoch_k", "stoch_d")


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's 14-bar relative strength index."""
    return with_smoothed_indicators(_read_stock_bars(spark, data_dir), RSI).selectExpr(
        *ROW_KEY, *RSI.adds
    )


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's MACD line (12, 26), 9-bar signal line and histogram."""
    return with_smoothed_indicators(_read_stock_bars(spark, data_dir), MACD).selectExpr(
        *ROW_KEY, *MACD.adds
    )


def adx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's 14-bar average directional index."""
    return with_smoothed_indicators(_read_stock_bars(spark, data_dir), ADX).selectExpr(
        *ROW_KEY, *ADX.adds
    )


def _read_stock_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock_bars(LandingReader(spark, data_dir).read(STOCK_HISTORY))
