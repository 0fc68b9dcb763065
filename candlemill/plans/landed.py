"""Queries on raw responses and exported tables in the landing zone."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.assets import STOCK
from candlemill.functions.dates import to_day
from candlemill.jobs import loading
from candlemill.operators.feature_joins import get_watchlist_symbols
from candlemill.plans import RUN_DATE
from candlemill.sources import tables
from candlemill.sources.bars import BAR_COLUMNS
from candlemill.sources.candles import (
    audit_payloads,
    decode_candles,
    get_invalid_candles,
)
from candlemill.sources.landing import LandingReader
from candlemill.sources.scope import Scope
from candlemill.sources.stock_history import (
    fetches_by_market_day,
    stock_bars_in_scope,
    get_invalid_rows,
)
from candlemill.sources.store import Store


def stock_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stock bar and quarantine tables, and return the latest valid bar per symbol and day."""
    store = Store.scratch(spark, data_dir)
    loading.load_stock_bars(store)
    return store.read(tables.STOCK_BARS).selectExpr(*BAR_COLUMNS)


def coin_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the coin bar and quarantine tables, and return the latest valid bar per coin and UTC day."""
    store = Store.scratch(spark, data_dir)
    loading.load_coin_bars(store)
    return store.read(tables.COIN_BARS).selectExpr(*BAR_COLUMNS)


def stock_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw stock rows that a load quarantines, with a reason listing their missing values."""
    invalid_df = get_invalid_rows(
        LandingReader(spark, data_dir).read(tables.STOCK_HISTORY)
    )
    return invalid_df.selectExpr("fetch_id", "symbol", "time", "reason")


def candle_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candle responses and individual candles that a load quarantines, with the rejection reason."""
    return get_invalid_candles(
        decode_candles(LandingReader(spark, data_dir).read(tables.CANDLE_PAYLOADS))
    ).drop("content")


def candle_payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each candle response, to identify those that must be refetched."""
    return audit_payloads(LandingReader(spark, data_dir).read(tables.CANDLE_PAYLOADS))


def watched_stock_history(
    spark: SparkSession, data_dir: str, date: str = RUN_DATE
) -> DataFrame:
    """Return the input bars for the stock run on ``date``: watchlist symbols within the lookback window."""
    landing = LandingReader(spark, data_dir)
    run_date = to_day(date)
    watchlist_symbols = get_watchlist_symbols(landing.read(tables.WATCH_TARGETS), STOCK)
    scope = Scope.between(watchlist_symbols, STOCK.lookback.start(run_date), run_date)
    return stock_bars_in_scope(landing.read(tables.STOCK_HISTORY), scope).selectExpr(
        *BAR_COLUMNS
    )


def fetch_market_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stock data ingested on each market day, including the number of rows for earlier dates."""
    return fetches_by_market_day(
        LandingReader(spark, data_dir).read(tables.STOCK_HISTORY)
    )


def import_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load labels, watchlists, features and predictions into an empty store, and verify each with a full scan."""
    return loading.import_landed_tables(Store.scratch(spark, data_dir))
