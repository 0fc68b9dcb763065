"""Queries on the exchange's instrument lists."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.jobs import targets
from candlemill.operators.screening import (
    listing_changes,
    penny_listings,
    screen_instruments,
)
from candlemill.sources import instruments
from candlemill.sources.landing import LandingReader
from candlemill.sources.store import Store
from candlemill.sources.tables import INSTRUMENT_PAYLOADS, WATCH_TARGETS


def decode_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct response page into one typed row per instrument, including its filters."""
    return instruments.decode_instruments(
        instruments.distinct_pages(_read_instrument_payloads(spark, data_dir))
    )


def instrument_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the penny-coin screening result (kept, or a rejection reason) for each instrument in each snapshot."""
    screened_df = screen_instruments(
        instruments.decode_instruments(_read_instrument_payloads(spark, data_dir))
    )
    return screened_df.selectExpr(
        "fetch_id", "entry_index", "symbol", "verdict"
    ).distinct()


def penny_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coins added to or removed from the penny-coin watchlist in each snapshot."""
    return listing_changes(
        penny_listings(
            instruments.decode_instruments(_read_instrument_payloads(spark, data_dir))
        )
    )


def refresh_penny_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the penny-coin watchlist from the latest parseable snapshot and return all watchlists."""
    store = Store.scratch(spark, data_dir)
    targets.refresh_penny_targets(store)
    return store.read(WATCH_TARGETS)


def _read_instrument_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return LandingReader(spark, data_dir).read(INSTRUMENT_PAYLOADS)
