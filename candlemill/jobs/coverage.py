"""Find gaps in the bar history that need to be refetched."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.assets import ALL_CLASSES, AssetClass, parse_asset_classes
from candlemill.frames import union_by_name
from candlemill.jobs.features import read_bars
from candlemill.operators.coverage import find_missing_ranges
from candlemill.runtime import run_concurrently
from candlemill.sources.store import Store
from candlemill.sources.tables import TRADE_LABELS, WATCH_TARGETS, Table


def missing_bar_ranges(
    store: Store, classes: str = ALL_CLASSES, stored_bars: bool = False
) -> DataFrame:
    """List the ranges of trading days on which watch list symbols, active or not, have no valid bar.

    See :func:`~candlemill.operators.coverage.find_missing_ranges` for the output columns. Asset classes that share a
    bar table also share a trading calendar, and their bars are computed only once.
    """
    assets_by_bar_table: dict[Table, list[AssetClass]] = {}
    for asset in parse_asset_classes(classes):
        assets_by_bar_table.setdefault(asset.bars, []).append(asset)

    def find_gaps(assets: list[AssetClass]) -> DataFrame:
        asset_filter = F.col("type").isin([asset.code for asset in assets])
        targets, labels = (
            store.read(table).filter(asset_filter)
            for table in (WATCH_TARGETS, TRADE_LABELS)
        )
        return find_missing_ranges(
            read_bars(store, assets[0], stored=stored_bars), targets, labels
        )

    return union_by_name(
        run_concurrently(
            store.spark,
            (partial(find_gaps, assets) for assets in assets_by_bar_table.values()),
        )
    )
