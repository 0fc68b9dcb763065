"""Keep the digests in sync with the stored predictions, regardless of which job wrote them."""

from functools import partial

from pyspark.sql import DataFrame

from candlemill.assets import STOCK
from candlemill.frames import create_local_df, union_by_name
from candlemill.operators.feature_joins import filter_by_asset_class
from candlemill.operators.signals import SIGNAL_THRESHOLD, build_digests
from candlemill.runtime import run_concurrently, materialize
from candlemill.sources.partitions import parse_partition_name
from candlemill.sources.store import Store
from candlemill.sources.tables import (
    DIGESTED_PARTITIONS,
    PREDICTION_RESULT,
    SIGNAL_DIGESTS,
)


def sync_digests(store: Store, threshold: float = SIGNAL_THRESHOLD) -> None:
    """Rebuild the digests for every period whose stock predictions have changed since the last sync.

    A modified partition is written to a new directory, and ``digested_partitions`` tracks the directories already
    processed, so only changed periods are read. A date with no remaining predictions gets an empty digest.
    """
    with store.atomic():
        if not store.holds(PREDICTION_RESULT):
            _upsert_digests(
                store,
                store.read(PREDICTION_RESULT),
                store.read(SIGNAL_DIGESTS),
                threshold,
            )
            return
        partition_dirs = store.partitions(PREDICTION_RESULT).items()
        current = {
            (name, folder)
            for name, folder in partition_dirs
            if _partition_values(name).get("type", STOCK.code) == STOCK.code
        }
        processed = set(map(tuple, store.read(DIGESTED_PARTITIONS).collect()))
        if changed_periods := {
            _partition_values(name)["date"] for name, _ in current ^ processed
        }:
            predictions = store.read_partitions(
                PREDICTION_RESULT,
                lambda name: _partition_values(name)["date"] in changed_periods,
            )
            outdated = store.read_partitions(
                SIGNAL_DIGESTS, changed_periods.__contains__
            )
            state_df = create_local_df(
                store.spark, sorted(current), DIGESTED_PARTITIONS.schema
            )
            upsert_task = partial(
                _upsert_digests, store, predictions, outdated, threshold
            )
            run_concurrently(
                store.spark,
                [upsert_task, partial(store.rebuild, DIGESTED_PARTITIONS, state_df)],
            )


def _upsert_digests(
    store: Store, predictions: DataFrame, outdated: DataFrame, threshold: float
) -> None:
    input_df = union_by_name(
        [filter_by_asset_class(predictions, STOCK), outdated.select("date")]
    )
    store.upsert(SIGNAL_DIGESTS, materialize(build_digests(input_df, threshold)))


def _partition_values(partition_name: str) -> dict[str, str]:
    return parse_partition_name(PREDICTION_RESULT, partition_name)
