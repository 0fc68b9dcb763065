"""Streaming jobs that incrementally build the top-coin training table and apply label edits."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from candlemill.assets import TOP_COIN
from candlemill.jobs.features import build_label_snapshots
from candlemill.jobs.label_history import log_label_edits
from candlemill.operators.feature_joins import (
    join_labels_to_features,
    find_labels_without_features,
    filter_by_asset_class,
)
from candlemill.runtime import materialize
from candlemill.sources.candle_index import index_candle_files
from candlemill.sources.store import Store
from candlemill.sources.tables import (
    LABEL_EDIT_LOG,
    LABEL_EDITS,
    ROW_KEY,
    TOP_COIN_TRAINING,
    TRADE_LABELS,
)
from candlemill.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_landing_stream,
    start,
)


def stream_top_coin_training(
    store: Store, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Join incoming top-coin labels to their features and upsert them into ``top_coin_training``.

    Each label uses its stored feature row if one exists; otherwise features are computed from the bar on the exact
    label date. There is no fallback to an earlier bar, as the label and features would then refer to different days.
    Each micro-batch indexes newly landed candle files, then reads only the files for coins with missing features.

    Edits applied by :func:`stream_label_edits` take precedence over incoming labels with the same symbol and date.
    """
    labels = filter_by_asset_class(
        read_landing_stream(store, TRADE_LABELS, pace), TOP_COIN
    )
    return start(store, "top_coin_training", labels, _add_new_labels, pace)


def stream_label_edits(
    store: Store, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Apply label inserts, merges and deletes in edit ID order, including late-arriving edits.

    If ``top_coin_training`` exists, its rows are inserted, updated and deleted in the same transaction.
    """
    return start(
        store,
        "label_edits",
        read_landing_stream(store, LABEL_EDITS, pace),
        _apply_edits,
        pace,
    )


def _apply_edits(store: Store, edits: DataFrame) -> None:
    changed_labels = filter_by_asset_class(log_label_edits(store, edits), TOP_COIN)
    if store.holds(TOP_COIN_TRAINING):
        store.delete(TOP_COIN_TRAINING, changed_labels.filter("label IS NULL"))
        _add_training_rows(store, changed_labels.filter("label IS NOT NULL"))


def _add_new_labels(store: Store, labels: DataFrame) -> None:
    if store.holds(LABEL_EDIT_LOG):
        labels = labels.join(
            store.read_beside(LABEL_EDIT_LOG, labels).select(ROW_KEY).distinct(),
            ROW_KEY,
            "left_anti",
        )
        if not store.holds(TOP_COIN_TRAINING):
            edited_labels = store.read(TRADE_LABELS).join(
                store.read(LABEL_EDIT_LOG).select(ROW_KEY).distinct(), ROW_KEY
            )
            labels = labels.unionByName(filter_by_asset_class(edited_labels, TOP_COIN))
        labels = materialize(labels)
    _add_training_rows(store, labels)


def _add_training_rows(store: Store, labels: DataFrame) -> None:
    index_candle_files(store)
    stored_features = store.read_beside(TOP_COIN.features, labels)
    new_features = build_label_snapshots(
        store,
        TOP_COIN,
        find_labels_without_features(labels, stored_features, TOP_COIN),
        exact=True,
    )
    store.upsert(
        TOP_COIN_TRAINING,
        materialize(
            join_labels_to_features(
                labels, stored_features.unionByName(new_features), TOP_COIN
            )
        ),
    )
