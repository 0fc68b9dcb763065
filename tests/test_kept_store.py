"""Tests for jobs that run sequentially against the same store, as they do in production."""

import pytest

from candlemill.assets import STOCK
from candlemill.frames import create_local_df
from candlemill.jobs import labels, loading
from candlemill.jobs.explanation import explain_corrections
from candlemill.jobs.prediction import predict
from candlemill.plans import streams_sql
from candlemill.sources import tables
from candlemill.sources.store import Store
from candlemill.streaming.bars import stream_stock_scores
from candlemill.streaming.digests import stream_signal_digests
from tests.compare import assert_same_rows, run_sql
from tests.samples import (
    make_history_rows,
    key,
    make_logistic_run,
    random_walk,
    collect_sorted_rows,
)

# Days 119 to 121 fall on Monday to Wednesday.
BARS = [bar._replace(open=bar.close) for bar in random_walk("A", range(122))]


@pytest.fixture
def one_stock(landed) -> None:
    """Set up one active stock and a model that signals only when the close is twice the open."""
    model_run = make_logistic_run(STOCK, 1, "Production")
    model_run["terms"][0] |= {"mean": 0.0, "scale": 1.0, "coef": 50.0}
    landed.add(tables.MODEL_RUNS, [model_run])
    landed.add(tables.WATCH_TARGETS, [("A", STOCK.code, 1)])


def make_doubling_bar(offset: int):
    return BARS[offset]._replace(open=BARS[offset].close / 2)


def test_scoring_stream_writes_scores_and_digests_for_preloaded_bars(
    store, landed, one_stock
):
    landed.add(
        tables.STOCK_HISTORY,
        make_history_rows([*BARS[:100], make_doubling_bar(100)], 1),
    )
    loading.load_stock_bars(store)
    stream_stock_scores(store).awaitTermination()
    assert_same_rows(
        store.read(tables.PREDICTION_RESULT),
        run_sql(streams_sql.STOCK_SCORE_HISTORY, landed.path),
    )
    assert collect_sorted_rows(
        store.read(tables.SIGNAL_DIGESTS), "date", "symbol_lines"
    ) == [(key(99), ""), (key(100), "- A")]


def test_digests_reflect_predictions_from_other_jobs_after_each_batch(
    spark, store, landed, one_stock, stopping
):
    def collect_digest_lines() -> list[tuple]:
        return collect_sorted_rows(
            store.read(tables.SIGNAL_DIGESTS), "date", "symbol_lines"
        )

    landed.add(
        tables.PREDICTION_RESULT,
        [("A", key(99), "v1", "1", 0.99), ("OLD", key(0), "v0", "1", 0.95)],
    )
    landed.add(tables.STOCK_HISTORY, make_history_rows(BARS[:100], 1))
    with stopping(after_publishing=True):
        stream_stock_scores(store).awaitTermination()
    assert collect_digest_lines() == [(key(0), "- OLD"), (key(99), "")]

    april_partition = store.partitions(tables.SIGNAL_DIGESTS)["202404"]
    changes = [
        ("OLD", key(0), "v0", "1", None),
        ("NEW", key(40), "v2", "1", 1.0),
        ("COIN", key(99), "v1", "2", 1.0),
    ]
    predictions_table = tables.PREDICTION_RESULT
    store.merge(
        predictions_table,
        create_local_df(spark, changes, predictions_table.schema),
        delete_when="prediction IS NULL",
    )
    stream_stock_scores(store).awaitTermination()
    assert collect_digest_lines() == [(key(0), ""), (key(40), "- NEW"), (key(99), "")]
    assert store.partitions(tables.SIGNAL_DIGESTS)["202404"] == april_partition


@pytest.mark.parametrize(
    "deleting_job", [labels.replay_label_edits, labels.delete_labels]
)
def test_stale_merge_edit_does_not_restore_deleted_label(store, landed, deleting_job):
    landed.add(tables.TRADE_LABELS, [(symbol, key(0), 0, "1") for symbol in "ABC"])
    edits = [
        (1, "merge", "A", "1"),
        (2, "delete", "A", "1"),
        (3, "merge", "B", "1"),
        (4, "delete", "B", None),
    ]
    edits += [(5, "delete", "C", "1"), (6, "merge", "C", "1")]
    landed.add(
        tables.LABEL_EDITS,
        [
            (edit_id, op, symbol, key(0), asset_type, 1)
            for edit_id, op, symbol, asset_type in edits
        ],
    )
    deleting_job(store)
    labels.merge_labels(store)
    assert collect_sorted_rows(store.read(tables.TRADE_LABELS)) == [
        ("C", key(0), 1, "1")
    ]
