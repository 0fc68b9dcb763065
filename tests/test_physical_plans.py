"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from candlemill.assets import STOCK, TOP_COIN
from candlemill.frames import create_local_df
from candlemill.jobs.features import build_label_snapshots
from candlemill.plans import (
    edits,
    evaluation,
    features,
    indicators,
    instruments,
    landed,
    predictions,
    requests,
)
from candlemill.sources import scope
from tests.compare import assert_same_rows


@pytest.fixture
def plan_of(spark, tiny_data_dir, capsys, as_on_a_cluster):
    def explain(query) -> str:
        query(spark, tiny_data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def parse_shuffle_keys(plan: str) -> list[list[str]]:
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Arguments: hashpartitioning\((.*?), \d+\)", plan)
    ]


def test_features_need_one_shuffle_after_daily_bar_deduplication(plan_of):
    plan = plan_of(features.stock_snapshots)
    assert parse_shuffle_keys(plan) == [["symbol", "date"], ["symbol"]]
    assert plan.index("partial_max") < plan.index("Arguments: hashpartitioning")
    post_shuffle_operators = parse_operators(
        plan[plan.rindex("Arguments: hashpartitioning") :]
    )
    assert [
        post_shuffle_operators.count(operator)
        for operator in ("Sort", "Window", "ArrowEvalPython")
    ] == [1, 3, 1]


def test_daily_run_pushes_down_date_filters(plan_of):
    pushed_filters = re.search(
        r"PushedFilters: (.*time.*)", plan_of(landed.watched_stock_history)
    )[1]
    assert (
        "GreaterThanOrEqual(time,2025-01-31" in pushed_filters
        and "LessThanOrEqual(time,2025-08-19" in pushed_filters
    )


@pytest.mark.parametrize(
    ("asset", "costly_step"),
    [(STOCK, "partial_max(struct(fetch_id"), (TOP_COIN, "from_json(")],
)
def test_label_snapshots_filter_by_symbol_before_expensive_operators(
    spark, market, capsys, as_on_a_cluster, asset, costly_step
):
    """Backfills and the label stream share this code path. Plans list operators from the scan upwards."""
    label_df = create_local_df(spark, [("A", "20250819")], "symbol string, date string")
    build_label_snapshots(market, asset, label_df).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.index("Join type: LeftSemi") < plan.index(costly_step)
    if asset is STOCK:
        assert (
            "GreaterThanOrEqual(time,2025-01-31" in plan
            and "LessThanOrEqual(time,2025-08-19" in plan
        )


def test_scope_above_broadcast_threshold_uses_salted_join(
    spark, tiny_data_dir, plan_of, monkeypatch
):
    expected_df = landed.watched_stock_history(spark, tiny_data_dir)
    monkeypatch.setattr(scope, "BROADCAST_ROWS", 0)
    assert ["wanted", "salt"] in parse_shuffle_keys(
        plan_of(landed.watched_stock_history)
    )
    assert_same_rows(landed.watched_stock_history(spark, tiny_data_dir), expected_df)


def test_labels_without_features_reads_only_feature_key_columns(plan_of):
    assert (
        plan_of(requests.labels_without_features).count(
            "ReadSchema: struct<date:string,symbol:string>"
        )
        == 3
    )


@pytest.mark.parametrize(
    "query",
    [
        indicators.price_to_average,
        landed.candle_payload_audit,
        instruments.instrument_screen,
    ],
)
def test_json_payloads_are_parsed_once(plan_of, query):
    assert plan_of(query).count("from_json(") == 1


def test_violation_reasons_are_joined_to_edits_on_salted_key(plan_of):
    assert ["symbol", "date", "type", "salt"] in parse_shuffle_keys(
        plan_of(edits.label_key_violations)
    )


def test_violation_report_does_not_broadcast_stored_labels(
    spark, tiny_data_dir, capsys
):
    edits.label_key_violations(spark, tiny_data_dir).explain()
    assert re.findall(r"(\w+Join) .*LeftOuter", capsys.readouterr().out) == [
        "SortMergeJoin"
    ]


@pytest.mark.parametrize(
    "query", [requests.stock_request_gates, requests.asof_stored_features]
)
def test_asof_lookups_use_no_joins(plan_of, query):
    assert not [
        operator for operator in parse_operators(plan_of(query)) if "Join" in operator
    ]


@pytest.mark.parametrize(
    "query",
    [
        indicators.stochastic,
        evaluation.classification_metrics,
        evaluation.roc_auc,
        evaluation.score_with_tree,
        predictions.signal_digest,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(plan_of, query):
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan_of(query)
    )
