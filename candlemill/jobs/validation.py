"""Walk-forward validation, backtesting and drift monitoring. These jobs only report; they modify no tables."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.assets import (
    LOGISTIC,
    MISSING_RULES,
    AssetClass,
    get_asset_class,
    parse_asset_classes,
)
from candlemill.errors import InvalidArgumentError
from candlemill.frames import create_local_df, union_by_name
from candlemill.functions.dates import format_day_key, parse_day
from candlemill.functions.numbers import all_finite
from candlemill.jobs.features import read_bars
from candlemill.jobs.prediction import load_model
from candlemill.jobs.training import load_training_data
from candlemill.models.datasets import get_labelled_inputs, clean_training_rows
from candlemill.models.drift import compute_monthly_drift
from candlemill.models.logistic import score_by_key
from candlemill.models.logistic_fitting import LogisticSearch, tune_logistic
from candlemill.models.metrics import classification_metrics, confusion_counts, roc_auc
from candlemill.models.registry import PRODUCTION
from candlemill.models.splits import NUM_FOLDS, stratified_folds
from candlemill.operators.feature_joins import (
    get_watchlist_symbols,
    handle_missing_inputs,
)
from candlemill.operators.indicators import SERIES_WINDOW
from candlemill.operators.signals import SIGNAL_THRESHOLD, is_signal
from candlemill.operators.snapshots import build_snapshots
from candlemill.runtime import run_concurrently, materialize
from candlemill.sources.bars import BAR_COLUMNS
from candlemill.sources.scope import Scope
from candlemill.sources.store import Store
from candlemill.sources.tables import ROW_KEY, TRADE_LABELS, WATCH_TARGETS

_log = logging.getLogger(__name__)

HORIZONS = (1, 5, 20)


@dataclass(frozen=True)
class WalkForwardResult:
    """``scores`` holds the scored test rows. ``report`` has one row per quarter; ``c`` is null for skipped quarters."""

    scores: DataFrame
    report: DataFrame


def walk_forward(store: Store, asset: AssetClass | str) -> WalkForwardResult:
    """Evaluate the logistic model on each quarter, using only earlier quarters for cleaning, tuning and training.

    Each quarter is evaluated on all its complete rows, including outliers. It is skipped if either class has fewer than
    five training rows. The quarterly models are fitted concurrently, and all quarters are scored in one pass.
    """
    asset, date_expr = get_asset_class(asset), parse_day("date")
    labelled = get_labelled_inputs(
        store.read(TRADE_LABELS), store.read(asset.features), asset
    )
    with_valid_date = labelled.filter(f"{date_expr} IS NOT NULL")
    rows = materialize(
        with_valid_date.selectExpr(
            "*", f"year({date_expr}) || 'Q' || quarter({date_expr}) AS quarter"
        )
    )
    quarters = sorted(
        row.quarter for row in rows.select("quarter").distinct().collect()
    )
    fits = run_concurrently(
        store.spark,
        (partial(_fit_before_quarter, quarter, rows, asset) for quarter in quarters),
    )

    models = {
        quarter: search.model
        for quarter, (_, search) in zip(quarters, fits, strict=True)
        if search
    }
    scores = score_by_key(
        rows.filter(all_finite(asset.inputs)), "quarter", models, asset.inputs
    )
    scores = scores.selectExpr(*ROW_KEY, "quarter", "label", "probability")
    fit_stats = [
        (quarter, n, search and search.best.c)
        for quarter, (n, search) in zip(quarters, fits, strict=True)
    ]
    report = (
        create_local_df(
            store.spark, fit_stats, "quarter string, n_train bigint, c double"
        )
        .join(
            classification_metrics(confusion_counts(scores, ["quarter"])),
            "quarter",
            "left",
        )
        .join(
            roc_auc(scores, ["quarter"]).selectExpr("quarter", "roc_auc"),
            "quarter",
            "left",
        )
    )
    report_rows = sorted(report.collect())
    for report_row in report_rows:
        if report_row.c is None:
            _log.warning(
                "%s is passed over: %d earlier rows are too few",
                report_row.quarter,
                report_row.n_train,
            )
        else:
            _log.info("%s", report_row.asDict())
    return WalkForwardResult(
        scores, create_local_df(store.spark, report_rows, report.schema)
    )


def backtest(
    store: Store,
    classes: str,
    stage: str = PRODUCTION,
    threshold: float = SIGNAL_THRESHOLD,
    horizons: Sequence[int] = HORIZONS,
    stored_bars: bool = False,
) -> DataFrame:
    """Backtest a stage's logistic models on the full history, comparing returns after signals with those of all days.

    Returns are measured from the next bar's open to the close ``horizon`` bars after the scored bar. The result has one
    row per asset class, missing-input rule, horizon and month.
    """
    if not horizons or min(horizons) < 1:
        raise InvalidArgumentError("every horizon must be at least one bar")
    models = {
        asset: load_model(store, asset, LOGISTIC, stage).model
        for asset in parse_asset_classes(classes)
    }
    exits_sql = ", ".join(
        f"struct({n} AS horizon, lead(close, {n}) OVER ({SERIES_WINDOW}) AS exit)"
        for n in set(horizons)
    )
    signal_condition = is_signal(threshold)

    def backtest_asset(asset: AssetClass, bars: DataFrame) -> DataFrame:
        bars = materialize(bars)
        prices = bars.selectExpr(
            "symbol",
            "date",
            f"lead(open) OVER ({SERIES_WINDOW}) AS entry",
            f"array({exits_sql}) AS exits",
        )
        trades = prices.filter("entry > 0").withColumn(
            "date", F.expr(format_day_key("date"))
        )
        rows = materialize(
            build_snapshots(bars, asset)
            .selectExpr(*ROW_KEY, *asset.inputs)
            .join(trades, ROW_KEY)
        )
        scored = union_by_name(
            models[asset]
            .score(handle_missing_inputs(rows, asset, rule))
            .selectExpr("*", f"'{rule}' AS missing_rule")
            for rule in MISSING_RULES
        )
        return (
            scored.selectExpr(
                "missing_rule",
                "date",
                "probability AS prediction",
                "entry",
                "inline(exits)",
            )
            .filter("exit IS NOT NULL")
            .selectExpr("*", "exit / entry - 1 AS gain")
            .groupBy("missing_rule", "horizon", F.expr("left(date, 6) AS month"))
            .agg(
                F.expr("count(1) AS n_rows"),
                F.expr("avg(gain) AS base_gain"),
                F.expr(f"count_if({signal_condition}) AS n_signals"),
                F.expr(f"count_if({signal_condition} AND gain > 0) AS n_wins"),
                F.expr(f"avg(if({signal_condition}, gain, null)) AS signal_gain"),
            )
        )

    return _report_on_active_bars(store, classes, stored_bars, backtest_asset)


def input_drift(store: Store, classes: str, stored_bars: bool = False) -> DataFrame:
    """Measure monthly drift of the active targets' model inputs against the training data, to decide when to retrain."""

    def compute_drift(asset: AssetClass, bars: DataFrame) -> DataFrame:
        return compute_monthly_drift(
            load_training_data(store, asset), build_snapshots(bars, asset), asset.inputs
        )

    return _report_on_active_bars(store, classes, stored_bars, compute_drift)


def _fit_before_quarter(
    quarter: str, rows: DataFrame, asset: AssetClass
) -> tuple[int, LogisticSearch | None]:
    """Tune on the cleaned rows before ``quarter``. Returns their count and the search result (None if too few rows)."""
    train = clean_training_rows(rows.filter(f"quarter < '{quarter}'"), asset)
    class_counts = train.selectExpr(
        "count_if(label = 0)", "count_if(label = 1)"
    ).first()
    if min(class_counts) < NUM_FOLDS:
        return sum(class_counts), None
    return sum(class_counts), tune_logistic(
        materialize(stratified_folds(train)), asset.inputs
    )


def _report_on_active_bars(
    store: Store,
    classes: str,
    stored_bars: bool,
    report_fn: Callable[[AssetClass, DataFrame], DataFrame],
) -> DataFrame:
    """Run ``report_fn`` on all bars of each asset class's active targets, and union the results tagged by ``type``."""

    def build_report(asset: AssetClass) -> DataFrame:
        active_scope = Scope.between(
            get_watchlist_symbols(store.read(WATCH_TARGETS), asset, active_only=True)
        )
        bars = read_bars(store, asset, active_scope, stored_bars).selectExpr(
            *BAR_COLUMNS
        )
        return report_fn(asset, bars).selectExpr(f"'{asset.code}' AS type", "*")

    return union_by_name(
        run_concurrently(
            store.spark,
            (partial(build_report, asset) for asset in parse_asset_classes(classes)),
        )
    )
