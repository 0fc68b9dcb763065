"""Queries that score the watchlists and derive signals and digests from the predictions."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.assets import (
    DECISION_TREE,
    LOGISTIC,
    PENNY_COIN,
    STOCK,
    TOP_COIN,
    AssetClass,
)
from candlemill.functions.dates import parse_day
from candlemill.functions.numbers import nullify_non_finite
from candlemill.jobs.daily import catch_up_stock_runs, daily_run
from candlemill.jobs.prediction import (
    CANDIDATE_TAG,
    load_model,
    predict,
    read_dates,
    rescore,
)
from candlemill.models.registry import PRODUCTION, STAGING
from candlemill.operators.feature_joins import (
    filter_by_asset_class,
    prepare_scoring_rows,
)
from candlemill.operators.signals import (
    SIGNAL_THRESHOLD,
    build_digests,
    is_signal,
    filter_signals,
)
from candlemill.plans import RUN_DATE
from candlemill.sources.landing import LandingReader
from candlemill.sources.store import Store
from candlemill.sources.tables import PREDICTION_RESULT, ROW_KEY, WATCH_TARGETS


def scoring_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock model's input rows for active targets, with missing values imputed for scoring and counted."""
    landing = LandingReader(spark, data_dir)
    return prepare_scoring_rows(
        landing.read(STOCK.features), landing.read(WATCH_TARGETS), STOCK
    )


def predict_stocks(
    spark: SparkSession, data_dir: str, date: str = RUN_DATE
) -> DataFrame:
    """Score active stocks' stored features for ``date`` with the production model and return all predictions."""
    return _run_scoring_and_read(spark, data_dir, STOCK, date)


def predict_stocks_with_tree(
    spark: SparkSession, data_dir: str, date: str = RUN_DATE
) -> DataFrame:
    """Upsert the production tree's scores under the tag 'tree' and return all stock predictions for ``date``."""
    store = Store.scratch(spark, data_dir)
    predict(store, STOCK, [date], DECISION_TREE, tag="tree")
    return nullify_non_finite(
        filter_by_asset_class(read_dates(store, PREDICTION_RESULT, [date]), STOCK)
    )


def predict_top_coins(
    spark: SparkSession, data_dir: str, date: str = RUN_DATE
) -> DataFrame:
    """Score active top coins' stored features for ``date`` with the production model and return all predictions."""
    return _run_scoring_and_read(spark, data_dir, TOP_COIN, date)


def predict_penny_coins(
    spark: SparkSession, data_dir: str, date: str = RUN_DATE
) -> DataFrame:
    """Score active penny coins' stored features for ``date`` with the production model and return all predictions."""
    return _run_scoring_and_read(spark, data_dir, PENNY_COIN, date)


def rescore_stock_history(
    spark: SparkSession, data_dir: str, stage: str = STAGING, tag: str = CANDIDATE_TAG
) -> DataFrame:
    """Rescore the full history of active stocks with a candidate model under ``tag`` and return all predictions."""
    store = Store.scratch(spark, data_dir)
    rescore(store, STOCK, stage=stage, tag=tag)
    return nullify_non_finite(store.read(PREDICTION_RESULT))


def daily_stock_run(
    spark: SparkSession, data_dir: str, date: str = RUN_DATE
) -> DataFrame:
    """Run the stock pipeline for ``date``, including the digest, and return its predictions with ``is_signal``."""
    predictions_df = _run_daily_pipeline_and_read(spark, data_dir, STOCK, date)
    return predictions_df.selectExpr(
        "*", f"{is_signal(SIGNAL_THRESHOLD)} IS TRUE AS is_signal"
    )


def daily_top_coin_run(
    spark: SparkSession, data_dir: str, date: str = RUN_DATE
) -> DataFrame:
    """Run the top-coin pipeline for ``date``, starting from raw candle responses, and return its predictions."""
    return _run_daily_pipeline_and_read(spark, data_dir, TOP_COIN, date)


def daily_penny_coin_run(
    spark: SparkSession, data_dir: str, date: str = RUN_DATE
) -> DataFrame:
    """Run the penny-coin pipeline for ``date``, starting from raw candle responses, and return its predictions."""
    return _run_daily_pipeline_and_read(spark, data_dir, PENNY_COIN, date)


def scheduled_stock_runs(
    spark: SparkSession, data_dir: str, first: str = "20250811", last: str = "20250829"
) -> DataFrame:
    """Backfill the weekday stock runs in a date range and report each date's features, scores and signals."""
    return catch_up_stock_runs(Store.scratch(spark, data_dir), first, last)


def stored_signals(
    spark: SparkSession,
    data_dir: str,
    asset: AssetClass = STOCK,
    threshold: float = SIGNAL_THRESHOLD,
    date: str | None = None,
) -> DataFrame:
    """Return stored predictions that meet the signal threshold, by default for stocks across all dates."""
    return filter_signals(
        LandingReader(spark, data_dir).read(PREDICTION_RESULT), asset, threshold, date
    )


def signals_from_filled_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production model's signals for stored stock rows with at least one imputed input.

    The extreme sentinel value used for missing inputs dominates the score, so these signals are spurious.
    """
    store = Store.scratch(spark, data_dir)
    imputed_df = prepare_scoring_rows(
        store.read(STOCK.features), store.read(WATCH_TARGETS), STOCK
    ).filter("n_filled > 0")
    scored_df = load_model(store, STOCK, LOGISTIC, PRODUCTION).model.score(imputed_df)
    return scored_df.selectExpr(
        *ROW_KEY, "n_filled", "probability AS prediction"
    ).filter(is_signal(SIGNAL_THRESHOLD))


def signal_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a digest message listing the stock signals for each valid date that has stock predictions."""
    predictions_df = filter_by_asset_class(
        LandingReader(spark, data_dir).read(PREDICTION_RESULT), STOCK
    )
    return build_digests(
        predictions_df.filter(f"{parse_day('date')} IS NOT NULL")
    ).drop("n_predictions")


def _run_scoring_and_read(
    spark: SparkSession, data_dir: str, asset: AssetClass, date: str
) -> DataFrame:
    store = Store.scratch(spark, data_dir)
    predict(store, asset, [date])
    return nullify_non_finite(store.read(PREDICTION_RESULT))


def _run_daily_pipeline_and_read(
    spark: SparkSession, data_dir: str, asset: AssetClass, date: str
) -> DataFrame:
    store = Store.scratch(spark, data_dir)
    daily_run(store, asset, [date])
    return nullify_non_finite(
        filter_by_asset_class(read_dates(store, PREDICTION_RESULT, [date]), asset)
    )
