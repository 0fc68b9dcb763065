"""Derive signals, the daily digest and signal hit rates from stored predictions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.assets import AssetClass
from candlemill.frames import create_local_df
from candlemill.functions.dates import format_display_date, parse_day
from candlemill.functions.numbers import is_finite, literal
from candlemill.operators.feature_joins import filter_by_asset_class

SIGNAL_THRESHOLD = 0.94

_DIGEST_HEADING = "Stock signals for "
_NO_SIGNALS_MESSAGE = "No stock reached the signal threshold."


def is_signal(threshold: float, score_col: str = "prediction") -> str:
    """Return a SQL predicate for finite scores at or above the threshold.

    The finiteness check is needed because Spark orders NaN above every number.
    """
    return f"({is_finite(score_col)} AND {score_col} >= {literal(threshold)})"


def filter_signals(
    predictions: DataFrame,
    asset: AssetClass,
    threshold: float = SIGNAL_THRESHOLD,
    date: str | None = None,
) -> DataFrame:
    """Return the asset class's predictions that meet the threshold, across all versions, optionally for one date."""
    signals = filter_by_asset_class(predictions, asset).filter(is_signal(threshold))
    return signals if date is None else signals.filter(F.col("date") == date)


def signal_change_sql(previous_col: str, threshold: float) -> str:
    """Return SQL for the signal change from ``previous_col`` to ``prediction``: 'raised', 'withdrawn' or 'none'."""
    previous, current = (
        f"({is_signal(threshold, score_col)} IS TRUE)"
        for score_col in (previous_col, "prediction")
    )
    return f"CASE WHEN {previous} = {current} THEN 'none' WHEN {current} THEN 'raised' ELSE 'withdrawn' END"


def build_digests(
    predictions: DataFrame,
    threshold: float = SIGNAL_THRESHOLD,
    dates: Sequence[str] = (),
) -> DataFrame:
    """Build one message per date listing its signals. ``dates`` are included even if they have no predictions.

    Only symbols with a signal are collected, so each date's aggregation buffer is bounded by its message size.
    """
    if dates:
        placeholder_rows = create_local_df(
            predictions.sparkSession, [(date,) for date in dates], "date string"
        )
        predictions = predictions.unionByName(
            placeholder_rows, allowMissingColumns=True
        )
    lines_sql = f"collect_list(if({is_signal(threshold)}, concat('- ', symbol), null))"
    daily_signals = predictions.groupBy("date").agg(
        F.expr("count(symbol) AS n_predictions"), F.expr(f"{lines_sql} AS lines")
    )
    body_sql = f"if(n_signals = 0, '{_NO_SIGNALS_MESSAGE}', symbol_lines)"
    return daily_signals.selectExpr(
        "date",
        f"{format_display_date('date')} AS display_date",
        "n_predictions",
        "bigint(size(lines)) AS n_signals",
        "array_join(sort_array(lines), char(10)) AS symbol_lines",
    ).selectExpr(
        "*",
        f"concat('{_DIGEST_HEADING}', display_date, char(10), {body_sql}) AS message",
    )


def join_labels_to_predictions(
    predictions: DataFrame, labels: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join finite predictions to their actual ``label`` (0 or 1) on symbol, date and type."""
    valid_labels = labels.filter("label IN (0, 1)")
    return predictions.filter(is_finite("prediction")).join(
        valid_labels, ["symbol", "date", "type"], how
    )


def compute_monthly_hit_rates(
    predictions: DataFrame, labels: DataFrame, threshold: float = SIGNAL_THRESHOLD
) -> DataFrame:
    """Compute the signal hit rate and the base rate of positive labels per asset class, version and month."""
    signal_condition = is_signal(threshold)
    dated_predictions = predictions.filter(f"{parse_day('date')} IS NOT NULL")
    return (
        join_labels_to_predictions(dated_predictions, labels, "left")
        .groupBy("type", "version", F.expr("left(date, 6) AS month"))
        .agg(
            F.expr("count(1) AS n_predictions"),
            F.expr(f"count_if({signal_condition}) AS n_signals"),
            F.expr(f"count_if({signal_condition} AND label IS NOT NULL) AS n_judged"),
            F.expr(f"count_if({signal_condition} AND label = 1) AS n_hits"),
            F.expr(f"avg(if({signal_condition}, label, null)) AS hit_rate"),
            F.expr("avg(label) AS base_rate"),
        )
    )
