"""As-of joins and trailing range aggregates that match dated requests with prior history.

Joining requests to bars on symbol would produce a cross product per symbol. Instead, both sides are unioned and
sorted once per symbol, and a window looks back from each request. Each side has at most a few rows per symbol and
calendar day, so a symbol always fits in one task. Requests without a valid date are filtered out before the window.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.assets import ASSET_CLASSES, STOCK, BarLookback, CalendarDayLookback
from candlemill.functions.dates import format_day_key, end_of_day_millis, parse_day
from candlemill.functions.numbers import finite
from candlemill.functions.pairs import pair_name
from candlemill.operators.indicators import SERIES_WINDOW

# History sorts before requests on the same date, so the lookback includes the request date.
_TIMELINE_WINDOW = "PARTITION BY symbol ORDER BY date, is_request"


def labels_to_requests(labels: DataFrame) -> DataFrame:
    """Convert labels to requests: parse ``date`` (null if invalid) and keep the original string in ``date_key``."""
    return labels.selectExpr(
        "* EXCEPT (date)", "date AS date_key", f"{parse_day('date')} AS date"
    )


def lookback_start_sql(n_bars: int) -> str:
    """Build SQL for the start date of a symbol's trailing ``n_bars`` bars, or its first date if it has fewer."""
    return f"coalesce(lag(date, {n_bars - 1}) OVER ({SERIES_WINDOW}), min(date) OVER ({SERIES_WINDOW} ROWS UNBOUNDED PRECEDING))"


def asof_join(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Join each request to its symbol's latest history row on or before the request date.

    The match is added as the struct ``newest``, which is null if there is none. Requests with a null date are dropped.
    """
    history_rows = history.selectExpr(
        "symbol", "date", "struct(* EXCEPT (symbol)) AS history_row"
    )
    latest_row = f"last(history_row, true) OVER ({_TIMELINE_WINDOW} ROWS UNBOUNDED PRECEDING) AS newest"
    return (
        _union_requests_and_history(requests, history_rows)
        .selectExpr("*", latest_row)
        .filter("is_request")
        .selectExpr(*requests.columns, "newest")
    )


def count_trailing_days(
    requests: DataFrame, history: DataFrame, days: int, conditions: dict[str, str]
) -> DataFrame:
    """Aggregate each request's history from ``days`` days before its date through that date, inclusive.

    Adds ``first_day`` and ``last_day`` of the rows in that range (null if there are none) and a count of matching rows
    for each entry of ``conditions``. Requests must be distinct; those with a null date are dropped. Counts are the
    difference of running totals at the two ends of the range, so the cost does not grow with ``days``.
    """
    boundaries = requests.filter("date IS NOT NULL").selectExpr(
        "symbol",
        "struct(*) AS request",
        f"stack(2, date_sub(date, {days}), -1, date, 1) AS (date, side)",
    )
    window_spec = "PARTITION BY symbol ORDER BY date, side"
    running_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    return (
        history.selectExpr("*", "date AS day", "0 AS side")
        .unionByName(boundaries, allowMissingColumns=True)
        .selectExpr(
            *boundaries.columns,
            f"lead(day) IGNORE NULLS OVER ({window_spec}) AS next_day",
            f"max(day) {running_window} AS previous_day",
            *(
                f"count_if(side = 0 AND {condition}) {running_window} AS {name}"
                for name, condition in conditions.items()
            ),
        )
        .filter("side != 0")
        .groupBy("symbol", "request")
        .agg(
            F.expr("max(next_day) FILTER (WHERE side = -1) AS first_day"),
            F.expr("max(previous_day) FILTER (WHERE side = 1) AS last_day"),
            *(F.expr(f"sum(side * {name}) AS {name}") for name in conditions),
        )
        .selectExpr(
            "request.*",
            *conditions,
            "if(first_day <= last_day, first_day, null) AS first_day",
            "if(first_day <= last_day, last_day, null) AS last_day",
        )
    )


def flag_requested(bars: DataFrame, requests: DataFrame, exact: bool) -> DataFrame:
    """Add ``is_requested``, which is true for bars that a request resolves to.

    A request matches the bar on its own date or, unless ``exact`` is set, falls back to the latest earlier bar.
    """
    requests = requests.selectExpr("symbol", "date")
    is_requested = (
        f"lead(date) OVER ({_TIMELINE_WINDOW}) = date"
        if exact
        else f"lead(is_request) OVER ({_TIMELINE_WINDOW})"
    )
    flagged = _union_requests_and_history(requests, bars).selectExpr(
        "*", f"{is_requested} AS is_requested"
    )
    return flagged.filter("NOT is_request").drop("is_request")


def check_stock_eligibility(
    labels: DataFrame, bars: DataFrame, lookback: CalendarDayLookback
) -> DataFrame:
    """Return each label's lookback coverage and whether a feature row can be built from it."""
    requests = labels_to_requests(labels.selectExpr("symbol", "date"))
    coverage = count_trailing_days(
        requests, bars.selectExpr("symbol", "date"), lookback.days, {"n_bars": "true"}
    )
    return _append_undated_requests(coverage, requests).selectExpr(
        "symbol",
        "date_key AS date",
        "coalesce(n_bars, 0) AS n_bars",
        "first_day AS first_bar",
        "last_day AS last_bar",
        f"""CASE WHEN date IS NULL THEN 'bad_date'
                 WHEN n_bars < {lookback.min_bars} THEN 'short_history'
                 WHEN last_day < date THEN 'stale'
                 ELSE 'ok' END AS verdict""",
    )


def resolve_coin_lookbacks(
    labels: DataFrame, bars: DataFrame, lookback: BarLookback
) -> DataFrame:
    """Return each label's as-of bar and that bar's lookback coverage."""
    requests = labels_to_requests(labels.selectExpr("symbol", "date", "type"))
    coverage = bars.selectExpr(
        "symbol",
        "date",
        "close",
        f"least(row_number() OVER ({SERIES_WINDOW}), {lookback.bars}) AS n_bars",
        f"{lookback_start_sql(lookback.bars)} AS first_bar",
    )
    return _append_undated_requests(asof_join(requests, coverage), requests).selectExpr(
        "symbol",
        "date_key AS date",
        "type",
        "bigint(coalesce(newest.n_bars, 0)) AS n_bars",
        "newest.first_bar",
        "newest.date AS last_bar",
        "datediff(date, newest.date) AS age_days",
        "newest.close",
    )


def join_latest_features(
    labels: DataFrame, features: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """As-of join labels to features, adding the matched row's age and ``columns``. Unmatched labels are dropped."""
    dated_features = features.selectExpr(
        "symbol", f"{parse_day('date')} AS date", *columns
    ).filter("date IS NOT NULL")
    return (
        asof_join(labels_to_requests(labels), dated_features)
        .filter("newest IS NOT NULL")
        .selectExpr(
            "symbol",
            "date_key AS date",
            "type",
            "label",
            f"{format_day_key('newest.date')} AS feature_date",
            "datediff(date, newest.date) AS age_days",
            *(f"{finite(f'newest.{name}')} AS {name}" for name in columns),
        )
    )


def find_affected_labels(
    labels: DataFrame, changes: DataFrame, lookback: CalendarDayLookback
) -> DataFrame:
    """Return labels whose lookback contains a changed bar. ``changes`` has ``symbol``, ``date`` and ``is_new``."""
    conditions = {"n_new": "is_new", "n_revised": "NOT is_new"}
    return (
        count_trailing_days(
            labels_to_requests(labels.selectExpr("symbol", "date")),
            changes,
            lookback.days,
            conditions,
        )
        .filter("first_day IS NOT NULL")
        .selectExpr(
            "symbol", "date_key AS date", *conditions, "first_day AS first_changed"
        )
    )


def build_request_parameters(labels: DataFrame) -> DataFrame:
    """Build provider request parameters per label: a date range for stocks, a pair and end timestamp for coins."""
    is_stock = f"type = '{STOCK.code}'"
    requests = labels_to_requests(
        labels.filter(F.col("type").isin([asset.code for asset in ASSET_CLASSES]))
    )
    return requests.selectExpr(
        "symbol",
        "date_key AS date",
        "type",
        "date AS request_day",
        f"if({is_stock}, string(date_sub(date, {STOCK.lookback.days})), null) AS start_iso",
        f"if({is_stock}, string(date), null) AS end_iso",
        f"if({is_stock} OR date IS NULL, null, {pair_name('symbol')}) AS pair",
        f"if({is_stock}, null, {end_of_day_millis('date')}) AS end_ms",
    )


def _union_requests_and_history(requests: DataFrame, history: DataFrame) -> DataFrame:
    dated_requests = requests.filter("date IS NOT NULL").selectExpr(
        "*", "true AS is_request"
    )
    return history.selectExpr("*", "false AS is_request").unionByName(
        dated_requests, allowMissingColumns=True
    )


def _append_undated_requests(results: DataFrame, requests: DataFrame) -> DataFrame:
    return results.unionByName(
        requests.filter("date IS NULL"), allowMissingColumns=True
    )
