"""DuckDB SQL equivalents of the queries in :mod:`candlemill.plans.requests`."""

from candlemill.assets import ASSET_CLASSES, AssetClass
from candlemill.plans.common_sql import (
    RUN_DATE,
    parse_date,
    union_asset_classes,
    real,
    union_by_name,
)
from candlemill.plans.landed_sql import COIN_BARS, STOCK_BARS, latest_stock_rows_sql

_LABELS = f"(SELECT *, {parse_date('date')} AS day FROM trade_labels)"


def unmatched_labels_sql(asset: AssetClass, features: str) -> str:
    """Build a query for the asset class's labels that have no matching row in ``features``."""
    return f"FROM trade_labels ANTI JOIN {features} USING (symbol, date) WHERE type = '{asset.code}'"


def _stock_eligibility_sql(requests: str) -> str:
    return f"""
        SELECT r.symbol, r.date, count(b.date) AS n_bars, min(b.date) AS first_bar, max(b.date) AS last_bar,
            CASE WHEN day IS NULL THEN 'bad_date' WHEN n_bars < 100 THEN 'short_history'
                 WHEN last_bar <> day THEN 'stale' ELSE 'ok' END AS verdict
        FROM {requests} r LEFT JOIN ({STOCK_BARS}) b ON b.symbol = r.symbol AND b.date BETWEEN day - 200 AND day
        WHERE type = '1'
        GROUP BY r.symbol, r.date, day
    """


REQUEST_WINDOWS = f"""
    SELECT symbol, date, type, day AS request_day,
        CASE WHEN type = '1' THEN (day - 200)::VARCHAR END AS start_iso,
        CASE WHEN type = '1' THEN day::VARCHAR END AS end_iso,
        CASE WHEN type <> '1' AND day IS NOT NULL THEN symbol || 'USDT' END AS pair,
        CASE WHEN type <> '1' THEN epoch_ms((day + 1)::TIMESTAMP) - 1 END AS end_ms
    FROM {_LABELS}
    WHERE type IN ('1', '2', '3')
"""

STOCK_REQUEST_ELIGIBILITY = _stock_eligibility_sql(_LABELS)

SKIPPED_STOCK_TARGETS = f"""
    FROM ({_stock_eligibility_sql(f"(SELECT *, {RUN_DATE} AS date, {parse_date(RUN_DATE)} AS day FROM watch_targets)")})
    WHERE verdict <> 'ok'
"""

COIN_REQUEST_LOOKBACK = f"""
    WITH lookbacks AS (
        SELECT l.*, b.date AS bar_day, b.close AS bar_close
        FROM {_LABELS} l LEFT JOIN ({COIN_BARS}) b ON b.symbol = l.symbol AND b.date <= day
        WHERE type IN ('2', '3')
        QUALIFY row_number() OVER (PARTITION BY l.symbol, l.date, type ORDER BY b.date DESC) <= 150
    )
    SELECT symbol, date, type, count(bar_day) AS n_bars, min(bar_day) AS first_bar, max(bar_day) AS last_bar,
        (day - last_bar)::INT AS age_days, arg_max(bar_close, bar_day) AS close
    FROM lookbacks
    GROUP BY symbol, date, type, day
"""

ASOF_STORED_FEATURES = f"""
    WITH features AS ({union_asset_classes(lambda asset: f"SELECT *, {parse_date('date')} AS day FROM {asset.features.name}")})
    SELECT l.symbol, l.date, l.type, label, f.date AS feature_date, (l.day - f.day)::INT AS age_days,
        {real("close")} AS close, {real("rsi")} AS rsi, {real("adx")} AS adx
    FROM {_LABELS} l JOIN features f ON f.type = l.type AND f.symbol = l.symbol AND f.day <= l.day
    QUALIFY row_number() OVER (PARTITION BY l.symbol, l.date, l.type ORDER BY f.day DESC) = 1
"""

LABELS_WITHOUT_FEATURES = union_by_name(
    unmatched_labels_sql(asset, asset.features.name) for asset in ASSET_CLASSES
)

REVISED_BAR_IMPACT = f"""
    WITH earlier AS (SELECT * EXCLUDE (fetch_id) FROM ({latest_stock_rows_sql("fetched_at <= '2025-08-19 12:00:00'")})),
    changed AS (
        SELECT symbol, date, e.close IS NULL AS is_new
        FROM (({STOCK_BARS}) EXCEPT FROM earlier) LEFT JOIN earlier e USING (symbol, date)
    )
    SELECT l.symbol, l.date, count(*) FILTER (is_new) AS n_new, count(*) FILTER (NOT is_new) AS n_revised,
        min(c.date) AS first_changed
    FROM {_LABELS} l JOIN changed c ON c.symbol = l.symbol AND c.date BETWEEN day - 200 AND day
    WHERE type = '1'
    GROUP BY l.symbol, l.date
"""
