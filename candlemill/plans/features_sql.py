"""DuckDB SQL equivalents of the queries in :mod:`candlemill.plans.features`."""

from candlemill.assets import PENNY_COIN, STOCK, TOP_COIN, AssetClass
from candlemill.plans.common_sql import (
    RUN_DATE,
    parse_date,
    union_asset_classes,
    sanitized_columns,
    upsert_sql,
)
from candlemill.plans.indicators_sql import (
    RELATIVE_AVERAGES,
    with_smoothed_indicators,
    with_window_indicators,
)
from candlemill.plans.landed_sql import COIN_BARS, STOCK_BARS
from candlemill.plans.requests_sql import unmatched_labels_sql


def _feature_rows_sql(asset: AssetClass, source_sql: str) -> str:
    return f"SELECT strftime(date, '%Y%m%d') AS date, {', '.join(asset.features.columns[1:])} FROM ({source_sql})"


_COIN_INDICATORS = with_smoothed_indicators(
    with_window_indicators(COIN_BARS), "ROWS 149 PRECEDING"
)
_STOCK_INDICATORS = with_smoothed_indicators(
    with_window_indicators(STOCK_BARS), "RANGE INTERVAL 200 DAY PRECEDING"
)

STOCK_SNAPSHOTS = _feature_rows_sql(
    STOCK, f"FROM ({_STOCK_INDICATORS}) WHERE n_bars >= 100"
)
TOP_COIN_SNAPSHOTS = _feature_rows_sql(TOP_COIN, _COIN_INDICATORS)
PENNY_COIN_SNAPSHOTS = _feature_rows_sql(
    PENNY_COIN, f"SELECT * REPLACE ({RELATIVE_AVERAGES}) FROM ({_COIN_INDICATORS})"
)

SNAPSHOTS = {
    STOCK: STOCK_SNAPSHOTS,
    TOP_COIN: TOP_COIN_SNAPSHOTS,
    PENNY_COIN: PENNY_COIN_SNAPSHOTS,
}


def _requested_snapshots_sql(asset: AssetClass, requests_sql: str) -> str:
    """Build a query for the requested snapshots, using an exact date match for stocks and an as-of join for coins."""
    return f"""
        WITH snapshots AS MATERIALIZED ({SNAPSHOTS[asset]})
        FROM snapshots SEMI JOIN (
            SELECT s.symbol, max(s.date) AS date
            FROM ({requests_sql}) r JOIN snapshots s ON s.symbol = r.symbol
            WHERE {parse_date("r.date")} IS NOT NULL AND s.date {"=" if asset is STOCK else "<="} r.date
            GROUP BY s.symbol, r.date
        ) USING (symbol, date)
    """


def _backfilled_rows_sql(asset: AssetClass) -> str:
    return _requested_snapshots_sql(
        asset, unmatched_labels_sql(asset, asset.features.name)
    )


def features_after_backfill_sql(asset: AssetClass) -> str:
    """Build a query for the asset class's feature table after backfilling features for unmatched labels."""
    return f"SELECT {sanitized_columns(asset.features)} FROM ({upsert_sql(asset.features, _backfilled_rows_sql(asset))})"


def _daily_rows_sql(asset: AssetClass) -> str:
    return _requested_snapshots_sql(
        asset,
        f"SELECT symbol, {RUN_DATE} AS date FROM watch_targets WHERE type = '{asset.code}'",
    )


def _upsert_daily_rows_sql(asset: AssetClass, updates_sql: str) -> str:
    if asset is STOCK:
        return f"({updates_sql}) UNION ALL FROM stock_feature WHERE date <> {RUN_DATE}"
    return upsert_sql(asset.features, updates_sql)


def features_after_daily_build_sql(asset: AssetClass) -> str:
    """Build a query for the asset class's feature table after the daily build for the run date."""
    return f"SELECT {sanitized_columns(asset.features)} FROM ({_upsert_daily_rows_sql(asset, _daily_rows_sql(asset))})"


def _backfill_report_sql(asset: AssetClass) -> str:
    return f"""
        WITH built AS MATERIALIZED ({_backfilled_rows_sql(asset)}), written AS ({upsert_sql(asset.features, "FROM built")})
        SELECT (SELECT count(*) FROM trade_labels WHERE type = '{asset.code}') AS n_labels,
            (SELECT count(*) {unmatched_labels_sql(asset, asset.features.name)}) AS n_missing_before,
            (SELECT count(*) FROM built) AS n_written,
            (SELECT count(*) {unmatched_labels_sql(asset, "written")}) AS n_missing_after,
            (SELECT count(*) FROM written) AS n_rows_after
    """


def _daily_report_sql(asset: AssetClass) -> str:
    return f"""
        WITH built AS MATERIALIZED ({_daily_rows_sql(asset)}), written AS ({_upsert_daily_rows_sql(asset, "FROM built")})
        SELECT (SELECT count(*) FROM watch_targets WHERE type = '{asset.code}') AS n_targets,
            (SELECT count(*) FROM built) AS n_written,
            (SELECT count(*) FROM built WHERE date < {RUN_DATE}) AS n_older,
            (SELECT count(*) FROM {asset.features.name} ANTI JOIN written USING (symbol, date)) AS n_removed,
            (SELECT count(*) FROM written) AS n_rows_after
    """


BACKFILLED_STOCK_FEATURES = features_after_backfill_sql(STOCK)
BACKFILLED_TOP_COIN_FEATURES = features_after_backfill_sql(TOP_COIN)
BACKFILLED_PENNY_COIN_FEATURES = features_after_backfill_sql(PENNY_COIN)
BACKFILL_REPORT = union_asset_classes(_backfill_report_sql)

DAILY_STOCK_FEATURES = features_after_daily_build_sql(STOCK)
DAILY_TOP_COIN_FEATURES = features_after_daily_build_sql(TOP_COIN)
DAILY_PENNY_COIN_FEATURES = features_after_daily_build_sql(PENNY_COIN)
DAILY_FEATURE_REPORT = union_asset_classes(_daily_report_sql)

LATEST_FEATURES = union_asset_classes(lambda asset: f"""
        SELECT {sanitized_columns(asset.features)} FROM {asset.features.name}
        QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC) = 1
    """)
