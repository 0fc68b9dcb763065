"""The results of :mod:`candlemill.plans.validation`, in DuckDB SQL."""

from candlemill.assets import LOGISTIC, STOCK, AssetClass
from candlemill.plans.common_sql import IS_SIGNAL, all_finite, union_asset_classes, real
from candlemill.plans.datasets_sql import cleaned_rows_sql
from candlemill.plans.features_sql import SNAPSHOTS
from candlemill.plans.landed_sql import COIN_BARS, STOCK_BARS
from candlemill.plans.predictions_sql import current_model_sql, logistic_score_sql


def _live_rows_sql(asset: AssetClass) -> str:
    active = (
        f"SELECT symbol FROM watch_targets WHERE type = '{asset.code}' AND status = 1"
    )
    return f"FROM ({SNAPSHOTS[asset]}) WHERE symbol IN ({active})"


def _gains_sql(asset: AssetClass) -> str:
    return f"""
        WITH inputs AS (
            SELECT missing_rule, symbol, date, {", ".join(f"coalesce({real(x)}, -1e11) AS {x}" for x in asset.inputs)}
            FROM ({_live_rows_sql(asset)}), (VALUES ('sentinel'), ('skip')) rules(missing_rule)
            WHERE missing_rule = 'sentinel' OR {all_finite(asset.inputs)}
        ),
        scores AS (
            SELECT missing_rule, symbol, date, {logistic_score_sql(asset)} AS prediction
            FROM inputs, ({current_model_sql(asset.models[LOGISTIC], "Production")})
        ),
        bars AS MATERIALIZED (
            SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS place
            FROM ({STOCK_BARS if asset is STOCK else COIN_BARS})
        ),
        gains AS (
            SELECT a.symbol, strftime(a.date, '%Y%m%d') AS date, horizon, c.close / b.open - 1 AS gain
            FROM (SELECT *, unnest([1, 5, 20]) AS horizon FROM bars) a
            JOIN bars b ON b.symbol = a.symbol AND b.place = a.place + 1
            JOIN bars c ON c.symbol = a.symbol AND c.place = a.place + horizon
            WHERE b.open > 0
        )
        SELECT missing_rule, horizon, left(date, 6) AS month, count(*) AS n_rows, avg(gain) AS base_gain,
            count(*) FILTER ({IS_SIGNAL}) AS n_signals, count(*) FILTER ({IS_SIGNAL} AND gain > 0) AS n_wins,
            avg(gain) FILTER ({IS_SIGNAL}) AS signal_gain
        FROM scores JOIN gains USING (symbol, date) GROUP BY ALL
    """


def _drift_sql(asset: AssetClass) -> str:
    values = f"unnest({list(asset.inputs)}) AS feature, unnest([{', '.join(map(real, asset.inputs))}]) AS x"
    return f"""
        WITH base AS MATERIALIZED (SELECT {values} {cleaned_rows_sql(asset)}),
        live AS MATERIALIZED (SELECT left(date, 6) AS month, {values} {_live_rows_sql(asset)}),
        pooled AS (
            SELECT *, true AS is_live, x AS live_x FROM live UNION ALL BY NAME
            SELECT *, x AS base_x FROM base, (SELECT DISTINCT month FROM live)
        ),
        gaps AS (
            SELECT *, abs(count(live_x) OVER so_far / nullif(count(live_x) OVER whole, 0)
                - count(base_x) OVER so_far / nullif(count(base_x) OVER whole, 0)) AS gap
            FROM pooled
            WINDOW whole AS (PARTITION BY month, feature), so_far AS (PARTITION BY month, feature ORDER BY x)
        )
        SELECT month, feature, count(is_live) AS n_rows, count(is_live) - count(live_x) AS n_missing,
            (avg(live_x) - avg(base_x)) / if(min(base_x) = max(base_x), 1, stddev_pop(base_x)) AS mean_shift,
            max(gap) AS distance
        FROM gaps GROUP BY ALL
    """


GAINS_AFTER_SIGNALS = union_asset_classes(_gains_sql)
# The query only estimates the distance that this states exactly.
EXACT_INPUT_DRIFT = union_asset_classes(_drift_sql)
