"""DuckDB SQL equivalents of the queries in :mod:`candlemill.plans.predictions`."""

from candlemill.assets import LOGISTIC, PENNY_COIN, STOCK, TOP_COIN, AssetClass
from candlemill.plans.common_sql import (
    IS_SIGNAL,
    RUN_DATE,
    SYMBOL_LINES,
    all_finite,
    parse_date,
    real,
    sanitized_columns,
    upsert_sql,
)
from candlemill.plans.features_sql import (
    STOCK_SNAPSHOTS,
    features_after_daily_build_sql,
)
from candlemill.sources.tables import PREDICTION_RESULT


def logistic_score_sql(asset: AssetClass) -> str:
    """Build an expression for the probability of label 1 from a row's inputs and a model's ``intercept`` and ``terms``."""
    feature_value = f"CASE t.feature {' '.join(f'WHEN {column!r} THEN {column}' for column in asset.inputs)} END"
    weighted_terms = f"list_transform(terms, lambda t: t.coef * ({feature_value} - t.mean) / t.scale)"
    return f"1 / (1 + exp(-intercept - list_sum({weighted_terms})))"


def current_model_sql(model_name: str, stage: str) -> str:
    """Build a query for the latest registered version of a model in the given stage."""
    return f"FROM model_runs WHERE name = '{model_name}' AND stage = '{stage}' ORDER BY version DESC LIMIT 1"


def with_tree_visits(features_sql: str) -> str:
    """Build the CTEs ``nodes`` (the production tree) and ``visits`` (each input row once per node on its decision path)."""
    feature_value = f"CASE n.feature {' '.join(f'WHEN {column!r} THEN {column}' for column in STOCK.inputs)} END"
    return f"""
        WITH RECURSIVE nodes AS (
            SELECT unnest(nodes, recursive := true) FROM ({current_model_sql("StockDecisionTree", "Production")})
        ),
        visits AS (
            SELECT 0 AS node_id, * FROM ({features_sql})
            UNION ALL
            SELECT if({feature_value} <= threshold, left_id, right_id), v.* EXCLUDE (node_id)
            FROM visits v JOIN nodes n ON n.node_id = v.node_id
            WHERE n.feature IS NOT NULL
        )
    """


def scoring_rows_sql(asset: AssetClass, features_sql: str) -> str:
    is_active = f"symbol IN (SELECT symbol FROM watch_targets WHERE type = '{asset.code}' AND status = 1)"
    if asset is not STOCK:
        return f"FROM ({features_sql}) WHERE {is_active} AND {all_finite(asset.inputs)}"
    return f"""
        SELECT symbol, date, {" + ".join(f"({real(column)} IS NULL)::INT" for column in asset.inputs)} AS n_filled,
            {", ".join(f"coalesce({real(column)}, -1e11) AS {column}" for column in asset.inputs)}
        FROM ({features_sql}) WHERE {is_active}
    """


def scores(
    asset: AssetClass, features_sql: str, stage: str = "Production", tag: str = "v1"
) -> str:
    """Build a query that scores the active targets' features with the given stage's logistic model."""
    return f"""
        SELECT symbol, date, '{tag}' AS version, '{asset.code}' AS type, {logistic_score_sql(asset)} AS prediction
        FROM ({scoring_rows_sql(asset, features_sql)}), ({current_model_sql(asset.models[LOGISTIC], stage)})
    """


def _upsert_predictions_sql(updates_sql: str) -> str:
    return f"SELECT {sanitized_columns(PREDICTION_RESULT)} FROM ({upsert_sql(PREDICTION_RESULT, updates_sql)})"


def _predictions_after_scoring_sql(asset: AssetClass, feature_source: str) -> str:
    return _upsert_predictions_sql(
        scores(asset, f"FROM {feature_source} WHERE date = {RUN_DATE}")
    )


def _predictions_after_daily_run_sql(asset: AssetClass) -> str:
    predictions_sql = _predictions_after_scoring_sql(
        asset, f"({features_after_daily_build_sql(asset)})"
    )
    return f"FROM ({predictions_sql}) WHERE date = {RUN_DATE} AND type = '{asset.code}'"


SCORING_SET = scoring_rows_sql(STOCK, "FROM stock_feature")

STOCK_PREDICTIONS = _predictions_after_scoring_sql(STOCK, "stock_feature")
TOP_COIN_PREDICTIONS = _predictions_after_scoring_sql(TOP_COIN, "top_coin_feature")
PENNY_COIN_PREDICTIONS = _predictions_after_scoring_sql(
    PENNY_COIN, "penny_coin_feature"
)
RESCORED_STOCK_HISTORY = _upsert_predictions_sql(
    scores(STOCK, "FROM stock_feature", "Staging", "v2")
)

_TREE_PREDICTIONS = f"""
    {with_tree_visits(scoring_rows_sql(STOCK, f"FROM stock_feature WHERE date = {RUN_DATE}"))}
    SELECT symbol, date, 'tree' AS version, '1' AS type, probability AS prediction
    FROM visits JOIN nodes USING (node_id)
    WHERE feature IS NULL
"""
STOCK_SCORES_WITH_TREE = f"FROM ({_upsert_predictions_sql(_TREE_PREDICTIONS)}) WHERE date = {RUN_DATE} AND type = '1'"

DAILY_STOCK_SCORES = f"SELECT *, coalesce({IS_SIGNAL}, false) AS is_signal {_predictions_after_daily_run_sql(STOCK)}"
DAILY_TOP_COIN_SCORES = _predictions_after_daily_run_sql(TOP_COIN)
DAILY_PENNY_COIN_SCORES = _predictions_after_daily_run_sql(PENNY_COIN)

SCHEDULED_STOCK_RUNS = f"""
    WITH runs AS (
        SELECT strftime(firing + INTERVAL 7 HOUR, '%Y%m%d') AS date
        FROM generate_series(TIMESTAMP '2025-08-11 12:00:00', TIMESTAMP '2025-08-29 12:00:00', INTERVAL 1 DAY) t(firing)
        WHERE isodow(firing) <= 5
    ),
    built AS MATERIALIZED (
        FROM ({STOCK_SNAPSHOTS})
        WHERE date IN (FROM runs) AND symbol IN (SELECT symbol FROM watch_targets WHERE type = '1')
    ),
    scored AS MATERIALIZED ({scores(STOCK, "FROM built")}),
    written AS (FROM ({upsert_sql(PREDICTION_RESULT, "FROM scored")}) WHERE type = '1')
    SELECT date,
        (SELECT count(*) FROM built WHERE date = runs.date) AS n_features,
        (SELECT count(*) FROM scored WHERE date = runs.date) AS n_scored,
        (SELECT avg(prediction) FROM scored WHERE date = runs.date) AS mean_prediction,
        (SELECT count(*) FROM written WHERE date = runs.date AND {IS_SIGNAL}) AS n_signals,
        (SELECT {SYMBOL_LINES} FROM written WHERE date = runs.date) AS symbol_lines
    FROM runs
"""

STOCK_SIGNALS = f"FROM prediction_result WHERE type = '1' AND {IS_SIGNAL}"

SIGNALS_FROM_FILLED_INPUTS = f"""
    SELECT symbol, date, n_filled, prediction
    FROM ({SCORING_SET}) JOIN ({scores(STOCK, "FROM stock_feature")}) USING (symbol, date)
    WHERE n_filled > 0 AND {IS_SIGNAL}
"""

SIGNAL_DIGEST = f"""
    SELECT *, 'Stock signals for ' || display_date || chr(10)
        || if(n_signals = 0, 'No stock reached the signal threshold.', symbol_lines) AS message
    FROM (
        SELECT date, strftime({parse_date("date")}, '%d/%m/%Y') AS display_date, count(*) FILTER ({IS_SIGNAL}) AS n_signals,
            {SYMBOL_LINES} AS symbol_lines
        FROM prediction_result
        WHERE type = '1' AND {parse_date("date")} IS NOT NULL
        GROUP BY date
    )
"""
