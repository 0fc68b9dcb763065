"""Batch DuckDB SQL equivalents of the queries in :mod:`candlemill.plans.streams`."""

from candlemill.assets import PENNY_COIN, STOCK, TOP_COIN
from candlemill.plans.common_sql import (
    IS_SIGNAL,
    SYMBOL_LINES,
    parse_date,
    sanitized_columns,
    upsert_sql,
)
from candlemill.plans.features_sql import (
    PENNY_COIN_SNAPSHOTS,
    STOCK_SNAPSHOTS,
    TOP_COIN_SNAPSHOTS,
)
from candlemill.plans.landed_sql import latest_stock_rows_sql
from candlemill.plans.predictions_sql import scores
from candlemill.sources.tables import PREDICTION_RESULT, TOP_COIN_FEATURE

STOCK_BARS_WITH_FETCH = latest_stock_rows_sql()

STOCK_SCORE_HISTORY = scores(STOCK, STOCK_SNAPSHOTS)

COIN_SCORE_HISTORY = f"{scores(TOP_COIN, TOP_COIN_SNAPSHOTS)} UNION ALL {scores(PENNY_COIN, PENNY_COIN_SNAPSHOTS)}"

CURRENT_PENNY_FEATURES = f"""
    FROM ({PENNY_COIN_SNAPSHOTS})
    WHERE symbol IN (SELECT symbol FROM watch_targets WHERE type = '3')
    QUALIFY date = max(date) OVER (PARTITION BY symbol)
"""

TOP_COIN_TRAINING = f"""
    SELECT label, {sanitized_columns(TOP_COIN_FEATURE)}
    FROM trade_labels JOIN (
        FROM top_coin_feature UNION ALL FROM ({TOP_COIN_SNAPSHOTS}) ANTI JOIN top_coin_feature USING (symbol, date)
    ) USING (symbol, date)
    WHERE type = '2'
"""


def _digests_sql(predictions: str) -> str:
    return f"""
        SELECT date, count(*) AS n_predictions, count(*) FILTER ({IS_SIGNAL}) AS n_signals,
            {SYMBOL_LINES} AS symbol_lines
        FROM ({predictions})
        WHERE type = '1'
        GROUP BY date
    """


SIGNALS_BY_DATE = _digests_sql("FROM prediction_result")

DIGESTS_AFTER_SCORING = _digests_sql(
    f"FROM ({upsert_sql(PREDICTION_RESULT, STOCK_SCORE_HISTORY)}) WHERE {parse_date('date')} IS NOT NULL"
)
