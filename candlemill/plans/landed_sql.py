"""DuckDB SQL equivalents of the queries in :mod:`candlemill.plans.landed`."""

from candlemill.plans.common_sql import all_finite, parse_number, union_by_name
from candlemill.sources.tables import BAR_VALUES, MARKET_TABLES


def latest_stock_rows_sql(condition: str = "true") -> str:
    """Build a query that deduplicates valid raw rows matching ``condition``, keeping the latest per symbol and day."""
    return f"""
        SELECT symbol, time::DATE AS date, open, high, low, close, volume, fetch_id
        FROM stock_history
        WHERE {all_finite(BAR_VALUES)} AND {condition}
        QUALIFY row_number() OVER (PARTITION BY symbol, time::DATE ORDER BY fetch_id DESC, time DESC) = 1
    """


STOCK_BARS = f"SELECT * EXCLUDE (fetch_id) FROM ({latest_stock_rows_sql()})"

_CANDLES = f"""
    bodies AS (
        SELECT DISTINCT fetch_id, pair,
            CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'ARRAY' THEN body END END AS body
        FROM candle_payloads
    ),
    entries AS (
        SELECT fetch_id, pair, unnest(list) AS candle, generate_subscripts(list, 1) AS position
        FROM (SELECT *, from_json(body, '[["VARCHAR"]]') AS list FROM bodies)
    ),
    usable AS (
        FROM (
            SELECT fetch_id, pair, position, epoch_ms(candle[1]::BIGINT)::DATE AS date,
                {", ".join(f"{parse_number(f'candle[{i}]')} AS {column}" for i, column in enumerate(BAR_VALUES, start=2))}
            FROM entries
            WHERE len(candle) = 12
        )
        WHERE {all_finite(BAR_VALUES)}
    )
"""

COIN_BARS = f"""
    WITH {_CANDLES}
    SELECT left(pair, -4) AS symbol, date, open, high, low, close, volume
    FROM usable
    WHERE ends_with(pair, 'USDT')
    QUALIFY row_number() OVER (PARTITION BY pair, date ORDER BY fetch_id DESC, position DESC) = 1
"""

STOCK_QUARANTINE = f"""
    SELECT DISTINCT fetch_id, symbol, time,
        'missing ' || concat_ws(', ', {", ".join(f"if(isfinite({column}), NULL, '{column}')" for column in BAR_VALUES)}) AS reason
    FROM stock_history
    WHERE ({all_finite(BAR_VALUES)}) IS NOT TRUE
"""

CANDLE_QUARANTINE = f"""
    WITH {_CANDLES}
    FROM (
        SELECT fetch_id, pair, NULL::INT AS position, 'unreadable_body' AS reason FROM bodies WHERE body IS NULL
        UNION ALL
        SELECT fetch_id, pair, (position - 1)::INT, 'unusable_candle'
        FROM entries ANTI JOIN usable USING (fetch_id, position)
    )
    WHERE ends_with(pair, 'USDT')
"""

CANDLE_PAYLOAD_AUDIT = f"""
    WITH {_CANDLES}
    SELECT fetch_id, pair,
        CASE WHEN body IS NULL THEN 'unreadable' WHEN json_array_length(body) = 0 THEN 'empty'
             WHEN coalesce(n, 0) < json_array_length(body) THEN 'damaged' ELSE 'ok' END AS status,
        coalesce(json_array_length(body), 0)::BIGINT AS n_candles, coalesce(n, 0) AS n_usable, first_date, last_date
    FROM bodies
    LEFT JOIN (SELECT fetch_id, count(*) AS n, min(date) AS first_date, max(date) AS last_date FROM usable GROUP BY ALL)
        USING (fetch_id)
"""

WATCHED_STOCK_HISTORY = f"""
    FROM ({STOCK_BARS})
    WHERE symbol IN (SELECT symbol FROM watch_targets WHERE type = '1') AND date BETWEEN '2025-01-31' AND '2025-08-19'
"""

FETCH_MARKET_DATES = """
    SELECT market_date, count(DISTINCT fetch_id) AS n_fetches, count(DISTINCT symbol) AS n_symbols,
        count(*) AS n_rows, count(*) FILTER (time::DATE < market_date) AS n_earlier_rows
    FROM (SELECT DISTINCT *, (fetched_at + INTERVAL 7 HOUR)::DATE AS market_date FROM stock_history)
    GROUP BY market_date
"""

IMPORTED_TABLE_SUMMARY = union_by_name(f"""
    SELECT '{table.name}' AS table_name, 0::BIGINT AS n_before, count(*) AS n_rows, count(DISTINCT symbol) AS n_symbols
        {", min(date) AS min_date, max(date) AS max_date" if "date" in table.fields else ""}
    FROM {table.name}
    """ for table in MARKET_TABLES)
