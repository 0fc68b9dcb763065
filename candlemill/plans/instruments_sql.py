"""DuckDB SQL equivalents of the queries in :mod:`candlemill.plans.instruments`."""

from candlemill.plans.common_sql import parse_number

_PAGE_SCHEMA = """{"symbols": [{"symbol": "VARCHAR", "status": "VARCHAR", "quoteAsset": "VARCHAR",
    "isSpotTradingAllowed": "BOOLEAN", "filters": [{"filterType": "VARCHAR", "tickSize": "VARCHAR",
    "minQty": "VARCHAR", "stepSize": "VARCHAR", "maxQty": "VARCHAR"}]}]}"""


def _size(column: str) -> str:
    return parse_number(f"coalesce({column}, '0')")


DECODED_INSTRUMENTS = f"""
    WITH pages AS (
        SELECT fetch_id, fetched_at, from_json(CASE WHEN json_valid(body) THEN body END, '{_PAGE_SCHEMA}').symbols AS list
        FROM (SELECT DISTINCT * FROM instrument_payloads)
    )
    SELECT fetch_id, (place - 1)::INT AS entry_index, fetched_at, entry.symbol AS symbol, entry.status AS status,
        entry.quoteAsset AS quote_asset, entry.isSpotTradingAllowed AS spot_allowed,
        list_transform(entry.filters, lambda f: {{'filter_type': f.filterType, 'tick_size': f.tickSize,
            'min_qty': f.minQty, 'step_size': f.stepSize, 'max_qty': f.maxQty}}) AS filters
    FROM (SELECT fetch_id, fetched_at, unnest(list) AS entry, generate_subscripts(list, 1) AS place FROM pages)
"""

_SCREENED = f"""
    WITH chosen AS (
        SELECT *, list_filter(filters, lambda f: f.filter_type = 'PRICE_FILTER')[1] AS price,
            list_filter(filters, lambda f: f.filter_type = 'LOT_SIZE')[1] AS lot
        FROM ({DECODED_INSTRUMENTS})
    ),
    sizes AS (
        SELECT *, {_size("price.tick_size")} AS tick, {_size("lot.min_qty")} AS least_qty,
            {_size("lot.step_size")} AS step, {_size("lot.max_qty")} AS most_qty
        FROM chosen
    )
    SELECT fetch_id, entry_index, fetched_at, symbol,
        CASE WHEN symbol IS NULL THEN 'no_symbol'
             WHEN status IS DISTINCT FROM 'TRADING' THEN 'not_trading'
             WHEN quote_asset IS DISTINCT FROM 'USDT' THEN 'other_quote'
             WHEN spot_allowed IS NOT TRUE THEN 'no_spot'
             WHEN price.filter_type IS NULL OR lot.filter_type IS NULL THEN 'no_filter'
             WHEN tick IS NULL OR least_qty IS NULL OR step IS NULL OR most_qty IS NULL THEN 'bad_number'
             WHEN tick > 0.0001::DOUBLE THEN 'tick_size'
             WHEN least_qty = 1 AND step = 1 AND most_qty = 10000000 THEN 'lot_size'
             ELSE 'kept' END AS verdict
    FROM sizes
"""

INSTRUMENT_SCREENING_RESULTS = f"SELECT * EXCLUDE (fetched_at) FROM ({_SCREENED})"

PENNY_LIST_CHANGES = f"""
    WITH screened AS ({_SCREENED}),
    snapshots AS (SELECT fetched_at, lag(fetched_at) OVER (ORDER BY fetched_at) AS earlier FROM screened GROUP BY 1),
    lists AS (SELECT DISTINCT fetched_at, left(symbol, -4) AS symbol FROM screened WHERE verdict = 'kept'),
    earlier_lists AS (SELECT s.fetched_at, l.symbol FROM snapshots s JOIN lists l ON l.fetched_at = s.earlier)
    SELECT *, 'added' AS change FROM (FROM lists EXCEPT FROM earlier_lists)
    UNION ALL
    SELECT *, 'removed' AS change FROM (FROM earlier_lists EXCEPT FROM lists)
"""

REFRESHED_TARGETS = f"""
    WITH screened AS ({_SCREENED})
    FROM watch_targets WHERE type <> '3' OR NOT EXISTS (FROM screened)
    UNION ALL
    SELECT DISTINCT left(symbol, -4), '3', 1
    FROM screened
    WHERE verdict = 'kept' AND fetched_at = (SELECT max(fetched_at) FROM screened)
"""
