"""DuckDB reference queries for :mod:`candlemill.plans.edits`."""

from candlemill.plans.common_sql import RUN_DATE, parse_date

_IS_COMPLETE = "(symbol IS NOT NULL AND date IS NOT NULL AND type IS NOT NULL AND label IS NOT NULL)"

_VALIDATED_INSERTS = f"""
    WITH inserts AS (SELECT DISTINCT *, {_IS_COMPLETE} AS is_complete FROM label_edits WHERE op = 'insert')
    SELECT i.*,
        CASE WHEN NOT is_complete THEN 'null_field'
             WHEN t.label IS NOT NULL THEN 'key_stored'
             WHEN edit_id > min(edit_id) OVER (PARTITION BY symbol, date, type, is_complete) THEN 'key_repeated'
        END AS reason
    FROM inserts i LEFT JOIN trade_labels t USING (symbol, date, type)
"""

LABEL_KEY_VIOLATIONS = f"SELECT edit_id, symbol, date, type, reason FROM ({_VALIDATED_INSERTS}) WHERE reason IS NOT NULL"

APPENDED_LABELS = f"""
    FROM trade_labels UNION ALL SELECT symbol, date, label, type FROM ({_VALIDATED_INSERTS}) WHERE reason IS NULL
"""

LABEL_LOOKUPS = """
    SELECT symbol, date, count(type) AS n_matches, min(type) AS type, arg_min(label, type) AS label
    FROM (SELECT DISTINCT symbol, date FROM label_edits WHERE symbol IS NOT NULL AND date IS NOT NULL)
    LEFT JOIN trade_labels USING (symbol, date)
    GROUP BY symbol, date
"""

MERGED_LABELS = f"""
    SELECT symbol, date, coalesce(edited, label) AS label, type
    FROM trade_labels FULL JOIN (
        SELECT symbol, date, type, arg_max(label, edit_id) AS edited
        FROM label_edits WHERE op = 'merge' AND {_IS_COMPLETE} GROUP BY ALL
    ) USING (symbol, date, type)
"""

MERGED_TARGETS = """
    SELECT symbol, type, coalesce(edited, status) AS status
    FROM watch_targets FULL JOIN (
        SELECT symbol, type, arg_max(status, edit_id) AS edited
        FROM target_edits WHERE symbol IS NOT NULL AND type IS NOT NULL AND status IS NOT NULL GROUP BY ALL
    ) USING (symbol, type)
"""

LABELS_AFTER_DELETES = """
    SELECT symbol, date, label, type
    FROM (SELECT *, min(type) OVER (PARTITION BY symbol, date) AS least_type FROM trade_labels) t
    WHERE NOT EXISTS (
        FROM label_edits e
        WHERE op = 'delete' AND e.symbol = t.symbol AND e.date = t.date AND coalesce(e.type, least_type) = t.type
    )
"""

REPLAYED_LABELS = f"""
    WITH RECURSIVE log AS (
        SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY edit_id NULLS FIRST) AS step
        FROM (
            SELECT *, 'insert' AS op FROM trade_labels
            UNION BY NAME
            FROM label_edits WHERE op = 'delete' OR op IN ('insert', 'merge') AND {_IS_COMPLETE}
        )
    ),
    state(symbol, date, step, held) AS (
        SELECT DISTINCT symbol, date, 0, []::STRUCT(type VARCHAR, label INT)[] FROM log
        UNION ALL
        SELECT e.symbol, e.date, e.step,
            CASE WHEN e.type IS NULL THEN held[2:]
                 WHEN op = 'delete' THEN list_filter(held, lambda h: h.type <> e.type)
                 WHEN op = 'insert' AND len(list_filter(held, lambda h: h.type = e.type)) > 0 THEN held
                 ELSE list_sort(list_filter(held, lambda h: h.type <> e.type) || [{{'type': e.type, 'label': e.label}}])
            END
        FROM state s JOIN log e ON e.symbol = s.symbol AND e.date = s.date AND e.step = s.step + 1
    ),
    final AS (SELECT symbol, date, unnest(arg_max(held, step)) AS item FROM state GROUP BY symbol, date)
    SELECT symbol, date, item.label AS label, item.type AS type FROM final
"""

LABELS_ON_RUN_DATE = f"""
    WITH label_edits AS (FROM main.label_edits WHERE edited_at::DATE <= {parse_date(RUN_DATE)}) FROM ({REPLAYED_LABELS})
"""
