"""DuckDB SQL equivalents of the queries in :mod:`candlemill.plans.upkeep`, using brute-force pairwise joins."""

from candlemill.assets import ASSET_CLASSES, LOGISTIC, AssetClass
from candlemill.plans.common_sql import all_finite, parse_date, union_by_name
from candlemill.plans.features_sql import features_after_backfill_sql
from candlemill.plans.landed_sql import COIN_BARS, STOCK_BARS
from candlemill.plans.predictions_sql import logistic_score_sql


def _champion_challenger_scores_sql(asset: AssetClass, model_kind: str) -> str:
    """Build a query that scores complete labelled rows with both model versions, using only rows newer than both."""
    holdout_sql = f"""
        FROM backfilled_{asset.code} JOIN trade_labels USING (symbol, date), rivals
        WHERE type = '{asset.code}' AND name = '{asset.models[model_kind]}' AND label IN (0, 1) AND {all_finite(asset.inputs)}
            AND {parse_date("date")} > made_on
    """
    if model_kind == LOGISTIC:
        return f"SELECT name, stage, symbol, date, label, {logistic_score_sql(asset)} AS score {holdout_sql}"
    return f"""
        WITH RECURSIVE visits AS (
            SELECT name, stage, symbol, date, label, [{", ".join(asset.inputs)}] AS inputs, 0 AS node_id {holdout_sql}
            UNION ALL
            SELECT v.* REPLACE (
                if(inputs[list_position({list(asset.inputs)}, feature)] <= threshold, left_id, right_id) AS node_id
            )
            FROM visits v JOIN rival_nodes USING (name, stage, node_id) WHERE feature IS NOT NULL
        )
        SELECT name, stage, symbol, date, label, probability AS score
        FROM visits LEFT JOIN rival_nodes USING (name, stage, node_id) WHERE feature IS NULL
    """


MODEL_PROMOTIONS = f"""
    WITH {", ".join(f"backfilled_{asset.code} AS MATERIALIZED ({features_after_backfill_sql(asset)})" for asset in ASSET_CLASSES)},
    contests AS (
        SELECT name, max(version) FILTER (stage = 'Production') AS production_version,
            max(version) FILTER (stage = 'Staging') AS staging_version
        FROM model_runs WHERE name IN {tuple(name for asset in ASSET_CLASSES for name in asset.models.values())}
        GROUP BY name HAVING staging_version > production_version
    ),
    rivals AS MATERIALIZED (
        SELECT name, stage, intercept, terms, nodes, (max(created_at) OVER (PARTITION BY name))::DATE AS made_on
        FROM model_runs JOIN contests USING (name) WHERE version IN (production_version, staging_version)
    ),
    rival_nodes AS MATERIALIZED (SELECT name, stage, unnest(nodes, recursive := true) FROM rivals),
    scores AS MATERIALIZED (
        {union_by_name(_champion_challenger_scores_sql(asset, model_kind) for asset in ASSET_CLASSES for model_kind in asset.models)}
    ),
    pairs AS (
        SELECT name, stage, own.symbol, own.date, own.label,
            0.5::DOUBLE + sign(own.score - other.score) * (own.label - 0.5::DOUBLE) AS worth
        FROM scores own JOIN scores other USING (name, stage) WHERE own.label != other.label
    ),
    classes AS (
        SELECT name, label, avg(production) AS production_area, avg(staging) AS staging_area,
            var_samp(staging - production) / count(*) AS variance
        FROM (
            SELECT name, label, avg(worth) FILTER (stage = 'Production') AS production,
                avg(worth) FILTER (stage = 'Staging') AS staging
            FROM pairs GROUP BY name, symbol, date, label
        )
        GROUP BY name, label
    ),
    tests AS (
        SELECT name, avg(production_area) AS production_auc, avg(staging_area) AS staging_auc,
            sqrt(sum(variance)) AS std_error
        FROM classes GROUP BY name HAVING count(variance) = 2
    )
    SELECT contests.*, (SELECT count(*) FROM scores WHERE name = contests.name AND stage = 'Staging') AS n,
        production_auc, staging_auc, std_error,
        coalesce(staging_auc > production_auc + 1.28 * std_error, false) AS promoted
    FROM contests LEFT JOIN tests USING (name)
"""

# Isotonic regression by the max-min formula: for each range start at or below a score, take the minimum positive
# rate over the ranges that contain the score. The fitted level is the maximum of those minima.
CALIBRATED_PREDICTIONS = """
    WITH scores AS (FROM prediction_result WHERE isfinite(prediction)),
    tallies AS (
        SELECT type, version, prediction, count(*) AS n, sum(label) AS ones,
            sum(count(*)) OVER along AS n_so_far, sum(sum(label)) OVER along AS ones_so_far
        FROM scores JOIN trade_labels USING (symbol, date, type) WHERE label IN (0, 1)
        GROUP BY type, version, prediction
        WINDOW along AS (PARTITION BY type, version ORDER BY prediction)
    ),
    levels AS MATERIALIZED (
        SELECT type, version, prediction, max(least_rate) AS level
        FROM (
            SELECT type, version, b.prediction,
                min((b.ones_so_far - a.ones_so_far + a.ones) / (b.n_so_far - a.n_so_far + a.n))
                    OVER (PARTITION BY type, version, a.prediction ORDER BY b.prediction DESC) AS least_rate
            FROM tallies a JOIN tallies b USING (type, version) WHERE a.prediction <= b.prediction
        )
        GROUP BY ALL
    )
    SELECT s.*,
        if(
            b.prediction > a.prediction,
            a.level + (b.level - a.level) * ((s.prediction - a.prediction) / (b.prediction - a.prediction)),
            coalesce(a.level, b.level)
        ) AS calibrated
    FROM scores s
    ASOF LEFT JOIN levels a ON a.type = s.type AND a.version = s.version AND s.prediction >= a.prediction
    ASOF LEFT JOIN levels b ON b.type = s.type AND b.version = s.version AND s.prediction <= b.prediction
"""

MISSING_BAR_RANGES = f"""
    WITH bars AS MATERIALIZED (
        SELECT '1' AS type, symbol, date FROM ({STOCK_BARS})
        UNION ALL SELECT unnest(['2', '3']), symbol, date FROM ({COIN_BARS})
    ),
    days AS (
        SELECT type, date, row_number() OVER (PARTITION BY type ORDER BY date) AS place FROM bars GROUP BY type, date
    ),
    watched AS (
        SELECT type, symbol, min(date) AS first_bar, max(date) AS last_bar
        FROM watch_targets LEFT JOIN bars USING (type, symbol) GROUP BY ALL
    ),
    missing AS (
        SELECT *, place - row_number() OVER (PARTITION BY type, symbol ORDER BY date) AS run
        FROM watched JOIN days USING (type) ANTI JOIN bars USING (type, symbol, date)
        WHERE first_bar IS NULL OR date > first_bar
    )
    SELECT type, symbol, min(date) AS first_day, max(date) AS last_day, count(DISTINCT date) AS n_days,
        min(CASE WHEN last_bar IS NULL THEN 'no_bars' WHEN last_bar > date THEN 'gap' ELSE 'stale' END) AS kind,
        count(label) AS n_labels
    FROM missing LEFT JOIN (SELECT * REPLACE ({parse_date("date")} AS date) FROM trade_labels) USING (type, symbol, date)
    GROUP BY type, symbol, run
"""
