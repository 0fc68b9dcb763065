"""DuckDB SQL equivalents of the deterministic, exact queries in :mod:`candlemill.plans.evaluation`."""

from candlemill.assets import ASSET_CLASSES, DECISION_TREE, LOGISTIC, STOCK, AssetClass
from candlemill.plans.common_sql import IS_SIGNAL, all_finite, parse_date, union_by_name
from candlemill.plans.datasets_sql import cleaned_rows_sql, labelled_rows_sql
from candlemill.plans.predictions_sql import (
    current_model_sql,
    logistic_score_sql,
    scoring_rows_sql,
    with_tree_visits,
)

_LOGISTIC_RUNS = f"(FROM model_runs WHERE name IN {tuple(asset.models[LOGISTIC] for asset in ASSET_CLASSES)})"

_VERSION_SCORES = union_by_name(f"""
    SELECT name, version, label, {logistic_score_sql(asset)} AS score, if(score > 0.5, 1, 0) AS predicted
    FROM ({labelled_rows_sql(asset)}), model_runs
    WHERE name = '{asset.models[LOGISTIC]}' AND {all_finite(asset.inputs)}
    """ for asset in ASSET_CLASSES)


def _roc_auc_sql(scores_sql: str, group_keys: str) -> str:
    """Build a query for ROC AUC per group, using the Mann-Whitney statistic with average ranks for ties."""
    return f"""
        SELECT {group_keys}, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
            (sum(mean_rank) FILTER (label = 1) - n_positive * (n_positive + 1) / 2)
                / nullif(n_positive * n_negative, 0) AS roc_auc
        FROM (
            SELECT *, rank() OVER (PARTITION BY {group_keys} ORDER BY score)
                + (count(*) OVER (PARTITION BY {group_keys}, score) - 1) / 2 AS mean_rank
            FROM ({scores_sql})
        )
        GROUP BY {group_keys}
    """


CONFUSION_MATRICES = f"""
    SELECT name, stage, version, label, predicted, count(s.name) AS n
    FROM (
        FROM (
            SELECT name, stage, max(version) AS version
            FROM {_LOGISTIC_RUNS} WHERE stage IN ('Production', 'Staging') GROUP BY ALL
        ), (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(label, predicted)
    )
    LEFT JOIN ({_VERSION_SCORES}) s USING (name, version, label, predicted)
    GROUP BY ALL
"""

CLASSIFICATION_METRICS = f"""
    SELECT name, version, count(label) AS n,
        coalesce(avg((label = predicted)::INT), 0) AS accuracy,
        coalesce(avg(label) FILTER (predicted = 1), 0) AS "precision",
        coalesce(avg(predicted) FILTER (label = 1), 0) AS recall,
        coalesce(2 * sum(label * predicted) / nullif(sum(label + predicted), 0), 0) AS f1
    FROM {_LOGISTIC_RUNS} LEFT JOIN ({_VERSION_SCORES}) USING (name, version)
    GROUP BY name, version
"""

EXACT_VERSION_ROC_AUC = _roc_auc_sql(_VERSION_SCORES, "name, version")

PREDICTION_ROC_AUC = _roc_auc_sql(
    """
    SELECT *, prediction AS score FROM prediction_result JOIN trade_labels USING (symbol, date, type)
    WHERE isfinite(prediction) AND label IN (0, 1)
    """,
    "type, version",
)

SIGNAL_HIT_RATES = f"""
    SELECT type, version, left(date, 6) AS month, count(*) AS n_predictions, count(*) FILTER ({IS_SIGNAL}) AS n_signals,
        count(label) FILTER ({IS_SIGNAL}) AS n_judged, count(*) FILTER ({IS_SIGNAL} AND label = 1) AS n_hits,
        n_hits / nullif(n_judged, 0) AS hit_rate, avg(label) AS base_rate
    FROM prediction_result LEFT JOIN (FROM trade_labels WHERE label IN (0, 1)) USING (symbol, date, type)
    WHERE isfinite(prediction) AND {parse_date("date")} IS NOT NULL
    GROUP BY type, version, month
"""

TREE_SCORES = f"""
    {with_tree_visits(f"FROM stock_feature WHERE {all_finite(STOCK.inputs)}")}
    SELECT symbol, date, node_id AS leaf_id, probability, (probability > 0.5)::INT AS predicted
    FROM visits JOIN nodes USING (node_id)
    WHERE feature IS NULL
"""

_WEIGHTED_ROWS = f"SELECT *, count(*) OVER () / (2 * count(*) OVER (PARTITION BY label)) AS w {cleaned_rows_sql(STOCK)}"

TREE_IMPORTANCE = f"""
    {with_tree_visits(_WEIGHTED_ROWS)},
    costs AS (
        SELECT node_id, coalesce(2 * sum(w * label) * sum(w * (1 - label)) / sum(w), 0) AS cost
        FROM nodes LEFT JOIN visits USING (node_id) GROUP BY node_id
    ),
    gains AS (
        SELECT feature, own.cost - l.cost - r.cost AS gain
        FROM nodes n JOIN costs own USING (node_id)
        JOIN costs l ON l.node_id = left_id JOIN costs r ON r.node_id = right_id
    )
    SELECT feature, count(gain) AS n_splits, coalesce(sum(gain) / nullif(sum(sum(gain)) OVER (), 0), 0) AS importance
    FROM (SELECT unnest({list(STOCK.inputs)}) AS feature) LEFT JOIN gains USING (feature)
    GROUP BY feature
"""


def _unpivot_inputs_sql(asset: AssetClass) -> str:
    return f"unnest({list(asset.inputs)}) AS feature, unnest([{', '.join(asset.inputs)}]) AS value"


_LOGISTIC_CONTRIBUTIONS = union_by_name(f"""
    SELECT * EXCLUDE (terms, t), t.coef * (value - t.mean) / t.scale AS contribution
    FROM (
        SELECT symbol, date, name, version, terms, intercept AS baseline, {logistic_score_sql(asset)} AS prediction,
            {_unpivot_inputs_sql(asset)}
        FROM ({scoring_rows_sql(asset, f"FROM {asset.features.name}")}),
            ({current_model_sql(asset.models[LOGISTIC], "Production")})
    ), unnest(terms) own(t)
    WHERE t.feature = feature
    """ for asset in ASSET_CLASSES)

_TREE_CONTRIBUTIONS = f"""
    {with_tree_visits(scoring_rows_sql(STOCK, "FROM stock_feature"))},
    changes AS (
        SELECT symbol, date, parent.feature, sum(child.probability - parent.probability) AS change
        FROM visits JOIN nodes child USING (node_id)
        JOIN nodes parent ON child.node_id IN (parent.left_id, parent.right_id)
        GROUP BY ALL
    )
    SELECT ends.*, coalesce(change, 0) AS contribution, (SELECT probability FROM nodes WHERE node_id = 0) AS baseline,
        name, version
    FROM (
        SELECT symbol, date, probability AS prediction, {_unpivot_inputs_sql(STOCK)}
        FROM visits JOIN nodes USING (node_id) WHERE nodes.feature IS NULL
    ) ends LEFT JOIN changes USING (symbol, date, feature), ({current_model_sql(STOCK.models[DECISION_TREE], "Production")})
"""

SIGNAL_CONTRIBUTIONS = f"""
    SELECT symbol, date,
        row_number() OVER (PARTITION BY name, symbol, date ORDER BY contribution DESC, feature)::INT AS rank,
        feature, nullif(value, -1e11) AS value, contribution, baseline, prediction, name, version
    FROM ({union_by_name([_LOGISTIC_CONTRIBUTIONS, _TREE_CONTRIBUTIONS])})
    WHERE {IS_SIGNAL}
"""
