"""Per-row feature attribution for model scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.numbers import literal
from candlemill.models.logistic import LogisticModel
from candlemill.models.tree import TreeModel
from candlemill.operators.salting import join_lookup
from candlemill.runtime import materialize_as_table


def compute_feature_contributions(
    model: LogisticModel | TreeModel,
    df: DataFrame,
    inputs: Sequence[str],
    predicate: str = "true",
) -> DataFrame:
    """Score ``df`` and return the rows matching ``predicate``, with a ``baseline`` and per-feature ``contributions``.

    For a logistic model, these sum to the log odds of ``probability``, and the baseline is the log odds with every
    feature at its mean. For a tree, they sum to ``probability`` itself: the baseline is the root's probability, and
    the change at each split on the decision path is attributed to the split feature.
    """
    if isinstance(model, TreeModel):
        return _compute_tree_contributions(model, df, inputs, predicate)
    term_exprs = {
        name: f"{literal(coef)} * ({name} - {literal(mean)}) / {literal(scale)}"
        for name, mean, scale, coef in model.terms
    }
    contributions = f"array({', '.join(term_exprs.get(name, '0D') for name in inputs)}) AS contributions"
    return (
        model.score(df)
        .filter(predicate)
        .selectExpr("*", f"{literal(model.intercept)} AS baseline", contributions)
    )


def _compute_tree_contributions(
    model: TreeModel, df: DataFrame, inputs: Sequence[str], predicate: str
) -> DataFrame:
    """Compute contributions once per leaf and join them back, since all rows in a leaf share a decision path."""
    scored_df = materialize_as_table(model.walk(df).filter(predicate))
    paths = (
        scored_df.select("leaf_id", "path")
        .distinct()
        .selectExpr("leaf_id", "posexplode(path) AS (step, node_id)")
    )
    change_expr = "lead(probability) OVER (PARTITION BY leaf_id ORDER BY step) - probability AS change"
    path_nodes = join_lookup(
        paths, model.nodes.select("node_id", "feature", "probability"), ["node_id"]
    )
    sum_exprs = ", ".join(f"sum(if(feature = '{name}', change, 0D))" for name in inputs)
    leaf_contributions = (
        path_nodes.selectExpr("*", change_expr)
        .groupBy("leaf_id")
        .agg(
            F.expr("min_by(probability, step) AS baseline"),
            F.expr(f"array({sum_exprs}) AS contributions"),
        )
    )
    return join_lookup(
        scored_df.drop("path"), materialize_as_table(leaf_contributions), ["leaf_id"]
    ).drop("leaf_id")
