"""Compare the ROC AUC of two models on the same rows (DeLong, DeLong and Clarke-Pearson, 1988).

A row's placement value is the fraction of opposite-class rows it is ranked correctly against, with ties counting as
half. The mean placement value is the AUC, and the variance of the placement differences between two models gives the
standard error of their AUC difference. Placement values come from counts per distinct score, avoiding a pairwise join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.operators.running_totals import with_running_totals
from candlemill.operators.salting import join_lookup
from candlemill.runtime import materialize_as_table


def compare_roc_auc(
    scored_df: DataFrame, keys: Sequence[str], col_a: str, col_b: str
) -> DataFrame:
    """Return each group's row count ``n``, ``<col_a>_auc``, ``<col_b>_auc`` and ``std_error`` of the AUC difference.

    ``scored_df`` must have a ``label`` of 0 or 1 and both score columns, and should be cheap to scan twice. All
    results except ``n`` are null if either class has fewer than two rows.
    """
    placements = _compute_placement_values(scored_df, keys, col_a, col_b)
    df = scored_df
    for i, name in enumerate((col_a, col_b)):
        lookup = placements.filter(f"model = {i}").selectExpr(
            *keys, f"score AS {name}", f"by_label AS {name}_placed"
        )
        df = join_lookup(df, lookup, [*keys, name])
    diff = f"{col_b}_placed[label] - {col_a}_placed[label]"
    variance = " + ".join(
        f"try_divide(var_samp({diff}) FILTER (WHERE label = {label}), count_if(label = {label}))"
        for label in (0, 1)
    )
    auc_exprs = (
        F.expr(f"avg({name}_placed[1]) FILTER (WHERE label = 1) AS {name}")
        for name in (col_a, col_b)
    )
    metrics_df = df.groupBy(*keys).agg(
        F.expr("count(1) AS n"), *auc_exprs, F.expr(f"sqrt({variance}) AS std_error")
    )
    valid_auc_exprs = (
        f"if(std_error IS NULL, null, {name}) AS {name}_auc" for name in (col_a, col_b)
    )
    return metrics_df.selectExpr(*keys, "n", *valid_auc_exprs, "std_error")


def _compute_placement_values(
    scored_df: DataFrame, keys: Sequence[str], col_a: str, col_b: str
) -> DataFrame:
    """Return the negative and positive placement values, as ``by_label``, for each ``model`` and ``score``."""
    score_counts = (
        scored_df.selectExpr(
            *keys, "label", f"posexplode(array({col_a}, {col_b})) AS (model, score)"
        )
        .groupBy(*keys, "model", "score")
        .agg(
            F.expr("count_if(label = 1) AS positives"),
            F.expr("count_if(label = 0) AS negatives"),
        )
    )
    cumulative_counts = with_running_totals(
        score_counts, [*keys, "model"], "score", ["positives", "negatives"]
    )
    positives_above = "try_divide(positives_total - positives_before - positives / 2, positives_total)"
    negatives_below = "try_divide(negatives_before + negatives / 2, negatives_total)"
    placements_expr = f"array({positives_above}, {negatives_below}) AS by_label"
    return materialize_as_table(
        cumulative_counts.selectExpr(*keys, "model", "score", placements_expr)
    )
