"""Monthly feature drift relative to a model's training data."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.numbers import constant_literal, finite
from candlemill.models.scaling import fit_scaler

# Bin edges are 2 ** _STEPS - 1 baseline quantiles, each with a relative rank error of at most _RANK_ERROR. Less than
# 0.006 of the baseline therefore lies between adjacent edges, which bounds the error of the KS statistic.
_STEPS = 8
_RANK_ERROR = 0.001


def compute_monthly_drift(
    baseline: DataFrame, live: DataFrame, inputs: Sequence[str]
) -> DataFrame:
    """Compare finite ``live`` values with the complete ``baseline``, returning one row per ``month`` and ``feature``.

    ``mean_shift`` is in baseline standard deviations, and ``distance`` is the Kolmogorov-Smirnov statistic; both are
    null if either side has no values. The live rows are scanned once, and only their histograms are shuffled.
    """
    probabilities = (np.arange(1, 2**_STEPS) / 2**_STEPS).tolist()
    bin_edges = [
        sorted(set(values))
        for values in baseline.approxQuantile(list(inputs), probabilities, _RANK_ERROR)
    ]
    scalers = constant_literal(
        [scale[1:] for scale in fit_scaler(baseline, inputs)], "array<array<double>>"
    )
    counts = np.zeros((len(inputs), 2 ** (_STEPS + 1) + 1), np.int64)
    for column, bin_id, n in (
        _assign_bins(baseline, inputs, bin_edges)
        .groupBy("column", "cell")
        .count()
        .collect()
    ):
        counts[column, bin_id + 1] = n
    cum_counts = f"{constant_literal(counts.cumsum(axis=1).tolist(), 'array<array<bigint>>')}[column]"
    total = counts[0].sum()

    histograms = (
        _assign_bins(live, inputs, bin_edges)
        .groupBy("month", "column", "cell")
        .agg(
            F.expr("count(1) AS n"),
            F.expr("count(value) AS known"),
            F.expr("sum(value) AS total"),
        )
    )
    window = "PARTITION BY month, column"
    live_cum_count = f"sum(known) OVER ({window} ORDER BY cell)"
    live_total = f"sum(known) OVER ({window})"
    cdf_diffs = (
        f"abs(try_divide({live_count}, {live_total}) - try_divide({cum_counts}[{edge}], {total}))"
        for live_count, edge in (
            (f"{live_cum_count} - known", "cell"),
            (live_cum_count, "cell + 1"),
        )
    )
    return (
        histograms.selectExpr("*", f"greatest({', '.join(cdf_diffs)}) AS gap")
        .groupBy("month", "column")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(n - known) AS n_missing"),
            F.expr("try_divide(sum(total), sum(known)) AS mean"),
            F.expr("max(gap) AS distance"),
        )
        .selectExpr(
            "month",
            f"array({', '.join(map(repr, inputs))})[column] AS feature",
            "n_rows",
            "n_missing",
            f"(mean - {scalers}[column][0]) / {scalers}[column][1] AS mean_shift",
            "distance",
        )
    )


def _assign_bins(
    df: DataFrame, inputs: Sequence[str], bin_edges: list[list[float]]
) -> DataFrame:
    """Return one row per value with its bin as ``cell``: odd on an edge, even between edges, and null if missing."""
    column_edges = f"{constant_literal(bin_edges, 'array<array<double>>')}[column]"
    unpivot_expr = (
        f"posexplode(array({', '.join(map(finite, inputs))})) AS (column, value)"
    )
    binned_df = df.selectExpr("left(date, 6) AS month", unpivot_expr, "0 AS cuts_below")
    for step in (2**power for power in reversed(range(_STEPS))):
        search_expr = f"cuts_below + if(get({column_edges}, cuts_below + {step - 1}) < value, {step}, 0) AS cuts_below"
        binned_df = binned_df.selectExpr("month", "column", "value", search_expr)
    bin_expr = f"if(value IS NULL, null, 2 * cuts_below + int(get({column_edges}, cuts_below) <=> value)) AS cell"
    return binned_df.selectExpr("month", "column", "value", bin_expr)
