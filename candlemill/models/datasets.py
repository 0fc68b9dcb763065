"""Build training datasets from labels and stored features."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from candlemill.assets import AssetClass
from candlemill.functions.numbers import all_finite, is_finite, literal
from candlemill.operators.feature_joins import filter_by_asset_class
from candlemill.operators.quantiles import (
    Quantiles,
    compute_exact_quantiles,
    compute_approx_quantiles,
)
from candlemill.runtime import materialize
from candlemill.sources.tables import ROW_KEY

# An outlier lies more than this many interquartile ranges outside the quartiles.
IQR_MULTIPLIER = 1.5
_QUARTILES = (0.25, 0.75)


@dataclass(frozen=True)
class IqrBounds:
    """Quartiles and Tukey fences of a feature's ``n`` finite values; None if ``n`` is 0."""

    feature: str
    n: int
    q1: float | None = None
    q3: float | None = None
    lower_fence: float | None = None
    upper_fence: float | None = None


def get_labelled_inputs(
    labels: DataFrame, features: DataFrame, asset: AssetClass
) -> DataFrame:
    """Return ``symbol``, ``date``, ``label`` and the model inputs for every feature row labelled 0 or 1."""
    binary_labels = filter_by_asset_class(labels, asset).filter("label IN (0, 1)")
    return features.join(binary_labels, ROW_KEY).selectExpr(
        *ROW_KEY, "label", *asset.inputs
    )


def outlier_fences(
    rows: DataFrame, inputs: Sequence[str], width: float = IQR_MULTIPLIER
) -> list[IqrBounds]:
    """Compute exact IQR bounds for each feature independently. Scans ``rows`` several times."""
    return _bounds_from_quartiles(
        compute_exact_quantiles(rows, inputs, _QUARTILES), width
    )


def approximate_fences(
    rows: DataFrame,
    inputs: Sequence[str],
    width: float = IQR_MULTIPLIER,
    rank_error: float = 0.00025,
) -> list[IqrBounds]:
    """Estimate IQR bounds from quartiles within ``rank_error * n`` ranks. The scan count does not grow with ``n``."""
    return _bounds_from_quartiles(
        compute_approx_quantiles(rows, inputs, _QUARTILES, rank_error), width
    )


def find_outliers(rows: DataFrame, fences: Sequence[IqrBounds]) -> DataFrame:
    """Return rows with finite inputs strictly outside their IQR bounds, listing their sorted names in ``features``."""
    predicates = {
        fence.feature: f"{is_finite(fence.feature)} AND NOT {_within_bounds_sql(fence)}"
        for fence in fences
    }
    names = ", ".join(
        f"if({predicates[name]}, '{name}', null)" for name in sorted(predicates)
    )
    return rows.filter(" OR ".join(predicates.values())).selectExpr(
        "*", f"array_compact(array({names})) AS features"
    )


def clean_rows(labels: DataFrame, features: DataFrame, asset: AssetClass) -> DataFrame:
    """Return labelled rows whose inputs are all finite, dropping outliers if the asset class requires it.

    IQR bounds are computed over all labelled rows, including incomplete ones, before any split, so there is slight
    leakage from held-out rows into the selection of training rows. The result is cheap to scan repeatedly.
    """
    return clean_training_rows(
        materialize(get_labelled_inputs(labels, features, asset)), asset
    )


def clean_training_rows(rows: DataFrame, asset: AssetClass) -> DataFrame:
    """Drop incomplete rows and, if enabled, outliers by the IQR bounds of all rows. Scans ``rows`` several times."""
    if not asset.drops_outliers:
        return rows.filter(all_finite(asset.inputs))
    return rows.filter(
        " AND ".join(
            [
                all_finite(asset.inputs),
                *map(_within_bounds_sql, outlier_fences(rows, asset.inputs)),
            ]
        )
    )


def preview_rows(rows: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first rows by date and symbol, numbered as ``row_no``. Each task keeps at most ``limit`` rows."""
    return (
        rows.orderBy("date", "symbol")
        .limit(limit)
        .selectExpr(
            "posexplode(sort_array(collect_list(struct(date, symbol, * EXCEPT (date, symbol)))))"
        )
        .selectExpr("pos + 1 AS row_no", "col.*")
    )


def _bounds_from_quartiles(
    quartiles: dict[str, Quantiles], width: float
) -> list[IqrBounds]:
    return [
        (
            IqrBounds(name, n, q1, q3, q1 - width * (q3 - q1), q3 + width * (q3 - q1))
            if n
            else IqrBounds(name, 0)
        )
        for name, (n, (q1, q3)) in quartiles.items()
    ]


def _within_bounds_sql(fence: IqrBounds) -> str:
    return f"({fence.feature} >= {literal(fence.lower_fence)} AND {fence.feature} <= {literal(fence.upper_fence)})"
