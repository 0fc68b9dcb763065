"""DuckDB reference queries for :mod:`candlemill.plans.datasets`, excluding randomized and approximate results."""

from candlemill.assets import PENNY_COIN, STOCK, TOP_COIN, AssetClass
from candlemill.plans.common_sql import (
    all_finite,
    union_asset_classes,
    real,
    sanitized_columns,
    union_by_name,
)


def labelled_rows_sql(asset: AssetClass) -> str:
    """Return a query for the input features of rows labelled 0 or 1."""
    return f"""
        SELECT symbol, date, label, {", ".join(asset.inputs)}
        FROM trade_labels JOIN {asset.features.name} USING (symbol, date)
        WHERE type = '{asset.code}' AND label IN (0, 1)
    """


def _with_iqr_bounds(asset: AssetClass) -> str:
    unpivot_queries = (
        f"SELECT symbol, date, '{name}' AS feature, {real(name)} AS x FROM joined"
        for name in asset.inputs
    )
    return f"""
        WITH joined AS MATERIALIZED ({labelled_rows_sql(asset)}),
        long AS ({union_by_name(unpivot_queries)}),
        fences AS (
            SELECT feature, count(x) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3,
                q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
            FROM long RIGHT JOIN (SELECT unnest({list(asset.inputs)}) AS feature) USING (feature)
            GROUP BY feature
        )
    """


def _outliers_sql(asset: AssetClass) -> str:
    return f"""
        {_with_iqr_bounds(asset)}
        SELECT symbol, date, count(*)::INT AS n_outlying, list(feature ORDER BY feature) AS features
        FROM long JOIN fences USING (feature)
        WHERE x < lower_fence OR x > upper_fence
        GROUP BY symbol, date
    """


def cleaned_rows_sql(asset: AssetClass) -> str:
    """Return a query for labelled rows whose inputs are all finite, with outliers removed except for top coins."""
    outlier_anti_join = (
        ""
        if asset is TOP_COIN
        else f"ANTI JOIN ({_outliers_sql(asset)}) USING (symbol, date)"
    )
    return f"FROM ({labelled_rows_sql(asset)}) {outlier_anti_join} WHERE {all_finite(asset.inputs)}"


def _standardize_sql(name: str) -> str:
    stddev = (
        f"(SELECT if(min({name}) = max({name}), 1, stddev_pop({name})) FROM cleaned)"
    )
    return f"({real(name)} - (SELECT favg({name}) FROM cleaned)) / {stddev} AS {name}"


TRAINING_SET = union_asset_classes(lambda asset: f"""
        SELECT label, {sanitized_columns(asset.features)}
        FROM trade_labels JOIN {asset.features.name} USING (symbol, date) WHERE type = '{asset.code}'
    """)

IQR_BOUNDS = union_asset_classes(
    lambda asset: f"{_with_iqr_bounds(asset)} FROM fences", [STOCK, PENNY_COIN]
)

OUTLIER_ROWS = union_asset_classes(_outliers_sql, [STOCK, PENNY_COIN])

CLEAN_TRAINING_ROWS = union_asset_classes(
    lambda asset: f"SELECT symbol, date, label {cleaned_rows_sql(asset)}"
)

TRAINING_PREVIEW = union_asset_classes(lambda asset: f"""
        SELECT row_number() OVER (ORDER BY date, symbol)::INT AS row_no,
            date, symbol, label, price_change_ratio, macd, adx
        {cleaned_rows_sql(asset)}
        QUALIFY row_no <= 5
    """)

CLASS_WEIGHTS = f"""
    SELECT *, n / sum(n) OVER own_type AS share, sum(n) OVER own_type / (count(*) OVER own_type * n) AS weight
    FROM (SELECT type, label, count(*) AS n FROM ({CLEAN_TRAINING_ROWS}) GROUP BY ALL)
    WINDOW own_type AS (PARTITION BY type)
"""

STANDARDIZED_INPUTS = f"""
    WITH cleaned AS MATERIALIZED ({cleaned_rows_sql(STOCK)})
    SELECT symbol, date, {", ".join(map(_standardize_sql, STOCK.inputs))} FROM stock_feature
"""
