"""Join stored feature rows with labels and watchlists. Symbols and dates are matched as exact strings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.assets import MISSING_INPUT, SKIP, AssetClass
from candlemill.functions.numbers import all_finite, finite, is_finite
from candlemill.sources.tables import ROW_KEY


def filter_by_asset_class(df: DataFrame, asset: AssetClass) -> DataFrame:
    """Filter labels, targets or predictions to one asset class."""
    return df.filter(f"type = '{asset.code}'")


def find_labels_without_features(
    labels: DataFrame, features: DataFrame, asset: AssetClass
) -> DataFrame:
    """Return the asset class's labels that have no feature row yet."""
    return filter_by_asset_class(labels, asset).join(features, ROW_KEY, "left_anti")


def join_labels_to_features(
    labels: DataFrame, features: DataFrame, asset: AssetClass
) -> DataFrame:
    """Inner-join feature rows with the asset class's labels, adding ``type`` and ``label``."""
    return features.join(filter_by_asset_class(labels, asset), ROW_KEY).selectExpr(
        "type", "label", *features.columns
    )


def get_watchlist_symbols(
    targets: DataFrame, asset: AssetClass, active_only: bool = False
) -> DataFrame:
    """Return the asset class's watchlist symbols. Features are built for all of them; only active ones are scored."""
    watchlist = filter_by_asset_class(targets, asset)
    return (watchlist.filter("status = 1") if active_only else watchlist).selectExpr(
        "symbol"
    )


def prepare_scoring_rows(
    features: DataFrame,
    targets: DataFrame,
    asset: AssetClass,
    missing_policy: str | None = None,
) -> DataFrame:
    """Select the model inputs of active targets for scoring and apply the missing-value policy."""
    active_features = features.join(
        get_watchlist_symbols(targets, asset, active_only=True), "symbol", "left_semi"
    )
    return handle_missing_inputs(
        active_features.selectExpr(*ROW_KEY, *asset.inputs), asset, missing_policy
    )


def handle_missing_inputs(
    df: DataFrame, asset: AssetClass, missing_policy: str | None = None
) -> DataFrame:
    """Fill missing inputs with the sentinel value ('sentinel') or drop their rows ('skip').

    ``n_filled`` counts the filled inputs. Defaults to the asset class's missing-value policy.
    """
    passthrough_columns = [name for name in df.columns if name not in asset.inputs]
    if asset.rule_for_missing(missing_policy) == SKIP:
        return df.filter(all_finite(asset.inputs)).selectExpr(
            *passthrough_columns, "0 AS n_filled", *asset.inputs
        )
    return df.selectExpr(
        *passthrough_columns,
        " + ".join(f"if({is_finite(name)}, 0, 1)" for name in asset.inputs)
        + " AS n_filled",
        *(f"{finite(name, MISSING_INPUT)} AS {name}" for name in asset.inputs),
    )


def get_latest_rows(features: DataFrame, keys: list[str]) -> DataFrame:
    """Return the latest row by date for each key, using partial aggregation before the shuffle."""
    value_columns = [name for name in features.columns if name not in keys]
    latest_row = F.expr(f"max_by(struct({', '.join(value_columns)}), date) AS newest")
    output_columns = (
        name if name in keys else f"newest.{name}" for name in features.columns
    )
    return features.groupBy(*keys).agg(latest_row).selectExpr(*output_columns)
