"""Queries for each step of preparing training data from labels and stored features."""

from collections.abc import Callable, Sequence
from dataclasses import astuple
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from candlemill.assets import ASSET_CLASSES, STOCK, AssetClass
from candlemill.frames import create_local_df, union_by_name
from candlemill.functions.numbers import nullify_non_finite
from candlemill.jobs.training import load_scaler, store_scaler, load_training_data
from candlemill.models import datasets, splits
from candlemill.models.datasets import clean_rows, get_labelled_inputs
from candlemill.models.scaling import standardize
from candlemill.operators.feature_joins import join_labels_to_features
from candlemill.runtime import run_concurrently, materialize
from candlemill.sources.landing import LandingReader
from candlemill.sources.store import Store
from candlemill.sources.tables import ROW_KEY, TRADE_LABELS

_OUTLIER_FILTERED_CLASSES = [asset for asset in ASSET_CLASSES if asset.drops_outliers]
_IQR_BOUNDS_SCHEMA = "feature string, n bigint, q1 double, q3 double, lower_fence double, upper_fence double"


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the raw training set for all asset classes by joining labels to their stored features."""
    landing = LandingReader(spark, data_dir)
    labels = landing.read(TRADE_LABELS)
    return nullify_non_finite(
        union_by_name(
            join_labels_to_features(labels, landing.read(a.features), a)
            for a in ASSET_CLASSES
        )
    )


def iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and IQR outlier bounds for every stock and penny-coin input feature."""
    return build_per_asset_class(
        spark,
        data_dir,
        _OUTLIER_FILTERED_CLASSES,
        partial(_build_bounds_df, datasets.outlier_fences),
    )


def iqr_bounds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate :func:`iqr_bounds` in fewer passes, with a quartile rank error of at most 0.025% of the rows."""
    return build_per_asset_class(
        spark,
        data_dir,
        _OUTLIER_FILTERED_CLASSES,
        partial(_build_bounds_df, datasets.approximate_fences),
    )


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock and penny-coin training rows with features outside the IQR bounds, listing those features."""

    def find_asset_outliers(
        labels: DataFrame, features: DataFrame, asset: AssetClass
    ) -> DataFrame:
        labelled_rows = materialize(get_labelled_inputs(labels, features, asset))
        outliers = datasets.find_outliers(
            labelled_rows, datasets.outlier_fences(labelled_rows, asset.inputs)
        )
        return outliers.selectExpr(*ROW_KEY, "size(features) AS n_outlying", "features")

    return build_per_asset_class(
        spark, data_dir, _OUTLIER_FILTERED_CLASSES, find_asset_outliers
    )


def clean_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys and labels of each asset class's cleaned training rows."""
    return build_per_asset_class(spark, data_dir, ASSET_CLASSES, clean_rows).selectExpr(
        "type", *ROW_KEY, "label"
    )


def training_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five cleaned rows of each asset class by date and symbol, with three input features."""
    preview_columns = ("date", "symbol", "label", "price_change_ratio", "macd", "adx")
    return build_per_asset_class(
        spark,
        data_dir,
        ASSET_CLASSES,
        lambda *args: datasets.preview_rows(
            clean_rows(*args).selectExpr(*preview_columns)
        ),
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts and balanced class weights for each cleaned training set."""
    return build_per_asset_class(
        spark,
        data_dir,
        ASSET_CLASSES,
        lambda *args: splits.compute_class_weights(clean_rows(*args)),
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a reproducible random 80/20 split of the cleaned stock rows, stratified by label."""
    training_rows = load_training_data(
        Store.scratch(spark, data_dir), STOCK
    ).selectExpr(*ROW_KEY, "label")
    return splits.stratified_split(training_rows).drop("fold")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the cleaned stock rows to five folds, stratified by label."""
    return splits.stratified_folds(
        load_training_data(Store.scratch(spark, data_dir), STOCK).selectExpr(
            *ROW_KEY, "label"
        )
    )


def standardize_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a scaler on the cleaned stock rows, save it, and apply it to every stored stock feature row."""
    store = Store.scratch(spark, data_dir)
    store_scaler(store, STOCK)
    return standardize(
        store.read(STOCK.features).selectExpr(*ROW_KEY, *STOCK.inputs),
        load_scaler(store, STOCK),
    )


def build_per_asset_class(
    spark: SparkSession,
    data_dir: str,
    assets: Sequence[AssetClass],
    build: Callable[[DataFrame, DataFrame, AssetClass], DataFrame],
) -> DataFrame:
    """Run ``build(labels, features, asset)`` concurrently per asset class and union the results, adding ``type``."""
    landing = LandingReader(spark, data_dir)
    labels = landing.read(TRADE_LABELS)

    def build_with_type(asset: AssetClass) -> DataFrame:
        return build(labels, landing.read(asset.features), asset).selectExpr(
            f"'{asset.code}' AS type", "*"
        )

    return union_by_name(
        run_concurrently(spark, (partial(build_with_type, asset) for asset in assets))
    )


def _build_bounds_df(
    find_fences: Callable, labels: DataFrame, features: DataFrame, asset: AssetClass
) -> DataFrame:
    input_features = materialize(
        get_labelled_inputs(labels, features, asset).selectExpr(*asset.inputs)
    )
    return create_local_df(
        input_features.sparkSession,
        map(astuple, find_fences(input_features, asset.inputs)),
        _IQR_BOUNDS_SCHEMA,
    )
