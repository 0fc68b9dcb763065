"""Feature attribution reports for signals and for the corrections that raised or withdrew them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.assets import (
    LOGISTIC,
    MISSING_INPUT,
    STOCK,
    AssetClass,
    get_asset_class,
)
from candlemill.frames import create_local_df, union_by_name
from candlemill.functions.numbers import literal
from candlemill.jobs.prediction import load_model, read_dates
from candlemill.jobs.revisions import signal_turns
from candlemill.models.attribution import compute_feature_contributions
from candlemill.models.registry import PRODUCTION, Model, get_version
from candlemill.operators.feature_joins import prepare_scoring_rows
from candlemill.operators.signals import SIGNAL_THRESHOLD, is_signal
from candlemill.runtime import materialize
from candlemill.sources.store import Store
from candlemill.sources.tables import ROW_KEY, WATCH_TARGETS

_MISSING_INPUT_LITERAL = literal(MISSING_INPUT)
_CORRECTION_SCHEMA = (
    "revision bigint, symbol string, date string, change string, previous double, prediction double, cause string,"
    " feature string, previous_value double, value double, shift double"
)


def explain_signals(
    store: Store,
    asset: AssetClass | str,
    dates: Sequence[str] | None = None,
    model: str = LOGISTIC,
    stage: str = PRODUCTION,
    threshold: float = SIGNAL_THRESHOLD,
    missing: str | None = None,
) -> DataFrame:
    """Compute per-feature contributions for each signal from a stage's current model.

    Rescores the stored features of active targets on the given YYYYMMDD dates, or on all dates by default. Returns
    one row per signal and feature, ranked by descending ``contribution`` and then by name; see
    :func:`~candlemill.models.attribution.compute_feature_contributions` for the units. ``value`` is null where the
    missing-input sentinel was used. Nothing is written to the store.
    """
    asset = get_asset_class(asset)
    model_version = load_model(store, asset, model, stage)
    features = (
        store.read(asset.features)
        if dates is None
        else read_dates(store, asset.features, dates)
    )
    scoring_df = prepare_scoring_rows(
        features, store.read(WATCH_TARGETS), asset, missing
    )
    contribution_structs = ", ".join(
        f"struct(-contributions[{index}] AS against, '{name}' AS feature, {name} AS value)"
        for index, name in enumerate(asset.inputs)
    )
    return (
        compute_feature_contributions(
            model_version.model,
            scoring_df,
            asset.inputs,
            is_signal(threshold, "probability"),
        )
        .selectExpr(
            *ROW_KEY,
            "probability",
            "baseline",
            f"posexplode(sort_array(array({contribution_structs}))) AS (place, part)",
        )
        .selectExpr(
            *ROW_KEY,
            "place + 1 AS rank",
            "part.feature",
            f"nullif(part.value, {_MISSING_INPUT_LITERAL}) AS value",
            "-part.against AS contribution",
            "baseline",
            "probability AS prediction",
            f"'{model_version.name}' AS name",
            f"{model_version.version}L AS version",
        )
    )


def explain_corrections(
    store: Store,
    first: str,
    last: str,
    since: int = 0,
    threshold: float = SIGNAL_THRESHOLD,
) -> DataFrame:
    """Explain why each correction after revision ``since`` raised or withdrew a stock signal in the date range.

    ``cause`` is 'first_score' if the stock had no previous score for that date, as with a late-arriving bar. It is
    'model' if the correction's model would also have flipped the signal on the previous inputs, and 'inputs'
    otherwise. It is null if the previous score was logged without its inputs.

    If any inputs changed, ``feature`` is the one among them whose contribution under the correction's model changed
    most in the direction of the flip, and ``shift`` is that change.
    """
    corrections = materialize(
        signal_turns(store, first, last, since, threshold).filter("is_correction")
    )
    comparable_df = corrections.filter("previous_inputs IS NOT NULL")
    incomparable_df = corrections.filter("previous_inputs IS NULL")
    explanations = [
        incomparable_df.selectExpr(
            "*", "if(previous IS NULL, 'first_score', null) AS cause"
        )
    ]
    for name, version in (
        comparable_df.select("model_name", "model_version").distinct().collect()
    ):
        version_df = comparable_df.filter(
            (F.col("model_name") == name) & (F.col("model_version") == version)
        )
        explanations.append(
            _attribute_signal_changes(
                get_version(store, name, version).model, version_df, threshold
            )
        )
    empty_report = create_local_df(store.spark, [], _CORRECTION_SCHEMA)
    return union_by_name([empty_report, *explanations]).select(empty_report.columns)


def _attribute_signal_changes(
    model: Model, signal_changes: DataFrame, threshold: float
) -> DataFrame:
    """Attribute each signal change by scoring its previous and current inputs within the same row."""

    def score_inputs(df: DataFrame, inputs_col: str) -> DataFrame:
        feature_exprs = (
            f"{inputs_col}[{index}] AS {name}"
            for index, name in enumerate(STOCK.inputs)
        )
        return compute_feature_contributions(
            model, df.selectExpr("*", *feature_exprs), STOCK.inputs
        )

    cause_expr = f"if({is_signal(threshold, 'probability')} = {is_signal(threshold)}, 'model', 'inputs') AS cause"
    previous_df = score_inputs(signal_changes, "previous_inputs").selectExpr(
        *signal_changes.columns, cause_expr, "contributions AS earlier"
    )
    shifts_expr = "transform(contributions, (now, i) -> if(inputs[i] != previous_inputs[i], now - earlier[i], null))"
    return (
        score_inputs(previous_df, "inputs")
        .selectExpr(*previous_df.columns, f"{shifts_expr} AS shifts")
        .selectExpr(
            "*", "if(change = 'raised', array_max(shifts), array_min(shifts)) AS shift"
        )
        .selectExpr("*", "int(array_position(shifts, shift)) - 1 AS place")
        .selectExpr(
            "*",
            f"get(array({', '.join(map(repr, STOCK.inputs))}), place) AS feature",
            f"nullif(get(previous_inputs, place), {_MISSING_INPUT_LITERAL}) AS previous_value",
            f"nullif(get(inputs, place), {_MISSING_INPUT_LITERAL}) AS value",
        )
    )
