"""Fitted logistic regression models and scoring with native column expressions."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from candlemill.functions.numbers import constant_literal, literal

_MODEL_PARAMS_SCHEMA = "intercept: double, terms: array<array<double>>"


class Term(NamedTuple):
    """A feature's scaling parameters and the coefficient of its standardized value."""

    feature: str
    mean: float
    scale: float
    coef: float


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression model and the scaler used to train it."""

    intercept: float
    terms: tuple[Term, ...]

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``probability`` column with the predicted probability of label 1."""
        terms = [(term.feature, *map(literal, term[1:])) for term in self.terms]
        return df.selectExpr(
            "*", f"{_probability_sql(literal(self.intercept), terms)} AS probability"
        )


def score_versions(
    df: DataFrame, models: dict[int, LogisticModel | None], inputs: Sequence[str]
) -> DataFrame:
    """Return each row once per model, with its ``version`` and ``probability``. Uses one scan and no join.

    Versions without a model get a null probability.
    """
    versions = [
        {"version": version, **(_get_model_params(model, inputs) if model else {})}
        for version, model in models.items()
    ]
    lookup = constant_literal(
        versions, f"array<struct<version: bigint, {_MODEL_PARAMS_SCHEMA}>>"
    )
    with_params_df = df.selectExpr("*", f"inline({lookup})")
    return with_params_df.selectExpr(
        *df.columns, "version", f"{_probability_from_params_sql(inputs)} AS probability"
    )


def score_by_key(
    df: DataFrame, key: str, models: dict[str, LogisticModel], inputs: Sequence[str]
) -> DataFrame:
    """Add ``probability`` from the model for each ``key``, dropping rows without a model. Uses one scan and no join."""
    params_by_key = {
        name: [_get_model_params(model, inputs)] for name, model in models.items()
    }
    lookup = constant_literal(
        params_by_key, f"map<string, array<struct<{_MODEL_PARAMS_SCHEMA}>>>"
    )
    with_params_df = df.selectExpr("*", f"inline({lookup}[{key}])")
    return with_params_df.selectExpr(
        *df.columns, f"{_probability_from_params_sql(inputs)} AS probability"
    )


def _get_model_params(model: LogisticModel, inputs: Sequence[str]) -> dict:
    params_by_feature = {term.feature: term[1:] for term in model.terms}
    return {
        "intercept": model.intercept,
        "terms": [params_by_feature.get(name, (0, 1, 0)) for name in inputs],
    }


def _probability_from_params_sql(inputs: Sequence[str]) -> str:
    terms = [
        (name, *(f"terms[{i}][{j}]" for j in range(3))) for i, name in enumerate(inputs)
    ]
    return _probability_sql("intercept", terms)


def _probability_sql(intercept: str, terms: Sequence[tuple[str, str, str, str]]) -> str:
    weighted_sum = " + ".join(
        f"{coef} * ({value} - {mean}) / {scale}" for value, mean, scale, coef in terms
    )
    return f"1 / (1 + exp(-({intercept} + ({weighted_sum}))))"
