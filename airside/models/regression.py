"""Linear and logistic regression with regularised group effects, scored as column expressions."""

import math
from collections.abc import Mapping
from typing import Literal

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, lit, when

from airside.functions.columns import zero_if_null
from airside.operators.joins import skew_safe_join
from airside.sources.scratch import cached

# Round fitted values so that results do not depend on floating-point summation order across tasks.
ROUNDING_DECIMALS = 6
RIDGE_PENALTY = 1e-5


def fit_linear(
    train_df: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    family: Literal["gaussian", "binomial"],
) -> Column:
    """Fit a generalised linear model and return its linear predictor. Null features count as 0.

    Rows with identical features are first aggregated into one weighted row. This does not change
    the fit, and with low-cardinality features it keeps the solver's input small at any data size.
    """
    features = {
        name: zero_if_null(value.cast("double")) for name, value in features.items()
    }
    weighted_df = train_df.groupBy(
        *(value.alias(name) for name, value in features.items())
    ).agg(avg(label.cast("double")).alias("label"), count("*").alias("weight"))
    with cached(weighted_df):
        intercept, coefficients = _fit_coefficients(weighted_df, list(features), family)
    terms = (
        features[name] * round(coef, ROUNDING_DECIMALS)
        for name, coef in coefficients.items()
    )
    return sum(terms, lit(round(intercept, ROUNDING_DECIMALS)))


def _fit_coefficients(
    weighted_df: DataFrame, feature_cols: list[str], family: str
) -> tuple[float, dict[str, float]]:
    stats = weighted_df.agg(
        zero_if_null(F.sum("weight")).alias("rows"),
        zero_if_null(F.sum(col("weight") * col("label"))).alias("total"),
        *((F.min(name) < F.max(name)).alias(name) for name in [*feature_cols, "label"]),
    ).first()
    varying_cols = [name for name in feature_cols if stats[name]]
    if not (varying_cols and stats["label"]):
        # Fit an intercept-only model; add-one smoothing avoids probabilities of exactly 0 or 1.
        if family == "binomial":
            return math.log((stats.total + 1) / (stats.rows - stats.total + 1)), {}
        return stats.total / max(stats.rows, 1), {}

    estimator = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=RIDGE_PENALTY
    )
    model = estimator.fit(
        VectorAssembler(inputCols=varying_cols, outputCol="features").transform(
            weighted_df
        )
    )
    return model.intercept, dict(
        zip(varying_cols, model.coefficients.toArray().tolist())
    )


def with_group_effect(
    df: DataFrame,
    train_df: DataFrame,
    group_col: str,
    residual: Column,
    information: Column,
    prior: float,
) -> DataFrame:
    """Add a ``<group_col>_effect`` column estimated from each group's training residuals.

    The effect is ``sum(residual) / (sum(information) + prior)``, so ``prior`` shrinks groups with
    few observations towards 0. A null or unseen group gets 0.
    """
    effect_col = f"{group_col}_effect"
    effect = F.round(F.sum(residual) / (F.sum(information) + prior), ROUNDING_DECIMALS)
    effects = train_df.groupBy(group_col).agg(effect.alias(effect_col))
    return skew_safe_join(df, effects, [group_col]).withColumn(
        effect_col, zero_if_null(effect_col)
    )


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def clip(value: Column, low: float, high: float) -> Column:
    """Clip ``value`` to the range ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
