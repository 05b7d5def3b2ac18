"""Logistic regression on column expressions, and helpers for target encoding categorical features."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.columns import ColumnOrName, as_column, zero_if_null
from ordermill.operators.partitions import spread
from ordermill.scratch import drop_materialized, materialize, materialize_table

Features = Mapping[str, Column]

# Keeps coefficients finite on small datasets and has a negligible effect on large ones.
L2_PENALTY = 1e-5

_MAX_LOG_ODDS = 15.0


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression model that scores rows with a plain column expression."""

    intercept: float
    weights: dict[str, float]
    rows_fitted: int

    def probability(self, features: Features) -> Column:
        """Return the predicted positive-class probability, always strictly between 0 and 1."""
        terms = (features[name] * weight for name, weight in self.weights.items())
        log_odds = sum(terms, F.lit(self.intercept))
        clipped = F.greatest(
            F.least(log_odds, F.lit(_MAX_LOG_ODDS)), F.lit(-_MAX_LOG_ODDS)
        )
        return 1 / (1 + F.exp(-clipped))


def fit_logistic_regression(
    df: DataFrame,
    features: Features,
    label: Column,
    ridge: float = L2_PENALTY,
    tolerance: float = 1e-4,
) -> LogisticModel:
    """Fit a logistic regression in a few passes of iteratively reweighted least squares.

    Rows with identical features are first aggregated into one weighted row. A `ridge` of 0
    disables regularisation. Empty input gives a model that always predicts 0.5.
    """
    feature_columns = [
        column.cast("double").alias(name) for name, column in features.items()
    ]
    examples = materialize_table(
        df.select(*feature_columns, label.cast("int").alias("label"))
    )
    grouped = spread(examples, list(features), examples.count()).groupBy(*features)
    weighted_rows = grouped.agg(
        F.avg("label").alias("label"), F.count("*").alias("weight")
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    weighted_rows = materialize(
        assembler.transform(weighted_rows).select("features", "label", "weight")
    )
    drop_materialized(examples)
    rows_fitted = weighted_rows.agg(F.sum("weight")).first()[0]
    if not rows_fitted:
        return LogisticModel(0.0, dict.fromkeys(features, 0.0), 0)
    model = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", regParam=ridge, tol=tolerance
    ).fit(weighted_rows)
    weights = dict(zip(features, map(float, model.coefficients)))
    return LogisticModel(model.intercept, weights, rows_fitted)


def count_outcomes(outcome: ColumnOrName) -> Column:
    """Aggregate a binary outcome into a struct of `hits` (positives) and `trials` (non-nulls)."""
    hits = F.count_if(as_column(outcome).cast("boolean"))
    return F.struct(hits.alias("hits"), F.count(outcome).alias("trials"))


def sum_outcome_counts(column: str) -> Column:
    return F.struct(
        [F.sum(f"{column}.{field}").alias(field) for field in ("hits", "trials")]
    )


def overall_rate(column: str) -> Column:
    """Aggregate outcome counts into an overall hit rate, or 0 if there are no trials."""
    return zero_if_null(
        F.try_divide(F.sum(f"{column}.hits"), F.sum(f"{column}.trials"))
    )


def smoothed_excess_rate(
    counts: ColumnOrName, base_rate: float, smoothing: float
) -> Column:
    """Return the hit rate minus `base_rate`, after adding `smoothing` pseudo-trials at `base_rate`.

    This shrinks the result towards 0 for categories with few trials or missing counts.
    """
    hits, trials = (
        zero_if_null(as_column(counts)[field]) for field in ("hits", "trials")
    )
    return (hits - base_rate * trials) / (trials + smoothing)
