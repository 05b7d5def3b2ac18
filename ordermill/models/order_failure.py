"""Predict order cancellations and refunds from features available at checkout."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.columns import flag, all_not_null
from ordermill.functions.orders import is_completed, is_failed
from ordermill.metrics.sales import with_category, with_channel
from ordermill.models.logistic import (
    Features,
    LogisticModel,
    smoothed_excess_rate,
    fit_logistic_regression,
    count_outcomes,
)
from ordermill.operators.joins import skew_join, union_by_name
from ordermill.operators.partitions import spread
from ordermill.scratch import materialize_table
from ordermill.sources.warehouse import MODELS, Warehouse

# Feature names and their SQL expressions. Amounts are log-binned, about four bins per doubling.
CATEGORICAL_FEATURES = {
    "user": "user_id",
    "restaurant": "restaurant_id",
    "platform": "platform",
    "hour": "hour(order_timestamp)",
    "amount": "floor(4 * log2(greatest(total, 1)))",
    "audience": "struct(acquisition_channel, restaurant_category)",
}

# Order count at which a level's observed rate has the same weight as the base rate.
_SMOOTHING = 25

# Out-of-fold target encoding keeps an order's own outcome from leaking into its features. Each
# level stores one set of counts per held-out fold, plus a final set that includes all folds.
_NUM_FOLDS = 5

# The rates and a row of coefficients share one table, so both are replaced atomically.
_MODEL_NAME = "order_failure"


def label_settled_orders(orders: DataFrame) -> DataFrame:
    """Return timestamped orders with a known outcome, with `failed` = 1 if cancelled or refunded."""
    settled = orders.where(
        all_not_null("order_timestamp") & (is_completed() | is_failed())
    )
    return settled.withColumn("failed", flag(is_failed()))


def with_checkout_features(
    orders: DataFrame, users: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Add a level column for each of `CATEGORICAL_FEATURES`, hashed so that null is a level too."""
    enriched = with_category(with_channel(orders, users), restaurants)
    level_columns = [
        F.xxhash64(F.expr(expr)).alias(f"{name}_level")
        for name, expr in CATEGORICAL_FEATURES.items()
    ]
    return enriched.select(*orders.columns, *level_columns)


@dataclass(frozen=True)
class FailureModel:
    """Per-level failure rates for each categorical feature, and a logistic model fitted on them."""

    rates: DataFrame
    base_rate: float
    logit: LogisticModel

    @classmethod
    def train(cls, warehouse: Warehouse, orders: DataFrame) -> FailureModel:
        """Train on settled orders from `with_checkout_features` and overwrite the saved model."""
        level_columns = {name: F.col(f"{name}_level") for name in CATEGORICAL_FEATURES}
        fold = F.pmod(F.hash("order_id"), F.lit(_NUM_FOLDS)).alias("fold")
        orders = materialize_table(
            orders.select("failed", fold, *level_columns.values())
        )
        out_of_fold_counts = [
            count_outcomes(F.when(F.col("fold") != left_out, F.col("failed")))
            for left_out in range(_NUM_FOLDS + 1)
        ]
        rates = (
            spread(orders, orders.columns, orders.count())
            .withColumns(level_columns)
            .unpivot(["failed", "fold"], list(CATEGORICAL_FEATURES), "factor", "level")
            .groupBy("factor", "level")
            .agg(F.array(out_of_fold_counts).alias("failures"))
        )
        rates = materialize_table(rates, partition_by="factor")
        base_rate = orders.agg(F.avg("failed")).first()[0] or 0.0
        examples = _with_outcome_counts(orders, rates, left_out=F.col("fold"))
        logit = fit_logistic_regression(
            examples, _build_features(base_rate), F.col("failed")
        )
        coefficients = warehouse.spark.range(1, numPartitions=1).select(
            F.lit(base_rate).alias("base_rate"),
            F.lit(logit.intercept).alias("intercept"),
            F.lit(logit.rows_fitted).alias("rows_fitted"),
            *(F.lit(weight).alias(name) for name, weight in logit.weights.items()),
        )
        warehouse.replace(MODELS, _MODEL_NAME, union_by_name([rates, coefficients]))
        return cls(rates, base_rate, logit)

    @classmethod
    def load(cls, warehouse: Warehouse) -> FailureModel:
        """Load the most recently trained model from the warehouse."""
        model_table = warehouse.read(MODELS, _MODEL_NAME)
        params = model_table.where(F.isnull("factor")).first()
        weights = {
            _risk_column_name(name): params[_risk_column_name(name)]
            for name in CATEGORICAL_FEATURES
        }
        rates = model_table.where(all_not_null("factor")).select(
            "level", "failures", "factor"
        )
        return cls(
            rates,
            params.base_rate,
            LogisticModel(params.intercept, weights, params.rows_fitted),
        )

    def score(self, orders: DataFrame) -> DataFrame:
        """Add the failure `probability` to orders from `with_checkout_features`.

        Levels not seen in training fall back to the base rate.
        """
        orders_with_counts = _with_outcome_counts(
            orders, self.rates, left_out=F.lit(_NUM_FOLDS)
        )
        probability = self.logit.probability(_build_features(self.base_rate))
        return orders_with_counts.select(
            *orders.columns, probability.alias("probability")
        )


def _with_outcome_counts(
    orders: DataFrame, rates: DataFrame, left_out: Column
) -> DataFrame:
    """Add outcome counts for each of an order's feature levels, excluding the fold `left_out`."""
    for name in CATEGORICAL_FEATURES:
        level_column = f"{name}_level"
        failures_column = f"{name}_failures"
        feature_counts = rates.where(F.col("factor") == name).select(
            "level", "failures"
        )
        orders = skew_join(
            orders, feature_counts.toDF(level_column, failures_column), level_column
        )
        orders = orders.withColumn(failures_column, F.col(failures_column)[left_out])
    return orders


def _build_features(base_rate: float) -> Features:
    """Encode each feature as log(smoothed rate / base rate), which suits the log-odds scale."""
    excess_rates = {
        name: smoothed_excess_rate(f"{name}_failures", base_rate, _SMOOTHING)
        for name in CATEGORICAL_FEATURES
    }
    return {
        _risk_column_name(name): F.log1p(rate / (base_rate or 1))
        for name, rate in excess_rates.items()
    }


def _risk_column_name(feature: str) -> str:
    return f"{feature}_risk"
