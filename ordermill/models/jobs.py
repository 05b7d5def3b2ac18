"""Jobs that fit a model on orders before a cutoff date and apply it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.experiments.enrolment import filter_two_arm_sales
from ordermill.experiments.jobs import build_experiment_orders
from ordermill.functions.times import TimestampLike, timestamp_ntz_literal
from ordermill.job import job
from ordermill.metrics.sales import filter_purchases, get_sold_lines, summarise_orders
from ordermill.models.forecast import forecast_demand
from ordermill.models.odds import compute_odds_ratios
from ordermill.models.order_failure import (
    FailureModel,
    with_checkout_features,
    label_settled_orders,
)
from ordermill.models.recommendations import recommend_products
from ordermill.models.repeat_orders import predict_repeat_orders
from ordermill.models.segments import segment_buyers
from ordermill.models.uplift import predict_uplift
from ordermill.plans.experiment_logs import MAIN_EXPERIMENT
from ordermill.sources.extracts import Extracts
from ordermill.sources.schemas import ITEMS, ORDERS, RESTAURANTS, USERS
from ordermill.sources.warehouse import MARTS, Warehouse

TRAIN_CUTOFF = "2024-06-01"


@job
def carousel_recommendations(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    learn_before: TimestampLike = TRAIN_CUTOFF,
    slots: int = 5,
) -> DataFrame:
    """Write each buyer's top-scoring unpurchased products to the warehouse for the carousel."""
    tables = Extracts(spark, source)
    recommendations = recommend_products(
        get_sold_lines(tables[ORDERS], tables[ITEMS]), learn_before, slots
    )
    return Warehouse(spark, warehouse).replace(
        MARTS, "carousel_recommendations", recommendations
    )


@job
def multi_item_odds_model(
    spark: SparkSession, source: str, experiment: str = MAIN_EXPERIMENT
) -> DataFrame:
    """Estimate multi-item order odds ratios for treatment, platform, weekend and order history."""
    tables = Extracts(spark, source)
    return compute_odds_ratios(
        filter_two_arm_sales(build_experiment_orders(tables, experiment)),
        tables[ORDERS],
    )


@job
def carousel_uplift_model(
    spark: SparkSession,
    source: str,
    experiment: str = MAIN_EXPERIMENT,
    learn_before: TimestampLike = TRAIN_CUTOFF,
) -> DataFrame:
    """Predict the treatment's uplift in each user's probability of a multi-item order."""
    tables = Extracts(spark, source)
    order_summary = summarise_orders(tables[ORDERS], tables[ITEMS])
    sales = filter_two_arm_sales(build_experiment_orders(tables, experiment))
    return predict_uplift(tables[USERS], order_summary, sales, learn_before)


@job
def repeat_order_model(
    spark: SparkSession,
    source: str,
    learn_before: TimestampLike = TRAIN_CUTOFF,
    horizon_days: int = 30,
) -> DataFrame:
    """Predict each buyer's probability of reordering within the horizon, to identify churn risk."""
    tables = Extracts(spark, source)
    purchases = filter_purchases(tables[ORDERS])
    return predict_repeat_orders(tables[USERS], purchases, learn_before, horizon_days)


@job
def order_failure_model(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    learn_before: TimestampLike = TRAIN_CUTOFF,
    retrain: bool = True,
) -> DataFrame:
    """Train and save a cancellation and refund model, then score orders from the cutoff onward.

    If `retrain` is false, load the saved model from the warehouse instead of training.
    """
    tables = Extracts(spark, source)
    model_store = Warehouse(spark, warehouse)
    orders = with_checkout_features(
        label_settled_orders(tables[ORDERS]), tables[USERS], tables[RESTAURANTS]
    )
    is_before_cutoff = F.col("order_timestamp") < timestamp_ntz_literal(learn_before)
    train_orders = orders.where(is_before_cutoff)
    holdout_orders = orders.where(~is_before_cutoff)
    model = (
        FailureModel.train(model_store, train_orders)
        if retrain
        else FailureModel.load(model_store)
    )
    return model.score(holdout_orders).select("order_id", "failed", "probability")


@job
def buyer_segments(spark: SparkSession, source: str, segments: int = 5) -> DataFrame:
    """Cluster buyers into segments by recency, frequency and spend."""
    return segment_buyers(filter_purchases(Extracts(spark, source)[ORDERS]), segments)


@job
def demand_forecast(
    spark: SparkSession,
    source: str,
    start: TimestampLike = "2024-06-17",
    horizon_days: int = 14,
) -> DataFrame:
    """Forecast each restaurant's daily completed orders and return them alongside the actuals."""
    return forecast_demand(Extracts(spark, source)[ORDERS], start, horizon_days)
