"""What the treatment does to the odds of a multi-item order, other things being equal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.experiments.enrolment import TREATMENT
from ordermill.functions.columns import flag, all_not_null
from ordermill.models.logistic import fit_logistic_regression
from ordermill.operators.joins import semi_join, skew_join
from ordermill.operators.ordered import OrderedGroups, running_sum
from ordermill.scratch import materialize_table

# Friday and Saturday, as `weekday` numbers them.
WEEKEND_DAYS = (4, 5)

_USER_TIME_KEYS = ["user_id", "order_timestamp"]


def compute_odds_ratios(sales: DataFrame, all_orders: DataFrame) -> DataFrame:
    """The odds ratio of each term of an unpenalised logistic model; null without any order.

    `sales` are as `two_arm_sales` gives them. Beside the treatment, the terms are platform, weekend
    and `history`: the logarithm of one plus the user's earlier orders of any status.
    """
    sales = materialize_table(
        sales.select(*_USER_TIME_KEYS, "exp_variant", "platform", "is_multi_item")
    )
    terms = {
        "treatment": flag(F.col("exp_variant") == TREATMENT),
        "ios": flag(F.col("platform") == "ios"),
        "web": flag(F.col("platform") == "web"),
        "weekend": flag(F.weekday("order_timestamp").isin(*WEEKEND_DAYS)),
        "history": F.log1p("earlier_orders"),
    }
    examples = skew_join(
        sales,
        _prior_order_stats(semi_join(all_orders, sales, "user_id")),
        _USER_TIME_KEYS,
    )
    model = fit_logistic_regression(
        examples, terms, F.col("is_multi_item"), ridge=0.0, tolerance=1e-9
    )
    coefficients = {"intercept": model.intercept, **model.weights}
    report = [
        F.struct(
            F.lit(term).alias("term"),
            F.exp(F.lit(coefficient if model.rows_fitted else None)).alias(
                "odds_ratio"
            ),
            F.lit(model.rows_fitted).cast("long").alias("order_count"),
        )
        for term, coefficient in coefficients.items()
    ]
    return sales.sparkSession.tvf.inline(F.array(report))


def _prior_order_stats(orders: DataFrame) -> DataFrame:
    """For each user and time at which they ordered, their orders from strictly before it."""
    moments = (
        orders.where(all_not_null(*_USER_TIME_KEYS)).groupBy(_USER_TIME_KEYS).count()
    )
    histories = OrderedGroups.of(moments, ["user_id"], ["order_timestamp"])
    counted = histories.scan(so_far=running_sum("count")).rows
    return counted.select(
        *_USER_TIME_KEYS, (F.col("so_far") - F.col("count")).alias("earlier_orders")
    )
