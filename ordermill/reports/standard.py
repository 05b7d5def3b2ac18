"""Standard reports as functions of the denormalised fact table, which needs no further joins."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from ordermill.experiments import readout
from ordermill.experiments.enrolment import filter_enrolled
from ordermill.metrics import buyers, products, revenue
from ordermill.metrics.sales import completed, summarise_fact

_READOUT_COLUMNS = (
    "user_id",
    "status",
    "order_revenue",
    "exp_variant",
    "is_exp_exposed",
)

FACT_REPORTS: Mapping[str, Callable[[DataFrame], DataFrame]] = {
    "daily_revenue": lambda fact: revenue.daily_revenue(
        summarise_fact(fact, "status", "order_timestamp")
    ),
    "top_products": lambda fact: products.get_top_products(completed(fact)),
    "cross_sell_rate": lambda fact: products.cross_sell_rate(
        summarise_fact(fact, "status")
    ),
    "user_summary": lambda fact: buyers.summarise_users(completed(fact)),
    "assignment_split": lambda fact: readout.compute_assignment_split(
        filter_enrolled(fact)
    ),
    "exposure_rate": lambda fact: readout.compute_exposure_rate(filter_enrolled(fact)),
    "treatment_effect": lambda fact: readout.treatment_effect(
        readout.aggregate_user_metrics(
            summarise_fact(filter_enrolled(fact), *_READOUT_COLUMNS)
        )
    ),
}
