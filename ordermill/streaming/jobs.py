"""Streaming jobs that process all available files into a live table and then stop.

Rerunning a job on the same warehouse resumes from its checkpoint. To run one continuously, call
`start` on its table instead.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.cities import CITY_ALIASES
from ordermill.job import job
from ordermill.plans.experiment_logs import MAIN_EXPERIMENT
from ordermill.sources.extracts import Extracts
from ordermill.sources.schemas import (
    ASSIGNMENTS,
    EXPOSURES,
    ITEM_CHANGES,
    ORDER_CHANGES,
    ORDERS,
    PRODUCTS,
    USER_CHANGES,
    USERS,
)
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming.changes import ChangeLog, FactLines, UserDimension
from ordermill.streaming.experiments import (
    ExposureMonitor,
    ExposureVisits,
    TreatmentEffect,
)
from ordermill.streaming.orders import DailyRevenue, RestaurantDemand


@job
def stream_change_landing(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Ingest line item changes into an append-only log, deduplicating redelivered records."""
    log = ChangeLog(Warehouse(spark, warehouse), ITEM_CHANGES)
    return log.catch_up(Extracts(spark, source).stream(ITEM_CHANGES))


@job
def stream_dim_users_upsert(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    aliases: Mapping[str, str] = CITY_ALIASES,
) -> DataFrame:
    """Clean user changes as they arrive and upsert them into the user dimension."""
    tables = Extracts(spark, source)
    dimension = UserDimension(Warehouse(spark, warehouse), tables[USERS], aliases)
    return dimension.catch_up(tables.stream(USER_CHANGES))


@job
def stream_fact_lines(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Join the order and line item feeds into a fact table, applying changes from both."""
    tables = Extracts(spark, source)
    fact_lines = FactLines(Warehouse(spark, warehouse), tables[PRODUCTS])
    return fact_lines.catch_up(
        FactLines.feed(tables.stream(ORDER_CHANGES), tables.stream(ITEM_CHANGES))
    )


@job
def stream_daily_revenue(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Update daily order counts and revenue as orders are placed, refunded, corrected or redated."""
    tables = Extracts(spark, source)
    revenue = DailyRevenue(Warehouse(spark, warehouse), tables[ORDERS])
    return revenue.catch_up(tables.stream(ORDER_CHANGES))


@job
def stream_restaurant_demand(
    spark: SparkSession, source: str, warehouse: str | None = None, min_orders: int = 3
) -> DataFrame:
    """Detect demand spikes per restaurant over one-hour sliding windows."""
    demand = RestaurantDemand(Warehouse(spark, warehouse), min_orders)
    return demand.catch_up(Extracts(spark, source).stream(ORDERS))


@job
def stream_exposure_monitor(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Count each variant's daily views, viewers and first-time viewers as experiments ramp up."""
    tables = Extracts(spark, source)
    monitor = ExposureMonitor(Warehouse(spark, warehouse), tables[ASSIGNMENTS])
    return monitor.catch_up(tables.stream(EXPOSURES))


@job
def stream_treatment_effect(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    experiment: str = MAIN_EXPERIMENT,
) -> DataFrame:
    """Update an experiment's buyers, orders and spend by variant and exposure as orders arrive."""
    tables = Extracts(spark, source)
    readout = TreatmentEffect(
        Warehouse(spark, warehouse), tables[ASSIGNMENTS], tables[EXPOSURES], experiment
    )
    return readout.catch_up(tables.stream(ORDERS))


@job
def stream_exposure_sessions(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    gap_minutes: int = 30,
) -> DataFrame:
    """Sessionize page views as they arrive, so that closely spaced views count as one visit."""
    visits = ExposureVisits(Warehouse(spark, warehouse), gap_minutes)
    return visits.catch_up(Extracts(spark, source).stream(EXPOSURES))
