"""Jobs that run data quality checks on a folder of extracts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.cities import CITY_ALIASES
from ordermill.job import job
from ordermill.quality import cities, keys, orders
from ordermill.sources.extracts import Extracts
from ordermill.sources.schemas import ORDER_CHANGES, ORDERS, RESTAURANTS, USERS


@job
def foreign_key_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count null and orphaned values in each of the source's foreign keys."""
    return keys.audit_foreign_keys(Extracts(spark, source).operational())


@job
def duplicate_orders(
    spark: SparkSession, source: str, max_gap_seconds: int = 120
) -> DataFrame:
    """List likely duplicate order submissions, which would inflate counts and revenue."""
    return orders.find_duplicate_orders(
        Extracts(spark, source)[ORDERS], max_gap_seconds
    )


@job
def order_status_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Count status transitions in the order change log, with the average time since ordering."""
    extracts = Extracts(spark, source)
    return orders.status_transitions(extracts[ORDERS], extracts[ORDER_CHANGES])


@job
def city_alias_suggestions(
    spark: SparkSession, source: str, aliases: Mapping[str, str] = CITY_ALIASES
) -> DataFrame:
    """List city spellings missing from the alias mapping, each with its closest alias."""
    return cities.suggest_aliases(Extracts(spark, source)[USERS], aliases)


@job
def user_city_inference(
    spark: SparkSession, source: str, aliases: Mapping[str, str] = CITY_ALIASES
) -> DataFrame:
    """Infer unknown user cities from the restaurants those users order from."""
    extracts = Extracts(spark, source)
    return cities.infer_cities(
        extracts[USERS], extracts[ORDERS], extracts[RESTAURANTS], aliases
    )
