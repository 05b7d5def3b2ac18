"""Reporting job that reads from a warehouse rather than from extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.times import TimestampLike
from ordermill.job import job
from ordermill.plans import marts
from ordermill.reports.standard import FACT_REPORTS
from ordermill.sources.extracts import Extracts
from ordermill.sources.warehouse import Warehouse


@job
def fact_report(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    report: str = "treatment_effect",
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
    prefix: str = "",
) -> DataFrame:
    """Run one of the seven standard reports on the fact table, optionally for a time range.

    A missing fact table is first built from `source`. An incomplete warehouse raises an error.
    """
    if report not in FACT_REPORTS:
        raise ValueError(f"The reports are {', '.join(FACT_REPORTS)}")
    store = Warehouse(spark, warehouse, prefix)
    if not marts.has_fact(store):
        marts.write_fact(store, marts.build_fact(Extracts(spark, source).operational()))
    return FACT_REPORTS[report](marts.read_fact(store, start, end))
