"""SparkSession setup for the CLI and tests. Jobs accept any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Let adaptive query execution split skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A refresh overflows the default cache of 100 generated classes, causing repeated compilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("ordermill").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
