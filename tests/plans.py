"""Helpers for inspecting shuffles in physical plans and capturing the plans of a job's writes."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame, DataFrameWriter

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def capture_write_plans(monkeypatch) -> list[str]:
    """Return a list that collects the physical plan of each subsequent Parquet write."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **options):
        plans.append(explain_plan(writer._df))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return plans


def shuffled_columns(*plans: str) -> set[str]:
    inputs = re.findall(r"\) Exchange\nInput .*", "\n".join(plans))
    return set(re.findall(r"(\w+)#", " ".join(inputs)))


def max_shuffle_partitions(*plans: str) -> int:
    """Return the largest partition count explicitly requested by a repartition, or 0 if none."""
    return max(
        map(int, re.findall(r"(\d+)\), REPARTITION_BY_NUM", "\n".join(plans))),
        default=0,
    )
