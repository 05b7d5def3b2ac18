"""Apply user-defined SQL model files on top of the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import suppress
from pathlib import Path

from py4j.java_gateway import JavaObject
from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators.joins import union_by_name
from ordermill.sources.warehouse import MARTS, RAW, STAGING, Warehouse, empty_dataframe

logger = logging.getLogger(__name__)

EXAMPLE_MODELS = Path(__file__).parent / "example_models"


class ModelError(RuntimeError):
    """Raised when a model file fails. Earlier files stay applied and later files are not run."""

    def __init__(self, file: Path, cause: Exception):
        super().__init__(f"Model {file.name} failed: {cause}")
        self.file = file


def apply_models(warehouse: Warehouse, folder: str | Path) -> list[str]:
    """Run the `.sql` files in `folder` in filename order and return their names.

    A file may contain any number of Spark SQL statements. `${raw}`, `${staging}` and `${marts}`
    are replaced with the warehouse's database names, and `${root}` with its location. A file with
    a standalone query is rejected, because Spark would collect all of its rows to the driver.
    """
    files = sorted(path for path in Path(folder).iterdir() if path.suffix == ".sql")
    substitutions = {"root": warehouse.root}
    for layer in (RAW, STAGING, MARTS):
        warehouse.claim_names(layer)
        substitutions[layer] = warehouse.database(layer)
    for file in files:
        statements = file.read_text(encoding="utf-8-sig")
        for name, value in substitutions.items():
            statements = statements.replace(f"${{{name}}}", value)
        try:
            _run_script(warehouse.spark, statements)
        except Exception as error:
            raise ModelError(file, error) from error
        logger.info("Applied the model %s", file.name)
    return [file.name for file in files]


def count_model_rows(warehouse: Warehouse) -> DataFrame:
    """Return the row count of every table and view in the staging and marts layers."""
    spark = warehouse.spark
    counts = [
        spark.table(warehouse.sql_name(layer, relation.name)).select(
            F.lit(layer).alias("layer"),
            F.lit(relation.name).alias("relation_name"),
            F.lit("view" if relation.tableType == "VIEW" else "table").alias("kind"),
            F.count("*").alias("row_count"),
        )
        for layer in (STAGING, MARTS)
        for relation in spark.catalog.listTables(warehouse.database(layer))
        if not relation.isTemporary
    ]
    schema = "layer string, relation_name string, kind string, row_count bigint"
    return union_by_name([empty_dataframe(spark, schema), *counts])


def _run_script(spark: SparkSession, statements: str) -> None:
    """Run `statements` as a single SQL script, leaving statement splitting to Spark's parser."""
    parser = spark._jsparkSession.sessionState().sqlParser()
    script = f"BEGIN {statements}\nEND"
    try:
        plan = parser.parsePlan(script)
    except ParseException:
        # A SQL script requires a trailing semicolon, which a model file may omit.
        script = f"BEGIN {statements}\n; END"
        plan = parser.parsePlan(script)
    for statement in _iter_statements(plan):
        with suppress(ParseException):
            parser.parseQuery(statement)
            raise ValueError(f"this query stores nothing: {statement}")
    spark.sql(script)


def _iter_statements(plan: JavaObject) -> Iterator[str]:
    if plan.nodeName() == "SingleStatement":
        yield plan.getText()
    else:
        for index in range(plan.children().size()):
            yield from _iter_statements(plan.children().apply(index))
