"""Synthetic text and DataFrame helpers for the tests. No real prose is used."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CLASHING_NAMES = (
    "block component_id count digest id kept key length node offset position row score start words"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "12 34 ?!",
    "one",
    " Two  WORDS ",
    "Ünïcode\xa0ÉTÉ é İ ΣΑΣ 漢字 \U0001f600 \x00 \x1c \x85x",
]


def words(count: int, seed: int, alphabet: str = "abcdefghijklmnop") -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 6))) for _ in range(count)]


def random_text(count: int, seed: int, alphabet: str = "abcdefghijklmnop") -> str:
    return " ".join(words(count, seed, alphabet))


def replace_words(original: Sequence[str], num_edits: int, seed: int) -> list[str]:
    """Return `original` with `num_edits` random words replaced by unique placeholders."""
    positions = random.Random(seed).sample(range(len(original)), num_edits)
    return [
        f"new{seed}x{n}" if n in positions else word for n, word in enumerate(original)
    ]


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame of up to three partitions, with extra columns to catch name collisions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    data = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    extra_cols = (
        f"'extra' AS `{name}`"
        for name in CLASHING_NAMES
        if name not in arrow_schema.names
    )
    return spark.createDataFrame(data).coalesce(3).selectExpr("*", *extra_cols)


def expected_components(
    ids: Sequence[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
