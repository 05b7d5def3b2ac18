"""Parse the JSON Lines export of orders, which is subject to schema drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.sources.schemas import ID, MONEY, ORDERS, TIME

ACCEPTED = "ok"
MALFORMED = "malformed"

# JSON keys from newer app releases, used as a fallback when a column is missing or null.
RENAMED_KEYS = {"total": "order_total"}

# Valid formats for each type. A cast alone would also accept '1e2', ' 7 ' or a bare date.
_WHOLE_NUMBER = r"-?\d+"
_TYPE_PATTERNS = {
    ID: _WHOLE_NUMBER,
    "int": _WHOLE_NUMBER,
    MONEY: r"-?\d{1,8}(\.\d{1,2})?",
    TIME: r"(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d",
}

# Captures the text up to the next number outside a JSON string, then the number unless it is a key.
_NEXT_NUMBER = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"((?>-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?))(?!\s*:)"
)
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def conform_export(lines: DataFrame) -> DataFrame:
    """Add an `outcome` and the eight typed order columns to each line. Bad records never raise.

    The outcome is 'malformed' if the payload is not exactly one JSON object. Otherwise it is the
    name of the first missing, null or invalid column, or 'ok' if there is none. The order columns
    are null unless the outcome is 'ok'.
    """
    parsed = lines.withColumn(
        "fields", _parse_json_fields(F.col("payload"))
    ).withColumns(
        {
            name: _cast_if_valid(_field_text(name), dtype)
            for name, dtype in ORDERS.columns.items()
        }
    )
    outcome = F.coalesce(
        F.when(F.col("fields").isNull(), MALFORMED),
        *(F.when(F.col(name).isNull(), name) for name in ORDERS.columns),
        F.lit(ACCEPTED),
    )
    is_accepted = F.col("outcome") == ACCEPTED
    order_columns = [
        F.when(is_accepted, F.col(name)).alias(name) for name in ORDERS.columns
    ]
    return parsed.withColumn("outcome", outcome).select(
        *lines.columns, "outcome", *order_columns
    )


def _parse_json_fields(payload: Column) -> Column:
    """Parse the known fields as raw strings, or return null if the payload is not one JSON object.

    Spark's parser normalises numbers (12.500 becomes 12.5), so they are quoted first. It also
    ignores trailing content after the first value, so the payload is parsed as the first of two
    array elements: the sentinel second element is reached only if there is no trailing content.
    """
    fields_ddl = ", ".join(
        f"{key}: string" for key in [*ORDERS.columns, *RENAMED_KEYS.values()]
    )
    quoted = F.regexp_replace(payload, _NEXT_NUMBER, '$1"$2"')
    objects = F.from_json(
        F.concat(F.lit("["), quoted, F.lit(",{}]")),
        f"array<struct<{fields_ddl}>>",
        _STRICT_JSON,
    )
    is_single_value = (
        F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1
    )
    return F.when(is_single_value, F.try_element_at(objects, F.lit(-2)))


def _field_text(name: str) -> Column:
    text = F.col("fields")[name]
    if ORDERS.columns[name] == "string":
        # Read nested objects and arrays from the original payload so their numbers stay unquoted.
        original_text = F.from_json("payload", f"{name} string", _STRICT_JSON)[name]
        return F.when(text.rlike(r"\A[\[{]"), original_text).otherwise(text)
    return (
        F.coalesce(text, F.col("fields")[RENAMED_KEYS[name]])
        if name in RENAMED_KEYS
        else text
    )


def _cast_if_valid(text: Column, dtype: str) -> Column:
    if dtype not in _TYPE_PATTERNS:
        return text
    return F.when(text.rlike(rf"\A{_TYPE_PATTERNS[dtype]}\z"), text.try_cast(dtype))
