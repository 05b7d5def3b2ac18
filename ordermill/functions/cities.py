"""Standardisation of user-entered city names.

The rules are written as SQL so that persistent views and DataFrames share one definition.
"""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.functions.columns import sql_string_literal

UNKNOWN_CITY = "Unknown"

# Maps known spellings (trimmed and lowercased) to canonical city names.
CITY_ALIASES: Mapping[str, str] = {
    "cario": "Cairo",
    "cairo": "Cairo",
    "northsinai": "North Sinai",
    "north  sinai": "North Sinai",
    "sinai": "North Sinai",
    "giza": "Giza",
    "gizaa": "Giza",
    "giiza": "Giza",
    "alex": "Alexandria",
    "alexandria": "Alexandria",
    "alaxandria": "Alexandria",
}

_NORMALISED_CITY_SQL = (
    f"translate(trim(city), '{ascii_uppercase}', '{ascii_lowercase}')"
)


def normalise_city_spelling() -> Column:
    """Trim spaces from `city` and lowercase A-Z, leaving other characters unchanged."""
    return F.expr(_NORMALISED_CITY_SQL)


def clean_city_sql(aliases: Mapping[str, str] = CITY_ALIASES) -> str:
    """Build SQL that maps `city` to its canonical name, or Unknown if null or unrecognised."""
    entries = ", ".join(
        sql_string_literal(text) for entry in aliases.items() for text in entry
    )
    map_sql = f"CAST(map({entries}) AS map<string, string>)"
    return f"coalesce(try_element_at({map_sql}, {_NORMALISED_CITY_SQL}), {sql_string_literal(UNKNOWN_CITY)})"


def clean_city(aliases: Mapping[str, str] = CITY_ALIASES) -> Column:
    return F.expr(clean_city_sql(aliases))
