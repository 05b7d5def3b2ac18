from __future__ import annotations

import math
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from ordermill.functions.cities import CITY_ALIASES, clean_city
from ordermill.functions.money import rounded_ratio
from ordermill.functions.stats import pooled_z, sample_variance, two_sided_p
from ordermill.functions.times import month_key, seconds_between, timestamp_ntz_literal


@pytest.mark.parametrize("places", [2, 4])
def test_rounded_ratio_uses_exact_half_even_rounding(spark, places):
    cents = [*range(-60, 61), 3025, 1005, 267_500_000_000_001]
    pairs = [
        (Decimal(numerator) / 100, denominator)
        for numerator in cents
        for denominator in (1, 2, -2, 3, 8, 200)
    ]
    df = spark.createDataFrame(pairs, "top decimal(31,2), bottom bigint")
    for numerator, denominator, actual in df.select(
        "*", rounded_ratio("top", "bottom", places)
    ).collect():
        assert actual == pytest.approx(
            float(round(Fraction(numerator) / denominator, places)), rel=1e-15, abs=0
        )


def test_division_by_zero_returns_null(spark):
    assert spark.range(1).select(rounded_ratio(F.lit(5), "id")).first()[0] is None


def test_clean_city_normalises_only_known_aliases(spark):
    expected = {
        "  CARIO ": "Cairo",
        "North  Sinai": "North Sinai",
        "North Sinai": "Unknown",
        "Cairo\t": "Unknown",
        " Giza": "Unknown",
        "GİZA": "Unknown",
        "": "Unknown",
        None: "Unknown",
    }
    cities_df = spark.createDataFrame([(city,) for city in expected], "city string")
    assert dict(cities_df.select("city", clean_city()).collect()) == expected


@pytest.mark.parametrize(
    ("aliases", "expected"),
    [({**CITY_ALIASES, "o'hara\\": "O'Hara"}, "O'Hara"), ({}, "Unknown")],
)
def test_clean_city_accepts_custom_aliases(spark, aliases, expected):
    city_df = spark.range(1).select(F.lit("O'HARA\\").alias("city"))
    assert city_df.select(clean_city(aliases)).first()[0] == expected


def test_two_sided_p_matches_erfc(spark):
    z_scores_df = spark.range(-120, 121).select((F.col("id") / 10).alias("z"))
    for z, p in z_scores_df.select("z", two_sided_p(F.col("z"))).collect():
        assert p == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), abs=1e-13)
    assert (
        spark.range(1).select(two_sided_p(F.lit(None).cast("double"))).first()[0]
        is None
    )


def test_pooled_z_of_known_rates(spark):
    z = pooled_z(*map(F.lit, (0.8001, 853, 0.3538, 822)))
    zero_variance_z = pooled_z(*map(F.lit, (1.0, 3, 1.0, 7)))
    assert tuple(spark.range(1).select(z, zero_variance_z).first()) == (
        pytest.approx(18.507, 1e-4),
        None,
    )


def test_constant_values_have_exactly_zero_variance(spark):
    df = spark.range(0, 1_000, numPartitions=7).select(F.lit(0.1).alias("value"))
    assert df.agg(sample_variance("value")).first()[0] == 0
    assert df.limit(1).agg(sample_variance("value")).first()[0] is None


def test_timestamp_ntz_ignores_dst_gap(spark):
    before_gap = timestamp_ntz_literal("2024-04-25 23:30")
    in_gap = timestamp_ntz_literal("2024-04-26 00:30:00.25")
    row = (
        spark.range(1)
        .select(seconds_between(before_gap, in_gap), month_key(in_gap))
        .first()
    )
    assert tuple(row) == (Decimal("3600.25"), 202404)
