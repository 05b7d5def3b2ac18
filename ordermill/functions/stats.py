"""Statistical functions that Spark lacks or computes with unwanted rounding error."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.functions.columns import ColumnOrName
from ordermill.functions.money import safe_divide

# Beyond this many standard deviations the normal tail is below the precision of a double.
_MAX_Z = 8.5
_SERIES_TERMS = 150


def exact_mean(column: ColumnOrName) -> Column:
    """Average amounts or counts without Spark's `avg`, which rounds decimals to scale + 4."""
    return safe_divide(F.sum(column), F.count(column))


def sample_variance(column: ColumnOrName) -> Column:
    """Return the sample variance: null for fewer than two values, exactly 0 if all are equal."""
    return F.var_samp(column) * (F.min(column) < F.max(column)).cast("int")


def pooled_z(
    rate: Column, size: Column, base_rate: Column, base_size: Column
) -> Column:
    """Return the pooled two-proportion z-score of `rate` vs `base_rate`; null if variance is 0."""
    pooled_rate = (rate * size + base_rate * base_size) / (size + base_size)
    variance = pooled_rate * (1 - pooled_rate) * (1 / size + 1 / base_size)
    return F.try_divide(rate - base_rate, F.sqrt(variance))


def two_sided_p(z: Column) -> Column:
    """Return the two-sided p-value for a standard normal `z`, accurate to about 1e-14.

    Uses Phi(x) = 1/2 + phi(x) * (x + x^3/3 + x^5/15 + ...), summed from the last term
    (Marsaglia, "Evaluating the Normal Distribution", 2004).
    """
    x = F.when(F.abs(z) > _MAX_Z, _MAX_Z).otherwise(F.abs(z))
    series = F.aggregate(
        F.sequence(F.lit(_SERIES_TERMS), F.lit(1)),
        F.lit(1.0),
        lambda acc, k: 1 + acc * x * x / (2 * k + 1),
    )
    central_probability = x * series * F.exp(-x * x / 2) * math.sqrt(2 / math.pi)
    return F.when(central_probability > 1, 0.0).otherwise(1 - central_probability)
