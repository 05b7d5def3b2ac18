"""Totals of random samples from large groups, for bootstrap intervals and permutation tests."""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from numpy.typing import ArrayLike
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VALUES_PER_BLOCK = 256
MAX_BLOCKS = 1024

# Samples how many of the `draws` from two sets of units come from the first set.
# The arguments follow NumPy broadcasting rules.
SplitFunction = Callable[
    [np.random.Generator, ArrayLike, ArrayLike, np.ndarray], np.ndarray
]

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_replacement(
    random: np.random.Generator, units: ArrayLike, others: ArrayLike, draws: np.ndarray
) -> np.ndarray:
    return random.binomial(draws, units / np.maximum(units + others, 1))


def without_replacement(
    random: np.random.Generator, units: ArrayLike, others: ArrayLike, draws: np.ndarray
) -> np.ndarray:
    """Sample exact hypergeometric counts for any population size in a few iterations.

    Each iteration takes a Bernoulli sample. An undersized sample is accepted and the remainder is
    drawn from the unselected units; an oversized sample becomes the next iteration's population.
    """
    shape = draws.shape
    units, others, draws = (
        array.ravel() for array in np.broadcast_arrays(units, others, draws)
    )
    counts, indices = np.zeros(len(draws), np.int64), np.arange(len(draws))
    while len(indices):
        probability = draws / np.maximum(units + others, 1)
        sampled = random.binomial(units, probability)
        others_sampled = random.binomial(others, probability)
        is_accepted = sampled + others_sampled <= draws
        draws = draws - is_accepted * (sampled + others_sampled)
        units = np.where(is_accepted, units - sampled, sampled)
        others = np.where(is_accepted, others - others_sampled, others_sampled)
        counts[indices] += is_accepted * sampled + (others == 0) * draws
        pending = np.flatnonzero((draws > 0) & (units > 0) & (others > 0))
        units, others, draws, indices = (
            array[pending] for array in (units, others, draws, indices)
        )
    return counts.reshape(shape)


def resampled_totals(
    histogram: DataFrame,
    keys: Sequence[str],
    split_fn: SplitFunction,
    resample_count: int,
    seed: int,
) -> DataFrame:
    """Return the `total` of each of `resample_count` random samples per group.

    `histogram` holds the number of `units` per group and integer `value`; its `draws` column
    sums to the group's sample size. It is evaluated more than once.

    Cost scales with the number of distinct values, not units. Values are hashed into blocks, one
    task each. Each block derives its share of a sample from seeds shared across the group, so
    sample sizes are exact and results do not depend on partitioning or retries.
    """
    max_cardinality = (
        histogram.groupBy(*keys).count().agg(F.max("count")).first()[0] or 1
    )
    block_count = min(math.ceil(max_cardinality / VALUES_PER_BLOCK), MAX_BLOCKS)
    blocks = histogram.groupBy(
        *keys, F.pmod(F.hash("value"), F.lit(block_count)).alias("block")
    )
    block_histograms = blocks.agg(
        F.sort_array(F.collect_list(F.struct("value", "units"))).alias("content")
    )
    group_layouts = (
        blocks.agg(F.sum("units").alias("units"), F.sum("draws").alias("draws"))
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("block", "units"))).alias("layout"),
            F.sum("draws").alias("draws"),
        )
    )

    @F.pandas_udf("array<bigint>")
    def sample_blocks(tasks: pd.DataFrame) -> pd.Series:
        return pd.Series(
            [
                _block_totals(task, split_fn, resample_count)
                for task in tasks.itertuples()
            ]
        )

    task = F.struct(
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 1).alias("seed"),
        (F.array_position("layout.block", F.col("block")) - 1).alias("place"),
        F.col("layout.units").alias("block_units"),
        "draws",
        F.col("content.value").alias("value"),
        F.col("content.units").alias("units"),
    )
    # Blocks are small but CPU-intensive, so AQE must not coalesce their partitions by size.
    tasks = block_histograms.join(group_layouts, list(keys)).repartition(
        histogram.sparkSession.sparkContext.defaultParallelism, *keys, "block", "draws"
    )
    totals = tasks.select(
        *keys, F.posexplode(sample_blocks(task)).alias("resample", "total")
    )
    return totals.groupBy(*keys, "resample").agg(F.sum("total").alias("total"))


def _block_totals(task, split_fn: SplitFunction, resample_count: int) -> np.ndarray:
    """Return one block's subtotal for each sample, allocating draws to values by binary splitting."""
    draws = _block_draws(task, split_fn, resample_count)[None]
    random = np.random.default_rng([task.seed, task.place, task.place + 1])
    units = np.zeros(1 << (len(task.units) - 1).bit_length(), np.int64)
    units[: len(task.units)] = task.units
    while len(draws) < len(units):
        half_sizes = units.reshape(len(draws), 2, -1).sum(axis=2)
        left_draws = split_fn(random, half_sizes[:, :1], half_sizes[:, 1:], draws)
        draws = np.stack([left_draws, draws - left_draws], axis=1).reshape(
            -1, resample_count
        )
    return task.value @ draws[: len(task.value)]


def _block_draws(task, split_fn: SplitFunction, resample_count: int) -> np.ndarray:
    """Return one block's draw count for each sample by bisecting the group's blocks."""
    draws = np.full(resample_count, task.draws, dtype=np.int64)
    low, high = 0, len(task.block_units)
    while high - low > 1:
        middle = (low + high) // 2
        half_sizes = (
            task.block_units[low:middle].sum(),
            task.block_units[middle:high].sum(),
        )
        left_draws = split_fn(
            np.random.default_rng([task.seed, low, high]), *half_sizes, draws
        )
        if task.place < middle:
            draws, high = left_draws, middle
        else:
            draws, low = draws - left_draws, middle
    return draws
