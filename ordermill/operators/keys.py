"""Filter a large table by a set of keys, avoiding a full scan or shuffle."""

from __future__ import annotations

from functools import cached_property, reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.columns import bit_mask
from ordermill.operators.joins import skew_join, union_by_name
from ordermill.scratch import materialize_table

BROADCAST_KEYS = 2_000_000

_CELLS, _MOST_RANGES = 4096, 64
_FILTER_WORDS, _BITS_PER_KEY = 2**20, 3


class KeySet:
    """A set of join keys used to filter or flag the rows of other tables.

    `keys_df` is evaluated more than once, and its first column must be an integer id.

    Key ranges are pushed down to the scan to skip files and pages. Sets of up to
    `BROADCAST_KEYS` rows use a broadcast join. Larger sets broadcast a bounded-size Bloom
    filter instead, and only the rows that pass it are shuffled for an exact join.
    """

    def __init__(self, keys_df: DataFrame):
        self.columns = key, *other_columns = keys_df.columns
        bounds = [
            F.array(F.min(name), F.max(name)).cast("array<string>")
            for name in other_columns
        ]
        stats = keys_df.agg(F.count("*"), F.min(key), F.max(key), *bounds).first()
        self.size, self._low, self._high, *self._other_ends = stats
        self._wanted = keys_df

    def select(self, rows: DataFrame) -> DataFrame:
        """Return the `rows` whose key is in the set (left semi join)."""
        return self._join(rows.where(self._in_range), self._wanted, "left_semi")

    def reject(self, rows: DataFrame) -> DataFrame:
        """Return the `rows` whose key is not in the set (left anti join)."""
        return self._join(rows, self._wanted, "left_anti")

    def mark(self, rows: DataFrame, flag_column: str) -> DataFrame:
        """Add `flag_column` to `rows`: true if the row's key is in the set, otherwise null."""
        if not self.size:
            return rows.withColumn(flag_column, F.lit(None).cast("boolean"))
        return self._join(
            rows, self._wanted.distinct().withColumn(flag_column, F.lit(True)), "left"
        )

    @cached_property
    def _in_range(self) -> Column:
        key = self.columns[0]
        in_range = F.expr(
            _range_predicate(
                key, _covering_ranges(self._wanted, key, self._low, self._high)
            )
        )
        for (name, dtype), bounds in zip(self._wanted.dtypes[1:], self._other_ends):
            in_range &= F.col(name).between(
                *(F.lit(bound).cast(dtype) for bound in bounds)
            )
        return in_range

    def _join(self, rows: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
        if self.size <= BROADCAST_KEYS:
            return skew_join(rows, F.broadcast(keys_df), self.columns, how)
        word_index, mask = _bloom_filter_bits(self.columns[0])
        probed = rows.join(
            F.broadcast(self._filter), word_index == F.col("_word"), "left"
        )
        may_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        candidates, unmatched = (
            probed.where(c).select(rows.columns) for c in (may_match, ~may_match)
        )
        joined = skew_join(candidates, keys_df.distinct(), self.columns, how)
        return joined if how == "left_semi" else union_by_name([joined, unmatched])

    @cached_property
    def _filter(self) -> DataFrame:
        word_index, mask = _bloom_filter_bits(self.columns[0])
        # Shuffle the keys rather than their hashes, since hashes do not compress.
        keys_by_word = self._wanted.repartition(word_index).groupBy(
            word_index.alias("_word")
        )
        return materialize_table(keys_by_word.agg(F.bit_or(mask).alias("_bits")))


def _bloom_filter_bits(key: str) -> tuple[Column, Column]:
    """Return the index of a key's 64-bit Bloom filter word and its bit mask within that word."""
    key_hash = F.xxhash64(F.col(key).cast("bigint"))
    masks = (bit_mask(F.shiftright(key_hash, 32 + 6 * i)) for i in range(_BITS_PER_KEY))
    return F.pmod(key_hash, F.lit(_FILTER_WORDS)), reduce(
        lambda a, b: a.bitwiseOR(b), masks
    )


def _covering_ranges(
    keys_df: DataFrame, key: str, low: int | None, high: int | None
) -> list[tuple]:
    """Return a bounded number of ranges that cover all keys and exclude the widest gaps."""
    if low is None or high - low < _CELLS:
        return [] if low is None else [(low, high)]
    bucket = F.shiftright(key, ((high - low) // _CELLS).bit_length())
    bounds_df = keys_df.dropna().groupBy(bucket).agg(F.min(key), F.max(key))
    bounds = sorted(row[1:] for row in bounds_df.collect())
    indices_by_gap = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )
    split_points = sorted({0, *indices_by_gap[: _MOST_RANGES - 1], len(bounds)})
    ranges = [
        (bounds[start][0], bounds[end - 1][1]) for start, end in pairwise(split_points)
    ]
    is_unselective = sum(last - first for first, last in ranges) > 0.9 * (high - low)
    return [(low, high)] if is_unselective else ranges


def _range_predicate(key: str, ranges: list[tuple]) -> str:
    return (
        " OR ".join(f"({key} >= {low}L AND {key} <= {high}L)" for low, high in ranges)
        or "false"
    )
