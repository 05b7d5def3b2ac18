"""SimHash fingerprints of sliding windows and a multi-index over them, in plain Spark SQL.

Each fingerprint bit is a majority vote over that bit in the window's word hashes. The 64 counters
are bit-sliced, with one integer per bit plane of the count, so five bitwise operations add a word
to all counters at once.
"""

from __future__ import annotations

from collections.abc import Collection
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Widths are odd to avoid ties in the majority vote.
WINDOW_WIDTHS = (1, 3, 5, 7, 11, 15, 23, 31, 47, 63)

_BLOCKS, _BLOCK_BITS = 4, 16
_WINDOW_COLUMNS = ("id", "words", "start")


def word_hashes(text: Column) -> Column:
    """Return a case-insensitive hash of each run of letters and digits in `text`."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}\p{M}]+"), 0)
    return F.transform(words, lambda word: F.xxhash64(word))


def fingerprint_windows(
    df: DataFrame, widths: Collection[int], stride: int
) -> DataFrame:
    """Return `(id, words, start, width, fingerprint)` for the sliding windows of `(id, words)`.

    A window of each width starts every `stride` words. Incomplete windows are dropped.
    """
    widths = sorted(widths)
    starts = F.sequence(
        F.lit(0), F.greatest(F.size("words") - widths[0], F.lit(0)), F.lit(stride)
    )
    windows = df.select("id", "words", F.explode(starts).alias("start"))
    passthrough_cols, bit_planes = list(_WINDOW_COLUMNS), [[]]
    for prev_width, width in zip([0, *widths], widths):
        bit_planes[0] += [
            f"coalesce(get(words, start + {n}), 0L)" for n in range(prev_width, width)
        ]
        windows, bit_planes = _reduce_carry_save(windows, passthrough_cols, bit_planes)
        counter_cols = [name for [name] in bit_planes]
        fields = [
            *passthrough_cols,
            *counter_cols,
            f"{_threshold_bits_sql(counter_cols, (width + 1) // 2)} AS of_{width}",
        ]
        # A generator starts a new method in Spark's generated code. A single method for all widths
        # would exceed the JVM's size limit for compilation.
        windows = windows.selectExpr(f"inline(array(struct({', '.join(fields)})))")
        passthrough_cols.append(f"of_{width}")
    width_structs = ", ".join(
        f"struct({width} AS width, of_{width} AS fingerprint)" for width in widths
    )
    windows = windows.selectExpr(*_WINDOW_COLUMNS, f"inline(array({width_structs}))")
    return windows.where("start + width <= size(words)")


def with_block_keys(windows: DataFrame, radius: int = 0) -> DataFrame:
    """Explode each window into one row per multi-index join `key`.

    Fingerprints within Hamming distance `radius` differ by at most a quarter of that in one of
    their four blocks (Norouzi, Punjani and Fleet, 2012). Expanding one side of a join with `radius`
    therefore guarantees a shared key with every same-width fingerprint within that distance.
    """
    flip_masks = [
        mask
        for mask in range(1 << _BLOCK_BITS)
        if mask.bit_count() <= radius // _BLOCKS
    ]
    block = F.explode(F.lit(list(range(_BLOCKS))))
    key = F.expr(
        f"shiftleft(width * {_BLOCKS} + block, {_BLOCK_BITS})"
        f" | (shiftright(fingerprint, block * {_BLOCK_BITS}) & {(1 << _BLOCK_BITS) - 1})"
    )
    keyed = windows.withColumn("block", block).withColumn("key", key).drop("block")
    if flip_masks == [0]:
        return keyed
    with_masks = keyed.withColumn("flip", F.explode(F.lit(flip_masks)))
    return with_masks.withColumn("key", F.expr("key ^ flip")).drop("flip")


def _reduce_carry_save(
    windows: DataFrame, passthrough_cols: list[str], bit_planes: list[list[str]]
) -> tuple[DataFrame, list[list[str]]]:
    """Reduce the summands of each bit plane to one column using layers of carry-save adders."""
    while True:
        column_ids = count()
        aliases = [
            [f"bits_{next(column_ids)}" for _ in summands] for summands in bit_planes
        ]
        columns = (
            f"{expr} AS {alias}"
            for expr, alias in zip(chain(*bit_planes), chain(*aliases))
        )
        windows = windows.selectExpr(*passthrough_cols, *columns)
        if all(len(summands) == 1 for summands in aliases):
            return windows, aliases
        bit_planes = [[] for _ in range(len(aliases) + 1)]
        for sums, carries, summands in zip(bit_planes, bit_planes[1:], aliases):
            for start in range(0, len(summands), 3):
                operands = summands[start : start + 3]
                sums.append(" ^ ".join(operands))
                if len(operands) == 2:
                    carries.append("{} & {}".format(*operands))
                elif len(operands) == 3:
                    carries.append(
                        "({0} & {1}) | ({2} & ({0} | {1}))".format(*operands)
                    )
        bit_planes = [summands for summands in bit_planes if summands]


def _threshold_bits_sql(counter_cols: list[str], min_count: int) -> str:
    """Build a SQL expression that sets each bit whose count is at least `min_count`.

    `counter_cols` names the bit planes of the counts, least significant first.
    """
    mask_sql = "-1L"
    for bit_idx, column in enumerate(counter_cols):
        mask_sql = f"({column} {'&' if min_count >> bit_idx & 1 else '|'} {mask_sql})"
    return mask_sql
