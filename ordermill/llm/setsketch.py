"""SetSketch (Ertl, "Filling the Gap between MinHash and HyperLogLog", 2021).

Each set element generates points with exponentially distributed spacings, and each point is
assigned to a random register. A register stores its minimum point, quantised to a 16-bit
logarithmic scale. The sketch of a union is the element-wise maximum of the sketches, and the
probability that two sets match in a register approximates their Jaccard index.
"""

from __future__ import annotations

import numpy as np

from ordermill.llm import arrays

NUM_REGISTERS = 256
REGISTER_TYPE = np.dtype("<u2")

_BASE, _RATE = 1.001, 20.0
_MAX_DRAW_SIZE = 128
_POINTS_PER_BATCH = 1 << 16


def build_sketches(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row of registers per set of hashed `elements`; all zeros for an empty set."""
    minima = np.full((len(offsets) - 1, NUM_REGISTERS), np.inf, np.float32)
    for set_slice in arrays.iter_bounded_slices(
        np.diff(offsets) + NUM_REGISTERS, _POINTS_PER_BATCH
    ):
        bounds = offsets[set_slice.start : set_slice.stop + 1]
        _update_register_minima(
            minima[set_slice],
            elements[bounds[0] : bounds[-1]],
            arrays.offsets_to_row_indices(bounds),
        )
    with np.errstate(divide="ignore"):
        levels = 1 - np.log(minima.astype(float) / (NUM_REGISTERS * _RATE)) / np.log(
            _BASE
        )
    return np.clip(levels, 0, np.iinfo(REGISTER_TYPE).max).astype(REGISTER_TYPE)


def merge(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of their union."""
    return np.maximum(first, second)


def band_size(threshold: float, miss_rate: float) -> int:
    """Return the largest LSH band size meeting `miss_rate` at similarity `threshold`, or else 1."""
    sizes = range(1, NUM_REGISTERS + 1)
    return max(
        (n for n in sizes if (1 - threshold**n) ** (NUM_REGISTERS // n) <= miss_rate),
        default=1,
    )


class SketchComparison:
    """Jaccard index estimator for pairs of sketches with known set sizes."""

    def __init__(
        self,
        first: np.ndarray,
        second: np.ndarray,
        first_size: np.ndarray,
        second_size: np.ndarray,
    ):
        self._above = np.count_nonzero(first > second, axis=-1)
        self._below = np.count_nonzero(first < second, axis=-1)
        self._u = first_size / (first_size + second_size)
        self._v = second_size / (first_size + second_size)

    def estimate(self) -> np.ndarray:
        """Return the maximum-likelihood Jaccard index, a quadratic's root as the base is near 1."""
        u, v = self._u, self._v
        u_term = u * u * (NUM_REGISTERS - self._above)
        v_term = v * v * (NUM_REGISTERS - self._below)
        sqrt_discriminant = np.sqrt(
            (u_term - v_term) ** 2 + 4 * self._above * self._below * (u * v) ** 2
        )
        return (u_term + v_term - sqrt_discriminant) / (2 * NUM_REGISTERS * u * v)

    def log_likelihood(self, jaccard: np.ndarray | float) -> np.ndarray:
        def compute_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
            return -np.log1p(-exclusive_fraction * (_BASE - 1) / _BASE) / np.log(_BASE)

        p_above = compute_probability(self._u - self._v * jaccard)
        p_below = compute_probability(self._v - self._u * jaccard)
        counts = self._above, self._below, NUM_REGISTERS - self._above - self._below
        probabilities = np.maximum([p_above, p_below, 1 - p_above - p_below], 1e-300)
        return (counts * np.log(probabilities)).sum(axis=0)

    def may_reach(self, threshold: float, miss_rate: float) -> np.ndarray:
        """Return whether each pair's Jaccard index could plausibly reach `threshold`.

        False if the set sizes rule it out, or a lower index is over 1 / `miss_rate` times as likely.
        """
        passes_size_filter = (
            np.minimum(self._u / self._v, self._v / self._u) >= threshold - 1e-9
        )
        estimate = self.estimate()
        log_ratio = self.log_likelihood(threshold) - self.log_likelihood(estimate)
        return passes_size_filter & (
            (estimate >= threshold) | (log_ratio >= np.log(miss_rate))
        )


def _update_register_minima(
    minima: np.ndarray, elements: np.ndarray, set_idx: np.ndarray
) -> None:
    """Update `minima` in place, drawing ascending points per element until none can lower it."""
    last_point = np.zeros(len(elements), np.float32)
    num_drawn = 0
    while len(elements):
        steps = np.arange(
            num_drawn,
            num_drawn + min(num_drawn // 2 + 1, _MAX_DRAW_SIZE),
            dtype=np.uint64,
        )
        bits = arrays.mix64(elements + (steps[:, None] + 1) * arrays.GOLDEN_GAMMA).view(
            np.int64
        )
        points = -np.log1p((bits >> 8 & (1 << 53) - 1) * -(2.0**-53)).astype(np.float32)
        for row in points:
            last_point = np.add(row, last_point, out=row)
        register_idx = set_idx * NUM_REGISTERS + (bits & NUM_REGISTERS - 1)
        np.minimum.at(minima.reshape(-1), register_idx.ravel(), points.ravel())
        active_idx = np.flatnonzero(last_point < minima.max(axis=1)[set_idx])
        elements = elements[active_idx]
        set_idx = set_idx[active_idx]
        last_point = last_point[active_idx]
        num_drawn += len(steps)
