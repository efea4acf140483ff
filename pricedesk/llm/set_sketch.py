"""SetSketch: small registers that can be merged like HyperLogLog and compared like MinHash.

Based on Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog" (2021). Every element
has an exponentially distributed value per register. A register stores the minimum over the set,
quantised to a power of ``BASE``.
"""

import numpy as np

from pricedesk.llm.batches import splitmix64

# These parameters let 16-bit registers cover up to 10^18 elements. An empty set is all zeros.
BASE, RATE, HIGHEST_LEVEL = 1.001, 20.0, 65_535
REGISTER_DTYPE = np.dtype("<u2")

_SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_POINT_BATCH_SIZE = 1 << 18


def compute_set_sketches(
    hashes: np.ndarray, offsets: np.ndarray, num_registers: int
) -> np.ndarray:
    """Compute one row of registers for each set ``hashes[offsets[i]:offsets[i + 1]]``.

    Each element generates ascending points with exponentially distributed gaps and assigns each to
    a random register. It stops once a point exceeds every register minimum of its set, so most
    elements generate a single point.
    """
    num_sets = len(offsets) - 1
    minima = np.full((num_sets, num_registers), np.inf)
    set_indices = np.repeat(np.arange(num_sets), np.diff(offsets))
    last_points, num_drawn = np.zeros(len(hashes)), 0
    while len(hashes):
        steps = max(1, min(num_drawn // 2, _POINT_BATCH_SIZE // len(hashes)))
        seed_offsets = (
            np.arange(num_drawn, num_drawn + steps, dtype=np.uint64)
            * _SPLITMIX_INCREMENT
        )
        bits = splitmix64(seed_offsets[:, None] + hashes)
        points = -np.log(((bits >> np.uint64(24)) + 0.5) * 2.0**-40) / (
            RATE * num_registers
        )
        points[0] += last_points
        points = points.cumsum(axis=0) if steps > 1 else points
        register_indices = (bits & np.uint64(0xFFFFFF)).view(
            np.int64
        ) * num_registers >> 24
        np.minimum.at(
            minima.ravel(),
            (set_indices * num_registers + register_indices).ravel(),
            points.ravel(),
        )
        is_active = points[-1] < minima.max(axis=1)[set_indices]
        hashes = hashes[is_active]
        set_indices = set_indices[is_active]
        last_points = points[-1][is_active]
        num_drawn += steps
    levels = np.floor(1 - np.log(minima) / np.log(BASE))
    return np.clip(levels, 0, HIGHEST_LEVEL).astype(REGISTER_DTYPE)


def merge(sketch: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(sketch, other)


class JointLikelihood:
    """Likelihood model for the Jaccard similarity of sets, given row-wise pairs of their sketches.

    With a base this close to 1, a register is higher in the first sketch, higher in the second, or
    equal, depending on whether the union's minimum belongs only to the first set, only to the
    second, or to both.
    """

    def __init__(
        self,
        sketches: np.ndarray,
        other: np.ndarray,
        set_sizes: np.ndarray,
        other_set_sizes: np.ndarray,
    ):
        self._higher = (sketches > other).sum(axis=1, dtype=np.int16).astype(float)
        self._lower = (sketches < other).sum(axis=1, dtype=np.int16).astype(float)
        self._registers = sketches.shape[1]
        self._u = set_sizes / (set_sizes + other_set_sizes)
        self._v = 1 - self._u

    def estimate(self) -> np.ndarray:
        """Return the maximum likelihood estimate of the Jaccard similarity."""
        u = self._u
        v = self._v
        num_registers = self._registers
        u_term = u * u * (num_registers - self._higher)
        v_term = v * v * (num_registers - self._lower)
        root = np.sqrt(
            (u_term - v_term) ** 2 + 4 * self._higher * self._lower * (u * v) ** 2
        )
        return (u_term + v_term - root) / (2 * num_registers * u * v)

    def may_reach(self, threshold: float, z_score: float) -> np.ndarray:
        """Return whether each pair's similarity could be at least ``threshold``.

        False where a likelihood ratio test rules that out by over ``z_score`` standard deviations.
        """
        mle = self.estimate()
        log_ratio = self._log_likelihood(mle) - self._log_likelihood(threshold)
        return (mle >= threshold) | (2 * log_ratio <= z_score**2)

    def _log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        outcomes = [
            (self._higher, self._u - self._v * similarity),
            (self._lower, self._v - self._u * similarity),
            (self._registers - self._higher - self._lower, similarity),
        ]
        return sum(count * np.log(np.maximum(prob, 1e-12)) for count, prob in outcomes)
