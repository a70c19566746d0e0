"""The estimator of Ross (2014), "Mutual Information between Discrete and Continuous Data Sets".

For each row, it counts all rows within the distance to the third nearest same-label neighbour.
The more of them have the other label, the less informative the feature is. The sum of the digammas
of those counts is called `crowding` here. It is additive over any partitioning of the rows.

In a large group, values can collide even with tie-breaking jitter. Each point is therefore stored
as a complex number, which NumPy sorts by real part (the jittered value) and then by imaginary part
(the jitter itself).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

import numpy as np
import pandas as pd

N_NEIGHBOURS = 3

# Magnitude of the tie-breaking jitter, after scaling a feature to a typical magnitude of about 1.
# The feature's scale factor is a power of two, so it is lossless and independent of summation order.
JITTER_SCALE = 1e-10
MIN_MAGNITUDE = 1e-300

_XXH64_SEED = 42
_XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)

SCORE_SCHEMA = "n_rows bigint, score double"

# Maps a group's row count to the number of leading rows used by each fold.
FoldSizesFn = Callable[[int], Mapping[int, int]]


def digamma(x: np.ndarray) -> np.ndarray:
    """Compute digamma for x >= 1 to about 1e-12, using recurrence and an asymptotic series."""
    z = x + 12.0
    series = (
        np.log(z) - 1 / (2 * z) - 1 / (12 * z**2) + 1 / (120 * z**4) - 1 / (252 * z**6)
    )
    return series - sum(1 / (x + j) for j in range(12))


def jitter_from_timestamps(times: np.ndarray) -> np.ndarray:
    """Derive jitter between -2 and 2 from microsecond timestamps, as `xxhash64` / 2^62."""

    def rotate_left(bits: np.ndarray, shift: int) -> np.ndarray:
        return bits << shift | bits >> 64 - shift

    p1, p2, p3, p4, p5 = _XXH64_PRIMES
    bits = rotate_left(times.astype(np.uint64) * p2, 31) * p1
    bits = rotate_left(bits ^ (_XXH64_SEED + p5 + 8), 27) * p1 + p4
    bits = (bits ^ bits >> 33) * p2
    bits = (bits ^ bits >> 29) * p3
    return (bits ^ bits >> 32).view(np.int64) / 2.0**62


def compute_scale_factor(magnitude: np.ndarray) -> np.ndarray:
    """Return the power of two that scales a feature's mean absolute value closest to 1."""
    return np.ldexp(
        1.0, -np.rint(np.log2(np.maximum(magnitude, MIN_MAGNITUDE))).astype(int)
    )


def to_jittered_points(
    values: np.ndarray, jitter: np.ndarray, scale: float | None = None
) -> np.ndarray:
    """Scale and jitter a feature to break ties. Without `scale`, `values` must be the full group."""
    scale = scale or compute_scale_factor(np.abs(values / len(values)).sum())
    return values * scale + jitter * JITTER_SCALE + 1j * jitter


def sort_points(points: np.ndarray) -> np.ndarray:
    """Sort by real part, falling back to the much slower complex sort only if there are ties."""
    points = points[points.real.argsort()]
    has_ties = (points.real[1:] == points.real[:-1]).any()
    return np.sort(points, kind="stable") if has_ties else points


def radii(points: np.ndarray, which: slice | np.ndarray = slice(None)) -> np.ndarray:
    """Return each sorted point's k-th neighbour distance, minimised over windows of k + 1 points."""
    n = len(points)
    k = max(min(N_NEIGHBOURS, n - 1), 0)
    padded = np.concatenate([np.full(k, -np.inf), points, np.full(k, np.inf)])
    shifted = [padded[j : j + n][which] for j in range(2 * k + 1)]
    window_radii = (
        np.maximum(shifted[k] - shifted[j], shifted[j + k] - shifted[k])
        for j in range(k + 1)
    )
    return reduce(np.minimum, window_radii)


def count_same_label_in_radius(n_points: int) -> int:
    """Return how many of a label's `n_points` lie strictly within a radius, including its centre."""
    return min(max(n_points - 1, 1), N_NEIGHBOURS)


def crowding(
    points_0: np.ndarray, points_1: np.ndarray, which: slice = slice(None)
) -> float:
    """Sum the digammas of neighbour counts over the `which` slice of each label's sorted points."""
    total = 0.0
    for points, other_points in ((points_0, points_1), (points_1, points_0)):
        frequency = np.bincount(
            _count_other_label_in_radius(points, other_points, which)
        )
        counts = np.flatnonzero(frequency)
        total += float(
            (
                frequency[counts]
                * digamma(count_same_label_in_radius(len(points)) + counts)
            ).sum()
        )
    return total


def _count_other_label_in_radius(
    points: np.ndarray, other_points: np.ndarray, which: slice
) -> np.ndarray:
    """Count `other_points` in each radius, comparing only real parts unless one equals a bound."""
    values = points.real.copy()
    other_values = np.append(other_points.real, np.inf)
    bounds = values[which] + radii(values, which) * [[-1.0], [1.0]]
    ranks = other_values.searchsorted(bounds)
    if len(tied := np.flatnonzero((other_values.take(ranks) == bounds).any(axis=0))):
        indices = np.arange(len(points))[which][tied]
        radius = radii(points, indices)
        ranks[:, tied] = other_points.searchsorted(
            [points[indices] - radius, points[indices] + radius]
        )
    return ranks[1] - ranks[0]


def to_scores(totals: pd.DataFrame) -> pd.DataFrame:
    """Convert the label counts `n_0`, `n_1` and the summed `crowding` to `n_rows` and `score`."""
    counts = totals[["n_0", "n_1"]].to_numpy()
    clipped_counts = np.maximum(counts, 2)
    n = clipped_counts.sum(axis=1)
    label_terms = clipped_counts * (
        digamma(np.minimum(clipped_counts - 1, N_NEIGHBOURS)) - digamma(clipped_counts)
    )
    score = digamma(n) + (label_terms.sum(axis=1) - totals["crowding"]) / n
    return totals.drop(columns=["n_0", "n_1", "crowding"]).assign(
        n_rows=np.where(counts > 1, counts, 0).sum(axis=1),
        # Round off floating-point error from the slice summation order, so equal scores stay equal.
        score=np.where(counts.min(axis=1) > 1, np.maximum(score, 0.0).round(12), 0.0),
    )
