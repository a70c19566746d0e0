"""Deterministic sampling that hashes (seed, tree, row or node) instead of using a stateful RNG.

Any task can reproduce any draw, so models do not depend on partitioning or task retries, and a
tree's out-of-bag rows can be identified later without storing its sample.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np

_DRAW_BITS = 16


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    x = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _tree_keys(seed: int, trees: np.ndarray) -> np.ndarray:
    return _splitmix64(_splitmix64(np.array([seed])) + trees.astype(np.uint64))


def _row_draws(seed: int, trees: np.ndarray, sample_nos: np.ndarray) -> np.ndarray:
    hashes = (_tree_keys(seed, trees) | np.uint64(1))[:, None] * _splitmix64(sample_nos)
    hashes >>= np.uint64(64 - _DRAW_BITS)
    return hashes.view(np.int64)


@cache
def _poisson_table() -> np.ndarray:
    pmf = [math.exp(-1) / math.factorial(count) for count in range(10)]
    bounds = np.rint(np.cumsum(pmf) * 2**_DRAW_BITS).astype(int)
    return np.repeat(np.arange(len(pmf), dtype=np.uint8), np.diff(bounds, prepend=0))


def bootstrap_counts(
    seed: int, trees: np.ndarray, sample_nos: np.ndarray
) -> np.ndarray:
    """Return Poisson(1) bootstrap counts for each tree (axis 0) and row (axis 1)."""
    return _poisson_table().take(_row_draws(seed, trees, sample_nos))


def in_subsample(
    seed: int, trees: np.ndarray, sample_nos: np.ndarray, share: float
) -> np.ndarray:
    """Return the subsample membership mask for each tree (axis 0) and row (axis 1)."""
    return _row_draws(seed, trees, sample_nos) < round(share * 2**_DRAW_BITS)


def node_uniforms(
    seed: int, trees: np.ndarray, nodes: np.ndarray, count: int
) -> np.ndarray:
    """Return `count` uniform random values in [0, 1) for each (tree, node) pair."""
    keys = _splitmix64(_tree_keys(seed, trees) + nodes.astype(np.uint64))
    bits = _splitmix64(keys[:, None] + np.arange(count, dtype=np.uint64))
    return (bits >> np.uint64(11)) * 2.0**-53
