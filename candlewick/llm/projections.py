"""Cosine similarity search over unit vectors using collision counting on random projections."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

# Half-width of a query's window, as a multiple of the maximum distance between matching vectors.
_WINDOW = 1.5

_QUERY_BATCH_SIZE = 128
_MAX_CUTS = 40


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in float64, scaling first so that squaring cannot overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@dataclass(frozen=True)
class CollisionSearch:
    """Locality-sensitive hashing (LSH) search for pairs with cosine similarity >= `min_cosine`.

    Each matching pair is missed with probability at most `miss_rate`.

    Under a Gaussian random projection, the difference between two unit vectors is normally
    distributed with a standard deviation equal to their distance. The number of collisions (one
    vector falling in the other's window) across `n_projections` is therefore binomial, and the
    candidate threshold is derived from that distribution.
    """

    min_cosine: float = 0.93
    n_projections: int = 48
    miss_rate: float = 1e-5
    seed: int = 0

    @property
    def half_window(self) -> float:
        return _WINDOW * math.sqrt(2 - 2 * self.min_cosine) + 1e-9

    @property
    def min_collisions(self) -> int:
        """The highest collision threshold with a miss rate <= `miss_rate / 2` at `min_cosine`."""
        n = self.n_projections
        p = math.erf(_WINDOW / math.sqrt(2))
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1))
        return sum(cdf <= self.miss_rate / 2 for cdf in accumulate(pmf))

    def layout(self, n_vectors: int, block_rows: int) -> tuple[int, int]:
        """Return the cheapest LSH layout for a group as (hyperplanes per table, number of tables).

        Each window covers a fixed fraction of the group, so collision counting is quadratic.
        Bucketing by random hyperplanes reduces the work but can separate a matching pair, so it is
        repeated over enough hash tables to stay within the other half of `miss_rate`.
        """
        p_same_side = 1 - math.acos(self.min_cosine) / math.pi
        layouts = [(0, 1)]
        for n_planes in range(1, _MAX_CUTS + 1):
            p_split = max(1 - p_same_side**n_planes, self.miss_rate / 2)
            if p_split < 1:
                layouts.append(
                    (n_planes, math.ceil(math.log(self.miss_rate / 2, p_split)))
                )
        return min(
            layouts,
            key=lambda option: option[1] * max(n_vectors >> option[0], block_rows),
        )

    def cells(
        self, unit_vectors: np.ndarray, n_planes: int, table_index: int
    ) -> np.ndarray:
        """Return each vector's bucket id in the given LSH hash table."""
        sign_bits = self._project(unit_vectors, n_planes, stream=table_index + 1) > 0
        return sign_bits @ (1 << np.arange(n_planes))

    def close_pairs(
        self, queries: np.ndarray, targets: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of verified row index pairs. Self-join `queries` if `targets` is None."""
        self_join = targets is None
        targets = queries if targets is None else targets
        ranks, lows, widths = self._windows(queries, targets)
        threshold = self.min_collisions
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            offset = start * self_join
            shape = len(queries[batch]), len(targets) - offset
            collisions = np.zeros(shape, np.min_scalar_type(self.n_projections))
            for rank, low, width in zip(
                ranks[:, offset:], lows[:, batch], widths[:, batch]
            ):
                # The unsigned difference wraps around for ranks below the window.
                collisions += (rank - low[:, None] < width[:, None]).view(np.uint8)
            mask = (
                np.triu(collisions >= threshold, 1)
                if self_join
                else collisions >= threshold
            )
            rows = np.flatnonzero(mask.any(axis=1))
            columns = np.flatnonzero(mask.any(axis=0))
            cosines = queries[start + rows] @ targets[offset + columns].T
            left, right = np.nonzero(
                mask[np.ix_(rows, columns)] & (cosines >= self.min_cosine)
            )
            yield start + rows[left], offset + columns[right]

    def _windows(self, queries: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Return the target ranks and each query window's start rank and width, per projection."""
        centers, positions = (
            self._project(v, self.n_projections, 0).T for v in (queries, targets)
        )
        ranks, lows, widths = [], [], []
        for center, position in zip(centers, positions):
            order = np.argsort(position)
            bounds = [center - self.half_window, center + self.half_window]
            low, high = np.searchsorted(position[order], bounds)
            ranks.append(np.argsort(order))
            lows.append(low)
            widths.append(high - low)
        return [
            np.array(rows, np.min_scalar_type(len(targets)))
            for rows in (ranks, lows, widths)
        ]

    def _project(
        self, unit_vectors: np.ndarray, n_directions: int, stream: int
    ) -> np.ndarray:
        rng = np.random.default_rng([self.seed, stream])
        return unit_vectors @ rng.standard_normal((unit_vectors.shape[1], n_directions))
