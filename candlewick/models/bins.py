"""Exact quantile binning for random forest and gradient boosting split candidates.

Quantiles are computed over all training rows of a fit. Bin edge `k` is the midpoint of the two
adjacent values on either side of the `k / n_bins` quantile. In-memory data is sorted directly.
For distributed data, `QuantileSearch` computes identical values from histograms.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from candlewick.models.splits import FitMetadata, Shard

_SIGN_BIT = np.uint32(1 << 31)


def compute_fit_metadata(shards: Sequence[Shard], n_bins: int) -> FitMetadata:
    """Compute a fit's label counts and bin edges from in-memory shards."""
    label_counts = sum(np.bincount(shard.labels, minlength=2) for shard in shards)
    ranks = _ranks_around_edges(label_counts.sum(), n_bins)
    features = zip(*(shard.inputs for shard in shards))
    values = [np.sort(np.concatenate(parts))[ranks] for parts in features]
    return FitMetadata(label_counts, _midpoint_edges(np.array(values)))


class QuantileSearch:
    """Computes `FitMetadata` with a four-pass radix select, resolving one byte per pass.

    Implements the learner interface. Each summary contains the two label counts followed by, for
    each feature and target rank, a histogram of the next byte of the values that match the prefix
    resolved so far.
    """

    N_PASSES = 4
    merge = np.add
    first_tree = 0

    def __init__(self, n_rows: int, n_features: int, n_bins: int) -> None:
        self._ranks = np.tile(_ranks_around_edges(n_rows, n_bins), (n_features, 1))
        self._prefixes = np.zeros_like(self._ranks)
        self._open_bits = 8 * self.N_PASSES
        self._label_counts = np.zeros(2, np.int64)

    @property
    def finished(self) -> bool:
        return self._open_bits == 0

    def prepare(self, shard: Shard) -> Shard:
        return shard

    def visit(self, shard: Shard) -> Shard:
        return shard

    def measure(self, shard: Shard) -> np.ndarray:
        counts = [np.bincount(shard.labels, minlength=2)]
        for prefixes, values in zip(self._prefixes, shard.inputs):
            keys = _to_sort_keys(values)
            target_prefixes = np.append(np.unique(prefixes), 1 << 32)
            prefix_indices = np.searchsorted(target_prefixes, keys >> self._open_bits)
            buckets = prefix_indices << 8 | keys >> (self._open_bits - 8) & 0xFF
            matching_buckets = buckets[
                target_prefixes[prefix_indices] == keys >> self._open_bits
            ]
            counts.append(np.bincount(matching_buckets, minlength=len(prefixes) << 8))
        return np.concatenate(counts)

    def learn(self, summary: np.ndarray) -> None:
        self._label_counts, counts = np.split(summary.astype(np.int64), [2])
        histograms = counts.reshape(*self._ranks.shape, 256)
        for prefixes, ranks, prefix_histograms in zip(
            self._prefixes, self._ranks, histograms
        ):
            byte_counts = prefix_histograms[np.unique(prefixes, return_inverse=True)[1]]
            is_below_target = byte_counts.cumsum(axis=1) <= ranks[:, None]
            ranks -= (byte_counts * is_below_target).sum(axis=1)
            prefixes[:] = prefixes << 8 | is_below_target.sum(axis=1)
        self._open_bits -= 8

    def result(self) -> FitMetadata:
        keys = self._prefixes.astype(np.uint32)
        values = np.where(keys >= _SIGN_BIT, keys ^ _SIGN_BIT, ~keys).view(np.float32)
        return FitMetadata(self._label_counts, _midpoint_edges(values))


def _to_sort_keys(values: np.ndarray) -> np.ndarray:
    """Convert float32 bit patterns to order-preserving integer sort keys."""
    bits = values.view(np.uint32)
    return np.where(bits >= _SIGN_BIT, ~bits, bits ^ _SIGN_BIT).astype(np.int64)


def _ranks_around_edges(n_rows: int, n_bins: int) -> np.ndarray:
    upper_ranks = np.arange(1, n_bins) * n_rows // n_bins
    return np.concatenate([np.maximum(upper_ranks - 1, 0), upper_ranks])


def _midpoint_edges(values: np.ndarray) -> np.ndarray:
    lower, upper = np.split(values.astype(np.float64), 2, axis=1)
    # -0.0 and 0.0 can sort in either order, so add zero to normalize both to the same bytes.
    midpoints = ((lower + upper) / 2).astype(np.float32) + 0.0
    return np.pad(midpoints, ((0, 0), (0, 1)), constant_values=np.inf)
