"""Components shared by all tree learners: data shards, feature binning and split selection.

A learner never needs all its rows in one place. It computes a fixed-size summary per shard and
chooses splits from the merged summaries. Summaries hold integers or min/max values, so merging is
exact and order-independent.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import Any, Protocol

import numpy as np

# Maximum rows per shard, chosen so that row counts fit in 16 bits.
SHARD_ROWS = (1 << 16) - 1

# Each row is packed as PACKED_ROW_UNIT plus an amount below 2^20. A single exact sum over a shard
# then yields both the row count and the total amount.
AMOUNT_BITS = 36
PACKED_ROW_UNIT = 2.0**AMOUNT_BITS

_TINY = np.finfo(float).tiny


@dataclass(frozen=True)
class Shard:
    """Consecutive training rows of one fit. `inputs` is feature-major: values, bins or ranks.

    `margins` are a booster's log-odds after its first `n_stages` trees. Ranks index into each
    feature's `sorted_values`. `joined` concatenates small fits, with row offsets in `fit_starts`.
    """

    sample_nos: np.ndarray
    labels: np.ndarray
    inputs: np.ndarray
    margins: np.ndarray | float = 0.0
    n_stages: int = 0
    sorted_values: np.ndarray | None = None
    fit_starts: Sequence[int] = (0,)

    @classmethod
    def joined(cls, shards: Sequence[Shard]) -> Shard:
        """Concatenate several single-shard fits into one shard."""
        columns = zip(
            *((shard.sample_nos, shard.labels, shard.inputs) for shard in shards)
        )
        starts = accumulate((len(shard.labels) for shard in shards[:-1]), initial=0)
        return cls(
            *(np.concatenate(parts, axis=-1) for parts in columns),
            fit_starts=list(starts),
        )

    def ranked(self) -> Shard:
        """Return a rank-encoded shard. Ranks preserve the order of the values in half the bytes."""
        if self.sorted_values is not None:
            return self
        order = self.inputs.argsort(axis=1)
        n_rows = len(self.labels)
        ranks = np.empty(order.shape, np.min_scalar_type(max(n_rows, SHARD_ROWS)))
        np.put_along_axis(ranks, order, np.arange(n_rows), axis=1)
        return replace(
            self, inputs=ranks, sorted_values=np.take_along_axis(self.inputs, order, 1)
        )

    def binned(self, edges: np.ndarray) -> Shard:
        if self.inputs.dtype == np.uint8:
            return self
        bins = [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(edges, self.inputs)
        ]
        return replace(self, inputs=np.array(bins, np.uint8))


def take_first_rows(
    shards: Sequence[Shard], n_rows: int, features: list[int] | slice = slice(None)
) -> list[Shard]:
    """Return unprepared shards restricted to sample numbers below `n_rows` and to `features`."""
    counts = (np.searchsorted(shard.sample_nos, n_rows) for shard in shards)
    return [
        Shard(
            shard.sample_nos[:n],
            shard.labels[:n],
            np.ascontiguousarray(shard.inputs[features, :n]),
        )
        for shard, n in zip(shards, counts)
        if n
    ]


@dataclass(frozen=True)
class FitMetadata:
    """Label counts and bin edges needed before training. Bin b holds values up to `edges[:, b]`."""

    label_counts: np.ndarray
    edges: np.ndarray

    @property
    def n_bins(self) -> int:
        return self.edges.shape[1]

    @property
    def class_weights(self) -> np.ndarray:
        return balanced_class_weights(self.label_counts)

    def in_value_space(self, trees: np.ndarray) -> np.ndarray:
        """Return a copy of `trees` with thresholds converted from bin indices to feature values."""
        converted = trees.copy()
        bins = np.minimum(trees["cut"], self.n_bins - 1).astype(np.intp)
        converted["cut"] = self.edges[trees["feature"], bins]
        return converted


class Learner(Protocol):
    """Trains a subset of a model's trees. Each pass calls `measure` per shard, then `learn` once."""

    first_tree: int

    @property
    def finished(self) -> bool: ...

    @property
    def merge(self) -> np.ufunc:
        """The ufunc that merges the summaries of the next pass."""

    def prepare(self, shard: Shard) -> Shard:
        """Convert the shard to this learner's input format and apply the training progress so far."""

    def visit(self, shard: Shard) -> Any:
        """Create the working state for a prepared shard. It may be reused across passes or rebuilt."""

    def measure(self, state: Any) -> np.ndarray: ...

    def learn(self, summary: np.ndarray) -> None: ...

    def result(self) -> np.ndarray: ...


def balanced_class_weights(counts: np.ndarray) -> np.ndarray:
    """Return weights that give both classes (axis 0) the same total weight."""
    return counts.sum(axis=0) / (2 * np.maximum(counts, 1))


def cumulative_sums(histograms: np.ndarray) -> np.ndarray:
    """Return cumulative sums of integers along the last axis.

    One flattened cumsum is much faster in NumPy. It may overflow, but the differences remain exact.
    """
    sums = histograms.cumsum(dtype=histograms.dtype).reshape(-1, histograms.shape[-1])
    sums[1:] -= sums[:-1, -1:].copy()
    return sums.reshape(histograms.shape)


def unpack_counts_and_sums(packed: np.ndarray) -> np.ndarray:
    """Unpack summed values into row counts and total amounts, along a new first axis."""
    unpacked = np.empty((2, *packed.shape))
    packed = packed.astype(np.int64, copy=False)
    unpacked[0] = packed >> AMOUNT_BITS
    unpacked[1] = packed & (1 << AMOUNT_BITS) - 1
    return unpacked


def best_splits(
    rows: np.ndarray, weight: np.ndarray, target: np.ndarray, min_rows_leaf: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's best split by variance reduction, as (feature slot, threshold index, gain).

    The input arrays are indexed by (node, slot, threshold) and hold sums over the rows left of each
    threshold; the last threshold covers all rows. For a binary target the gain is half the weighted
    Gini decrease. It is 0 if no split leaves at least `min_rows_leaf` rows on both sides.
    """
    total_rows, total_weight, total_target = (
        sums[:, :1, -1:] for sums in (rows, weight, target)
    )
    is_valid = rows >= min_rows_leaf
    is_valid &= rows <= total_rows - min_rows_leaf
    gain = weight * (total_target / (total_weight + _TINY))
    gain -= target
    gain *= gain
    gain *= is_valid
    weight_product = total_weight - weight
    weight_product *= weight
    weight_product += _TINY
    gain /= weight_product
    gain = gain.reshape(len(gain), -1)
    best_idx = gain.argmax(axis=1)
    slot, threshold_idx = np.divmod(best_idx, rows.shape[2])
    return (
        slot,
        threshold_idx,
        gain[np.arange(len(gain)), best_idx] * total_weight.ravel(),
    )
