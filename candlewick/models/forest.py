"""Level-wise training of a batch of forest trees, using passes over the shards."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from candlewick.models import draws
from candlewick.models.specs import Forest
from candlewick.models.splits import (
    FitMetadata,
    Shard,
    balanced_class_weights,
    best_splits,
    cumulative_sums,
)
from candlewick.models.trees import BATCH_CELLS, allocate_trees

# At this average number of rows per node or more, one call per node is cheaper than per-row offsets.
LARGE_NODE_ROWS = 1_200

# Each sampled row has a packed count: 1 in the low ROW_BITS bits, and its number of repeat draws in
# the high bits. A tree averages about 0.37 repeats per row, so both per-shard sums fit in 16 bits.
ROW_BITS = 16

# Feature sampling does not depend on the data, so it is cached for levels of up to this many nodes.
KEPT_LEVEL_NODES = 1 << 16


class LevelSplits(NamedTuple):
    """The splits of one level's open nodes, with a (side, node) mask of children that stay open."""

    feature: np.ndarray
    cut: np.ndarray
    stays_open: np.ndarray


class BootstrapSamples:
    """Each tree's bootstrap sample of a shard, stored in contiguous runs by open node and label."""

    def __init__(self, shard: Shard, seed: int, tree_ids: np.ndarray) -> None:
        label_order = np.argsort(shard.labels, kind="stable")
        counts = draws.bootstrap_counts(seed, tree_ids, shard.sample_nos[label_order])
        sampled_idx = np.flatnonzero(counts != 0)
        run_sizes = np.tile(np.bincount(shard.labels, minlength=2), (len(tree_ids), 1))
        self.inputs = shard.inputs
        self.rows = np.tile(label_order, len(tree_ids)).take(sampled_idx)
        self.tallies = (counts.take(sampled_idx) - 1).astype(np.uint32) << ROW_BITS | 1
        self.run_sizes = _count_retained_per_run(run_sizes, sampled_idx)
        self.depth = 0
        self._candidates: list[np.ndarray] = []

    def descend(self, levels: list[LevelSplits]) -> None:
        """Route rows through any levels not yet applied. All left children precede all right ones."""
        for level in levels[self.depth :]:
            right_mask = self.goes_right(level)
            side_indices = [
                np.flatnonzero(side_mask & self.spread(is_open))
                for side_mask, is_open in zip(
                    (~right_mask, right_mask), level.stays_open
                )
            ]
            sizes = np.array(
                [_count_retained_per_run(self.run_sizes, idx) for idx in side_indices]
            )
            order = np.concatenate(side_indices)
            self.rows = self.rows.take(order, mode="wrap")
            self.tallies = self.tallies.take(order, mode="wrap")
            self.run_sizes, self._candidates = sizes[level.stays_open], []
        self.depth = len(levels)

    def goes_right(self, level: LevelSplits) -> np.ndarray:
        return self.values(level.feature) > self.spread(level.cut)

    def spread(self, node_values: np.ndarray) -> np.ndarray:
        return node_values.repeat(self.run_sizes[:, 0] + self.run_sizes[:, 1])

    def values(self, feature: np.ndarray) -> np.ndarray:
        """Return each sampled row's value for the feature assigned to its node."""
        if len(self.rows) < LARGE_NODE_ROWS * len(feature):
            flat_idx = self.spread(feature * self.inputs.shape[1])
            flat_idx += self.rows
            return self.inputs.take(flat_idx, mode="wrap")
        values = np.empty(len(self.rows), self.inputs.dtype)
        start = 0
        for feature_idx, end in zip(
            feature.tolist(), self.run_sizes.cumsum()[1::2].tolist()
        ):
            # Indices are always in bounds; "wrap" only avoids the default mode's extra output copy.
            self.inputs[feature_idx].take(
                self.rows[start:end], out=values[start:end], mode="wrap"
            )
            start = end
        return values

    def candidates(self, features: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Enumerate `values` for each feature slot of the open nodes, cached per level."""
        if not self._candidates:
            self._candidates = [self.values(feature) for feature in features.T]
        return enumerate(self._candidates)


class RankedBootstrapSamples(BootstrapSamples):
    """Bootstrap samples of a rank-encoded shard. Converts thresholds from feature values to ranks."""

    def __init__(self, shard: Shard, seed: int, tree_ids: np.ndarray) -> None:
        super().__init__(shard, seed, tree_ids)
        self.sorted_values = shard.sorted_values

    def goes_right(self, level: LevelSplits) -> np.ndarray:
        return self.values(level.feature) >= self.spread(
            self.ranks_above(level.feature, level.cut)
        )

    def ranks_above(self, features: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return the lowest rank whose value exceeds each threshold."""
        order = features.astype(np.uint16).argsort(axis=None, kind="stable")
        thresholds_by_feature = thresholds.take(order)
        start = 0
        ranks = np.empty(thresholds.size, self.inputs.dtype)
        for values, end in zip(
            self.sorted_values, np.bincount(features.ravel()).cumsum().tolist()
        ):
            ranks[order[start:end]] = values.searchsorted(
                thresholds_by_feature[start:end], "right"
            )
            start = end
        return ranks.reshape(thresholds.shape)


def _count_retained_per_run(
    run_sizes: np.ndarray, retained_idx: np.ndarray
) -> np.ndarray:
    """Count the indices that fall in each run. `retained_idx` must be sorted in ascending order."""
    counts = retained_idx.searchsorted(run_sizes.cumsum())
    counts[1:] -= counts[:-1].copy()
    return counts.reshape(run_sizes.shape)


def _unpack_row_and_draw_counts(packed_counts: np.ndarray) -> np.ndarray:
    """Unpack summed counts into distinct row counts and draw counts, along a new first axis."""
    row_counts, draw_counts = counts = np.empty((2, *packed_counts.shape), np.uint32)
    row_counts[...] = packed_counts
    np.right_shift(row_counts, ROW_BITS, out=draw_counts)
    row_counts &= (1 << ROW_BITS) - 1
    draw_counts += row_counts
    return counts.view(np.int32)


def _run_starts(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and start offsets of this shard's non-empty runs."""
    nonempty = np.flatnonzero(sizes)
    return nonempty, (sizes.cumsum() - sizes)[nonempty]


def _sample_node_features(
    spec: Forest, n_features: int, tree: np.ndarray, node: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sample each node's candidate features, and a threshold for each as a fraction of its range."""
    n_slots = spec.features_per_split(n_features)
    uniforms = draws.node_uniforms(spec.seed, tree, node, n_features + n_slots)
    return (
        uniforms[:, :n_features].argsort(axis=1)[:, :n_slots].copy(),
        uniforms[:, n_features:].copy(),
    )


@lru_cache(maxsize=32)
def _sample_level_features(
    spec: Forest, n_features: int, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run `_sample_node_features` for a whole level in tree order, cached across a worker's fits."""
    tree, offset = np.divmod(np.arange(spec.n_trees << depth), 1 << depth)
    return _sample_node_features(spec, n_features, tree, (1 << depth) + offset)


class ForestLearner:
    """Base class for both forest learners. Subclasses choose the candidate thresholds.

    A split summary is indexed by (row or draw count, label, open node, feature slot, threshold).
    """

    def __init__(self, spec: Forest, metadata: FitMetadata, tree_ids: range) -> None:
        self.spec = spec
        self.outline = metadata
        self.first_tree = tree_ids.start
        self.trees = allocate_trees(len(tree_ids), spec.max_depth, len(metadata.edges))
        self.class_weights = metadata.class_weights[:, None].repeat(
            len(tree_ids), axis=1
        )
        self.levels: list[LevelSplits] = []
        self._open(np.arange(len(tree_ids)), np.ones(len(tree_ids), np.intp))

    @property
    def finished(self) -> bool:
        return len(self.node) == 0

    def visit(self, shard: Shard) -> BootstrapSamples:
        return BootstrapSamples(
            shard, self.spec.seed, self.first_tree + np.arange(len(self.trees))
        )

    def _open(self, tree: np.ndarray, node: np.ndarray) -> None:
        """Set the open nodes for the next level and sample their candidate features."""
        spec = self.spec
        n_features = len(self.outline.edges)
        depth = len(self.levels)
        self.tree, self.node = tree, node
        if len(node) and spec.n_trees << depth <= KEPT_LEVEL_NODES:
            indices = ((self.first_tree + tree - 1) << depth) + node
            sampled = (
                cached.take(indices, axis=0)
                for cached in _sample_level_features(spec, n_features, depth)
            )
        else:
            sampled = _sample_node_features(
                spec, n_features, self.first_tree + tree, node
            )
        self.features, self.cut_shares = sampled

    def _split(self, summary: np.ndarray, thresholds: np.ndarray) -> None:
        """Split each open node at its best threshold, and open the children that can split further."""
        spec = self.spec
        node_idx = np.arange(len(self.node))
        row_counts, draw_counts = summary
        if not self.levels and spec.balance_each_tree:
            self.class_weights = self.class_weights * balanced_class_weights(
                _node_label_totals(draw_counts)
            )
        class_weights = self.class_weights[:, self.tree]
        slot, threshold_idx, gain = _best_cuts(
            row_counts, draw_counts, class_weights, spec.min_rows_leaf
        )
        split_mask = (gain > 0) & (
            _node_label_totals(row_counts).sum(axis=0) >= spec.min_rows_split
        )

        def sum_by_child(
            left_counts: np.ndarray, weights: np.ndarray | int = 1
        ) -> np.ndarray:
            """Return weighted counts by (label, side, node). Unsplit nodes send all rows left."""
            left = (
                left_counts[:, node_idx, slot, np.where(split_mask, threshold_idx, -1)]
                * weights
            )
            return np.stack(
                [left, _node_label_totals(left_counts) * weights - left], axis=1
            )

        stays_open = split_mask & self._may_split(sum_by_child(row_counts))
        level = LevelSplits(
            self.features[node_idx, slot],
            thresholds[node_idx, slot, threshold_idx],
            stays_open,
        )
        child_tree = np.stack([self.tree, self.tree])
        child_node = 2 * self.node + [[0], [1]]
        self._record_splits(level, split_mask, gain)
        self._record_values(
            child_tree, child_node, sum_by_child(draw_counts, class_weights)
        )
        self.levels.append(level)
        self._open(child_tree[stays_open], child_node[stays_open])

    def _may_split(self, child_counts: np.ndarray) -> np.ndarray:
        """Return a mask of children that have enough rows, both labels and depth below `max_depth`."""
        has_min_rows = child_counts.sum(axis=0) >= self.spec.min_rows_split
        return (
            has_min_rows
            & child_counts.all(axis=0)
            & (len(self.levels) + 1 < self.spec.max_depth)
        )

    def _record_splits(
        self, level: LevelSplits, split_mask: np.ndarray, gain: np.ndarray
    ) -> None:
        tree = self.tree[split_mask]
        node = self.node[split_mask]
        feature = level.feature[split_mask]
        self.trees["feature"][tree, node] = feature
        self.trees["cut"][tree, node] = level.cut[split_mask]
        np.add.at(self.trees["decrease"], (tree, feature), 2 * gain[split_mask])

    def _record_values(
        self, tree: np.ndarray, child: np.ndarray, weight: np.ndarray
    ) -> None:
        """Store each child's probability of a rise in its leftmost leaf. Later splits overwrite it."""
        levels_below = self.spec.max_depth - len(self.levels) - 1
        leaf = (child << levels_below) - (1 << self.spec.max_depth)
        total = weight.sum(axis=0)
        self.trees["leaf"][tree, leaf] = weight[1] / np.where(total > 0, total, 1)


def _best_cuts(
    row_counts: np.ndarray,
    draw_counts: np.ndarray,
    class_weights: np.ndarray,
    min_rows_leaf: int,
) -> Iterator[np.ndarray]:
    """Run `best_splits` on a level, in batches of nodes that fit in the CPU cache."""
    batch_size = max(BATCH_CELLS // draw_counts[:, 0].size, 1)
    results = []
    for start in range(0, row_counts.shape[1], batch_size):
        nodes = slice(start, start + batch_size)
        weight, positive_weight = weight_by_label = draw_counts[:, nodes].astype(
            np.float64
        )
        weight_by_label *= class_weights[:, nodes, None, None]
        weight += positive_weight
        results.append(
            best_splits(
                row_counts[0, nodes] + row_counts[1, nodes],
                weight,
                positive_weight,
                min_rows_leaf,
            )
        )
    return map(np.concatenate, zip(*results))


def _node_label_totals(left_counts: np.ndarray) -> np.ndarray:
    """Return totals by (label, node), which are the counts left of any feature's last threshold."""
    return left_counts[:, :, 0, -1]


class RandomForestLearner(ForestLearner):
    """Evaluates every bin edge of a node's candidate features, using one histogram pass per level."""

    merge = np.add

    def prepare(self, shard: Shard) -> Shard:
        return shard.binned(self.outline.edges)

    def measure(self, samples: BootstrapSamples) -> np.ndarray:
        samples.descend(self.levels)
        (n_nodes, n_slots), n_bins = self.features.shape, self.outline.n_bins
        histograms = np.zeros((n_slots, 2, n_nodes, n_bins), np.uint32)
        run_offsets = np.arange(2 * n_nodes).reshape(2, n_nodes).T * n_bins
        downcast_offsets = run_offsets.astype(np.min_scalar_type(histograms[0].size))
        row_offsets = downcast_offsets.repeat(samples.run_sizes.ravel())
        flat_idx = np.empty_like(samples.rows)
        for slot, bins in samples.candidates(self.features):
            flat_idx[:] = row_offsets + bins
            np.add.at(histograms[slot].ravel(), flat_idx, samples.tallies)
        return _unpack_row_and_draw_counts(
            np.moveaxis(cumulative_sums(histograms), 0, 2)
        )

    def learn(self, summary: np.ndarray) -> None:
        bins = np.arange(self.outline.n_bins).astype(np.uint8)
        self._split(summary, np.broadcast_to(bins, summary.shape[2:]))

    def result(self) -> np.ndarray:
        return self.outline.in_value_space(self.trees)


class ExtraTreesLearner(ForestLearner):
    """Uses two passes per level: one finds feature ranges, one evaluates a random threshold in each."""

    cuts: np.ndarray | None = None

    @property
    def merge(self) -> np.ufunc:
        return np.maximum if self.cuts is None else np.add

    def prepare(self, shard: Shard) -> Shard:
        return shard.ranked()

    def visit(self, shard: Shard) -> RankedBootstrapSamples:
        tree_ids = self.first_tree + np.arange(len(self.trees))
        return RankedBootstrapSamples(shard.ranked(), self.spec.seed, tree_ids)

    def measure(self, samples: RankedBootstrapSamples) -> np.ndarray:
        samples.descend(self.levels)
        return (
            self._ranges(samples) if self.cuts is None else self._left_of_cuts(samples)
        )

    def learn(self, summary: np.ndarray) -> None:
        if self.cuts is None:
            min_values, max_values = np.where(np.isfinite(summary), summary, 0.0) * [
                [[-1]],
                [[1]],
            ]
            self.cuts = (
                min_values + self.cut_shares * (max_values - min_values)
            ).astype(np.float32)
        else:
            self._split(summary, np.stack([self.cuts, self.cuts], axis=2))
            self.cuts = None

    def result(self) -> np.ndarray:
        return self.trees

    def _ranges(self, samples: RankedBootstrapSamples) -> np.ndarray:
        """Return feature ranges as (-min, max), so both bounds can be merged with `np.maximum`."""
        nonempty, starts = _run_starts(samples.run_sizes.sum(axis=1))
        rank_bounds = np.empty(
            (2, self.features.shape[1], len(nonempty)), samples.inputs.dtype
        )
        for slot, ranks in samples.candidates(self.features):
            np.minimum.reduceat(ranks, starts, out=rank_bounds[0, slot])
            np.maximum.reduceat(ranks, starts, out=rank_bounds[1, slot])
        min_values, max_values = samples.sorted_values[
            self.features[nonempty], rank_bounds.swapaxes(1, 2)
        ]
        ranges = np.full((2, *self.features.shape), -np.inf)
        ranges[:, nonempty] = -min_values, max_values
        return ranges

    def _left_of_cuts(self, samples: RankedBootstrapSamples) -> np.ndarray:
        nonempty, starts = _run_starts(samples.run_sizes.ravel())
        n_nodes, n_slots = self.features.shape
        sums = np.empty((2, n_slots, len(nonempty)), np.uint32)
        sums[1] = np.add.reduceat(samples.tallies, starts, dtype=np.uint32)
        threshold_ranks = samples.ranks_above(self.features, self.cuts)
        for slot, ranks in samples.candidates(self.features):
            left_counts = samples.tallies * (
                ranks < samples.spread(threshold_ranks[:, slot])
            ).view(np.uint8)
            sums[0, slot] = np.add.reduceat(left_counts, starts, dtype=np.uint32)
        packed_counts = np.zeros((2, n_nodes, n_slots, 2), np.uint32)
        packed_counts[nonempty % 2, nonempty // 2] = sums.T
        return _unpack_row_and_draw_counts(packed_counts)
