"""Gradient boosting training, with one pass over the shards per tree level per stage.

Fixed overhead dominates a pass over few rows, so small fits are batched into the same passes. Node
IDs are global across the batch: fit i has root i, and node i has children 2i and 2i + 1.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property
from itertools import pairwise

import numpy as np

from candlewick.models import draws
from candlewick.models.specs import GradientBoosting
from candlewick.models.splits import (
    PACKED_ROW_UNIT,
    SHARD_ROWS,
    FitMetadata,
    Shard,
    best_splits,
    cumulative_sums,
    unpack_counts_and_sums,
)
from candlewick.models.trees import (
    BATCH_CELLS,
    allocate_trees,
    get_tree_depth,
    logistic,
)

# Fixed-point scale for residuals. Summing them as scaled integers keeps the sums exact.
RESIDUAL_SCALE = 2.0**19

# Up to this average number of rows per fit, call overhead costs more than a per-row lookup.
SHORT_FIT_ROWS = 4_000

_LABELS = np.array([[0], [1]])


class StageRows:
    """A shard's per-row state for the current stage: residuals and node assignments."""

    def __init__(self, shard: Shard, n_bins: int) -> None:
        self.shard, self.n_bins = shard, n_bins
        self.labels = shard.labels.astype(np.uint8)
        self.margins = np.zeros(len(shard.labels)) + shard.margins
        offsets = [*shard.fit_starts, len(shard.labels)]
        self.spans = [slice(*bounds) for bounds in pairwise(offsets)]
        self.roots = np.arange(len(self.spans), dtype=np.uint16).repeat(
            np.diff(offsets)
        )
        self.is_short = len(self.labels) <= SHORT_FIT_ROWS * len(self.spans)
        self.stage: int | None = None
        self._subsamples: dict[int, np.ndarray] = {}

    @cached_property
    def _root_cells(self) -> np.ndarray:
        """Flat root histogram index for each row (axis 0) and feature, constant across stages."""
        n_features = len(self.shard.inputs)
        groups = 2 * self.roots.astype(np.intp) + self.labels
        indices = (groups[:, None] * n_features + np.arange(n_features)) * self.n_bins
        indices += self.shard.inputs.T
        return indices

    def add_up(
        self,
        nodes: np.ndarray,
        n_nodes: int,
        values: np.ndarray,
        subset: np.ndarray | None = None,
    ) -> np.ndarray:
        """Sum `values` by (node, label, feature, bin) over all rows or the indices in `subset`."""
        if self.is_short:
            return self._add_up_at_once(nodes, n_nodes, values, subset)
        columns = (self.shard.inputs, 2 * nodes + self.labels, values)
        if subset is not None:
            columns = (column.take(subset, axis=-1, mode="wrap") for column in columns)
        return _build_histograms(*columns, 2 * n_nodes, self.n_bins).reshape(
            n_nodes, 2, -1, self.n_bins
        )

    def _add_up_at_once(
        self,
        nodes: np.ndarray,
        n_nodes: int,
        values: np.ndarray,
        subset: np.ndarray | None,
    ) -> np.ndarray:
        indices = self._root_cells
        n_features = len(self.shard.inputs)
        node_stride = 2 * n_features * self.n_bins
        if subset is not None:
            indices = indices.take(subset, axis=0)
            values = values.take(subset)
        if n_nodes > len(self.spans):
            offsets = (nodes - self.roots)[slice(None) if subset is None else subset]
            indices = indices.ravel() + (offsets.astype(np.intp) * node_stride).repeat(
                n_features
            )
        sums = np.zeros(n_nodes * node_stride, np.int64)
        np.add.at(sums, indices.ravel(), values.astype(np.int64).repeat(n_features))
        return sums.reshape(n_nodes, 2, n_features, self.n_bins)

    def follow(
        self, spec: GradientBoosting, trees: np.ndarray, stage: int, depth: int
    ) -> None:
        if self.stage != stage:
            if self.stage is not None:
                self.margins += trees["leaf"][self.stage].take(self.node)
            self._begin(spec, stage)
        for level in range(self.depth, depth):
            self.node = self._next_nodes(trees[stage], level)
        self.depth = depth

    def _next_nodes(self, trees: np.ndarray, level: int) -> np.ndarray:
        if not self.is_short:
            return _route_to_children(
                trees, level, self.node, self.shard.inputs, self.spans
            )
        level_slice = slice(1 << level, 2 << level)
        node = self.node.astype(np.intp)
        indices = (trees["feature"][:, level_slice].astype(np.intp) * len(node)).take(
            node
        )
        indices += np.arange(len(node))
        goes_right = self.shard.inputs.take(indices) > trees["cut"][
            :, level_slice
        ].take(node)
        return self.node + self.node + goes_right.view(np.uint8)

    def _begin(self, spec: GradientBoosting, stage: int) -> None:
        shard, n_rows = self.shard, len(self.labels)
        self.stage, self.depth, self.node = stage, 0, self.roots
        if stage not in self._subsamples:
            stages = np.arange(stage, spec.n_trees)[: max(BATCH_CELLS // n_rows, 1)]
            masks = draws.in_subsample(
                spec.seed, stages, shard.sample_nos, spec.subsample
            )
            self._subsamples = dict(zip(stages.tolist(), masks))
        self.fitted = self._subsamples[stage]
        self.errors = np.abs(shard.labels - logistic(self.margins)) * self.fitted
        self.tallies = (
            np.rint(self.errors * RESIDUAL_SCALE) + self.fitted * PACKED_ROW_UNIT
        )


def _build_histograms(
    bins: np.ndarray, groups: np.ndarray, values: np.ndarray, n_groups: int, n_bins: int
) -> np.ndarray:
    """Sum per-row `values` by (group, feature, bin).

    With enough rows to fill a joint histogram, features are paired so that each pair takes one pass.
    """
    sums = np.empty((n_groups, len(bins), n_bins))
    n_joint = n_groups * n_bins**2
    n_paired = len(bins) // 2 * 2 if 2 * len(values) > n_joint else 0
    group_offsets = groups.astype(np.min_scalar_type(n_joint)) * n_bins
    for feature in range(0, n_paired, 2):
        indices = (group_offsets + bins[feature]) * n_bins + bins[feature + 1]
        joint = np.bincount(indices, values, n_joint).reshape(n_groups, n_bins, n_bins)
        sums[:, feature] = np.einsum("gab->ga", joint)
        sums[:, feature + 1] = np.einsum("gab->gb", joint)
    if n_unpaired := len(bins) - n_paired:
        n_cells = n_groups * n_bins
        indices = (
            group_offsets + bins[n_paired:] + np.arange(n_unpaired)[:, None] * n_cells
        )
        unpaired = np.bincount(
            indices.ravel(), np.tile(values, n_unpaired), n_unpaired * n_cells
        )
        sums[:, n_paired:] = unpaired.reshape(n_unpaired, n_groups, n_bins).swapaxes(
            0, 1
        )
    return sums


def _route_to_children(
    trees: np.ndarray,
    level: int,
    node: np.ndarray,
    bins: np.ndarray,
    fit_slices: Sequence[slice],
) -> np.ndarray:
    """Return each row's child node, given one tree and one row slice per fit.

    For shallow trees, evaluating every split on all of a fit's rows is faster than a gather.
    """
    level_slice = slice(1 << level, 2 << level)
    goes_right = np.zeros(len(node), bool)
    splits = zip(
        *(trees[field][:, level_slice].ravel().tolist() for field in ("feature", "cut"))
    )
    for node_id, (feature, cut) in enumerate(splits):
        if cut < np.inf:
            rows = fit_slices[node_id >> level]
            goes_right[rows] |= (node[rows] == node_id) & (
                bins[feature, rows] > int(cut)
            )
    return node + node + goes_right.view(np.uint8)


def _route_to_leaves(tree: np.ndarray, bins: np.ndarray) -> np.ndarray:
    node = np.zeros(bins.shape[1], np.min_scalar_type(tree["leaf"].size))
    for level in range(get_tree_depth(tree)):
        node = _route_to_children(tree, level, node, bins, [slice(None)])
    return node


def _unpack_counts_and_residuals(summary: np.ndarray) -> np.ndarray:
    return unpack_counts_and_sums(summary[0]) if len(summary) == 1 else summary


def _n_rows(totals: np.ndarray) -> np.ndarray:
    """Return each node's row count from its per-label totals."""
    return _unpack_counts_and_residuals(totals[..., 0] + totals[..., 1])[0]


class BoostingLearner:
    """Fits each tree to the residuals by least squares and sets leaf values with one Newton step.

    Balanced classes have even prior odds, so the initial margin is 0. Below the root, histograms are
    built only for the smaller child of a split; the sibling's are derived by histogram subtraction.

    Given metadata for several fits, trains one booster per fit on their binned, concatenated shards.
    """

    merge = np.add
    first_tree = 0

    def __init__(
        self, spec: GradientBoosting, metadata: FitMetadata, *others: FitMetadata
    ) -> None:
        self.spec = spec
        self.outline = metadata
        self.outlines = (metadata, *others)
        self.class_weights = np.array([meta.class_weights for meta in self.outlines])
        trees = allocate_trees(
            spec.n_trees * len(self.outlines), spec.max_depth, len(metadata.edges)
        )
        self.trees = trees.reshape(spec.n_trees, -1)
        self.fills_one_shard = (
            sum(meta.label_counts.sum() for meta in self.outlines) <= SHARD_ROWS
        )
        self.stage = self.depth = 0
        self.parents = self.smaller_child = np.empty(0)
        if not any(meta.label_counts.all() for meta in self.outlines):
            self.stage = spec.n_trees

    @property
    def finished(self) -> bool:
        return self.stage == self.spec.n_trees

    def prepare(self, shard: Shard) -> Shard:
        shard = shard.binned(self.outline.edges)
        if shard.n_stages == self.stage:
            return shard
        margins = np.zeros(len(shard.labels)) + shard.margins
        for tree in self.trees[shard.n_stages : self.stage]:
            margins += (
                tree["leaf"]
                .astype(np.float64)
                .take(_route_to_leaves(tree, shard.inputs))
            )
        return replace(shard, margins=margins, n_stages=self.stage)

    def visit(self, shard: Shard) -> StageRows:
        return StageRows(self.prepare(shard), self.outline.n_bins)

    def measure(self, rows: StageRows) -> np.ndarray:
        rows.follow(self.spec, self.trees, self.stage, self.depth)
        if self.depth == self.spec.max_depth:
            return self._leaf_sums(rows)
        return self._histograms(rows)

    def learn(self, summary: np.ndarray) -> None:
        if self.depth == self.spec.max_depth:
            self._set_leaves(summary)
            self.stage, self.depth = self.stage + 1, 0
        else:
            self._split(summary)
            self.depth += 1

    def result(self) -> np.ndarray:
        """Return all trees, concatenated in fit order. A single-class fit predicts that class."""
        boosters = []
        for metadata, trees in zip(self.outlines, self.trees.T):
            if not metadata.label_counts.all():
                trees = allocate_trees(
                    len(trees), self.spec.max_depth, len(metadata.edges)
                )
                trees["leaf"][0] = np.inf if metadata.label_counts[1] else -np.inf
            boosters.append(metadata.in_value_space(trees))
        return np.concatenate(boosters)

    @property
    def _n_nodes(self) -> int:
        return len(self.outlines) << self.depth

    def _node_weights(self) -> np.ndarray:
        """Return the class weights, indexed by (node, label)."""
        return self.class_weights.repeat(1 << self.depth, axis=0)

    def _histograms(self, rows: StageRows) -> np.ndarray:
        """Build cumulative histograms indexed by (statistic, computed node, label, feature, cut).

        The first axis holds the row count and residual sum, either packed or as separate entries.
        """
        if self.depth:
            in_smaller_child = (
                rows.node == self.smaller_child.astype(rows.node.dtype)[:, None]
            )
            subset = np.flatnonzero(in_smaller_child.any(axis=0) & rows.fitted)
            sums = rows.add_up(rows.node >> 1, self._n_nodes // 2, rows.tallies, subset)
        else:
            sums = rows.add_up(rows.node, self._n_nodes, rows.tallies)
        return self._mergeable(cumulative_sums(sums.astype(np.int64, copy=False)))

    def _mergeable(self, packed: np.ndarray) -> np.ndarray:
        """Unpack counts and sums unless all rows fit in one shard, where they cannot overflow."""
        return packed[None] if self.fills_one_shard else unpack_counts_and_sums(packed)

    def _split(self, summary: np.ndarray) -> None:
        if self.depth:
            shape = (len(summary), self._n_nodes, *summary.shape[2:])
            smaller_histograms = summary
            summary = np.empty(shape, summary.dtype)
            summary[:, self.smaller_child] = smaller_histograms
            summary[:, self.smaller_child ^ 1] = self.parents - smaller_histograms
        node_ids = np.arange(self._n_nodes)
        n_features = summary.shape[3]
        row_counts = _n_rows(summary[..., 0, -1])
        (feature, cut), (gain, n_left) = np.zeros(
            (2, len(node_ids)), np.intp
        ), np.zeros((2, len(node_ids)))
        if len(nodes := node_ids[row_counts >= 2 * self.spec.min_rows_leaf]):
            feature[nodes], cut[nodes], gain[nodes], n_left[nodes] = self._best_cuts(
                summary, nodes
            )

        should_split = (gain > 0) & (row_counts >= self.spec.min_rows_split)
        trees = self.trees[self.stage]
        level_slice = slice(1 << self.depth, 2 << self.depth)
        trees["feature"][:, level_slice] = feature.reshape(len(trees), -1)
        trees["cut"][:, level_slice] = np.where(should_split, cut, np.inf).reshape(
            len(trees), -1
        )
        indices = (node_ids >> self.depth) * n_features + feature
        decrease = np.bincount(indices, gain * should_split, len(trees) * n_features)
        trees["decrease"] += decrease.reshape(len(trees), -1) / RESIDUAL_SCALE**2
        right_is_smaller = ~should_split | (2 * n_left > row_counts)
        self.parents, self.smaller_child = summary, 2 * node_ids + right_is_smaller

    def _best_cuts(
        self, summary: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the `best_splits` result for `nodes`, plus each left child's row count."""
        by_group = summary.reshape(len(summary), -1, *summary.shape[3:])
        sums = _unpack_counts_and_residuals(by_group.take(2 * nodes + _LABELS, axis=1))
        (weight, pos_class_weight), (neg_class_errors, residual) = sums
        row_counts = weight + pos_class_weight
        sums *= self.class_weights[nodes >> self.depth].T[..., None, None]
        weight += pos_class_weight
        residual -= neg_class_errors
        feature, cut, gain = best_splits(
            row_counts, weight, residual, self.spec.min_rows_leaf
        )
        return feature, cut, gain, row_counts[np.arange(len(nodes)), feature, cut]

    def _leaf_sums(self, rows: StageRows) -> np.ndarray:
        """Sum absolute residuals and Hessians, indexed by (statistic, leaf, label)."""
        indices = (2 * rows.node + rows.labels).astype(np.intp)
        values = (rows.errors, rows.errors * (1 - rows.errors))
        sums = [
            np.bincount(indices, np.rint(v * RESIDUAL_SCALE), 2 * self._n_nodes)
            for v in values
        ]
        return np.reshape(sums, (2, -1, 2))

    def _set_leaves(self, summary: np.ndarray) -> None:
        errors, hessians = summary * self._node_weights()
        hessian_sum = hessians.sum(axis=1)
        step = (errors[:, 1] - errors[:, 0]) / np.where(
            hessian_sum > 0, hessian_sum, np.inf
        )
        steps_by_fit = step.reshape(len(self.outlines), -1)
        self.trees["leaf"][self.stage] = self.spec.learning_rate * steps_by_fit


class DistributedBoostingLearner(BoostingLearner):
    """Trains the same trees without a separate leaf pass, for data that is expensive to scan.

    The pass for the last level also sums the Hessians for every candidate split.
    """

    def measure(self, rows: StageRows) -> np.ndarray:
        histograms = super().measure(rows)
        if self.depth < self.spec.max_depth - 1:
            return histograms
        row_hessians = np.rint(rows.errors * (1 - rows.errors) * RESIDUAL_SCALE)
        flat_shape = (-1, *histograms.shape[2:])
        hessians = rows.add_up(rows.node, 1 << self.depth, row_hessians)
        return np.concatenate([histograms.reshape(flat_shape), hessians.cumsum(axis=3)])

    def learn(self, summary: np.ndarray) -> None:
        if self.depth < self.spec.max_depth - 1:
            super().learn(summary)
            return
        n_nodes = 1 << self.depth
        histograms, hessians = np.split(summary, [-n_nodes])
        super().learn(histograms.reshape(2, -1, *summary.shape[1:]))

        (tree,) = self.trees[self.stage]
        prefix_sums = np.stack([self.parents[1], hessians], axis=1)
        cut = np.minimum(tree["cut"][n_nodes:], self.outline.n_bins - 1).astype(np.intp)
        left = prefix_sums[np.arange(n_nodes), :, :, tree["feature"][n_nodes:], cut]
        leaf_sums = np.stack([left, prefix_sums[..., 0, -1] - left], axis=1).reshape(
            -1, 2, 2
        )
        super().learn(leaf_sums.swapaxes(0, 1))
        self.parents = np.empty(0)

    def _mergeable(self, packed: np.ndarray) -> np.ndarray:
        return unpack_counts_and_sums(packed)
