"""Test that small boosting models trained in shared passes match those trained independently."""

import numpy as np
import pytest

from candlewick.models import boosting
from candlewick.models.boosting import BoostingLearner
from candlewick.models.fitting import train_part
from candlewick.models.specs import GradientBoosting
from candlewick.models.splits import SHARD_ROWS, Shard, take_first_rows
from candlewick.models.trees import to_input_matrix


def make_nested_folds(sizes):
    """Build nested folds with per-fold feature subsets. The first 60 rows all have label 0."""
    rng = np.random.default_rng(0)
    sample_nos = np.arange(max(sizes))
    values = rng.normal(size=(len(sample_nos), 5))
    labels = ((rng.normal(values[:, 0]) > 1) & (sample_nos >= 60)).astype(np.int32)
    shard_indices = np.split(sample_nos, range(SHARD_ROWS, len(sample_nos), SHARD_ROWS))
    shards = [
        Shard(indices, labels[indices], to_input_matrix(values[indices]))
        for indices in shard_indices
    ]
    return [take_first_rows(shards, n, rng.permutation(5)[:3].tolist()) for n in sizes]


@pytest.mark.parametrize(
    ("sizes", "depth", "rows_together"),
    [
        ([60, 70, 300, 450, 600, 750], 3, [2_230]),
        ([20, 40], 3, []),
        (
            [20_000, 30_000, 40_000, 70_000],
            3,
            [50_000, 40_000, SHARD_ROWS, 70_000 - SHARD_ROWS],
        ),
        ([300, 450, 600], 6, [750, 600]),
        ([300, 450], 9, [300, 450]),
    ],
)
def test_folds_train_in_bounded_batches_and_match_independent_fits(
    sizes, depth, rows_together, monkeypatch
):
    spec = GradientBoosting(4, depth)
    folds = make_nested_folds(sizes)
    expected = [
        trees.tobytes() for fold in folds for _, trees in train_part(spec, [fold], 0, 1)
    ]
    batch_sizes = []
    original_measure = BoostingLearner.measure

    def spy_measure(learner, batch):
        batch_sizes.append(len(batch.labels))
        return original_measure(learner, batch)

    monkeypatch.setattr(BoostingLearner, "measure", spy_measure)
    assert [trees.tobytes() for _, trees in train_part(spec, folds, 0, 1)] == expected
    assert sorted(batch_sizes) == sorted(rows_together * spec.n_trees * (depth + 1))


def test_split_search_skips_nodes_too_small_for_two_leaves(monkeypatch):
    spec = GradientBoosting(4)
    node_sizes = []
    original_best_splits = boosting.best_splits

    def spy_best_splits(row_counts, *args):
        node_sizes.extend(row_counts[:, 0, -1])
        return original_best_splits(row_counts, *args)

    monkeypatch.setattr(boosting, "best_splits", spy_best_splits)
    list(train_part(spec, make_nested_folds([120, 300]), 0, 1))
    assert min(node_sizes) >= 2 * spec.min_rows_leaf


@pytest.mark.parametrize("limit", ["SHORT_FIT_ROWS", "SHARD_ROWS"])
def test_small_and_large_fit_paths_produce_identical_trees(limit, monkeypatch):
    spec = GradientBoosting(20)
    folds = make_nested_folds([60, 70, 300, 750])
    small_fit_trees = [trees.tobytes() for _, trees in train_part(spec, folds, 0, 1)]
    monkeypatch.setattr(boosting, limit, 0)
    assert [
        trees.tobytes() for _, trees in train_part(spec, folds, 0, 1)
    ] == small_fit_trees
