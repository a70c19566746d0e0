"""Tests that check every node of the fitted trees against a brute-force reference."""

from dataclasses import replace

import numpy as np
import pytest

from candlewick.models import draws, forest
from candlewick.models.bins import QuantileSearch, compute_fit_metadata
from candlewick.models.fitting import run_learner
from candlewick.models.learners import (
    make_learners,
    make_distributed_learners,
    count_required_passes,
)
from candlewick.models.specs import ExtraTrees, GradientBoosting, RandomForest
from candlewick.models.splits import SHARD_ROWS, Shard
from candlewick.models.trees import to_input_matrix, leaf_values
from tests.brute_force import pairwise_auc

N_ROWS, N_FEATURES = 700, 9
FOREST = RandomForest(n_trees=6)
EXTRA = ExtraTrees(n_trees=6)
BOOSTER = GradientBoosting(n_trees=8)
FOREST_SPECS = [
    FOREST,
    replace(FOREST, balance_each_tree=False),
    RandomForest(2, n_bins=256),
    EXTRA,
]


@pytest.fixture(scope="module")
def data():
    rng = np.random.default_rng(0)
    values = rng.normal(size=(N_ROWS, N_FEATURES))
    values[:, 1] = values[:, 1].round()
    values[:, 2] = 7.0
    labels = (rng.random(N_ROWS) < 1 / (1 + np.exp(1.5 - values[:, 0]))).astype(
        np.int32
    )
    return to_input_matrix(values), labels


def make_shards(inputs, labels, n_shards):
    shard_indices = np.array_split(np.arange(len(labels)), n_shards)
    return [
        Shard(indices, labels[indices], inputs[:, indices].copy())
        for indices in shard_indices
    ]


def fit(spec, inputs, labels, n_shards=1, rows_held=N_ROWS):
    shards = make_shards(inputs, labels, n_shards)
    learners = make_learners(spec, compute_fit_metadata(shards, spec.n_bins), rows_held)
    return np.concatenate(
        [
            run_learner(learner, list(map(learner.prepare, shards)))
            for learner in learners
        ]
    )


def quantile_cuts(values, spec):
    """Return the midpoint thresholds that split `values` into `spec.n_bins` equal-frequency bins."""
    sorted_values = np.sort(values).astype(float)
    split_indices = [len(values) * i // spec.n_bins for i in range(1, spec.n_bins)]
    return [(sorted_values[i - 1] + sorted_values[i]) / 2 for i in split_indices]


def predict_leaf_values(trees, inputs):
    return np.concatenate([values for _, values in leaf_values(trees, inputs)], axis=1)


def iter_nodes(tree, inputs, node_mask, node=1):
    """Yield (node, node_mask, left_mask) in preorder. Masks select rows; left_mask is None for a leaf."""
    if node >= len(tree["cut"]) or np.isinf(tree["cut"][node]):
        yield node, node_mask, None
        return
    left_mask = node_mask & (inputs[tree["feature"][node]] <= tree["cut"][node])
    yield node, node_mask, left_mask
    yield from iter_nodes(tree, inputs, left_mask, 2 * node)
    yield from iter_nodes(tree, inputs, node_mask & ~left_mask, 2 * node + 1)


def squared_error(target, weight, mask):
    mean = np.average(target[mask], weights=weight[mask])
    return (weight[mask] * (target[mask] - mean) ** 2).sum()


def split_gain(target, weight, node_mask, left_mask, spec):
    if min(left_mask.sum(), (node_mask & ~left_mask).sum()) < spec.min_rows_leaf:
        return 0.0
    child_error = squared_error(target, weight, left_mask) + squared_error(
        target, weight, node_mask & ~left_mask
    )
    return squared_error(target, weight, node_mask) - child_error


def assert_best_split(spec, node, node_mask, left_mask, gains, target, weight):
    if left_mask is None:
        at_max_depth = node >= 2**spec.max_depth
        assert (
            at_max_depth or node_mask.sum() < spec.min_rows_split or max(gains) < 1e-9
        )
    else:
        assert node_mask.sum() >= spec.min_rows_split
        assert split_gain(target, weight, node_mask, left_mask, spec) == pytest.approx(
            max(gains), rel=1e-4
        )


def balanced_class_weights(labels, counts):
    class_totals = np.bincount(labels, counts)
    return (class_totals.sum() / (2 * class_totals))[labels]


@pytest.mark.parametrize("spec", FOREST_SPECS)
def test_forest_nodes_use_best_valid_split(data, spec):
    inputs, labels = data
    trees = fit(spec, inputs, labels)
    n_split_features = spec.features_per_split(N_FEATURES)
    bags = draws.bootstrap_counts(spec.seed, np.arange(len(trees)), np.arange(N_ROWS))
    for tree_index, (tree, counts, values) in enumerate(
        zip(trees, bags, predict_leaf_values(trees, inputs))
    ):
        weight = counts * balanced_class_weights(labels, np.ones(N_ROWS))
        weight *= (
            balanced_class_weights(labels, counts) if spec.balance_each_tree else 1
        )
        impurity_decrease = np.zeros(N_FEATURES)
        for node, node_mask, left_mask in iter_nodes(tree, inputs, counts > 0):
            (uniforms,) = draws.node_uniforms(
                spec.seed,
                np.array([tree_index]),
                np.array([node]),
                N_FEATURES + n_split_features,
            )
            gains = []
            for feature, fraction in zip(
                uniforms[:N_FEATURES].argsort(), uniforms[N_FEATURES:]
            ):
                node_inputs = inputs[feature, node_mask]
                random_thresholds = [
                    node_inputs.min()
                    + fraction * (node_inputs.max() - node_inputs.min())
                ]
                for threshold in (
                    random_thresholds
                    if spec is EXTRA
                    else quantile_cuts(inputs[feature], spec)
                ):
                    candidate_mask = node_mask & (inputs[feature] <= threshold)
                    gains.append(
                        split_gain(labels, weight, node_mask, candidate_mask, spec)
                    )
            assert_best_split(spec, node, node_mask, left_mask, gains, labels, weight)
            if left_mask is None:
                positive_rate = np.average(labels[node_mask], weights=weight[node_mask])
                np.testing.assert_allclose(values[node_mask], positive_rate, rtol=1e-6)
            else:
                impurity_decrease[tree["feature"][node]] += 2 * max(gains)
        np.testing.assert_allclose(tree["decrease"], impurity_decrease, rtol=1e-4)


def test_booster_stages_fit_residuals_with_newton_leaf_values(data):
    inputs, labels = data
    trees = fit(BOOSTER, inputs, labels)
    weight = balanced_class_weights(labels, np.ones(N_ROWS))
    margin = np.zeros(N_ROWS)
    subsample_masks = draws.in_subsample(
        BOOSTER.seed, np.arange(len(trees)), np.arange(N_ROWS), 0.8
    )
    for tree, subsample_mask, values in zip(
        trees, subsample_masks, predict_leaf_values(trees, inputs)
    ):
        p = 1 / (1 + np.exp(-margin))
        for node, node_mask, left_mask in iter_nodes(tree, inputs, subsample_mask):
            gains = [
                split_gain(
                    labels - p,
                    weight,
                    node_mask,
                    node_mask & (feature_values <= threshold),
                    BOOSTER,
                )
                for feature_values in inputs
                for threshold in quantile_cuts(feature_values, BOOSTER)
            ]
            assert_best_split(
                BOOSTER, node, node_mask, left_mask, gains, labels - p, weight
            )
            if left_mask is None:
                newton_step = (weight * (labels - p))[node_mask].sum() / (
                    weight * p * (1 - p)
                )[node_mask].sum()
                np.testing.assert_allclose(
                    values[node_mask], 0.05 * newton_step, atol=1e-6
                )
        margin += values


@pytest.mark.parametrize("spec", [FOREST, EXTRA, BOOSTER])
def test_trees_do_not_depend_on_shards_or_batches(data, spec):
    unsharded_trees = fit(spec, *data)
    sharded_trees = fit(spec, *data, n_shards=23, rows_held=100_000)
    assert unsharded_trees.tobytes() == sharded_trees.tobytes()


@pytest.mark.parametrize("spec", [FOREST, EXTRA, BOOSTER])
def test_nodes_below_min_rows_are_not_split(data, spec):
    inputs, labels = data
    trees = fit(replace(spec, min_rows_leaf=1), inputs[:, :39], labels[:39])
    assert np.isinf(trees["cut"]).all()


@pytest.mark.parametrize("n_rows", [16_384, 16_386, 50_000])
@pytest.mark.parametrize("spec", [FOREST, BOOSTER], ids=lambda spec: spec.name)
def test_auc_on_periodic_series_is_high_at_any_size(spec, n_rows):
    u = np.random.default_rng(1).random(n_rows)
    is_odd = np.arange(n_rows) % 2
    inputs = to_input_matrix((u + 10 * is_odd)[:, None])
    labels = is_odd * (u > 0.5)
    scores = predict_leaf_values(fit(spec, inputs, labels), inputs).sum(axis=0)
    assert pairwise_auc(scores[-4_000:], labels[-4_000:]) > 0.99


@pytest.mark.parametrize(
    ("n_rows", "n_bins"), [(N_ROWS, 64), (N_ROWS, 256), (3, 64), (1, 2)]
)
def test_quantile_search_matches_sort_based_bin_edges(data, n_rows, n_bins):
    shards = make_shards(data[0][:, :n_rows], data[1][:n_rows], min(n_rows, 7))
    actual = run_learner(QuantileSearch(n_rows, N_FEATURES, n_bins), shards)
    expected = compute_fit_metadata(shards, n_bins)
    assert actual.edges.tobytes() == expected.edges.tobytes()
    assert actual.label_counts.tolist() == expected.label_counts.tolist()


@pytest.mark.parametrize(
    "spec", [GradientBoosting(), GradientBoosting(9, 1, n_bins=256)]
)
def test_distributed_booster_takes_one_pass_per_level_and_matches_local_fit(data, spec):
    shards = make_shards(*data, 2)
    (learner,) = make_distributed_learners(
        spec, compute_fit_metadata(shards, spec.n_bins)
    )
    assert count_required_passes(spec) == spec.n_trees * spec.max_depth
    for pass_index in range(count_required_passes(spec)):
        shards = (
            shards if pass_index % 10 else [learner.prepare(shard) for shard in shards]
        )
        learner.learn(sum(learner.measure(learner.visit(shard)) for shard in shards))
    assert learner.finished and learner.result().tobytes() == fit(spec, *data).tobytes()


def test_extra_trees_uint16_rank_splits_match_value_splits(data):
    inputs, _ = data
    (shard,) = make_shards(*data, 1)
    (learner,) = make_learners(
        EXTRA, compute_fit_metadata([shard], EXTRA.n_bins), N_ROWS
    )
    bags = learner.visit(learner.prepare(shard))
    assert bags.inputs.dtype == np.uint16
    for thresholds in (inputs[:, 0], inputs.min(axis=1) - 1, inputs.max(axis=1)):
        rank_thresholds = bags.ranks_above(np.arange(N_FEATURES), thresholds)
        np.testing.assert_array_equal(
            bags.inputs < rank_thresholds[:, None], inputs <= thresholds[:, None]
        )


@pytest.mark.parametrize("spec", [FOREST, EXTRA])
def test_per_node_scan_produces_identical_trees(data, spec, monkeypatch):
    expected = fit(spec, *data)
    monkeypatch.setattr(forest, "LARGE_NODE_ROWS", 0)
    assert fit(spec, *data, n_shards=9).tobytes() == expected.tobytes()


def test_booster_histograms_two_features_per_pass_without_changing_trees(
    data, monkeypatch
):
    inputs = np.tile(data[0], 30)
    labels = np.tile(data[1], 30)
    expected = fit(BOOSTER, inputs, labels, n_shards=30)
    input_sizes = []
    original_bincount = np.bincount
    assert fit(BOOSTER, inputs, labels).tobytes() == expected.tobytes()

    def spy_bincount(bin_indices, *args):
        input_sizes.append(len(bin_indices))
        return original_bincount(bin_indices, *args)

    shards = make_shards(inputs, labels, 1)
    (learner,) = make_learners(
        BOOSTER, compute_fit_metadata(shards, BOOSTER.n_bins), len(labels)
    )
    monkeypatch.setattr(np, "bincount", spy_bincount)
    learner.measure(learner.visit(shards[0]))
    assert sum(input_sizes) == (N_FEATURES + 1) // 2 * len(labels)


def test_random_draws_follow_expected_distributions():
    tree_ids = np.arange(200)
    row_ids = np.arange(5_000)
    counts = draws.bootstrap_counts(1, tree_ids, row_ids).astype(float)
    assert (counts.mean(), counts.var(), (counts == 0).mean()) == pytest.approx(
        (1, 1, np.exp(-1)), abs=0.01
    )
    assert np.abs(np.corrcoef(counts) - np.eye(len(tree_ids))).max() < 0.07
    assert draws.in_subsample(1, tree_ids, row_ids, 0.8).mean() == pytest.approx(
        0.8, abs=0.002
    )
    assert not np.array_equal(counts, draws.bootstrap_counts(2, tree_ids, row_ids))


@pytest.mark.parametrize("spec", [FOREST, EXTRA])
def test_int32_counts_do_not_overflow_with_full_shard_in_one_bin(spec):
    row_ids = np.arange(SHARD_ROWS)
    shard = Shard(
        row_ids, np.ones(SHARD_ROWS, np.int32), np.ones((4, SHARD_ROWS), np.float32)
    )
    (learner,) = make_learners(spec, compute_fit_metadata([shard], spec.n_bins), N_ROWS)
    bags = learner.visit(learner.prepare(shard))
    if spec is EXTRA:
        learner.learn(learner.measure(bags))
    summary = learner.measure(bags)
    counts = draws.bootstrap_counts(spec.seed, np.arange(spec.n_trees), row_ids)
    expected = np.array([(counts > 0).sum(axis=1), counts.sum(axis=1)])
    assert summary.dtype == np.int32 and not summary[:, 0].any()
    assert (summary[:, 1] == expected[:, :, None, None]).all()


@pytest.mark.parametrize("spec", [FOREST, EXTRA])
def test_repeated_fits_reuse_cached_node_draws(data, spec, monkeypatch):
    expected = fit(spec, *data)
    draw_counts = []
    original_node_uniforms = draws.node_uniforms

    def spy_node_uniforms(seed, trees, nodes, count):
        draw_counts.append(len(nodes))
        return original_node_uniforms(seed, trees, nodes, count)

    monkeypatch.setattr(draws, "node_uniforms", spy_node_uniforms)
    assert fit(spec, *data).tobytes() == expected.tobytes() and not any(draw_counts)
    monkeypatch.setattr(forest, "KEPT_LEVEL_NODES", 0)
    assert fit(spec, *data).tobytes() == expected.tobytes() and any(draw_counts)
