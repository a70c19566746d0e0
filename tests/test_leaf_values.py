"""Test that scoring routes each row to the leaf determined by the tree's split thresholds."""

import numpy as np
import pytest

from candlewick.models.trees import to_input_matrix, allocate_trees, leaf_values


def walk(tree, values):
    node = 1
    while node < len(tree["cut"]):
        node = 2 * node + int(values[tree["feature"][node]] > tree["cut"][node])
    return tree["leaf"][node - len(tree["cut"])]


@pytest.mark.parametrize("depth", [1, 3, 4, 8])
def test_feature_values_are_gathered_only_below_top_three_levels(depth):
    rng = np.random.default_rng(depth)
    trees = allocate_trees(5, depth, 4)
    gather_sizes = []
    shape = trees["cut"].shape
    trees["feature"], trees["leaf"] = rng.integers(4, size=shape), rng.random(shape)
    trees["cut"] = rng.choice([-1, 0, 0.5, np.inf], shape)
    inputs = to_input_matrix(rng.integers(-2, 3, (60, 4)))

    class SpyArray(np.ndarray):
        def take(self, indices):
            gather_sizes.append(indices.size)
            return inputs.take(indices)

    ((_, values),) = leaf_values(trees, inputs.view(SpyArray))
    assert values.tolist() == [[walk(tree, row) for row in inputs.T] for tree in trees]
    assert sum(gather_sizes) == max(depth - 3, 0) * values.size
