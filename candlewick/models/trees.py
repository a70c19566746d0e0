"""Fitted trees as fixed-size records, the same format used to store them in a model row.

A tree is a complete binary tree in heap layout: the root is node 1 and node i has children 2i and
2i + 1. A row goes right if its value exceeds the node's split threshold (`cut`). An unsplit node
has an infinite threshold, so its rows follow the left branches to the leaf that holds its value.
The format is purely numeric; loading a model executes no stored code.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Arrays of about this many elements fit in the CPU cache.
BATCH_CELLS = 1 << 16

# The top levels have so few nodes that evaluating all of them is cheaper than a per-row gather.
DENSE_LEVELS = 3

_FLOAT32_MAX = float(np.finfo(np.float32).max)


def tree_dtype(depth: int, n_features: int) -> np.dtype:
    """Return the structured dtype of a tree. `decrease` is the impurity decrease per feature."""
    width = 1 << depth
    return np.dtype(
        [
            ("feature", "<u2", (width,)),
            ("cut", "<f4", (width,)),
            ("leaf", "<f4", (width,)),
            ("decrease", "<f4", (n_features,)),
        ]
    )


def allocate_trees(n_trees: int, depth: int, n_features: int) -> np.ndarray:
    trees = np.zeros(n_trees, tree_dtype(depth, n_features))
    trees["cut"] = np.inf
    return trees


def strip_splits(trees: np.ndarray) -> np.ndarray:
    """Return trees with only `decrease`, usable for feature importances but not for scoring."""
    stripped = allocate_trees(len(trees), 0, trees["decrease"].shape[1])
    stripped["decrease"], stripped["leaf"] = trees["decrease"], np.nan
    return stripped


def get_tree_depth(trees: np.ndarray) -> int:
    return trees.dtype["leaf"].shape[0].bit_length() - 1


def to_input_matrix(values: np.ndarray) -> np.ndarray:
    """Convert feature rows to the finite, feature-major float32 matrix that trees split on."""
    return np.ascontiguousarray(
        np.clip(values, -_FLOAT32_MAX, _FLOAT32_MAX).T, np.float32
    )


def leaf_values(
    trees: np.ndarray, inputs: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each batch's row slice and its leaf values, with shape (trees, rows)."""
    n_rows = inputs.shape[1]
    batch_size = max(BATCH_CELLS // len(trees), 1)
    dense_depth = min(DENSE_LEVELS, get_tree_depth(trees))
    levels = [
        slice(1 << level, 2 << level)
        for level in range(dense_depth, get_tree_depth(trees))
    ]
    offsets = [
        trees["feature"][:, nodes].ravel().astype(np.intp) * n_rows for nodes in levels
    ]
    thresholds = [trees["cut"][:, nodes].ravel() for nodes in levels]
    leaves = trees["leaf"].ravel().astype(np.float64)
    # With nodes indexed across all trees, the children are still 2i and 2i + 1 on the next level.
    first_nodes = np.arange(len(trees))[:, None] << dense_depth
    for start in range(0, n_rows, batch_size):
        batch = slice(start, start + batch_size)
        rows = np.arange(start, min(start + batch_size, n_rows))
        node = first_nodes + _node_indices_at_level(
            dense_depth, trees, inputs[:, batch]
        )
        for offset, threshold in zip(offsets, thresholds):
            flat_indices = offset.take(node)
            flat_indices += rows
            goes_right = inputs.take(flat_indices) > threshold.take(node)
            node += node
            node += goes_right.view(np.uint8)
        yield batch, leaves.take(node)


def _node_indices_at_level(
    level: int, trees: np.ndarray, inputs: np.ndarray
) -> np.ndarray:
    """Return the index within a top level of the node each row (axis 1) reaches in each tree."""
    node_indices = np.zeros((len(trees), inputs.shape[1]), np.uint8)
    for width in (1 << depth for depth in range(level)):
        goes_right = np.zeros(node_indices.shape, bool)
        for index in range(width):
            feature = trees["feature"][:, width + index]
            threshold = trees["cut"][:, width + index]
            goes_right |= (node_indices == index) & (
                inputs[feature] > threshold[:, None]
            )
        node_indices += node_indices + goes_right.view(np.uint8)
    return node_indices


def logistic(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)
