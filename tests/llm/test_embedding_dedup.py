"""Tests that LSH collision counting matches brute-force pairwise cosine similarity."""

from math import inf, nan

import numpy as np
import pytest

from candlewick.llm.embedding_dedup import MAX_BLOCK_VECTORS, find_embedding_duplicates
from candlewick.llm.projections import CollisionSearch, normalize_rows
from candlewick.session import configured
from tests.llm.corpora import (
    collect_sorted,
    find_connected_components,
    with_conflicting_columns,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def make_clustered_vectors():
    """Generate clusters near the cosine similarity threshold, exact duplicates and singletons."""
    rng = np.random.default_rng(0)
    centroids = normalize_rows(rng.normal(size=(140, 32))).repeat(
        [200, 60, *[4] * 38, *[1] * 100], axis=0
    )
    vectors = (centroids + rng.normal(0, 0.05, centroids.shape)).astype(np.float32)
    vectors = rng.permutation(np.concatenate([vectors, vectors[:30], 2 * vectors[:5]]))
    return vectors, (rng.random(len(vectors)) < 0.1).astype(int)


@pytest.mark.parametrize(
    ("block_rows", "has_cells"), [(4_096, False), (100, False), (12, True)]
)
def test_edges_and_components_match_brute_force(spark, block_rows, has_cells):
    vectors, labels = make_clustered_vectors()
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    roots = find_connected_components(len(vectors), np.argwhere(np.triu(adjacency, 1)))
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    assert (CollisionSearch().layout(450, block_rows) != (0, 1)) == has_cells
    with configured(spark, {MAX_BLOCK_VECTORS.key: block_rows}):
        assert collect_sorted(
            find_embedding_duplicates(spark.createDataFrame(rows, EMBEDDINGS_SCHEMA))
        ) == [
            (i, adjacency[i].sum() - 1, root, i == root) for i, root in enumerate(roots)
        ]


@pytest.mark.parametrize(("miss_rate", "highest_recall"), [(0.2, 0.98), (1e-5, 1)])
def test_recall_at_threshold_matches_calibration(miss_rate, highest_recall):
    rng, cosine = np.random.default_rng(1), 0.930001
    queries = normalize_rows(rng.normal(size=(3_000, 64)))
    noise = rng.normal(size=(3_000, 64))
    orthogonal = normalize_rows(
        noise - (noise * queries).sum(axis=1, keepdims=True) * queries
    )
    neighbors = cosine * queries + np.sqrt(1 - cosine**2) * orthogonal
    pairs = CollisionSearch(miss_rate=miss_rate).close_pairs(queries, neighbors)
    left, right = map(np.concatenate, zip(*pairs))
    assert (left == right).all()
    assert 1 - miss_rate <= len(left) / len(queries) <= highest_recall


def test_invalid_vectors_never_match_and_null_or_duplicate_ids_are_allowed(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [1.0, inf]]
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (12, [1.0, 1.0], None),
        (13, [1.0, 1.0], None),
        (14, [1.0, 1.0], 2),
        (15, [1.0], 1),
    ]
    rows += [
        (None, [1.0, 1.0], 1),
        *[(20, [3e38, 3e38], 1)] * 2,
        (21, [1e-40, 1e-40], 1),
    ]
    embeddings = with_conflicting_columns(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
    )
    assert collect_sorted(find_embedding_duplicates(embeddings)) == [
        (None, 2, 20, False),
        *((i, 0, i, True) for i in range(16)),
        (20, 2, 20, True),
        (21, 2, 20, False),
    ]


def test_empty_input_returns_empty_result(spark):
    assert (
        find_embedding_duplicates(
            spark.createDataFrame([], EMBEDDINGS_SCHEMA)
        ).collect()
        == []
    )
