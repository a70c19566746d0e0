"""Tests for near-duplicate detection, checked against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from candlewick.llm.components import MAX_EDGES_PER_TASK, label_components
from candlewick.llm.near_dedup import (
    MAX_BLOCK_SHINGLES,
    MAX_BLOCK_SKETCHES,
    drop_near_duplicates,
    find_near_duplicates,
)
from candlewick.llm.odd_sketch import Sketcher
from candlewick.llm.shingles import ShingleSets
from candlewick.session import BROADCAST_ROWS, TASK_ROWS, configured
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    find_connected_components,
    with_conflicting_columns,
    split_words,
)

TINY_LIMITS = {
    MAX_BLOCK_SKETCHES.key: 8,
    MAX_BLOCK_SHINGLES.key: 700,
    BROADCAST_ROWS.key: 0,
}


def shingle_set(text, k):
    words = split_words(text)
    return {tuple(words[i : i + k]) for i in range(max(len(words) - k + 1, 1))} - {()}


def compute_expected_rows(texts, k):
    shingle_sets = [shingle_set(text, k) for text in texts]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 180 * len(a & b) >= 80 * (len(a) + len(b))
    ]
    roots = find_connected_components(len(shingle_sets), edges)
    return [(i, len(shingle_sets[i]), root, i == root) for i, root in enumerate(roots)]


def numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def make_edge_case_corpus(k):
    """Build a corpus of near-duplicate edge cases.

    Includes a large cluster near the similarity threshold, a transitive chain, texts with a
    shared passage, and pairs exactly at and just below the threshold.
    """
    rng = random.Random(k)
    base_words = generate_text(30 * k, 0).split()
    long_text = generate_text(30_000, 9)

    def make_edited_text(n_edits):
        edit_indices = rng.sample(range(len(base_words)), n_edits)
        return " ".join(
            f"x{rng.randrange(2)}" if i in edit_indices else w
            for i, w in enumerate(base_words)
        )

    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("ONE", "one two", "one one", long_text, long_text + " more"),
        *(make_edited_text(rng.randint(1, 4)) for _ in range(120)),
        *(numbered_words(8 * i, 8 * i + 100) for i in range(25)),
        *(
            f"{generate_text(60, 1)} {generate_text(rng.randint(5, 25), i)}"
            for i in range(2, 50)
        ),
        *(numbered_words(1_000, 999 + k + size) for size in (40, 50)),
        *(numbered_words(2_000, 1_999 + k + size) for size in (399, 500)),
        *[generate_text(40, 77)] * 50,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("k", "limits"), [(2, {}), (2, TINY_LIMITS), (5, TINY_LIMITS)], ids=str
)
def test_components_match_pairwise_comparison(spark, k, limits):
    texts = make_edge_case_corpus(k)
    with configured(spark, limits):
        result_df = find_near_duplicates(documents(spark, texts), k).drop(
            "row_key", "n_rows"
        )
        assert collect_sorted(result_df) == compute_expected_rows(texts, k)


@pytest.mark.parametrize("n_shared", [160, 190, 200])
def test_sketches_estimate_high_similarity_with_expected_standard_error(n_shared):
    texts = [
        numbered_words(i, i + size)
        for i in range(0, 80_000, 200)
        for size in (200, n_shared)
    ]
    sketcher, similarity = Sketcher(), n_shared / 200
    samples = sketcher.samples(ShingleSets.hashed(pa.array(texts), 1))
    sketches = sketcher.sketches(samples)
    bands = sketcher.bands(samples)
    estimates = sketcher.similarity(sketches[::2], sketches[1::2])
    assert estimates.mean() == pytest.approx(similarity, abs=0.005)
    assert estimates.std() == pytest.approx(
        sketcher.standard_error(similarity), rel=0.15
    )
    assert (bands[::2] == bands[1::2]).mean() == pytest.approx(similarity**6, abs=0.015)


@pytest.mark.parametrize(
    "limits", [{}, {BROADCAST_ROWS.key: 0, TASK_ROWS.key: 10}], ids=str
)
def test_contracts_graph_exceeding_task_edge_limit(spark, limits):
    rng = random.Random(0)
    path_edges = [(i, i + 1) for i in range(60)]
    star_edges = [(100, i) for i in range(101, 160)]
    edges = (
        path_edges
        + star_edges
        + [tuple(rng.sample(range(200, 300), 2)) for _ in range(50)]
    )
    with configured(spark, {MAX_EDGES_PER_TASK.key: 25} | limits):
        labels = dict(
            label_components(spark.createDataFrame(edges, ["node", "other"])).collect()
        )
    roots = find_connected_components(300, edges)
    assert set(labels) == {node for edge in edges for node in edge}
    assert all(roots[label] == roots[node] for node, label in labels.items())
    assert len(set(labels.values())) == len({roots[node] for node in labels})


def test_keeps_one_row_per_component_with_null_or_duplicate_ids(spark):
    a, b, c = (generate_text(50, seed) for seed in range(3))
    rows = [
        (None, a),
        (5, a),
        (5, a),
        (5, b),
        (None, c),
        (6, None),
        (6, None),
        (5, a + " z"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    actual = [
        (row.doc_id, row.text and row.text.removesuffix(" z"))
        for row in deduped_df.collect()
    ]
    assert len(actual) == 4 and set(actual) == {(5, a), (5, b), (None, c), (6, None)}


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
