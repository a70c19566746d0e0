"""Tests for lattice likelihoods, checked against brute-force enumeration of segmentations."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from candlewick.llm.lattice import Lattice, PieceTrie
from candlewick.llm.lm_scoring import score_documents
from candlewick.llm.queries import PIECE_FILE
from candlewick.llm.vocabularies import UnigramVocabulary, resolve_tokenizer_path
from tests.helpers import override_size_limits
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
    split_words,
)

PIECE_WEIGHTS = {
    " ka": 9,
    "ka": 7,
    "karo": 2,
    "ro": 5,
    "a": 8,
    "aa": 3,
    " ": 4,
    "ß": 2,
    "z": 0.1,
}
SMALL_VOCABULARY = UnigramVocabulary.from_weights(
    {piece.encode(): w for piece, w in PIECE_WEIGHTS.items()}
)
PIECE_IDS = {piece: piece_id for piece_id, piece in enumerate(SMALL_VOCABULARY.pieces)}


def enumerate_segmentations(word_bytes):
    if not word_bytes:
        yield []
    for end in range(1, len(word_bytes) + 1):
        if word_bytes[:end] in PIECE_IDS:
            yield from (
                [PIECE_IDS[word_bytes[:end]], *rest]
                for rest in enumerate_segmentations(word_bytes[end:])
            )


def segmentation_probabilities(word, scores):
    return [
        (path, math.exp(scores[path].sum()))
        for path in enumerate_segmentations(f" {word}".encode())
    ]


def log_marginal(word, scores):
    return math.log(sum(prob for _, prob in segmentation_probabilities(word, scores)))


def compute_adapted_scores(train_texts):
    expected_counts = len(PIECE_IDS) * np.exp(SMALL_VOCABULARY.scores)
    expected_counts[0] += len(train_texts)
    for word in (word for text in train_texts for word in split_words(text)):
        for path, prob in segmentation_probabilities(word, SMALL_VOCABULARY.scores):
            np.add.at(
                expected_counts,
                path,
                prob / math.exp(log_marginal(word, SMALL_VOCABULARY.scores)),
            )
    return np.log(expected_counts / expected_counts.sum())


@pytest.mark.parametrize("frequent_words", [1_000, 5])
def test_scores_match_reference_implementation(spark, frequent_words):
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "aaaaaa KARO karo",
                *(generate_text(12, i) for i in range(12)),
            ]
        )
    )
    rows = [(None, "ro"), *rows, rows[-1]]
    train_texts = [text for doc_id, text in rows if doc_id is None or doc_id % 3]
    counts = Counter(
        token for text in train_texts for token in [*split_words(text), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    adapted_scores = compute_adapted_scores(train_texts)

    docs = with_conflicting_columns(documents(spark, rows))
    scored_df = score_documents(
        docs, SMALL_VOCABULARY, F.col("doc_id") % 3 == 0, frequent_words=frequent_words
    )
    for actual, (doc_id, text) in zip(collect_sorted(scored_df), rows, strict=True):
        tokens = [*split_words(text), None]
        n_known = sum(t in counts for t in tokens)
        held_out = doc_id is not None and doc_id % 3 == 0
        assert actual[:5] == (doc_id, held_out, len(tokens), n_known, counts.total())
        base_score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        marginals = [
            (sum(log_marginal(word, scores) for word in tokens[:-1]) + scores[0])
            / math.log(10)
            for scores in (adapted_scores, SMALL_VOCABULARY.scores)
        ]
        assert actual[5:] == pytest.approx((base_score, *marginals), rel=1e-9)


def test_frequent_word_too_long_to_broadcast_is_scored_per_occurrence(spark):
    word = "z" * 70
    occurrences = [i % 4 for i in range(60)]
    docs = documents(spark, [f"{word} " * n for n in occurrences])
    with override_size_limits(spark, task_rows=7):
        scored_rows = collect_sorted(
            score_documents(docs, SMALL_VOCABULARY, F.lit(False))
        )
    word_score = log_marginal(word, SMALL_VOCABULARY.scores)
    eos_score = SMALL_VOCABULARY.scores[0]
    assert [row[3] for row in scored_rows] == [n + 1 for n in occurrences]
    expected = [(n * word_score + eos_score) / math.log(10) for n in occurrences]
    assert [row[-1] for row in scored_rows] == pytest.approx(expected)


def test_very_long_word_does_not_underflow():
    prob_a, prob_aa = np.exp(
        SMALL_VOCABULARY.scores[[PIECE_IDS[b"a"], PIECE_IDS[b"aa"]]]
    )
    growth_rate = (prob_a + math.sqrt(prob_a**2 + 4 * prob_aa)) / 2
    lattice = Lattice(
        pa.array(["a" * 1_000, "a" * 71_000]), PieceTrie(SMALL_VOCABULARY.pieces)
    )
    short_score, long_score = lattice.log_marginals(SMALL_VOCABULARY.scores)
    assert long_score - short_score == pytest.approx(70_000 * math.log(growth_rate))


def test_held_out_text_scores_higher_than_shuffled_text(spark):
    vocabulary = UnigramVocabulary.read(resolve_tokenizer_path(PIECE_FILE))
    unseen = generate_text(200, -1, "sch")
    shuffled = "".join(random.Random(0).sample(unseen, len(unseen)))
    docs = documents(spark, [unseen, shuffled, generate_text(100_000, 1, "sch")])
    unseen_row, shuffled_row, _ = (
        score_documents(docs, vocabulary, F.col("doc_id") < 2).sort("doc_id").collect()
    )
    assert np.exp(vocabulary.scores).sum() == pytest.approx(1)
    assert (
        0 > unseen_row.score > unseen_row.vocabulary_score
        and 2 * unseen_row.score > shuffled_row.score
    )


def test_all_tokens_are_unknown_without_training_rows(spark):
    (row,) = score_documents(
        documents(spark, ["ka ro"]), SMALL_VOCABULARY, F.lit(True)
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)
    assert (row.base_score, row.score) == pytest.approx((0, row.vocabulary_score))
    assert (
        score_documents(documents(spark, []), SMALL_VOCABULARY, F.lit(False)).collect()
        == []
    )
