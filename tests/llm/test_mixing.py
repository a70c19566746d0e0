"""Tests for source mixing: per-source targets, scheduling and block sizes."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from candlewick.llm.mixing import cycling_weights, mix_sources, resample_documents
from tests.helpers import override_size_limits
from tests.llm.corpora import (
    documents,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)

# In code point order, the source weights are 1, 2, 3, 1 and 2. "é" reaches its cap only after two others do.
DOC_SIZES_BY_SOURCE = {
    "Z": [25] * 80,
    "a": [10, 0, 30],
    "é": [20] * 20,
    "😀": [1_000],
    None: [20] * 8,
}
TARGETS = {"Z": 900, "a": 120, "é": 1_200, "😀": 900, None: 480}
WEIGHTING, BLOCK = cycling_weights(1, 2, 3), 16


@pytest.fixture(scope="module")
def docs(spark):
    sizes = [
        (source, size)
        for source, sizes in DOC_SIZES_BY_SOURCE.items()
        for size in sizes
    ]
    rows = [
        (i, generate_text(size, i) or None, None, source)
        for i, (source, size) in enumerate(sizes)
    ]
    return with_conflicting_columns(
        documents(spark, [(None, *rows[0][1:]), *rows[1:], rows[80]])
    )


@pytest.fixture(scope="module")
def mixture(docs):
    return mix_sources(docs, WEIGHTING, block_words=BLOCK)


@pytest.fixture(scope="module")
def spans(mixture):
    return mixture.spans.sort("slot", "slot_offset").collect()


def test_each_source_meets_its_capped_target(mixture):
    rows = mixture.documents.collect()
    words_by_source = Counter()
    assert len(rows) == sum(map(len, DOC_SIZES_BY_SOURCE.values()))
    for row in rows:
        assert (row.source_size, row.target) == (
            sum(DOC_SIZES_BY_SOURCE[row.source]),
            TARGETS[row.source],
        )
        assert row.target // row.source_size * row.size <= row.taken <= 3 * row.size
        words_by_source[row.source] += row.taken
    assert words_by_source == TARGETS


def test_slots_have_fixed_size_blocks_without_duplicates_within_epoch(spans):
    slot_sizes, word_positions = Counter(), set()
    for span in spans:
        assert span.slot_offset == slot_sizes[span.slot, span.source]
        slot_sizes[span.slot, span.source] += span.n_words
        word_positions |= {
            (span.doc_id, span.epoch, span.first_word + i) for i in range(span.n_words)
        }
    assert len(word_positions) == sum(TARGETS.values())
    assert len({slot for slot, _ in slot_sizes}) == len(slot_sizes)
    for source, target in TARGETS.items():
        block_sizes = [
            size
            for (_, slot_source), size in slot_sizes.items()
            if slot_source == source
        ]
        assert block_sizes[: target // BLOCK] == [BLOCK] * (target // BLOCK)


def test_every_schedule_prefix_approximates_source_proportions(spans):
    slot_sources = list({span.slot: span.source for span in spans}.values())
    for length in range(1, len(slot_sources)):
        for source, n_blocks in Counter(slot_sources).items():
            assert (
                abs(
                    slot_sources[:length].count(source)
                    - length * n_blocks / len(slot_sources)
                )
                < 3
            )


def test_schedule_depends_on_seed_but_not_partitioning(spark, docs, spans):
    def collect_spans(df, seed):
        mixture = mix_sources(df, WEIGHTING, block_words=BLOCK, seed=seed)
        return mixture.spans.sort("slot", "slot_offset").collect()

    with override_size_limits(spark, task_rows=3, broadcast_rows=0):
        assert collect_spans(docs.repartition(5), seed=0) == spans
    assert collect_spans(docs, seed=1) != spans


def test_resampling_repeats_whole_documents(docs, mixture):
    resampled_df = resample_documents(docs, mixture)
    rows = mixture.documents.where("size > 0").collect()
    assert resampled_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in resampled_df.collect()) == +Counter(
        {row.doc_id: int(row.taken / row.size + 0.5) for row in rows}
    )


def test_named_weights_respect_max_epochs_when_budget_exceeds_caps(docs):
    mixture = mix_sources(
        docs, lambda name, _: F.when(name == "a", 1), 10**6, max_epochs=2
    )
    assert collect_sorted(mixture.documents.where("taken > 0"), "size", "taken") == [
        (10, 20),
        (30, 60),
    ]


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_corpus_without_words_returns_empty_mixture(spark, texts):
    mixture = mix_sources(documents(spark, texts), WEIGHTING)
    assert collect_sorted(mixture.documents, "size", "target", "taken") == [
        (0, 0, 0)
    ] * len(texts)
