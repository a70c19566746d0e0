"""Tests that chunked BPE encoding matches tiktoken and round-trips exactly."""

import random

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from candlewick.llm import bpe
from candlewick.llm.batches import flatten_strings, lengths_to_offsets
from candlewick.llm.pre_tokens import (
    SPLIT_PATTERN,
    find_pre_token_boundaries,
    character_kinds,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)

# Characters that exercise the branches of the split pattern.
EDGE_CASE_CHARS = "''' \n\tsretvlmd1!é　\xa0\x85\x1c字😀²"


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=14), min_size=1, max_size=4))
def test_pre_token_boundaries_match_split_pattern(texts):
    pieces = [piece for text in texts for piece in regex.findall(SPLIT_PATTERN, text)]
    actual = find_pre_token_boundaries(
        *flatten_strings(pa.array(texts)), character_kinds()
    )
    assert (
        actual.tolist()
        == lengths_to_offsets([len(piece.encode()) for piece in pieces]).tolist()
    )


@pytest.mark.parametrize(("chunk", "overlap"), [(4, 0), (5, 7), (16, 9), (64, 24)])
def test_token_ids_are_independent_of_chunk_size(
    spark, ranks, encode_whole, chunk, overlap
):
    rng = random.Random(chunk)
    random_texts = [
        "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randint(1, 150))) for _ in range(150)
    ]
    runs = [
        "a" * 300,
        " " * 200 + "x",
        "x" + "\n" * 200,
        "'" * 99 + "s",
        "😀" * 80,
        "<|a1|>" * 30,
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, *runs, "we're I'll it's " * 20]
    encoded = bpe.encode(
        documents(spark, texts), ranks, chunk, overlap, round_trip=True
    )
    assert collect_sorted(encoded) == [
        (i, encode_whole(text), (text or "").encode()) for i, text in enumerate(texts)
    ]


def test_long_texts_and_pre_tokens_round_trip(spark, ranks, encode_whole):
    texts = [generate_text(150_000, 1, "жи"), "ab" * 100_000 + " end", *EDGE_CASE_TEXTS]
    encoded = bpe.encode(documents(spark, texts), ranks).selectExpr(
        "*", "ids AS tokens"
    )
    assert collect_sorted(bpe.decode(encoded, ranks)) == [
        (i, encode_whole(text), (text or "").encode()) for i, text in enumerate(texts)
    ]


def test_encodes_rows_with_null_or_duplicate_ids_and_extra_columns(
    spark, ranks, encode_whole
):
    text_a = generate_text(40, 1)
    text_b = generate_text(40, 2)
    rows = [(None, text_a), (7, text_a), (7, text_a), (7, text_b), (8, "a"), (8, "a")]
    encoded = bpe.encode(
        with_conflicting_columns(documents(spark, rows)), ranks, 32, 16
    )
    expected = [(doc_id, encode_whole(text)) for doc_id, text in rows]
    assert collect_sorted(encoded) == [expected[0], *sorted(expected[1:])]


def test_decode_returns_raw_bytes_and_null_for_unknown_ids(spark, ranks):
    lead_byte_id = ranks[b"\xc3"]
    rows = [[lead_byte_id], [], None, [lead_byte_id, None], [-1], [len(ranks)]]
    encoded = spark.createDataFrame(
        list(enumerate(rows)), "doc_id long, ids array<long>"
    )
    decoded = bpe.decode(encoded.selectExpr("*", "1 AS decoded"), ranks)
    assert collect_sorted(decoded) == list(
        enumerate([b"\xc3", b"", None, None, None, None])
    )


def test_empty_input_returns_empty_result(spark, ranks):
    assert bpe.decode(bpe.encode(documents(spark, []), ranks), ranks).collect() == []
