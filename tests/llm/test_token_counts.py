"""Tests for separator-based token counting, using files with known document lengths."""

import numpy as np
import pytest

from candlewick.llm.token_counts import count_tokens, list_token_files
from tests.llm.corpora import collect_sorted, with_conflicting_columns

SEPARATOR_TOKEN_ID = 0x0101
COUNT_COLUMNS = ("document", "first_token", "n_tokens", "terminated")


def write_tokens(path, lengths, tail=0, dtype="<u2"):
    # When adjacent, these two token IDs contain the separator's bytes at an unaligned offset.
    filler_ids = np.array([0x0100, 0x0001])
    doc_tokens = [
        np.append(np.resize(filler_ids, length), SEPARATOR_TOKEN_ID)
        for length in lengths
    ]
    path.parent.mkdir(exist_ok=True)
    np.concatenate([*doc_tokens, np.resize(filler_ids, tail)]).astype(dtype).tofile(
        path
    )
    offsets = np.cumsum([0, *map(len, doc_tokens)]).tolist()
    rows = [(i, offsets[i], length, True) for i, length in enumerate(lengths)]
    return rows + [(len(lengths), offsets[-1], tail, False)] * bool(tail)


@pytest.mark.parametrize(
    ("block_tokens", "dtype"), [(1, "<u2"), (7, "<u4"), (1 << 20, "<u2")]
)
def test_counts_tokens_across_block_boundaries(spark, tmp_path, block_tokens, dtype):
    lengths = [0, 6, 0, 0, 700, *np.random.default_rng(0).integers(0, 30, 40).tolist()]
    expected = [
        *write_tokens(tmp_path / "a 100%.bin", lengths, dtype=dtype),
        *write_tokens(tmp_path / "b" / "cut.bin", [3, 13], tail=20, dtype=dtype),
        *write_tokens(tmp_path / "c.bin", [], tail=15, dtype=dtype),
    ]
    counts_df = count_tokens(
        list_token_files(spark, str(tmp_path)), SEPARATOR_TOKEN_ID, dtype, block_tokens
    )
    assert [
        row[1:] for row in collect_sorted(counts_df, "file", *COUNT_COLUMNS)
    ] == expected


def test_handles_truncated_files_and_null_or_duplicate_listing_rows(spark, tmp_path):
    (tmp_path / "empty.bin").write_bytes(b"")
    (tmp_path / "one byte.bin").write_bytes(b"\x01")
    (tmp_path / "torn.bin").write_bytes(b"\x05\x00\x01\x01\x07")
    files_df = list_token_files(spark, str(tmp_path))
    nulls_df = spark.createDataFrame(
        [(None, 8), ("file:/absent", None)], "file string, n_bytes long"
    )
    counts_df = count_tokens(
        with_conflicting_columns(files_df.union(files_df).union(nulls_df)),
        SEPARATOR_TOKEN_ID,
    )
    assert collect_sorted(counts_df, *COUNT_COLUMNS) == [(0, 0, 1, True)]


def test_empty_directory_returns_empty_result(spark, tmp_path):
    assert (
        count_tokens(
            list_token_files(spark, str(tmp_path)), SEPARATOR_TOKEN_ID
        ).collect()
        == []
    )
