"""Arrow and NumPy helpers for executor-side batch processing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Bytes of text processed per slice. Temporary arrays are tens of times larger.
SLICE_BYTES = 1 << 20

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    Each task holds several off-heap copies of a batch, which Spark cannot spill. The setting is
    not restored, because results are evaluated lazily after the operator returns.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given consecutive run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into index ranges whose total size exceeds `limit` by at most the last item."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(sizes)])


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into slices with about `limit` bytes or list items in `column`."""
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        for start, stop in split_ranges_by_size(
            length_fn(values).fill_null(0).to_numpy(), limit
        ):
            yield batch.slice(start, stop - start)


def group_start_mask(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return a boolean mask of rows whose numeric `keys` differ from the previous row's."""
    key_values = np.column_stack([batch[key].to_numpy() for key in keys])
    return np.concatenate([[True], (key_values[1:] != key_values[:-1]).any(axis=1)])


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `keys` so that no group spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_group_start = np.flatnonzero(group_start_mask(combined, keys))[-1]
        if last_group_start:
            yield combined.slice(0, last_group_start)
        pending = [combined.slice(last_group_start)]
    yield from pending


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of `strings`, which must not contain nulls."""
    binary = strings.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lists_to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective 64-bit hash that mixes all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: text `i` is `distinct[ids[offsets[i]:offsets[i + 1]]]`.

    `distinct` may also contain the empty string, which no id references.
    """

    distinct: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Lowercase ASCII letters and split on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        dict_encoded = tokens.values.dictionary_encode()
        ids = dict_encoded.indices.to_numpy()
        offsets = tokens.offsets.to_numpy()
        # Drop the empty tokens produced by leading or trailing whitespace.
        empty_indices = np.flatnonzero(
            ids == pc.index(dict_encoded.dictionary, "").as_py()
        )
        return cls(
            dict_encoded.dictionary,
            np.delete(ids, empty_indices),
            offsets - empty_indices.searchsorted(offsets),
        )

    def sum_by_text(self, word_values: np.ndarray) -> np.ndarray:
        """Sum `word_values`, which holds one value per distinct word, over each text's words."""
        n_texts = len(self.offsets) - 1
        text_indices = np.repeat(np.arange(n_texts), np.diff(self.offsets))
        return np.bincount(text_indices, word_values[self.ids], n_texts).astype(
            np.float64
        )
