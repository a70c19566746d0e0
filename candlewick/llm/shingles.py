"""Word shingle (n-gram) sets for a batch of texts."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

from candlewick.llm.batches import TokenizedTexts, lengths_to_offsets, splitmix64

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class ShingleSets:
    """One sorted shingle set per text, with set `i` at `members[offsets[i]:offsets[i + 1]]`.

    A text shorter than the shingle size yields a single shingle containing all its words. A text
    with no words yields an empty set.
    """

    def __init__(self, shingles: np.ndarray, counts: np.ndarray) -> None:
        offsets = lengths_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        is_new = np.ones(len(shingles) + 1, bool)
        is_new[1:-1] = shingles[1:] != shingles[:-1]
        is_new[offsets] = True
        self.members = shingles[is_new[:-1]]
        self.offsets = lengths_to_offsets(is_new)[offsets]
        self.sizes = np.diff(self.offsets)

    @classmethod
    def hashed(cls, texts: pa.Array, shingle_words: int) -> ShingleSets:
        """Build sets of 64-bit shingle hashes, which are consistent across tasks."""
        words = TokenizedTexts.of(texts)
        word_bytes = words.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)
        counts, columns = _word_columns(
            word_hashes[words.ids], words.offsets, shingle_words
        )
        hashes = next(columns)
        for column in columns:
            hashes = hashes * _ODD_MULTIPLIER + column
        return cls(splitmix64(hashes), counts)

    @classmethod
    def numbered(cls, texts: pa.Array, shingle_words: int) -> ShingleSets:
        """Build sets of dense, collision-free shingle ids, comparable only within this batch."""
        words = TokenizedTexts.of(texts)
        counts, columns = _word_columns(
            words.ids + np.int64(1), words.offsets, shingle_words
        )
        shingle_ids = next(columns)
        for column in columns:
            # SplitMix64 is bijective and breaks up patterns that would cluster in the hash table.
            shingle_ids, _ = pd.factorize(
                splitmix64((shingle_ids << 32 | column).view(np.uint64))
            )
        return cls(shingle_ids, counts)

    def __getitem__(self, text: int) -> np.ndarray:
        return self.members[self.offsets[text] : self.offsets[text + 1]]

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest per set. Identical `hashed` sets have identical digests."""
        return [xxhash.xxh3_128_digest(self[i]) for i in range(len(self.sizes))]

    def n_shared(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the intersection size of each pair of `numbered` sets. No set may be empty.

        Consecutive pairs with the same `left` index share a single pass over the range of sets
        spanned by their `right` indices.
        """
        intersection_sizes = np.zeros(len(left), np.int64)
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(left, prepend=-1)), len(left)]
        ):
            left_set = self[left[start]]
            right_indices = right[start:stop]
            bounds = self.offsets[right_indices.min() : right_indices.max() + 2]
            self._is_marked[left_set] = True
            hits = self._is_marked.take(self.members[bounds[0] : bounds[-1]])
            self._is_marked[left_set] = False
            counts = np.add.reduceat(hits, bounds[:-1] - bounds[0], dtype=np.int32)
            intersection_sizes[start:stop] = counts[right_indices - right_indices.min()]
        return intersection_sizes

    @cached_property
    def _is_marked(self) -> np.ndarray:
        return np.zeros(self.members.max() + 1, bool)


def _word_columns(
    words: np.ndarray, offsets: np.ndarray, shingle_words: int
) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Return the shingle count per text and an iterator of word arrays, one per shingle position.

    Texts shorter than the shingle size are zero-padded, so `words` must not contain 0.
    """
    n_words = np.diff(offsets)
    n_padding = np.maximum(shingle_words - n_words, 0) * (n_words > 0)
    padded = np.insert(words, np.repeat(offsets[1:], n_padding), 0)
    counts = np.maximum(n_words + n_padding - shingle_words + 1, 0)
    n_skipped = lengths_to_offsets(n_words + n_padding - counts)[:-1]
    starts = np.arange(counts.sum()) + np.repeat(n_skipped, counts)
    return counts, (padded[position:][starts] for position in range(shingle_words))
