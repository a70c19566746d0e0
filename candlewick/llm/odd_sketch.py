"""MinHash signatures, LSH band keys and odd sketches for shingle sets."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from candlewick.llm.batches import split_ranges_by_size, splitmix64
from candlewick.llm.shingles import ShingleSets

# MinHash makes many passes over the shingles, so batches are sized to fit in the CPU cache.
_SAMPLE_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class Sketcher:
    """Computes `n_bands * band_rows` MinHash samples per set and derives LSH bands and a sketch.

    Sets with similarity `s` share a band with probability `1 - (1 - s^band_rows)^n_bands`. With the
    defaults, the false negative rate at 0.8 is 5 in a million. In an odd sketch, each sample flips
    one bit. Samples common to two sets cancel in the XOR of their sketches, so its popcount
    reflects only the symmetric difference, and the estimate gets more precise as similarity rises.
    """

    n_bands: int = 40
    band_rows: int = 6
    sketch_words: int = 8
    seed: int = 0

    @property
    def n_samples(self) -> int:
        return self.n_bands * self.band_rows

    @property
    def sketch_bits(self) -> int:
        return 64 * self.sketch_words

    @cached_property
    def _salts(self) -> np.ndarray:
        return splitmix64(
            np.arange(1, self.n_samples + 1, dtype=np.uint64) + (self.seed << 32)
        )

    def samples(self, sets: ShingleSets) -> np.ndarray:
        """Return a row per hashed set: its minimum under each permutation, salted per permutation."""
        min_hashes = np.zeros((self.n_samples, len(sets.sizes)), np.uint32)
        shingles = sets.members.astype(np.uint32)
        non_empty = np.flatnonzero(sets.sizes)
        multipliers = self._salts.astype(np.uint32) | 1
        for batch_start, batch_end in split_ranges_by_size(
            sets.sizes[non_empty], _SAMPLE_BATCH_SIZE
        ):
            indices = non_empty[batch_start:batch_end]
            start = sets.offsets[indices[0]]
            end = sets.offsets[indices[-1] + 1]
            values, starts = shingles[start:end], sets.offsets[indices] - start
            min_hashes[:, indices] = [
                np.minimum.reduceat(values * m, starts) for m in multipliers
            ]
        return splitmix64(min_hashes.T + self._salts)

    def bands(self, samples: np.ndarray) -> np.ndarray:
        banded = samples.reshape(len(samples), self.n_bands, self.band_rows)
        return banded.sum(axis=2).astype(np.int64)

    def sketches(self, samples: np.ndarray) -> np.ndarray:
        bits = (samples % self.sketch_bits).astype(np.int64)
        bitmaps = np.zeros((len(samples), self.sketch_words), np.int64)
        word_indices = np.arange(len(samples))[:, None] * self.sketch_words + (
            bits >> 6
        )
        np.bitwise_xor.at(
            bitmaps.reshape(-1), word_indices.ravel(), (1 << (bits & 63)).ravel()
        )
        return bitmaps

    def similarity(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity for pairs of sketches; 0 if at least half the bits differ."""
        distance = (
            np.bitwise_count((left ^ right).view(np.uint64)).sum(axis=-1)
            / self.sketch_bits
        )
        n_differing = (
            -self.sketch_bits / 2 * np.log(np.maximum(1 - 2 * distance, 1e-300))
        )
        return np.maximum(1 - n_differing / (2 * self.n_samples), 0)

    def standard_error(self, similarity: float) -> float:
        """Return the similarity estimate's standard error due to sampling and bit collisions."""
        load = 2 * self.n_samples * (1 - similarity) / self.sketch_bits
        sampling_variance = similarity * (1 - similarity) * self.n_samples
        collision_variance = self.sketch_bits * (math.expm1(4 * load) - 4 * load) / 16
        return math.sqrt(sampling_variance + collision_variance) / self.n_samples
