"""Subword segmentation lattice, with the forward-backward algorithm vectorised across words."""

from __future__ import annotations

from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from candlewick.llm.batches import (
    flatten_strings,
    lengths_to_offsets,
    positions_in_runs,
)


class PieceTrie:
    """Byte trie that finds all subword piece occurrences, vectorised across start positions."""

    def __init__(self, pieces: list[bytes]) -> None:
        children: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            terminal_nodes.append(node)
        self._steps = pd.Index(list(children))
        self._piece_at = np.full(len(children) + 1, -1)
        self._piece_at[terminal_nodes] = np.arange(len(pieces))

    def matches(self, data: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, stop and piece id of every match with `stop <= limits[start]`."""
        results = []
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        for length in count(1):
            nodes = (
                self._steps.get_indexer(nodes << 8 | data[starts + (length - 1)]) + 1
            )
            starts = starts[nodes > 0]
            nodes = nodes[nodes > 0]
            piece_ids = self._piece_at[nodes]
            match_starts = starts[piece_ids >= 0]
            results.append(
                (match_starts, match_starts + length, piece_ids[piece_ids >= 0])
            )
            can_extend = starts + length < limits[starts]
            starts = starts[can_extend]
            nodes = nodes[can_extend]
            if not len(starts):
                return tuple(map(np.concatenate, zip(*results)))


class Lattice:
    """Lattice of space-prefixed words, with a node per byte boundary and an edge per piece match.

    Edges are sorted by depth, their end position within the word. Each step of the forward or
    backward pass processes all edges at one depth, across all words.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie) -> None:
        data, offsets = flatten_strings(pc.binary_join_element_wise("", words, " "))
        lengths = np.diff(offsets)
        starts, stops, piece_ids = trie.matches(data, np.repeat(offsets[1:], lengths))
        depths = positions_in_runs(lengths).astype(np.min_scalar_type(lengths.max()))[
            stops - 1
        ]
        order = np.argsort(depths, stable=True)

        self._step_bounds = lengths_to_offsets(np.bincount(depths))
        self._words = np.repeat(np.arange(len(words)), lengths)[starts[order]]
        self._sources, self._targets = (
            starts[order] + self._words,
            stops[order] + self._words,
        )
        self._pieces = piece_ids[order]
        self._firsts = offsets[:-1] + np.arange(len(words))
        self._lasts = self._firsts + lengths

    def log_marginals(self, scores: np.ndarray) -> np.ndarray:
        """Return the natural log of each word's probability, summed over all its segmentations."""
        return self._forward(scores[self._pieces])[self._lasts]

    def expected_counts(
        self, scores: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count under the posterior over segmentations."""
        weights = scores[self._pieces]
        log_alpha = self._forward(weights)
        log_beta = self._backward(weights)
        edge_log_probs = log_alpha[self._sources] + weights + log_beta[self._targets]
        posteriors = np.exp(edge_log_probs - log_alpha[self._lasts][self._words])
        return np.bincount(
            self._pieces, posteriors * word_counts[self._words], len(scores)
        )

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        """Return the log of the total probability of all paths from the word start to each node."""
        log_alpha = self._certain_at(self._firsts)
        for start, stop in pairwise(self._step_bounds):
            incoming = log_alpha[self._sources[start:stop]] + weights[start:stop]
            np.logaddexp.at(log_alpha, self._targets[start:stop], incoming)
        return log_alpha

    def _backward(self, weights: np.ndarray) -> np.ndarray:
        """Return the log of the total probability of all paths from each node to the word end."""
        log_beta = self._certain_at(self._lasts)
        for stop, start in pairwise(self._step_bounds[::-1]):
            outgoing = log_beta[self._targets[start:stop]] + weights[start:stop]
            np.logaddexp.at(log_beta, self._sources[start:stop], outgoing)
        return log_beta

    def _certain_at(self, nodes: np.ndarray) -> np.ndarray:
        log_probs = np.full(self._lasts[-1] + 1, -np.inf)
        log_probs[nodes] = 0.0
        return log_probs
