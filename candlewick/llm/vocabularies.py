"""Readers for pretrained tokenizer vocabulary files."""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import sentencepiece

Ranks = dict[bytes, int]
"""A byte-level BPE vocabulary. A token's rank is both its id and its merge priority."""

# SentencePiece's marker for the space before a word.
_WORD_START_MARKER = "▁"


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path to `filename` in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)


def read_ranks(path: str | Path) -> Ranks:
    """Read a `.tiktoken` file with one Base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@dataclass(frozen=True)
class UnigramVocabulary:
    """Subword pieces as UTF-8 bytes, scored by the natural log of their normalized probabilities.

    A leading space marks the start of a word. The first piece is empty and serves as the
    end-of-text token. Every byte is also a piece (byte fallback), so any text can be encoded.
    """

    pieces: list[bytes]
    scores: np.ndarray

    @classmethod
    def from_weights(cls, weights: dict[bytes, float]) -> UnigramVocabulary:
        """Build a vocabulary by normalizing `weights`.

        Missing end-of-text and single-byte pieces are added with the minimum weight.
        """
        required_pieces = [b"", *(bytes([byte]) for byte in range(256))]
        all_weights = dict.fromkeys(required_pieces, min(weights.values())) | weights
        values = np.array(list(all_weights.values()))
        return cls(list(all_weights), np.log(values / values.sum()))

    @classmethod
    def read(cls, path: str | Path) -> UnigramVocabulary:
        """Load a SentencePiece model, skipping special pieces and pieces that span words.

        Unigram model scores are used as log-probabilities. BPE model scores are integers that only
        rank the pieces, so they are converted to probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        scores = {
            model.id_to_piece(i)
            .replace(_WORD_START_MARKER, " ")
            .encode(): model.get_score(i)
            for i in range(model.get_piece_size())
            if not any(is_special(i) for is_special in special_checks)
            and _WORD_START_MARKER not in model.id_to_piece(i)[1:]
        }
        values = np.array(list(scores.values()))
        ranks = 1 + np.argsort(np.argsort(-values, stable=True))
        weights = 1 / ranks if (values == values.round()).all() else np.exp(values)
        return cls.from_weights(dict(zip(scores, weights)))
