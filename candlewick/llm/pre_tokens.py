"""Vectorized pre-tokenization of UTF-8 text for byte-level BPE.

`SPLIT_PATTERN` defines the pre-tokens. It reduces to a few rules about adjacent characters, which
array operations apply about ten times faster than a regex engine.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import tiktoken

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Truncating a text only affects pre-token boundaries within this many bytes of the cutoff.
LOOKAHEAD_BYTES = 4

# Contraction suffixes that form a single pre-token with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_LETTER, _NUMBER, _SPACE = 1, 2, 3
_CODE_POINTS = 0x110000


@cache
def character_kinds() -> np.ndarray:
    """Classify code points as letter, number, space or other (0) by tiktoken's Unicode tables."""
    char_classes = np.zeros(_CODE_POINTS, np.uint8)
    all_chars = (
        np.arange(_CODE_POINTS, dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_SPACE, r"\s"),
    ):
        encoder = tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        matched = bytes(encoder.encode_ordinary(all_chars)).decode()
        char_classes[np.frombuffer(matched.encode("utf-32-le"), "<u4")] = char_class
    return char_classes


def find_pre_token_boundaries(
    data: np.ndarray, offsets: np.ndarray, char_classes: np.ndarray
) -> np.ndarray:
    """Return the pre-token start offsets for the texts at `offsets`, followed by `len(data)`."""
    byte_classes = _classify_bytes(data, char_classes)
    is_text_boundary = np.zeros(len(data) + LOOKAHEAD_BYTES, bool)
    is_text_boundary[offsets] = True
    is_start = is_text_boundary.copy()
    is_start[1 : len(data)] |= byte_classes[1:] != byte_classes[:-1]

    # Split off the last character of a whitespace run; an ASCII space prefixes the next pre-token.
    after_space = 1 + np.flatnonzero(
        (byte_classes[:-1] == _SPACE) & (byte_classes[1:] != _SPACE)
    )
    after_space = after_space[~is_text_boundary[after_space]]
    last_space = after_space - 1
    is_start[after_space[data[last_space] == ord(" ")]] = False
    while (is_continuation := data[last_space] >> 6 == 0b10).any():
        last_space -= is_continuation
    is_start[last_space] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[: len(data)])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return np.flatnonzero(is_start)


def _classify_bytes(data: np.ndarray, char_classes: np.ndarray) -> np.ndarray:
    """Label each byte with the class of the UTF-8 character it belongs to."""
    byte_classes = np.frombuffer(
        bytearray(data).translate(char_classes[:256]), np.uint8
    )
    lead_offsets = np.flatnonzero(data >= 0b11000000)
    for width in (2, 3, 4):
        starts = lead_offsets[data[lead_offsets] >> (7 - width) == (2 << width) - 2]
        code_points = data[starts].astype(np.int32) & (0x7F >> width)
        for offset in range(1, width):
            code_points = code_points << 6 | data[starts + offset] & 0x3F
        byte_classes[starts + np.arange(width)[:, None]] = char_classes[code_points]
    return byte_classes
