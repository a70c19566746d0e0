"""Compact serialization format for shuffling the rows of a large group.

Every task that receives one of a row's values also needs its jitter. Jitter is incompressible, but
the timestamp it is hashed from compresses to under a byte when delta-encoded. Timestamps are
therefore shuffled instead, and the receiving task recomputes the jitter. This keeps the shuffle
size per row roughly constant, regardless of how many tasks its features are split across.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from candlewick.operators.information.estimator import jitter_from_timestamps

# Column count, row count, first timestamp and the unit of the timestamp deltas.
_HEADER = np.dtype(("<i8", 4))


def serialize_rows(times: np.ndarray, tags: np.ndarray, values: np.ndarray) -> bytes:
    """Serialize rows losslessly. `tags` are small integers, and `values` is feature-major."""
    deltas = np.diff(times, prepend=times[0])
    unit = np.gcd.reduce(deltas) or 1
    table = np.vstack([deltas // unit, tags, values.view(np.int64)]).astype(
        "<i8", order="C"
    )
    # Bytes of the same significance tend to be similar, so group them to improve compression.
    byte_planes = table.view(np.uint8).reshape(*table.shape, 8).transpose(2, 0, 1)
    header = np.array([*table.shape, times[0], unit], _HEADER.base)
    return header.tobytes() + pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)


def deserialize_rows(
    pieces: Iterable[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deserialize and concatenate `pieces`, returning the rows' jitter, tags and values."""
    times, tags, values = (
        np.concatenate(parts, axis=-1) for parts in zip(*map(_columns, pieces))
    )
    return jitter_from_timestamps(times), tags, values


def _columns(piece: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n_cols, n_rows, start_time, unit = np.frombuffer(piece, _HEADER, 1)[0].tolist()
    byte_planes = pa.decompress(piece[_HEADER.itemsize :], 8 * n_cols * n_rows, "zstd")
    interleaved = np.stack(
        np.frombuffer(byte_planes, np.uint8).reshape(8, n_cols, n_rows), axis=-1
    )
    table = interleaved.view("<i8")[..., 0]
    return start_time + table[0].cumsum() * unit, table[1], table[2:].view("<f8")
