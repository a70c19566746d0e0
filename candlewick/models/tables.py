"""Schemas for the fitted model table, and conversions between Arrow and NumPy inside tasks."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from candlewick.models.splits import SHARD_ROWS, Shard
from candlewick.models.trees import to_input_matrix, get_tree_depth, tree_dtype

MODEL_COLUMNS = "model string, n_trees int, depth int, n_features int, trees binary"

_PACKED_SCHEMA = "first_sample_no bigint, n_features int, rows binary"

# Zstandard frame magic number. Uncompressed trees start with the zeros of their unused node 0.
_ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"

# A model part is a range of consecutive trees trained by one task.
MODEL_PART_SCHEMA = pa.schema(
    {
        "symbol": pa.string(),
        "fold": pa.int32(),
        "first_tree": pa.int32(),
        "model": pa.string(),
        "n_trees": pa.int32(),
        "depth": pa.int32(),
        "n_features": pa.int32(),
        "trees": pa.binary(),
    }
)


def encode_trees(
    model_name: str, trees: np.ndarray, compressed: bool = False
) -> dict[str, Any]:
    """Serialize trees into the columns of a model row.

    The bytes of consecutive trees can be concatenated, whether compressed or not.
    """
    raw_bytes = trees.tobytes()
    return {
        "model": model_name,
        "n_trees": len(trees),
        "depth": get_tree_depth(trees),
        "n_features": trees["decrease"].shape[1],
        "trees": (
            pa.compress(raw_bytes, "zstd", asbytes=True) if compressed else raw_bytes
        ),
    }


def decode_trees(row: Mapping[str, Any]) -> np.ndarray:
    """Deserialize a model row's trees. Raises ValueError if it holds fewer than `n_trees`."""
    payload = row["trees"]
    dtype = tree_dtype(row["depth"], row["n_features"])
    if payload[: len(_ZSTD_MAGIC)] == _ZSTD_MAGIC:
        try:
            payload = pa.decompress(
                payload, row["n_trees"] * dtype.itemsize, "zstd", asbytes=True
            )
        except OSError as error:
            raise ValueError("The compressed trees are damaged") from error
    return np.frombuffer(payload, dtype, row["n_trees"])


def read_inputs(rows: pa.Table) -> np.ndarray:
    return to_input_matrix(_read_feature_matrix(rows))


def _read_feature_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.asarray(pc.list_flatten(rows["feature_values"])).reshape(
        rows.num_rows, -1
    )


def _row_dtype(n_features: int) -> np.dtype:
    return np.dtype(
        [("sample_no", "<i8"), ("label", "<i4"), ("values", "<f4", (n_features,))]
    )


def pack_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group each input batch by `keys` and serialize each group's training rows into one binary row.

    Shuffles and copies then move a few large values instead of many small rows.
    """
    key_cols = list(keys)
    schema = StructType(
        [*rows.select(key_cols).schema, *StructType.fromDDL(_PACKED_SCHEMA)]
    ).toNullable()

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = to_input_matrix(_read_feature_matrix(batch)).T
            packed = np.rec.fromarrays(
                [batch["sample_no"], batch["label"], values],
                dtype=_row_dtype(values.shape[1]),
            )
            groups = (
                batch.select(key_cols).to_pandas().groupby(key_cols).indices.values()
            )
            yield (
                batch.select(key_cols)
                .take([indices[0] for indices in groups])
                .append_column(
                    "first_sample_no",
                    [packed.sample_no[indices].min() for indices in groups],
                )
                .append_column(
                    "n_features", pa.array([values.shape[1]] * len(groups), pa.int32())
                )
                .append_column(
                    "rows", pa.array([packed[indices].tobytes() for indices in groups])
                )
            )

    return rows.mapInArrow(pack_batches, schema)


def unpack_shards(packed: pa.Table) -> list[Shard]:
    """Unpack `pack_rows` output into shards. Rows are numbered consecutively but may be unordered."""
    row_dtype = _row_dtype(packed["n_features"][0].as_py())
    rows = np.concatenate(
        [np.frombuffer(payload.as_buffer(), row_dtype) for payload in packed["rows"]]
    )
    order = rows["sample_no"].argsort()
    chunks = (
        rows[order[start : start + SHARD_ROWS]]
        for start in range(0, len(rows), SHARD_ROWS)
    )
    return [
        Shard(
            chunk["sample_no"].copy(),
            chunk["label"].copy(),
            to_input_matrix(chunk["values"]),
        )
        for chunk in chunks
    ]
