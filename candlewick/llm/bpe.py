"""Byte-level BPE encoding over overlapping chunks, and decoding.

Long texts are split into overlapping chunks, which are pre-tokenised in parallel. A chunk may start
inside a pre-token, so its first boundaries can be wrong. The split pattern has no lookbehind, so
once two scans share a boundary, all later boundaries match. Adjacent chunks are therefore
stitched at their first common boundary, and the pre-tokens are then encoded.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from candlewick.llm.batches import (
    to_list_array,
    limit_arrow_batch_size,
    flatten_strings,
    lengths_to_offsets,
    slice_batches,
)
from candlewick.llm.pre_tokens import (
    LOOKAHEAD_BYTES,
    find_pre_token_boundaries,
    character_kinds,
)
from candlewick.llm.rows import row_key
from candlewick.llm.text import valid_utf8_text
from candlewick.llm.vocabularies import Ranks

CHUNK_BYTES = 32_768
OVERLAP_BYTES = 256

# Bytes of text per encoding batch. BPE merges run once per distinct pre-token in a batch.
_ENCODE_BATCH_BYTES = 4 << 20

# No pre-token can contain this string, because it mixes letters, digits and punctuation.
_PIECE_SEPARATOR = "<|a1|>"

_CHUNK_SCHEMA = "row_key string, doc_id long, start long, text binary"


def encode(
    docs: DataFrame,
    ranks: Ranks,
    chunk_bytes: int = CHUNK_BYTES,
    overlap_bytes: int = OVERLAP_BYTES,
    round_trip: bool = False,
) -> DataFrame:
    """Return `doc_id` and token `ids` for each row, equivalent to encoding without chunking.

    Texts that fit in one chunk are encoded in their current partition; only longer ones are
    shuffled. Chunk sizes never affect the ids, even if a pre-token is longer than a chunk.
    With `round_trip`, the same tasks also add a `decoded` column matching the output of `decode`.

    Special token strings are encoded as ordinary text. Null or empty text yields no ids. Rows with
    a null or duplicate `doc_id` are encoded normally, and empty input gives an empty result.
    """
    if chunk_bytes < 4 or overlap_bytes < 0:
        raise ValueError(
            "A chunk must hold any character, and the overlap must not be negative"
        )
    limit_arrow_batch_size(docs.sparkSession)
    steps = _EncodingSteps(ranks, chunk_bytes, overlap_bytes, round_trip)
    result_schema = "ids array<int>, decoded binary" if round_trip else "ids array<int>"
    texts = docs.select(F.col("doc_id").cast("long"), valid_utf8_text().alias("text"))
    is_long = F.octet_length("text") > chunk_bytes + overlap_bytes
    single_chunk_df = texts.where(~is_long).mapInArrow(
        steps.encode_whole, f"doc_id long, {result_schema}"
    )
    multi_chunk_df = (
        texts.where(is_long)
        .select(row_key(), "doc_id", "text")
        .mapInArrow(steps.cut, _CHUNK_SCHEMA)
        # This shuffle distributes chunks across the cluster and deduplicates those of identical rows.
        .groupBy("row_key", "doc_id", "start", "text")
        .agg(F.count("*").alias("n_rows"))
        .mapInArrow(
            steps.pre_tokenise, f"{_CHUNK_SCHEMA}, n_rows long, lengths array<int>"
        )
        .repartition("row_key")
        .groupBy("row_key", "doc_id", "n_rows")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "text", "lengths"))).alias(
                "chunks"
            )
        )
        .mapInArrow(
            steps.stitch_and_encode, f"doc_id long, n_rows long, {result_schema}"
        )
        .withColumn("n_rows", F.explode(F.sequence(F.lit(1), "n_rows")))
    )
    return single_chunk_df.unionByName(multi_chunk_df.drop("n_rows"))


class _EncodingSteps:
    """Executor-side steps of BPE encoding."""

    def __init__(
        self, ranks: Ranks, chunk_bytes: int, overlap_bytes: int, round_trip: bool
    ) -> None:
        self._ranks = ranks
        self._kinds = character_kinds()
        self._chunk_bytes = chunk_bytes
        self._overlap_bytes = overlap_bytes
        self._decoder = _Decoder(ranks) if round_trip else None

    def encode_whole(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, limit=_ENCODE_BATCH_BYTES):
            data, offsets = flatten_strings(batch["text"])
            ids = self._encode_pieces(
                data, offsets, find_pre_token_boundaries(data, offsets, self._kinds)
            )
            yield self._with_results(batch.drop_columns("text"), ids)

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            row_indices, starts, chunks = [], [], []
            for row_index, text in enumerate(
                batch["text"].cast(pa.binary()).to_pylist()
            ):
                for offset in range(
                    0, len(text) - self._overlap_bytes, self._chunk_bytes
                ):
                    stop = _find_char_start(
                        text, offset + self._chunk_bytes + self._overlap_bytes
                    )
                    row_indices.append(row_index)
                    starts.append(_find_char_start(text, offset))
                    chunks.append(text[starts[-1] : stop])
            chunk_keys = batch.drop_columns("text").take(row_indices)
            yield chunk_keys.append_column("start", starts).append_column(
                "text", chunks
            )

    def pre_tokenise(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunks in slice_batches(batches):
            data, offsets = flatten_strings(chunks["text"])
            bounds = find_pre_token_boundaries(data, offsets, self._kinds)
            lengths = to_list_array(
                np.diff(bounds).astype(np.int32), np.searchsorted(bounds, offsets)
            )
            yield chunks.append_column("lengths", lengths)

    def stitch_and_encode(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(
            batches, "chunks", _ENCODE_BATCH_BYTES // self._chunk_bytes + 1
        ):
            texts, lengths = zip(
                *(self._stitch(chunks.values) for chunks in batch["chunks"])
            )
            data, offsets = flatten_strings(pa.array(texts, pa.large_binary()))
            ids = self._encode_pieces(
                data, offsets, lengths_to_offsets(np.concatenate(lengths))
            )
            yield self._with_results(batch.select(["doc_id", "n_rows"]), ids)

    def _with_results(self, batch: pa.RecordBatch, ids: pa.Array) -> pa.RecordBatch:
        encoded = batch.append_column("ids", ids)
        return self._decoder.add_bytes(encoded) if self._decoder else encoded

    def _stitch(self, chunks: pa.StructArray) -> tuple[bytes, np.ndarray]:
        """Reassemble a text from its chunks and return it with its pre-token lengths.

        Invariant: `scan_bounds` always starts at a true pre-token boundary.
        """
        text = bytearray()
        final_bounds = []
        scan_bounds = np.zeros(1, np.int64)
        for chunk in chunks:
            start = chunk["start"].as_py()
            stable_bounds = scan_bounds[
                scan_bounds <= max(len(text) - LOOKAHEAD_BYTES, scan_bounds[0])
            ]
            text[start:] = chunk["text"].as_py()
            chunk_bounds = start + lengths_to_offsets(
                chunk["lengths"].values.to_numpy()
            )
            common_bounds = np.intersect1d(
                stable_bounds[stable_bounds >= start],
                chunk_bounds[chunk_bounds <= stable_bounds[-1]],
            )
            if len(common_bounds):
                scan_bounds = chunk_bounds[chunk_bounds >= common_bounds[0]]
            else:
                # A single pre-token spans the whole overlap, so rescan from its start.
                remainder = np.frombuffer(text[stable_bounds[-1] :], np.uint8)
                scan_bounds = stable_bounds[-1] + find_pre_token_boundaries(
                    remainder, lengths_to_offsets([len(remainder)]), self._kinds
                )
            final_bounds.append(stable_bounds[stable_bounds < scan_bounds[0]])
        return bytes(text), np.diff(np.concatenate([*final_bounds, scan_bounds]))

    def _encode_pieces(
        self, data: np.ndarray, offsets: np.ndarray, bounds: np.ndarray
    ) -> pa.Array:
        """Return the token ids of each text, given text `offsets` and pre-token `bounds`."""
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
        pre_tokens = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, buffers)
        dict_encoded = pre_tokens.dictionary_encode()
        joined_text = _PIECE_SEPARATOR.join(
            [*dict_encoded.dictionary.to_numpy(zero_copy_only=False), ""]
        )
        ids = self._merger.encode_to_numpy(joined_text, allowed_special="all").view(
            np.int32
        )
        is_separator = ids == self._merger.max_token_value
        lengths = np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        ids_by_pre_token = to_list_array(
            ids[~is_separator], lengths_to_offsets(lengths)
        ).take(dict_encoded.indices)
        start_indices = np.searchsorted(bounds, offsets)
        return to_list_array(
            ids_by_pre_token.values, ids_by_pre_token.offsets.to_numpy()[start_indices]
        )

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        """Encoder that applies BPE merges to delimited pre-tokens without splitting them further."""
        special_tokens = {_PIECE_SEPARATOR: max(self._ranks.values()) + 1}
        return tiktoken.Encoding(
            "pieces",
            pat_str=r"(?s).+",
            mergeable_ranks=self._ranks,
            special_tokens=special_tokens,
        )


def _find_char_start(text: bytes, offset: int) -> int:
    while offset < len(text) and text[offset] >> 6 == 0b10:
        offset -= 1
    return offset


def decode(encoded_df: DataFrame, ranks: Ranks) -> DataFrame:
    """Replace the `ids` column with `decoded`, the concatenated raw bytes of the tokens.

    The result is binary, because a token sequence may start or end inside a character. It is null
    if the list is null or contains a null or unknown id. An existing `decoded` column is replaced;
    all other columns are preserved.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _Decoder(ranks)
        return (
            decoder.add_bytes(batch).drop_columns("ids")
            for batch in slice_batches(batches, "ids")
        )

    input_df = encoded_df.drop("decoded").withColumn(
        "ids", F.col("ids").cast("array<int>")
    )
    schema = StructType(
        [*input_df.drop("ids").schema, StructField("decoded", BinaryType())]
    )
    return input_df.mapInArrow(decode_batches, schema)


class _Decoder:
    def __init__(self, ranks: Ranks) -> None:
        self._ranks = ranks

    @cached_property
    def _tokens(self) -> pa.Array:
        """Token bytes indexed by id, with a trailing null sentinel for unknown ids."""
        tokens_by_id = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 2)), pa.binary()
        )

    def add_bytes(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        unknown_id = len(self._tokens) - 1
        ids = batch["ids"].flatten().fill_null(unknown_id).to_numpy()
        token_bytes = self._tokens.take(np.minimum(ids.view(np.uint32), unknown_id))
        lengths = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
        decoded = pc.binary_join(
            to_list_array(token_bytes, lengths_to_offsets(lengths)), b""
        )
        return batch.append_column(
            "decoded", pc.if_else(batch["ids"].is_valid(), decoded, None)
        )
