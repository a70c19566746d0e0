"""An extendible hash index of distinct texts, stored as Parquet files in a shared folder.

The leading bits of a text's key select a directory slot, which points to a bucket. An overfull
bucket splits in two, and the directory doubles if the new local depth exceeds the global depth.
Each bucket is a key range stored in one file and processed by one task, which resolves hash
collisions by chaining and byte comparison.

Files are immutable. An insert writes the affected buckets to a new folder and then commits the next
directory version, so a failed insert leaves the index unchanged.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.batches import (
    limit_arrow_batch_size,
    lengths_to_offsets,
    slice_batches,
)
from candlewick.operators.partitioning import partition_count_for_cores
from candlewick.operators.skew import union_all
from candlewick.session import pin
from candlewick.storage import filesystem

KEY_BITS = 63
BUCKET_BYTES = 64 << 20

# Caps the directory at four million one-byte slots. Buckets at this depth grow without splitting.
MAX_DEPTH = 22

_COMBINE_BUFFER_BYTES = 8 << 20
_ENTRY_SCHEMA = (
    "key long, digest string, text string, n_bytes long, first_id long, n_rows long"
)
_ENTRY_COLUMNS = ["key", "digest", "text", "n_bytes", "first_id", "n_rows"]


def text_key(text: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(text), 64 - KEY_BITS)


class BucketDirectory:
    """Extendible hashing directory that stores the local depth of each slot's bucket.

    A bucket id is a 1 bit followed by the bucket's key prefix, so bucket `b` splits into `2b` and
    `2b + 1`.
    """

    def __init__(self, buckets: Iterable[int] = ()) -> None:
        self.local_depths = np.zeros(1, np.int8)
        for bucket in buckets:
            self.split(bucket, times=0)

    @property
    def global_depth(self) -> int:
        return len(self.local_depths).bit_length() - 1

    def split(self, bucket: int, times: int) -> None:
        """Split a bucket `times` levels deeper, doubling the directory as needed."""
        depth = bucket.bit_length() - 1
        new_depth = min(depth + times, MAX_DEPTH)
        while self.global_depth < new_depth:
            self.local_depths = np.repeat(self.local_depths, 2)
        prefix = bucket - (1 << depth)
        n_slots = 1 << (self.global_depth - depth)
        self.local_depths[prefix * n_slots : (prefix + 1) * n_slots] = new_depth

    def bucket_of(self, keys: np.ndarray) -> np.ndarray:
        depths = self.local_depths[keys >> (KEY_BITS - self.global_depth)].astype(
            np.int64
        )
        return (1 << depths) | (keys >> (KEY_BITS - depths))

    def buckets(self) -> list[int]:
        first_keys = np.arange(len(self.local_depths)) << (KEY_BITS - self.global_depth)
        return np.unique(self.bucket_of(first_keys)).tolist()

    def route(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "bucket", pa.array(self.bucket_of(batch["key"].to_numpy()))
            )


class HashIndex:
    """A hash index stored in `folder`, empty until the first insert. Supports a single writer."""

    def __init__(
        self, spark: SparkSession, folder: str, bucket_bytes: int = BUCKET_BYTES
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._bucket_bytes = bucket_bytes
        self._files: dict[int, str | None] = self._read_directory()

    @property
    def directory(self) -> BucketDirectory:
        return BucketDirectory(self._files)

    def entries(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """Return one row per distinct text in `buckets`, or in all buckets by default.

        The columns are `key`, `digest`, `text`, `n_bytes`, `first_id` (the smallest id inserted
        with the text) and `n_rows` (the number of times it was inserted).
        """
        files = (
            self._files.values() if buckets is None else map(self._files.get, buckets)
        )
        paths = [f"{self._folder}/{file}" for file in files if file]
        return self._spark.read.schema(_ENTRY_SCHEMA).parquet(*paths)

    def insert(self, new_entries: DataFrame, sizes: DataFrame) -> DataFrame:
        """Upsert `new_entries`, which have the entry columns, and return the affected buckets' entries.

        `sizes` has the `key` and `n_bytes` of the same rows. It is used to plan bucket splits, so
        the texts are read once and shuffled directly to their final partitions.
        """
        limit_arrow_batch_size(self._spark)
        directory = self.directory
        new_keys = pin(sizes.select("key", "n_bytes").distinct())
        affected = _compute_bucket_stats(new_keys, directory)["bucket"].to_pylist()
        existing = self.entries(affected)
        all_keys = new_keys
        if any(map(self._files.get, affected)):
            all_keys = pin(new_keys.union(existing.select("key", "n_bytes")).distinct())
        non_empty = self._split_overfull(all_keys, directory)

        output_dir = f"buckets/{uuid.uuid4().hex}"
        merged = _merge_by_bucket(
            union_all(new_entries.select(_ENTRY_COLUMNS), existing),
            directory,
            non_empty,
        )
        merged.write.partitionBy("bucket").parquet(f"{self._folder}/{output_dir}")

        files = (
            self._files
            | dict.fromkeys(affected)
            | {b: f"{output_dir}/bucket={b}" for b in non_empty}
        )
        self._commit({bucket: files.get(bucket) for bucket in directory.buckets()})
        return (
            self._spark.read.schema(_ENTRY_SCHEMA)
            .parquet(f"{self._folder}/{output_dir}")
            .drop("bucket")
        )

    def _split_overfull(self, keys: DataFrame, directory: BucketDirectory) -> list[int]:
        """Split buckets until the keys fit, and return the buckets containing those keys."""
        while True:
            stats = _compute_bucket_stats(keys, directory)
            buckets, n_bytes, splittable = (
                column.to_numpy() for column in stats.columns
            )
            overfull = (
                splittable & (n_bytes > self._bucket_bytes) & (buckets < 1 << MAX_DEPTH)
            )
            if not overfull.any():
                return sorted(buckets.tolist())
            for bucket, size in zip(
                buckets[overfull].tolist(), n_bytes[overfull].tolist()
            ):
                directory.split(
                    bucket, times=((size - 1) // self._bucket_bytes).bit_length()
                )

    def _versions(self) -> list[int]:
        names = filesystem.list_dir(self._spark, f"{self._folder}/directory")
        return sorted((int(name) for name in names if name.isdigit()), reverse=True)

    def _read_directory(self) -> dict[int, str | None]:
        """Map each bucket to its file, if any. A new index starts with a bucket for every core."""
        for version in self._versions():
            path = f"{self._folder}/directory/{version}"
            if filesystem.exists(self._spark, f"{path}/_SUCCESS"):
                return dict(
                    zip(*self._spark.read.parquet(path).toArrow().to_pydict().values())
                )
        depth = min(
            partition_count_for_cores(self._spark, per_core=2).bit_length() - 1,
            MAX_DEPTH,
        )
        return dict.fromkeys(range(1 << depth, 2 << depth))

    def _commit(self, files: dict[int, str | None]) -> None:
        table = pa.table(
            {"bucket": list(files), "file": pa.array(files.values(), pa.string())}
        )
        path = f"{self._folder}/directory/{max(self._versions(), default=0) + 1}"
        self._spark.createDataFrame(table).coalesce(1).write.parquet(path)
        self._files = files


def _compute_bucket_stats(keys: DataFrame, directory: BucketDirectory) -> pa.Table:
    """Collect each bucket's size in bytes and whether it has multiple distinct keys.

    The number of collected rows is bounded by the directory size.
    """
    return (
        keys.mapInArrow(directory.route, "key long, n_bytes long, bucket long")
        .groupBy("bucket")
        .agg(F.sum("n_bytes"), F.min("key") < F.max("key"))
        .toArrow()
    )


def _merge_by_bucket(
    entries: DataFrame, directory: BucketDirectory, buckets: list[int]
) -> DataFrame:
    """Shuffle each bucket to its own partition and deduplicate texts. `buckets` must be sorted."""
    bucket_ids = np.array(buckets)

    def assign_partitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in directory.route(_combine_map_side(batches)):
            partition_ids = np.searchsorted(bucket_ids, batch["bucket"].to_numpy())
            yield batch.append_column("owner", pa.array(partition_ids, pa.int32()))

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover: list[pa.RecordBatch] = []
        for batch in slice_batches(batches, limit=_COMBINE_BUFFER_BYTES):
            merged = _merge_duplicate_entries(pa.concat_batches([*carryover, batch]))
            keys = merged["key"].to_numpy()
            last_key_start = np.searchsorted(keys, keys[-1])
            yield merged.slice(0, last_key_start)
            carryover = [merged.slice(last_key_start)]
        yield from carryover

    return (
        entries.mapInArrow(
            assign_partitions, f"{_ENTRY_SCHEMA}, bucket long, owner int"
        )
        .repartitionById(max(len(buckets), 1), "owner")
        .drop("owner")
        .sortWithinPartitions("key")
        .mapInArrow(merge_partition, f"{_ENTRY_SCHEMA}, bucket long")
    )


def _combine_map_side(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer and pre-aggregate the most frequent texts, so each task shuffles them only once."""
    buffered: list[pa.RecordBatch] = []
    for batch in slice_batches(batches, limit=_COMBINE_BUFFER_BYTES):
        merged = _merge_duplicate_entries(
            pa.concat_batches([*buffered, batch])
        ).sort_by([("n_rows", "descending")])
        fits_buffer = (
            lengths_to_offsets(merged["n_bytes"].to_numpy())[:-1]
            < _COMBINE_BUFFER_BYTES
        )
        n_buffered = np.count_nonzero(fits_buffer & (merged["n_rows"].to_numpy() > 1))
        yield merged.slice(n_buffered)
        buffered = [merged.slice(0, n_buffered)]
    yield from buffered


def _merge_duplicate_entries(entries: pa.RecordBatch) -> pa.RecordBatch:
    """Merge entries with byte-identical texts, preserving the order of first occurrence."""
    texts, first_rows = entries["text"], []
    chains: dict[int, list[int]] = {}
    for row, key in enumerate(entries["key"].to_pylist()):
        chain = chains.setdefault(key, [])
        first_row = next((i for i in chain if texts[i].equals(texts[row])), row)
        if first_row == row:
            chain.append(row)
        first_rows.append(first_row)
    totals = (
        pa.table(
            {
                "head": first_rows,
                "first_id": entries["first_id"],
                "n_rows": entries["n_rows"],
            }
        )
        .group_by("head", use_threads=False)
        .aggregate([("first_id", "min"), ("n_rows", "sum")])
        .sort_by("head")
    )
    merged = entries.take(totals["head"].combine_chunks())
    columns = dict(zip(merged.column_names, merged.columns)) | {
        "first_id": totals["first_id_min"].combine_chunks(),
        "n_rows": totals["n_rows_sum"].combine_chunks(),
    }
    return pa.record_batch(columns, schema=entries.schema)
