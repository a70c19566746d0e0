"""Per-document token counts for flat, unindexed token files.

Each file is split into blocks that tasks read and search for separators independently. A prefix
scan over the block summaries then gives each block the number of preceding documents and the
start offset of the document that continues into it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.arithmetic import ceil_div, div
from candlewick.llm.batches import to_list_array
from candlewick.llm.prefix_scan import running_max, exclusive_scan, total
from candlewick.operators.partitioning import partition_count_for_cores
from candlewick.session import pin

BLOCK_TOKENS = 1 << 22

_BLOCKS_PER_RUN = 256


def list_token_files(spark: SparkSession, path: str) -> DataFrame:
    """List the URI (`file`) and size (`n_bytes`) of each file under `path` without reading it."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.selectExpr("_metadata.file_path AS file", "length AS n_bytes")


def count_tokens(
    files_df: DataFrame,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Count tokens per document in files of `dtype` ids, where `separator` ends each document.

    Returns one row per document with `file`, `document` (zero-based index within the file),
    `first_token` (token offset), `n_tokens` (excluding the separator) and `terminated`. Executors
    open the files with PyArrow.

    Consecutive separators produce an empty document. Tokens after the last separator form a
    document with `terminated` set to false, and a trailing partial token is ignored. A document may
    span any number of blocks. Files listed more than once are read only once. Empty files, rows of
    `files_df` with a null `file` or `n_bytes`, and extra columns are ignored. Empty input produces
    an empty result.
    """
    token_bytes = np.dtype(dtype).itemsize

    def find_document_ends(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, (file, file_tokens, block) in enumerate(
                zip(*batch.to_pydict().values())
            ):
                start = block * block_tokens
                stop = min((block + 1) * block_tokens, file_tokens)
                filesystem, path = fs.FileSystem.from_uri(file)
                with filesystem.open_input_file(path) as source:
                    data = source.read_at(
                        (stop - start) * token_bytes, start * token_bytes
                    )
                tokens = np.frombuffer(data, dtype, stop - start)
                stops = start + np.flatnonzero(tokens == separator)
                if stop == file_tokens and tokens[-1] != separator:
                    stops = np.append(stops, file_tokens)
                yield batch.slice(row, 1).append_column(
                    "stops", to_list_array(stops, [0, len(stops)])
                )

    last_block = ceil_div(F.col("file_tokens"), block_tokens) - 1
    blocks_df = pin(
        files_df.select("file", div(F.col("n_bytes"), token_bytes).alias("file_tokens"))
        .where("file IS NOT NULL AND file_tokens > 0")
        .groupBy("file")
        .agg(F.max("file_tokens").alias("file_tokens"))
        .withColumn("block", F.explode(F.sequence(F.expr("0L"), last_block)))
        .repartition(
            partition_count_for_cores(files_df.sparkSession, per_core=2),
            "file",
            "block",
        )
        .mapInArrow(
            find_document_ends,
            "file string, file_tokens long, block long, stops array<long>",
        )
    )
    summary_columns = {
        "n_stops": F.size("stops"),
        "next_start": F.array_max("stops") + 1,
    }
    block_offsets_df = exclusive_scan(
        blocks_df.withColumns(summary_columns),
        key="file",
        run=div(F.col("block"), _BLOCKS_PER_RUN),
        order=["block"],
        scans={"n_before": total("n_stops"), "open_start": running_max("next_start")},
    )
    previous_stops = F.concat(F.array(F.col("open_start") - 1), "stops")
    bounds = F.arrays_zip(previous_stops.alias("before"), F.col("stops").alias("stop"))
    return (
        block_offsets_df.select(
            "file", "file_tokens", "n_before", F.posexplode(bounds).alias("n", "at")
        )
        .where("at.stop IS NOT NULL")
        .selectExpr(
            "file",
            "n_before + n AS document",
            "at.before + 1 AS first_token",
            "at.stop - at.before - 1 AS n_tokens",
            "at.stop < file_tokens AS terminated",
        )
    )
