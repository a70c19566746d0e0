"""Ingest CSV exports from a landing folder and track each file's load status in a ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.schema import BAR_VALUES, double_columns_ddl
from candlewick.sources.csv_exports import CsvScan, load_files
from candlewick.sources.folders import (
    as_path,
    batched_listing,
    decode_name,
    empty_files,
)
from candlewick.storage.keyed_table import KeyedTable
from candlewick.streaming.feeds import FILES_PER_BATCH, landed_files
from candlewick.streaming.jobs import follow

_LEDGER_SCHEMA = (
    "file_name string, status string, n_rows bigint, n_bars bigint, first_ts timestamp, "
    "last_ts timestamp, missing array<string>, doubled array<string>"
)
_BARS_SCHEMA = f"file_name string, ts timestamp, {double_columns_ddl(BAR_VALUES)}"


class CsvLandingLoader:
    """Loads each file that lands in `folder` once. Files must be complete when they appear."""

    def __init__(self, spark: SparkSession, folder: str, output: str) -> None:
        self.spark = spark
        self.folder = folder
        self.output = output
        self.bars = KeyedTable(
            spark, f"{output}/bars", ["file_name", "ts"], _BARS_SCHEMA
        )
        self.ledger = KeyedTable(
            spark, f"{output}/ledger", ["file_name"], _LEDGER_SCHEMA
        )

    def start(
        self, files_per_batch: int = FILES_PER_BATCH, interval: str | None = None
    ) -> StreamingQuery:
        """Load the files that have not been loaded yet; see `jobs.follow` for `interval`."""
        file_stream = landed_files(self.spark, self.folder, files_per_batch)
        with batched_listing(self.spark):
            return follow(
                file_stream, self._load, f"{self.output}/checkpoint", interval
            )

    def _load(self, batch_df: DataFrame) -> None:
        # Deduplicate because Spark repeats file names when one of them looks like a glob pattern.
        files = batch_df.distinct().withColumn("file_name", decode_name(F.col("uri")))
        # A micro-batch holds at most `files_per_batch` names; a batch scan then splits the files.
        scan = CsvScan.of(
            self.spark, sorted(as_path(row.uri) for row in files.collect())
        )
        empty_files_df = empty_files(self.spark, self.folder)
        new_empty_files_df = empty_files_df.join(
            self.ledger.history(), "file_name", "left_anti"
        )
        loaded = load_files(scan, files.select("file_name").union(new_empty_files_df))
        self.bars.upsert(loaded.bars())
        self.ledger.upsert(loaded.ledger)
