"""Read input tables, each stored as a Parquet file or directory named `<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick import schema

TABLE_SCHEMAS = {
    "raw_bars": schema.RAW_BARS_SCHEMA,
    "candle_pages": schema.CANDLE_PAGES_SCHEMA,
    "csv_files": schema.CSV_FILES_SCHEMA,
    "watchlist": schema.WATCHLIST_SCHEMA,
    "member_scores": schema.MEMBER_SCORES_SCHEMA,
    "timeframes": schema.TIMEFRAMES_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
