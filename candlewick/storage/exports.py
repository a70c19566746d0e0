"""Write-once Parquet exports. The target path must not already exist."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_PARTITION_COLUMN = "series"


def export_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def export_partitioned(df: DataFrame, partition_col: str, path: str) -> DataFrame:
    """Write `df` partitioned by a low-cardinality column and read it back."""
    df.write.partitionBy(partition_col).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def export_by_symbol(df: DataFrame, path: str) -> DataFrame:
    """Write `df` partitioned by symbol, with each file sorted by timestamp, and read it back.

    Rows are not shuffled before writing, so a long series stays split across multiple files.
    """
    keyed_df = df.withColumn(_PARTITION_COLUMN, symbol_partition_value(F.col("symbol")))
    sorted_df = keyed_df.sortWithinPartitions(_PARTITION_COLUMN, "ts")
    sorted_df.write.partitionBy(_PARTITION_COLUMN).parquet(path)
    return (
        df.sparkSession.read.schema(keyed_df.schema)
        .parquet(path)
        .drop(_PARTITION_COLUMN)
    )


def read_symbol(spark: SparkSession, path: str, symbol: str) -> DataFrame:
    """Read one symbol's rows from `export_by_symbol` output, using partition pruning."""
    partition_filter = F.col(_PARTITION_COLUMN) == symbol_partition_value(F.lit(symbol))
    df = spark.read.parquet(path).where(partition_filter & (F.col("symbol") == symbol))
    return df.drop(_PARTITION_COLUMN)


def symbol_partition_value(symbol: Column) -> Column:
    """Return a readable partition value, safe for any symbol even with case-insensitive paths."""
    prefix = F.left(F.regexp_replace(symbol, "[^A-Za-z0-9]", ""), F.lit(40))
    return F.concat_ws("_", prefix, F.hex(F.xxhash64(symbol)))
