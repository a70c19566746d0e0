"""Distributed row numbers, prefix sums and medians for keys too large to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.arithmetic import div
from candlewick.operators.partitioning import MIN_PARTITIONS
from candlewick.operators.skew import join_lookup
from candlewick.session import TASK_ROWS, pin

MEDIAN_BUCKETS = 4_096


def assign_range_slices(
    df: DataFrame, order_by: Sequence[Column | str], n_slices: int
) -> DataFrame:
    """Range-partition rows into sorted slices of similar size, regardless of value distribution.

    Adds the partition ID `_slice` and a consecutive ID `_place` within each slice, as required by
    `add_row_numbers_by_key`.
    """
    sorted_df = df.repartitionByRange(n_slices, *order_by).sortWithinPartitions(
        *order_by
    )
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    return sorted_df.withColumns(position_cols)


def add_row_numbers_by_key(
    df: DataFrame, keys: Sequence[str], row_number_col: str, count_col: str
) -> DataFrame:
    """Add a zero-based row number and a row count per key to range-sliced rows.

    Avoids moving all of a key's rows to one task. The input is materialized because slice
    boundaries are sampled and would change on recomputation.
    """
    sliced = pin(df)
    key_window = Window.partitionBy(*keys)
    n_preceding = F.sum("_rows").over(key_window.orderBy("_slice")) - F.col("_rows")
    offsets = (
        sliced.groupBy(*keys, "_slice")
        .agg(F.count("*").alias("_rows"), F.min("_place").alias("_first_place"))
        .select(
            *keys,
            "_slice",
            (n_preceding - F.col("_first_place")).alias("_shift"),
            F.sum("_rows").over(key_window).alias(count_col),
        )
    )
    return (
        join_lookup(sliced, offsets, [*keys, "_slice"])
        .select(
            *df.columns,
            (F.col("_place") + F.col("_shift")).alias(row_number_col),
            count_col,
        )
        .drop("_slice", "_place")
    )


def add_global_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], row_number_col: str
) -> DataFrame:
    """Add zero-based row numbers without a single-partition sort. `order_by` must be unique."""
    df = pin(df)
    n_slices = df.count() // TASK_ROWS.of(df.sparkSession) + MIN_PARTITIONS
    sliced = assign_range_slices(df, order_by, n_slices).withColumn("_all", F.lit(0))
    return add_row_numbers_by_key(sliced, ["_all"], row_number_col, "_n_rows").drop(
        "_all", "_n_rows"
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the sum of `value_col` over the preceding rows with the same key.

    `order_by` must be a 32-bit integer that is unique within each key. The sum is computed in two
    levels, over its high and low 16 bits, so no window partition exceeds 2^16 rows.
    """

    def sum_preceding(
        column: str, partition_cols: Sequence[str], sort_col: Column | str
    ) -> Column:
        return F.sum(column).over(
            Window.partitionBy(*partition_cols).orderBy(sort_col)
        ) - F.col(column)

    bucket_keys = [*keys, "_run"]
    df = df.withColumn("_run", F.shiftright(order_by, 16))
    totals = df.groupBy(*bucket_keys).agg(F.sum(value_col).alias("_total"))
    offsets = totals.select(
        *bucket_keys, sum_preceding("_total", keys, "_run").alias("_offset")
    )
    return (
        df.join(offsets, bucket_keys)
        .withColumn(
            output_col,
            F.col("_offset") + sum_preceding(value_col, bucket_keys, order_by),
        )
        .drop("_run", "_offset")
    )


def lower_median(df: DataFrame, column: str) -> int | None:
    """Return the exact lower median of an integer column's distinct values, or None if it has none.

    Avoids a global sort: each pass counts the values in a fixed number of buckets and narrows the
    search to the bucket containing the median.
    """
    value = F.col(column)
    low, high = df.agg(F.min(value), F.max(value)).first()
    median_offset = None
    while low != high:
        bucket_width = (high - low) // MEDIAN_BUCKETS + 1
        buckets = (
            df.where(value.between(low, high))
            .select(value)
            .distinct()
            .groupBy(div(value, bucket_width).alias("bucket"))
            .agg(F.min(value), F.max(value), F.count("*").alias("size"))
            .collect()
        )
        if median_offset is None:
            median_offset = (sum(bucket.size for bucket in buckets) - 1) // 2
        for _, low, high, size in sorted(buckets):
            if median_offset < size:
                break
            median_offset -= size
    return low
