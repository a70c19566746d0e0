"""Running aggregates for keys with too many rows for a single task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

Scan = tuple[Callable[[str], Column], Callable[[Column, Column], Column], str]


def total(column: str) -> Scan:
    return F.sum, lambda left, right: left + right, column


def running_max(column: str) -> Scan:
    """Define a running maximum scan. The column must be non-negative."""
    return F.max, F.greatest, column


def exclusive_scan(
    df: DataFrame,
    key: str,
    run: Column,
    order: Sequence[Column | str],
    scans: Mapping[str, Scan],
) -> DataFrame:
    """Add a column per scan, aggregating the preceding rows with the same `key` (0 if none).

    Rows are ordered by `run`, then by `order`. Each run is scanned independently and the per-run
    aggregates are scanned per key, so a task sorts one run or one row per run, never a whole key.
    """

    def preceding_window(
        partition_by: Sequence[str], order_by: Sequence[Column | str]
    ) -> WindowSpec:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    run_aggs, prefix_cols, result_cols = [], [], {}
    for name, (aggregate, combine, column) in scans.items():
        run_aggs.append(aggregate(column).alias(name))
        previous_runs_agg = aggregate(name).over(preceding_window([key], ["_run"]))
        prefix_cols.append(F.coalesce(previous_runs_agg, F.lit(0)).alias(name))
        current_run_agg = aggregate(column).over(preceding_window([key, "_run"], order))
        result_cols[name] = combine(F.col(name), F.coalesce(current_run_agg, F.lit(0)))

    df = df.withColumn("_run", run)
    run_prefixes = (
        df.groupBy(key, "_run").agg(*run_aggs).select(key, "_run", *prefix_cols)
    )
    return df.join(run_prefixes, [key, "_run"]).withColumns(result_cols).drop("_run")
