"""Resampling of bars to longer timeframes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators.skew import join_lookup

# The timeframes table is collected to the driver, so its size is capped.
MAX_TIMEFRAMES = 1_000


def resample(
    bars: DataFrame, bar_intervals: DataFrame, timeframes: DataFrame
) -> DataFrame:
    """Resample bars to each `timeframe` that is a larger multiple of their symbol's `step_ms`.

    Periods are aligned to the epoch, and empty periods are omitted. A period is `complete` if its
    `n_bars` cover its full length. Bars are partially aggregated before the shuffle, so a long
    series does not need to be sorted.
    """
    timeframe_rows = (
        timeframes.select("timeframe", "step_ms").limit(MAX_TIMEFRAMES + 1).collect()
    )
    if len(timeframe_rows) > MAX_TIMEFRAMES:
        raise ValueError(f"There are more than {MAX_TIMEFRAMES} timeframes")
    all_timeframes = F.array(
        *(
            F.struct(F.lit(name), F.lit(duration_ms))
            for name, duration_ms in timeframe_rows
        )
    )
    step_ms = F.col("step_ms")
    period_ms = F.col("period_ms")
    target_timeframes = F.filter(
        all_timeframes.cast("array<struct<timeframe: string, period_ms: bigint>>"),
        lambda target: (target.period_ms > step_ms) & (target.period_ms % step_ms == 0),
    )
    period_start = F.timestamp_millis(
        F.unix_millis("ts") - F.pmod(F.unix_millis("ts"), period_ms)
    )
    return (
        join_lookup(
            bars,
            bar_intervals.select(
                "symbol", step_ms, target_timeframes.alias("_targets")
            ),
            ["symbol"],
        )
        .select(*bars.columns, step_ms, F.inline("_targets"))
        .groupBy("symbol", "timeframe", period_start.alias("_start"))
        .agg(
            F.min_by("open", "ts").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "ts").alias("close"),
            F.sum("volume").alias("volume"),
            F.count("*").alias("n_bars"),
            (F.sum(step_ms) >= F.max(period_ms)).alias("complete"),
        )
        .withColumnRenamed("_start", "ts")
    )
