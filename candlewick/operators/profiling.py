"""Data quality reports on bar completeness and consistency."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.arithmetic import ceil_div, div
from candlewick.functions.bars import is_valid_bar
from candlewick.operators.indicators import next_bar_label
from candlewick.operators.series import Series
from candlewick.operators.skew import join_lookup
from candlewick.schema import BAR_KEY, BAR_VALUES

RETURN_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14

# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 5_000

# Width, in bar intervals, of the time buckets used to join bars to gaps.
GAP_BUCKET_BARS = 128


def profile_series(feed: DataFrame) -> DataFrame:
    """Return each symbol's raw row count, and the count and time range of its clean bars."""
    deduplicated = feed.groupBy(*BAR_KEY).agg(
        F.count("*").alias("n_raw"), F.max_by(is_valid_bar(), "seq").alias("valid")
    )
    valid_ts = F.when(F.col("valid"), F.col("ts"))
    return deduplicated.groupBy("symbol").agg(
        F.sum("n_raw").alias("n_raw"),
        F.count(valid_ts).alias("n_bars"),
        F.min(valid_ts).alias("first_ts"),
        F.max(valid_ts).alias("last_ts"),
    )


def approx_profile_feed(feed: DataFrame) -> DataFrame:
    """Return the count, range and approximate distinct count of non-null timestamps per symbol.

    Only one sketch per symbol and input partition is shuffled.
    """
    sketches = (
        feed.where(F.col("ts").isNotNull())
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_raw"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.hll_sketch_agg(F.unix_micros("ts"), SKETCH_BITS).alias("_times"),
        )
    )
    # The self-union forces an estimate from the registers alone, independent of input order.
    approx_distinct = F.hll_sketch_estimate(F.hll_union("_times", "_times"))
    return sketches.withColumn(
        "n_times", F.least(approx_distinct, F.col("n_raw"))
    ).drop("_times")


def compute_return_quantiles(
    bars: Series, percentiles: Sequence[int] = RETURN_PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of each symbol's next-bar returns."""
    returns = (
        bars.compute(next_bar_label()).rows().where(F.col("next_return").isNotNull())
    )
    fractions = [pct / 100 for pct in percentiles]
    summaries = returns.groupBy("symbol").agg(
        F.count("*").alias("n_returns"),
        F.lit(list(percentiles)).alias("pct"),
        F.percentile_approx("next_return", fractions, QUANTILE_ACCURACY).alias(
            "next_return"
        ),
    )
    exploded = summaries.select(
        "symbol", "n_returns", F.inline(F.arrays_zip("pct", "next_return"))
    )
    return exploded.select("symbol", "pct", "n_returns", "next_return")


def find_inconsistencies(bars: DataFrame) -> DataFrame:
    """Return bars with inconsistent OHLC prices, naming the first failed check in `problem`."""
    problem = (
        F.when(F.expr("high < low"), "high_below_low")
        .when(F.expr("open NOT BETWEEN low AND high"), "open_outside_range")
        .when(F.expr("close NOT BETWEEN low AND high"), "close_outside_range")
    )
    return bars.withColumn("problem", problem).where("problem IS NOT NULL")


def find_gaps(bars: Series, bar_intervals: DataFrame) -> DataFrame:
    """Find pairs of consecutive bars that are more than their symbol's `step_ms` apart."""
    consecutive_bars = bars.compute(next_bar_label()).rows().select(*BAR_KEY, "next_ts")
    delta_micros = F.unix_micros("next_ts") - F.unix_micros("ts")
    n_missing = ceil_div(delta_micros, F.col("step_ms") * 1000) - 1
    return (
        join_lookup(
            consecutive_bars, bar_intervals.select("symbol", "step_ms"), ["symbol"]
        )
        .select(
            "symbol",
            F.col("ts").alias("before_ts"),
            F.col("next_ts").alias("after_ts"),
            n_missing.alias("n_missing"),
            "step_ms",
        )
        .where(F.col("n_missing") >= 1)
    )


def filter_bars_in_gaps(bars: DataFrame, gaps: DataFrame) -> DataFrame:
    """Return the bars that fall strictly inside one of their symbol's gaps. Reads `gaps` twice.

    The range join is bucketed by time, so each bar is compared only with the gaps in its bucket,
    regardless of how many gaps its symbol has.
    """

    def to_time_bucket(ts_col: str) -> Column:
        epoch_ms = F.unix_millis(ts_col)
        bucket_ms = F.col("step_ms") * GAP_BUCKET_BARS
        return div(epoch_ms - F.pmod(epoch_ms, bucket_ms), bucket_ms)

    buckets = F.explode(
        F.sequence(to_time_bucket("before_ts"), to_time_bucket("after_ts"))
    )
    bucketed_gaps = gaps.select(
        "symbol", "before_ts", "after_ts", buckets.alias("_stretch")
    )
    return (
        join_lookup(bars, gaps.select("symbol", "step_ms").distinct(), ["symbol"])
        .withColumn("_stretch", to_time_bucket("ts"))
        .join(bucketed_gaps, ["symbol", "_stretch"])
        .where("ts > before_ts AND ts < after_ts")
        .select(*bars.columns)
    )


def reconcile_sources(
    symbols: DataFrame,
    csv_bars: DataFrame,
    page_bars: DataFrame,
    tolerance: float = 1e-9,
) -> DataFrame:
    """For each of `symbols`, count the bars that match, differ or exist in only one source."""
    csv, pages = F.col("csv"), F.col("pages")
    joined = csv_bars.select(*BAR_KEY, F.struct(*BAR_VALUES).alias("csv")).join(
        page_bars.select(*BAR_KEY, F.struct(*BAR_VALUES).alias("pages")),
        list(BAR_KEY),
        "full",
    )
    is_match = reduce(
        operator.and_,
        (
            F.abs(csv[v] - pages[v]) <= F.greatest(csv[v], pages[v]) * tolerance
            for v in BAR_VALUES
        ),
    )
    counts = joined.groupBy("symbol").agg(
        F.count_if(is_match).alias("n_same"),
        F.count_if(~is_match).alias("n_different"),
        F.count_if(pages.isNull()).alias("n_only_csv"),
        F.count_if(csv.isNull()).alias("n_only_pages"),
        F.min(F.when(~is_match, F.col("ts"))).alias("first_different_ts"),
    )
    return symbols.join(counts, "symbol", "left").fillna(0)
