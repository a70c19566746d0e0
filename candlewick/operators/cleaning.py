"""Clean a raw feed: deduplicate to the latest version of each bar, then drop invalid bars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.bars import all_finite, is_valid_bar
from candlewick.operators.partitioning import partition_count_for_rows
from candlewick.operators.series import Series
from candlewick.operators.skew import join_lookup
from candlewick.schema import BAR_COLUMNS, BAR_KEY, BAR_VALUES
from candlewick.sources.watchlist import DEFAULT_LIMIT_BARS


def get_latest_versions(
    feed: DataFrame, version: str = "seq", key_cols: Sequence[str] = BAR_KEY
) -> DataFrame:
    """Return the highest-`version` row of each bar, valid or not, dropping null timestamps.

    Uses an aggregate rather than a window, so that duplicates are combined before the shuffle.
    """
    value_cols = [name for name in feed.columns if name not in (*key_cols, version)]
    return (
        feed.where(F.col("ts").isNotNull())
        .groupBy(*key_cols)
        .agg(
            F.max(version).alias(version),
            *(F.max_by(c, version).alias(c) for c in value_cols),
        )
    )


def clean(feed: DataFrame, version: str = "seq") -> DataFrame:
    """Return one bar per symbol and timestamp, dropping bars whose latest version is invalid."""
    return get_latest_versions(feed, version).where(is_valid_bar()).select(*BAR_COLUMNS)


def clean_requested(feed: DataFrame, requests: DataFrame) -> DataFrame:
    """Return clean bars for the requested symbols. Spark pushes down a short symbol list."""
    return join_lookup(clean(feed), requests.select("symbol"), ["symbol"], "left_semi")


def clean_series(feed: DataFrame) -> Series:
    """Return the clean bars as a `Series` for indicators. Short series are shuffled only once."""
    return Series.of(feed).transform(clean)


def get_rejected_rows(feed: DataFrame) -> DataFrame:
    """Return every distinct row that `clean` discards, with its values, `reason` and `n_copies`.

    A single shuffle co-locates the versions of each bar, and only rejected rows are aggregated.
    """
    # Rows with a null timestamp belong to no bar, so partition them by `seq` to avoid skew.
    partition_cols = [*BAR_KEY, "_untimed_seq"]
    versions_df = (
        feed.select(
            "seq", *BAR_COLUMNS, F.expr("if(ts IS NULL, seq, null) AS _untimed_seq")
        )
        .repartition(
            partition_count_for_rows(feed.sparkSession, feed.count()), *partition_cols
        )
        .withColumn("_last_seq", F.max("seq").over(Window.partitionBy(*partition_cols)))
    )
    reason = (
        F.when(F.col("ts").isNull(), "no_time")
        .when(F.col("seq") < F.col("_last_seq"), "superseded")
        .when(~all_finite(BAR_VALUES), "missing_value")
        .when(~is_valid_bar(), "not_positive")
    )
    return (
        versions_df.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .groupBy("seq", *BAR_COLUMNS, "reason")
        .agg(F.count("*").alias("n_copies"))
    )


def get_latest_raw_rows(feed: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each symbol's latest `limit_bars` distinct raw rows, with a 1-based `recency` rank.

    The feed is not cleaned first, so superseded and invalid rows count towards the limit.
    """
    ranked_df = (
        Series.of(feed.where(F.col("ts").isNotNull()))
        .transform(DataFrame.distinct)
        .number("_newer_rows", order=[F.desc("ts"), F.desc("seq")])
        .rows()
    )
    limit = F.coalesce("limit_bars", F.lit(DEFAULT_LIMIT_BARS))
    return (
        join_lookup(
            ranked_df, requests.select("symbol", "limit_bars"), ["symbol"], "left"
        )
        .where(F.col("_newer_rows") < limit)
        .select(
            "seq",
            *BAR_KEY,
            (F.col("_newer_rows") + 1).alias("recency"),
            *(F.when(~F.isnan(name), F.col(name)).alias(name) for name in BAR_VALUES),
        )
    )
