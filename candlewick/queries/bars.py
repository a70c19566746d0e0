"""Cleaning, storing and profiling the raw bar feed.

The feed holds every version of a bar that a collector delivered, numbered by `seq`. Deduplication
keeps the version with the highest `seq`, which becomes a clean bar only if all five OHLCV values
are finite and positive. Symbols are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import cleaning, profiling
from candlewick.operators.resampling import resample
from candlewick.plans.repair import GapRepair
from candlewick.queries import inputs
from candlewick.schema import BAR_KEY, BAR_VALUES
from candlewick.session import output_path
from candlewick.sources.backfill import plan_gap_pages
from candlewick.sources.tables import read_table
from candlewick.storage.bar_store import BarStore, compare_states
from candlewick.storage.exports import (
    export_parquet,
    export_partitioned,
    export_by_symbol,
)


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one valid, numbered bar per symbol and timestamp, partitioned by symbol.

    `bar_no` counts from 0 in time order. `storage.exports.read_symbol` reads one symbol of such a
    table without scanning the other partitions.
    """
    numbered = inputs.bars(spark, data_dir).number("bar_no").rows()
    output_df = numbered.select(*BAR_KEY, "bar_no", *BAR_VALUES)
    return export_by_symbol(output_df, output_path(spark, "bars"))


def rejected_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows that cleaning discards, and return them with the rejection reason.

    The reason is the first match among 'no_time', 'superseded', 'missing_value' and
    'not_positive'. Together with the clean bars these rows account for the whole feed.
    """
    rejected = cleaning.get_rejected_rows(inputs.feed(spark, data_dir))
    return export_parquet(rejected, output_path(spark, "quarantine")).drop(*BAR_VALUES)


def latest_n_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest raw rows, up to the limit set in the watchlist.

    Nothing is cleaned first, so superseded and invalid rows count towards the limit, as they do
    when fetching from an exchange. `recency` is 1 on the newest row.
    """
    return cleaning.get_latest_raw_rows(
        inputs.feed(spark, data_dir), inputs.requests(spark, data_dir)
    )


def bars_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the earlier half of the feed, upsert the later half and return the action for each bar.

    The feed is split at its median `seq`. `action` is 'insert', 'update', 'keep' or, where an
    invalid correction removed a stored bar, 'delete'. The values are those stored after the upsert.
    """
    initial_batch, update_batch = inputs.split_feed_at_median(spark, data_dir)
    store = BarStore(spark, output_path(spark, "merged-bars"))
    store.merge(initial_batch)
    previous_snapshot = store.read()
    store.merge(update_batch)
    return compare_states(previous_snapshot, store.read())


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each symbol's raw rows and clean bars, and report the date range of the bars.

    A symbol whose rows were all rejected still gets a row, so broken feeds show up here.
    """
    return profiling.profile_series(inputs.feed(spark, data_dir))


def inconsistent_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the clean bars whose high is below their low, or whose open or close is out of range.

    Cleaning only requires positive values, so these bars reach the indicators and distort the
    range-based ones. Send a correction to fix a bar, or an invalid version to delete it.
    """
    return profiling.find_inconsistencies(cleaning.clean(inputs.feed(spark, data_dir)))


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in each series. A symbol that is not on the watchlist defaults to hourly.

    Indicators use row-based windows and would silently skip these gaps. Each gap is described by
    the bars on either side and the number missing between them; rejected bars count as missing.
    """
    steps = inputs.load_feed_steps(spark, data_dir)
    return profiling.find_gaps(inputs.bars(spark, data_dir), steps).drop("step_ms")


def gap_refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build page requests that cover the gaps, combining nearby gaps into one request.

    No request exceeds the page size, so the plan can be passed directly to `exchange.pull_pages`.
    """
    steps = inputs.load_feed_steps(spark, data_dir)
    return plan_gap_pages(
        profiling.find_gaps(inputs.bars(spark, data_dir), steps), steps
    )


def gap_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clean bars, backfill their gaps from the candle pages, and read the table back.

    `repaired` marks the inserted bars, and `n_missing_after` counts those still missing after a
    bar. Stored bars never change. The page requests for the remaining gaps are stored as well.
    """
    store = BarStore(
        spark, output_path(spark, "repaired-bars"), extra={"repaired": "boolean"}
    )
    store.merge(inputs.feed(spark, data_dir).withColumn("repaired", F.lit(False)))
    repair = GapRepair(store, inputs.load_feed_steps(spark, data_dir))
    repair.from_pages(inputs.pages(spark, data_dir), repair.gaps())

    remaining_gaps = repair.gaps()
    export_parquet(repair.requests(remaining_gaps), output_path(spark, "refetch-plan"))
    missing_counts = remaining_gaps.selectExpr(
        "symbol", "before_ts AS ts", "n_missing AS n_missing_after"
    )
    stored_bars = store.read().select(*BAR_KEY, *BAR_VALUES, "repaired")
    return stored_bars.join(missing_counts, list(BAR_KEY), "left").fillna(
        0, "n_missing_after"
    )


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the clean bars to every longer timeframe and write them partitioned by timeframe.

    A symbol gets the timeframes that are integer multiples of its own. Each partition directory is
    a table of clean bars, which the CLI commands can read with `--bars`.
    """
    bars = inputs.bars(spark, data_dir).rows()
    steps = inputs.load_feed_steps(spark, data_dir)
    resampled = resample(bars, steps, read_table(spark, data_dir, "timeframes"))
    return export_partitioned(
        resampled, "timeframe", output_path(spark, "resampled-bars")
    )


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw feed per symbol in a single scan, without shuffling its rows.

    Row counts and the first and last timestamps are exact. `n_times`, the number of distinct
    timestamps, comes from a sketch with a standard error under 1%.
    """
    return profiling.approx_profile_feed(inputs.feed(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles of next-bar returns, to show where the label threshold falls.

    Returns one row per symbol and percentile from the 1st to the 99th. Each value is an observed
    return with a rank error of at most 0.02% of the symbol's rows.
    """
    return profiling.compute_return_quantiles(inputs.bars(spark, data_dir))
