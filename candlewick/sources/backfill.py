"""Plan page requests to backfill a symbol's history. All `requests` inputs include `step_ms`."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.series import Series
from candlewick.operators.skew import union_all
from candlewick.session import TASK_ROWS, pin
from candlewick.sources.pages import PAGE_SIZE, pages_wanted

# Output columns of every planner, consumed by `exchange.pull_pages`. Time bounds are inclusive.
REQUEST_COLUMNS = ("symbol", "timeframe", "page_no", "since_ms", "until_ms", "n_bars")

# Pagination only needs timestamps, so its segment size is `TASK_ROWS` times this factor.
PAGINATION_ROWS_FACTOR = 10

_CURSOR_PAGES_SCHEMA = (
    "symbol string, page_no int, since_ms bigint, depth bigint, first_us bigint, last_us bigint, "
    "resume_ms bigint"
)


def plan_pages(requests: DataFrame) -> DataFrame:
    """Plan page requests that cover exactly the requested bar open times, newest first.

    No request depends on another's response, so they can be sent in parallel.
    """
    step = F.col("step_ms")
    offset = F.col("page_no").cast("long") * PAGE_SIZE
    requested_ms = F.unix_millis("requested_at")
    until = requested_ms - F.pmod(requested_ms, step) - offset * step
    n_bars = F.least(F.lit(PAGE_SIZE), F.col("limit_bars") - offset)
    since = until - (n_bars - 1) * step
    return (
        _filter_valid_requests(requests)
        .withColumn("page_no", F.explode(F.sequence(F.lit(0), pages_wanted() - 1)))
        .withColumns(
            {"since_ms": since, "until_ms": until, "n_bars": n_bars.cast("int")}
        )
        .select(*REQUEST_COLUMNS)
    )


def plan_gap_pages(gaps: DataFrame, requests: DataFrame) -> DataFrame:
    """Plan page requests for the missing bars reported by `profiling.find_gaps`, newest first.

    Gaps are grouped into page-sized time buckets, with one request per bucket. `requests` provides
    each symbol's `timeframe`.
    """
    step = F.col("step_ms")
    first_missing = F.unix_millis("before_ts") + F.col("step_ms")
    last_missing = first_missing + (F.col("n_missing") - 1) * step
    bucket_ms = step * PAGE_SIZE
    bucket_start = F.col("_start_ms")
    buckets = F.sequence(
        first_missing - F.pmod(first_missing, bucket_ms), last_missing, bucket_ms
    )
    first_in_bucket = bucket_start + F.pmod(first_missing, step)
    newest_first = Window.partitionBy("symbol").orderBy(F.desc("since_ms"))
    return (
        gaps.withColumn("_start_ms", F.explode(buckets))
        .groupBy("symbol", "step_ms", "_start_ms")
        .agg(
            F.min(F.greatest(first_missing, first_in_bucket)).alias("since_ms"),
            F.max(F.least(last_missing, first_in_bucket + bucket_ms - step)).alias(
                "until_ms"
            ),
        )
        .join(requests.select("symbol", "timeframe"), "symbol")
        .withColumn("page_no", F.row_number().over(newest_first) - 1)
        .withColumn("n_bars", F.expr("int((until_ms - since_ms) div step_ms + 1)"))
        .select(*REQUEST_COLUMNS)
    )


def simulate_cursor_pagination(archive: DataFrame, requests: DataFrame) -> DataFrame:
    """Simulate pagination where each request starts one page span before the previous response.

    `archive` contains the `symbol` and `ts` of the bars available on the exchange. Gaps cause pages
    to overlap, and `n_new` counts the new bars in each page.

    Pagination is sequential per symbol, so each pass processes one archive segment for every
    symbol. A symbol needs a second pass only if its cursor moves past its newest segment.
    """
    limits = _filter_valid_requests(requests).select(
        "symbol", "step_ms", pages_wanted().alias("n_pages")
    )
    segments = pin(_collect_segment_timestamps(archive).join(limits, "symbol"))
    active_segments = segments.where("is_newest").withColumns(
        {"page_no": F.lit(0), "since_ms": F.lit(0).cast("long")}
    )
    page_dfs = []
    while True:
        page_dfs.append(
            pin(active_segments.mapInPandas(_paginate_segments, _CURSOR_PAGES_SCHEMA))
        )
        cursors = page_dfs[-1].where(F.col("resume_ms").isNotNull())
        if cursors.isEmpty():
            break
        active_segments = _assign_cursors_to_segments(segments, cursors)

    # `depth` is the position of a page's oldest timestamp in the archive, counted from the newest.
    n_candles = F.least("depth", F.lit(PAGE_SIZE))
    depth_delta = F.col("depth") - F.lag("depth", 1, 0).over(
        Window.partitionBy("symbol").orderBy("page_no")
    )
    return union_all(*page_dfs).select(
        "symbol",
        "page_no",
        F.when(F.col("page_no") > 0, F.col("since_ms")).alias("since_ms"),
        n_candles.cast("int").alias("n_candles"),
        F.timestamp_micros("first_us").alias("first_ts"),
        F.timestamp_micros("last_us").alias("last_ts"),
        F.least(n_candles, depth_delta).cast("int").alias("n_new"),
    )


def _filter_valid_requests(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("step_ms").isNotNull() & (F.col("limit_bars") >= 1))


def _collect_segment_timestamps(archive: DataFrame) -> DataFrame:
    """Return one row per segment with its timestamps in ascending order.

    Higher-numbered segments are older. Adjacent segments overlap by one page, so every page fits
    entirely within a segment.
    """
    timestamps = archive.where(F.col("ts").isNotNull()).select("symbol", "ts")
    ts_us = F.unix_micros("ts")
    size = PAGINATION_ROWS_FACTOR * TASK_ROWS.of(archive.sparkSession)
    return (
        Series.of(timestamps)
        .transform(DataFrame.distinct)
        .segments([F.desc("ts")], before=0, after=PAGE_SIZE, size=size)
        .groupBy("symbol", "_segment")
        .agg(
            F.sort_array(F.collect_list(ts_us)).alias("times"),
            (F.max("_row_no") + 1).alias("depth"),
            (F.min("_row_no") == 0).alias("is_newest"),
            (F.count_if(~F.col("_own")) < PAGE_SIZE).alias("is_oldest"),
        )
    )


def _assign_cursors_to_segments(segments: DataFrame, cursors: DataFrame) -> DataFrame:
    """Assign each cursor to the newest segment that starts before it, or else to the oldest."""
    cursors = cursors.select(
        "symbol",
        (F.col("page_no") + 1).alias("page_no"),
        F.col("resume_ms").alias("since_ms"),
    )
    bounds = segments.select(
        "symbol", "_segment", "is_oldest", F.get("times", 0).alias("floor_us")
    )
    assignments = (
        cursors.join(bounds, "symbol")
        .where(F.col("is_oldest") | (F.col("floor_us") < F.col("since_ms") * 1000))
        .groupBy("symbol", "page_no", "since_ms")
        .agg(F.min("_segment").alias("_segment"))
    )
    return segments.join(assignments, ["symbol", "_segment"])


def _paginate_segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for segment in batch.itertuples():
            timestamps = segment.times
            since_ms = segment.since_ms
            pages = []
            for page_no in range(segment.page_no, segment.n_pages):
                if page_no == 0:
                    start_idx = max(len(timestamps) - PAGE_SIZE, 0)
                else:
                    start_idx = int(np.searchsorted(timestamps, since_ms * 1000))
                if pages and start_idx == 0 and not segment.is_oldest:
                    pages[-1][-1] = since_ms
                    break
                page = timestamps[start_idx : start_idx + PAGE_SIZE]
                depth = segment.depth - start_idx
                pages.append(
                    [segment.symbol, page_no, since_ms, depth, page[0], page[-1], None]
                )
                since_ms = int(page[0]) // 1000 - PAGE_SIZE * segment.step_ms
            yield pd.DataFrame(pages, dtype=object)
