"""Ingest bars from paginated exchange responses and CSV exports.

The watchlist lists the requested symbols, each with a timeframe (default: hourly) and a bar limit
(default: four years of hourly bars). One symbol's invalid or missing data never affects another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators.features import build_training_rows
from candlewick.operators.profiling import reconcile_sources
from candlewick.operators.series import Series
from candlewick.queries import inputs
from candlewick.session import output_path
from candlewick.sources import backfill, csv_exports, pages
from candlewick.sources.tables import read_table
from candlewick.storage.exports import export_parquet


def candle_pages_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode pages into one typed row per candle, numbered sequentially within each symbol.

    No cleaning is applied: duplicate timestamps and invalid values are kept, and missing or
    non-finite elements become null. `line_no` increases from the oldest page to the newest.
    """
    return pages.decode_pages(inputs.pages(spark, data_dir))


def paged_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble and clean each requested symbol's latest bars from overlapping pages.

    A backfill stops at its first missing, failed or empty page. It is trimmed to the requested
    number of candles before cleaning, and the newer page takes precedence where pages overlap.
    """
    return pages.assemble_bars(
        inputs.pages(spark, data_dir), inputs.requests(spark, data_dir)
    )


def backfill_page_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan independent page requests that cover each symbol's requested history.

    Pages hold at most 1,000 bars and run backwards from the request time, in steps of the symbol's
    timeframe and without gaps or overlap. An unknown timeframe produces no pages.
    """
    return backfill.plan_pages(inputs.load_requests_with_step(spark, data_dir)).drop(
        "timeframe"
    )


def backfill_cursor_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate backward cursor pagination over the feed and count the new timestamps per page.

    Pages overlap around gaps and repeat once the history is exhausted. `n_new` shows how many
    requests a sequential client would waste.
    """
    feed = inputs.feed(spark, data_dir)
    return backfill.simulate_cursor_pagination(
        feed, inputs.load_requests_with_step(spark, data_dir)
    )


def backfill_resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each backfill's progress and, if it was interrupted, the request to resume from.

    The status is 'complete', 'exhausted' if the exchange had no more history, or 'missing' or
    'failed' if the backfill stopped at such a page. Only the last two have a next request.
    """
    requests = inputs.load_requests_with_step(spark, data_dir)
    return pages.plan_resumption(inputs.pages(spark, data_dir), requests)


def symbol_file_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match symbols to files, flagging missing files, unrequested files and name collisions.

    A file is named after its symbol without slashes, so AB/C and A/BC would silently share one.
    """
    files = read_table(spark, data_dir, "csv_files")
    file_sizes = files.select(
        "file_name", F.octet_length("body").cast("long").alias("n_bytes")
    )
    return csv_exports.match_files(inputs.requests(spark, data_dir), file_sizes)


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of the six required columns are missing or duplicated in each file's header.

    Names must exactly match an alias in `functions.csv_text.HEADER_SPELLINGS`. Extra columns are
    counted and otherwise ignored.
    """
    files = read_table(spark, data_dir, "csv_files")
    headers = files.select(
        "file_name", csv_exports.first_line(F.col("body")).alias("header")
    )
    return csv_exports.check_headers(headers).drop("header", "layout")


def csv_rows_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all files with a valid header into one typed table, flagging malformed rows.

    Each file is parsed using its own header. Timestamps are epoch milliseconds or ISO 8601 strings,
    in UTC unless they include an offset. No rows are dropped, and `row_no` preserves file order.
    """
    return csv_exports.CsvScan.of(
        spark, [inputs.materialize_csv_files(spark, data_dir)]
    ).rows()


def csv_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each requested symbol's file was missing, rejected or loaded, and why.

    `reason` is 'bad_header', detailed in the `missing` and `doubled` columns, or 'malformed'.
    """
    csv_dir = inputs.materialize_csv_files(spark, data_dir)
    return csv_exports.load_symbols(inputs.requests(spark, data_dir), csv_dir).report


def csv_bars_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each requested symbol's clean bars from its CSV file and write a load report.

    A file is rejected if it has an invalid header or any malformed row. Loaded files are deduplicated
    to the last row per timestamp, which is kept only if its values are finite and positive.
    """
    csv_dir = inputs.materialize_csv_files(spark, data_dir)
    load_result = csv_exports.load_symbols(inputs.requests(spark, data_dir), csv_dir)
    export_parquet(load_result.report, output_path(spark, "load-report"))
    return load_result.bars


def csv_to_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a labelled training table from the CSV exports and write it to Parquet.

    Applies the same transformation as `datasets.training_table` to the loaded bars.
    """
    training_rows = build_training_rows(
        Series.of(csv_bars_load(spark, data_dir))
    ).rows()
    return export_parquet(training_rows, output_path(spark, "training"))


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the bars from CSV files and exchange pages for each requested symbol.

    Bars match if all five OHLCV values are within a relative tolerance of 1e-9. The timestamp of the
    first mismatch is included to help with debugging.
    """
    symbols = inputs.requests(spark, data_dir).select("symbol")
    return reconcile_sources(
        symbols, csv_bars_load(spark, data_dir), paged_backfill(spark, data_dir)
    )
