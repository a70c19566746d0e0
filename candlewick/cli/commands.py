"""CLI command handlers. Each returns a DataFrame to display when the command completes."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from candlewick import schema
from candlewick.operators.cleaning import clean_requested
from candlewick.operators.features import compute_features, build_training_rows
from candlewick.operators.reports import summarize_folds
from candlewick.operators.samples import class_weights
from candlewick.operators.series import Series
from candlewick.operators.skew import join_lookup
from candlewick.operators.thresholds import with_blend
from candlewick.plans import upkeep
from candlewick.plans.repair import GapRepair
from candlewick.plans.reporting import write_reports
from candlewick.plans.signals import score_features
from candlewick.plans.training import TrainingRun, inventory, run_report
from candlewick.queries.catalog import get_all_queries
from candlewick.session import OUTPUT_DIR, configured, pin, scratch_path
from candlewick.sources import exchange, watchlist
from candlewick.sources.csv_exports import load_symbols
from candlewick.sources.pages import assemble_bars
from candlewick.storage.exports import export_parquet
from candlewick.storage.model_store import ModelStore
from candlewick.streaming import jobs
from candlewick.streaming.feeds import parquet_feed
from candlewick.streaming.landing import CsvLandingLoader

INCREMENTAL_TABLES = {
    "bars": upkeep.BarTable,
    "page-bars": upkeep.PageBarTable,
    "features": upkeep.FeatureTable,
    "labels": upkeep.LabelTable,
    "latest-features": upkeep.LatestFeatures,
    "scorecard": upkeep.DailyScorecard,
}


def fetch(spark: SparkSession, options: Namespace) -> DataFrame:
    """Fetch candle pages from an exchange; a rerun fetches only the missing pages."""
    requests = _with_timeframe_step(_build_requests(spark, options), options)
    pages = exchange.pull_history(requests, _exchange(options), options.output)
    return exchange.summarize_pull(pages).orderBy("symbol")


def prepare(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write the labelled training table for the requested symbols."""
    training_df = build_training_rows(
        _load_bars(spark, options), options.config.training.rise_threshold
    ).rows()
    return class_weights(
        export_parquet(training_df, options.output), ["symbol"]
    ).orderBy("symbol", "label")


def train(spark: SparkSession, options: Namespace) -> DataFrame:
    """Select features, validate, refit and save models for the requested symbols."""
    requests = _build_requests(spark, options)
    store = ModelStore(spark, options.models)
    settings = options.config.training
    run = TrainingRun(store, settings, options.waves, options.resume, options.reports)
    if options.csv:
        return run.from_csv(requests, options.csv).orderBy("symbol")
    return run.from_bars(requests, _load_typed_bars(requests, options)).orderBy(
        "symbol"
    )


def score(spark: SparkSession, options: Namespace) -> DataFrame:
    """Score every bar of the requested symbols with their saved models and write the signals."""
    features = pin(compute_features(_load_bars(spark, options)).rows())
    signals = score_features(features, ModelStore(spark, options.models).load())
    return export_parquet(signals, options.signals).orderBy(
        "ts", "symbol", ascending=[False, True]
    )


def models(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the symbols in a model folder and check that their models load."""
    return inventory(ModelStore(spark, options.models).load()).orderBy("symbol")


def outcomes(spark: SparkSession, options: Namespace) -> DataFrame:
    """Report the training outcome of each symbol requested in a model folder's runs."""
    return run_report(ModelStore(spark, options.models)).orderBy("symbol")


def predictions(spark: SparkSession, options: Namespace) -> DataFrame:
    """Export the validation predictions in a model folder to plain Parquet."""
    return export_parquet(
        ModelStore(spark, options.models).load().predictions, options.output
    )


def evaluate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Tune thresholds on logged ensemble member scores and write all validation reports."""
    scores = pin(
        with_blend(
            _read_parquet(spark, options.scores, schema.MEMBER_SCORES_SCHEMA).distinct()
        )
    )
    evaluation = write_reports(scores, options.reports, options.config.training.fee)
    return summarize_folds(evaluation).orderBy("symbol")


def follow(spark: SparkSession, options: Namespace) -> DataFrame:
    """Incrementally update a table from the Parquet files in a landing folder."""
    table = _build_incremental_table(spark, options)
    feed = parquet_feed(
        spark, options.input, table.INPUT_SCHEMA, options.files_per_batch
    )
    jobs.keep_current(table, feed, options.interval).awaitTermination()
    return table.read()


def snapshot(spark: SparkSession, options: Namespace) -> DataFrame:
    """Export a snapshot of an incremental table to plain Parquet."""
    return export_parquet(
        _build_incremental_table(spark, options).read(), options.output
    )


def compact(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compact a table with no active `follow` stream, and list its obsolete folders."""
    obsolete_paths = _build_incremental_table(spark, options).compact()
    return spark.createDataFrame(
        [(path,) for path in obsolete_paths], "obsolete_folder string"
    )


def repair(spark: SparkSession, options: Namespace) -> DataFrame:
    """Backfill gaps in a bar table with no active `follow` stream, and list the remaining gaps."""
    bars = upkeep.BarTable(spark, options.folder).bars
    job = GapRepair(
        bars, _with_timeframe_step(_build_requests(spark, options), options)
    )
    job.from_exchange(_exchange(options), f"{options.folder}/repair_pages")
    return job.gaps().drop("step_ms").orderBy("symbol", "before_ts")


def land(spark: SparkSession, options: Namespace) -> DataFrame:
    """Ingest each CSV file in a landing folder once, and record it in a ledger."""
    loader = CsvLandingLoader(spark, options.input, options.folder)
    loader.start(options.files_per_batch, options.interval).awaitTermination()
    return loader.ledger.read().orderBy("file_name")


def query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a predefined query on a folder of input tables."""
    with configured(
        spark, {OUTPUT_DIR: options.side_outputs} if options.side_outputs else {}
    ):
        result = get_all_queries()[options.name](spark, options.data)
    return export_parquet(result, options.output) if options.output else result


def _read_parquet(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    return spark.read.schema(schema_ddl).parquet(path)


def _build_requests(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.watchlist:
        return watchlist.resolve_requests(
            _read_parquet(spark, options.watchlist, schema.WATCHLIST_SCHEMA)
        )
    return watchlist.request_symbols(
        spark, options.symbols, options.timeframe, options.limit_bars, options.until
    )


def _with_timeframe_step(requests: DataFrame, options: Namespace) -> DataFrame:
    spark = requests.sparkSession
    if options.timeframes:
        return watchlist.with_step(
            requests, _read_parquet(spark, options.timeframes, schema.TIMEFRAMES_SCHEMA)
        )
    return watchlist.with_step(
        requests, watchlist.timeframe_table(spark, options.timeframe)
    )


def _exchange(options: Namespace) -> exchange.Exchange:
    connect = exchange.ccxt_connector(options.exchange, options.config.client)
    return exchange.Exchange(connect, **options.config.pacing)


def _load_bars(spark: SparkSession, options: Namespace) -> Series:
    requests = _build_requests(spark, options)
    if not options.csv:
        return Series.of(pin(_load_typed_bars(requests, options)))
    load_result = load_symbols(requests, options.csv)
    load_result.log_problems()
    return Series.of(load_result.bars)


def _load_typed_bars(requests: DataFrame, options: Namespace) -> DataFrame:
    """Load cleaned bars for the requested symbols from any non-CSV source."""
    spark = requests.sparkSession
    if options.feed:
        return clean_requested(
            _read_parquet(spark, options.feed, schema.RAW_BARS_SCHEMA), requests
        )
    if options.bars:
        bars = _read_parquet(spark, options.bars, schema.RAW_BARS_SCHEMA).drop("seq")
        return join_lookup(bars, requests.select("symbol"), ["symbol"], "left_semi")
    if options.pages:
        return assemble_bars(
            _read_parquet(spark, options.pages, schema.CANDLE_PAGES_SCHEMA), requests
        )
    if options.fetched:
        pages = exchange.page_table(spark, options.fetched).read()
    else:
        path = scratch_path(spark, "pages")
        pages = exchange.pull_history(
            _with_timeframe_step(requests, options), _exchange(options), path
        )
    return assemble_bars(pages, requests, planned=True)


def _build_incremental_table(
    spark: SparkSession, options: Namespace
) -> upkeep.KeptTable:
    if options.table == "signals":
        return upkeep.LatestSignals(
            spark, options.folder, ModelStore(spark, options.models).load()
        )
    return INCREMENTAL_TABLES[options.table](spark, options.folder)
