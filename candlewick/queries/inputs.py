"""Input loaders shared by multiple queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators.cleaning import clean_series
from candlewick.operators.ordering import lower_median
from candlewick.operators.series import Series
from candlewick.operators.thresholds import with_blend
from candlewick.plans.experiment import Experiment
from candlewick.session import output_path, pin, scratch_path
from candlewick.sources.folders import unpack_files
from candlewick.sources.tables import read_table
from candlewick.sources.watchlist import resolve_requests, with_step
from candlewick.storage.model_store import ModelStore, TrainingArtifacts


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_bars")


def split_feed_at_median(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split the feed into rows at or below the median `seq` and rows that arrived later."""
    feed_df = feed(spark, data_dir)
    in_first_half = F.col("seq") <= F.lit(lower_median(feed_df, "seq"))
    return feed_df.where(in_first_half), feed_df.where(~in_first_half)


def bars(spark: SparkSession, data_dir: str) -> Series:
    return clean_series(feed(spark, data_dir))


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "candle_pages")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_requests(read_table(spark, data_dir, "watchlist"))


def load_requests_with_step(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_step(
        requests(spark, data_dir), read_table(spark, data_dir, "timeframes")
    )


def load_feed_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each feed symbol's `timeframe` and `step_ms`, using hourly if not on the watchlist."""
    symbols = feed(spark, data_dir).select("symbol").distinct()
    joined_df = symbols.join(read_table(spark, data_dir, "watchlist"), "symbol", "left")
    return pin(
        with_step(
            resolve_requests(joined_df), read_table(spark, data_dir, "timeframes")
        )
    )


def materialize_csv_files(spark: SparkSession, data_dir: str) -> str:
    """Write the archived CSV exports to a new scratch directory and return its path."""
    csv_dir = scratch_path(spark, "csv")
    unpack_files(read_table(spark, data_dir, "csv_files"), csv_dir)
    return csv_dir


def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and deduplicate the member scores, then add the blended probability."""
    return with_blend(read_table(spark, data_dir, "member_scores").distinct())


def experiment(
    spark: SparkSession, data_dir: str, keep_samples: bool = True
) -> Experiment:
    return Experiment(bars(spark, data_dir), keep_samples=keep_samples)


def get_model_store(spark: SparkSession) -> ModelStore:
    return ModelStore(spark, output_path(spark, "models", reused=True))


def train_and_reload_models(spark: SparkSession, data_dir: str) -> TrainingArtifacts:
    """Train on the feed, then publish and reload the artifacts. Uses the last fold's threshold."""
    store = get_model_store(spark)
    store.publish(experiment(spark, data_dir).train())
    return store.load()
