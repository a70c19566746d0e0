"""Spark session configuration, size limits and the shared directory for intermediate results."""

from __future__ import annotations

import atexit
import logging
import shutil
import tempfile
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_DIR = "spark.checkpoint.dir"
OUTPUT_DIR = "spark.candlewick.outputDir"
JOB_DESCRIPTION = "spark.job.description"

# Delete shuffle files when a query ends instead of waiting for garbage collection. Only suitable
# for DataFrames used in a single action.
SHUFFLE_CLEANUP_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The feature windows alone generate about enough classes to fill the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Large enough to window one segment of a long series without a spillable buffer.
    "spark.sql.windowExec.buffer.in.memory.threshold": "32768",
    # Checkpoints are written with this serializer.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Retain freed memory in Python workers to avoid repeated page faults on NumPy temporaries.
    "spark.executorEnv.MALLOC_TOP_PAD_": str(64 << 20),
}


@dataclass(frozen=True)
class ConfigurableLimit:
    """A size limit that can be overridden in the session configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


TASK_ROWS = ConfigurableLimit("spark.candlewick.taskRows", 100_000)
"""Maximum rows per symbol that a single task sorts, windows or scores."""

FIT_ROWS = ConfigurableLimit("spark.candlewick.fitRows", 4_000_000)
"""Maximum training rows a task holds in memory while fitting trees (about 400 bytes per row)."""

BATCH_ROWS_PER_CORE = ConfigurableLimit("spark.candlewick.batchRowsPerCore", 250_000)
"""Bars per core above which each wave of a multi-wave run is published in multiple batches."""

BROADCAST_ROWS = ConfigurableLimit("spark.candlewick.broadcastRows", 1_000_000)
"""Maximum row count for broadcasting a narrow lookup table."""


def build_session(
    app_name: str = "candlewick",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a session with the recommended settings. The library also works with other sessions."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings and restore them on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    # Skip settings already at the target value, so threads never restore each other's values.
    previous = {
        key: value for key, value in previous.items() if value != str(settings[key])
    }
    for key in previous:
        spark.conf.set(key, str(settings[key]))
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def step(spark: SparkSession, description: str) -> Iterator[None]:
    """Set the event log description for Spark jobs in the block and log the elapsed time."""
    sc = spark.sparkContext
    start_time = time.monotonic()
    previous_description = sc.getLocalProperty(JOB_DESCRIPTION)
    sc.setLocalProperty(JOB_DESCRIPTION, description)
    try:
        yield
    finally:
        sc.setLocalProperty(JOB_DESCRIPTION, previous_description)
    log.info("%s took %.1f s", description, time.monotonic() - start_time)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so small jobs do not leave executors idle.

    Returns results in input order. If an action fails, its error is raised after all have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def get_shared_dir(spark: SparkSession) -> str:
    """Return the `spark.checkpoint.dir` directory, which must be accessible to all executors.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    active_checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or active_checkpoint_dir
    if not shared_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        shared_dir = _get_temp_dir()
    if (
        active_checkpoint_dir is None
        or urlparse(shared_dir).path not in active_checkpoint_dir
    ):
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def _get_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="candlewick-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for an intermediate result."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def output_path(spark: SparkSession, name: str, reused: bool = False) -> str:
    """Resolve and log the path for the output `name` of a built-in query.

    The path is under `spark.candlewick.outputDir`. It is stable across calls if `reused` is true
    and timestamped otherwise. Falls back to a new scratch path if the setting is missing.
    """
    output_dir = spark.conf.get(OUTPUT_DIR, None)
    if not output_dir:
        path = scratch_path(spark, name)
        log.info("Storing %s at %s; set %s to keep it", name, path, OUTPUT_DIR)
        return path
    path = f"{output_dir.rstrip('/')}/{name}"
    path = path if reused else timestamped_path(path)
    log.info("Storing %s at %s", name, path)
    return path


def timestamped_path(base_dir: str) -> str:
    """Return a timestamped path under `base_dir` that sorts chronologically."""
    return f"{base_dir}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"


def pin(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the result survives executor loss.

    Upstream shuffle files are no longer needed and are deleted immediately to free disk space.
    """
    get_shared_dir(rows.sparkSession)
    with configured(rows.sparkSession, SHUFFLE_CLEANUP_CONF):
        single_use_df = rows.select("*")
    return single_use_df.checkpoint()
