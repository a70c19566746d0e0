"""Fetch candle pages from an exchange in parallel, with rate limiting."""

from __future__ import annotations

import os
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators.ordering import add_global_row_numbers
from candlewick.operators.partitioning import partition_count_for_rows
from candlewick.schema import CANDLE_PAGES_SCHEMA
from candlewick.session import pin, step
from candlewick.sources.backfill import plan_pages
from candlewick.sources.pages import PAGE_KEY
from candlewick.storage.keyed_table import KeyedTable

# Maps client options to the executor environment variables that supply them.
CREDENTIAL_ENV_VARS = {
    "apiKey": "CANDLEWICK_API_KEY",
    "secret": "CANDLEWICK_API_SECRET",
}

# Checkpoint this many request batches at a time to avoid scanning a large plan for every batch.
ROUNDS_PER_SCAN = 32

_PAGE_SCHEMA = pa.schema(
    {
        "symbol": pa.string(),
        "page_no": pa.int32(),
        "since_ms": pa.int64(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "error_text": pa.string(),
        "candles": pa.list_(pa.list_(pa.float64())),
    }
)


class CandleClient(Protocol):
    """Minimal exchange client interface, compatible with ccxt clients."""

    def fetch_ohlcv(
        self, symbol: str, timeframe: str, since: int, limit: int
    ) -> Sequence[Sequence[float | None]]: ...


@dataclass(frozen=True)
class Exchange:
    """Connection, rate limit and retry settings for an exchange.

    `connect` is called on the executors, once per connection. The rate limit is split evenly across
    connections, so tasks do not need to coordinate. Responses are committed every
    `pages_per_commit` requests, which limits the work lost if the job is interrupted.
    """

    connect: Callable[[], CandleClient]
    requests_per_second: float = 10.0
    connections: int = 4
    attempts: int = 3
    backoff_seconds: float = 1.0
    pages_per_commit: int = 1_000

    def __post_init__(self) -> None:
        for name in (
            "requests_per_second",
            "connections",
            "attempts",
            "pages_per_commit",
        ):
            if getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive")


def ccxt_connector(
    exchange_id: str, options: Mapping[str, Any] | None = None
) -> Callable[[], CandleClient]:
    """Return a client factory for the given exchange. Requires the optional ccxt package.

    Credentials are read on the executor, so they are never serialized with a task.
    """

    def connect() -> CandleClient:
        try:
            import ccxt
        except ImportError as error:
            raise ImportError(
                "Install ccxt on the executors to fetch from an exchange"
            ) from error
        env_vars = CREDENTIAL_ENV_VARS.items()
        credentials = {
            option: os.environ[key] for option, key in env_vars if key in os.environ
        }
        return getattr(ccxt, exchange_id)({**credentials, **(options or {})})

    return connect


def fetch_pages(plan: DataFrame, exchange: Exchange) -> DataFrame:
    """Fetch one candle page for each request in `plan`.

    A request that exhausts its retries yields a page with `error_text`, so one failing symbol does
    not block the others. Every action on the result resends the requests.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        connection = _Connection(exchange)
        for batch in batches:
            for request in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(
                    [connection.answer(request)], _PAGE_SCHEMA
                )

    return plan.repartition(exchange.connections, *PAGE_KEY).mapInArrow(
        fetch_partition, CANDLE_PAGES_SCHEMA
    )


def page_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the page table that `pull_pages` writes at `path`."""
    return KeyedTable(spark, path, PAGE_KEY, CANDLE_PAGES_SCHEMA)


def pull_history(requests: DataFrame, exchange: Exchange, path: str) -> DataFrame:
    """Plan, fetch and store the pages for `requests`, which must include `step_ms`.

    The returned pages count as `planned` for `pages.assemble_bars`.
    """
    return pull_pages(plan_pages(requests), exchange, path)


def pull_pages(plan: DataFrame, exchange: Exchange, path: str) -> DataFrame:
    """Fetch the pages in `plan`, upsert them into the table at `path` and return them.

    `plan` must contain `backfill.REQUEST_COLUMNS`. Requests are sent in batches, newest pages
    first, and each batch is committed separately. Rerunning a plan, whether or not it was
    interrupted, fetches only uncommitted or failed pages.
    """
    spark = plan.sparkSession
    request_key = [*PAGE_KEY, "since_ms"]
    table, plan = page_table(spark, path), pin(plan)
    fetched_pages = table.read().where(F.col("error_text").isNull())
    missing_pages = plan.join(fetched_pages, request_key, "left_anti")
    pending = add_global_row_numbers(
        missing_pages, ["page_no", "symbol"], "_request_no"
    )
    n_pending = pending.count()
    chunk_size = ROUNDS_PER_SCAN * exchange.pages_per_commit
    request_no = F.col("_request_no")
    staged_df = pending
    for start in range(0, n_pending, exchange.pages_per_commit):
        stop = min(start + exchange.pages_per_commit, n_pending)
        with step(spark, f"Fetching pages {start + 1} to {stop} of {n_pending}"):
            if start % chunk_size == 0 and n_pending > exchange.pages_per_commit:
                n_staged = min(chunk_size, n_pending - start)
                chunk_df = pending.where(
                    request_no.between(start, start + n_staged - 1)
                )
                staged_df = pin(
                    chunk_df.repartition(partition_count_for_rows(spark, n_staged))
                )
            requests = staged_df.where(request_no.between(start, stop - 1))
            table.upsert(fetch_pages(requests, exchange))
    return table.read().join(plan, request_key, "left_semi")


def summarize_pull(pages: DataFrame) -> DataFrame:
    """Return page, candle and failed page counts per symbol, with a sample error message."""
    return pages.groupBy("symbol").agg(
        F.count("*").alias("n_pages"),
        F.zeroifnull(F.sum(F.array_size("candles"))).alias("n_candles"),
        F.count("error_text").alias("n_failed"),
        F.min("error_text").alias("error_text"),
    )


class _Connection:
    def __init__(self, exchange: Exchange) -> None:
        self._exchange = exchange
        self._client = exchange.connect()
        self._interval = exchange.connections / exchange.requests_per_second
        self._ready_at = time.monotonic()

    def answer(self, request: dict[str, Any]) -> dict[str, Any]:
        candles = error_text = None
        for attempt in range(self._exchange.attempts):
            time.sleep(max(self._ready_at - time.monotonic(), 0.0))
            self._ready_at = time.monotonic() + self._interval
            try:
                candles, error_text = self._candles(request), None
                break
            except Exception as error:
                error_text = f"{type(error).__name__}: {error}"
                backoff = self._exchange.backoff_seconds * 2**attempt
                self._ready_at = max(self._ready_at, time.monotonic() + backoff)
        result = {
            "fetched_at": datetime.now(UTC),
            "error_text": error_text,
            "candles": candles,
        }
        return request | result

    def _candles(self, request: dict[str, Any]) -> list[list[float | None]]:
        response = self._client.fetch_ohlcv(
            request["symbol"],
            request["timeframe"],
            request["since_ms"],
            request["n_bars"],
        )
        # If the range has a gap, the exchange fills the page with candles after `until_ms`.
        # Drop them, since other pages cover them.
        return [
            [None if value is None else float(value) for value in candle]
            for candle in response
            if not candle or candle[0] is None or not candle[0] > request["until_ms"]
        ]
