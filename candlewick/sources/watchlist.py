"""Build the requests for a run: one row per symbol to process, with its settings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from candlewick.schema import TIMEFRAMES_SCHEMA, WATCHLIST_SCHEMA

# Requests default to four years of hourly bars.
DEFAULT_TIMEFRAME = "1h"
DEFAULT_LIMIT_BARS = 35_040

# Milliseconds per timeframe unit, such as the "m" in "15m".
UNIT_MS = {"s": 1_000, "m": 60_000, "h": 3_600_000, "d": 86_400_000, "w": 604_800_000}


def resolve_requests(watchlist: DataFrame) -> DataFrame:
    """Fill missing watchlist settings with defaults and deduplicate the rows."""
    defaults = {"timeframe": DEFAULT_TIMEFRAME, "limit_bars": DEFAULT_LIMIT_BARS}
    return watchlist.fillna(defaults).distinct()


def request_symbols(
    spark: SparkSession,
    symbols: Sequence[str],
    timeframe: str = DEFAULT_TIMEFRAME,
    limit_bars: int = DEFAULT_LIMIT_BARS,
    requested_at: datetime | None = None,
) -> DataFrame:
    """Create one request per distinct symbol, all with the same settings."""
    request_ts = requested_at or datetime.now(UTC)
    rows = [
        (symbol, timeframe, limit_bars, request_ts) for symbol in dict.fromkeys(symbols)
    ]
    return spark.createDataFrame(rows, WATCHLIST_SCHEMA)


def timeframe_table(spark: SparkSession, timeframe: str) -> DataFrame:
    """Build a single-row bar duration lookup for callers without a timeframes table."""
    count, unit = timeframe[:-1], timeframe[-1:]
    if not (count.isdecimal() and int(count) > 0 and unit in UNIT_MS):
        raise ValueError(
            f"Unknown timeframe {timeframe!r}; expected one like '15m', '1h' or '1d'"
        )
    return spark.createDataFrame(
        [(timeframe, int(count) * UNIT_MS[unit])], TIMEFRAMES_SCHEMA
    )


def with_step(requests: DataFrame, timeframes: DataFrame) -> DataFrame:
    """Add the bar duration as `step_ms`, which is null for unknown timeframes."""
    return requests.join(timeframes, "timeframe", "left")
