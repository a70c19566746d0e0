"""Helpers for building small test DataFrames and comparing results."""

from datetime import UTC, datetime, timedelta

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from candlewick.schema import BAR_VALUES, RAW_BARS_SCHEMA, double_columns_ddl
from candlewick.session import BROADCAST_ROWS, FIT_ROWS, TASK_ROWS, configured
from candlewick.sources.tables import TABLE_SCHEMAS

START = datetime(2024, 1, 1, tzinfo=UTC)

# Prevents AQE from coalescing a test's small partitions into one.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def hour(n):
    return START + timedelta(hours=n)


def to_epoch_millis(dt):
    return round(dt.timestamp() * 1000)


def make_random_bars(n, seed, price=100.0):
    """Rows of (open, high, low, close, volume) on a tick grid, in calm and wild stretches."""
    rng = np.random.default_rng(seed)
    volatility = 0.004 * (1.2 + np.sin(np.arange(n) / 15))
    close = price * np.exp(np.cumsum(rng.normal(0, volatility)))
    open_ = np.concatenate([[price], close[:-1]])
    high = np.maximum(open_, close) * (1 + rng.random(n) * volatility)
    low = np.minimum(open_, close) * (1 - rng.random(n) * volatility)
    tick_size = price / 5_000
    prices = (
        np.round(np.column_stack([open_, high, low, close]) / tick_size) * tick_size
    )
    return [(*row, float(rng.integers(1, 500))) for row in prices.tolist()]


def override_size_limits(spark, task_rows=None, fit_rows=None, broadcast_rows=None):
    """Lower the size limits so that small inputs exercise the large-data code paths."""
    limits = {TASK_ROWS: task_rows, FIT_ROWS: fit_rows, BROADCAST_ROWS: broadcast_rows}
    return configured(
        spark, {limit.key: n for limit, n in limits.items() if n is not None}
    )


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def records(df, *sort_cols):
    """Collect the rows as dicts with UTC timestamps, sorted by `sort_cols`."""
    return df.toArrow().sort_by([(name, "ascending") for name in sort_cols]).to_pylist()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _normalize_for_comparison(data):
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = {
        name: column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for name, column in zip(table.column_names, table.columns)
    }
    sortable = [
        name for name, column in columns.items() if not pa.types.is_nested(column.type)
    ]
    sort_cols = sorted(
        sortable, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_cols])


def make_bars_df(spark, **series):
    """Hourly clean bars from one list of (open, high, low, close, volume) per symbol."""
    rows = [
        (name, hour(i), *bar)
        for name, bars in series.items()
        for i, bar in enumerate(bars)
    ]
    return spark.createDataFrame(
        rows, f"symbol string, ts timestamp, {double_columns_ddl(BAR_VALUES)}"
    )


def make_raw_feed_df(spark, *rows):
    """Build a raw feed from (seq, symbol, hour, close); the other prices equal the close."""
    bars = [
        (seq, symbol, hour(hr), *[float(close)] * 4, 1.0)
        for seq, symbol, hr, close in rows
    ]
    return spark.createDataFrame(bars, RAW_BARS_SCHEMA)
