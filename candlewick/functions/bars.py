"""Validation and conversion expressions for bar values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlewick.schema import BAR_VALUES

# Upper bound on epoch milliseconds that convert to a microsecond timestamp without overflow.
MAX_EPOCH_MS = 2**63 // 1000 - 2


def _is_finite(sql_expr: str) -> str:
    """Build a SQL predicate rejecting infinities and NaN, which Spark orders above every number."""
    return f"abs({sql_expr}) < double('inf')"


def finite_or_null(sql_expr: str) -> Column:
    """Return `sql_expr` as a column, replacing NaN and infinities with null."""
    return F.expr(f"if({_is_finite(sql_expr)}, {sql_expr}, null)")


def all_finite(columns: Sequence[str]) -> Column:
    """Check that all `columns` hold finite numbers. The result is never null."""
    # Only a finite number times zero is zero. This generates far less code than per-column checks.
    return F.expr(f"{' + '.join(f'{name} * 0' for name in columns)} <=> 0")


def is_valid_bar() -> Column:
    """Check that all OHLCV values are finite and positive. Does not check that high >= low."""
    return all_finite(BAR_VALUES) & F.expr(f"least({', '.join(BAR_VALUES)}) > 0")


def bar_date() -> Column:
    """Return the UTC date of `ts`, regardless of the session time zone."""
    return F.expr("date_from_unix_date(int(floor(unix_seconds(ts) / 86400)))")


def epoch_millis(value: Column) -> Column:
    """Cast epoch milliseconds from double to long, or to null if not a valid timestamp."""
    return F.when(F.abs(value) < MAX_EPOCH_MS, value).cast("long")


def symbol_slug(symbol: Column) -> Column:
    """Remove slashes from a symbol for use in file names."""
    return F.replace(symbol, F.lit("/"), F.lit(""))
