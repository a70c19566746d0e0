"""Arithmetic expressions with exact or reproducible results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def div(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient as a long, truncated toward zero."""
    return F.call_function("div", dividend.cast("long"), F.lit(divisor).cast("long"))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide a non-negative `dividend` by `divisor`, rounding up."""
    return div(dividend.cast("long") + divisor - 1, divisor)


def array_mean(values: Column) -> Column:
    """Return the mean of a non-empty array, summing in array order for reproducibility."""
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value) / F.size(
        values
    )
