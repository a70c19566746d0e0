"""Utilities for splitting and joining tables with skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from candlewick.functions.arithmetic import ceil_div
from candlewick.session import BROADCAST_ROWS, TASK_ROWS, pin

# Maximum number of large keys to list in an `isin` filter.
MAX_NAMED_KEYS = 1_000

# Only the N largest join keys are salted. Any other key holds less than 1/N of the rows.
MAX_SALTED_KEYS = 100_000

# A row with arrays or structs counts as this many flat rows towards the broadcast limit.
NESTED_ROW_WEIGHT = 10


def union_all(*dfs: DataFrame | None) -> DataFrame:
    """Union the DataFrames by column name, skipping any that are None."""
    return reduce(DataFrame.unionByName, [df for df in dfs if df is not None])


class SizeSplit(NamedTuple):
    """Rows and row counts for small and large keys. An unused side is None."""

    small: DataFrame | None
    large: DataFrame | None
    n_small: int
    n_large: int


def split_by_size(df: DataFrame, key: str) -> SizeSplit:
    """Separate the keys that fit in one task from those that must be distributed over several.

    Costs one partially aggregated pass over the key column. When there are too many large keys to
    list in a filter, all rows are treated as large, which is correct for keys of any size.
    """
    is_oversized = F.col("count") > TASK_ROWS.of(df.sparkSession)
    sizes = (
        df.groupBy(key)
        .count()
        .groupBy(
            is_oversized.alias("large"), F.when(is_oversized, F.col(key)).alias("name")
        )
        .agg(F.sum("count").alias("n"))
    )
    groups = sizes.orderBy("large", "name").limit(MAX_NAMED_KEYS + 2).collect()
    large_keys = [group.name for group in groups if group.large]
    if len(large_keys) > MAX_NAMED_KEYS or None in large_keys:
        return SizeSplit(None, df, 0, df.count())
    n_small, n_large = (
        sum(g.n for g in groups if g.large == flag) for flag in (False, True)
    )
    if not large_keys:
        return SizeSplit(df, None, n_small, 0)
    is_large = F.col(key).isin(large_keys)
    small_df = df.where(~is_large | F.col(key).isNull())
    return SizeSplit(small_df, df.where(is_large), n_small, n_large)


class Lookup:
    """A narrow lookup table with one row per key, for joins whose keys may be skewed.

    The table is materialized once and its size checked. It is broadcast if small, and otherwise
    joined with `salted_join`. `size` may name a column with the number of rows each key will match.
    """

    def __init__(
        self, lookup_df: DataFrame, keys: Sequence[str], size: str | None = None
    ) -> None:
        self.facts = pin(lookup_df)
        self._keys = list(keys)
        self._size = size
        is_flat = all(
            isinstance(field.dataType, AtomicType) for field in self.facts.schema
        )
        broadcast_limit = BROADCAST_ROWS.of(lookup_df.sparkSession) // (
            1 if is_flat else NESTED_ROW_WEIGHT
        )
        self._is_small = self.facts.offset(broadcast_limit).isEmpty()

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the lookup table to `df`; `how` is "inner", "left" or "left_semi"."""
        if self._is_small:
            return df.join(F.broadcast(self.facts), self._keys, how)
        return salted_join(df, self.facts, self._keys, how, self._size)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `lookup_df` to `df` through a single-use `Lookup`."""
    return Lookup(lookup_df, keys).join(df, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    size: str | None = None,
) -> DataFrame:
    """Run a shuffle join that spreads the distinct rows of each hot key in `df` over many tasks.

    Rows are counted per key first, unless `size` names a count column in `lookup_df`. A key gets one
    salt per task-sized chunk of its rows, and only the lookup rows of hot keys are replicated.
    """
    counts = lookup_df if size else df.groupBy(*keys).agg(F.count("*").alias("_size"))
    n_salts = ceil_div(F.col(size or "_size"), TASK_ROWS.of(df.sparkSession))
    salt_counts = counts.select(*keys, n_salts.alias("_n_salts")).where("_n_salts > 1")
    hot_keys = F.broadcast(
        pin(salt_counts.orderBy(F.desc("_n_salts")).limit(MAX_SALTED_KEYS))
    )

    def with_salt(input_df: DataFrame, salt_expr: str) -> DataFrame:
        joined = input_df.join(hot_keys, list(keys), "left").fillna({"_n_salts": 1})
        return joined.withColumn("_salt", F.expr(salt_expr)).drop("_n_salts")

    salted = with_salt(df, "pmod(xxhash64(*), _n_salts)")
    replicated_lookup = with_salt(lookup_df, "explode(sequence(0, _n_salts - 1))")
    return salted.join(replicated_lookup.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )
