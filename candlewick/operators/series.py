"""Ordered window operations over per-symbol time series of any length.

Indicators use row-based windows, so they need each symbol's rows in order. A symbol that fits in
one task is shuffled once and keeps its partitioning for every later step. A longer one is numbered
and split into overlapping segments; each segment includes the neighbouring rows that its window
frames need and drops them afterwards. Both paths run the same window expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from candlewick.functions.arithmetic import div
from candlewick.operators.formulas import Formula
from candlewick.operators.ordering import add_row_numbers_by_key, assign_range_slices
from candlewick.operators.partitioning import partition_count_for_rows
from candlewick.operators.skew import join_lookup, split_by_size, union_all
from candlewick.session import TASK_ROWS, configured, pin

Transform = Callable[[DataFrame], DataFrame]

SEGMENT_KEY = ("symbol", "_segment")

# Segment size is the task row limit divided by this, so even a symbol just over it distributes well.
SEGMENTS_PER_TASK_LIMIT = 4


@dataclass(frozen=True)
class Series:
    """Rows with `symbol` and `ts`, split into short (single-task) and long (multi-task) series.

    Once long series have been segmented by time, they keep `_segment` for reuse in later steps.
    """

    short: DataFrame | None
    long: DataFrame | None = None
    long_tasks: int = 1

    @classmethod
    def of(cls, df: DataFrame) -> Series:
        """Split `df` by row count per symbol. It is read again later, so pin expensive input first."""
        short_df, long_df, n_short, n_long = split_by_size(df, "symbol")
        if short_df is not None:
            short_df = short_df.repartition(
                partition_count_for_rows(df.sparkSession, n_short), "symbol"
            )
        return cls(short_df, long_df, partition_count_for_rows(df.sparkSession, n_long))

    @classmethod
    def of_short(cls, df: DataFrame) -> Series:
        """Build a Series without counting, when the caller has already limited rows per symbol."""
        return cls(
            df.repartition(df.sparkSession.sparkContext.defaultParallelism, "symbol")
        )

    @property
    def spark(self) -> SparkSession:
        return (self.long if self.short is None else self.short).sparkSession

    def rows(self) -> DataFrame:
        """Return all rows as one unordered DataFrame."""
        return union_all(
            self.short, None if self.long is None else self.long.drop("_segment")
        )

    def pin_short(self) -> Series:
        """Materialize the short series. Grouping them by symbol afterwards needs no shuffle."""

        def pin_with_partitioning(df: DataFrame) -> DataFrame:
            # Checkpointing an adaptive (AQE) plan loses its partitioning and sort order metadata.
            with configured(self.spark, {"spark.sql.adaptive.enabled": False}):
                return pin(df)

        return self._each(pin_with_partitioning, lambda df: df)

    def transform(self, func: Transform) -> Series:
        """Apply a transformation that needs no ordering and handles each symbol independently."""
        return self._each(func, lambda df: func(df.drop("_segment")))

    def where(self, condition: Column | str) -> Series:
        return self._each(
            lambda df: df.where(condition), lambda df: df.where(condition)
        )

    def select(self, *columns: Column | str) -> Series:
        def project(df: DataFrame) -> DataFrame:
            return df.select(*columns, *({"_segment"} & set(df.columns)))

        return self._each(project, project)

    def compute(self, *formulas: Formula) -> Series:
        """Add the columns of independent formulas. Timestamps must be unique within a symbol."""
        formula = Formula.together(*formulas)

        def compute_short(df: DataFrame) -> DataFrame:
            return formula.add_to(df.withColumn("_segment", F.lit(0))).drop("_segment")

        def compute_long(df: DataFrame) -> DataFrame:
            segments = self._cut(df, ["ts"], formula.before, formula.after)
            return formula.add_to(segments).where("_own").drop("_own", "_row_no")

        return self._each(compute_short, compute_long)

    def number(
        self,
        output_col: str,
        total: str = "_n_rows",
        order: Sequence[Column] | None = None,
    ) -> Series:
        """Number each symbol's rows from 0, by time or `order`; `total` names the row count column."""
        symbol_window = Window.partitionBy("symbol").orderBy(*(order or ["ts"]))
        unbounded_window = symbol_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        columns = {
            output_col: F.row_number().over(symbol_window).cast("long") - 1,
            total: F.count("*").over(unbounded_window),
        }

        def number_long(df: DataFrame) -> DataFrame:
            if order or "_segment" not in df.columns:
                return self._number_by_range(df, order or ["ts"], output_col, total)
            position_cols = {
                "_slice": F.col("_segment"),
                "_place": F.row_number().over(_segment_window()),
            }
            return add_row_numbers_by_key(
                df.withColumns(position_cols), ["symbol"], output_col, total
            )

        numbered = self._each(lambda df: df.withColumns(columns), number_long)
        return numbered.transform(lambda df: df.drop("_n_rows"))

    def segments(
        self,
        order: Sequence[Column | str],
        before: int,
        after: int,
        size: int | None = None,
    ) -> DataFrame:
        """Split the rows into overlapping segments, sized by `size` or by the task row limit.

        Adds `_row_no`, an increasing `_segment` and `_own`, which is false for overlap rows copied
        from neighbouring segments.
        """
        row_no = F.row_number().over(Window.partitionBy("symbol").orderBy(*order)) - 1
        single_segment_cols = {
            "_row_no": row_no,
            "_segment": F.lit(0),
            "_own": F.lit(True),
        }
        segmented = self._each(
            lambda df: df.withColumns(single_segment_cols),
            lambda df: self._cut(df, order, before, after, size),
        )
        return union_all(segmented.short, segmented.long)

    def carry_forward(self, columns: Sequence[str]) -> Series:
        """Forward-fill nulls with the symbol's last non-null value, with unbounded lookback."""

        def build_fill_exprs(window: WindowSpec, frame_end: int) -> dict[str, Column]:
            frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
            return {
                name: F.last(name, ignorenulls=True).over(frame) for name in columns
            }

        def fill_short(df: DataFrame) -> DataFrame:
            return df.withColumns(
                build_fill_exprs(Window.partitionBy("symbol").orderBy("ts"), 0)
            )

        def fill_long(df: DataFrame) -> DataFrame:
            segments = df if "_segment" in df.columns else self._cut(df, ["ts"])
            filled = pin(segments.withColumns(build_fill_exprs(_segment_window(), 0)))
            last_values = filled.groupBy(*SEGMENT_KEY).agg(
                *(F.max_by(c, "ts").alias(c) for c in columns)
            )
            previous_values = last_values.withColumns(
                build_fill_exprs(Window.partitionBy("symbol").orderBy("_segment"), -1)
            ).select(*SEGMENT_KEY, F.struct(*columns).alias("_inherited"))
            return (
                join_lookup(filled, previous_values, SEGMENT_KEY)
                .withColumns({c: F.coalesce(c, f"_inherited.{c}") for c in columns})
                .select(*df.columns)
            )

        return self._each(fill_short, fill_long)

    def _each(self, short_func: Transform, long_func: Transform) -> Series:
        return Series(
            None if self.short is None else short_func(self.short),
            None if self.long is None else long_func(self.long),
            self.long_tasks,
        )

    def _number_by_range(
        self, df: DataFrame, order: Sequence[Column | str], output_col: str, total: str
    ) -> DataFrame:
        sliced = assign_range_slices(
            df.drop("_segment"), ["symbol", *order], self.long_tasks
        )
        return add_row_numbers_by_key(sliced, ["symbol"], output_col, total)

    def _cut(
        self,
        df: DataFrame,
        order: Sequence[Column | str],
        before: int = 0,
        after: int = 0,
        size: int | None = None,
    ) -> DataFrame:
        size = size or max(TASK_ROWS.of(df.sparkSession) // SEGMENTS_PER_TASK_LIMIT, 1)
        row_no = F.col("_row_no")
        # Offset segment IDs by the symbol's hash so that round-robin assignment balances partitions.
        offset = F.pmod(F.hash("symbol"), F.lit(self.long_tasks))

        def get_segment_id(position: Column) -> Column:
            return (offset + div(position, size)).cast("int")

        first_segment = get_segment_id(F.greatest(row_no - after, F.lit(0)))
        last_segment = get_segment_id(F.least(row_no + before, F.col("_n_rows") - 1))
        return (
            self._number_by_range(df, order, "_row_no", "_n_rows")
            .withColumn("_segment", F.explode(F.sequence(first_segment, last_segment)))
            .withColumn("_own", F.col("_segment") == get_segment_id(row_no))
            .drop("_n_rows")
            .repartitionById(self.long_tasks, "_segment")
        )


def _segment_window() -> WindowSpec:
    return Window.partitionBy(*SEGMENT_KEY).orderBy("ts")
