"""Training sample numbering, class weights and walk-forward splits."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candlewick.functions.arithmetic import div
from candlewick.operators.features import (
    WARMUP_BARS,
    is_training_sample,
    build_labelled_rows,
)
from candlewick.operators.series import Series
from candlewick.operators.skew import join_lookup
from candlewick.schema import FOLD_KEY

# Minimum number of training rows required to train a model for a symbol.
MIN_SAMPLES = 500


def sample_series(training: Series) -> Series:
    """Add a zero-based, time-ordered `sample_no` and the total `n_samples` for each symbol."""
    return training.number("sample_no", total="n_samples")


def number_samples(training: Series) -> DataFrame:
    """Return the result of `sample_series` as a DataFrame."""
    return sample_series(training).rows()


def summarize_samples(training: DataFrame) -> DataFrame:
    """Return each symbol's sample count, positive label count and training time range."""
    return training.groupBy("symbol").agg(
        F.count("*").alias("n_samples"),
        F.sum("label").alias("n_positives"),
        F.min("ts").alias("trained_from"),
        F.max("ts").alias("trained_until"),
    )


def check_min_samples(
    bars: Series, symbols: DataFrame, min_samples: int = MIN_SAMPLES
) -> DataFrame:
    """For each of `symbols`, count dropped bars by reason and flag whether enough samples remain."""
    counts = (
        build_labelled_rows(bars)
        .rows()
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_bars"),
            F.count_if(is_training_sample()).alias("n_samples"),
        )
    )
    n_bars = F.col("n_bars")
    n_samples = F.col("n_samples")
    n_warmup = F.least(n_bars, F.lit(WARMUP_BARS))
    n_unlabelled = (n_bars > WARMUP_BARS).cast("long")
    return (
        symbols.join(counts, "symbol", "left")
        .fillna(0)
        .select(
            "symbol",
            n_bars,
            n_warmup.alias("n_warmup"),
            n_unlabelled.alias("n_unlabelled"),
            (n_bars - n_warmup - n_unlabelled - n_samples).alias("n_undefined"),
            n_samples,
            (n_samples >= min_samples).alias("passed"),
        )
    )


def class_weights(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each label's count, share and balanced class weight per group."""
    group_window = Window.partitionBy(*keys)
    n_rows = F.col("n_rows")
    total = F.sum("n_rows").over(group_window)
    return (
        df.groupBy(*keys, "label")
        .agg(F.count("*").alias("n_rows"))
        .withColumns(
            {
                "n_samples": total,
                "share": n_rows / total,
                "class_weight": total / (F.count("*").over(group_window) * n_rows),
            }
        )
    )


def with_sample_weights(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `weight`, the class weight of each row's label within its group."""
    join_keys = [*keys, "label"]
    weights = class_weights(df, keys).select(
        *join_keys, F.col("class_weight").alias("weight")
    )
    return join_lookup(df, weights, join_keys)


@dataclass(frozen=True)
class WalkForward:
    """Expanding-window cross-validation over numbered samples.

    Samples are split into `n_folds + 1` equal blocks, with the remainder added to the first. Fold k
    trains on the first k blocks and validates on the next. Fold `n_folds + 1` trains on all samples
    and represents the final refit. Fold membership is computed per row and needs no join.
    """

    n_folds: int = 5

    @property
    def folds(self) -> range:
        return range(1, self.n_folds + 1)

    @property
    def refit(self) -> int:
        return self.n_folds + 1

    def training(self, samples: DataFrame, folds: Sequence[int]) -> DataFrame:
        """Return the training samples of each of `folds`, adding `fold` and `n_train`."""
        return self._per_fold(samples, folds).where(
            F.col("sample_no") < F.col("n_train")
        )

    def validation(self, samples: DataFrame) -> DataFrame:
        """Return the validation samples of every fold, adding `fold` and `n_train`."""
        val_samples = samples.withColumn("fold", self._stretch()).where(
            F.col("fold") >= 1
        )
        return val_samples.withColumn("n_train", self._n_train(F.col("fold")))

    def training_sizes(self, folds: Sequence[int]) -> Callable[[int], dict[int, int]]:
        """Return an executor-side function mapping a symbol's sample count to `n_train` by fold."""
        refit = self.refit
        return lambda n: {fold: n - (refit - fold) * (n // refit) for fold in folds}

    def fits(self, folds: Sequence[int]) -> Column:
        """Build an array of (`fold`, `n_train`) structs for `folds` from a symbol's `n_samples`."""
        return F.transform(
            F.lit(list(folds)),
            lambda fold: F.struct(
                fold.alias("fold"), self._n_train(fold).alias("n_train")
            ),
        )

    def sizes(self, sample_counts: DataFrame) -> DataFrame:
        """Compute each fold's `n_train` and `n_val` from one row with `n_samples` per symbol."""
        return self._per_fold(sample_counts, self.folds).select(
            *FOLD_KEY, "n_train", self._n_val().alias("n_val")
        )

    def describe(self, samples: DataFrame) -> DataFrame:
        """Return the sizes, time bounds and positive label counts of each symbol's folds."""
        block_stats = samples.groupBy("symbol", self._stretch().alias("fold")).agg(
            F.count("*").alias("n_val"),
            F.min("ts").alias("val_start_ts"),
            F.max("ts").alias("val_end_ts"),
            F.sum("label").alias("val_positives"),
        )
        train_window = _preceding_blocks_window()
        return block_stats.select(
            *FOLD_KEY,
            F.sum("n_val").over(train_window).alias("n_train"),
            "n_val",
            F.max("val_end_ts").over(train_window).alias("train_end_ts"),
            "val_start_ts",
            "val_end_ts",
            F.sum("val_positives").over(train_window).alias("train_positives"),
            "val_positives",
        ).where(F.col("fold") >= 1)

    def drift(self, samples: DataFrame, features: Sequence[str]) -> DataFrame:
        """Count the validation rows below and above the training range, per fold and `feature`.

        Reads `samples` twice.
        """

        def compute_train_bounds(agg_fn: Callable[[Column | str], Column]) -> Column:
            return F.array(
                *(agg_fn(agg_fn(name)).over(train_window) for name in features)
            )

        train_window = _preceding_blocks_window()
        train_ranges = (
            samples.withColumn("fold", self._stretch())
            .groupBy(*FOLD_KEY)
            .agg(
                compute_train_bounds(F.min).alias("_lowest"),
                compute_train_bounds(F.max).alias("_highest"),
            )
        )
        count_exprs = (
            f"struct('{name}' AS feature, count(*) AS n_val, "
            f"count_if({name} < _lowest[{i}]) AS n_below, "
            f"count_if({name} > _highest[{i}]) AS n_above)"
            for i, name in enumerate(features)
        )
        return (
            join_lookup(self.validation(samples), train_ranges, FOLD_KEY)
            .groupBy(*FOLD_KEY)
            .agg(F.array(*map(F.expr, count_exprs)).alias("tallies"))
            .select(*FOLD_KEY, F.inline("tallies"))
            .withColumn("outside_share", F.expr("(n_below + n_above) / n_val"))
        )

    def _per_fold(self, df: DataFrame, folds: Sequence[int]) -> DataFrame:
        exploded = df.withColumn("fold", F.explode(F.lit(list(folds))))
        return exploded.withColumn("n_train", self._n_train(F.col("fold")))

    def _stretch(self) -> Column:
        n_following_rows = F.col("n_samples") - F.col("sample_no") - 1
        n_following_blocks = div(n_following_rows, F.nullif(self._n_val(), F.lit(0)))
        return F.greatest(self.n_folds - n_following_blocks, F.lit(0)).cast("int")

    def _n_val(self) -> Column:
        return div(F.col("n_samples"), self.n_folds + 1)

    def _n_train(self, fold: Column) -> Column:
        return F.col("n_samples") - (self.refit - fold) * self._n_val()


def _preceding_blocks_window() -> WindowSpec:
    """Return a window over a fold's training blocks. Expects one row per symbol and block."""
    return (
        Window.partitionBy("symbol")
        .orderBy("fold")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
