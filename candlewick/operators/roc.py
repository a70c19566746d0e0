"""ROC AUC: the fraction of (positive, negative) pairs that a score ranks correctly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.scores import NEUTRAL_THRESHOLD, predict_label
from candlewick.operators.thresholds import filter_labelled

# Approximate AUC treats probabilities in the same bin as ties. Bins are narrower than 0.001.
APPROXIMATE_BINS = 2**10


def measure(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `n_rows`, `n_positives`, untuned `accuracy` and exact `auc` for each group.

    Avoids materializing pairs or sorting a whole group in one task. Rows are counted per distinct
    probability and the counts are range-partitioned, which keeps partitions balanced even when
    probabilities cluster. Concordant pairs are counted within each range, then across ranges.
    """
    score_counts = _count_by_score(scored, keys).repartitionByRange(*keys, "p")
    range_totals = _merge_score_ranges(
        score_counts.withColumn("_range", F.spark_partition_id()), [*keys, "_range"]
    )
    return _finalize_metrics(_merge_score_ranges(range_totals, keys, "_range"), keys)


def estimate_auc(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like `measure`, but approximate AUC from a fixed-size histogram to minimize shuffling."""
    histogram = _count_by_score(scored, keys, bins=APPROXIMATE_BINS)
    return _finalize_metrics(_merge_score_ranges(histogram, keys), keys)


def _count_by_score(
    scored: DataFrame, keys: Sequence[str], bins: int | None = None
) -> DataFrame:
    p, label = F.col("p"), F.col("label")
    return (
        filter_labelled(scored)
        .withColumn("_is_correct", predict_label(p, NEUTRAL_THRESHOLD) == label)
        .groupBy(*keys, (F.floor(p * bins) if bins else p).alias("p"))
        .agg(
            F.count_if(label == 1).alias("n_positives"),
            F.count_if(label == 0).alias("n_negatives"),
            F.count_if("_is_correct").alias("_correct"),
        )
        .withColumn("_wins", F.col("n_positives") * 0.5 * F.col("n_negatives"))
    )


def _merge_score_ranges(
    range_totals: DataFrame, keys: Sequence[str], order_by: str = "p"
) -> DataFrame:
    """Merge totals of disjoint score ranges. Positives outrank all negatives in lower ranges."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_lower_negatives = F.coalesce(
        F.sum("n_negatives").over(preceding_window).cast("double"), F.lit(0.0)
    )
    sum_cols = ("n_positives", "n_negatives", "_correct", "_wins")
    return (
        range_totals.withColumn(
            "_wins", F.col("_wins") + F.col("n_positives") * n_lower_negatives
        )
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
    )


def _finalize_metrics(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    n_rows = F.col("n_positives") + F.col("n_negatives")
    n_pairs = F.col("n_positives").cast("double") * F.col("n_negatives")
    return totals.select(
        *keys,
        n_rows.alias("n_rows"),
        "n_positives",
        "n_negatives",
        (F.col("_correct") / n_rows).alias("accuracy"),
        F.coalesce(F.try_divide("_wins", n_pairs), F.lit(0.5)).alias("auc"),
    )
