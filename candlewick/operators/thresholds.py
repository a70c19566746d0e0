"""Tuning and applying the decision threshold.

The operators take scored rows, which contain grouping keys, `label` and the probability `p`. Rows
without a label never affect a threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions import scores
from candlewick.functions.scores import NEUTRAL_THRESHOLD, CONFUSION_OUTCOMES
from candlewick.operators.skew import join_lookup
from candlewick.schema import FOLD_KEY

# Round-trip trading cost. Used only to adjust accuracy; no trades are executed.
TRADING_FEE = 0.0012

# The candidate thresholds, in percent, and the penalty for predicting one class more often.
THRESHOLD_PCTS = range(35, 66)
IMBALANCE_PENALTY = 0.2


def with_blend(member_scores: DataFrame) -> DataFrame:
    """Add the ensemble's probability `p` and its `confidence`."""
    blended = member_scores.withColumn("p", scores.blend_probabilities())
    return blended.withColumn("confidence", scores.confidence(F.col("p")))


def filter_labelled(scored: DataFrame) -> DataFrame:
    return scored.where(F.col("label").isin(0, 1))


def sweep_thresholds(
    scored: DataFrame, keys: Sequence[str] = FOLD_KEY, fee: float = TRADING_FEE
) -> DataFrame:
    """Compute the confusion matrix and `score` of every group at every candidate threshold.

    Rows are first bucketed by the highest candidate that they exceed, so a group of any size
    reduces to a few dozen counts before it is exploded by threshold. The score is the accuracy
    minus a fee term and an imbalance penalty; it is null when there are no misclassifications.
    """
    min_pct = THRESHOLD_PCTS[0]
    max_pct = THRESHOLD_PCTS[-1]
    nearest_pct = F.rint(F.col("p") * 100).cast("int")
    exceeded_pct = F.when(F.col("p") > nearest_pct / 100, nearest_pct).otherwise(
        nearest_pct - 1
    )
    clamped_pct = F.greatest(F.least(exceeded_pct, F.lit(max_pct)), F.lit(min_pct - 1))
    count_exprs = (
        f"sum(if(label = {label} AND int(_exceeded >= threshold_pct) = {predicted}, count, 0))"
        for label, predicted in CONFUSION_OUTCOMES.values()
    )
    confusion_matrices = (
        filter_labelled(scored)
        .groupBy(*keys, "label", clamped_pct.alias("_exceeded"))
        .count()
        .withColumn(
            "threshold_pct", F.explode(F.sequence(F.lit(min_pct), F.lit(max_pct)))
        )
        .groupBy(*keys, "threshold_pct")
        .agg(
            *(
                F.expr(expr).alias(name)
                for name, expr in zip(CONFUSION_OUTCOMES, count_exprs)
            )
        )
    )
    n_rows = scores.n_evaluated()
    n_positive = F.expr("fp + tp")
    n_errors = F.expr("fp + fn")
    imbalance_penalty = F.abs(n_positive / n_rows - 0.5) * IMBALANCE_PENALTY
    return confusion_matrices.withColumns(
        {
            "threshold": F.col("threshold_pct") / 100,
            "n_rows": n_rows,
            "n_positive": n_positive,
            "n_errors": n_errors,
            "accuracy": scores.accuracy(),
            "score": scores.accuracy()
            - F.try_divide(n_rows * fee, n_errors)
            - imbalance_penalty,
        }
    )


def _is_eligible() -> Column:
    return scores.predicts_both_classes() & (F.col("score") > 0)


def _values_at_best_threshold(*columns: Column | str) -> Column:
    """Return `columns` at the best eligible threshold (lowest on ties), or else the neutral one."""
    priority = F.when(_is_eligible(), F.col("score"))
    priority = priority.when(F.col("threshold") == NEUTRAL_THRESHOLD, 0.0).otherwise(
        -1.0
    )
    return F.max_by(F.struct(*columns), F.struct(priority, -F.col("threshold_pct")))


def tune_thresholds(
    scored: DataFrame, keys: Sequence[str] = FOLD_KEY, fee: float = TRADING_FEE
) -> DataFrame:
    """Return each group's best `threshold`, with its `score`, confusion matrix and `n_eligible`.

    A candidate is eligible if it predicts both classes and scores above 0. If none is eligible, the
    neutral threshold is used and the score is null.
    """
    score = F.when(_is_eligible(), F.col("score")).alias("score")
    return (
        sweep_thresholds(scored, keys, fee)
        .groupBy(*keys)
        .agg(
            _values_at_best_threshold("threshold", score, *CONFUSION_OUTCOMES).alias(
                "best"
            ),
            F.count_if(_is_eligible()).cast("int").alias("n_eligible"),
        )
        .select(*keys, "best.*", "n_eligible")
    )


def carry_forward_thresholds(scored: DataFrame, fee: float = TRADING_FEE) -> DataFrame:
    """Evaluate each fold at its own tuned threshold and at the previous fold's threshold.

    Only the carried threshold is free of look-ahead bias. For the first fold it defaults to neutral.
    """
    n_correct = scores.n_correct().alias("correct")
    folds = (
        sweep_thresholds(scored, FOLD_KEY, fee)
        .groupBy(*FOLD_KEY)
        .agg(
            F.max("n_rows").alias("n_rows"),
            _values_at_best_threshold("threshold")["threshold"].alias(
                "tuned_threshold"
            ),
            F.map_from_entries(F.collect_list(F.struct("threshold", n_correct))).alias(
                "_correct"
            ),
        )
    )
    fold_window = Window.partitionBy("symbol").orderBy("fold")
    previous_threshold = F.lag("tuned_threshold", 1, NEUTRAL_THRESHOLD).over(
        fold_window
    )
    n_correct_tuned = F.col("_correct")[F.col("tuned_threshold")]
    n_correct_carried = F.col("_correct")[F.col("carried_threshold")]
    return (
        folds.withColumn("carried_threshold", previous_threshold)
        .withColumns(
            {
                "tuned_accuracy": n_correct_tuned / F.col("n_rows"),
                "carried_accuracy": n_correct_carried / F.col("n_rows"),
                "rows_lost": n_correct_tuned - n_correct_carried,
            }
        )
        .drop("_correct")
    )


def with_prediction(
    scored: DataFrame, thresholds: DataFrame, keys: Sequence[str] = FOLD_KEY
) -> DataFrame:
    """Add each group's `threshold`, defaulting to neutral, and each row's `prediction`."""
    return (
        join_lookup(scored, thresholds.select(*keys, "threshold"), keys, "left")
        .fillna({"threshold": NEUTRAL_THRESHOLD})
        .withColumn("prediction", scores.predict_label(F.col("p"), F.col("threshold")))
    )
