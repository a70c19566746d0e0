"""Model evaluation reports on scored rows. Each covers all symbols and folds at once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions import scores
from candlewick.functions.arithmetic import array_mean
from candlewick.functions.bars import bar_date
from candlewick.functions.scores import NEUTRAL_THRESHOLD, CONFUSION_OUTCOMES
from candlewick.operators import roc
from candlewick.operators.thresholds import (
    TRADING_FEE,
    filter_labelled,
    tune_thresholds,
)
from candlewick.schema import FOLD_KEY, MEMBER_COLUMNS

# Confidence levels in percent, and the minimum row count required to report a level.
CONFIDENCE_LEVEL_PCTS = (5, 10, 15, 20, 25)
MIN_BAND_ROWS = 10
HIGH_CONFIDENCE_PCT = 20

CALIBRATION_BINS = 10

ALL_MODEL_COLUMNS = {**MEMBER_COLUMNS, "ensemble": "p"}


def unpivot_by_model(
    scored: DataFrame,
    keys: Sequence[str],
    model_cols: Mapping[str, str] = MEMBER_COLUMNS,
) -> DataFrame:
    """Unpivot the probability columns into `model` and `p`, dropping null probabilities."""
    probabilities = [F.col(column).alias(model) for model, column in model_cols.items()]
    unpivoted = scored.unpivot([*keys, "label"], probabilities, "model", "p")
    return unpivoted.where(F.col("p").isNotNull())


def member_scorecard(scored: DataFrame, keys: Sequence[str] = FOLD_KEY) -> DataFrame:
    """Compute each ensemble member's untuned accuracy and exact ROC AUC."""
    return roc.measure(unpivot_by_model(scored, keys), [*keys, "model"])


def daily_scorecard(scored: DataFrame) -> DataFrame:
    """Compute untuned confusion counts and accuracy per symbol, UTC date and member or ensemble."""
    dated = filter_labelled(scored).withColumn("bar_date", bar_date())
    return (
        unpivot_by_model(dated, ["symbol", "bar_date"], ALL_MODEL_COLUMNS)
        .groupBy("symbol", "bar_date", "model")
        .agg(
            *scores.confusion_counts(
                scores.predict_label(F.col("p"), NEUTRAL_THRESHOLD)
            )
        )
        .withColumn("accuracy", scores.accuracy())
    )


def evaluate(scored: DataFrame, fee: float = TRADING_FEE) -> DataFrame:
    """Compute each fold's tuned threshold, confusion matrix, raw and adjusted accuracy, and AUC."""
    auc_by_fold = roc.measure(scored, FOLD_KEY).select(*FOLD_KEY, "n_rows", "auc")
    return (
        tune_thresholds(scored, FOLD_KEY, fee)
        .join(auc_by_fold, list(FOLD_KEY))
        .select(
            *FOLD_KEY,
            "n_rows",
            "threshold",
            *CONFUSION_OUTCOMES,
            scores.accuracy().alias("accuracy"),
            (scores.accuracy() - fee).alias("adjusted_accuracy"),
            "auc",
        )
    )


def summarize_folds(evaluation: DataFrame) -> DataFrame:
    """Return each symbol's ordered fold metrics, their unweighted means and the last threshold."""
    fold_metrics = F.struct("fold", "adjusted_accuracy", "auc", "threshold")
    folds = F.col("folds")
    return (
        evaluation.groupBy("symbol")
        .agg(F.sort_array(F.collect_list(fold_metrics)).alias("folds"))
        .select(
            "symbol",
            F.size(folds).alias("n_folds"),
            array_mean(folds["adjusted_accuracy"]).alias("mean_adjusted_accuracy"),
            array_mean(folds["auc"]).alias("mean_auc"),
            F.element_at(folds, -1)["threshold"].alias("optimal_threshold"),
            folds["adjusted_accuracy"].alias("fold_accuracies"),
            folds["auc"].alias("fold_aucs"),
        )
    )


def prediction_shares(confusion_matrices: DataFrame) -> DataFrame:
    """Compute the predicted class distribution from each fold's confusion matrix."""
    class_counts = F.posexplode(F.expr("array(tn + fn, fp + tp)")).alias(
        "prediction", "n_rows"
    )
    return confusion_matrices.select(
        *FOLD_KEY, class_counts, scores.n_evaluated().alias("_total")
    ).select(
        *FOLD_KEY,
        "prediction",
        "n_rows",
        (F.col("n_rows") * 100 / F.col("_total")).alias("pct"),
    )


def class_report(confusion_matrices: DataFrame) -> DataFrame:
    """Report per-class precision, recall and F1, macro and weighted averages, and accuracy by fold.

    A class is reported if it occurs in the labels or predictions. Division by zero yields 0.
    """
    metric_names = ("precision_score", "recall_score", "f1_score")

    def divide_or_zero(numerator: Column, denominator: Column) -> Column:
        return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))

    def build_row(entry: str, values: Sequence[Column], support: Column) -> Column:
        metric_cols = (value.alias(name) for name, value in zip(metric_names, values))
        return F.struct(
            F.lit(entry).alias("entry"), *metric_cols, support.alias("support")
        )

    def build_class_row(
        entry: str, true_pos: Column, false_neg: Column, false_pos: Column
    ) -> Column:
        support = true_pos + false_neg
        n_predicted = true_pos + false_pos
        values = (
            divide_or_zero(true_pos, n_predicted),
            divide_or_zero(true_pos, support),
            divide_or_zero(true_pos * 2, support + n_predicted),
        )
        return F.when(support + n_predicted > 0, build_row(entry, values, support))

    tn, fp, fn, tp = map(F.col, CONFUSION_OUTCOMES)
    class_rows = [F.col("_class_0"), F.col("_class_1")]
    total = scores.n_evaluated()

    def average_metrics(weights: Sequence[Column]) -> list[Column]:
        return [
            sum(
                F.zeroifnull(row[name] * weight)
                for row, weight in zip(class_rows, weights)
            )
            / sum(weights)
            for name in metric_names
        ]

    null_metric = F.lit(None).cast("double")
    report_rows = F.array(
        *class_rows,
        build_row("accuracy", [null_metric, null_metric, scores.accuracy()], total),
        build_row(
            "macro avg",
            average_metrics([row.isNotNull().cast("int") for row in class_rows]),
            total,
        ),
        build_row(
            "weighted avg",
            average_metrics([F.zeroifnull(row["support"]) for row in class_rows]),
            total,
        ),
    )
    return (
        confusion_matrices.withColumns(
            {
                "_class_0": build_class_row("0", tn, fp, fn),
                "_class_1": build_class_row("1", tp, fn, fp),
            }
        )
        .select(*FOLD_KEY, F.inline(report_rows))
        .where(F.col("entry").isNotNull())
    )


def _aggregate_confidence_bands(
    predictions: DataFrame, level_pcts: Sequence[int]
) -> DataFrame:
    """Compute the count and confusion matrix of each fold's rows above each confidence level."""
    in_band = F.col("confidence") > F.col("level_pct") / 100
    return (
        filter_labelled(predictions)
        .withColumn("level_pct", F.explode(F.lit(list(level_pcts))))
        .groupBy(*FOLD_KEY, "level_pct")
        .agg(
            F.count("*").alias("_total"),
            *scores.confusion_counts(F.when(in_band, F.col("prediction"))),
        )
        .where(scores.n_evaluated() > 0)
        .select(
            *FOLD_KEY,
            "level_pct",
            scores.n_evaluated().alias("n_rows"),
            (scores.n_evaluated() * 100 / F.col("_total")).alias("pct"),
            scores.accuracy().alias("accuracy"),
            *CONFUSION_OUTCOMES,
        )
    )


def accuracy_by_confidence(
    predictions: DataFrame,
    level_pcts: Sequence[int] = CONFIDENCE_LEVEL_PCTS,
    min_rows: int = MIN_BAND_ROWS,
) -> DataFrame:
    """Report coverage and accuracy of cumulative confidence bands with at least `min_rows` rows."""
    return (
        _aggregate_confidence_bands(predictions, level_pcts)
        .where(F.col("n_rows") >= min_rows)
        .drop(*CONFUSION_OUTCOMES)
    )


def high_confidence_report(
    predictions: DataFrame, level_pct: int = HIGH_CONFIDENCE_PCT
) -> DataFrame:
    """Summarize each fold's high-confidence predictions.

    The confusion counts are null if only one class is predicted.
    """
    masked_counts = {
        name: F.when(scores.predicts_both_classes(), F.col(name))
        for name in CONFUSION_OUTCOMES
    }
    return (
        _aggregate_confidence_bands(predictions, [level_pct])
        .withColumns(masked_counts)
        .drop("level_pct")
    )


def calibration(scored: DataFrame, n_bins: int = CALIBRATION_BINS) -> DataFrame:
    """Compare mean probability with the observed positive rate per symbol, model and `bin_no`.

    Class balancing inflates predicted probabilities, and this shows by how much.
    """
    bin_no = F.least(F.floor(F.col("p") * n_bins), F.lit(n_bins - 1)).cast("int")
    return (
        unpivot_by_model(filter_labelled(scored), ["symbol"], ALL_MODEL_COLUMNS)
        .groupBy("symbol", "model", bin_no.alias("bin_no"))
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("p").alias("mean_p"),
            F.avg("label").alias("rise_share"),
        )
    )


def rank_against_baselines(predictions: DataFrame) -> DataFrame:
    """Rank the tuned ensemble, its untuned members and an always-zero baseline by accuracy.

    Each symbol is ranked separately, with its folds pooled.
    """
    prediction_cols = {
        "ensemble": F.col("prediction"),
        **{
            m: scores.predict_label(F.col(c), NEUTRAL_THRESHOLD)
            for m, c in MEMBER_COLUMNS.items()
        },
        "always_zero": F.lit(0),
    }
    model_counts = [
        F.struct(
            F.lit(model).alias("model"),
            F.count(prediction).alias("n_rows"),
            F.count_if(prediction == F.col("label")).alias("n_correct"),
        )
        for model, prediction in prediction_cols.items()
    ]
    rank_window = Window.partitionBy("symbol").orderBy(F.desc("accuracy"))
    return (
        filter_labelled(predictions)
        .groupBy("symbol")
        .agg(F.array(*model_counts).alias("tallies"))
        .select("symbol", F.inline("tallies"))
        .where(F.col("n_rows") > 0)
        .withColumn("accuracy", F.col("n_correct") / F.col("n_rows"))
        .withColumn("accuracy_rank", F.rank().over(rank_window))
    )
