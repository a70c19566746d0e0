"""Evaluation reports built from the ensemble members' score log.

The log holds each member's predicted probability of a price rise per symbol, fold and bar. Rows are
deduplicated, and unlabelled rows are excluded from all metrics. The ensemble predicts a rise when
the blended probability strictly exceeds the threshold tuned for its symbol and fold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions import scores
from candlewick.operators import reports, roc, thresholds
from candlewick.operators.features import build_training_rows
from candlewick.operators.samples import MIN_SAMPLES, summarize_samples
from candlewick.operators.selection import N_FEATURES
from candlewick.plans.experiment import build_run_records
from candlewick.plans.reporting import write_reports
from candlewick.queries import inputs
from candlewick.schema import FOLD_KEY, MEMBER_COLUMNS
from candlewick.session import output_path, pin


def _load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = pin(inputs.scored(spark, data_dir))
    return thresholds.with_prediction(scored, thresholds.tune_thresholds(scored))


def ensemble_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's blended probability, confidence and number of contributing members.

    Weights are 0.4 for random forest, 0.35 for extra trees and 0.25 for gradient boosting. A missing
    member contributes 0 and the weights are not renormalized. Confidence is the distance from 0.5.
    """
    n_members = F.size(F.array_compact(F.array(*MEMBER_COLUMNS.values()))).alias(
        "n_members"
    )
    return inputs.scored(spark, data_dir).select(
        *FOLD_KEY, "ts", n_members, "p", "confidence"
    )


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's accuracy at a 0.5 threshold and exact ROC AUC, per symbol and fold.

    A member is evaluated only on the rows it scored. Tied probabilities get half credit, and a
    single-class fold has an AUC of 0.5.
    """
    scorecard = reports.member_scorecard(inputs.scored(spark, data_dir))
    return scorecard.select(*FOLD_KEY, "model", "n_rows", "accuracy", "auc")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every candidate threshold that predicts both classes.

    Candidates range from 0.35 to 0.65. The score is the accuracy, minus the fee divided by the error
    rate, minus a penalty for imbalanced predictions. It is null when there are no errors.
    """
    candidates = thresholds.sweep_thresholds(inputs.scored(spark, data_dir))
    return candidates.where(scores.predicts_both_classes()).drop(
        "threshold", *scores.CONFUSION_OUTCOMES
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fee-aware decision threshold for each symbol and fold.

    Selects the candidate with the highest positive score, breaking ties by lowest threshold. If no
    score is positive, the threshold defaults to 0.5 and the score is null.
    """
    return thresholds.tune_thresholds(inputs.scored(spark, data_dir)).drop(
        *scores.CONFUSION_OUTCOMES
    )


def apply_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each scored bar using its fold's tuned threshold and flag correct predictions.

    Unlabelled bars also get a prediction; `correct` is null for them.
    """
    is_correct = (F.col("prediction") == F.col("label")).alias("correct")
    predictions = _load_predictions(spark, data_dir)
    return predictions.select(
        *FOLD_KEY, "ts", "p", "threshold", "prediction", is_correct
    )


def prediction_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tuned ensemble's predicted class distribution.

    Every fold has a row for each class, so a class that is never predicted has a count of 0.
    """
    return reports.prediction_shares(
        thresholds.tune_thresholds(inputs.scored(spark, data_dir))
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tuned ensemble's precision, recall, F1 and support, per class and averaged.

    `entry` is a class, 'accuracy', 'macro avg' or 'weighted avg'. Accuracy is reported in the
    `f1_score` column.
    """
    return reports.class_report(
        thresholds.tune_thresholds(inputs.scored(spark, data_dir))
    )


def confidence_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coverage and accuracy at increasing confidence cutoffs.

    A band holds all rows whose confidence exceeds its cutoff, from 0.05 to 0.25. Bands with fewer
    than ten rows are too small to be reliable and are omitted.
    """
    return reports.accuracy_by_confidence(_load_predictions(spark, data_dir))


def high_confidence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each fold's high-confidence predictions, including their confusion matrix.

    High confidence means a probability more than 0.2 away from 0.5. The matrix is null unless both
    classes are predicted among those rows.
    """
    return reports.high_confidence_report(_load_predictions(spark, data_dir))


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every symbol and fold, and write the detailed reports.

    Returns the tuned threshold, its confusion matrix, the raw and fee-adjusted accuracy, and the
    ROC AUC. The prediction distribution, classification report, confidence bands and high-confidence
    summary are written as separate tables.
    """
    return write_reports(
        pin(inputs.scored(spark, data_dir)), output_path(spark, "reports")
    )


def fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's mean adjusted accuracy, mean ROC AUC and last fold's threshold.

    Folds are weighted equally, regardless of size.
    """
    summary = reports.summarize_folds(reports.evaluate(inputs.scored(spark, data_dir)))
    return summary.drop("fold_accuracies", "fold_aucs")


def run_config_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a run record for each trainable symbol in the score log and return the stored records.

    A record holds the last fold's threshold, the feature and sample counts and each fold's adjusted
    accuracy and ROC AUC. Rerunning overwrites only these symbols' records and leaves their models
    in use.
    """
    training_rows = build_training_rows(inputs.bars(spark, data_dir)).rows()
    trainable_symbols = summarize_samples(training_rows).where(
        F.col("n_samples") >= MIN_SAMPLES
    )
    evaluation = reports.evaluate(inputs.scored(spark, data_dir))
    store = inputs.get_model_store(spark)
    store.publish_records(build_run_records(evaluation, trainable_symbols, N_FEATURES))
    return store.load().records.select(
        "symbol",
        "optimal_threshold",
        "n_features",
        "n_samples",
        "fold_accuracies",
        "fold_aucs",
    )


def previous_fold_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much in-sample tuning inflates accuracy relative to the previous fold's threshold.

    Only the previous threshold is available at prediction time; the first fold uses 0.5. `rows_lost`
    is the net number of correct predictions lost by using it, and may be negative.
    """
    return thresholds.carry_forward_thresholds(inputs.scored(spark, data_dir))


def ensemble_vs_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the tuned ensemble against its members and an always-negative baseline.

    Folds are pooled, and members use a 0.5 threshold. Since the positive class is rare,
    'always_zero' is often hard to beat on accuracy. Equal accuracies share a rank.
    """
    return reports.rank_against_baselines(_load_predictions(spark, data_dir))


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with the observed positive rate.

    Returns one row per symbol, model and probability bin of width 0.1. Class balancing inflates
    probabilities, which explains why tuned thresholds tend to be high.
    """
    return reports.calibration(inputs.scored(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate member and ensemble ROC AUC over all folds using fixed-size histograms.

    Probabilities in the same bin of width 1/1024 are treated as tied. The label counts are exact.
    """
    rows = reports.unpivot_by_model(
        inputs.scored(spark, data_dir), ["symbol"], reports.ALL_MODEL_COLUMNS
    )
    return roc.estimate_auc(rows, ["symbol", "model"]).drop("n_rows", "accuracy")
