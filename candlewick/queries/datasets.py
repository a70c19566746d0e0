"""Training rows, folds, weights and feature selection.

A symbol is trainable if it has at least 500 training rows. Folds and feature selections are
computed only for trainable symbols.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import samples, selection
from candlewick.operators.features import build_training_rows
from candlewick.operators.samples import MIN_SAMPLES, WalkForward
from candlewick.queries import inputs
from candlewick.schema import BAR_KEY, CANDIDATE_FEATURES, FOLD_KEY
from candlewick.session import pin


def _load_numbered_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = build_training_rows(inputs.bars(spark, data_dir)).select(*BAR_KEY, "label")
    return samples.number_samples(labels).where(F.col("n_samples") >= MIN_SAMPLES)


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete, labelled rows used for feature selection and training.

    Drops from the feature table each symbol's first 49 bars, its last bar, and bars where constant
    prices leave a feature undefined. Labels are computed before any row is dropped.
    """
    return build_training_rows(inputs.bars(spark, data_dir)).rows()


def min_samples_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which symbols have enough training rows, and count dropped bars by reason.

    The warm-up, unlabelled, undefined-feature and sample counts sum to the total bar count. A
    symbol with no constant-price periods needs 550 bars to pass.
    """
    symbols = inputs.feed(spark, data_dir).select("symbol").distinct()
    return samples.check_min_samples(inputs.bars(spark, data_dir), symbols)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training row counts and balanced class weights per symbol and label.

    The positive class is rare, so an unweighted model would learn never to predict it. Labels that
    do not occur are omitted.
    """
    return samples.class_weights(training_table(spark, data_dir), ["symbol"])


def walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounds and label counts of each trainable symbol's five expanding-window folds.

    Each fold validates on a sixth of the rows and trains on all earlier rows, which avoids
    look-ahead bias. The last fold ends at the latest row.
    """
    return WalkForward().describe(_load_numbered_labels(spark, data_dir))


def fold_sample_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fold's training rows with class-balanced sample weights.

    A bar appears once per fold that trains on it. A fold's weights sum to its training row count
    and depend only on its training rows.
    """
    splitter = WalkForward()
    training_rows = splitter.training(
        pin(_load_numbered_labels(spark, data_dir)), splitter.folds
    )
    return samples.with_sample_weights(training_rows, FOLD_KEY).select(
        *FOLD_KEY, "ts", "label", "weight"
    )


def mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each candidate feature's mutual information with the label, per trainable symbol.

    The 23 candidates are the five OHLCV columns and the 18 derived features. Scores are in nats and
    estimated from three nearest neighbours; 0 means that no dependence was found.
    """
    scores = inputs.experiment(spark, data_dir, keep_samples=False).feature_scores()
    return scores.select("symbol", "feature", "n_rows", "score")


def select_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each trainable symbol's top 20 features and return the stored feature lists.

    `feature_rank` defines the model's input order: descending score, with ties broken by name.
    Saving overwrites only these symbols' lists. Published models continue to use the list they were
    fitted with.
    """
    store = inputs.get_model_store(spark)
    store.features.save(
        inputs.experiment(spark, data_dir, keep_samples=False).selection
    )
    return store.features.read()


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training row's feature vector, in its symbol's feature order.

    `feature_values` holds the unscaled values in the same order as `feature_names`.
    """
    matrix = inputs.experiment(spark, data_dir, keep_samples=False).matrix
    return matrix.select(*BAR_KEY, "label", "feature_names", "feature_values")


def fold_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidate features within each training fold and report selection stability.

    Only a fold's training rows are scored, so validation labels cannot leak into its selection.
    `n_folds_selected` counts the symbol's folds that would select the feature.
    """
    scores = inputs.experiment(
        spark, data_dir, keep_samples=False
    ).fold_feature_scores()
    scores = scores.select(*FOLD_KEY, "feature", "n_train", "score")
    return selection.selection_stability(selection.rank_features(scores, FOLD_KEY))


def fold_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the validation rows outside the training range, per fold and candidate feature.

    Trees cannot extrapolate, so they cannot distinguish values beyond that range. Price levels such
    as `close` and `sma_50` often drift entirely out of range and become uninformative.
    """
    experiment = inputs.experiment(spark, data_dir)
    return experiment.walk.drift(experiment.samples, CANDIDATE_FEATURES)
