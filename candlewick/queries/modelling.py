"""Queries that fit, validate, save and apply full-size models for every trainable symbol.

Each symbol has its own models and 20 selected features. A model trained on a single class always
predicts that class. All randomness is seeded, so results are reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.models import diagnostics, scoring
from candlewick.models.specs import (
    ExtraTrees,
    GradientBoosting,
    ModelSpec,
    RandomForest,
)
from candlewick.operators import backtest
from candlewick.operators.reports import member_scorecard
from candlewick.operators.series import Series
from candlewick.operators.thresholds import with_prediction
from candlewick.plans.signals import score_features
from candlewick.plans.training import TrainingRun, run_report
from candlewick.queries import inputs
from candlewick.queries.indicators import feature_table
from candlewick.schema import BAR_KEY, FOLD_KEY, MEMBER_COLUMNS
from candlewick.session import output_path, pin
from candlewick.storage.exports import export_parquet

_RUN_SUMMARY_COLUMNS = (
    "symbol",
    "status",
    "n_bars",
    "n_samples",
    "n_features",
    "features",
    "mean_adjusted_accuracy",
    "mean_auc",
    "optimal_threshold",
)


def _score_last_fold(spark: SparkSession, data_dir: str, spec: ModelSpec) -> DataFrame:
    experiment = inputs.experiment(spark, data_dir)
    last_fold = [experiment.walk.n_folds]
    scored = experiment.validate(pin(experiment.fit(last_fold, [spec])), last_fold)
    return scored.select(*BAR_KEY, "label", F.col(MEMBER_COLUMNS[spec.name]).alias("p"))


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return random forest probabilities of a price rise for the last sixth of each symbol's rows.

    Trains 300 bootstrapped trees of depth 8 on all earlier rows. Classes are balanced twice,
    globally and per tree, so the probabilities are biased upward.
    """
    return _score_last_fold(spark, data_dir, RandomForest())


def fit_extra_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return extra-trees probabilities of a price rise for the last validation fold.

    Trains 200 bootstrapped trees of depth 6. Each split evaluates one random threshold for each of
    ten features.
    """
    return _score_last_fold(spark, data_dir, ExtraTrees())


def fit_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gradient boosting probabilities of a price rise for the last validation fold.

    Trains 150 trees of depth 3 with a learning rate of 0.05, each on a new 80% subsample.
    """
    return _score_last_fold(spark, data_dir, GradientBoosting())


def fit_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ensemble member's validation accuracy and ROC AUC per walk-forward fold.

    Each fold's models and class weights use only its training rows. Accuracy is measured at a
    threshold of 0.5.
    """
    experiment = inputs.experiment(spark, data_dir)
    models = pin(experiment.fit(experiment.walk.folds))
    scorecard = member_scorecard(experiment.validate(models))
    return scorecard.join(experiment.fold_sizes(), list(FOLD_KEY)).select(
        *FOLD_KEY, "model", "n_train", "n_val", "accuracy", "auc"
    )


def walk_forward_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-fold metrics for the tuned ensemble and export the row-level predictions.

    Features are selected on all rows and the threshold is tuned on the validation rows. Both leak
    data and inflate the metrics; `leak_free_walk_forward` avoids this.
    """
    experiment = inputs.experiment(spark, data_dir)
    scored = pin(experiment.validate(pin(experiment.fit(experiment.walk.folds))))
    evaluation = pin(experiment.evaluate(scored))
    export_parquet(
        with_prediction(scored, evaluation), output_path(spark, "predictions")
    )
    return evaluation.select(
        *FOLD_KEY,
        "n_train",
        "n_val",
        (F.col("fn") + F.col("tp")).alias("val_positives"),
        "threshold",
        "accuracy",
        "adjusted_accuracy",
        "auc",
    )


def leak_free_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the ensemble without look-ahead bias.

    Each fold selects features on its own training rows and uses the previous fold's threshold.
    The first fold uses a threshold of 0.5.
    """
    return inputs.experiment(spark, data_dir).evaluate_without_leaks()


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the leak-free signals bar by bar and export a per-symbol summary.

    Each signal buys a fixed-size position at the close, sells at the next close and pays a 0.12%
    fee. Returns are summed without compounding and reported with drawdown and buy-and-hold return.
    """
    signals = inputs.experiment(spark, data_dir).leak_free.signals()
    input_cols = (
        *BAR_KEY,
        "fold",
        "p",
        "threshold",
        "prediction",
        "close",
        "next_return",
    )
    backtest_df = backtest.trade(Series.of(signals.select(*input_cols)))
    export_parquet(
        backtest.summarize_trades(backtest_df), output_path(spark, "backtest-summary")
    )
    return_cols = ("next_return", "net_return", "cum_return", "drawdown", "hold_return")
    return backtest_df.select(
        *BAR_KEY, "fold", "p", "threshold", "traded", *return_cols
    )


def final_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the ensemble members on all rows, save them and evaluate the reloaded models.

    The metrics are in-sample. They verify that the saved models work, not how well they generalize.
    """
    experiment = inputs.experiment(spark, data_dir)
    store = inputs.get_model_store(spark)
    store.publish_models(experiment.fit([experiment.walk.refit]), experiment.selection)
    samples = experiment.matrix.select(*BAR_KEY, "label", "feature_values")
    scored = scoring.predict(samples, store.load().models, ["symbol"])
    return member_scorecard(scored, ["symbol"]).select(
        "symbol",
        "model",
        F.col("n_rows").alias("n_samples"),
        "n_positives",
        F.lit(True).alias("in_sample"),
        "accuracy",
        "auc",
    )


def forest_oob_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-bag accuracy of each random forest.

    No holdout set is needed. The gap to `in_sample_accuracy` indicates overfitting.
    """
    experiment = inputs.experiment(spark, data_dir)
    forest = RandomForest()
    refit = [experiment.walk.refit]
    models = pin(experiment.fit(refit, [forest]))
    return diagnostics.out_of_bag_accuracy(
        experiment.training(refit), models, forest
    ).drop("fold")


def boosting_holdout_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each boosting stage's loss on the rows excluded from its subsample.

    The loss is the class-weighted deviance, which is 1.386 at p = 0.5 and should decrease from
    there. Single-class symbols have no stages.
    """
    experiment = inputs.experiment(spark, data_dir)
    booster = GradientBoosting()
    refit = [experiment.walk.refit]
    models = experiment.fit(refit, [booster])
    return diagnostics.holdout_losses(experiment.training(refit), models, booster).drop(
        "fold"
    )


def fold_out_of_bag_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fold's out-of-bag forest accuracy and final-stage boosting holdout loss.

    Both metrics use only training rows. Compare them with `fit_ensemble` to see how performance
    degrades from randomly held-out rows to out-of-time rows. The loss is null if the training rows
    contain a single class.
    """
    experiment = inputs.experiment(spark, data_dir)
    forest = RandomForest()
    booster = GradientBoosting()
    folds = experiment.walk.folds
    models = pin(experiment.fit(folds, [forest, booster]))
    train_df = experiment.training([max(folds)])
    sizes = experiment.walk.training_sizes(folds)
    accuracies = pin(diagnostics.out_of_bag_accuracy(train_df, models, forest, sizes))
    losses = diagnostics.holdout_losses(train_df, models, booster, sizes).where(
        "is_final"
    )
    return accuracies.join(losses.drop("n_samples"), list(FOLD_KEY), "left").selectExpr(
        *FOLD_KEY, "n_samples AS n_train", "oob_accuracy", "holdout_loss"
    )


def top_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most important features of each fold's random forest.

    Importance is a feature's share of a tree's Gini impurity decrease, averaged over all trees.
    The 20 importances sum to 1, or are all 0 if no tree splits.
    """
    experiment = inputs.experiment(spark, data_dir)
    forests = experiment.fit(experiment.walk.folds, [RandomForest()], for_scoring=False)
    top_features = experiment.importances(forests)
    return top_features.select(*FOLD_KEY, "feature_rank", "feature", "importance")


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save each symbol's models, then score its bars with the reloaded models.

    Every bar with complete features is scored, including the latest one, which has no label yet.
    The threshold comes from the symbol's last fold.
    """
    artifacts = inputs.train_and_reload_models(spark, data_dir)
    return score_features(pin(feature_table(spark, data_dir)), artifacts).drop("close")


def exchange_to_models_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training pipeline from candle pages to saved models for every watchlist symbol.

    A symbol with at least 500 training rows is 'trained': features are selected, five folds are
    validated, and the refitted models are saved with their feature list and a run record. Other
    symbols are 'skipped'. Metrics are read back from the saved output. Use
    `plans.training.TrainingRun` to run the same pipeline with a custom output directory.
    """
    run = TrainingRun(inputs.get_model_store(spark))
    report = run.from_pages(
        inputs.requests(spark, data_dir), inputs.pages(spark, data_dir)
    )
    return report.select(*_RUN_SUMMARY_COLUMNS)


def csv_to_models_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training pipeline on CSV exports instead of candle pages.

    Files are read in full, with no bar limit. `status` may also be 'no_file' or 'refused'.
    """
    run = TrainingRun(inputs.get_model_store(spark))
    report = run.from_csv(
        inputs.requests(spark, data_dir), inputs.materialize_csv_files(spark, data_dir)
    )
    return report.select(*_RUN_SUMMARY_COLUMNS)


def training_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on CSV exports and report each symbol's outcome using only the saved output.

    Includes the rejection reason for a refused file, the date range of the bars and, for a trained
    symbol, the date range and positive labels of its training samples.
    """
    run = TrainingRun(inputs.get_model_store(spark))
    run.from_csv(
        inputs.requests(spark, data_dir), inputs.materialize_csv_files(spark, data_dir)
    )
    return run_report(run.store)


def training_run_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training pipeline on candle pages and return the saved predictions.

    Includes every validation row, scored by its own fold's models, so the saved metrics can be
    audited without retraining.
    """
    run = TrainingRun(inputs.get_model_store(spark))
    run.from_pages(inputs.requests(spark, data_dir), inputs.pages(spark, data_dir))
    return run.store.load().predictions
