"""The modelling pipeline for one set of bars: select features, fit, validate and refit."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.models import diagnostics, scoring
from candlewick.models.fitting import FitPlan, fit_models
from candlewick.models.specs import ENSEMBLE, GradientBoosting, ModelSpec, RandomForest
from candlewick.operators import reports, roc
from candlewick.operators.features import build_training_rows
from candlewick.operators.indicators import RISE_THRESHOLD
from candlewick.operators.information import (
    mutual_information,
    prefix_mutual_information,
)
from candlewick.operators.samples import (
    MIN_SAMPLES,
    WalkForward,
    class_weights,
    sample_series,
    summarize_samples,
)
from candlewick.operators.selection import (
    N_FEATURES,
    collect_feature_lists,
    feature_positions,
    get_top_features,
    with_feature_values,
)
from candlewick.operators.series import Series
from candlewick.operators.skew import union_all
from candlewick.operators.thresholds import (
    TRADING_FEE,
    carry_forward_thresholds,
    with_blend,
    with_prediction,
)
from candlewick.plans.reporting import write_reports
from candlewick.schema import CANDIDATE_FEATURES, FOLD_KEY
from candlewick.session import pin, step
from candlewick.storage.exports import export_parquet
from candlewick.storage.model_store import TrainingArtifacts

N_IMPORTANCES = 10


@dataclass(frozen=True)
class TrainingSettings:
    """Configuration for a training run."""

    rise_threshold: float = RISE_THRESHOLD
    min_samples: int = MIN_SAMPLES
    n_features: int = N_FEATURES
    walk: WalkForward = WalkForward()
    models: Sequence[ModelSpec] = ENSEMBLE
    fee: float = TRADING_FEE

    def __post_init__(self) -> None:
        if not 1 <= self.n_features <= len(CANDIDATE_FEATURES):
            raise ValueError(
                f"n_features must lie between 1 and {len(CANDIDATE_FEATURES)}"
            )
        if not 1 <= self.walk.n_folds < self.min_samples:
            raise ValueError(
                "There must be at least one fold, and more samples than folds"
            )


DEFAULT_SETTINGS = TrainingSettings()


class LeakFreeFolds(NamedTuple):
    """Each fold's `feature_names`, `scored` validation rows and carried-forward `thresholds`."""

    features: DataFrame
    scored: DataFrame
    thresholds: DataFrame

    def signals(self) -> DataFrame:
        """Return the scored rows with the previous fold's `threshold` and resulting `prediction`."""
        carried_thresholds = self.thresholds.withColumnRenamed(
            "carried_threshold", "threshold"
        )
        return with_prediction(self.scored, carried_thresholds)


class Experiment:
    """Trains and evaluates models for the symbols in `bars` that have enough samples.

    Shared steps are computed lazily and cached. The samples take about ten times the space of the
    bars. A job that reads them only once or twice can disable `keep_samples`; samples of short
    series are then recomputed on each use.
    """

    def __init__(
        self,
        bars: Series,
        settings: TrainingSettings = DEFAULT_SETTINGS,
        keep_samples: bool = True,
    ) -> None:
        self.settings, self.walk = settings, settings.walk
        self._spark = bars.spark
        with step(self._spark, "Preparing samples"):
            numbered = sample_series(build_training_rows(bars, settings.rise_threshold))
            # Row numbering has already materialized the long series.
            self._numbered = numbered.pin_short() if keep_samples else numbered
        self._has_enough = F.col("n_samples") >= settings.min_samples
        self._trainable = self._numbered.where(self._has_enough)
        self.samples = self._trainable.rows()

    @cached_property
    def summary(self) -> DataFrame:
        """Summary statistics for every symbol with at least one sample."""
        return pin(summarize_samples(self._numbered.rows()))

    @property
    def symbols(self) -> DataFrame:
        """The `summary` rows of trainable symbols. Sample counts are read from this small table."""
        return self.summary.where(self._has_enough)

    @cached_property
    def most_samples(self) -> int:
        """The maximum sample count among trainable symbols, or 0 if there are none."""
        return self.symbols.agg(F.max("n_samples")).first()[0] or 0

    def fold_sizes(self) -> DataFrame:
        """Return `n_train` and `n_val` for every trainable symbol and fold."""
        return self.walk.sizes(self.symbols)

    def feature_scores(self) -> DataFrame:
        """Compute each feature's mutual information with the label over all of a symbol's samples."""
        scores = self._information([self.walk.refit])
        return scores.drop("fold").withColumnRenamed("n_train", "n_samples")

    def fold_feature_scores(self) -> DataFrame:
        """Compute mutual information on each fold's training rows only, to avoid label leakage."""
        return self._information(self.walk.folds)

    def _information(self, folds: Sequence[int]) -> DataFrame:
        """Compute mutual information for `folds`. Only the values of long series are shuffled."""
        short_df = self._trainable.short
        long_df = self._trainable.long
        sizes = self.walk.training_sizes(folds)
        if short_df is not None:
            short_df = prefix_mutual_information(short_df, CANDIDATE_FEATURES, sizes)
        if long_df is not None:
            scores = mutual_information(
                long_df, ["symbol"], CANDIDATE_FEATURES, "n_samples", sizes=sizes
            )
            long_df = scores.drop("n_samples")
        return union_all(long_df, short_df)

    @cached_property
    def selection(self) -> DataFrame:
        """Each symbol's top features, with `feature_rank`, `score` and `n_samples`."""
        with step(self._spark, "Selecting features"):
            top_features = get_top_features(
                self.feature_scores(), ["symbol"], self.settings.n_features
            )
            return pin(
                top_features.select(
                    "symbol", "feature_rank", "feature", "score", "n_samples"
                )
            )

    @cached_property
    def matrix(self) -> DataFrame:
        """The samples with their symbol's selected `feature_names` and `feature_values`."""
        return with_feature_values(
            self.samples, collect_feature_lists(self.selection, ["symbol"])
        )

    def training(self, folds: Sequence[int]) -> DataFrame:
        return self.walk.training(self.matrix, folds)

    def fit(
        self,
        folds: Sequence[int],
        specs: Sequence[ModelSpec] | None = None,
        for_scoring: bool = True,
    ) -> DataFrame:
        """Fit the models for `folds`; `walk.refit` denotes the fit on all samples.

        With `for_scoring` disabled, models are much smaller but usable only for `importances`.
        Models for the validation folds are never saved and are transferred in compressed form.
        """
        fit_plan = self._fits(folds)
        specs = specs or self.settings.models
        sizes = fit_plan.measure(self.symbols)
        return fit_models(
            self.matrix, specs, fit_plan, *sizes, for_scoring, self.walk.folds
        )

    def _fits(self, folds: Sequence[int]) -> FitPlan:
        return FitPlan(["symbol", "n_samples"], self.walk.fits(folds))

    def validate(
        self, models: DataFrame, folds: Sequence[int] | None = None
    ) -> DataFrame:
        """Score the validation rows of `folds` (all by default) with each fold's own models."""
        validation_df = self.walk.validation(self.matrix)
        return _score_rows(
            validation_df.where(F.col("fold").isin(*(folds or self.walk.folds))), models
        )

    def evaluate(self, scored: DataFrame) -> DataFrame:
        """Compute each fold's metrics, with the threshold tuned on the rows being evaluated."""
        return self.fold_sizes().join(
            reports.evaluate(scored, self.settings.fee), list(FOLD_KEY)
        )

    @cached_property
    def leak_free(self) -> LeakFreeFolds:
        """The folds with features and thresholds that come from earlier rows only."""
        top_features = get_top_features(
            self.fold_feature_scores(), FOLD_KEY, self.settings.n_features
        )
        feature_lists = pin(collect_feature_lists(top_features, FOLD_KEY))
        selected_positions = feature_lists.select(
            *FOLD_KEY, feature_positions().alias("positions")
        )
        fit_plan = self._fits(self.walk.folds)._replace(inputs=selected_positions)
        training_df = self.samples.withColumn(
            "feature_values", F.array(*CANDIDATE_FEATURES)
        )
        models = pin(
            fit_models(
                training_df,
                self.settings.models,
                fit_plan,
                *fit_plan.measure(self.symbols),
            )
        )
        validation_df = with_feature_values(
            self.walk.validation(self.samples), feature_lists
        )
        scored = pin(_score_rows(validation_df, models, "close", "next_return"))
        return LeakFreeFolds(
            feature_lists, scored, carry_forward_thresholds(scored, self.settings.fee)
        )

    def evaluate_without_leaks(self) -> DataFrame:
        """Compute metrics for each of the `leak_free` folds."""
        feature_lists, scored, thresholds = self.leak_free
        accuracy = F.col("carried_accuracy")
        return (
            self.fold_sizes()
            .join(feature_lists, list(FOLD_KEY))
            .join(thresholds, list(FOLD_KEY))
            .join(
                roc.measure(scored, FOLD_KEY).select(*FOLD_KEY, "auc"), list(FOLD_KEY)
            )
            .select(
                *FOLD_KEY,
                "n_train",
                "n_val",
                F.col("feature_names").alias("features"),
                F.col("carried_threshold").alias("threshold"),
                accuracy.alias("accuracy"),
                (accuracy - self.settings.fee).alias("adjusted_accuracy"),
                "auc",
            )
        )

    def train(self, report_dir: str | None = None) -> TrainingArtifacts:
        """Validate every symbol on all folds and refit it. The fits share one Spark job.

        If given, `report_dir` must be a new directory; all fold and model reports are written there.
        """
        with step(self._spark, "Fitting models"):
            models = pin(self.fit([*self.walk.folds, self.walk.refit]))
        with step(self._spark, "Scoring validation rows"):
            scored = pin(self.validate(models))
        if report_dir is None:
            evaluation = pin(reports.evaluate(scored, self.settings.fee))
        else:
            with step(self._spark, "Writing reports"):
                evaluation = write_reports(scored, report_dir, self.settings.fee)
                for name, report in self._model_reports(models, scored):
                    export_parquet(report, f"{report_dir}/{name}")
        return TrainingArtifacts(
            models.where(F.col("fold") == self.walk.refit).drop("fold"),
            self.selection,
            build_run_records(evaluation, self.symbols, self.settings.n_features),
            with_prediction(scored, evaluation),
        )

    def importances(self, models: DataFrame, top_n: int = N_IMPORTANCES) -> DataFrame:
        """Return each model's `top_n` features by importance."""
        importances = diagnostics.importances(
            models, collect_feature_lists(self.selection, ["symbol"])
        )
        return get_top_features(
            importances, [*FOLD_KEY, "model"], top_n, by="importance"
        )

    def _model_reports(
        self, models: DataFrame, scored: DataFrame
    ) -> Iterator[tuple[str, DataFrame]]:
        """Yield (name, report) pairs. The refit appears as an extra fold, evaluated in-sample."""
        in_sample = _score_rows(self.training([self.walk.refit]), models)
        training_df = self.training([*self.walk.folds, self.walk.refit])
        yield "class_balance", class_weights(self.samples, ["symbol"])
        yield "folds", self.walk.describe(self.samples)
        yield "model_scorecard", reports.member_scorecard(scored.unionByName(in_sample))
        yield "top_importances", self.importances(models)
        for spec in self.settings.models:
            if isinstance(spec, RandomForest):
                yield "forest_oob_accuracy", diagnostics.out_of_bag_accuracy(
                    training_df, models, spec
                )
            elif isinstance(spec, GradientBoosting):
                yield "boosting_holdout_loss", diagnostics.holdout_losses(
                    training_df, models, spec
                )


def build_run_records(
    evaluation: DataFrame, summary: DataFrame, n_features: int
) -> DataFrame:
    """Return the fold results, last threshold and sample `summary` of each symbol in both tables."""
    results = reports.summarize_folds(evaluation).select(
        "symbol", "optimal_threshold", "fold_accuracies", "fold_aucs"
    )
    return results.join(summary, "symbol").withColumn("n_features", F.lit(n_features))


def _score_rows(df: DataFrame, models: DataFrame, *passthrough_cols: str) -> DataFrame:
    inputs = df.select(*FOLD_KEY, "ts", "label", *passthrough_cols, "feature_values")
    return with_blend(scoring.predict(inputs, models))
