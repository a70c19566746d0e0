"""Diagnostics for fitted models that do not require a separate validation set.

`training_df` holds the training rows of each fit. If `fold_sizes` is given, it holds each sample
only once, along with its symbol's `n_samples`, and the nested folds share that copy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.scores import NEUTRAL_THRESHOLD, predict_label
from candlewick.models import draws
from candlewick.models.scoring import Models, apply_models
from candlewick.models.specs import Forest, GradientBoosting, ModelSpec
from candlewick.models.tables import decode_trees, read_inputs
from candlewick.models.trees import leaf_values
from candlewick.operators.information import FoldSizesFn
from candlewick.schema import FOLD_KEY

_FOLD_LABEL_KEY = [*FOLD_KEY, "label"]


def out_of_bag_accuracy(
    training_df: DataFrame,
    models_df: DataFrame,
    spec: Forest,
    fold_sizes: FoldSizesFn | None = None,
) -> DataFrame:
    """Compute a forest's in-sample and out-of-bag (OOB) accuracy for each fit.

    `n_scored` counts the rows that are out-of-bag for at least one tree.
    """

    def score(block: pa.Table, models: Models) -> pa.Table:
        trees = models[spec.name]
        sample_nos = block["sample_no"].to_numpy()
        p_all, oob_sum, n_oob = np.empty((3, len(block)))
        for batch, values in leaf_values(trees, read_inputs(block)):
            counts = draws.bootstrap_counts(
                spec.seed, np.arange(len(trees)), sample_nos[batch]
            )
            p_all[batch] = values.mean(axis=0)
            oob_sum[batch] = (values * (counts == 0)).sum(axis=0)
            n_oob[batch] = (counts == 0).sum(axis=0)
        p_oob = pa.array(oob_sum / np.maximum(n_oob, 1), mask=n_oob == 0)
        return block.append_column("p", [p_all]).append_column("p_unseen", p_oob)

    def accuracy(prob_col: str) -> Column:
        return F.avg(
            (predict_label(F.col(prob_col), NEUTRAL_THRESHOLD) == F.col("label")).cast(
                "int"
            )
        )

    return (
        _score_training_rows(
            training_df, models_df, spec, score, "p double, p_unseen double", fold_sizes
        )
        .groupBy(*FOLD_KEY)
        .agg(
            F.count("*").alias("n_samples"),
            F.count("p_unseen").alias("n_scored"),
            accuracy("p_unseen").alias("oob_accuracy"),
            accuracy("p").alias("in_sample_accuracy"),
        )
    )


def holdout_losses(
    training_df: DataFrame,
    models_df: DataFrame,
    spec: GradientBoosting,
    fold_sizes: FoldSizesFn | None = None,
) -> DataFrame:
    """Compute class-weighted deviance per fit and `stage` on rows outside the stage's subsample.

    Single-class fits have no stages and produce no rows.
    """

    def score(block: pa.Table, models: Models) -> pa.Table:
        trees = models[spec.name]
        stages = np.arange(spec.n_trees)
        labels = block["label"].to_numpy()
        sample_nos = block["sample_no"].to_numpy()
        counts, losses = np.zeros((2, 2, len(stages)))
        for batch, values in leaf_values(trees, read_inputs(block)):
            deviance = 2 * np.logaddexp(
                0, values.cumsum(axis=0) * (1 - 2 * labels[batch])
            )
            is_holdout = ~draws.in_subsample(
                spec.seed, stages, sample_nos[batch], spec.subsample
            )
            for label in (0, 1):
                mask = is_holdout & (labels[batch] == label)
                counts[label] += mask.sum(axis=1)
                losses[label] += np.rint(deviance * mask * 1e9).sum(axis=1)
        key = {name: pa.repeat(block[name][0], counts.size) for name in FOLD_KEY}
        columns = {
            "label": np.repeat([0, 1], len(stages)),
            "stage": np.tile(stages + 1, 2),
        }
        columns["n_rows"] = np.bincount(labels, minlength=2).repeat(len(stages))
        return pa.table(
            {**key, **columns, "n_left_out": counts.ravel(), "nanos": losses.ravel()}
        )

    score_schema = "stage int, n_rows bigint, n_left_out bigint, nanos double"
    weight = F.col("n_samples") / (2 * F.col("n_rows"))
    # Losses are fixed-point values in units of 1e-9, so the sum is independent of aggregation order.
    loss = F.sum(F.col("nanos").cast("decimal(28)")).cast("double") / 1e9
    return (
        _score_training_rows(
            training_df, models_df, spec, score, score_schema, fold_sizes
        )
        .groupBy(*_FOLD_LABEL_KEY, "stage")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_rows", "n_left_out")),
            loss.alias("loss"),
        )
        .withColumn(
            "n_samples", F.sum("n_rows").over(Window.partitionBy(*FOLD_KEY, "stage"))
        )
        .where("n_rows > 0 AND n_rows < n_samples")
        .groupBy(*FOLD_KEY, "stage", "n_samples")
        .agg(
            F.sum("n_left_out").alias("n_left_out"),
            (F.sum(weight * F.col("loss")) / F.sum(weight * F.col("n_left_out"))).alias(
                "holdout_loss"
            ),
        )
        .withColumn("is_final", F.col("stage") == spec.n_trees)
    )


def importances(models_df: DataFrame, feature_lists_df: DataFrame) -> DataFrame:
    """Compute each `feature`'s normalised impurity decrease, averaged over trees that have a split.

    `feature_lists_df` holds the input feature names, as from `selection.collect_feature_lists`.
    """

    def compute_importances(model: dict) -> np.ndarray:
        decrease = decode_trees(model)["decrease"].astype(np.float64)
        nonzero_decrease = decrease[decrease.any(axis=1)]
        total = (nonzero_decrease / nonzero_decrease.sum(axis=1, keepdims=True)).sum(
            axis=0
        )
        return total / max(len(nonzero_decrease), 1)

    def add_importances(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = [compute_importances(model) for model in batch.to_dict("records")]
            yield batch[[*FOLD_KEY, "model"]].assign(importance=values)

    join_keys = [name for name in feature_lists_df.columns if name != "feature_names"]
    schema = "symbol string, fold int, model string, importance array<double>"
    return (
        models_df.mapInPandas(add_importances, schema)
        .join(feature_lists_df.withColumnRenamed("feature_names", "feature"), join_keys)
        .select(*FOLD_KEY, "model", F.inline(F.arrays_zip("feature", "importance")))
    )


def _score_training_rows(
    training_df: DataFrame,
    models_df: DataFrame,
    spec: ModelSpec,
    score_fn: Callable[[pa.Table, Models], pa.Table],
    score_schema: str,
    fold_sizes: FoldSizesFn | None,
) -> DataFrame:
    spec_models_df = models_df.where(F.col("model") == spec.name)
    if fold_sizes:
        keep_cols = ["symbol", "label"]
        df = training_df.select(*keep_cols, "sample_no", "n_samples", "feature_values")
        return apply_models(
            df,
            spec_models_df,
            ["symbol"],
            score_fn,
            keep_cols,
            f"fold int, {score_schema}",
            fold_sizes,
        )
    df = training_df.select(*_FOLD_LABEL_KEY, "sample_no", "feature_values")
    return apply_models(
        df, spec_models_df, FOLD_KEY, score_fn, _FOLD_LABEL_KEY, score_schema
    )
