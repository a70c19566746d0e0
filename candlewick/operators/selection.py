"""Per-symbol feature selection and feature vector assembly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.skew import join_lookup
from candlewick.schema import CANDIDATE_FEATURES

# Number of candidate features selected for each model.
N_FEATURES = 20


def rank_features(
    scores: DataFrame, keys: Sequence[str], by: str = "score"
) -> DataFrame:
    """Add a one-based `feature_rank` in descending order of `by`, breaking ties by name."""
    rank_window = Window.partitionBy(*keys).orderBy(F.desc(by), "feature")
    return scores.withColumn("feature_rank", F.row_number().over(rank_window))


def get_top_features(
    scores: DataFrame, keys: Sequence[str], count: int = N_FEATURES, by: str = "score"
) -> DataFrame:
    return rank_features(scores, keys, by).where(F.col("feature_rank") <= count)


def selection_stability(ranked: DataFrame, count: int = N_FEATURES) -> DataFrame:
    """Flag each fold's top features as `selected` and count the folds that select each feature."""
    n_folds = F.count_if("selected").over(Window.partitionBy("symbol", "feature"))
    flagged = ranked.withColumn("selected", F.col("feature_rank") <= count)
    return flagged.withColumn("n_folds_selected", n_folds.cast("int"))


def collect_feature_lists(selected: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per group with its `feature_names` in rank order."""
    sorted_features = F.sort_array(F.collect_list(F.struct("feature_rank", "feature")))
    return selected.groupBy(*keys).agg(
        sorted_features["feature"].alias("feature_names")
    )


def feature_positions(candidates: Sequence[str] = CANDIDATE_FEATURES) -> Column:
    """Return the zero-based index in `candidates` of each of a row's `feature_names`."""
    candidate_names = F.lit(list(candidates))
    positions = F.transform(
        "feature_names", lambda name: F.array_position(candidate_names, name) - 1
    )
    return positions.cast("array<int>")


def with_feature_values(
    df: DataFrame,
    feature_lists: DataFrame,
    candidates: Sequence[str] = CANDIDATE_FEATURES,
) -> DataFrame:
    """Add the group's `feature_names` and each row's `feature_values` in the same order.

    All other columns of `feature_lists` are join keys. Rows without a matching list are dropped.
    """
    join_keys = [name for name in feature_lists.columns if name != "feature_names"]
    joined = join_lookup(
        df.withColumn("_candidates", F.array(*candidates)),
        feature_lists.withColumn("_positions", feature_positions(candidates)),
        join_keys,
    )
    # Unrolled because Spark would evaluate `transform` in interpreted mode for every element.
    element_exprs = ", ".join(
        f"get(_candidates, get(_positions, {i}))" for i in range(len(candidates))
    )
    values = F.expr(f"slice(array({element_exprs}), 1, size(_positions))")
    return joined.withColumn("feature_values", values).drop("_candidates", "_positions")
