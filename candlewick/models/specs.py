"""The ensemble's models and their hyperparameters. All three use balanced class weights."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import ClassVar

# Trees are stored as complete binary trees, so their size doubles with every level.
MAX_DEPTH = 12

# Each bin index is stored in one byte.
MAX_BINS = 256


class _TreeParams:
    """Hyperparameters shared by all models, with range validation."""

    name: ClassVar[str]
    n_trees: int
    max_depth: int
    min_rows_leaf: int
    n_bins: int

    def __post_init__(self) -> None:
        if min(self.n_trees, self.min_rows_leaf) < 1:
            raise ValueError(
                f"{self.name} needs at least one tree and one row per leaf"
            )
        if not 1 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(
                f"The max_depth of {self.name} must lie between 1 and {MAX_DEPTH}"
            )
        if not 2 <= self.n_bins <= MAX_BINS:
            raise ValueError(
                f"The n_bins of {self.name} must lie between 2 and {MAX_BINS}"
            )
        for param in ("feature_share", "learning_rate", "subsample"):
            if not 0 < getattr(self, param, 1) <= 1:
                raise ValueError(
                    f"The {param} of {self.name} must be above 0 and at most 1"
                )


@dataclass(frozen=True)
class RandomForest(_TreeParams):
    """Bootstrapped trees that pick the best Gini split over `n_bins` quantiles of a feature subset.

    Class weights are balanced over the training set and, if `balance_each_tree` is set, again within
    each tree's bootstrap sample. Balancing twice strongly favours the minority class.
    """

    name: ClassVar[str] = "random_forest"
    n_trees: int = 300
    max_depth: int = 8
    min_rows_split: int = 50
    min_rows_leaf: int = 20
    balance_each_tree: bool = True
    n_bins: int = 64
    seed: int = 42

    def features_per_split(self, n_features: int) -> int:
        return max(math.isqrt(n_features), 1)


@dataclass(frozen=True)
class ExtraTrees(_TreeParams):
    """Bootstrapped trees with one random threshold per feature (Geurts, Ernst and Wehenkel, 2006)."""

    name: ClassVar[str] = "extra_trees"
    # Thresholds are sampled from the range of raw values, so the minimum bin count is sufficient.
    n_bins: ClassVar[int] = 2
    n_trees: int = 200
    max_depth: int = 6
    min_rows_split: int = 40
    min_rows_leaf: int = 15
    feature_share: float = 0.5
    balance_each_tree: bool = False
    seed: int = 43

    def features_per_split(self, n_features: int) -> int:
        return max(int(self.feature_share * n_features), 1)


@dataclass(frozen=True)
class GradientBoosting(_TreeParams):
    """Stochastic gradient boosting with logistic loss (Friedman, 2002), one tree per stage.

    Split thresholds are chosen from `n_bins` quantiles of each feature.
    """

    name: ClassVar[str] = "gradient_boost"
    n_trees: int = 150
    max_depth: int = 3
    min_rows_split: int = 50
    min_rows_leaf: int = 20
    learning_rate: float = 0.05
    subsample: float = 0.8
    n_bins: int = 64
    seed: int = 44


Forest = RandomForest | ExtraTrees
ModelSpec = Forest | GradientBoosting

ENSEMBLE: tuple[ModelSpec, ...] = (RandomForest(), ExtraTrees(), GradientBoosting())
