"""Factory functions for the learners that train a model's trees."""

from __future__ import annotations

from candlewick.models.boosting import BoostingLearner, DistributedBoostingLearner
from candlewick.models.forest import ExtraTreesLearner, RandomForestLearner
from candlewick.models.specs import GradientBoosting, ModelSpec, RandomForest
from candlewick.models.splits import SHARD_ROWS, FitMetadata, Learner

# Target number of (tree, row) pairs per forest learner in one task. Determines trees per learner.
PAIRS_PER_LEARNER = 1 << 18


def make_learners(
    spec: ModelSpec,
    metadata: FitMetadata,
    rows_in_memory: int,
    part: int = 0,
    n_parts: int = 1,
) -> list[Learner]:
    """Create a model's learners for a task that processes `rows_in_memory` rows at a time.

    Forest trees are independent, so the learners may cover just one of `n_parts` evenly sized parts.
    Boosted trees are trained sequentially and always use a single learner.
    """
    if isinstance(spec, GradientBoosting):
        return [BoostingLearner(spec, metadata)]
    learner_cls = (
        RandomForestLearner if isinstance(spec, RandomForest) else ExtraTreesLearner
    )
    tree_ids = range(
        spec.n_trees * part // n_parts, spec.n_trees * (part + 1) // n_parts
    )
    batch_size = max(PAIRS_PER_LEARNER // rows_in_memory, 1)
    return [
        learner_cls(spec, metadata, tree_ids[i : i + batch_size])
        for i in range(0, len(tree_ids), batch_size)
    ]


def make_distributed_learners(spec: ModelSpec, metadata: FitMetadata) -> list[Learner]:
    """Create the learners for a model whose training rows are distributed across the cluster."""
    if isinstance(spec, GradientBoosting):
        return [DistributedBoostingLearner(spec, metadata)]
    return make_learners(spec, metadata, SHARD_ROWS)


def count_required_passes(spec: ModelSpec) -> int:
    """Return the number of passes needed for every distributed learner of `spec` to finish."""
    if isinstance(spec, GradientBoosting):
        return spec.n_trees * spec.max_depth
    return spec.max_depth if isinstance(spec, RandomForest) else 2 * spec.max_depth
