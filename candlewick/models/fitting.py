"""Train models for every symbol and fold in a single job.

MLlib fits one model per call, each costing hundreds of Spark jobs, and does not support extremely
randomised trees. This module distributes the fits through a shuffle instead. Fits known to be small
enough for a task are trained locally within it, with the trees of larger ones split across several
tasks. Fits above that limit stay distributed across the cluster and are trained by `sharded`. Both
paths produce identical trees.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from candlewick.functions.arithmetic import ceil_div
from candlewick.models import sharded
from candlewick.models.bins import compute_fit_metadata
from candlewick.models.boosting import BoostingLearner
from candlewick.models.learners import make_learners
from candlewick.models.specs import ENSEMBLE, GradientBoosting, ModelSpec
from candlewick.models.splits import SHARD_ROWS, Learner, Shard, take_first_rows
from candlewick.models.tables import (
    MODEL_PART_SCHEMA,
    encode_trees,
    pack_rows,
    unpack_shards,
)
from candlewick.models.trees import strip_splits
from candlewick.operators.partitioning import spread_largest_first
from candlewick.operators.skew import join_lookup, union_all
from candlewick.schema import FOLD_KEY
from candlewick.session import FIT_ROWS

# Forests get one task per this many rows. The count is capped because each task needs its own copy.
ROWS_PER_PART = 25_000
MAX_PARTS = 16

# Split each core's share of the job into at most this many parts, enough to keep all cores busy.
PARTS_PER_CORE = 32

# Min and max tasks per core per size class. Within that range, tasks get about `ROWS_PER_TASK` rows.
TASKS_PER_CORE = (6, 32)
ROWS_PER_TASK = 200_000

# A distributed forest needs a few passes and a booster hundreds, so forests switch to distributed
# training at a row limit that is lower by this factor.
FOREST_LIMIT_DIVISOR = 4

# Maximum leaves per stage across a batch of boosters, which bounds the size of their summaries.
SHARED_LEAVES = 128

# NumPy ufunc buffer size. If it exceeds a node's cut count, NumPy copies the node's value per cut.
BUFFER_CELLS = 512


class FitPlan(NamedTuple):
    """Defines the fits to train for each group of rows. The first of the group `keys` is `symbol`.

    `each` builds an array of (`fold`, `n_train`) from the keys. Each fit uses the rows with
    `sample_no` below its `n_train`, so nested folds share one copy of the data.

    `inputs` optionally maps each `symbol` and `fold` to the `positions` of the feature values that
    the fit uses. This lets folds share rows even when they use different features.
    """

    keys: Sequence[str]
    each: Column
    inputs: DataFrame | None = None

    def own_rows(self, df: DataFrame, threshold: int) -> DataFrame:
        """Return a separate copy of the training rows for each fit with over `threshold` rows."""
        exploded_df = df.select(
            "symbol", F.inline(self.each), *df.drop(*self.keys).columns
        )
        train_df = exploded_df.where(f"sample_no < n_train AND n_train > {threshold}")
        if self.inputs is None:
            return train_df
        values = F.expr("transform(positions, i -> feature_values[i])")
        return join_lookup(train_df, self.inputs, FOLD_KEY).withColumn(
            "feature_values", values
        )[train_df.columns]

    def with_inputs(self, packed_df: DataFrame) -> DataFrame:
        """Add an `inputs` array of (`fold`, `positions`) per symbol, if features vary by fold."""
        if self.inputs is None:
            return packed_df
        fold_inputs = F.collect_list(F.struct("fold", "positions")).alias("inputs")
        return join_lookup(
            packed_df, self.inputs.groupBy("symbol").agg(fold_inputs), ["symbol"]
        )

    def measure(self, groups_df: DataFrame) -> tuple[int, int]:
        """Return the maximum and total `n_train`, given one row per distinct key."""
        sizes_df = groups_df.select(F.inline(self.each)).agg(
            F.max("n_train"), F.sum("n_train")
        )
        max_rows, total_rows = sizes_df.first()
        return max_rows or 0, total_rows or 0


class _ModelFamily(NamedTuple):
    """A model family (forests or boosters) and its row limit for training within a task."""

    name: str
    specs: Sequence[ModelSpec]
    task_rows: int

    def fits_in_task(self, fits: FitPlan) -> Column:
        limit = self.task_rows if self.specs else 0
        return F.filter(fits.each, lambda fit: fit.n_train <= limit)


def fit_models(
    df: DataFrame,
    specs: Sequence[ModelSpec] = ENSEMBLE,
    fits: FitPlan | None = None,
    most_rows: int | None = None,
    total_rows: int | None = None,
    for_scoring: bool = True,
    compressed_folds: Sequence[int] = (),
) -> DataFrame:
    """Train the models and return one row per `symbol`, `fold` and spec.

    `df` must contain the keys of `fits`, a zero-based `sample_no`, `label` and `feature_values`, and
    may be read more than once. If `fits` is omitted, each (`symbol`, `fold`, `n_train`) has its own
    rows. `most_rows` and `total_rows` are the maximum and total `n_train`, computed if not provided.
    If `for_scoring` is false, the training task may drop the splits from its models.

    Trees have a fixed size regardless of how many nodes are used, so models in `compressed_folds`
    are compressed in the training task and stay compressed until `decode_trees`.
    """
    fits = fits or FitPlan([*FOLD_KEY, "n_train"], F.array(F.struct("fold", "n_train")))
    df = df.selectExpr(
        *fits.keys, "sample_no", "label", "CAST(feature_values AS array<float>)"
    )
    if most_rows is None or total_rows is None:
        most_rows, total_rows = fits.measure(df.select(*fits.keys).distinct())
    limit = FIT_ROWS.of(df.sparkSession)
    boosters = [spec for spec in specs if isinstance(spec, GradientBoosting)]
    families = (
        _ModelFamily(
            "forests",
            [s for s in specs if s not in boosters],
            limit // FOREST_LIMIT_DIVISOR,
        ),
        _ModelFamily("boosters", boosters, limit),
    )
    sharded_dfs = (
        sharded.fit(fits.own_rows(df, task_rows), family_specs)
        for _, family_specs, task_rows in families
        if family_specs and most_rows > task_rows
    )
    in_task_df = _fit_in_tasks(
        df, fits, families, total_rows, for_scoring, compressed_folds
    )
    model_parts_df = union_all(in_task_df, *sharded_dfs)

    sorted_trees = F.sort_array(F.collect_list(F.struct("first_tree", "trees")))[
        "trees"
    ]
    return model_parts_df.groupBy(*FOLD_KEY, "model", "depth", "n_features").agg(
        F.sum("n_trees").cast("int").alias("n_trees"),
        F.aggregate(sorted_trees, F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
            "trees"
        ),
    )


def _fit_in_tasks(
    df: DataFrame,
    fits: FitPlan,
    families: Sequence[_ModelFamily],
    total_rows: int,
    for_scoring: bool,
    compressed_folds: Sequence[int],
) -> DataFrame:
    def fit_part(group: pa.Table) -> pa.Table:
        (part,) = group.drop_columns("rows").slice(0, 1).to_pylist()
        shards = unpack_shards(group)
        positions = {fit["fold"]: fit["positions"] for fit in part.get("inputs", ())}

        def get_fit_shards(fit: dict[str, Any]) -> list[Shard]:
            return take_first_rows(
                shards, fit["n_train"], positions.get(fit["fold"], slice(None))
            )

        model_parts = []
        for name, specs, _ in families:
            for spec in specs:
                trained = train_part(
                    spec, map(get_fit_shards, part[name]), part["part"], part["n_parts"]
                )
                for fit, (first_tree, trees) in zip(part[name], trained):
                    output_trees = trees if for_scoring else strip_splits(trees)
                    encoded = encode_trees(
                        spec.name, output_trees, fit["fold"] in compressed_folds
                    )
                    model_parts.append(
                        part | fit | encoded | {"first_tree": first_tree}
                    )
        return pa.Table.from_pylist(model_parts, MODEL_PART_SCHEMA)

    in_task_fits = {family.name: family.fits_in_task(fits) for family in families}
    train_df = df.where(
        F.col("sample_no") < F.array_max(F.concat(*in_task_fits.values()).n_train)
    )
    packed_df = fits.with_inputs(pack_rows(train_df, fits.keys)).withColumns(
        in_task_fits
    )
    rows_per_core = total_rows // df.sparkSession.sparkContext.defaultParallelism
    parts_df = _replicate_to_parts(
        packed_df, max(rows_per_core // PARTS_PER_CORE, ROWS_PER_PART)
    )
    tasks_per_core = int(np.clip(rows_per_core // ROWS_PER_TASK, *TASKS_PER_CORE))
    groups = spread_largest_first(parts_df, "work", fits.keys, "part", tasks_per_core)
    return groups.applyInArrow(fit_part, from_arrow_schema(MODEL_PART_SCHEMA))


def _replicate_to_parts(packed_df: DataFrame, rows_per_part: int) -> DataFrame:
    """Replicate the rows to each `part`, along with its assigned `forests` and `boosters` fits.

    Each forest's trees are split across `n_parts` parts, one per `rows_per_part` of forest work.
    A booster cannot be split. It is assigned to one of those parts or, if it has more than
    `rows_per_part` rows, to a dedicated part that receives only the rows for that fit.
    """

    def array_sum(counts: Column) -> Column:
        return F.aggregate(counts, F.expr("0L"), lambda acc, x: acc + x)

    def is_assigned_booster(fit: Column, i: Column) -> Column:
        return part == F.when(fit.n_train > rows_per_part, n_parts + i).otherwise(
            i % n_parts
        )

    part, n_parts = F.col("part"), F.col("n_parts")
    sizes = F.concat("forests", "boosters").n_train
    n_forest_parts = F.least(
        ceil_div(array_sum(F.col("forests").n_train), rows_per_part), F.lit(MAX_PARTS)
    )
    last_part = F.when(
        F.col("work") > rows_per_part, n_parts + F.size("boosters") - 1
    ).otherwise(0)
    assigned_fits = {
        "forests": F.filter("forests", lambda _: part < n_parts),
        "boosters": F.filter("boosters", is_assigned_booster),
    }
    return (
        packed_df.withColumn("work", array_sum(F.array_distinct(sizes)))
        .withColumn("n_parts", F.greatest(n_forest_parts, F.lit(1)))
        .withColumn("part", F.explode(F.sequence(F.lit(0), last_part)))
        .withColumns(assigned_fits)
        .where(F.col("first_sample_no") < F.array_max(sizes))
    )


def train_part(
    spec: ModelSpec, fits: Iterable[Sequence[Shard]], part: int, n_parts: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Train one part, yielding (first tree index, trees) for each fit. A part may have no trees."""
    if isinstance(spec, GradientBoosting):
        for batch in _batch_small_fits(spec, fits):
            yield from ((0, trees) for trees in _train_boosters(spec, batch))
        return
    for shards in fits:
        metadata = compute_fit_metadata(shards, spec.n_bins)
        if learners := make_learners(spec, metadata, _n_rows(shards), part, n_parts):
            prepared = [learners[0].prepare(shard) for shard in shards]
            trees = np.concatenate(
                [run_learner(learner, prepared) for learner in learners]
            )
            yield learners[0].first_tree, trees


def _batch_small_fits(
    spec: GradientBoosting, fits: Iterable[Sequence[Shard]]
) -> Iterator[list[Sequence[Shard]]]:
    """Batch consecutive fits up to one shard's worth of rows. A larger fit gets its own batch."""
    batch: list[Sequence[Shard]] = []
    for shards in fits:
        is_full = len(batch) >= SHARED_LEAVES >> spec.max_depth
        if batch and (is_full or sum(map(_n_rows, [*batch, shards])) > SHARD_ROWS):
            yield batch
            batch = []
        batch.append(shards)
    if batch:
        yield batch


def _train_boosters(
    spec: GradientBoosting, fits: Sequence[Sequence[Shard]]
) -> list[np.ndarray]:
    metadata = [compute_fit_metadata(shards, spec.n_bins) for shards in fits]
    binned = [
        shard.binned(meta.edges)
        for meta, shards in zip(metadata, fits)
        for shard in shards
    ]
    prepared = [Shard.joined(binned)] if len(fits) > 1 else binned
    return np.split(run_learner(BoostingLearner(spec, *metadata), prepared), len(fits))


def _n_rows(shards: Sequence[Shard]) -> int:
    return sum(len(shard.labels) for shard in shards)


def run_learner(learner: Learner, shards: Sequence[Shard]) -> np.ndarray:
    """Run a learner to completion on prepared, in-memory shards."""
    shard_states = [learner.visit(shard) for shard in shards]
    # Exiting `np.errstate` restores the previous buffer size.
    with np.errstate():
        np.setbufsize(BUFFER_CELLS)
        while not learner.finished:
            learner.learn(reduce(learner.merge, map(learner.measure, shard_states)))
    return learner.result()
