"""Batch scoring of rows that have a `feature_values` column.

Models are never collected or broadcast. Each group's rows are hash-partitioned into blocks of
bounded size, and the group's models are replicated to each block through a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlewick.functions.arithmetic import ceil_div
from candlewick.models.specs import GradientBoosting
from candlewick.models.tables import decode_trees, read_inputs
from candlewick.models.trees import leaf_values, logistic
from candlewick.operators.information import FoldSizesFn
from candlewick.operators.partitioning import (
    replicate,
    partition_count_for_cores,
    round_robin_partition_id,
    partition_count_for_rows,
)
from candlewick.operators.skew import Lookup
from candlewick.schema import FOLD_KEY, MEMBER_COLUMNS
from candlewick.session import TASK_ROWS

# Scoring a row costs far more than sorting it, so a task's row limit is split into this many blocks.
BLOCKS_PER_TASK_LIMIT = 10

# Each block needs a copy of the models, so beyond this many blocks per core the block size grows
# instead, up to the task row limit.
BLOCKS_PER_CORE = 8

Models = dict[str, np.ndarray]


def predict(
    df: DataFrame, models: DataFrame, keys: Sequence[str] = FOLD_KEY
) -> DataFrame:
    """Replace `feature_values` with each model's probability of a rise, or null if it is missing."""

    def score(block: pa.Table, fitted_models: Models) -> pa.Table:
        inputs = read_inputs(block)
        for name, column in MEMBER_COLUMNS.items():
            proba = (
                _predict_probability(name, fitted_models[name], inputs)
                if name in fitted_models
                else None
            )
            block = block.append_column(
                column, pa.nulls(len(block)) if proba is None else [proba]
            )
        return block

    score_ddl = ", ".join(f"{column} double" for column in MEMBER_COLUMNS.values())
    passthrough_cols = [name for name in df.columns if name != "feature_values"]
    return apply_models(df, models, keys, score, passthrough_cols, score_ddl)


def _predict_probability(
    model: str, trees: np.ndarray, inputs: np.ndarray
) -> np.ndarray:
    leaf_sums = np.concatenate(
        [values.sum(axis=0) for _, values in leaf_values(trees, inputs)]
    )
    return (
        logistic(leaf_sums)
        if model == GradientBoosting.name
        else leaf_sums / len(trees)
    )


def apply_models(
    df: DataFrame,
    models: DataFrame,
    keys: Sequence[str],
    score: Callable[[pa.Table, Models], pa.Table],
    passthrough_cols: Sequence[str],
    score_ddl: str,
    fold_sizes: FoldSizesFn | None = None,
) -> DataFrame:
    """Run `score` on every block of rows that has matching models. `df` is scanned twice.

    The result has the `passthrough_cols` of `df` plus the columns in the DDL string `score_ddl`.

    If `fold_sizes` is given, nested folds share one copy of the rows, which need `sample_no` and
    `n_samples`. Each fold's models then score its training rows, which are tagged with that `fold`.
    """
    schema = StructType(
        [*df.select(*passthrough_cols).schema, *StructType.fromDDL(score_ddl)]
    ).toNullable()
    spark = df.sparkSession
    group_sizes = Lookup(df.groupBy(*keys).agg(F.count("*").alias("_n_rows")), keys)
    max_group_rows, total_rows = (
        n or 0
        for n in group_sizes.facts.agg(F.max("_n_rows"), F.sum("_n_rows")).first()
    )
    row_limit = TASK_ROWS.of(spark)
    target_blocks = BLOCKS_PER_CORE * spark.sparkContext.defaultParallelism
    block_rows = max(
        min(total_rows // target_blocks, row_limit),
        row_limit // BLOCKS_PER_TASK_LIMIT,
        1,
    )
    n_blocks = ceil_div(F.col("_n_rows"), block_rows)
    row_hash = F.xxhash64(*(name for name in df.columns if name != "feature_values"))
    # Trees compare in single precision, so downcast to reduce the shuffle size.
    values = F.col("feature_values").cast("array<float>")
    block_cols = {"_block": F.pmod(row_hash, n_blocks), "feature_values": values}
    blocks = group_sizes.join(df).withColumns(block_cols).drop("_n_rows")
    models_with_counts = group_sizes.join(models).withColumn("_n_blocks", n_blocks)
    replicated_models = replicate(
        models_with_counts,
        keys,
        "_n_blocks",
        "_block",
        -(-max_group_rows // block_rows),
    )
    arrow_schema = to_arrow_schema(schema)

    def score_block(block: pa.Table, block_models: pa.Table) -> pa.Table:
        if not (len(block) and len(block_models)):
            return arrow_schema.empty_table()
        groups = (
            _split_by_fold(block, block_models, fold_sizes)
            if fold_sizes
            else [(block, block_models)]
        )
        scored = (
            score(group_rows, _decode_models(group_models))
            for group_rows, group_models in groups
        )
        results = [
            table.select(arrow_schema.names).cast(arrow_schema) for table in scored
        ]
        return pa.concat_tables(results or [arrow_schema.empty_table()])

    # Unlike a join, a cogroup does not coerce its keys to a common type.
    key_casts = {key: F.col(key).cast(df.schema[key].dataType) for key in keys}
    n_partitions = max(
        partition_count_for_cores(spark, per_core=3),
        partition_count_for_rows(spark, total_rows),
    )
    left, right = (
        side.withColumns(key_casts)
        .withColumn("_task", round_robin_partition_id(keys, "_block", n_partitions))
        .repartitionById(n_partitions, "_task")
        .groupBy("_task", *keys, "_block")
        for side in (blocks, replicated_models)
    )
    return left.cogroup(right).applyInArrow(score_block, schema)


def _decode_models(models: pa.Table) -> Models:
    return {model["model"]: decode_trees(model) for model in models.to_pylist()}


def _split_by_fold(
    block: pa.Table, models: pa.Table, sizes: FoldSizesFn
) -> Iterator[tuple[pa.Table, ...]]:
    """Yield the training rows and models of each fold, skipping folds that lack either."""
    for fold, n_train in sizes(block["n_samples"][0].as_py()).items():
        train_rows = block.filter(pc.less(block["sample_no"], n_train))
        fold_models = models.filter(pc.equal(models["fold"], fold))
        if len(train_rows) and len(fold_models):
            yield train_rows.append_column(
                "fold", pa.repeat(fold, len(train_rows))
            ), fold_models
