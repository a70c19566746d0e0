"""Distributed tree training for fits that are too large for one task.

Rows are packed into blocks that stay cached on the executors. Learners are serialized as rows of a
second, small DataFrame. Each pass joins the learners to the blocks of their fit, computes a summary
per block, merges the summaries by tree aggregation, and updates every learner once. All large fits
share the same passes, one per tree level, and several passes run as one Spark job. Nothing is
collected to the driver. Blocks and learners are checkpointed periodically, so losing an executor
means recomputing a few passes at most.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import batched, chain
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.cloudpickle import dumps, loads
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from candlewick.functions.arithmetic import div
from candlewick.models.bins import QuantileSearch
from candlewick.models.learners import make_distributed_learners, count_required_passes
from candlewick.models.specs import ModelSpec
from candlewick.models.splits import Learner
from candlewick.models.tables import (
    MODEL_PART_SCHEMA,
    encode_trees,
    pack_rows,
    unpack_shards,
)
from candlewick.operators.partitioning import replicate, round_robin_partition_id
from candlewick.operators.skew import union_all
from candlewick.schema import FOLD_KEY
from candlewick.session import FIT_ROWS, configured, pin

log = logging.getLogger(__name__)

# The block size is the per-task row limit divided by this value.
BLOCKS_PER_TASK_LIMIT = 8

# Number of summaries that one task merges.
MERGE_FAN_IN = 32

# Number of passes between learner checkpoints.
PASSES_PER_CHECKPOINT = 5

# Number of passes between updates of the blocks' margins with a booster's completed trees.
PASSES_PER_REFRESH = 75

# Data sizes are known and identical in every pass. Adaptive query execution would add a job per
# shuffle, and whole-stage code generation would take longer than the pass itself.
_PASS_SETTINGS = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.codegen.wholeStage": False,
}

_FOLD_FIELDS = {"symbol": pa.string(), "fold": pa.int32()}
_FIT_FIELDS = _FOLD_FIELDS | {"n_blocks": pa.int64()}
_BLOCK_FIELDS = {"block": pa.int64(), "shards": pa.binary()}
_NEW_BLOCK_SCHEMA = pa.schema(
    _FOLD_FIELDS | {"n_train": pa.int64(), "n_features": pa.int32()} | _BLOCK_FIELDS
)
_BLOCK_SCHEMA = pa.schema(_FIT_FIELDS | _BLOCK_FIELDS)
_LEARNER_SCHEMA = pa.schema(
    _FIT_FIELDS | {"learner": pa.binary(), "finished": pa.bool_()}
)
_SUMMARY_SCHEMA = pa.schema(
    _FIT_FIELDS
    | {
        "first_tree": pa.int32(),
        "block": pa.int64(),
        "summary": pa.binary(),
        "learner": pa.binary(),
    }
)

_BLOCK_KEY = [*FOLD_KEY, "block"]
_LEARNER_KEY = [*FOLD_KEY, "first_tree"]

Record = dict[str, Any]


def fit(df: DataFrame, specs: Sequence[ModelSpec]) -> DataFrame:
    """Train every model for the fits in `df` and return the model parts; see `fitting.fit_models`."""
    block_rows = max(FIT_ROWS.of(df.sparkSession) // BLOCKS_PER_TASK_LIMIT, 1)
    df_with_block = df.withColumn("block", div(F.col("sample_no"), block_rows))
    blocks = pin(
        pack_rows(df_with_block, [*_BLOCK_KEY, "n_train"])
        .groupBy(*_BLOCK_KEY)
        .applyInArrow(_assemble_block, from_arrow_schema(_NEW_BLOCK_SCHEMA))
    )
    blocks_by_fit = blocks.groupBy(*FOLD_KEY, "n_train", "n_features")
    fits = pin(blocks_by_fit.agg(F.count("*").alias("n_blocks")))
    layout = _BlockLayout(
        *fits.agg(F.count("*"), F.sum("n_blocks"), F.max("n_blocks")).first()
    )
    log.info("%d large fits are spread over %d blocks", layout.n_fits, layout.n_blocks)
    with configured(df.sparkSession, _PASS_SETTINGS):
        return union_all(
            *(_train_distributed(spec, blocks, fits, layout) for spec in specs)
        )


@dataclass(frozen=True)
class _BlockLayout:
    """Partitioning with about one block per partition. `widest` is the maximum block count per fit."""

    n_fits: int
    n_blocks: int
    widest: int

    def place(self, df: DataFrame) -> DataFrame:
        """Repartition `df` so that each row is co-located with its block."""
        partition_id = round_robin_partition_id(FOLD_KEY, "block", self.n_blocks)
        return df.withColumn("task", partition_id).repartitionById(
            self.n_blocks, "task"
        )

    @contextmanager
    def cached(self, blocks: DataFrame) -> Iterator[DataFrame]:
        """Partition and cache the blocks, so that a pass shuffles only learners and summaries."""
        partitioned_blocks = self.place(blocks).persist()
        try:
            partitioned_blocks.count()
            yield partitioned_blocks
        finally:
            partitioned_blocks.unpersist()

    def visits(self, partitioned_blocks: DataFrame, learners: DataFrame) -> DataFrame:
        """Join each block to its fit's `learners`. Finished learners are joined to block 0 only."""
        learners_with_counts = learners.selectExpr(
            "*", "if(finished, 1, n_blocks) AS n_visits"
        )
        replicated_learners = replicate(
            learners_with_counts, FOLD_KEY, "n_visits", "block", self.widest
        )
        join_keys = ["task", *_BLOCK_KEY]
        learners_by_block = (
            self.place(replicated_learners)
            .groupBy(*join_keys, "n_blocks")
            .agg(F.collect_list("learner").alias("learners"))
        )
        return partitioned_blocks.select(*join_keys, "shards").join(
            learners_by_block.hint("shuffle_hash"), join_keys
        )


def _train_distributed(
    spec: ModelSpec, blocks: DataFrame, fits: DataFrame, layout: _BlockLayout
) -> DataFrame:
    def init_quantile_search(record: Record) -> Iterator[Record]:
        yield record | _serialize_learner(
            QuantileSearch(record["n_train"], record["n_features"], spec.n_bins)
        )

    def init_learners(search: Record) -> Iterator[Record]:
        for learner in make_distributed_learners(
            spec, loads(search["learner"]).result()
        ):
            yield search | _serialize_learner(learner)

    def build_model_part(record: Record) -> Iterator[Record]:
        learner: Learner = loads(record["learner"])
        trees = encode_trees(spec.name, learner.result())
        yield record | trees | {"first_tree": learner.first_tree}

    searches = pin(_map_records(fits, init_quantile_search, _LEARNER_SCHEMA))
    searches = _run_passes(blocks, searches, QuantileSearch.N_PASSES, layout)
    learners = pin(_map_records(searches, init_learners, _LEARNER_SCHEMA))
    n_passes = count_required_passes(spec)
    for pass_batch in batched(range(n_passes), PASSES_PER_REFRESH):
        log.info("Growing %s: %d of %d passes done", spec.name, pass_batch[0], n_passes)
        blocks_with_learners = layout.visits(layout.place(blocks), learners)
        blocks = pin(_map_records(blocks_with_learners, _prepare_block, _BLOCK_SCHEMA))
        learners = _run_passes(blocks, learners, len(pass_batch), layout)
    return _map_records(learners, build_model_part, MODEL_PART_SCHEMA)


def _run_passes(
    blocks: DataFrame, learners: DataFrame, count: int, layout: _BlockLayout
) -> DataFrame:
    n_learners = learners.count()
    with layout.cached(blocks) as partitioned_blocks:
        for pass_batch in batched(range(count), PASSES_PER_CHECKPOINT):
            for _ in pass_batch:
                learners = _run_pass(partitioned_blocks, learners, n_learners, layout)
            learners = pin(learners)
    return learners


def _run_pass(
    partitioned_blocks: DataFrame,
    learners: DataFrame,
    n_learners: int,
    layout: _BlockLayout,
) -> DataFrame:
    def repartition_and_group(
        df: DataFrame, keys: Sequence[str], groups_per_learner: int
    ) -> GroupedData:
        n_partitions = min(n_learners * groups_per_learner, layout.n_blocks)
        return df.repartition(n_partitions, *keys).groupBy(*keys)

    summaries = _map_records(
        layout.visits(partitioned_blocks, learners), _summarize_block, _SUMMARY_SCHEMA
    )
    n_unmerged = layout.widest
    while n_unmerged > MERGE_FAN_IN:
        n_unmerged = -(-n_unmerged // MERGE_FAN_IN)
        rekeyed_summaries = summaries.withColumn(
            "block", div(F.col("block"), MERGE_FAN_IN)
        )
        groups = repartition_and_group(
            rekeyed_summaries, [*_LEARNER_KEY, "block"], n_unmerged
        )
        summaries = _reduce_records(groups, _merge_summary_records, _SUMMARY_SCHEMA)
    return _reduce_records(
        repartition_and_group(summaries, _LEARNER_KEY, 1),
        _update_learner,
        _LEARNER_SCHEMA,
    )


def _assemble_block(group: pa.Table) -> pa.Table:
    (block,) = group.drop_columns("rows").slice(0, 1).to_pylist()
    return pa.Table.from_pylist(
        [block | {"shards": dumps(unpack_shards(group))}], _NEW_BLOCK_SCHEMA
    )


def _prepare_block(visit: Record) -> Iterator[Record]:
    learner: Learner = loads(visit["learners"][0])
    yield visit | {
        "shards": dumps([learner.prepare(shard) for shard in loads(visit["shards"])])
    }


def _summarize_block(visit: Record) -> Iterator[Record]:
    """Yield a summary record per learner. Block 0 also emits the learner, to avoid a later join."""
    shards = loads(visit["shards"])
    for serialized in visit["learners"]:
        learner: Learner = loads(serialized)
        result = {
            "first_tree": learner.first_tree,
            "learner": None if visit["block"] else serialized,
        }
        if not learner.finished:
            shard_summaries = (
                learner.measure(learner.visit(shard)) for shard in shards
            )
            result["summary"] = _pack_summary(
                learner.merge, reduce(learner.merge, shard_summaries)
            )
        yield visit | result


def _merge_summary_records(summaries: list[Record]) -> Record:
    base_record = max(summaries, key=lambda row: row["learner"] is not None)
    if len(summaries) == 1:
        return base_record
    return base_record | {"summary": _pack_summary(*_reduce_summaries(summaries))}


def _update_learner(summaries: list[Record]) -> Record:
    (learner,) = (loads(row["learner"]) for row in summaries if row["learner"])
    if not learner.finished:
        _, summary = _reduce_summaries(summaries)
        learner.learn(summary)
    return summaries[0] | _serialize_learner(learner)


def _serialize_learner(learner: Learner) -> Record:
    return {"learner": dumps(learner), "finished": learner.finished}


def _pack_summary(merge_fn: np.ufunc, summary: np.ndarray) -> bytes:
    """Serialize a summary. Additive ones hold integers and are cast to the smallest type that fits."""
    if merge_fn is np.add:
        summary = summary.astype(np.min_scalar_type(int(summary.max())))
    return dumps((merge_fn, summary))


def _reduce_summaries(summaries: list[Record]) -> tuple[np.ufunc, np.ndarray]:
    (merge_fn, *_), (first, *rest) = zip(*(loads(row["summary"]) for row in summaries))
    return merge_fn, reduce(merge_fn, rest, first.astype(np.float64))


def _map_records(
    df: DataFrame, map_fn: Callable[[Record], Iterable[Record]], schema: pa.Schema
) -> DataFrame:
    """Flat-map `map_fn` over rows that are each a large unit of work. Drop fields not in `schema`."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for result in chain.from_iterable(map(map_fn, batch.to_pylist())):
                yield pa.RecordBatch.from_pylist([result], schema)

    return df.mapInArrow(map_batches, from_arrow_schema(schema))


def _reduce_records(
    groups: GroupedData, reduce_fn: Callable[[list[Record]], Record], schema: pa.Schema
) -> DataFrame:
    def reduce_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_pylist([reduce_fn(group.to_pylist())], schema)

    return groups.applyInArrow(reduce_group, from_arrow_schema(schema))
