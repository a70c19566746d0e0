"""Connect matching group members without materialising pairs or sending a large group to one task.

A group that fits in one tile is flood-filled in one task. Larger groups are hash-partitioned into
blocks, with one pivot member replicated to every block. Members connected to the pivot are resolved
(`settled`) and need not be compared with each other, so a large group of near-duplicates takes
linear time. Only the unresolved members are then compared with every other block, tile by tile, so
no connection is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.arithmetic import ceil_div
from candlewick.llm.batches import (
    split_ranges_by_size,
    group_start_mask,
    align_batches_to_groups,
)
from candlewick.operators.partitioning import partition_count_for_cores
from candlewick.operators.skew import Lookup, join_lookup
from candlewick.session import pin

MatchFn = Callable[[np.ndarray, np.ndarray], np.ndarray]
"""Takes two arrays of row indices and returns a boolean mask of the matching pairs."""

_TILE_KEY = ("group", "block", "other_block")


def find_edges_within_groups(
    members: DataFrame,
    payload: DataFrame,
    matcher: Callable[[pa.RecordBatch], MatchFn],
    block_weight: int,
) -> DataFrame:
    """Return edges (`node`, `other`) with the same components as all within-group matching pairs.

    `members` has distinct rows with the long columns `group`, `node` and `weight`, and is read
    twice. `payload` has one row per `node` with the columns required by `matcher`. `block_weight`
    is the approximate total weight per block.
    """
    group_stats = members.groupBy("group").agg(
        F.count("*").alias("n_members"),
        _n_blocks(F.lit(True), block_weight).alias("n_blocks"),
        F.min_by("node", F.xxhash64("node")).alias("pivot"),
    )
    all_blocks = F.sequence(F.expr("0L"), F.col("n_blocks") - 1)
    pivot_blocks = F.when(F.col("node") == F.col("pivot"), all_blocks)
    tiles = (
        Lookup(group_stats.where("n_members > 1"), ["group"], size="n_members")
        .join(members)
        .withColumn(
            "block",
            F.explode(pivot_blocks.otherwise(F.array(_assign_block("n_blocks")))),
        )
        .withColumns(
            {"other_block": F.col("block"), "settled": F.col("node") == F.col("pivot")}
        )
    )
    labelled = pin(_label_tile_components(tiles, payload, matcher, block_weight))
    edges = labelled.select("node", "other")
    large_group_members = labelled.where("n_blocks > 1 AND node != pivot")
    if large_group_members.where("NOT settled").count():
        unresolved_tiles = _build_unresolved_tiles(large_group_members, block_weight)
        relabelled = _label_tile_components(
            unresolved_tiles, payload, matcher, block_weight
        )
        edges = edges.union(relabelled.select("node", "other"))
    return edges.where("node != other").distinct()


def _n_blocks(condition: Column, block_weight: int) -> Column:
    total_weight = F.sum(F.when(condition, F.col("weight")).otherwise(0))
    return F.least(ceil_div(total_weight, block_weight), F.count_if(condition))


def _assign_block(n_blocks_column: str) -> Column:
    return F.pmod(F.xxhash64("group", "node"), F.col(n_blocks_column))


def _build_unresolved_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Reassign blocks, unresolved members first, and pair every block with each unresolved one."""
    is_resolved = F.col("settled")
    block_counts = members.groupBy("group").agg(
        _n_blocks(~is_resolved, block_weight).alias("n_open"),
        _n_blocks(is_resolved, block_weight).alias("n_settled"),
    )
    resolved_block = F.when(is_resolved, F.col("n_open") + _assign_block("n_settled"))
    n_partners = F.col("n_open") + F.when(is_resolved, 0).otherwise(F.col("n_settled"))
    return (
        join_lookup(members, block_counts.where("n_open > 0"), ["group"])
        .repartition(
            partition_count_for_cores(members.sparkSession, per_core=2), "node"
        )
        .withColumn("own", resolved_block.otherwise(_assign_block("n_open")))
        .withColumn("partner", F.explode(F.sequence(F.expr("0L"), n_partners - 1)))
        .withColumn("block", F.least("own", "partner"))
        .withColumn("other_block", F.greatest("own", "partner"))
    )


def _label_tile_components(
    tiles: DataFrame,
    payload: DataFrame,
    matcher: Callable[[pa.RecordBatch], MatchFn],
    block_weight: int,
) -> DataFrame:
    """Label each tile member with its component root, `other` (the pivot for resolved members)."""
    passthrough_columns = ["group", "node", "weight", "n_blocks", "pivot"]

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batch_tiles(batches, 4 * block_weight):
            tile_ids = np.cumsum(group_start_mask(batch, _TILE_KEY))
            nodes = batch["node"].to_numpy()
            pivots = batch["pivot"].to_numpy()
            is_resolved = np.array(batch["settled"])
            roots = _propagate_roots(
                tile_ids,
                np.where(is_resolved, pivots, nodes),
                is_resolved,
                matcher(batch),
            )
            columns = {name: batch[name] for name in passthrough_columns}
            yield pa.record_batch(
                columns | {"other": roots, "settled": roots == pivots}
            )

    schema = (
        ", ".join(f"{name} long" for name in [*passthrough_columns, "other"])
        + ", settled boolean"
    )
    return (
        tiles.select(*passthrough_columns, "block", "other_block", "settled")
        .join(payload, "node")
        .repartition(
            partition_count_for_cores(tiles.sparkSession, per_core=2), *_TILE_KEY
        )
        .sortWithinPartitions(*_TILE_KEY, "node")
        .mapInArrow(label_partition, schema)
    )


def _batch_tiles(
    batches: Iterator[pa.RecordBatch], batch_weight: int
) -> Iterator[pa.RecordBatch]:
    for batch in align_batches_to_groups(batches, _TILE_KEY):
        starts = np.flatnonzero(group_start_mask(batch, _TILE_KEY))
        bounds = np.append(starts, len(batch))
        for start, stop in split_ranges_by_size(
            np.add.reduceat(batch["weight"].to_numpy(), starts), batch_weight
        ):
            yield batch[bounds[start] : bounds[stop]]


def _propagate_roots(
    tile_ids: np.ndarray, roots: np.ndarray, visited: np.ndarray, match_fn: MatchFn
) -> np.ndarray:
    """Propagate component roots along matches, vectorised across tiles.

    Each step picks one pending member per tile, preferring a visited one, and compares it with the
    tile's unvisited members. Members that are already connected are therefore never compared.
    """
    pending = np.arange(len(tile_ids))
    while len(pending):
        pending = pending[
            np.argsort(2 * tile_ids[pending] + ~visited[pending], stable=True)
        ]
        is_probe = np.diff(tile_ids[pending], prepend=-1) != 0
        visited[pending[is_probe]] = True
        probes = pending[is_probe][np.cumsum(is_probe) - 1]
        is_unvisited = ~visited[pending]
        probes = probes[is_unvisited]
        targets = pending[is_unvisited]
        is_match = match_fn(probes, targets)
        roots[targets[is_match]], visited[targets[is_match]] = (
            roots[probes[is_match]],
            True,
        )
        has_unvisited = np.zeros(tile_ids[-1] + 1, bool)
        has_unvisited[tile_ids[targets[~is_match]]] = True
        pending = pending[~is_probe & has_unvisited[tile_ids[pending]]]
    return roots
