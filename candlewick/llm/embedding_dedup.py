"""Near-duplicate detection for embeddings within each label.

Identical vectors are collapsed into one weighted node. Large labels are partitioned into cells and
large cells into blocks. Each task searches a tile (one block or a pair of blocks) and returns a
match count and a component root per vector. Pairs are never emitted, so a dense cluster adds
computation but no extra rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.arithmetic import ceil_div
from candlewick.llm.batches import lists_to_matrix
from candlewick.llm.components import (
    find_component_roots,
    with_components,
    with_node_ids,
)
from candlewick.llm.projections import CollisionSearch, normalize_rows
from candlewick.llm.rows import store
from candlewick.operators.partitioning import partition_count_for_cores
from candlewick.operators.skew import Lookup, join_lookup
from candlewick.session import ConfigurableLimit, pin

MAX_BLOCK_VECTORS = ConfigurableLimit("spark.candlewick.blockVectors", 4_096)
"""Approximate number of vectors per search block."""

_CELL_KEY = ["group", "n_cuts", "division", "cell"]
_TILE_KEY = [*_CELL_KEY, "block", "other_block"]
_MATCH_SCHEMA = "node long, other long, n_found long"


def find_embedding_duplicates(
    embeddings: DataFrame, search: CollisionSearch = CollisionSearch()
) -> DataFrame:
    """Match rows with the same `label` whose `embedding` values meet the search's cosine threshold.

    Returns one row per vector with `vec_id`, `n_links` (number of direct matches), `component_id`
    (smallest id in its connected component) and `kept`. Matches are verified in double precision.

    A vector has no matches if its label is null, or if it is null, empty, all zeros or contains a
    null or non-finite value. Vectors of different lengths never match. Duplicate rows count as one
    vector. A row with a null id is kept only if all ids in its component are null, and only one row
    is kept when ids tie. Other columns are ignored, and empty input returns an empty result.
    """
    vectors = _with_digests(embeddings)
    distinct = vectors.select("vec_id", "row_key", "digest").distinct()
    numbered = pin(distinct.withColumn("row", F.monotonically_increasing_id()))
    members = pin(with_node_ids(numbered))
    nodes = store(
        vectors.where("is_usable")
        .dropDuplicates(["digest"])
        .join(members.where("row = node").select("digest", "node", "n_alike"), "digest")
        .select(
            "node", "n_alike", "label", F.size("embedding").alias("n_dims"), "embedding"
        ),
        "vectors",
    )
    matches = pin(
        _assign_tiles(nodes, search)
        .repartition(
            partition_count_for_cores(embeddings.sparkSession, per_core=4), *_TILE_KEY
        )
        .groupBy(*_TILE_KEY)
        .applyInArrow(lambda tile: _search_tile(tile, search), _MATCH_SCHEMA)
    )
    match_counts = matches.groupBy("node").agg(F.sum("n_found").alias("n_found"))
    n_links = F.coalesce("n_found", F.lit(0)) + F.col("n_alike") - 1
    counted = join_lookup(members, match_counts, ["node"], "left").withColumn(
        "n_links", n_links
    )
    clustered = with_components(
        counted, matches.select("node", "other").distinct(), "vec_id"
    )
    return clustered.select("vec_id", "n_links", "component_id", "kept")


def _with_digests(embeddings: DataFrame) -> DataFrame:
    """Add `is_usable`, `row_key` and a 128-bit `digest` shared by identical usable vectors."""
    is_usable = (
        F.col("label").isNotNull()
        & F.forall("embedding", lambda value: F.abs(value) < float("inf"))
        & F.exists("embedding", lambda value: value != 0)
    )
    hashes = (F.hex(F.xxhash64(F.lit(seed), "label", "embedding")) for seed in (0, 1))
    digest = F.concat_ws(":", *hashes)
    return (
        embeddings.select(F.col("vec_id").cast("long"), "label", "embedding")
        .withColumns({"is_usable": is_usable, "digest": digest})
        .withColumn("row_key", F.concat_ws(":", "vec_id", "digest", "is_usable"))
        .withColumn("digest", F.expr("if(is_usable, digest, row_key)"))
    )


def _assign_tiles(nodes: DataFrame, search: CollisionSearch) -> DataFrame:
    """Replicate each node to every tile it belongs to. Embeddings are joined in last."""
    block_rows = MAX_BLOCK_VECTORS.of(nodes.sparkSession)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes = np.column_stack([batch["n_vectors"], batch["n_dims"]])
            for shape in np.unique(shapes, axis=0):
                rows = batch.filter((shapes == shape).all(axis=1))
                unit_vecs = normalize_rows(lists_to_matrix(rows["embedding"]))
                n_cuts, n_divisions = search.layout(int(shape[0]), block_rows)
                for division in range(n_divisions):
                    layout = [np.full(len(rows), value) for value in (n_cuts, division)]
                    columns = [
                        rows["group"],
                        *layout,
                        search.cells(unit_vecs, n_cuts, division),
                    ]
                    yield pa.record_batch(
                        [*columns, rows["node"]], names=[*_CELL_KEY, "node"]
                    )

    groups = nodes.groupBy("label", "n_dims").agg(
        F.min("node").alias("group"), F.count("*").alias("n_vectors")
    )
    assignments = pin(
        join_lookup(
            nodes, groups.where("n_vectors > 1"), ["label", "n_dims"]
        ).mapInArrow(
            assign_cells, ", ".join(f"{name} long" for name in [*_CELL_KEY, "node"])
        )
    )
    cell_sizes = assignments.groupBy(*_CELL_KEY).count().where("count > 1")
    n_blocks = ceil_div(F.col("count"), block_rows)
    return (
        Lookup(cell_sizes, _CELL_KEY, size="count")
        .join(assignments)
        .join(nodes.select("node", "n_alike", "embedding"), "node")
        .withColumn("own", F.pmod(F.xxhash64("node"), n_blocks))
        .withColumn("partner", F.explode(F.sequence(F.expr("0L"), n_blocks - 1)))
        .withColumn("block", F.least("own", "partner"))
        .withColumn("other_block", F.greatest("own", "partner"))
        .select(*_TILE_KEY, "own", "node", "n_alike", "embedding")
    )


def _search_tile(tile: pa.Table, search: CollisionSearch) -> pa.Table:
    """Return each matched node in the tile with its component root and weighted match count."""
    _, n_cuts, division, _, block, other_block = (
        tile[name][0].as_py() for name in _TILE_KEY
    )
    unit_vecs = normalize_rows(lists_to_matrix(tile["embedding"].combine_chunks()))
    nodes, weights, block_ids = (
        tile[name].to_numpy() for name in ("node", "n_alike", "own")
    )
    queries = np.flatnonzero(block_ids == block)
    targets = np.flatnonzero(block_ids == other_block)
    previous_cells = [
        search.cells(unit_vecs, n_cuts, previous) for previous in range(division)
    ]

    match_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    pairs = search.close_pairs(
        unit_vecs[queries], None if block == other_block else unit_vecs[targets]
    )
    for left, right in pairs:
        left, right = queries[left], targets[right]
        # Count a pair only in the first division where both vectors share a cell.
        for cells in previous_cells:
            cells_differ = cells[left] != cells[right]
            left = left[cells_differ]
            right = right[cells_differ]
        np.add.at(match_counts, left, weights[right])
        np.add.at(match_counts, right, weights[left])
        roots = find_component_roots(len(nodes), roots[left], roots[right])[roots]
    return pa.table(
        {"node": nodes, "other": nodes[roots], "n_found": match_counts}
    ).filter(match_counts > 0)
