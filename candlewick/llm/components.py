"""Connected components of a graph of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators.skew import Lookup, join_lookup
from candlewick.session import ConfigurableLimit, pin

MAX_EDGES_PER_TASK = ConfigurableLimit("spark.candlewick.taskLinks", 2_000_000)
"""Maximum edges processed in one task. Larger graphs are contracted across the cluster first."""


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component. Nodes are numbered from 0."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def label_components(edges: DataFrame, _level: int = 0) -> DataFrame:
    """Return each connected `node` with a `label`, the representative node of its component.

    `edges` has the long columns `node` and `other`. Until the edges fit in one task, each node is
    contracted into its lowest-hash neighbour, which removes a constant fraction of the nodes per
    round. Skew from high-degree nodes is handled by partial aggregation and salted joins.
    """
    edges = pin(edges.select("node", "other").where("node != other"))
    if edges.count() <= MAX_EDGES_PER_TASK.of(edges.sparkSession):
        return edges.repartition(1).mapInArrow(
            _label_components_local, "node long, label long"
        )

    endpoints = F.array("node", "other")
    incident_edges = edges.select(
        F.explode(endpoints).alias("node"), endpoints.alias("ends")
    )
    parent = F.min_by("neighbour", F.xxhash64(F.lit(_level), "neighbour")).alias(
        "parent"
    )
    parents = (
        incident_edges.select("node", F.explode("ends").alias("neighbour"))
        .groupBy("node")
        .agg(parent, F.count_if(F.col("neighbour") != F.col("node")).alias("degree"))
    )
    lookup = Lookup(parents, ["node"], size="degree")
    swapped = lookup.join(edges).selectExpr(
        "other AS node", "node AS other", "parent AS opposite"
    )
    contracted = (
        lookup.join(swapped)
        .select(F.least("parent", "opposite"), F.greatest("parent", "opposite"))
        .toDF("node", "other")
        .distinct()
    )
    parent_labels = label_components(contracted, _level + 1).toDF("parent", "label")
    labelled = join_lookup(lookup.facts, parent_labels, ["parent"], "left")
    return labelled.select("node", F.coalesce("label", "parent").alias("label"))


def _label_components_local(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = [np.column_stack([batch["node"], batch["other"]]) for batch in batches]
    if edges:
        nodes, endpoints = np.unique(np.concatenate(edges), return_inverse=True)
        roots = find_component_roots(len(nodes), endpoints[:, 0], endpoints[:, 1])
        yield pa.record_batch({"node": nodes, "label": nodes[roots]})


def with_node_ids(members: DataFrame) -> DataFrame:
    """Add `node`, the smallest `row` number among the members with the same `digest`.

    Also adds `n_alike`, the number of those members. `row` must be unique.
    """
    duplicates = (
        members.groupBy("digest")
        .agg(F.min("row").alias("node"), F.count("*").alias("n_alike"))
        .where("n_alike > 1")
    )
    defaults = {
        "node": F.coalesce("node", "row"),
        "n_alike": F.coalesce("n_alike", F.lit(1)),
    }
    return (
        Lookup(duplicates, ["digest"], size="n_alike")
        .join(members, "left")
        .withColumns(defaults)
    )


def with_components(members: DataFrame, edges: DataFrame, id_column: str) -> DataFrame:
    """Add `component_id`, the smallest id in the component of a member's `node`, and `kept`.

    `kept` is true for one member per component: the one with that id, with ties broken by the
    smallest `row_key`. Null ids sort last.
    """
    joined = join_lookup(members, label_components(edges), ["node"], "left")
    labelled = joined.withColumn("label", F.coalesce("label", "node"))
    canonical = F.min(F.struct(F.col(id_column).isNull(), id_column, "row_key"))
    components = labelled.groupBy("label").agg(
        canonical[id_column].alias("kept_id"),
        canonical.row_key.alias("kept_key"),
        F.count("*").alias("n_members"),
    )
    canonical_lookup = Lookup(
        components.where("n_members > 1"), ["label"], size="n_members"
    )
    return canonical_lookup.join(labelled, "left").select(
        *members.columns,
        F.coalesce("kept_id", id_column).alias("component_id"),
        (F.coalesce("kept_key", "row_key") == F.col("row_key")).alias("kept"),
    )
