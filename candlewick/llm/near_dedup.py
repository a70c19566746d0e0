"""Find near-duplicate documents with MinHash LSH and odd sketches.

A single pass over the texts computes each document's band keys and a 64-byte sketch. Documents with
identical shingle sets are collapsed into one node. Nodes that share a band are candidate pairs,
which are filtered by sketch similarity. Only the remaining candidates' texts are reread and
shuffled, once each, to verify the edges within each cluster against the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.batches import (
    lists_to_matrix,
    limit_arrow_batch_size,
    matrix_to_lists,
    slice_batches,
)
from candlewick.llm.components import label_components, with_components, with_node_ids
from candlewick.llm.group_links import MatchFn, find_edges_within_groups
from candlewick.llm.odd_sketch import Sketcher
from candlewick.llm.rows import prepare_join_side, filter_documents, row_key, store
from candlewick.llm.shingles import ShingleSets
from candlewick.llm.text import text_or_empty
from candlewick.operators.skew import Lookup
from candlewick.session import ConfigurableLimit, pin

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8

MAX_BLOCK_SKETCHES = ConfigurableLimit("spark.candlewick.blockSketches", 1_024)
"""Approximate number of sketches per comparison block within an LSH bucket."""

MAX_BLOCK_SHINGLES = ConfigurableLimit("spark.candlewick.blockShingles", 100_000)
"""Approximate number of shingles per comparison block during edge verification."""

# Prune a pair only if its sketch estimate is this many standard errors below the threshold.
_MARGIN = 6

_SIGNATURE_SCHEMA = (
    "doc_id long, row_key string, n_shingles long, digest binary, "
    "bands array<long>, sketch array<long>"
)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
    sketcher: Sketcher = Sketcher(),
) -> DataFrame:
    """Cluster documents whose word shingle sets meet the Jaccard `similarity` threshold.

    Words are split on ASCII whitespace, with A-Z lowercased. Returns one row per document with
    `doc_id`, `n_shingles`, `component_id` (the smallest id in its connected component), `kept`, and
    the `row_key` and `n_rows` required by `filter_documents`. There are no false positive edges.
    False negatives occur with the probability given in `Sketcher`, for any bucket or group size.

    A text shorter than a shingle forms a single shingle, a null or blank text matches nothing, and
    long texts are not truncated. Duplicate rows are reported once. A row with a null id is kept
    only if all ids in its component are null, and only one row is kept when ids tie. Other columns
    are ignored, and empty input produces an empty result.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("long"), row_key(), text_or_empty().alias("text")
    )
    comparator = _ShingleComparator(shingle_words, similarity, sketcher)
    signatures = store(comparator.sign(texts), "signatures")
    documents = signatures.groupBy("doc_id", "row_key", "n_shingles", "digest").agg(
        F.min("row").alias("row"), F.count("*").alias("n_rows")
    )
    members = pin(with_node_ids(pin(documents)))
    representatives = members.where("row = node AND n_shingles > 0").select("node")
    nodes = store(
        signatures.withColumnRenamed("row", "node").join(representatives, "node"),
        "nodes",
    )

    clusters = label_components(_find_candidate_edges(nodes, comparator))
    edges = _find_verified_edges(texts, nodes.join(clusters, "node"), comparator)
    return with_components(members, edges, "doc_id").select(
        "doc_id", "n_shingles", "component_id", "kept", "row_key", "n_rows"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Return the rows kept by `find_near_duplicates`, with all columns unchanged."""
    return filter_documents(docs, find_near_duplicates(docs, shingle_words, similarity))


@dataclass(frozen=True)
class _ShingleComparator:
    """Signature computation and pairwise comparisons that run on executors."""

    shingle_words: int
    similarity: float
    sketcher: Sketcher

    def sign(self, texts: DataFrame) -> DataFrame:
        """Replace each text with its shingle count, digest, bands and sketch, and add a row id."""

        def compute_signatures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                sets = ShingleSets.hashed(batch["text"], self.shingle_words)
                samples = self.sketcher.samples(sets)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "row_key": batch["row_key"],
                        "n_shingles": sets.sizes,
                        "digest": sets.digests(),
                        "bands": matrix_to_lists(self.sketcher.bands(samples)),
                        "sketch": matrix_to_lists(self.sketcher.sketches(samples)),
                    }
                )

        # Empty sets never match, so they must not share a digest.
        digest = F.expr("if(n_shingles > 0, digest, binary(row_key))")
        columns = {"digest": digest, "row": F.monotonically_increasing_id()}
        return texts.mapInArrow(compute_signatures, _SIGNATURE_SCHEMA).withColumns(
            columns
        )

    def by_sketch(self, batch: pa.RecordBatch) -> MatchFn:
        sketches = lists_to_matrix(batch["sketch"])
        estimate = self.sketcher.similarity
        lower_bound = self.similarity - _MARGIN * self.sketcher.standard_error(
            self.similarity
        )
        return (
            lambda left, right: estimate(sketches[left], sketches[right]) >= lower_bound
        )

    def by_full_sets(self, batch: pa.RecordBatch) -> MatchFn:
        sets = ShingleSets.numbered(batch["text"], self.shingle_words)
        sketch_filter = self.by_sketch(batch)
        sizes = sets.sizes
        threshold = Fraction(self.similarity).limit_denominator(10_000)

        def verify_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            is_match = sketch_filter(left, right)
            candidates = np.flatnonzero(is_match)
            n_shared = sets.n_shared(left[candidates], right[candidates])
            n_union = sizes[left[candidates]] + sizes[right[candidates]] - n_shared
            is_match[candidates] = (
                threshold.denominator * n_shared >= threshold.numerator * n_union
            )
            return is_match

        return verify_pairs


def _find_candidate_edges(
    nodes: DataFrame, comparator: _ShingleComparator
) -> DataFrame:
    """Find edges between nodes that share an LSH bucket and have similar sketches."""
    bucketed = nodes.select(F.explode("bands").alias("group"), "node")
    shared_buckets = bucketed.groupBy("group").count().where("count > 1")
    members = pin(
        Lookup(shared_buckets, ["group"], size="count").join(bucketed, "left_semi")
    )
    return find_edges_within_groups(
        members.withColumn("weight", F.expr("1L")),
        nodes.select("node", "sketch"),
        comparator.by_sketch,
        MAX_BLOCK_SKETCHES.of(nodes.sparkSession),
    )


def _find_verified_edges(
    texts: DataFrame, clustered: DataFrame, comparator: _ShingleComparator
) -> DataFrame:
    """Find edges within each cluster `label` whose exact Jaccard similarity meets the threshold."""
    members = clustered.selectExpr(
        "label AS group", "node", "n_shingles AS weight", "sketch", "row_key"
    )
    with_texts = (
        texts.drop("doc_id")
        .join(prepare_join_side(members), "row_key")
        .dropDuplicates(["row_key"])
    )
    candidates = store(with_texts.drop("row_key"), "candidates")
    return find_edges_within_groups(
        candidates.select("group", "node", "weight"),
        candidates.select("node", "sketch", "text"),
        comparator.by_full_sets,
        MAX_BLOCK_SHINGLES.of(texts.sparkSession),
    )
