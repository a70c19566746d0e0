"""Exact deduplication of documents after whitespace normalisation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.hash_index import HashIndex, text_key
from candlewick.llm.rows import filter_documents, row_key
from candlewick.llm.text import collapse_spaces, text_or_empty
from candlewick.operators.skew import Lookup
from candlewick.session import pin, scratch_path


def find_exact_duplicates(
    docs: DataFrame,
    index: HashIndex | None = None,
    key: Callable[[Column], Column] = text_key,
) -> DataFrame:
    """Group documents whose texts are identical after collapsing whitespace runs to one space.

    Returns one row per document with `doc_id`, `keep_id` (smallest id in its group), `group_size`,
    `kept`, `text_sha256` of the normalised text, and the `row_key` and `n_rows` required by
    `filter_documents`. Texts are inserted into `index`, so texts from earlier calls also count. If
    no index is given, a new one is created in the shared folder. `key` hashes a text to 63 bits.
    Hash collisions affect performance but not correctness.

    Null text is treated as empty, and texts are compared in full regardless of length. Duplicate
    rows are reported once, but each counts towards `group_size`. A row with a null id is kept only
    if all ids in its group are null, and only one row is kept when ids tie. Other columns are
    ignored, and empty input returns an empty result.
    """
    spark = docs.sparkSession
    index = index or HashIndex(spark, scratch_path(spark, "hash-index"))
    normalised = docs.select(
        F.col("doc_id").cast("long"),
        row_key(),
        collapse_spaces(text_or_empty()).alias("text"),
    )
    hashed_docs = normalised.withColumns(
        {
            "key": key(F.col("text")),
            "digest": F.sha2("text", 256),
            "n_bytes": F.octet_length("text").cast("long"),
        }
    )
    members = pin(_build_members(hashed_docs))
    new_entries = hashed_docs.withColumns(
        {"first_id": F.col("doc_id"), "n_rows": F.expr("1L")}
    )
    return _with_duplicate_groups(
        members, index.insert(new_entries, sizes=members)
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & F.col("wins_tie")).alias(
            "kept"
        ),
        F.col("digest").alias("text_sha256"),
        "row_key",
        "n_rows",
    )


def _build_members(hashed_docs: DataFrame) -> DataFrame:
    """Return one narrow row per document. `wins_tie` flags one row per id and text."""
    tie_break_window = Window.partitionBy("doc_id", "digest").orderBy("row_key")
    return (
        hashed_docs.groupBy("doc_id", "row_key", "key", "digest", "n_bytes")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("wins_tie", F.row_number().over(tie_break_window) == 1)
    )


def _with_duplicate_groups(members: DataFrame, entries: DataFrame) -> DataFrame:
    """Add `keep_id` and `group_size` from each member's index entry.

    The join key includes the digest to resolve hash collisions. Only entries for duplicate texts
    are joined, using a broadcast or salted join, so a large group is never shuffled to one task.
    """
    duplicates = entries.where("n_rows > 1").selectExpr(
        "key", "digest", "first_id AS keep_id", "n_rows AS group_size"
    )
    defaults = {
        "keep_id": F.expr("if(group_size IS NULL, doc_id, keep_id)"),
        "group_size": F.coalesce("group_size", F.lit(1)),
    }
    group_lookup = Lookup(duplicates, ["key", "digest"], size="group_size")
    return group_lookup.join(members, "left").withColumns(defaults)


def drop_exact_duplicates(docs: DataFrame, index: HashIndex | None = None) -> DataFrame:
    """Return the rows kept by `find_exact_duplicates`, with all columns unchanged."""
    return filter_documents(docs, find_exact_duplicates(docs, index))
