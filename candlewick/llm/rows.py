"""Helpers for joining results computed on narrow tables back to the full document rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.session import BROADCAST_ROWS, pin, scratch_path
from candlewick.storage.exports import export_parquet


def row_key() -> Column:
    """Build a join key from `doc_id` and a text hash, so it works with null or duplicate ids."""
    return F.concat_ws(":", F.col("doc_id"), F.hex(F.xxhash64("text"))).alias("row_key")


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` as Parquet in the shared scratch directory.

    Unlike with `pin`, the result is compressed and supports pruning.
    """
    return export_parquet(df, scratch_path(df.sparkSession, label))


def prepare_join_side(
    metadata_df: DataFrame, weight: Column | None = None
) -> DataFrame:
    """Materialize document metadata and add a hint for joining it to the document text.

    Broadcast it if its row count, or the sum of `weight` if given, is within the session's limit,
    which avoids shuffling the text. Otherwise use a sort-merge join, which shuffles both sides.
    """
    metadata_df = pin(metadata_df)
    size = (
        metadata_df.agg(F.count("*") if weight is None else F.sum(weight)).first()[0]
        or 0
    )
    can_broadcast = size <= BROADCAST_ROWS.of(metadata_df.sparkSession)
    return F.broadcast(metadata_df) if can_broadcast else metadata_df.hint("merge")


def filter_documents(docs_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return the rows of `docs_df` marked `kept`, with all columns, deduplicated by row key.

    `decisions_df` must contain `row_key`, `kept` and `n_rows` (the number of rows with that key).
    """
    flagged_df = prepare_join_side(
        decisions_df.where("NOT kept OR n_rows > 1").select("row_key", "kept")
    )
    keyed_df = docs_df.select(row_key(), F.struct("*").alias("row"))
    unique_df = keyed_df.join(flagged_df, "row_key", "left_anti")
    if flagged_df.where("kept").isEmpty():
        return unique_df.select("row.*")
    deduplicated_df = (
        keyed_df.join(flagged_df.where("kept"), "row_key", "left_semi")
        .groupBy("row_key")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
    )
    return unique_df.unionByName(deduplicated_df).select("row.*")
