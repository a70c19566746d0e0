"""Mix sources to target sizes using a low-discrepancy schedule.

Each source's documents are reshuffled every epoch, concatenated and split into blocks with a fixed
word count. Slot `i` of the schedule is assigned to the source whose cumulative weight interval
contains the `i`-th van der Corput point, and a source's `r`-th slot gets its `r`-th block. Any
contiguous range of slots therefore approximates the target mix. The first `2^k` points are exactly
the multiples of `2^-k`, so the full schedule gives each source exactly its allotted blocks.

Sources, slots and documents all stay distributed; only a few totals are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.arithmetic import ceil_div, div
from candlewick.llm.prefix_scan import exclusive_scan, total
from candlewick.llm.rows import prepare_join_side, row_key
from candlewick.llm.text import text_or_empty, word_count
from candlewick.operators.ordering import add_global_row_numbers
from candlewick.operators.skew import join_lookup
from candlewick.session import TASK_ROWS, pin

BLOCK_WORDS = 2_048
MAX_EPOCHS = 3

# Prefix sums over shuffled documents use runs of the per-task row limit divided by this factor.
_RUNS_PER_TASK_LIMIT = 16

Weighting = Callable[[Column, Column], Column]
"""Maps a source's name and rank (zero-based, in code point order, nulls last) to its weight."""


class Mixture(NamedTuple):
    """A sampling plan for a mix of sources.

    `documents` has one row per document: `doc_id`, `size` in words, its source's `source_size` and
    `target`, `taken` (words sampled, including repeats), `source`, `row_key` and `n_rows`.

    `spans` defines the mix when ordered by `slot` and `slot_offset`. Each row selects `n_words`
    from document `doc_id` starting at `first_word`, and includes its `source` and `epoch`. Slot
    numbers are not contiguous.
    """

    documents: DataFrame
    spans: DataFrame


def cycling_weights(*weights: float) -> Weighting:
    """Return a weighting that assigns `weights` to sources round-robin by rank."""
    return lambda _, rank: F.lit([float(w) for w in weights])[
        (rank % len(weights)).cast("int")
    ]


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    total_words: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> Mixture:
    """Allocate `total_words` (default: the corpus size) across `source` values by weight.

    Each source is capped at `max_epochs` epochs, and any excess is redistributed. Each source
    contributes its target, rounded to the nearest word. The mix depends only on the rows and seed.

    A null source is treated as a separate source, and sources with a null or zero weight contribute
    nothing. Null or empty texts have size 0, and very long texts span multiple blocks. Rows with
    the same id, text and source count as one document; ids may otherwise be null or duplicated.
    Other columns are ignored, and empty input produces an empty mix.
    """
    doc_sizes = pin(
        docs.select(
            "doc_id",
            "source",
            _document_key(),
            word_count(text_or_empty()).alias("size"),
        )
        .groupBy("doc_id", "source", _source_key(), "row_key", "size")
        .agg(F.count("*").alias("n_rows"))
    )
    sources = pin(
        _with_target_sizes(_rank_sources(doc_sizes, weighting), total_words, max_epochs)
    )
    doc_sizes = join_lookup(doc_sizes, sources.drop("source"), ["source_key"])
    spans = _split_into_blocks(doc_sizes, block_words, seed).join(
        _schedule_blocks(sources, block_words), ["rank", "block"]
    )
    sampled_counts = spans.groupBy("row_key").agg(F.sum("n_words").alias("taken"))
    documents = doc_sizes.join(sampled_counts, "row_key", "left").fillna({"taken": 0})
    return Mixture(
        documents.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "row_key",
            "n_rows",
        ),
        spans.select(
            "slot", "slot_offset", "source", "doc_id", "epoch", "first_word", "n_words"
        ),
    )


def resample_documents(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each row of `docs`, unchanged, once for each time the mixture samples it.

    Texts are never truncated: the document at a source's quota boundary is included if at least
    half of it is sampled.
    """
    n_copies = div(2 * F.col("taken") + F.col("size"), 2 * F.col("size")).alias(
        "n_copies"
    )
    copy_counts = prepare_join_side(
        mixture.documents.where("taken > 0 AND 2 * taken >= size").select(
            "row_key", "n_rows", n_copies
        )
    )
    sampled = docs.select(_document_key(), F.struct("*").alias("row")).join(
        copy_counts, "row_key"
    )
    if not copy_counts.where("n_rows > 1").isEmpty():
        duplicates = sampled.where("n_rows > 1").groupBy(
            "row_key", "n_rows", "n_copies"
        )
        deduplicated = duplicates.agg(F.min_by("row", F.to_json("row")).alias("row"))
        sampled = sampled.where("n_rows = 1").unionByName(deduplicated)
    return sampled.select("row", F.explode(F.sequence(F.lit(1), "n_copies"))).select(
        "row.*"
    )


def _source_key() -> Column:
    """Build a null-safe join key from `source`."""
    return F.to_json(F.array("source")).alias("source_key")


def _document_key() -> Column:
    return F.concat_ws(":", row_key(), F.hex(F.xxhash64("source"))).alias("row_key")


def _rank_sources(doc_sizes: DataFrame, weighting: Weighting) -> DataFrame:
    sources = doc_sizes.groupBy("source", "source_key").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_documents")
    )
    ranked = add_global_row_numbers(sources, [F.asc_nulls_last("source")], "rank")
    weight = F.greatest(
        weighting(F.col("source"), F.col("rank")).cast("double"), F.lit(0.0)
    )
    return pin(ranked.withColumn("weight", weight))


def _with_target_sizes(
    sources: DataFrame, total_words: int | None, max_epochs: int
) -> DataFrame:
    """Add each source's `target` size and `quota` (the target rounded to whole words).

    Uses water-filling: raise the words per unit of weight until no more sources reach their cap.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * max_epochs
    scale, prev_n_capped = 0.0, None
    while True:
        is_capped = weight * scale > cap
        n_capped, corpus_words, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        budget = corpus_words if total_words is None else total_words
        scale = max(scale, (budget - capped_words) / uncapped_weight)
        prev_n_capped = n_capped
    target = F.least(weight * scale, cap.cast("double"))
    return sources.withColumns(
        {"target": target, "quota": F.round(target).cast("long")}
    )


def _schedule_blocks(sources: DataFrame, block_words: int) -> DataFrame:
    """Map each used `slot` to a source `rank` and a `block` index within that source."""
    spark = sources.sparkSession
    rows_per_run = TASK_ROWS.of(spark)
    width = ceil_div(F.col("quota"), block_words).alias("width")
    quotas = sources.select(F.lit(0).alias("all"), "rank", width)
    n_blocks = quotas.agg(F.sum("width")).first()[0] or 0
    n_bits = max(n_blocks - 1, 1).bit_length()

    # Range-join points to source intervals using an equi-join on bins of 256 points.
    low = F.col("low")
    high = F.col("low") + F.col("width") - 1
    binned_intervals = (
        exclusive_scan(
            quotas,
            "all",
            div(F.col("rank"), rows_per_run),
            ["rank"],
            {"low": total("width")},
        )
        .where("width > 0")
        .withColumn(
            "cell", F.explode(F.sequence(F.shiftright(low, 8), F.shiftright(high, 8)))
        )
    )
    bit_reversed = F.conv(F.reverse(F.lpad(F.bin("id"), n_bits, "0")), 2, 10).cast(
        "long"
    )
    slots = (
        spark.range(1 << n_bits)
        .select(F.col("id").alias("slot"), bit_reversed.alias("point"))
        .withColumn("cell", F.shiftright("point", 8))
        .join(binned_intervals, "cell")
        .where(F.col("point").between(low, high))
        .select("slot", "rank", F.expr("1L").alias("one"))
    )
    run = div(F.col("slot"), rows_per_run)
    return exclusive_scan(
        pin(slots), "rank", run, ["slot"], {"block": total("one")}
    ).drop("one")


def _split_into_blocks(doc_sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Shuffle each source's documents and return the document spans that make up each `block`."""
    n_epochs = ceil_div(F.col("quota"), F.col("source_size"))
    stream = doc_sizes.where("size > 0 AND quota > 0").withColumn(
        "epoch", F.explode(F.sequence(F.expr("0L"), n_epochs - 1))
    )
    sort_key = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "epoch", "row_key"), 12) / 2.0**52
    )
    rows_per_run = TASK_ROWS.of(doc_sizes.sparkSession) // _RUNS_PER_TASK_LIMIT + 1
    n_runs = ceil_div(F.col("n_documents"), rows_per_run)
    run = F.col("epoch") * n_runs + F.floor(sort_key * n_runs)
    offsets = exclusive_scan(
        stream, "rank", run, [sort_key, "row_key"], {"start": total("size")}
    )

    start = F.col("start")
    stop = F.least(F.col("start") + F.col("size"), F.col("quota"))
    blocks = F.sequence(div(start, block_words), div(stop - 1, block_words))
    block_start = F.col("block") * block_words
    span_start = F.greatest(start, block_start)
    return (
        offsets.where(start < stop)
        .withColumn("block", F.explode(blocks))
        .withColumns(
            {
                "slot_offset": span_start - block_start,
                "first_word": span_start - start,
                "n_words": F.least(stop, block_start + block_words) - span_start,
            }
        )
    )
