"""Score documents with a subword unigram model, marginalizing over all segmentations.

Pieces never span whitespace, so a text's lattice is the concatenation of its word lattices and its
log probability is the sum of theirs. Each distinct word is therefore scored once and stored in a
lexicon. The most frequent words are broadcast, and the rest are looked up with a join. Only words
too long to broadcast can be hot keys in that join, and those are salted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.batches import (
    TokenizedTexts,
    to_list_array,
    lengths_to_offsets,
    slice_batches,
)
from candlewick.llm.lattice import Lattice, PieceTrie
from candlewick.llm.rows import store
from candlewick.llm.text import text_or_empty
from candlewick.llm.vocabularies import UnigramVocabulary
from candlewick.operators.partitioning import partition_count_for_cores
from candlewick.operators.skew import salted_join

# Additive smoothing constant for the word-level baseline model.
SMOOTHING = 0.5

# Limits on the broadcast part of the lexicon: number of words and bytes per word.
FREQUENT_WORDS = 250_000
_MAX_FREQUENT_WORD_BYTES = 64
_CANDIDATES_PER_SLOT = 32

_TEXT_BYTES = 8 << 20
_LATTICE_BYTES = 128 << 10


def score_documents(
    docs: DataFrame,
    vocabulary: UnigramVocabulary,
    held_out: Column,
    adaptation_rounds: int = 1,
    frequent_words: int = FREQUENT_WORDS,
) -> DataFrame:
    """Train on the rows that are not `held_out`, then score every row.

    A text's tokens are its words, with A-Z lowercased, plus an end-of-sequence (EOS) token. Returns
    `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens` and three
    log10 probabilities of the text:

    - `base_score`: based on the smoothed training frequencies of its tokens.
    - `vocabulary_score`: marginalized over all segmentations, using the vocabulary's piece scores.
    - `score`: the same, after adapting the piece scores to the training texts with
      `adaptation_rounds` iterations of expectation maximization (EM). The set of pieces is fixed.

    A null or empty text has only the EOS token. Texts and words are never truncated. Every row is
    counted and scored, including duplicates and rows with a null id. A null `held_out` is treated
    as false. With no training rows, all tokens are unknown. Empty input produces an empty result.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        text_or_empty().alias("text"),
    )
    counts = store(count_words(texts), "word-counts")
    trie = PieceTrie(vocabulary.pieces)
    adapted_scores = vocabulary.scores

    n_eos = texts.where("NOT held_out").count()
    n_words, n_distinct = counts.agg(
        F.sum("n_train"), F.count_if(F.col("n_train") > 0)
    ).first()
    n_tokens = (n_words or 0) + n_eos
    n_types = n_distinct + (n_eos > 0)
    for _ in range(adaptation_rounds):
        adapted_scores = _adapt_piece_scores(
            counts, n_eos, trie, adapted_scores, prior=vocabulary.scores
        )

    lexicon = store(
        _with_word_log_probs(counts, trie, vocabulary.scores, adapted_scores), "lexicon"
    )
    doc_totals = _sum_word_scores(texts, lexicon, frequent_words)
    log_total = math.log10(n_tokens + SMOOTHING * (n_types + 1))
    log_counts = F.col("log_count") + math.log10(n_eos + SMOOTHING)
    length = F.col("n_words") + 1
    return doc_totals.select(
        "doc_id",
        "held_out",
        length.alias("n_tokens"),
        (F.col("is_known").cast("long") + int(n_eos > 0)).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (log_counts - length * log_total).alias("base_score"),
        ((F.col("adapted") + float(adapted_scores[0])) / math.log(10)).alias("score"),
        ((F.col("given") + float(vocabulary.scores[0])) / math.log(10)).alias(
            "vocabulary_score"
        ),
    )


def count_words(texts: DataFrame) -> DataFrame:
    """Count each `word` in all texts (`n_all`) and in texts that are not `held_out` (`n_train`)."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, limit=_TEXT_BYTES):
            words = TokenizedTexts.of(batch["text"])
            is_train = np.repeat(~np.asarray(batch["held_out"]), np.diff(words.offsets))
            yield pa.record_batch(
                {
                    "word": words.distinct,
                    "n_all": np.bincount(words.ids, minlength=len(words.distinct)),
                    "n_train": np.bincount(
                        words.ids[is_train], minlength=len(words.distinct)
                    ),
                }
            )

    return (
        texts.select("held_out", "text")
        .mapInArrow(count_batches, "word string, n_all long, n_train long")
        .where("n_all > 0")
        .repartition(partition_count_for_cores(texts.sparkSession, per_core=2), "word")
        .groupBy("word")
        .agg(F.sum("n_all").alias("n_all"), F.sum("n_train").alias("n_train"))
    )


def _adapt_piece_scores(
    counts: DataFrame,
    n_eos: int,
    trie: PieceTrie,
    scores: np.ndarray,
    prior: np.ndarray,
) -> np.ndarray:
    """Re-estimate piece scores from their expected training counts (one EM step).

    The prior's total weight is one pseudocount per piece.
    """

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(scores))
        for batch in slice_batches(batches, "word", _LATTICE_BYTES):
            totals += Lattice(batch["word"], trie).expected_counts(
                scores, batch["n_train"].to_numpy()
            )
        yield pa.record_batch(
            {"piece": np.flatnonzero(totals), "uses": totals[totals > 0]}
        )

    expected_counts = (
        counts.where("n_train > 0")
        .select("word", "n_train")
        .mapInArrow(run_e_step, "piece long, uses double")
        .groupBy("piece")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    smoothed_counts = len(prior) * np.exp(prior)
    smoothed_counts[expected_counts["piece"].to_numpy()] += expected_counts[
        "uses"
    ].to_numpy()
    smoothed_counts[0] += n_eos
    return np.log(smoothed_counts / smoothed_counts.sum())


def _with_word_log_probs(
    counts: DataFrame,
    trie: PieceTrie,
    vocabulary_scores: np.ndarray,
    adapted_scores: np.ndarray,
) -> DataFrame:
    """Add each word's marginal log probability under the original (`given`) and `adapted` scores."""

    def score_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "word", _LATTICE_BYTES):
            lattice = Lattice(batch["word"], trie)
            for name, scores in (
                ("given", vocabulary_scores),
                ("adapted", adapted_scores),
            ):
                batch = batch.append_column(
                    name, pa.array(lattice.log_marginals(scores))
                )
            yield batch

    return counts.mapInArrow(
        score_words,
        "word string, n_all long, n_train long, given double, adapted double",
    )


def _sum_word_scores(
    texts: DataFrame, lexicon: DataFrame, frequent_words: int
) -> DataFrame:
    """Compute `n_words` per row and sum its words' `is_known`, `log_count`, `given`, `adapted`."""
    terms = {
        "is_known": (F.col("n_train") > 0).cast("double"),
        "log_count": F.log10(F.col("n_train") + SMOOTHING),
        "given": F.col("given"),
        "adapted": F.col("adapted"),
    }
    # The minimum count bounds the number of candidates that a single task has to rank.
    (n_words,) = lexicon.agg(F.zeroifnull(F.sum("n_all"))).first()
    candidates = lexicon.where(
        F.col("n_all") >= n_words / (_CANDIDATES_PER_SLOT * frequent_words)
    )
    is_long = F.octet_length("word") > _MAX_FREQUENT_WORD_BYTES
    most_frequent = (
        candidates.where(~is_long)
        .orderBy(F.desc("n_all"), "word")
        .limit(frequent_words)
        .select("word", *(term.alias(name) for name, term in terms.items()))
    )
    lookup_bc = texts.sparkSession.sparkContext.broadcast(most_frequent.toArrow())
    names = list(terms)

    def sum_frequent_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, limit=_TEXT_BYTES):
            lookup = lookup_bc.value
            words = TokenizedTexts.of(batch["text"])
            indices = pc.index_in(words.distinct, lookup["word"].combine_chunks())
            is_rare = np.asarray(indices.is_null())[words.ids]
            rare_words = words.distinct.take(words.ids[is_rare])
            columns = {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "n_words": np.diff(words.offsets),
                "rare_words": to_list_array(
                    rare_words, lengths_to_offsets(is_rare)[words.offsets]
                ),
            }
            for name in names:
                values = lookup[name].take(indices).fill_null(0.0)
                columns[name] = words.sum_by_text(values.to_numpy())
            yield pa.record_batch(columns)

    schema = "doc_id long, held_out boolean, n_words long, rare_words array<string>"
    partial = texts.mapInArrow(
        sum_frequent_scores, schema + "".join(f", {n} double" for n in names)
    )
    # Materialize the row ids before using them so task retries cannot change them.
    partial = store(
        partial.withColumn("row", F.monotonically_increasing_id()), "partial-scores"
    )
    rare_occurrences = partial.select("row", F.explode("rare_words").alias("word"))
    sized_lexicon = lexicon.withColumn(
        "n_uses", F.when(is_long, F.col("n_all")).otherwise(0)
    )
    rare_totals = (
        salted_join(rare_occurrences, sized_lexicon, ["word"], "inner", size="n_uses")
        .select("row", "n_train", "given", "adapted")
        # The join spreads each row's words across partitions, so map-side aggregation won't help.
        .repartition("row")
        .groupBy("row")
        .agg(
            F.struct(*(F.sum(term).alias(name) for name, term in terms.items())).alias(
                "rare"
            )
        )
    )
    totals = {
        name: F.col(name) + F.coalesce(F.col("rare")[name], F.lit(0.0))
        for name in names
    }
    return partial.join(rare_totals, "row", "left").withColumns(totals)
