"""Predefined corpus queries over a directory of tables. Each takes `(spark, data_dir)`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import bpe
from candlewick.llm.chat import render_perspectives
from candlewick.llm.embedding_dedup import find_embedding_duplicates
from candlewick.llm.exact_dedup import find_exact_duplicates
from candlewick.llm.language_id import fit_language_classifier, identify_languages
from candlewick.llm.license_scan import scan_licenses
from candlewick.llm.license_templates import NOTICES, PHRASES
from candlewick.llm.lm_scoring import score_documents
from candlewick.llm.mixing import cycling_weights, mix_sources
from candlewick.llm.near_dedup import find_near_duplicates
from candlewick.llm.projections import CollisionSearch
from candlewick.llm.text import in_fold
from candlewick.llm.vocabularies import (
    UnigramVocabulary,
    read_ranks,
    resolve_tokenizer_path,
)

RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (1, 2, 3)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 of its token ids and decoded bytes."""
    ranks = read_ranks(resolve_tokenizer_path(RANK_FILE))
    encoded_df = bpe.encode(read_corpus_table(spark, data_dir), ranks, round_trip=True)
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as ChatML from every participant's perspective, with loss spans."""
    return render_perspectives(read_corpus_table(spark, data_dir, "conversations"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by whitespace-normalized text and flag which ones to keep."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir)).drop(
        "row_key", "n_rows"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    docs_df = read_corpus_table(spark, data_dir).withColumn(
        "held_out", in_fold(2, n_folds=4)
    )
    classifier = fit_language_classifier(docs_df.where("NOT held_out"))
    return identify_languages(docs_df, classifier).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word and subword log10 probabilities per document, holding out one of five folds."""
    vocabulary = UnigramVocabulary.read(resolve_tokenizer_path(PIECE_FILE))
    return score_documents(
        read_corpus_table(spark, data_dir), vocabulary, in_fold(1, n_folds=5)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word contribution to a mix with source weights cycling 1, 2, 3."""
    mixture = mix_sources(
        read_corpus_table(spark, data_dir), cycling_weights(*SOURCE_WEIGHTS)
    )
    return mixture.documents.drop("row_key", "n_rows")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components by word-bigram Jaccard similarity >= 0.8."""
    docs_df = read_corpus_table(spark, data_dir)
    return find_near_duplicates(docs_df, shingle_words=2, similarity=0.8).drop(
        "row_key", "n_rows"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count and connected component.

    Neighbors have the same label and a cosine similarity of at least 0.93.
    """
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    return find_embedding_duplicates(embeddings_df, CollisionSearch(min_cosine=0.93))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base license phrase positions and the labels of all its matches.

    `score` is the similarity of the best match, or 0 if there are no matches.
    """
    scanned_df = scan_licenses(read_corpus_table(spark, data_dir), (*PHRASES, *NOTICES))
    matches = F.col("matches")
    base_matches = F.col("base")

    def format_labels(match_array: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(match_array.label)), ",")

    phrase_matches = F.filter(matches, lambda match: match.template < len(PHRASES))
    return scanned_df.withColumn("base", phrase_matches).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches.first_word).cast("long").alias("first_word"),
        F.array_max(base_matches.first_word).cast("long").alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches.similarity), F.lit(0.0)).alias("score"),
    )
