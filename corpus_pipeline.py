"""From raw documents to token ids: filter by language, deduplicate, mix and encode.

Every stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last return unmodified rows of `docs` with the input schema, and all return an empty result
for empty input. Usage: `spark-submit corpus_pipeline.py DATA OUTPUT`.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import bpe
from candlewick.llm.exact_dedup import drop_exact_duplicates
from candlewick.llm.language_id import fit_language_classifier, filter_by_language_score
from candlewick.llm.mixing import cycling_weights, mix_sources, resample_documents
from candlewick.llm.near_dedup import drop_near_duplicates
from candlewick.llm.queries import RANK_FILE, SOURCE_WEIGHTS, read_corpus_table
from candlewick.llm.rows import store
from candlewick.llm.vocabularies import read_ranks, resolve_tokenizer_path
from candlewick.session import build_session, step

MIN_LANGUAGE_SCORE = 0.35


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labeled rows and drop texts that match no language.

    Null texts and texts without letters are dropped. A null `lang` or `doc_id` is allowed.
    """
    return filter_by_language_score(
        docs, fit_language_classifier(docs), MIN_LANGUAGE_SCORE
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, linked by five-word shingle similarity >= 0.8."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to source weights cycling through 1, 2 and 3, repeating rows up to three times."""
    return resample_documents(docs, mix_sources(docs, cycling_weights(*SOURCE_WEIGHTS)))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id`, token `ids`, `n_tokens` and the SHA-256 of the decoded ids."""
    ranks = read_ranks(resolve_tokenizer_path(RANK_FILE))
    return bpe.encode(docs, ranks, round_trip=True).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        with step(spark, name):
            docs = store(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new Parquet table for the token ids")
    args = parser.parse_args()
    logging.basicConfig()
    logging.getLogger("candlewick").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session("corpus-pipeline")
    run_pipeline(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
