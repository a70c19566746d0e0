"""Tests for the built-in corpus queries, checked against reference SQL where possible."""

import hashlib
import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from candlewick.llm import queries, queries_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, run_sql, split_words

SQL_BY_QUERY = {
    queries.chat_perspectives: queries_sql.CHAT_PERSPECTIVES,
    queries.exact_duplicates: queries_sql.EXACT_DUPLICATES,
    queries.near_duplicates: queries_sql.NEAR_DUPLICATES,
    queries.embedding_duplicates: queries_sql.EMBEDDING_DUPLICATES,
    queries.document_licenses: queries_sql.LICENSE_PHRASES,
}


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    """Return a directory of the smallest sample tables plus synthetic edge cases and near-duplicates."""
    output_dir = tmp_path_factory.mktemp("corpus")
    rng = np.random.default_rng(0)
    texts = (
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "cc by CC-BY; All\nRights reserved general public license",
    )
    vectors = [
        None,
        [0.0] * 64,
        *(rng.normal(size=64) + rng.normal(0, 0.28, (40, 64))).tolist(),
    ]
    extra_rows_by_table = {
        "documents": [{"doc_id": ~i, "text": text} for i, text in enumerate(texts)],
        "embeddings": [
            {"vec_id": ~i, "embedding": v, "label": 1} for i, v in enumerate(vectors)
        ],
        "conversations": [
            {"conv_id": 0},
            {"conv_id": -1},
            {"conv_id": 1, "role": "a guest"},
        ]
        * 2,
    }
    for name, rows in extra_rows_by_table.items():
        table = pq.read_table(f"{os.environ['TEST_DATA_DIR']}/sf0.001/{name}.parquet")
        combined = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(combined, output_dir / f"{name}.parquet")
    return str(output_dir)


def with_documents(spark, corpus_dir, query):
    docs = queries.read_corpus_table(spark, corpus_dir).drop("source")
    rows = query(spark, corpus_dir).join(docs, "doc_id").collect()
    assert len(rows) == docs.count()
    return rows


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, corpus_dir, query):
    expected = run_sql(SQL_BY_QUERY[query], corpus_dir)
    actual = query(spark, corpus_dir).toArrow().select(range(expected.num_columns))
    assert sorted(actual.to_pylist(), key=repr) == sorted(
        expected.to_pylist(), key=repr
    )


def test_bpe_round_trip_digests_match_token_ids_and_text(
    spark, corpus_dir, encode_whole
):
    for row in with_documents(spark, corpus_dir, queries.bpe_round_trip):
        ids = encode_whole(row.text)
        hash_inputs = (" ".join(map(str, ids)), row.text or "")
        assert row[1:4] == (
            len(ids),
            *(hashlib.sha256(s.encode()).hexdigest() for s in hash_inputs),
        )


def test_language_predictions_are_accurate_on_held_out_rows(spark, corpus_dir):
    rows = with_documents(spark, corpus_dir, queries.document_languages)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == row.lang for row in rows if row.held_out and row.lang]
        )
        > 0.95
    )


def test_likelihoods_use_80_percent_training_split(spark, corpus_dir):
    rows = with_documents(spark, corpus_dir, queries.document_likelihoods)
    n_train_tokens = sum(
        len(split_words(row.text)) + 1 for row in rows if not row.held_out
    )
    for row in rows:
        assert row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 1)
        assert row.train_tokens == n_train_tokens and (
            row.held_out or row.n_known == row.n_tokens
        )
        assert -np.inf < row.score < 0 and row.base_score < 0


def test_source_mix_meets_every_target(spark, corpus_dir):
    mix_pdf = queries.source_mix(spark, corpus_dir).toPandas()
    source_totals = mix_pdf.groupby("source", dropna=False).agg(
        {"target": "first", "taken": "sum"}
    )
    assert source_totals["target"].sum() == pytest.approx(mix_pdf["size"].sum())
    np.testing.assert_allclose(
        source_totals["taken"], source_totals["target"], atol=0.5
    )
