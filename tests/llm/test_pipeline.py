"""Per-stage and end-to-end tests for the corpus pipeline."""

import hashlib
from collections import Counter

import pytest

from candlewick.llm.rows import store
from corpus_pipeline import STAGES, main
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)

CLEAN_DOCS = [
    (10 * i + j, generate_text(100, i, lang), lang, "ab"[i % 2])
    for i in range(20)
    for j, lang in enumerate(SYLLABLES)
]
UNKNOWN_LANGUAGE_DOCS = [(500, None), (501, "12 34"), (502, "漢字かな交じり文" * 20)]
EXACT_DUPLICATES = [(510, CLEAN_DOCS[0][1].replace(" ", "\n ")), CLEAN_DOCS[1]]
NEAR_DUPLICATES = [(520, CLEAN_DOCS[2][1] + " да"), (521, CLEAN_DOCS[3][1].upper())]


def test_each_stage_processes_previous_stage_output(spark, encode_whole):
    rows = [*CLEAN_DOCS, *UNKNOWN_LANGUAGE_DOCS, *EXACT_DUPLICATES, *NEAR_DUPLICATES]
    docs = input_df = with_conflicting_columns(documents(spark, rows))
    expected_ids = Counter(row[0] for row in rows)
    for (_, stage), dropped_rows in zip(
        STAGES, (UNKNOWN_LANGUAGE_DOCS, EXACT_DUPLICATES, NEAR_DUPLICATES)
    ):
        docs, expected_ids = store(
            stage(spark, docs, ""), "stage"
        ), expected_ids - Counter(r[0] for r in dropped_rows)
        assert Counter(row.doc_id for row in docs.collect()) == expected_ids

    (_, mix), (_, encode) = STAGES[3:]
    mixed_df = store(mix(spark, docs, ""), "stage")
    assert mixed_df.dtypes == input_df.dtypes
    assert Counter(row.source for row in mixed_df.collect()) == {"a": 20, "b": 40}
    assert sorted(encode(spark, mixed_df, "").drop("n_tokens").collect()) == sorted(
        (
            row.doc_id,
            encode_whole(row.text),
            hashlib.sha256(row.text.encode()).hexdigest(),
        )
        for row in mixed_df.collect()
    )


@pytest.mark.parametrize(
    "rows", [[], [(None, "alone", None, None), (None, None, None, None)]]
)
def test_end_to_end_handles_empty_tables_and_nulls(
    spark, tmp_path, monkeypatch, encode_whole, rows
):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", str(tmp_path), str(tmp_path / "out")]
    )
    main()
    encoded_rows = spark.read.parquet(str(tmp_path / "out")).collect()
    assert [row.ids for row in encoded_rows] == [
        encode_whole(text) for _, text, *_ in rows if text
    ]
