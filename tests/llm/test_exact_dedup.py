"""Tests for exact deduplication and its extendible hash index."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlewick.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from candlewick.llm.hash_index import KEY_BITS, BucketDirectory, HashIndex, text_key
from candlewick.session import configured
from tests.helpers import NO_COALESCE_CONF, override_size_limits
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def compute_expected_rows(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return sorted(
        (i, ids[0], len(ids), i == ids[0]) for ids in groups.values() for i in ids
    )


def colliding_key(text):
    return F.shiftleft(F.length(text).cast("long") % 3, KEY_BITS - 2)


@pytest.mark.parametrize("key", [text_key, colliding_key])
def test_groups_by_content_despite_hash_collisions(spark, key):
    long_text = generate_text(60_000, 0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "a b",
            "a\t\n b",
            " a b",
            "a b ",
            "A b",
            " ",
            "a b",
            long_text + "x",
            long_text + "y",
        ),
        *(generate_text(5, i % 40) for i in range(100)),
        *[long_text + "x"] * 2,
        *["common"] * 80,
    ]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        result = find_exact_duplicates(documents(spark, texts), key=key)
        assert collect_sorted(result, *RESULT_COLUMNS) == compute_expected_rows(texts)


def test_skewed_duplicate_group_is_spread_across_partitions(spark):
    texts = ["common"] * 900 + [generate_text(5, i) for i in range(100)]
    with override_size_limits(spark, task_rows=20, broadcast_rows=0), configured(
        spark, NO_COALESCE_CONF
    ):
        result = find_exact_duplicates(documents(spark, texts))
        actual = collect_sorted(result, *RESULT_COLUMNS, F.spark_partition_id())
    assert [row[:-1] for row in actual] == compute_expected_rows(texts)
    assert (
        max(Counter(partition_id for *_, partition_id in actual).values())
        < len(texts) / 3
    )


def test_bucket_split_doubles_directory_only_when_needed():
    directory = BucketDirectory([2, 3])
    directory.split(3, times=2)
    assert (directory.global_depth, directory.buckets()) == (3, [2, 12, 13, 14, 15])
    directory.split(2, times=1)
    assert (directory.global_depth, directory.buckets()) == (3, [4, 5, 12, 13, 14, 15])
    keys = np.arange(8) << (KEY_BITS - 3)
    assert directory.bucket_of(keys).tolist() == [4, 4, 5, 5, 12, 13, 14, 15]


def test_index_grows_across_jobs_and_recovers_from_failed_commit(
    spark, tmp_path, monkeypatch
):
    def failing_commit(*_):
        raise OSError("stopped for the test")

    def insert(start, stop):
        index = HashIndex(spark, str(tmp_path), bucket_bytes=1_000)
        docs = documents(spark, list(enumerate(texts))[start:stop])
        result = collect_sorted(find_exact_duplicates(docs, index), *RESULT_COLUMNS)
        assert result == compute_expected_rows(texts[:stop])[start:]
        return index

    texts = [generate_text(8, i % 270) for i in range(301)]
    initial = insert(0, 20)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(HashIndex, "_commit", failing_commit)
        insert(20, 22)
    updated = insert(20, 300)
    assert updated.directory.global_depth > initial.directory.global_depth
    file_stats = (
        updated.entries()
        .groupBy(F.input_file_name())
        .agg(F.sum("n_bytes"), F.count("*"))
    )
    _, n_bytes, n_texts = zip(*file_stats.collect())
    assert max(n_bytes) <= 1_000 and sum(n_texts) == 270

    files = set(updated.entries().inputFiles())
    assert len(set(insert(300, 301).entries().inputFiles()) - files) == 1


@pytest.mark.parametrize("broadcast_rows", [None, 0])
def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark, broadcast_rows):
    rows = [(None, "a"), (5, "a"), (5, "a"), (5, "b"), (7, "b"), (None, "c")]
    rows += [(6, "d e"), (6, "d\te")]
    docs = with_conflicting_columns(documents(spark, rows))
    with override_size_limits(spark, broadcast_rows=broadcast_rows):
        deduped = drop_exact_duplicates(docs)
        assert deduped.dtypes == docs.dtypes
        actual = [
            (doc_id, text[0])
            for doc_id, text in collect_sorted(deduped, "doc_id", "text")
        ]
    assert actual == [(None, "c"), (5, "a"), (5, "b"), (6, "d")]


def test_empty_input_returns_empty_result(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
