"""Tests for Parquet tables with upsert support."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from candlewick.operators.cleaning import clean
from candlewick.session import configured
from candlewick.storage import keyed_table
from candlewick.storage.keyed_table import KeyedTable
from tests.helpers import (
    get_executed_plan,
)

SCHEMA = "key string, value int"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "new" / "table"), ["key"], SCHEMA)


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(rows, SCHEMA)


def test_upsert_replaces_all_rows_for_matching_keys_only(table, frame):
    assert table.read().collect() == []
    table.upsert(frame(("a", 1), ("a", 2), ("b", 3), ("c", 4), ("d", 5)))
    snapshot = table.read()
    table.upsert(frame(("a", 6)), removed=frame(("c", 0)))
    table.upsert(frame(("e", 7)), removed=frame(("d", 0), ("e", 0)))
    assert sorted(table.read().collect()) == [("a", 6), ("b", 3), ("e", 7)]
    assert snapshot.count() == 5


def test_uncommitted_writes_are_not_visible(table, frame, tmp_path):
    table.upsert(frame(("a", 1)))
    with pytest.raises(PySparkException):
        table.upsert(
            frame(("a", 2), ("b", 0)).selectExpr("key", "2 div value AS value")
        )
    table.upsert(frame(("a", 3)))
    max((tmp_path / "new" / "table").glob("*/_SUCCESS")).unlink()
    table.upsert(frame(("c", 4)))
    assert sorted(table.read().collect()) == [("a", 1), ("c", 4)]


def get_input_dirs(table):
    return {path.split("/")[-2] for path in table.read().inputFiles()}


def test_tiered_compaction_preserves_rows_and_limits_directory_count(
    table, frame, monkeypatch
):
    monkeypatch.setattr(keyed_table, "FOLDERS_PER_LEVEL", 2)
    table.upsert(frame(("a", -1), ("z", -1)))
    for value in range(7):
        table.upsert(
            frame(("a", value), (f"k{value}", value)),
            removed=frame((f"k{value - 4}", 0)),
        )
    remaining_rows = [(f"k{i}", i) for i in range(3, 7)]
    assert sorted(table.read().collect()) == [("a", 6), *remaining_rows, ("z", -1)]
    input_dirs = get_input_dirs(table)
    assert sorted(name.split("-")[1] for name in input_dirs) == [
        "base",
        "level0",
        "level1",
        "level2",
    ]
    assert "0000000000-base" in input_dirs
    obsolete_dirs = {path.split("/")[-1] for path in table.obsolete_folders()}
    assert len(obsolete_dirs) == 8 and not obsolete_dirs & input_dirs


def test_compacted_table_is_read_without_shuffle(table, frame):
    table.compact()
    table.upsert(frame(("a", 1), ("b", 2), ("c", 3)))
    table.upsert(frame(("a", 4)), removed=frame(("b", 0)))
    assert "Exchange" in get_executed_plan(table.read())
    table.compact()
    assert "Exchange" not in get_executed_plan(table.read())
    assert get_input_dirs(table) == {"0000000002-base"}
    assert len(table.obsolete_folders()) == 2
    table.upsert(frame(("d", 5)))
    assert sorted(table.read().collect()) == [("a", 4), ("c", 3), ("d", 5)]


BATCHES = (
    [(1, "A", 0, 10), (2, "A", 1, 11), (3, "A", 30, -1), (4, "B", 0, 5)],
    [(5, "A", 0, 0), (6, "A", 1, 12), (7, "A", 30, 13), (4, "B", 0, 5)],
    [(8, "A", 1, 14), (9, "B", 0, -5), (10, "A", 31, 15)],
)
