"""Tests that stored tables shuffle only the data needed to merge their changes."""

import re

from candlewick.storage import filesystem
from candlewick.storage.keyed_table import KeyedTable


def test_read_deduplicates_only_where_writes_overlap(spark, tmp_path, monkeypatch):
    schema = "symbol string, at int, value int"
    key_cols = ["symbol", "at"]

    def make_batch(value, **times_by_symbol):
        rows = [
            (symbol, ts, value)
            for symbol, times in times_by_symbol.items()
            for ts in times
        ]
        return spark.createDataFrame([*rows, (None, 0, value)], schema)

    table = KeyedTable(spark, str(tmp_path), key_cols, schema, time="at")
    table.upsert(make_batch(0, A=range(100), B=range(50)))
    table.upsert(
        make_batch(1, A=range(98, 200)), removed=make_batch(1, A=[97, 98], B=[3])
    )
    table.upsert(make_batch(2, A=[97], C=[0]))
    expected = set(KeyedTable(spark, str(tmp_path), key_cols, schema).read().collect())
    compared_keys = set()
    original_latest = KeyedTable._latest

    def spy_latest(self, df):
        compared_keys.update(map(tuple, df.select(key_cols).collect()))
        return original_latest(self, df)

    monkeypatch.setattr(KeyedTable, "_latest", spy_latest)
    rows = table.read().collect()
    assert (len(rows), set(rows)) == (251, expected)
    assert compared_keys == {("A", 97), ("A", 98), ("A", 99), ("B", 3), (None, 0)}


def test_list_dir_avoids_per_entry_py4j_calls(spark, tmp_path, monkeypatch):
    dir_names = {f"{version} é,%20" for version in range(300)}
    for name in dir_names:
        (tmp_path / name).mkdir()
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    original_send = client.send_command

    def spy_send(command, *args, **kwargs):
        calls.append(command.startswith("c"))
        return original_send(command, *args, **kwargs)

    monkeypatch.setattr(client, "send_command", spy_send)
    assert set(filesystem.list_dir(spark, str(tmp_path))) == dir_names
    assert 0 < sum(calls) < 20
    assert filesystem.list_dir(spark, str(tmp_path / min(dir_names))) == []
