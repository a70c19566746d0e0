"""Test that skew handling splits hot keys across tasks without changing results."""

import random
import re
from statistics import median_low

import pytest
from pyspark.sql import functions as F

from candlewick.operators import ordering, partitioning, skew
from candlewick.operators.series import Series
from candlewick.schema import BAR_VALUES
from candlewick.session import configured
from tests.helpers import get_executed_plan, override_size_limits


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows within the same second, with a third belonging to one hot symbol."""
    return spark.range(30_000).selectExpr(
        "id AS seq",
        "if(id % 3 = 0, 'HOT', 'S' || id % 200) AS symbol",
        "timestamp_micros(id) AS ts",
        *(f"2 + rand({i}) AS {name}" for i, name in enumerate(BAR_VALUES)),
    )


def max_hot_key_rows_per_task(df):
    partitions_pdf = df.select(
        "symbol", F.spark_partition_id().alias("task")
    ).toPandas()
    return partitions_pdf.query("symbol == 'HOT'")["task"].value_counts().max()


def get_broadcast_columns(df):
    scans = re.findall(
        r"BroadcastExchange.*?Scan ExistingRDD\[(.*?)\]",
        get_executed_plan(df),
        re.DOTALL,
    )
    return set(re.findall(r"(\w+)#", ",".join(scans)))


def test_keys_are_split_by_size(spark, skewed, monkeypatch):
    assert skew.split_by_size(skewed, "symbol") == (skewed, None, 30_000, 0)
    with override_size_limits(spark, task_rows=9_999):
        small_df, large_df, *counts = skew.split_by_size(skewed, "symbol")
        assert [small_df.count(), large_df.count()] == counts == [20_000, 10_000]
        monkeypatch.setattr(skew, "MAX_NAMED_KEYS", 0)
        assert skew.split_by_size(skewed, "symbol") == (None, skewed, 0, 30_000)


def test_wide_lookup_reaches_broadcast_limit_with_fewer_rows(spark, skewed):
    lookup_df = skewed.groupBy("symbol").agg(F.array(F.count("*")).alias("counts"))
    with override_size_limits(spark, broadcast_rows=2_000):
        assert "counts" not in get_broadcast_columns(
            skew.join_lookup(skewed, lookup_df, ["symbol"])
        )


def test_replicate_distributes_high_fan_out_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "FAN_OUT", 10)
    replica_counts = {"HOT": 1_234, "exact": 100, "few": 3, "one": 1}
    df = spark.createDataFrame(list(replica_counts.items()), "symbol string, n int")
    replicated_df = partitioning.replicate(df, ["symbol"], "n", "copy", most=1_234)
    expected = [
        (symbol, n, i) for symbol, n in replica_counts.items() for i in range(n)
    ]
    assert sorted(replicated_df.collect()) == expected
    assert max_hot_key_rows_per_task(replicated_df) < 300


def test_exclusive_prefix_sum_handles_full_int_range(spark):
    sort_keys = [-(2**31), -65_537, -1, 0, 1, 65_535, 65_536, 2**31 - 1]
    rows = [
        (key, sort_key, 2**i) for key in "AB" for i, sort_key in enumerate(sort_keys)
    ]
    df = spark.createDataFrame(rows, "key string, place int, amount int")
    prefix_sums = ordering.with_exclusive_prefix_sum(
        df, ["key"], F.col("place"), "amount", "before"
    )
    prefix_sums = prefix_sums.collect()
    assert len(prefix_sums) == len(rows)
    assert all(row.before == row.amount - 1 for row in prefix_sums)


@pytest.mark.parametrize(
    "values",
    [
        [],
        [7, 7],
        [1, 2],
        [-(2**63), -1, 0, 2**63 - 1],
        [0] * 500 + [3, 4, 5],
        [10**15, *random.Random(0).sample(range(-50_000, 50_000), 9_000)],
    ],
    ids=["none", "one", "two", "extremes", "repeats", "clustered"],
)
def test_lower_median_of_distinct_values(spark, values):
    df = spark.createDataFrame([(value,) for value in values], "seq bigint")
    assert ordering.lower_median(df, "seq") == (
        median_low(set(values)) if values else None
    )


@pytest.mark.parametrize("n_rows", [6_000_000, 60_000_000, 360_000_000])
def test_rows_per_window_task_stay_bounded_as_input_grows(spark, n_rows):
    assert n_rows / partitioning.partition_count_for_rows(spark, n_rows) <= 300_000
