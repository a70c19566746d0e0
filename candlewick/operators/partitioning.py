"""Helpers for choosing partition counts and assigning rows to partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from candlewick.session import TASK_ROWS

# Spark plans a single partition differently, and small inputs should use the same plan as large ones.
MIN_PARTITIONS = 2

# A window task may be smaller than the per-symbol row limit by up to this factor.
TASK_SIZE_RANGE = 16

# Maximum average task size as a multiple of that limit. Each sort holds all the task's rows at once.
LIMITS_PER_TASK = 3

# Row count thresholds that separate groups into size classes.
SIZE_CLASS_BOUNDS = (200_000, 12_000, 3_000)

# Maximum number of copies that one task makes of a single row.
FAN_OUT = 256


def partition_count_for_cores(spark: SparkSession, per_core: int) -> int:
    """Return a partition count with at least `per_core` tasks per core, to balance uneven tasks."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, per_core * spark.sparkContext.defaultParallelism)


def partition_count_for_rows(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count for windowing, which costs far more per byte than Spark assumes."""
    row_limit = TASK_ROWS.of(spark)
    n_cores = spark.sparkContext.defaultParallelism
    target_parallelism = min(2 * n_cores, n_rows * TASK_SIZE_RANGE // row_limit)
    return max(
        target_parallelism, -(-n_rows // (LIMITS_PER_TASK * row_limit)), MIN_PARTITIONS
    )


def repartition_by_range(
    rows: DataFrame, order: Sequence[str], n_rows: int
) -> DataFrame:
    """Range-partition about `n_rows` rows, using more partitions than configured if needed."""
    n_partitions = partition_count_for_rows(rows.sparkSession, n_rows)
    if n_partitions > partition_count_for_cores(rows.sparkSession, per_core=2):
        return rows.repartitionByRange(n_partitions, *order)
    return rows.repartitionByRange(*order)


def round_robin_partition_id(
    keys: Sequence[str], piece: str, n_partitions: int
) -> Column:
    """Return a round-robin partition ID for the chunk index `piece`, starting at the key's hash.

    Hashing each chunk separately would often put two chunks of a large key in the same partition.
    """
    return F.expr(
        f"int(pmod(bigint(hash({', '.join(keys)})) + {piece}, {n_partitions}))"
    )


def spread_largest_first(
    rows: DataFrame, size: str, keys: Sequence[str], piece: str, per_core: int
) -> GroupedData:
    """Group rows by `keys` and `piece` for expensive work, scheduling the largest groups first.

    The `size` column holds the key's row count. Each size class is distributed round-robin over its
    own range of partitions. Small groups run last and fill idle cores, which avoids stragglers.
    """
    n_classes = len(SIZE_CLASS_BOUNDS) + 1
    partitions_per_class = (
        partition_count_for_cores(rows.sparkSession, per_core * n_classes) // n_classes
    )
    size_class = sum((F.col(size) < bound).cast("int") for bound in SIZE_CLASS_BOUNDS)
    assigned = rows.withColumn(
        "_task",
        size_class * partitions_per_class
        + round_robin_partition_id(keys, piece, partitions_per_class),
    )
    return assigned.repartitionById(n_classes * partitions_per_class, "_task").groupBy(
        "_task", *keys, piece
    )


def replicate(
    rows: DataFrame, keys: Sequence[str], count: str, index: str, most: int
) -> DataFrame:
    """Replicate each row by its `count` column, numbering the copies from 0 in `index`.

    `most` is the maximum count. If it exceeds `FAN_OUT`, rows are exploded in several stages with a
    shuffle between them, so that no single task has to write every copy of a hot key's row.
    """
    strides = [1]
    while strides[0] * FAN_OUT < most:
        strides.insert(0, strides[0] * FAN_OUT)
    replicated = rows.withColumn(index, F.expr("0L"))
    for stride in strides:
        last_index = f"least({index} + {stride * FAN_OUT}, {count}) - 1"
        replicated = replicated.withColumn(
            index, F.expr(f"explode(sequence({index}, {last_index}, {stride}L))")
        )
        if stride > 1:
            replicated = replicated.repartition(
                partition_count_for_cores(rows.sparkSession, per_core=1), *keys, index
            )
    return replicated
