"""Nearest-neighbour estimation of mutual information between continuous features and the label.

`estimator` defines the statistic, which in one dimension requires only sorted values. Groups in
which each feature fits in a single task are scored by `whole`, and larger groups by `sliced`. Both
produce the same scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from candlewick.operators.information import sliced, whole
from candlewick.operators.information.estimator import FoldSizesFn
from candlewick.operators.partitioning import partition_count_for_rows
from candlewick.session import TASK_ROWS


def mutual_information(
    df: DataFrame,
    key_cols: Sequence[str],
    features: Sequence[str],
    size_col: str,
    groups_df: DataFrame | None = None,
    sizes: FoldSizesFn | None = None,
) -> DataFrame:
    """Return the `score` in nats and the sample count `n_rows` for each group and `feature`.

    `df` is scanned several times. It must contain `label`, a `ts` that is unique within the group,
    and the group's row count in `size_col`, which is kept in the output. Labels with only one row
    are ignored. Ties are broken by jitter hashed from the timestamp, so scores are deterministic.
    Passing `groups_df`, with one row per group including `size_col`, saves a scan of `df`.

    If `sizes` is given, each `fold` of a group is scored on its first `n_train` rows, starting at
    `sample_no` 0.
    """
    group_cols = [*key_cols, size_col]
    spark = df.sparkSession
    sample_no = F.col("sample_no") if sizes else F.lit(0).alias("sample_no")
    input_df = df.select(*group_cols, sample_no, "label", _time(df), *features)
    fold_sizes = sizes or (lambda n: {0: n})
    max_task_values = TASK_ROWS.of(spark) * len(features)
    groups_df = df.select(*group_cols).distinct() if groups_df is None else groups_df
    max_group_rows, total_rows = (
        n or 0 for n in groups_df.agg(F.max(size_col), F.sum(size_col)).first()
    )

    prefix_df = input_df.where(F.col("sample_no") < max_task_values)
    partitions_per_core = max(
        partition_count_for_rows(spark, total_rows)
        // spark.sparkContext.defaultParallelism,
        1,
    )
    scores_df = whole.score(
        prefix_df,
        group_cols,
        features,
        fold_sizes,
        max_task_values,
        partitions_per_core,
    )
    if max_group_rows > max_task_values:
        large_df = input_df.where(F.col(size_col) > max_task_values)
        scores_df = scores_df.unionByName(
            sliced.score(large_df, group_cols, features, fold_sizes, max_task_values)
        )
    renames = {"_fold": "fold", "_n_train": "n_train"}
    return scores_df.withColumnsRenamed(renames) if sizes else scores_df.drop(*renames)


def prefix_mutual_information(
    samples: DataFrame, features: Sequence[str], sizes: FoldSizesFn
) -> DataFrame:
    """Compute mutual information per `symbol` and `fold`, for symbols known to fit in one task.

    `sizes` maps a symbol's sample count to each fold's `n_train`, the number of rows used starting
    at `sample_no` 0. `samples` is scanned once, with no shuffle if already partitioned by symbol.
    """
    input_df = samples.select("symbol", "sample_no", "label", _time(samples), *features)
    return whole.score_prefixes(input_df.where("symbol IS NOT NULL"), features, sizes)


def _time(df: DataFrame) -> Column:
    """Return each row's integer jitter seed: `ts` in microseconds, falling back to its hash."""
    micros = (
        [F.unix_micros("ts")] if df.schema["ts"].dataType == TimestampType() else []
    )
    return F.coalesce(*micros, F.xxhash64("ts")).alias("_time")
