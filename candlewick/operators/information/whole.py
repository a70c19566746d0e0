"""Mutual information scoring for groups where at least one full feature column fits in a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from candlewick.operators.information import packing
from candlewick.operators.information.estimator import (
    SCORE_SCHEMA,
    FoldSizesFn,
    to_jittered_points,
    crowding,
    jitter_from_timestamps,
    sort_points,
    to_scores,
)
from candlewick.operators.partitioning import spread_largest_first


def score(
    df: DataFrame,
    group_cols: Sequence[str],
    features: Sequence[str],
    sizes: FoldSizesFn,
    max_task_values: int,
    per_core: int,
) -> DataFrame:
    """Score the features of each `_fold` whose `_n_train` is at most `max_task_values`.

    The last of `group_cols` must hold the group's row count. Each group's features are split into
    bundles of at most `max_task_values` values, so that a bundle fits in one task. Bundles are
    shuffled once as serialized arrays and reused across folds.
    """
    size_col = group_cols[-1]
    group_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in df.select(*group_cols).dtypes
    )

    def get_fold_ends(n_rows: int) -> list[int]:
        return sorted(n for n in sizes(n_rows).values() if n <= max_task_values)

    def split_features(n_rows: int) -> list[list[str]]:
        bundle_size = max_task_values // n_rows
        return [
            list(features[i : i + bundle_size])
            for i in range(0, len(features), bundle_size)
        ]

    def serialize_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, group_pdf in batch.groupby(group_cols):
                fold_ends = get_fold_ends(key[-1])
                if len(
                    train_pdf := group_pdf[
                        group_pdf["sample_no"] < max(fold_ends, default=0)
                    ]
                ):
                    payloads = (
                        _serialize_with_fold_tags(train_pdf, names, fold_ends)
                        for names in split_features(fold_ends[-1])
                    )
                    yield pd.DataFrame(
                        (*key, *bundle) for bundle in enumerate(payloads)
                    )

    def score_bundle(bundle_pdf: pd.DataFrame) -> pd.DataFrame:
        first_row = bundle_pdf.iloc[0]
        fold_ends = get_fold_ends(first_row[size_col])
        names = split_features(fold_ends[-1])[first_row["bundle"]]
        jitter, tags, columns = packing.deserialize_rows(bundle_pdf["rows"])
        block_ids, labels = np.divmod(tags, 2)

        def compute_fold_totals(n: int) -> dict[str, object]:
            train_mask = block_ids <= fold_ends.index(n)
            return _compute_feature_totals(
                names,
                (values[train_mask] for values in columns),
                labels[train_mask],
                jitter[train_mask],
            )

        fold_totals = (
            {
                **first_row[group_cols],
                "_fold": fold,
                "_n_train": n,
                **compute_fold_totals(n),
            }
            for fold, n in sizes(first_row[size_col]).items()
            if n in fold_ends
        )
        return to_scores(pd.concat(map(pd.DataFrame, fold_totals), ignore_index=True))

    serialized = df.mapInPandas(
        serialize_batches, f"{group_schema}, bundle int, rows binary"
    )
    by_bundle = spread_largest_first(
        serialized, size_col, group_cols, "bundle", per_core
    )
    schema = (
        f"{group_schema}, _fold int, _n_train bigint, feature string, {SCORE_SCHEMA}"
    )
    return by_bundle.applyInPandas(score_bundle, schema)


def _serialize_with_fold_tags(
    pdf: pd.DataFrame, names: list[str], fold_ends: Sequence[int]
) -> bytes:
    """Serialize rows, tagging each with 2 * (number of folds that end before it) + its label."""
    tags = 2 * np.searchsorted(fold_ends, pdf["sample_no"], "right") + (
        pdf["label"].to_numpy() == 1
    )
    return packing.serialize_rows(
        pdf["_time"].to_numpy(), tags, pdf[names].to_numpy(np.float64).T
    )


def score_prefixes(
    df: DataFrame, features: Sequence[str], sizes: FoldSizesFn
) -> DataFrame:
    """Score all folds of a symbol in one task, without replicating its rows per fold."""

    def score_symbol(samples: pd.DataFrame) -> pd.DataFrame:
        sorted_samples = samples.sort_values("sample_no")
        labels, timestamps, *columns = (
            sorted_samples[c].to_numpy() for c in ("label", "_time", *features)
        )
        jitter = jitter_from_timestamps(timestamps)
        fold_totals = (
            {"symbol": samples["symbol"].iloc[0], "fold": fold, "n_train": n}
            | _compute_feature_totals(
                features, (values[:n] for values in columns), labels[:n], jitter[:n]
            )
            for fold, n in sizes(len(samples)).items()
        )
        return to_scores(pd.concat(map(pd.DataFrame, fold_totals), ignore_index=True))

    schema = f"symbol string, fold int, n_train bigint, feature string, {SCORE_SCHEMA}"
    return df.groupBy("symbol").applyInPandas(score_symbol, schema)


def _compute_feature_totals(
    names: Sequence[str],
    columns: Iterable[np.ndarray],
    labels: np.ndarray,
    jitter: np.ndarray,
) -> dict[str, object]:
    is_positive = labels == 1
    feature_points = (to_jittered_points(values, jitter) for values in columns)
    by_label = (
        (sort_points(points[~is_positive]), sort_points(points[is_positive]))
        for points in feature_points
    )
    return {
        "feature": list(names),
        "n_0": (~is_positive).sum(),
        "n_1": is_positive.sum(),
        "crowding": [
            crowding(negatives, positives) for negatives, positives in by_label
        ],
    }
