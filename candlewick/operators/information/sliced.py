"""Score groups in which even a single feature is too large for one task.

Each (group, feature) pair gets a series ID and is range-partitioned into slices. Interior points,
which have three same-label neighbours on both sides within their slice, are scored locally. Only
the few boundary points need a second pass, and only their potential neighbours are stored for it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators.information import packing
from candlewick.operators.information.estimator import (
    N_NEIGHBOURS,
    SCORE_SCHEMA,
    FoldSizesFn,
    to_jittered_points,
    crowding,
    digamma,
    count_same_label_in_radius,
    jitter_from_timestamps,
    radii,
    compute_scale_factor,
    sort_points,
    to_scores,
)
from candlewick.operators.partitioning import MIN_PARTITIONS
from candlewick.session import pin

# Slice bounds are sampled, so the task limit is divided by this factor to leave headroom.
SLICES_PER_TASK_LIMIT = 2
SAMPLES_PER_SLICE = 100

# A boundary point's radius ends within six same-label points of a slice boundary. The rest of the
# margin allows for rounding error.
BOUNDARY_MARGIN_POINTS = 64

_SLICE_SUMMARY_SCHEMA = (
    "series bigint, slice int, n_0 bigint, n_1 bigint, crowding double, lowest binary, "
    "points_0 binary, skipped_0 bigint, middle_0 binary, ends_0 binary, "
    "points_1 binary, skipped_1 bigint, middle_1 binary, ends_1 binary"
)
_BOUNDS_SCHEMA = (
    "series bigint, slice int, other int, point bigint, own_rows int, sign int, rank bigint, "
    "real double, imag double"
)


def score(
    df: DataFrame,
    group_cols: Sequence[str],
    features: Sequence[str],
    sizes: FoldSizesFn,
    max_task_values: int,
) -> DataFrame:
    """Score each `_fold` whose `_n_train` exceeds `max_task_values`.

    The last of `group_cols` must be the group size. The first pass computes each series' scale
    factor and one bound per slice; only these are collected to the driver. The second pass
    shuffles the values to their slices as serialized arrays.
    """
    key_cols = [*group_cols, "_fold", "_n_train"]
    group_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in df.select(*group_cols).dtypes
    )
    key_schema = f"{group_schema}, _fold int, _n_train bigint"
    slice_rows = max(max_task_values // SLICES_PER_TASK_LIMIT, 1)
    stride = slice_rows // SAMPLES_PER_SLICE | 1

    def split_by_fold(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[tuple[tuple, pd.DataFrame]]:
        for batch in batches:
            for key, group_pdf in batch.groupby(group_cols):
                for fold, n in sizes(key[-1]).items():
                    if n > max_task_values and len(
                        fold_pdf := group_pdf[group_pdf["sample_no"] < n]
                    ):
                        yield (*key, fold, n), fold_pdf

    def sample_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for key, fold_pdf in split_by_fold(batches):
            with_jitter = fold_pdf.assign(
                _noise=jitter_from_timestamps(fold_pdf["_time"].to_numpy())
            )
            table = with_jitter[["_noise", *features]].to_numpy(np.float64)
            magnitudes = np.abs(table[:, 1:] / key[-1]).sum(axis=0)
            sampled = table[table[:, 0].view(np.uint64) % stride == 0]
            yield pd.DataFrame([(*key, magnitudes.tobytes(), sampled.tobytes())])

    def compute_layout(samples: pd.DataFrame) -> pd.DataFrame:
        scales = compute_scale_factor(sum(map(np.frombuffer, samples["magnitudes"])))
        step = slice_rows // stride
        jitter, *columns = (
            np.frombuffer(b"".join(samples["drawn"])).reshape(-1, len(scales) + 1).T
        )
        points = [
            to_jittered_points(values, jitter, scale)
            for values, scale in zip(columns, scales)
        ]
        bounds = np.sort(points)[:, step::step]
        return pd.DataFrame(
            [(*samples.iloc[0][key_cols], scales.tobytes(), bounds.tobytes())]
        )

    layouts_df = pin(
        df.mapInPandas(sample_batches, f"{key_schema}, magnitudes binary, drawn binary")
        .groupBy(*key_cols)
        .applyInPandas(compute_layout, f"{key_schema}, scales binary, bounds binary")
        .withColumn("_first", F.monotonically_increasing_id() * len(features))
    )
    layouts = {
        tuple(key): (
            first_series_id,
            np.frombuffer(scales),
            _deserialize_points(bounds).reshape(len(features), -1),
        )
        for *key, scales, bounds, first_series_id in layouts_df.toPandas().itertuples(
            index=False
        )
    }

    def split_into_slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for key, fold_pdf in split_by_fold(batches):
            first_series_id, scales, bounds = layouts[key]
            times, labels = (
                fold_pdf["_time"].to_numpy(),
                fold_pdf["label"].to_numpy() == 1,
            )
            jitter = jitter_from_timestamps(times)
            yield pd.DataFrame(
                (
                    first_series_id + i,
                    slice_id,
                    scales[i],
                    packing.serialize_rows(times[idx], labels[idx], values[idx]),
                )
                for i, values in enumerate(
                    fold_pdf[list(features)].to_numpy(np.float64).T
                )
                for slice_id, idx in _group_by_slice(
                    to_jittered_points(values, jitter, scales[i]), bounds[i]
                )
            )

    n_slices = sum(bounds.size + len(features) for *_, bounds in layouts.values())
    slices_df = pin(
        df.mapInPandas(
            split_into_slices, "series bigint, slice int, scale double, rows binary"
        )
        .repartition(
            max(n_slices // SLICES_PER_TASK_LIMIT, MIN_PARTITIONS), "series", "slice"
        )
        .groupBy("series", "slice")
        .applyInPandas(_summarize_slice, _SLICE_SUMMARY_SCHEMA)
    )
    scores_df = (
        slices_df.select("series", "n_0", "n_1", "crowding")
        .unionByName(_compute_boundary_crowding(slices_df), allowMissingColumns=True)
        .groupBy("series")
        .agg(*(F.sum(name).alias(name) for name in ("n_0", "n_1", "crowding")))
        .mapInPandas(
            lambda totals: map(to_scores, totals), f"series bigint, {SCORE_SCHEMA}"
        )
    )
    series_lookup_df = layouts_df.select(
        *key_cols, "_first", F.posexplode(F.lit(list(features)))
    )
    series_lookup_df = series_lookup_df.selectExpr(
        *key_cols, "col AS feature", "_first + pos AS series"
    )
    return series_lookup_df.join(scores_df, "series").drop("series")


def _group_by_slice(
    points: np.ndarray, bounds: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each non-empty slice's ID and the indices of its points, in ascending order."""
    slice_ids = bounds.searchsorted(points)
    order = slice_ids.astype(np.min_scalar_type(slice_ids.max())).argsort(kind="stable")
    for indices in np.split(order, np.flatnonzero(np.diff(slice_ids[order])) + 1):
        yield int(slice_ids[indices[0]]), indices


def _summarize_slice(key: tuple[int, int], pieces: pd.DataFrame) -> pd.DataFrame:
    """Return one row with the slice's interior `crowding` and each label's boundary data."""
    jitter, labels, (values,) = packing.deserialize_rows(pieces["rows"])
    points = to_jittered_points(values, jitter, pieces["scale"].iloc[0])
    points_0, points_1 = (sort_points(points[labels == label]) for label in (0, 1))
    interior_crowding = crowding(points_0, points_1, slice(N_NEIGHBOURS, -N_NEIGHBOURS))
    min_point = np.concatenate([points_0[:1], points_1[:1]]).min()
    boundary_data = (
        *_serialize_boundary_points(points_0, points_1),
        *_serialize_boundary_points(points_1, points_0),
    )
    return pd.DataFrame(
        [
            (
                *key,
                len(points_0),
                len(points_1),
                interior_crowding,
                min_point.tobytes(),
                *boundary_data,
            )
        ]
    )


def _serialize_boundary_points(
    points: np.ndarray, other_points: np.ndarray
) -> tuple[bytes, int, bytes, bytes]:
    """Serialize the subset of a label's sorted points needed for the second pass.

    Returns the points that may lie within the radii of the other label's boundary points, the
    number of points skipped between them, a pivot in the middle of the skipped range, and this
    label's own boundary points with their neighbours.
    """
    start, stop, pivot = 0, 0, np.complex128()
    if len(other_points) > 2 * BOUNDARY_MARGIN_POINTS:
        start, stop = points.searchsorted(
            other_points[[BOUNDARY_MARGIN_POINTS, -1 - BOUNDARY_MARGIN_POINTS]]
        )
        pivot = other_points[len(other_points) // 2]
    candidates = np.concatenate([points[:start], points[stop:]])
    return (
        candidates.tobytes(),
        stop - start,
        pivot.tobytes(),
        _get_boundary_points(points).tobytes(),
    )


def _to_complex_points(pdf: pd.DataFrame) -> np.ndarray:
    return pdf["real"].to_numpy() + 1j * pdf["imag"].to_numpy()


def _get_boundary_points(points: np.ndarray) -> np.ndarray:
    """Return the boundary points at both ends of a slice, along with their interior neighbours."""
    margin = 2 * N_NEIGHBOURS
    return np.concatenate([points[:margin], points[margin:][-margin:]])


def _deserialize_points(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.complex128)


def _compute_boundary_crowding(slices_df: DataFrame) -> DataFrame:
    """Compute `crowding` for each point whose radius may extend into other slices.

    Radii are computed from the boundary points of all slices. Each radius's lower and upper bounds
    are shuffled to the slices that contain them and ranked among the other label's points. The
    difference between the two ranks is the other-label neighbour count.
    """
    candidates_df = slices_df.drop("ends_0", "ends_1")
    return (
        slices_df.drop("points_0", "points_1")
        .groupBy("series")
        .applyInPandas(_compute_radius_bounds, _BOUNDS_SCHEMA)
        .groupBy("series", "slice")
        .cogroup(candidates_df.groupBy("series", "slice"))
        .applyInPandas(_rank_bounds, _BOUNDS_SCHEMA)
        .groupBy("series", "other", "point", "own_rows")
        .agg(F.expr("own_rows + sum(sign * rank) AS within"))
        .select(
            "series",
            F.pandas_udf(lambda n: digamma(n), "double")("within").alias("crowding"),
        )
    )


def _compute_radius_bounds(summary: pd.DataFrame) -> pd.DataFrame:
    """Return both radius bounds of each boundary point, with rank offsets from preceding slices."""
    summary = summary.sort_values("slice")
    slice_starts = _deserialize_points(b"".join(summary["lowest"]))
    bounds = []
    for label, other_label in ((0, 1), (1, 0)):
        ends = [_deserialize_points(data) for data in summary[f"ends_{label}"]]
        edge_offsets = [
            np.minimum(np.arange(len(end)), np.arange(len(end))[::-1]) for end in ends
        ]
        points = np.concatenate(ends)
        is_boundary = np.concatenate(edge_offsets) < N_NEIGHBOURS
        counts = summary[f"n_{other_label}"].to_numpy()
        for sign in (-1, 1):
            bound = (points + sign * radii(points))[is_boundary]
            slice_indices = np.searchsorted(slice_starts[1:], bound)
            columns = {
                "series": summary["series"].iloc[0],
                "slice": summary["slice"].to_numpy()[slice_indices],
                "other": other_label,
                "point": np.arange(len(bound)),
                "own_rows": count_same_label_in_radius(len(points)),
                "sign": sign,
                "rank": (counts.cumsum() - counts)[slice_indices],
                "real": bound.real,
                "imag": bound.imag,
            }
            bounds.append(pd.DataFrame(columns))
    return pd.concat(bounds)


def _rank_bounds(bounds: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
    """Add each bound's rank within its slice to its rank offset."""
    row = stored.iloc[0]
    query_points = _to_complex_points(bounds)
    ranks = [
        _deserialize_points(row[f"points_{label}"]).searchsorted(query_points)
        + _deserialize_points(row[f"middle_{label}"]).searchsorted(query_points)
        * row[f"skipped_{label}"]
        for label in (0, 1)
    ]
    return bounds.assign(
        rank=bounds["rank"] + np.choose(bounds["other"].to_numpy(), ranks)
    )
