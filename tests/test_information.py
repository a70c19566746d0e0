"""Test whole-group and sliced mutual information against a brute-force reference."""

import numpy as np
import pandas as pd
import pytest

from candlewick.operators.information import (
    estimator,
    mutual_information,
    packing,
    sliced,
)
from candlewick.operators.information.estimator import digamma
from candlewick.operators.selection import (
    collect_feature_lists,
    rank_features,
    selection_stability,
    with_feature_values,
)
from tests.brute_force import exact_digamma, knn_mutual_information
from tests.helpers import START, records, override_size_limits


def make_symbol_frame(symbol, labels, **features):
    timestamps = pd.date_range(START, periods=len(labels), freq="s")
    columns = {
        "symbol": symbol,
        "ts": timestamps,
        "n": len(labels),
        "label": labels.astype("int32"),
    }
    return pd.DataFrame(columns | features)


def collect_feature_scores(spark, pdf, features):
    scores_df = mutual_information(
        spark.createDataFrame(pdf), ["symbol"], features, "n"
    )
    return {(r.symbol, r.feature): (r.n_rows, r.score) for r in scores_df.collect()}


@pytest.fixture(scope="module")
def frame():
    rng = np.random.default_rng(0)
    groups = []
    for symbol, n, n_positives in [
        ("mixed", 900, 130),
        ("none", 300, 0),
        ("all", 40, 40),
    ] + [(f"{count} rises", 250, count) for count in (1, 2, 3, 4, 7)]:
        labels = rng.permutation(np.arange(n) < n_positives).astype(int)
        features = {
            "telling": rng.normal(labels * 2.0),
            "separating": rng.random(n) + labels * 5,
            "idle": rng.normal(size=n) * 1e-6,
            "huge": rng.uniform(-1, 1, n) * (0.7 + labels) * 1e308,
            "ticks": rng.poisson(2 + 3 * labels) * 0.01,
            "constant": np.zeros(n),
        }
        groups.append(make_symbol_frame(symbol, labels, **features))
    return pd.concat(groups)


FEATURES = ["telling", "separating", "idle", "huge", "ticks", "constant"]


def test_digamma_matches_harmonic_numbers():
    n = np.arange(1, 5_000)
    np.testing.assert_allclose(digamma(n), exact_digamma(n), rtol=0, atol=1e-11)


def test_scores_match_brute_force_reference(spark, frame):
    scores = collect_feature_scores(spark, frame, FEATURES)
    rng = np.random.default_rng(1)
    for symbol, symbol_pdf in frame.groupby("symbol"):
        labels = symbol_pdf["label"].to_numpy()
        for feature in ("telling", "separating", "idle", "huge"):
            expected = knn_mutual_information(
                symbol_pdf[feature].to_numpy() / 4, labels
            )
            assert scores[symbol, feature] == pytest.approx(expected, abs=1e-9)
        for feature in ("ticks", "constant"):
            jittered = symbol_pdf[feature].to_numpy() + 1e-12 * rng.normal(
                size=len(symbol_pdf)
            )
            sampling_error = 2 / np.sqrt(len(symbol_pdf))
            assert scores[symbol, feature] == pytest.approx(
                knn_mutual_information(jittered, labels), abs=sampling_error
            )


@pytest.mark.parametrize("task_rows", [15, 48, 280])
def test_sliced_scores_match_whole_group_scores(spark, frame, task_rows):
    whole_scores = collect_feature_scores(spark, frame, FEATURES)
    with override_size_limits(spark, task_rows=task_rows):
        sliced_scores = collect_feature_scores(spark, frame, FEATURES)
    assert sliced_scores == {
        key: pytest.approx(value, abs=1e-11) for key, value in whole_scores.items()
    }


def test_nested_fold_scores_match_independent_groups_on_both_code_paths(spark, frame):
    mixed_pdf = frame[frame["symbol"] == "mixed"]
    fold_sizes = {1: 200, 2: 400, 3: 600, 4: 850}
    fold_pdfs = [
        mixed_pdf.head(n).assign(symbol=str(fold), n=n)
        for fold, n in fold_sizes.items()
    ]
    expected = collect_feature_scores(spark, pd.concat(fold_pdfs), FEATURES)
    samples_df = spark.createDataFrame(
        mixed_pdf.assign(sample_no=range(len(mixed_pdf)))
    )
    with override_size_limits(spark, task_rows=80):
        scores_df = mutual_information(
            samples_df, ["symbol"], FEATURES, "n", sizes=lambda _: fold_sizes
        )
    scores = {
        (str(r.fold), r.feature): (r.n_rows, r.score) for r in scores_df.collect()
    }
    assert scores == {
        key: pytest.approx(value, abs=1e-11) for key, value in expected.items()
    }


def test_jitter_tiebreak_applies_only_to_colliding_points(monkeypatch):
    rng = np.random.default_rng(0)
    original_radii = estimator.radii
    complex_counts = []
    points = estimator.to_jittered_points(
        np.full(100_000, 1.5), rng.uniform(-2, 2, 100_000)
    )
    negatives = estimator.sort_points(points[:70_000])
    positives = estimator.sort_points(points[70_000:])
    np.testing.assert_array_equal(negatives, np.sort(points[:70_000]))
    neighbor_counts = [
        other_class.searchsorted(same_class + original_radii(same_class))
        - other_class.searchsorted(same_class - original_radii(same_class))
        for same_class, other_class in ((negatives, positives), (positives, negatives))
    ]

    def spy_radii(*args):
        radii = original_radii(*args)
        complex_counts.append(len(radii) * np.iscomplexobj(radii))
        return radii

    monkeypatch.setattr(estimator, "radii", spy_radii)
    expected = digamma(3 + np.concatenate(neighbor_counts)).sum()
    assert estimator.crowding(negatives, positives) == pytest.approx(
        expected, rel=1e-12
    )
    assert 0 < sum(complex_counts) < len(points) // 10


def test_slices_checkpoint_only_boundary_points(spark, monkeypatch):
    rng = np.random.default_rng(2)
    n_rows = 30_000
    point_counts = []
    original_pin = sliced.pin
    labels = rng.random(n_rows) < 0.3
    pdf = make_symbol_frame(
        "A",
        labels,
        level=rng.normal(labels * 0.3),
        ticks=rng.poisson(2 + labels) * 0.01,
    )

    def spy_pin(df):
        df = original_pin(df)
        if "points_0" in df.columns:
            point_counts.extend(
                len(row.points_0 + row.points_1) // 16 for row in df.collect()
            )
        return df

    monkeypatch.setattr(sliced, "pin", spy_pin)
    whole_scores = collect_feature_scores(spark, pdf, ["level", "ticks"])
    with override_size_limits(spark, task_rows=6_000):
        sliced_scores = collect_feature_scores(spark, pdf, ["level", "ticks"])
    assert sliced_scores == {
        key: pytest.approx(value, abs=1e-11) for key, value in whole_scores.items()
    }
    assert 0 < sum(point_counts) < 2 * n_rows // 5


def test_constant_feature_scores_near_zero_on_large_group(spark):
    df = spark.range(3_000_000).selectExpr(
        "'tied' AS symbol",
        "timestamp_seconds(id) AS ts",
        "3000000L AS n",
        "int(rand(3) < 0.3) AS label",
        "1.5D AS constant",
    )
    (row,) = mutual_information(df, ["symbol"], ["constant"], "n").collect()
    assert row.n_rows == 3_000_000
    assert row.score < 0.001


def test_ranking_breaks_ties_by_name_and_stability_counts_folds(spark):
    scores_df = spark.createDataFrame(
        [("A", 1, "y", 0.0), ("A", 1, "x", 0.0), ("A", 1, "z", 0.2)]
        + [("A", 2, "y", 0.3), ("A", 2, "x", 0.0), ("A", 2, "z", 0.2)],
        "symbol string, fold int, feature string, score double",
    )
    ranked_df = selection_stability(
        rank_features(scores_df, ["symbol", "fold"]), count=2
    )
    assert [
        (row["feature"], row["selected"], row["n_folds_selected"])
        for row in records(ranked_df, "fold", "feature_rank")
    ] == [
        ("z", True, 2),
        ("x", True, 1),
        ("y", False, 1),
        ("y", True, 1),
        ("z", True, 2),
        ("x", False, 1),
    ]


def test_features_are_ordered_by_rank_per_symbol(spark):
    features_df = spark.createDataFrame(
        [(symbol, 1.0, 2.0, 3.0) for symbol in "ABC"],
        "symbol string, x double, y double, z double",
    )
    selected_df = spark.createDataFrame(
        [("A", 2, "x"), ("A", 1, "z"), ("B", 1, "y")],
        "symbol string, feature_rank int, feature string",
    )
    matrix_df = with_feature_values(
        features_df, collect_feature_lists(selected_df, ["symbol"]), ["x", "y", "z"]
    )
    assert {
        r.symbol: (r.feature_names, r.feature_values) for r in matrix_df.collect()
    } == {
        "A": (["z", "x"], [3.0, 1.0]),
        "B": (["y"], [2.0]),
    }


@pytest.mark.parametrize(
    "times", [[0], [5, 5, 5], [60, 120, 300], [2**57, -(2**55), 7, -1]]
)
def test_serialization_round_trips_and_derives_jitter_from_timestamp_hash(spark, times):
    values = np.array([[-0.0, 5e-324, 1e308, 0.1], [1.5, -2.5, np.inf, 3.0]])[
        :, : len(times)
    ]
    tags = np.arange(len(times)) * 300
    timestamps_df = spark.createDataFrame([(time,) for time in times], "micros bigint")
    hashes = [
        row[0]
        for row in timestamps_df.selectExpr(
            "xxhash64(timestamp_micros(micros))"
        ).collect()
    ]
    jitter, decoded_tags, decoded_values = packing.deserialize_rows(
        [packing.serialize_rows(np.array(times), tags, values)] * 2
    )
    assert jitter.tolist() == [hash_value / 2.0**62 for hash_value in hashes] * 2
    assert decoded_tags.tolist() == tags.tolist() * 2
    assert decoded_values.tobytes() == np.tile(values, 2).tobytes()


def test_sliced_shuffle_payload_excludes_jitter(spark, monkeypatch):
    rng = np.random.default_rng(3)
    n_rows = 30_000
    shuffle_bytes = []
    pdf = make_symbol_frame(
        "A", rng.random(n_rows) < 0.3, level=rng.normal(size=n_rows)
    )
    dataframe_cls = type(spark.range(0))
    original_repartition = dataframe_cls.repartition

    def spy_repartition(df, *args):
        (binary_col,) = (name for name, dtype in df.dtypes if dtype == "binary")
        shuffle_bytes.append(df.selectExpr(f"sum(length({binary_col}))").first()[0])
        return original_repartition(df, *args)

    monkeypatch.setattr(dataframe_cls, "repartition", spy_repartition)
    with override_size_limits(spark, task_rows=20_000):
        collect_feature_scores(spark, pdf, ["level"])
    assert 0 < sum(shuffle_bytes) < 10 * n_rows
