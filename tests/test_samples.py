"""Test walk-forward folds and class weights."""

import pytest

from candlewick.operators.samples import WalkForward, class_weights
from tests.helpers import records


def numbered(spark, n_samples):
    return spark.range(n_samples).selectExpr(
        "'A' AS symbol",
        "timestamp_seconds(id) AS ts",
        "int(id % 5 = 0) AS label",
        "id AS sample_no",
        f"{n_samples}L AS n_samples",
    )


def test_remainder_rows_are_assigned_to_training(spark):
    splitter = WalkForward()
    samples_df = numbered(spark, 631)
    expected = [(n_train, 105) for n_train in (106, 211, 316, 421, 526)]
    for folds_df in (
        splitter.describe(samples_df),
        splitter.sizes(samples_df.where("sample_no = 0")),
    ):
        assert [
            (row["n_train"], row["n_val"]) for row in records(folds_df, "fold")
        ] == expected


def test_validation_rows_immediately_follow_training_rows(spark):
    def collect_samples_by_fold(df):
        return df.toPandas().groupby("fold")["sample_no"].apply(sorted).to_dict()

    splitter = WalkForward(n_folds=2)
    samples_df = numbered(spark, 8)
    assert collect_samples_by_fold(splitter.validation(samples_df)) == {
        1: [4, 5],
        2: [6, 7],
    }
    assert collect_samples_by_fold(
        splitter.training(samples_df, [*splitter.folds, splitter.refit])
    ) == {
        1: [*range(4)],
        2: [*range(6)],
        3: [*range(8)],
    }


def test_class_weights_balance_labels(spark):
    mixed_df = spark.range(34_950).selectExpr(
        "'mixed' AS symbol", "int(id < 3953) AS label"
    )
    single_class_df = spark.range(9).selectExpr("'single' AS symbol", "0 AS label")
    weights = records(
        class_weights(mixed_df.union(single_class_df), ["symbol"]), "symbol", "label"
    )
    assert [row["class_weight"] for row in weights] == pytest.approx(
        [0.563764, 4.420693, 1]
    )
