"""Test that sample processing avoids unnecessary shuffles and checkpoints."""

from pathlib import Path
from time import monotonic, sleep
from types import SimpleNamespace

import pytest

from candlewick.operators.information import mutual_information, whole
from candlewick.operators.series import Series
from candlewick.plans.experiment import Experiment, LeakFreeFolds
from candlewick.queries import datasets, inputs, modelling
from candlewick.schema import CANDIDATE_FEATURES, MEMBER_COLUMNS
from candlewick.session import pin
from tests.helpers import make_bars_df, get_executed_plan, make_random_bars


@pytest.fixture
def bars(spark):
    return make_bars_df(
        spark,
        A=make_random_bars(600, 1),
        B=make_random_bars(900, 2),
        few=make_random_bars(80, 3),
    )


def test_checkpointed_short_series_are_scored_without_shuffle(bars):
    assert "Exchange" not in get_executed_plan(
        Experiment(Series.of(bars)).fold_feature_scores()
    )


def test_long_series_values_are_shuffled_once_for_all_folds(spark, monkeypatch):
    shuffle_bytes = []
    original_spread = whole.spread_largest_first

    def spy_spread(df, *args, **kwargs):
        shuffle_bytes.append(df.selectExpr("sum(length(rows))").first()[0])
        return original_spread(df, *args, **kwargs)

    monkeypatch.setattr(whole, "spread_largest_first", spy_spread)
    Experiment(
        Series(None, make_bars_df(spark, A=make_random_bars(900, 2)), 2)
    ).fold_feature_scores()
    assert 0 < sum(shuffle_bytes) < 900 * len(CANDIDATE_FEATURES) * 8


def test_feature_matrix_checkpoints_only_selected_features(spark, odd_dir, monkeypatch):
    dataframe_cls = type(spark.range(0))
    checkpointed_cols = set()
    original_checkpoint = dataframe_cls.checkpoint

    def spy_checkpoint(df):
        checkpointed_cols.update(df.columns)
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", spy_checkpoint)
    datasets.feature_matrix(spark, odd_dir)
    assert "feature_names" in checkpointed_cols
    assert checkpointed_cols.isdisjoint(CANDIDATE_FEATURES)


def test_backtest_does_not_checkpoint_member_scores_again(spark, monkeypatch):
    dataframe_cls = type(spark.range(0))
    checkpointed_cols = set()
    original_checkpoint = dataframe_cls.checkpoint

    def spy_checkpoint(df):
        checkpointed_cols.update(df.columns)
        return original_checkpoint(df)

    value_exprs = (
        f"0.6D AS {c}" for c in (*MEMBER_COLUMNS.values(), "p", "close", "next_return")
    )
    key_exprs = ("'A' AS symbol", "1 AS fold")
    scored_df = spark.range(3).selectExpr(
        *key_exprs, "timestamp_seconds(id) AS ts", *value_exprs
    )
    thresholds_df = spark.range(1).selectExpr(*key_exprs, "0.5D AS carried_threshold")
    experiment = SimpleNamespace(
        leak_free=LeakFreeFolds(None, scored_df, thresholds_df)
    )
    monkeypatch.setattr(inputs, "experiment", lambda *_: experiment)
    monkeypatch.setattr(dataframe_cls, "checkpoint", spy_checkpoint)
    assert modelling.signal_backtest(spark, "unused").where("traded").count() == 3
    assert checkpointed_cols.isdisjoint(MEMBER_COLUMNS.values())


def test_pin_cleans_up_shuffle_files(spark):
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(local_dir) for local_dir in disk_manager.localDirsString()]

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    df = spark.range(1_000).repartition(3)
    checkpointed_df = pin(df)
    deadline = monotonic() + 10
    while list_shuffle_files() - files_before and monotonic() < deadline:
        sleep(0.1)
    assert list_shuffle_files() <= files_before
    assert checkpointed_df.count() == df.count() == 1_000
