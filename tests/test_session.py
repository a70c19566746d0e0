"""Test checkpoint directory configuration and concurrent actions in a shared session."""

from threading import Barrier
from types import SimpleNamespace

import pytest

from candlewick.session import (
    CHECKPOINT_DIR,
    JOB_DESCRIPTION,
    pin,
    scratch_path,
    get_shared_dir,
    run_concurrently,
    step,
)


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR)
    assert "ReliableCheckpointRDD" in pin(spark.range(3)).rdd.toDebugString().decode()
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert scratch_path(spark, "x").startswith(checkpoint_dir)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_explicit_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=CHECKPOINT_DIR):
        get_shared_dir(session)


def test_actions_run_concurrently_and_inherit_job_description(spark):
    start_barrier = Barrier(2, timeout=60)

    def run_count(n_rows):
        start_barrier.wait()
        return spark.range(n_rows).count(), spark.sparkContext.getLocalProperty(
            JOB_DESCRIPTION
        )

    with step(spark, "Counting"):
        results = run_concurrently(spark, lambda: run_count(3), lambda: run_count(5))
    assert results == [(3, "Counting"), (5, "Counting")]


def test_action_error_is_raised_after_other_actions_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(4).count())
        )
    assert counts == [4]
