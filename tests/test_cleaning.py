"""Tests for rows rejected during cleaning."""

from candlewick.operators.cleaning import get_rejected_rows
from tests.helpers import make_raw_feed_df, get_executed_plan, override_size_limits


def test_rejected_rows_plan_has_no_join_regardless_of_revision_count(
    spark, stored_plans
):
    feed_df = make_raw_feed_df(
        spark, (1, "A", 0, 5), (1, "A", 0, 5), (2, "A", 0, 6), (3, "A", 1, 0)
    )
    with override_size_limits(spark, broadcast_rows=0):
        rejected_df = get_rejected_rows(feed_df)
    assert stored_plans == []
    assert "Join" not in get_executed_plan(rejected_df)
    actual = sorted(rejected_df.select("seq", "reason", "n_copies").collect())
    assert actual == [(1, "superseded", 2), (3, "not_positive", 1)]
