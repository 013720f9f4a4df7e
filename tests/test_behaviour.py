"""Sessions, retention, tiers and sync profiles keep the totals of the tables they come from."""

from pyspark.sql import functions as F

from encore import queries as Q
from encore.operators import cleaning
from encore.operators.behaviour import listening_sessions
from tests.events import action, listen, log


def test_totals_agree_with_marts(spark, folder):
    def total(df, c):
        return df.agg(F.sum(c)).first()[0]

    folder = folder.replace("sf0.01", "sf0.001")
    assert total(Q.tier_weekly_completion(spark, folder), "listens") == total(Q.mart_daily_metrics(spark, folder), "listens")
    assert total(Q.user_retention_by_segment(spark, folder), "users") == Q.mart_user_segments(spark, folder).count()
    assert total(Q.offline_sync_profile(spark, folder), "offline_sync_bins") == Q.velocity_profile(spark, folder).first()["offline_sync_bins"]


def test_sessions_split_after_the_gap(spark):
    rows = [listen(1, 0, 5), action(1, 1800, 5, "like"), listen(1, 3605, 6), listen(1, 3605, 7), listen(2, 0, 5)]
    got = sorted(tuple(r)[:4] for r in listening_sessions(cleaning.clean_events(log(spark, rows))).collect())
    assert got == [(1, 0, 1800, 2), (1, 3605, 3605, 2), (2, 0, 0, 1)]
