"""Approximate measures stay within their stated error of the exact ones."""

import pytest
from pyspark.sql import functions as F

from encore import queries as Q
from encore.operators import approx, marts


@pytest.fixture(scope="module")
def src(spark, folder):
    return marts.scan_source(Q._clean(spark, folder)).cache()


def test_daily_active_users_within_5_percent(src):
    exact = marts.mart_daily_metrics(src).select("time_period", "dau", "active_items")
    est = approx.approx_daily_active_users(src)
    joined = exact.join(est, "time_period", "full")
    bad = joined.where(
        F.col("dau_estimate").isNull()
        | (F.abs(F.col("dau_estimate") - F.col("dau")) > 0.05 * F.col("dau"))
        | (F.abs(F.col("active_items_estimate") - F.col("active_items")) > 0.05 * F.col("active_items"))
    )
    assert bad.count() == 0 and joined.count() == exact.count()


def test_item_listeners_within_5_percent(src):
    exact = marts.mart_content_health(src).where("listens > 0").select("item_id", "listeners")
    est = approx.approx_item_listeners(src)
    joined = exact.join(est, "item_id", "full")
    bad = joined.where(F.col("listeners_estimate").isNull() | (F.abs(F.col("listeners_estimate") - F.col("listeners")) > 0.05 * F.col("listeners")))
    assert bad.count() == 0 and joined.count() == exact.count()


def test_track_length_p99_rank_error(spark, folder):
    raw = Q.raw_events(spark, folder)
    est = approx.approx_track_length_p99(raw).first()
    for column, value in (("track_length_seconds", est.length_p99_estimate), ("played_ratio_pct", est.ratio_p99_estimate)):
        values = raw.where("event_type = 'listen'").where(F.col(column).isNotNull()).select(column)
        n = values.count()
        target = int((n - 1) * 0.99 + 0.5)
        below = values.where(F.col(column) < value).count()
        upto = values.where(F.col(column) <= value).count()
        # Positions below..upto-1 hold the estimate; one of them must be within 0.001 n of the target.
        assert upto > below and below - 0.001 * n <= target <= upto - 1 + 0.001 * n


def test_top_tracks_bounds(src):
    listens = src.where("event_type = 'listen'")
    total = listens.count()
    exact = listens.groupBy("item_id").count()
    kth = exact.select(F.col("count")).orderBy(F.col("count").desc()).limit(100).agg(F.min("count")).first()[0]
    est = approx.approx_top_tracks(src).join(exact, "item_id")
    assert est.where(F.abs(F.col("listens_estimate") - F.col("count")) > 0.0001 * total).count() == 0
    assert est.where(F.col("count") < kth - 0.0002 * total).count() == 0
    must = exact.where(F.col("count") > kth + 0.0002 * total).join(est.select("item_id"), "item_id", "left_anti")
    assert must.count() == 0
    hit = exact.orderBy(F.col("count").desc()).first().item_id
    assert est.where(F.col("item_id") == hit).count() == 1
