"""Boundary cases of cleaning, playback, bands, periods, segments, tiers and statistics."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from encore.functions import columns as C
from encore.functions.stats import global_rank, interpolated_quantiles, nearest_rank, top_share_ends
from encore.operators import cleaning, marts, profiling, quality
from encore.operators.validation import unexpected_labels
from encore.plans.curate import MisalignedTimestampsError, guard_alignment
from encore.sources.events import MissingColumnsError, require_columns
from tests.events import action, listen, log


def bin_rows(uid, ts, n):
    return [listen(uid, ts, 1000 + i, ratio=i % 100) for i in range(n)]


def test_velocity_limits(spark):
    rows = bin_rows(1, 0, 20) + bin_rows(2, 0, 21) + bin_rows(3, 0, 100) + bin_rows(4, 0, 101)
    # 100 distinct rows plus one exact copy: still an offline sync, not a bot session.
    rows += bin_rows(5, 0, 100) + [bin_rows(5, 0, 1)[0]]
    rows += [listen(4, 5, 7)]
    bins = {(r.uid, r.timestamp): r for r in cleaning.velocity_bins(cleaning.valid_events(log(spark, rows))).collect()}
    assert [(bins[u, 0].is_bot_session, bins[u, 0].is_offline_sync) for u in (1, 2, 3, 5)] == [
        (False, False), (False, True), (False, True), (False, True)
    ]
    assert bins[4, 0].is_bot_session and bins[5, 0].events_in_5s == 100
    clean = cleaning.clean_events(log(spark, rows))
    user4 = clean.where("uid = 4").collect()
    # The bot bin leaves; the same user's other row stays, flagged.
    assert len(user4) == 1 and user4[0].is_suspected_bot_user and user4[0].timestamp == 5


def test_validity(spark):
    rows = [
        listen(1, 0, 1, length=0), listen(1, 5, 2, length=14401), listen(1, 10, 3, length=1),
        listen(1, 15, 4, length=14400), listen(1, 20, 5, ratio=150),
        (1, 25, 6, 1, 40, 200, "like"), (1, 30, 7, 1, None, 200, "listen"),
        (None, 35, 8, 1, 50, 200, "listen"), (1, 40, 9, 2, 50, 200, "listen"), (1, 45, 10, None, 50, 200, "listen"),
        (1, 50, 11, 1, 50, 200, "LIKE"),
    ]
    kept = sorted(r.item_id for r in cleaning.valid_events(log(spark, rows)).collect())
    assert kept == [3, 4, 5]


def test_duplicates(spark):
    same = [action(1, 0, 1, "like"), action(1, 0, 1, "like")]
    differ = [action(2, 0, 1, "like", organic=1), action(2, 0, 1, "like", organic=0)]
    q = quality.quality_counters(log(spark, same + differ)).first()
    assert q.exact_duplicate_rows == 1 and q.unique_rows == 3


def test_playback(spark):
    df = C.with_playback(log(spark, [listen(1, 0, 1, ratio=50), listen(1, 5, 2, ratio=150), (1, 10, 3, 1, None, 200, "listen")]))
    got = {r.item_id: (r.played_seconds_raw, r.played_seconds_capped) for r in df.collect()}
    assert got == {1: (100.0, 100.0), 2: (300.0, 200.0), 3: (None, None)}


def test_bands(spark):
    ratios = [9, 10, 49, 50, 89, 90, 100, 101, None]
    df = log(spark, [(1, i * 5, i, 1, r, 200, "listen") for i, r in enumerate(ratios)])
    got = [r.band for r in df.select(C.completion_band().alias("band")).collect()]
    assert got == ["0-9%", "10-49%", "10-49%", "50-89%", "50-89%", "90-100%", "90-100%", ">100%", ">100%"]
    bands = profiling.completion_bands(log(spark, [listen(1, 0, 1, ratio=5)])).collect()
    assert [(b.band_order, b.events) for b in bands] == [(1, 1), (2, 0), (3, 0), (4, 0), (5, 0)]


def test_periods(spark):
    df = log(spark, [listen(1, 86395, 1), listen(1, 86400, 2)])
    assert [r[0] for r in df.select(C.period(86400)).collect()] == [0, 1]
    assert [r[0] for r in df.select(C.period(17280)).collect()] == [4, 5]


def test_segments(spark):
    pairs = [(0, 0), (4, 4), (5, 4), (10, 8), (5, 1), (10, 7), (10, 3)]
    df = spark.createDataFrame(pairs, "total long, organic long").withColumn("algo", F.col("total") - F.col("organic"))
    got = [r[0] for r in df.select(C.segment(F.col("total"), F.col("organic"), F.col("algo"))).collect()]
    assert got == ["Cold", "Cold", "Explorer", "Explorer", "Passive", "Mixed", "Mixed"]


@pytest.mark.parametrize("n,sizes", [(1, (1, 0, 0)), (5, (1, 0, 4)), (6, (1, 1, 4)), (100, (1, 19, 80)), (101, (2, 19, 80)), (250, (3, 47, 200))])
def test_tier_sizes(spark, n, sizes):
    likes = spark.range(n).select(F.lit(1).cast("long").alias("uid"), F.col("id").alias("item_id"),
                                  F.lit(0).cast("long").alias("timestamp"), F.lit(1).alias("is_organic"))
    tiers = {r.content_tier: r["count"] for r in marts.compact_content_health(likes).groupBy("content_tier").count().collect()}
    assert tuple(tiers.get(t, 0) for t in ("Head", "Torso", "Tail")) == sizes


def test_tier_ties_go_to_lower_id(spark):
    likes = spark.range(6).select(F.lit(1).cast("long").alias("uid"), (10 - F.col("id")).alias("item_id"),
                                  F.lit(0).cast("long").alias("timestamp"), F.lit(1).alias("is_organic"))
    head = marts.compact_content_health(likes).where("content_tier = 'Head'").first()
    assert head.item_id == 5


def test_global_rank_matches_row_number(spark):
    df = spark.range(5000).select(F.col("id").alias("k"), ((F.col("id") * 7919) % 13).alias("v"))
    ranked = global_rank(df, "v", "k", "r", block_width=64)
    expected = df.withColumn("r", F.row_number().over(Window.orderBy(F.col("v").desc(), F.col("k"))))
    assert ranked.select("k", "r").exceptAll(expected.select("k", "r")).count() == 0
    assert ranked.count() == 5000


def test_top_share_ends_match_row_number(spark):
    for n in (1, 4, 5000):
        df = spark.range(n).select(F.col("id").alias("k"), ((F.col("id") * 7919) % 13).alias("v"))
        rows = [tuple(r) for r in df.orderBy(F.col("v").desc(), "k").select("v", "k").collect()]
        ends = top_share_ends(df, "v", "k", {"a": 100, "b": 5}, block_width=64).first()
        assert (tuple(ends.a), tuple(ends.b)) == (rows[-(-n // 100) - 1], rows[-(-n // 5) - 1])


def test_marts_of_stored_rows_are_the_same(spark):
    rows = [listen(1, 0, 1), listen(1, 5, 2, ratio=90), listen(2, 5, 1, organic=0), action(2, 90_000, 1, "like"), listen(2, 90_005, 3)]
    src = marts.scan_source(log(spark, rows))
    for mart in (marts.mart_daily_metrics, marts.mart_event_daily, marts.mart_user_segments):
        once, again = mart(src), mart(src, stored=True).select(*mart(src).columns)
        assert sorted(map(str, once.collect())) == sorted(map(str, again.collect()))


def test_nearest_rank(spark):
    df = spark.range(52).select(F.col("id").alias("x"))
    assert nearest_rank(df, "x", 0.99, "p").first().p == 50
    empty = df.where("x < 0")
    assert nearest_rank(empty, "x", 0.99, "p").first().p is None


def test_no_listens_item(spark):
    src = marts.scan_source(log(spark, [action(1, 0, 1, "like"), listen(2, 0, 2)]))
    item = marts.mart_content_health(src).where("item_id = 1").first()
    assert item.listeners == 0 and item.played_hours == 0.0
    assert item.completion_rate is None and item.avg_played_ratio_pct is None and item.track_length_seconds is None


def test_moving_average(spark):
    daily = spark.createDataFrame([(0, 10, 1), (1, 20, 2), (100, 60, 3)], "time_period long, events long, dau long")
    got = [r.events_30d for r in profiling.daily_trend(daily).orderBy("time_period").collect()]
    assert got == [10.0, 15.0, 30.0]


def test_guards(spark):
    with pytest.raises(MissingColumnsError, match="event_type, uid"):
        require_columns(spark.createDataFrame([(1,)], "x long"), ["uid", "event_type", "x"])
    with pytest.raises(MisalignedTimestampsError):
        guard_alignment(log(spark, [listen(1, 7, 1)]))


def test_removal_counts_reconcile(spark):
    rows = bin_rows(1, 0, 101) + [listen(2, 0, 1), listen(2, 0, 1), listen(2, 5, 2, length=0), action(3, 0, 4, "like")]
    raw = log(spark, rows)
    valid = cleaning.valid_events(raw)
    bins = cleaning.velocity_bins(valid)
    r = cleaning.removal_counts(raw, bins, cleaning.clean_events(raw)).first()
    assert (r.exact_duplicates_removed, r.invalid_rows_removed_exact, r.bot_rows_removed, r.clean_rows) == (1, 1, 101, 2)
    assert r.raw_rows - r.exact_duplicates_removed - r.invalid_rows_removed_exact - r.bot_rows_removed == r.clean_rows


def test_unexpected_labels(spark):
    df = spark.createDataFrame([("Cold",), ("Warm",), (None,), ("Cold",)], "segment string")
    got = sorted((r.segment or "") for r in unexpected_labels(df, "segment", ("Cold", "Explorer")).collect())
    assert got == ["", "Warm"]


def test_likes_slice_without_event_type(spark):
    df = spark.createDataFrame([(1, 2, 0, 1)], "uid long, item_id long, timestamp long, is_organic int")
    assert profiling.likes(df).count() == 1


def test_copy_counted_rows_give_raw_counts(spark, folder):
    raw = log(spark, bin_rows(1, 0, 30) * 2 + [listen(2, 5, 1, length=-3)] * 3 + [action(3, 0, 1, "unlike")] * 2)
    copies = quality.with_copies(raw)
    for fn in (quality.quality_counters, quality.state_family_profile, quality.long_tracks, profiling.length_p99):
        assert fn(raw).exceptAll(fn(copies)).count() == 0, fn.__name__
    assert quality.burst_bins(raw).exceptAll(quality.burst_bins(copies)).count() == 0


@pytest.mark.parametrize("n,mod", [(1, 3), (2, 3), (1000, 7), (5001, 1000000)])
def test_interpolated_quantiles_match_numpy(spark, n, mod):
    df = spark.range(n).select((F.col("id") % 2).alias("g"), ((F.col("id") * 7919) % mod / 13.0).alias("v"))
    got = {r.g: (r.n, r.q1, r.median, r.q3) for r in interpolated_quantiles(df, "v", {"q1": 0.25, "median": 0.5, "q3": 0.75}, ("g",), buckets=16).collect()}
    for g, part in df.toPandas().groupby("g"):
        expected = [float(np.quantile(part.v.values, q)) for q in (0.25, 0.5, 0.75)]
        assert got[g][0] == len(part)
        assert all(abs(a - b) < 1e-9 for a, b in zip(got[g][1:], expected))
