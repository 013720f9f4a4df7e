"""Publishing, export, validation, late deliveries and streaming, end to end."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from encore import queries as Q
from encore.config import Settings
from encore.operators import cleaning, dashboard, marts, state, validation
from encore.plans import curate as curate_job
from encore.plans import dashboard as dashboard_job
from encore.plans import marts as marts_job
from encore.plans import validate as validate_job
from encore.plans.deliveries import DeliveryStore
from encore.sources.sinks import publish
from encore.streaming import jobs as stream_jobs
from tests.events import action, listen, log

DAY = 86_400


def same_rows(got, expected, rounded=False):
    if rounded:  # sums of doubles depend on the order of rows
        got, expected = (df.select(*(F.round(c, 9).alias(c) if t == "double" else c for c, t in df.dtypes)) for df in (got, expected))
    got, expected = got.collect(), expected.collect()
    assert sorted(map(str, got)) == sorted(map(str, expected))


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="encore-test-")


@pytest.fixture(scope="module")
def small(spark):
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_failed_publish_keeps_previous_version(spark, scratch):
    path = f"{scratch}/mart"
    publish(spark.range(3), path)
    broken = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        publish(broken, path)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [0, 1, 2]
    publish(spark.range(2), path)
    assert spark.read.parquet(path).count() == 2


def test_build_and_export_marts(spark, small, scratch):
    clean = cleaning.clean_events(Q.raw_events(spark, small))
    report = {r.mart: (r.rows, r.columns) for r in marts_job.build_marts(spark, clean, f"{scratch}/marts").collect()}
    assert {m: c for m, (_, c) in report.items()} == {
        "mart_daily_metrics": 17, "mart_event_daily": 6, "mart_user_segments": 17, "mart_content_health": 16
    }
    exported = {r.mart: r for r in marts_job.export_marts_csv(spark, f"{scratch}/marts", f"{scratch}/csv").collect()}
    for name, (rows, columns) in report.items():
        path = f"{scratch}/csv/{name}.csv"
        raw = open(path, "rb").read()
        assert raw.startswith("﻿".encode("utf-8"))
        lines = raw.decode("utf-8-sig").splitlines()
        assert len(lines) == rows + 1 and exported[name].rows == rows and exported[name].columns == columns
        assert lines[0].split(",") == spark.read.parquet(f"{scratch}/marts/{name}").columns
    content = open(f"{scratch}/csv/mart_content_health.csv", encoding="utf-8-sig").read().splitlines()[1:]
    likes = [int(line.split(",")[3]) for line in content]
    assert likes == sorted(likes, reverse=True)
    # An item without listens has NULL rates, written as empty fields.
    assert any(",," in line for line in content)


def test_validation_fails_on_a_corrupted_clean_table(spark, small):
    clean = cleaning.clean_events(Q.raw_events(spark, small))
    assert all(r.passed for r in validation.validate_clean(clean).collect())
    corrupted = clean.unionByName(clean.limit(1))
    checks = {r.check: r.passed for r in validation.validate_clean(corrupted).collect()}
    assert checks["exact_duplicates"] is False
    with pytest.raises(validation.ValidationError, match="exact_duplicates"):
        validation.assert_passed(validation.validate_clean(corrupted))


def test_compact_checks_flag_null_organic(spark, folder):
    rows = {r.check: r.passed for r in Q.validate_marts(spark, folder).collect()}
    assert rows["compact_daily_metrics_columns"] and rows["tier_head_size"] and rows["segment_rule_matches"]
    # The likes export holds rows with NULL is_organic; the split and non-null checks see them.
    assert rows["source_core_nonnull"] is False and rows["user_like_split_matches"] is False


def test_curate_counts_match_queries(spark, small, scratch):
    counts = {r.table_name: r.rows for r in curate_job.curate(spark, f"{small}/multi_event.parquet", scratch).collect()}
    assert len(counts) == 9
    assert counts["clean_events"] == Q.clean_events(spark, small).count()
    assert counts["state_transitions"] == Q.state_transitions(spark, small).count()
    again = {r.table_name: r.rows for r in curate_job.curate(spark, f"{small}/multi_event.parquet", scratch).collect()}
    assert again == counts


def test_reapplying_a_delivery_changes_nothing(spark, small, scratch):
    store = DeliveryStore(spark, scratch)
    store.add(Q.raw_events(spark, small), "base")
    store.add(Q.late_events(spark, small), "late")
    expected = cleaning.clean_events(Q.raw_events(spark, small).unionByName(Q.late_events(spark, small)))
    same_rows(store.refresh_clean(), expected)
    store.add(Q.late_events(spark, small), "late")
    same_rows(store.refresh_clean(), expected)


def test_replaced_delivery_leaves_no_trace(spark, scratch):
    """The first version fills a bot bin, likes a track and re-sends a row of the base log."""
    base = [listen(1, 0, 1000 + i) for i in range(100)] + [listen(1, DAY, 7), action(2, DAY, 5, "like")]
    faulty = [listen(1, 0, 5000), listen(1, DAY, 7), action(2, 2 * DAY, 5, "unlike"), action(3, 40 * DAY, 6, "like")]
    right = [(uid, ts + 3600, *rest) for uid, ts, *rest in faulty]
    store = DeliveryStore(spark, scratch)
    store.add(log(spark, base), "base")
    store.add(log(spark, faulty), "late")
    store.refresh_state()
    for _ in range(2):  # the second time changes nothing
        assert store.add(log(spark, right), "late") == [0, 5]
        together = cleaning.clean_events(log(spark, base + right))
        same_rows(store.refresh_clean(), together)
        same_rows(store.refresh_state(), state.latest_snapshot(state.state_transitions(together)))


def test_late_delivery_recomputes_only_its_bins(spark, scratch):
    base = [action(uid, 5 * uid, 7, "like") for uid in range(400)]
    late = [action(uid, 5 * uid, 7, "unlike") for uid in range(3)] + [action(1, 9 * DAY, 7, "like")]
    store = DeliveryStore(spark, scratch)
    store.add(log(spark, base), "base")
    store.refresh_state()
    assert store.add(log(spark, late), "late") == [0, 1]
    pairs = spark.read.parquet(f"{scratch}/changed_pairs").groupBy("refresh").count().orderBy("refresh").collect()
    assert pairs[0]["count"] == 400 and 3 <= pairs[1]["count"] < 100
    together = cleaning.clean_events(log(spark, base + late))
    same_rows(store.refresh_clean(), together)
    same_rows(store.refresh_state(), state.latest_snapshot(state.state_transitions(together)))


def test_delivery_without_valid_rows(spark, scratch):
    store = DeliveryStore(spark, scratch)
    assert store.add(log(spark, [(None, None, 1, 1, 5, 5, "listen")]), "dirt") == []
    assert store.refresh_clean().count() == store.refresh_daily_metrics().count() == store.refresh_state().count() == 0


def test_failed_merge_loses_nothing(spark, scratch, monkeypatch):
    base, first, second = [listen(1, 0, 1)], [listen(2, 0, 2)], [listen(3, 0, 3), listen(3, 9 * DAY, 3)]
    store = DeliveryStore(spark, scratch)
    store.add(log(spark, base), "base")
    with monkeypatch.context() as broken:
        broken.setattr(cleaning, "velocity_bins", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.add(log(spark, first), "first")
    assert store.delivery_ids() == ["base"]
    same_rows(store.refresh_clean(), cleaning.clean_events(log(spark, base)))
    store.add(log(spark, second), "second")
    store.add(log(spark, first), "first")
    same_rows(store.refresh_clean(), cleaning.clean_events(log(spark, base + first + second)))


def test_daily_mart_is_built_when_asked_for_and_only_for_changed_days(spark, scratch):
    base, late = [listen(1, 0, 1), listen(1, 20 * DAY, 2)], [listen(2, DAY, 3)]
    store = DeliveryStore(spark, scratch)
    store.add(log(spark, base), "base")
    assert not os.path.exists(f"{scratch}/daily_metrics")
    assert store.refresh_daily_metrics().count() == 2
    store.add(log(spark, late), "late")
    src = marts.scan_source(cleaning.clean_events(log(spark, base + late)))
    same_rows(store.refresh_daily_metrics(), marts.mart_daily_metrics(src))
    written = spark.read.parquet(f"{scratch}/daily_metrics").groupBy("block").agg(F.count_distinct("refresh").alias("n"))
    assert {r.block: r.n for r in written.collect()} == {0: 2, 2: 1}


def test_stream_in_many_batches_and_restart(spark, small, scratch, monkeypatch):
    # Split the log into several files, so the stream reads it in several batches.
    raw = spark.read.parquet(f"{small}/multi_event.parquet")
    raw.repartition(4).write.parquet(f"{scratch}/incoming")
    store_root = f"{scratch}/store"
    expected = cleaning.clean_events(Q.raw_events(spark, small))
    with monkeypatch.context() as broken:  # the third batch fails
        add = DeliveryStore.add
        broken.setattr(DeliveryStore, "add", lambda self, rows, name: add(self, rows, name) if name[-1] < "2" else 1 / 0)
        with pytest.raises(Exception):
            stream_jobs.ingest(spark, f"{scratch}/incoming", store_root, files_per_batch=1)
    assert len(DeliveryStore(spark, store_root).delivery_ids()) == 2
    for _ in range(2):
        store = stream_jobs.ingest(spark, f"{scratch}/incoming", store_root, files_per_batch=1)
        assert len(store.delivery_ids()) == 4
        same_rows(store.refresh_clean(), expected)


def test_table_in_a_folder_streams(spark, small, scratch):
    """Large tables are folders whose name ends like a file's."""
    spark.read.parquet(f"{small}/multi_event.parquet").repartition(3).write.parquet(f"{scratch}/multi_event.parquet")
    assert Q.stream_bot_bins(spark, scratch).count() == Q.stream_bot_bins(spark, small).count() > 0


def test_dashboard_from_published_marts(spark, small, scratch, monkeypatch):
    clean = cleaning.clean_events(Q.raw_events(spark, small))
    marts_job.build_marts(spark, clean, f"{scratch}/marts")
    rows = {(r.table_name, r.label, r.measure): r.value for r in dashboard_job.build_dashboard(spark, f"{scratch}/marts", f"{scratch}/out").collect()}
    shares = {r.segment: r for r in Q.segment_shares(spark, small).collect()}
    for name in dashboard_job.TABLES:
        same_rows(spark.read.parquet(f"{scratch}/out/{name}"), getattr(Q, name)(spark, small), rounded=True)
    assert {k[1]: v for k, v in rows.items() if k[0] == "segment_shares" and k[2] == "share"} == {k: r.share for k, r in shares.items()}
    monkeypatch.setattr(dashboard, "tier_stats", lambda items: items.select(F.raise_error(F.lit("made to fail")).alias("tier_order")))
    with pytest.raises(Exception, match="made to fail"):
        dashboard_job.build_dashboard(spark, f"{scratch}/marts", f"{scratch}/out")
    assert spark.read.parquet(f"{scratch}/out/segment_shares").count() == 4


def test_figures_of_compact_marts(spark, small):
    figures = {r.metric: r.value for r in Q.compact_mart_figures(spark, small).collect()}
    likes = Q.likes_log(spark, small)
    assert figures["source_interactions"] == figures["like_interactions"] == likes.count()
    assert figures["items"] == likes.select("item_id").distinct().count() == sum(v for k, v in figures.items() if k.startswith("tier_count_"))
    assert abs(sum(v for k, v in figures.items() if k.startswith("segment_share_")) - 1) < 1e-12
    assert figures["periods"] == Q.compact_daily_metrics(spark, small).count()


def test_validation_job_names_an_oversized_mart(spark, scratch):
    likes = spark.createDataFrame([(u, i, 5 * u, 1) for u in range(20) for i in range(u + 1)], "uid long, item_id long, timestamp long, is_organic int")
    likes.write.parquet(f"{scratch}/likes.parquet")
    marts_job.build_compact_marts(spark, f"{scratch}/likes.parquet", f"{scratch}/marts")
    assert validate_job.validate_marts(spark, f"{scratch}/likes.parquet", f"{scratch}/marts").count() > 0
    with pytest.raises(validation.ValidationError, match="compact_user_segments_file_size"):
        validate_job.validate_marts(spark, f"{scratch}/likes.parquet", f"{scratch}/marts", Settings(mart_size_limit_bytes=10))


def test_late_row_turns_a_bin_into_a_bot_session(spark, scratch):
    from tests.events import listen, log

    day = 86400
    base = [listen(1, 0, 1000 + i) for i in range(100)] + [listen(1, 20 * day, 7), listen(2, 40 * day, 8)]
    late = [listen(1, 0, 5000), listen(1, 0, 1000)]  # one new row in the bin, one re-sent copy
    store = DeliveryStore(spark, scratch)
    store.add(log(spark, base), "base")
    assert store.clean().where("uid = 1 and timestamp = 0").count() == 100
    touched = store.add(log(spark, late), "late")
    assert touched == [0]
    clean = store.clean()
    assert clean.where("uid = 1 and timestamp = 0").count() == 0
    assert clean.where("uid = 1").first().is_suspected_bot_user
    together = cleaning.clean_events(log(spark, base + late))
    assert clean.count() == together.count() == 2 and clean.exceptAll(together).count() == 0


def test_state_upsert_with_late_actions(spark, scratch):
    from tests.events import action, log

    from encore.operators import state

    day = 86400
    base = [
        action(1, 100, 10, "like"), action(1, 2 * day, 10, "unlike"),
        action(1, 500, 11, "like"),
        action(2, 30 * day, 12, "dislike"),
    ]
    late = [
        action(1, day, 10, "unlike"),     # older than the known unlike, which now repeats it
        action(1, 500, 11, "unlike"),     # lands in the bin of its reversal: cancels the bin
        action(3, 60 * day, 13, "unlike"),  # a new pair starting with a reversal: synthetic initial state
    ]
    store = DeliveryStore(spark, scratch)
    store.add(log(spark, base), "base")
    before = {(r.uid, r.item_id): r.is_liked for r in store.refresh_state().collect()}
    assert before == {(1, 10): False, (1, 11): True, (2, 12): False}
    store.add(log(spark, late), "late")
    after = store.refresh_state()
    expected = state.latest_snapshot(state.state_transitions(cleaning.clean_events(log(spark, base + late))))
    assert after.count() == expected.count() and after.exceptAll(expected).count() == 0
    rows = {(r.uid, r.item_id): (r.is_liked, r.last_state_timestamp) for r in after.collect()}
    assert rows[(1, 10)] == (False, day) and (1, 11) not in rows and rows[(3, 13)] == (False, 60 * day)


def test_full_mart_validation_catches_a_broken_mart(spark, small, scratch):
    from encore.plans.validate import full_mart_checks

    clean = cleaning.clean_events(Q.raw_events(spark, small))
    marts_job.build_marts(spark, clean, f"{scratch}/marts")
    good = {r.check: r.passed for r in full_mart_checks(spark, clean, f"{scratch}/marts").collect()}
    assert all(good.values()) and len(good) == 15
    daily = spark.read.parquet(f"{scratch}/marts/mart_daily_metrics")
    publish(daily.withColumn("dau", F.lit(0).cast("long")), f"{scratch}/marts/mart_daily_metrics")
    bad = {r.check: r.passed for r in full_mart_checks(spark, clean, f"{scratch}/marts").collect()}
    assert bad["daily_nonzero_dau"] is False and bad["daily_events_match"] is True


def test_shared_folder_follows_the_setting(spark):
    from encore.session import shared_dir

    configured = spark.conf.get("spark.checkpoint.dir", None)
    folder = shared_dir(spark)
    if configured:
        assert folder == configured.rstrip("/")
    assert spark.sparkContext.getCheckpointDir()
    assert spark.range(3).checkpoint().count() == 3


def test_refreshed_marts_report_their_changes(spark, scratch, monkeypatch):
    """A late like adds a user and a track and changes a day; a bot bin takes a user's only events away."""
    base = [listen(1, 0, 7), action(1, 5, 7, "like"), *[listen(2, DAY, 100 + i) for i in range(100)]]
    late = [action(3, 10, 8, "like"), listen(2, DAY, 500)]
    clean, merged = cleaning.clean_events(log(spark, base)), cleaning.clean_events(log(spark, base + late))
    marts_job.build_marts(spark, clean, scratch)
    expected = marts_job.full_marts(merged)

    def published():
        return {name: spark.read.parquet(f"{scratch}/{name}") for name in marts_job.FULL_MARTS}

    with monkeypatch.context() as broken:
        broken.setattr(marts_job, "mart_changes", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            marts_job.refresh_marts(spark, merged, scratch)
    for name, mart in marts_job.full_marts(clean).items():
        same_rows(published()[name], mart, rounded=True)
    report = {r.mart: tuple(r)[1:] for r in marts_job.refresh_marts(spark, merged, scratch).collect()}
    assert report["mart_daily_metrics"] == (2, 1, 0, 1, 1)
    for name, mart in expected.items():
        same_rows(published()[name], mart, rounded=True)
        before, after, added, removed, _ = report[name]
        assert before + added - removed == after == mart.count()
    again = marts_job.refresh_marts(spark, merged, scratch).collect()
    assert all(tuple(r)[3:] == (0, 0, 0) for r in again)


def test_mart_changes_compare_nulls_and_doubles(spark):
    before = spark.createDataFrame([(1, None, 1.0), (2, "a", None), (3, "b", 1.0), (None, "c", 0.0)], "k long, s string, x double")
    after = spark.createDataFrame([(1, None, 1.0 + 1e-12), (2, "a", 0.0), (4, "b", 1.0), (None, "c", 0.0)], "k long, s string, x double")
    assert tuple(marts_job.mart_changes(before, after, ["k"]).first()) == (4, 4, 1, 1, 1)
