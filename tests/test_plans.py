"""Plan properties: no Python evaluation, pushed-down scans, single shuffle of the state chain."""

import os

from encore import queries as Q
from encore.operators import cleaning, marts, quality, validation
from encore.plans.deliveries import DeliveryStore
from encore.plans.marts import full_marts
from tests.events import action, listen, log


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name in ["clean_events", "mart_content_health", "state_transitions", "anomaly_summary", "segment_completion_box"]:
        text = plan(getattr(Q, name)(spark, folder))
        assert "EvalPython" not in text and "PythonUDF" not in text, name


def test_scan_prunes_columns(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    text = plan(Q.ratio_distribution(spark, folder))
    assert "ReadSchema: struct<played_ratio_pct:bigint,event_type:string>" in text
    assert "PushedFilters: [IsNotNull(event_type), EqualTo(event_type,listen)]" in text


def test_clean_layer_has_no_single_partition_exchange(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    df = Q.raw_events(spark, folder)
    valid = cleaning.valid_events(df)
    joined = valid.join(cleaning.kept_bins(cleaning.velocity_bins(valid)), ["uid", "timestamp"])
    assert "SinglePartition" not in plan(joined)


def test_bins_shuffle_the_log_once(spark):
    raw = Q.raw_events(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert plan(quality.burst_bins(raw)).count("Exchange ") == 1


def test_clean_rows_are_shuffled_once(spark):
    raw = Q.raw_events(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    labelled = cleaning.velocity_bins(cleaning.valid_events(raw), on_rows=True)
    assert plan(cleaning.kept_bins(labelled)).count("Exchange ") == 1


def test_marts_of_stored_rows_repeat_none_of_them(spark):
    clean = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "multi_event.parquet"))
    for name, mart in full_marts(clean).items():
        assert "Expand" not in plan(mart), name


def test_rows_of_a_hit_track_fill_no_single_task(spark):
    src = marts.scan_source(log(spark, [listen(user, 0, 7) for user in range(20)]))
    for stored in (False, True):
        mart = marts.mart_content_health(src, stored=stored)
        assert "REPARTITION_BY_COL" not in plan(mart)
        assert mart.first()["listeners"] == 20


def test_counters_beside_a_table_of_distinct_rows_shuffle_no_log(spark):
    raw = log(spark, [listen(1, 0, 2), listen(1, 0, 2), action(1, 5, 2, "like")])
    distinct = quality.deduplicate(raw).localCheckpoint()
    counters = quality.quality_counters(raw, distinct=distinct)
    assert "hashpartitioning" not in plan(counters)
    assert counters.collect() == quality.quality_counters(raw).collect()
    assert counters.first()["exact_duplicate_rows"] == 1


def test_checks_of_the_clean_layer_shuffle_its_rows_once(spark):
    clean = cleaning.clean_events(log(spark, [listen(1, 0, 2), listen(1, 0, 3), listen(2, 5, 2)])).localCheckpoint()
    checks = validation.validate_clean(clean.unionByName(clean.where("uid = 2")))
    assert plan(checks).count("hashpartitioning") == 1
    assert {r["check"]: r["actual"] for r in checks.collect()} == {
        "exact_duplicates": 1, "bot_rows_remaining": 0, "capped_seconds_over_length": 0, "negative_played_seconds": 0, "max_clean_bin": 2,
    }


def test_tiers_shuffle_no_whole_rows(spark):
    items = spark.range(100).selectExpr("id AS item_id", "id % 7 AS total_likes", "'kept' AS note")
    exchanged = [line for line in plan(marts.with_content_tier(items)).splitlines() if "hashpartitioning" in line]
    assert exchanged and not any("note" in line for line in exchanged)
    assert "SortMergeJoin" not in plan(marts.with_content_tier(items))


def test_daily_mart_of_a_store_repeats_no_rows(spark, tmp_path):
    store = DeliveryStore(spark, str(tmp_path))
    raw = Q.raw_events(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert "Expand" not in plan(store._daily(store._labelled(raw)))
