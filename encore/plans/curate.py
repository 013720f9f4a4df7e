"""The curation job: raw log to the nine curated tables, with guards and assertions.

Each table is published (written to a new version folder, then made current), and
later steps read the published tables back, so each written layer also cuts lineage:
validity is a filter over the written enriched layer, the bins and the clean layer are
built from that, and the state layers are derived from the written clean
table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.config import DEFAULT, EVENT_COLUMNS, Settings
from encore.operators import cleaning, profiling, quality, state
from encore.operators.validation import assert_passed, validate_clean, validate_transitions
from encore.sources.events import read_events
from encore.sources.sinks import publish

CURATED_TABLES = (
    "enriched_events",
    "row_anomalies",
    "anomaly_summary",
    "velocity_bins",
    "clean_events",
    "cleaning_summary",
    "state_transitions",
    "daily_state_snapshot",
    "latest_state_snapshot",
)


class MisalignedTimestampsError(ValueError):
    """Raised before curation when a timestamp is not on a 5-second bin."""


def guard_alignment(raw: DataFrame, s: Settings = DEFAULT) -> None:
    misaligned = profiling.timestamp_profile(raw, s).first()["timestamps_not_aligned_to_5s"]
    if misaligned:
        raise MisalignedTimestampsError(f"{misaligned} timestamps are not multiples of {s.timestamp_step_seconds}")


def valid_from_enriched(enriched: DataFrame) -> DataFrame:
    """Valid distinct rows, dealt out by user: enriched rows whose eight invalidating flags are all false."""
    flags = [F.col(c) for c in quality.INVALIDATING_FLAGS]
    invalid = reduce(lambda a, b: a | b, flags)
    return enriched.where(~F.coalesce(invalid, F.lit(True))).select(*EVENT_COLUMNS).repartition("uid")


def row_counts(spark: SparkSession, tables: dict[str, str], label: str) -> DataFrame:
    """One row per table: its name and row count, read from its files."""
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias(label), "rows")
        for name, path in tables.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def curate(spark: SparkSession, raw_path: str, out_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Write the nine curated tables under `out_dir` and return their row counts."""
    raw = read_events(spark, raw_path)
    guard_alignment(raw, s)
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in CURATED_TABLES}

    def put(name: str, df: DataFrame) -> DataFrame:
        return spark.read.parquet(publish(df, paths[name]))

    # Two one-row results feed several tables; keeping them spares repeated passes over
    # the raw log (a lost copy is recomputed from lineage).
    p99 = profiling.length_p99(raw, s).cache()
    enriched = put("enriched_events", quality.enrich(raw, s, p99))
    counters = quality.quality_counters(raw, s, enriched).cache()
    put("row_anomalies", quality.row_anomalies(enriched))
    put("anomaly_summary", quality.anomaly_summary(raw, s, counters, p99))
    valid = valid_from_enriched(enriched)
    bins = put("velocity_bins", cleaning.velocity_bins(valid, s))
    clean = put("clean_events", cleaning.assemble_clean(cleaning.velocity_bins(valid, s, True), p99, s))
    put("cleaning_summary", cleaning.cleaning_summary(raw, bins, clean, s, counters))
    transitions = put("state_transitions", state.state_transitions(clean, s))
    put("daily_state_snapshot", state.daily_snapshot(transitions))
    put("latest_state_snapshot", state.latest_snapshot(transitions))
    assert_passed(validate_clean(clean))
    assert_passed(validate_transitions(transitions))
    p99.unpersist()
    counters.unpersist()
    return row_counts(spark, paths, "table_name")
