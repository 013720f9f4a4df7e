"""Validation jobs for the compact marts (against the likes log) and the full marts
(against the clean layer), and the end-to-end refresh job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.config import DEFAULT, Settings
from encore.operators import validation as V
from encore.operators.marts import COMPACT_MART_COLUMNS, FULL_MART_COLUMNS
from encore.plans.curate import curate
from encore.plans.marts import COMPACT_MARTS, FULL_MARTS, export_marts_csv, read_marts, write_marts
from encore.sources.events import read_likes
from encore.sources.sinks import largest_file, switch, total_bytes


def compact_mart_checks(spark: SparkSession, likes_path: str, marts_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """All checks of the compact marts against the likes source, as rows.

    The file contract is checked first: an unreadable mart or a wrong column set is
    reported without running the reconciliations that need it.
    """
    marts = read_marts(spark, marts_dir, COMPACT_MARTS)
    contract = V.checks_from_values(spark, V.mart_contract_values(marts, COMPACT_MART_COLUMNS))
    if not all(V.column_set_matches(marts[n], COMPACT_MART_COLUMNS[n]) for n in COMPACT_MARTS):
        return contract
    source = spark.read.parquet(likes_path)
    likes = read_likes(spark, likes_path)
    daily, users, items = (marts[n] for n in COMPACT_MARTS)
    parts = [
        contract,
        V.check_source(source),
        V.reconcile_daily(likes, daily),
        V.reconcile_users(likes, users),
        V.reconcile_content(likes, items),
        V.check_mart_nulls([daily, users, items]),
        V.check_segments(users, s),
        V.check_tiers(items, s),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def compact_mart_figures(spark: SparkSession, likes_path: str, marts_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Figures of the compact marts and their source, one (metric, value) row each.

    Source and like interactions, users and items of the likes log, periods, the share of
    each segment and the size of each tier, whether or not the marts pass their checks.
    """
    likes = read_likes(spark, likes_path)
    daily, users, items = (read_marts(spark, marts_dir, COMPACT_MARTS)[n] for n in COMPACT_MARTS)
    counts = likes.agg(
        F.count("*").alias("source_interactions"), F.count("*").alias("like_interactions"),
        F.count_distinct("uid").alias("users"), F.count_distinct("item_id").alias("items"),
    ).crossJoin(daily.agg(F.count("*").alias("periods")))
    totals = counts.select(*(F.col(c).cast("double") for c in counts.columns)).unpivot([], counts.columns, "metric", "value")
    of_all = F.sum("n").over(Window.partitionBy())
    shares = users.groupBy("segment").agg(F.count("*").alias("n")).select(
        F.concat(F.lit("segment_share_"), "segment").alias("metric"), (F.col("n") / of_all).alias("value")
    )
    tiers = items.groupBy("content_tier").agg(F.count("*").cast("double").alias("value"))
    return totals.unionByName(shares).unionByName(tiers.select(F.concat(F.lit("tier_count_"), "content_tier").alias("metric"), "value"))


def mart_sizes(spark: SparkSession, marts_dir: str, names: tuple[str, ...] = COMPACT_MARTS) -> DataFrame:
    """Bytes of each mart's files: mart, bytes."""
    sizes = [(name, total_bytes(spark, f"{marts_dir.rstrip('/')}/{name}")) for name in names]
    return spark.createDataFrame(sizes, "mart string, bytes long")


def validate_marts(spark: SparkSession, likes_path: str, marts_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Run the compact checks and fail naming every failed one and every oversized mart file."""
    checks = compact_mart_checks(spark, likes_path, marts_dir, s).cache()
    marts = read_marts(spark, marts_dir, COMPACT_MARTS)
    oversized = sorted(
        f"{name}_file_size" for name in COMPACT_MARTS if marts[name] is not None
        and largest_file(spark, f"{marts_dir.rstrip('/')}/{name}") > s.mart_size_limit_bytes
    )
    return V.assert_passed(checks, oversized)


def full_mart_checks(spark: SparkSession, clean: DataFrame, marts_dir: str) -> DataFrame:
    marts = read_marts(spark, marts_dir, FULL_MARTS)
    return V.validate_full_marts(clean, marts, FULL_MART_COLUMNS)


OUTPUT_SCHEMA = T.StructType([T.StructField("output", T.StringType()), T.StructField("rows", T.LongType())])


def run_full_refresh(spark: SparkSession, raw_path: str, out_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Curate, build marts from the written clean table, validate, then export.

    Stops at the first failed guard, assertion or validation. New marts replace the
    published ones only after they passed validation; export follows.
    """
    root = out_dir.rstrip("/")
    curated = curate(spark, raw_path, f"{root}/curated", s).collect()
    clean = spark.read.parquet(f"{root}/curated/clean_events")
    written = write_marts(spark, clean, f"{root}/marts", s.day_seconds, s)
    marts = {name: spark.read.parquet(path) for name, path in written.items()}
    V.assert_passed(V.validate_full_marts(clean, marts, FULL_MART_COLUMNS))
    marts = {name: spark.read.parquet(switch(spark, path)) for name, path in written.items()}
    exported = export_marts_csv(spark, f"{root}/marts", f"{root}/csv").collect()
    rows = [(r["table_name"], r["rows"]) for r in curated]
    rows += [(name, mart.count()) for name, mart in marts.items()]
    rows += [(r["mart"] + "_csv", r["rows"]) for r in exported]
    return spark.createDataFrame(rows, OUTPUT_SCHEMA)
