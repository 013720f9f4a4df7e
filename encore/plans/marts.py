"""Mart jobs: build, publish and refresh the four full marts, build the three compact marts,
and export published marts as dashboard CSV files.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.config import DEFAULT, EVENT_COLUMNS, Settings
from encore.operators import marts as M
from encore.sources.events import read_likes, require_columns
from encore.sources.sinks import export_csv, publish, stage, switch

FULL_MARTS = ("mart_daily_metrics", "mart_event_daily", "mart_user_segments", "mart_content_health")
COMPACT_MARTS = ("compact_daily_metrics", "compact_user_segments", "compact_content_health")

REPORT_SCHEMA = T.StructType(
    [T.StructField("mart", T.StringType()), T.StructField("rows", T.LongType()), T.StructField("columns", T.IntegerType())]
)
EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("mart", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("columns", T.IntegerType()),
        T.StructField("csv_size_mib", T.DoubleType()),
    ]
)


def full_marts(clean: DataFrame, period_seconds: int = DEFAULT.day_seconds, s: Settings = DEFAULT) -> dict[str, DataFrame]:
    src = M.scan_source(clean, period_seconds)
    return {
        "mart_daily_metrics": M.mart_daily_metrics(src, s, stored=True),
        "mart_event_daily": M.mart_event_daily(src, stored=True),
        "mart_user_segments": M.mart_user_segments(src, s, stored=True),
        "mart_content_health": M.mart_content_health(src, s, materialize=True, stored=True),
    }


def compact_marts(likes: DataFrame, s: Settings = DEFAULT) -> dict[str, DataFrame]:
    return {
        "compact_daily_metrics": M.compact_daily_metrics(likes, s),
        "compact_user_segments": M.compact_user_segments(likes, s),
        "compact_content_health": M.compact_content_health(likes, s, materialize=True),
    }


def _publish_all(spark: SparkSession, marts: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Publish each mart on its own; a failure leaves that mart as it was."""
    report = []
    for name, df in marts.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        publish(df.orderBy(*M.mart_order(name)), path)
        published = spark.read.parquet(path)
        report.append((name, published.count(), len(published.columns)))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def build_marts(
    spark: SparkSession, clean: DataFrame, out_dir: str, period_seconds: int = DEFAULT.day_seconds, s: Settings = DEFAULT
) -> DataFrame:
    """Build and publish the four full marts from the clean layer; one report row each."""
    require_columns(clean, EVENT_COLUMNS)
    return _publish_all(spark, full_marts(clean, period_seconds, s), out_dir)


def write_marts(
    spark: SparkSession, clean: DataFrame, out_dir: str, period_seconds: int = DEFAULT.day_seconds, s: Settings = DEFAULT
) -> dict[str, str]:
    """Write new versions of the four full marts without publishing them; their folders by name."""
    require_columns(clean, EVENT_COLUMNS)
    marts = full_marts(clean, period_seconds, s)
    return {name: stage(df.orderBy(*M.mart_order(name)), f"{out_dir.rstrip('/')}/{name}") for name, df in marts.items()}


def build_compact_marts(spark: SparkSession, likes_path: str, out_dir: str, s: Settings = DEFAULT) -> DataFrame:
    return _publish_all(spark, compact_marts(read_likes(spark, likes_path), s), out_dir)


def read_marts(spark: SparkSession, marts_dir: str, names: tuple[str, ...]) -> dict[str, DataFrame | None]:
    """Published marts by name; None for a mart that cannot be read."""
    out: dict[str, DataFrame | None] = {}
    for name in names:
        try:
            out[name] = spark.read.parquet(f"{marts_dir.rstrip('/')}/{name}")
        except Exception:
            out[name] = None
    return out


def export_marts_csv(spark: SparkSession, marts_dir: str, csv_dir: str, names: tuple[str, ...] = FULL_MARTS) -> DataFrame:
    """One ordered CSV file per published mart, and rows, columns and MiB per file."""
    report = []
    for name in names:
        mart = spark.read.parquet(f"{marts_dir.rstrip('/')}/{name}")
        _, size = export_csv(mart, csv_dir, name, M.mart_order(name))
        report.append((name, mart.count(), len(mart.columns), round(size / 1_048_576, 3)))
    return spark.createDataFrame(report, EXPORT_SCHEMA)


def mart_changes(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """One row: rows of both versions of a mart, and its added, removed and changed keys.

    NULL equals NULL, and doubles equal each other up to one part in a billion, because the
    last digits of a sum depend on the order of its rows.
    """

    def same(name: str, kind: str) -> Column:
        a, b = F.col(f"a.{name}"), F.col(f"b.{name}")
        if kind != "double":
            return a.eqNullSafe(b)
        return a.eqNullSafe(b) | F.coalesce(F.abs(a - b) <= F.greatest(F.abs(a), F.abs(b)) * 1e-9, F.lit(False))

    here, there = F.col("a.here").isNotNull(), F.col("b.here").isNotNull()
    a, b = (df.withColumn("here", F.lit(True)).alias(side) for df, side in ((before, "a"), (after, "b")))
    equal = reduce(and_, (same(name, kind) for name, kind in before.dtypes if name not in keys), F.lit(True))
    return a.join(b, [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys], "full").agg(
        F.count_if(here).alias("rows_before"),
        F.count_if(there).alias("rows_after"),
        F.count_if(there & ~here).alias("added"),
        F.count_if(here & ~there).alias("removed"),
        F.count_if(here & there & ~equal).alias("changed"),
    )


def refresh_marts(
    spark: SparkSession, clean: DataFrame, marts_dir: str, period_seconds: int = DEFAULT.day_seconds, s: Settings = DEFAULT
) -> DataFrame:
    """Rebuild the published full marts from a newer clean layer; what changed in each, one row a mart.

    All four are written and compared before the first takes its place, so a refresh that
    fails leaves the earlier marts readable.
    """
    staged = write_marts(spark, clean, marts_dir, period_seconds, s)
    report = []
    for name, path in staged.items():
        before, after = spark.read.parquet(f"{marts_dir.rstrip('/')}/{name}"), spark.read.parquet(path)
        report.append((name, *mart_changes(before, after, M.MART_KEYS[name]).first()))
    for path in staged.values():
        switch(spark, path)
    return spark.createDataFrame(report, "mart string, rows_before long, rows_after long, added long, removed long, changed long")
