"""The dashboard job: all tables behind the charts, from the published marts alone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import dashboard as D
from encore.sources.sinks import stage, switch

#: Each dashboard table with the column that labels its rows and those that only order them.
TABLES = {
    "weekly_dynamics": ("week", ()),
    "segment_shares": ("segment", ("segment_order",)),
    "segment_completion_box": ("segment", ()),
    "tier_stats": ("content_tier", ("tier_order",)),
}


def dashboard_tables(spark: SparkSession, marts_dir: str) -> dict[str, DataFrame]:
    def mart(name: str) -> DataFrame:
        return spark.read.parquet(f"{marts_dir.rstrip('/')}/{name}")

    users = mart("mart_user_segments")
    return {
        "weekly_dynamics": D.weekly_dynamics(mart("mart_daily_metrics")).orderBy("week"),
        "segment_shares": D.segment_shares(users).orderBy("segment_order"),
        "segment_completion_box": D.segment_completion_box(users).orderBy("segment"),
        "tier_stats": D.tier_stats(mart("mart_content_health")).orderBy("tier_order"),
    }


def figures(name: str, table: DataFrame) -> DataFrame:
    """A dashboard table in long form: table_name, label, measure, value."""
    label, order = TABLES[name]
    measures = [c for c in table.columns if c not in (label, *order)]
    row = table.select(F.lit(name).alias("table_name"), F.col(label).cast("string").alias("label"), *(F.col(c).cast("double") for c in measures))
    return row.unpivot(["table_name", "label"], measures, "measure", "value")


def build_dashboard(spark: SparkSession, marts_dir: str, out_dir: str) -> DataFrame:
    """Write the four dashboard tables under `out_dir` and return all their figures.

    Every table is complete before the first takes its place, so a failed run leaves the
    earlier dashboard as it was.
    """
    staged = [stage(df.coalesce(1), f"{out_dir.rstrip('/')}/{name}") for name, df in dashboard_tables(spark, marts_dir).items()]
    paths = [switch(spark, path) for path in staged]
    return reduce(DataFrame.unionByName, (figures(name, spark.read.parquet(path)) for name, path in zip(TABLES, paths)))
