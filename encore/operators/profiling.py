"""Profiles of the raw log: volumes, NULLs, time alignment, per-type, per-day, per-user
and per-item activity, listening KPIs and histograms.

They run on the raw layer, duplicates and invalid rows included. Every one is a
grouped or global aggregate, so Spark runs it as partial plus final aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.config import COMPLETION_BANDS, DEFAULT, EVENT_COLUMNS, Settings
from encore.functions import columns as C
from encore.functions.stats import COPIES, nearest_rank, one_row_stack, sql_str


def listens(df: DataFrame) -> DataFrame:
    return df.where(C.is_listen())


def actions(df: DataFrame) -> DataFrame:
    """Rows that are not listens (event_type is not NULL and not 'listen')."""
    return df.where(~C.is_listen())


def likes(df: DataFrame) -> DataFrame:
    """Like rows; a table without an event_type column (the likes export) is all likes."""
    if "event_type" not in df.columns:
        return df
    return df.where(C.is_type("like"))


def preview(df: DataFrame, n: int = 5, drop: tuple[str, ...] = ()) -> DataFrame:
    """The first n rows of a derived table, without the given columns, for a quick look."""
    return df.drop(*drop).limit(n)


def overview(raw: DataFrame) -> DataFrame:
    """rows; distinct users, items and event types (NULL counted); timestamp range."""
    return raw.agg(
        F.count(F.lit(1)).alias("rows"),
        C.count_distinct_with_null(C.uid).alias("users"),
        C.count_distinct_with_null(C.item).alias("items"),
        C.count_distinct_with_null(C.etype).alias("event_types"),
        F.min(C.ts).alias("timestamp_min"),
        F.max(C.ts).alias("timestamp_max"),
    )


def null_profile(raw: DataFrame) -> DataFrame:
    return raw.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in EVENT_COLUMNS])


def timestamp_profile(raw: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    return raw.agg(
        F.count_if(C.ts % s.timestamp_step_seconds != 0).alias("timestamps_not_aligned_to_5s"),
        F.expr(f"max(`timestamp`) div {s.day_seconds}").alias("max_day_index"),
    )


def event_summary(raw: DataFrame) -> DataFrame:
    return (
        raw.groupBy("event_type")
        .agg(
            F.count(F.lit(1)).alias("events"),
            C.count_distinct_with_null(C.uid).alias("users"),
            C.count_distinct_with_null(C.item).alias("items"),
            F.avg(C.organic.cast("double")).alias("organic_share"),
            F.avg(C.ratio.cast("double")).alias("avg_played_ratio_pct"),
        )
        .orderBy(F.col("events").desc())
    )


def listen_profile(raw: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """min, median, mean, nearest-rank p99 and max of ratio and length over raw listens."""
    lis = listens(raw).select("played_ratio_pct", "track_length_seconds")
    q = s.long_content_quantile
    summary = lis.agg(
        F.min(C.ratio).alias("ratio_min"),
        F.median(C.ratio).cast("double").alias("ratio_median"),
        F.avg(C.ratio.cast("double")).alias("ratio_mean"),
        F.max(C.ratio).alias("ratio_max"),
        F.min(C.length).alias("length_min"),
        F.median(C.length).cast("double").alias("length_median"),
        F.avg(C.length.cast("double")).alias("length_mean"),
        F.max(C.length).alias("length_max"),
    )
    ratio_p99 = nearest_rank(lis, "played_ratio_pct", q, "ratio_p99")
    length_p99 = nearest_rank(lis, "track_length_seconds", q, "length_p99")
    return summary.crossJoin(ratio_p99).crossJoin(length_p99).select(
        "ratio_min", "ratio_median", "ratio_mean", "ratio_p99", "ratio_max",
        "length_min", "length_median", "length_mean", "length_p99", "length_max",
    )


def length_p99(raw: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """One row, one column `length_p99`: the long-content threshold of raw listens."""
    lis = listens(raw)
    lis = lis.select("track_length_seconds", *([COPIES] if COPIES in lis.columns else []))
    return nearest_rank(lis, "track_length_seconds", s.long_content_quantile, "length_p99")


def daily_activity(raw: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    return (
        raw.withColumn("time_period", C.period(s.day_seconds))
        .groupBy("time_period")
        .agg(
            F.count(F.lit(1)).alias("events"),
            C.count_distinct_with_null(C.uid).alias("dau"),
            F.avg(C.organic.cast("double")).alias("organic_share"),
            F.count_if(C.is_type("listen")).alias("listens"),
            F.count_if(C.is_type("like")).alias("likes"),
            (F.coalesce(F.sum(C.capped_product()), F.lit(0)).cast("double") / F.lit(100.0)).alias(
                "played_seconds"
            ),
        )
    )


def user_activity(raw: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    return raw.groupBy("uid").agg(
        F.count(F.lit(1)).alias("events"),
        C.count_distinct_with_null(C.item).alias("unique_items"),
        F.count_if(C.is_type("listen")).alias("listens"),
        F.count_if(C.is_type("like")).alias("likes"),
        F.count_if(C.is_type("dislike")).alias("dislikes"),
        F.count_if(C.ratio >= s.completed_ratio_pct).alias("completed_listens"),
        C.hours_from_products(C.capped_product()).alias("played_hours"),
    )


def item_activity(raw: DataFrame) -> DataFrame:
    return raw.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("events"),
        C.count_distinct_with_null(C.uid).alias("users"),
        F.count_if(C.is_type("listen")).alias("listens"),
        F.count_if(C.is_type("like")).alias("likes"),
        F.count_if(C.is_type("dislike")).alias("dislikes"),
        F.avg(C.ratio.cast("double")).alias("avg_played_ratio_pct"),
        F.max(C.length).alias("track_length_seconds"),
    )


def listen_kpis(raw: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    return listens(raw).agg(
        F.count(F.lit(1)).alias("listens"),
        F.count_if(C.ratio < s.short_ratio_pct).alias("short_listens_lt_10pct"),
        F.count_if(C.ratio >= s.completed_ratio_pct).alias("completed_listens_ge_90pct"),
        F.count_if(C.ratio > 100).alias("ratio_over_100pct"),
        C.hours_from_products(C.raw_product()).alias("raw_played_hours"),
        C.hours_from_products(C.capped_product()).alias("capped_played_hours"),
    )


def ratio_distribution(raw: DataFrame) -> DataFrame:
    return listens(raw).groupBy("played_ratio_pct").agg(F.count(F.lit(1)).alias("events")).orderBy(
        "played_ratio_pct"
    )


def length_distribution(raw: DataFrame, up_to_p99: bool = False, s: Settings = DEFAULT) -> DataFrame:
    hist = listens(raw).groupBy("track_length_seconds").agg(F.count(F.lit(1)).alias("events"))
    if up_to_p99:
        hist = hist.crossJoin(length_p99(raw, s)).where(
            F.col("track_length_seconds") <= F.col("length_p99")
        ).drop("length_p99")
    return hist.orderBy("track_length_seconds")


def completion_bands(raw: DataFrame) -> DataFrame:
    """All five bands in fixed order, 0 for an empty band; one pass, no label join."""
    band = C.completion_band()
    counts = listens(raw).agg(
        *[F.count_if(band == F.lit(label)).alias(f"b{i}") for i, label in enumerate(COMPLETION_BANDS)]
    )
    entries = [(str(i + 1), sql_str(label), f"b{i}") for i, label in enumerate(COMPLETION_BANDS)]
    return one_row_stack(counts, entries, ["band_order", "band", "events"]).select(
        F.col("band_order").cast("int"), "band", F.col("events").cast("long")
    )


def daily_trend(daily: DataFrame, rows: int = DEFAULT.moving_average_rows) -> DataFrame:
    """Trailing means over up to `rows` present days (missing days are not filled).

    The window is ordered over the per-day table, which holds one row per day.
    """
    w = Window.orderBy(F.col("time_period").asc_nulls_first()).rowsBetween(-(rows - 1), Window.currentRow)
    return daily.select(
        "time_period",
        "events",
        "dau",
        F.avg(F.col("events").cast("double")).over(w).alias("events_30d"),
        F.avg(F.col("dau").cast("double")).over(w).alias("dau_30d"),
    )


def top_k(df: DataFrame, by: str, keys: list[str], k: int = DEFAULT.top_k) -> DataFrame:
    """The k rows with the largest `by`, ties by `keys` ascending with NULL last; adds rank.

    Sort-then-limit plans as a bounded ordered take: each task keeps its k best rows.
    """
    order = [F.col(by).desc(), *[F.col(c).asc_nulls_last() for c in keys]]
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *df.columns)
