"""Tables behind the dashboard charts: weekly dynamics, segment shares and completion
box statistics, tier statistics, and daily splits by segment and by tier.

Most run on a mart (one row per day, user or item); the daily splits join the clean
layer with the user or content mart on its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.config import DEFAULT, SEGMENTS, TIERS, Settings
from encore.functions import columns as C
from encore.functions.stats import interpolated_quantiles, one_row_stack, sql_str


def weekly_dynamics(daily: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Unweighted weekly means of dau, played hours and organic listen ratio."""
    weeks = (
        daily.withColumn("week", C.period(s.week_periods, "time_period"))
        .groupBy("week")
        .agg(
            F.avg(F.col("dau").cast("double")).alias("dau"),
            F.avg("played_hours").alias("played_hours"),
            F.avg("organic_listen_ratio").alias("organic_listen_ratio"),
        )
    )
    overall = Window.partitionBy()
    return weeks.select(
        "week",
        "dau",
        "played_hours",
        "organic_listen_ratio",
        *[F.avg(c).over(overall).alias(f"{c}_overall") for c in ("dau", "played_hours", "organic_listen_ratio")],
    )


def segment_shares(users: DataFrame) -> DataFrame:
    """Four rows in segment order; users and share are NULL for an empty segment."""
    counts = users.agg(
        F.count(F.lit(1)).alias("_all"),
        *[F.count_if(F.col("segment") == F.lit(seg)).alias(f"s{i}") for i, seg in enumerate(SEGMENTS)],
    )
    entries = [(str(i + 1), sql_str(seg), f"nullif(s{i}, 0)", "_all") for i, seg in enumerate(SEGMENTS)]
    rows = one_row_stack(counts, entries, ["segment_order", "segment", "users", "_all"])
    return rows.select(
        F.col("segment_order").cast("int"),
        "segment",
        F.col("users").cast("long"),
        C.rate(F.col("users"), F.col("_all")).alias("share"),
    )


def segment_completion_box(users: DataFrame) -> DataFrame:
    """Quartiles, whiskers within 1.5 IQR and outlier counts of completion_rate per segment."""
    rates = users.select("segment", "completion_rate").where(F.col("completion_rate").isNotNull())
    quartiles = interpolated_quantiles(rates, "completion_rate", {"q1": 0.25, "median": 0.5, "q3": 0.75}, ("segment",))
    fences = quartiles.withColumns(
        {
            "_low": F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1")),
            "_high": F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1")),
        }
    )
    value = F.col("completion_rate")
    # One row of fences per segment: at most four rows meet the per-user rows.
    whiskers = rates.join(F.broadcast(fences.select("segment", "_low", "_high")), "segment").groupBy("segment").agg(
        F.min(F.when(value >= F.col("_low"), value)).alias("whisker_low"),
        F.max(F.when(value <= F.col("_high"), value)).alias("whisker_high"),
        F.count_if((value < F.col("_low")) | (value > F.col("_high"))).alias("outliers"),
    )
    return quartiles.join(whiskers, "segment").select(
        "segment", F.col("n").cast("long"), "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"
    )


def tier_order() -> F.Column:
    return F.when(F.col("content_tier") == TIERS[0], 1).when(F.col("content_tier") == TIERS[1], 2).otherwise(3)


def tier_stats(items: DataFrame) -> DataFrame:
    tiers = items.groupBy("content_tier").agg(
        F.sum("listens").cast("long").alias("listens"), F.sum("short_listens").cast("long").alias("short_listens")
    )
    return tiers.select(
        tier_order().cast("int").alias("tier_order"),
        "content_tier",
        "listens",
        "short_listens",
        C.rate(F.col("listens"), F.sum("listens").over(Window.partitionBy())).alias("listen_share"),
        C.rate(F.col("short_listens"), F.col("listens")).alias("skip_rate"),
    )


def segment_daily_activity(clean: DataFrame, users: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Per day and segment: active users, events, listens and completion."""
    listen = C.is_listen()
    rows = clean.select("uid", "time_period", "event_type", "played_ratio_pct").join(
        users.select("uid", "segment"), "uid", "inner"
    )
    return (
        rows.groupBy("time_period", "segment")
        .agg(
            F.count_distinct("uid").alias("active_users"),
            F.count(F.lit(1)).alias("events"),
            F.count_if(listen).alias("listens"),
            F.count_if(listen & (C.clip_ratio() >= s.completed_ratio_pct)).alias("completed_listens"),
        )
        .withColumn("completion_rate", C.rate(F.col("completed_listens"), F.col("listens")))
    )


def tier_daily_listens(clean: DataFrame, items: DataFrame) -> DataFrame:
    """Per day and tier: listens, distinct listeners and the tier's share of the day.

    Listens are first reduced to (day, item, user) counts, so a hit track reaches the
    join as one row per listener and day rather than one row per listen.
    """
    per_user = (
        clean.where(C.is_listen())
        .groupBy("time_period", "item_id", "uid")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    tiers = per_user.join(items.select("item_id", "content_tier"), "item_id", "inner")
    daily = tiers.groupBy("time_period", "content_tier").agg(
        F.sum("_n").cast("long").alias("listens"), F.count_distinct("uid").alias("listeners")
    )
    return daily.withColumn(
        "listen_share", C.rate(F.col("listens"), F.sum("listens").over(Window.partitionBy("time_period")))
    )
