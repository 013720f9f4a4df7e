"""Analytics marts: the four full marts over the clean layer and the three compact
marts over the likes-only export.

Like counts are event counts (an unlike does not reduce them). Played hours are sums
of exact integer products divided once, so they do not vary with partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.config import DEFAULT, EVENT_COLUMNS, EVENT_TYPES, Settings
from encore.functions import columns as C
from encore.functions.stats import top_share_ends
from encore.session import run_dir
from encore.sources.events import require_columns
from encore.sources.sinks import publish

DAILY_COLUMNS = (
    "time_period", "dau", "active_items", "total_events", "listens", "likes", "unlikes", "dislikes",
    "undislikes", "completed_listens", "short_listens", "organic_listens", "played_hours",
    "avg_played_ratio_pct", "completion_rate", "short_listen_rate", "organic_listen_ratio",
)
EVENT_DAILY_COLUMNS = ("time_period", "event_type", "is_organic", "events", "users", "items")
USER_COLUMNS = (
    "uid", "total_events", "unique_items", "listens", "total_likes", "dislikes", "completed_listens",
    "short_listens", "organic_listens", "algo_listens", "organic_likes", "algo_likes", "played_hours",
    "avg_played_ratio_pct", "completion_rate", "organic_listen_ratio", "segment",
)
CONTENT_COLUMNS = (
    "item_id", "listeners", "listens", "total_likes", "dislikes", "completed_listens", "short_listens",
    "organic_listens", "algo_listens", "played_hours", "avg_played_ratio_pct", "track_length_seconds",
    "completion_rate", "short_listen_rate", "organic_ratio", "content_tier",
)
COMPACT_DAILY_COLUMNS = ("time_period", "dau", "total_interactions", "organic_ratio")
COMPACT_USER_COLUMNS = ("uid", "total_likes", "organic_likes", "algo_likes", "segment")
COMPACT_CONTENT_COLUMNS = ("item_id", "total_likes", "organic_ratio", "content_tier")

FULL_MART_COLUMNS = {
    "mart_daily_metrics": DAILY_COLUMNS,
    "mart_event_daily": EVENT_DAILY_COLUMNS,
    "mart_user_segments": USER_COLUMNS,
    "mart_content_health": CONTENT_COLUMNS,
}
COMPACT_MART_COLUMNS = {
    "compact_daily_metrics": COMPACT_DAILY_COLUMNS,
    "compact_user_segments": COMPACT_USER_COLUMNS,
    "compact_content_health": COMPACT_CONTENT_COLUMNS,
}


def scan_source(clean: DataFrame, period_seconds: int = DEFAULT.day_seconds) -> DataFrame:
    """The seven columns of rows fit for marts, with period and playback recomputed."""
    require_columns(clean, EVENT_COLUMNS)
    src = clean.select(*EVENT_COLUMNS).where(
        C.uid.isNotNull()
        & C.item.isNotNull()
        & C.ts.isNotNull()
        & C.organic.isin(0, 1)
        & C.etype.isin(*EVENT_TYPES)
    )
    return C.with_playback(src, period_seconds)


def _listen_measures(s: Settings) -> list:
    listen = C.is_listen()
    capped = C.clip_ratio()
    return [
        F.count_if(listen & (capped >= s.completed_ratio_pct)).alias("completed_listens"),
        F.count_if(listen & (capped < s.short_ratio_pct)).alias("short_listens"),
        F.count_if(listen & (C.organic == 1)).alias("organic_listens"),
        C.hours_from_products(C.capped_product()).alias("played_hours"),
        F.avg(F.when(listen, capped).cast("double")).alias("avg_played_ratio_pct"),
    ]


def _grouped(src: DataFrame, keys: list[str], measures: list[Column], distinct: dict[str, Column], stored: bool) -> DataFrame:
    """Measures and distinct counts of each group.

    Spark counts distinct values by shuffling them along with every measure, and repeats all
    rows where there are several such counts. Rows that are `stored` are cheap to read again, so
    each count then shuffles its own values alone, and the measures are summed before theirs.
    """
    if not stored:
        return src.groupBy(*keys).agg(*measures, *(F.count_distinct(c).alias(name) for name, c in distinct.items()))
    groups = src.groupBy(*keys).agg(*measures)
    for name, column in distinct.items():
        values = src.select(*keys, column.alias(name)).distinct()
        groups = groups.join(values.groupBy(*keys).agg(F.count(name).alias(name)), keys)
    return groups


def mart_daily_metrics(src: DataFrame, s: Settings = DEFAULT, stored: bool = False) -> DataFrame:
    counts = [F.count_if(C.is_type(t)).alias(t + "s") for t in EVENT_TYPES]
    measures = [F.count(F.lit(1)).alias("total_events"), *counts, *_listen_measures(s)]
    return (
        _grouped(src, ["time_period"], measures, {"dau": C.uid, "active_items": C.item}, stored)
        .withColumns(
            {
                "completion_rate": C.rate(F.col("completed_listens"), F.col("listens")),
                "short_listen_rate": C.rate(F.col("short_listens"), F.col("listens")),
                "organic_listen_ratio": C.rate(F.col("organic_listens"), F.col("listens")),
            }
        )
        .select(*DAILY_COLUMNS)
    )


def mart_event_daily(src: DataFrame, stored: bool = False) -> DataFrame:
    keys = ["time_period", "event_type", "is_organic"]
    return _grouped(src, keys, [F.count(F.lit(1)).alias("events")], {"users": C.uid, "items": C.item}, stored)


def mart_user_segments(src: DataFrame, s: Settings = DEFAULT, stored: bool = False) -> DataFrame:
    listen, like = C.is_listen(), C.is_type("like")
    measures = [
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(listen).alias("listens"),
        F.count_if(like).alias("total_likes"),
        F.count_if(C.is_type("dislike")).alias("dislikes"),
        *_listen_measures(s),
        F.count_if(listen & (C.organic == 0)).alias("algo_listens"),
        F.count_if(like & (C.organic == 1)).alias("organic_likes"),
        F.count_if(like & (C.organic == 0)).alias("algo_likes"),
    ]
    return (
        _grouped(src, ["uid"], measures, {"unique_items": C.item}, stored)
        .withColumns(
            {
                "completion_rate": C.rate(F.col("completed_listens"), F.col("listens")),
                "organic_listen_ratio": C.rate(F.col("organic_listens"), F.col("listens")),
                "segment": C.segment(F.col("total_likes"), F.col("organic_likes"), F.col("algo_likes"), s),
            }
        )
        .select(*USER_COLUMNS)
    )


def with_content_tier(items: DataFrame, s: Settings = DEFAULT, materialize: bool = False) -> DataFrame:
    """Tier by exact global rank on total_likes descending, then item_id ascending.

    Tracks are compared with the last one of the Head and of the Torso. Finding these reads
    the per-item table twice more. With `materialize` the table is written to the shared
    folder first, so the aggregation over events behind it runs once; without it the plan
    stays lazy.
    """
    if materialize:
        spark = items.sparkSession
        items = spark.read.parquet(publish(items, f"{run_dir(spark, 'track_figures')}/track_figures"))
    ends = top_share_ends(items, "total_likes", "item_id", {"_head": s.head_items_per, "_torso": s.torso_items_per})

    def up_to(end: str) -> Column:
        likes, last = F.col(f"{end}.total_likes"), F.col(f"{end}.item_id")
        return (F.col("total_likes") > likes) | ((F.col("total_likes") == likes) & (C.item <= last))

    tier = F.when(up_to("_head"), "Head").when(up_to("_torso"), "Torso").otherwise("Tail")
    return items.where(C.item.isNotNull()).crossJoin(F.broadcast(ends)).withColumn("content_tier", tier).drop("_head", "_torso")


def mart_content_health(src: DataFrame, s: Settings = DEFAULT, materialize: bool = False, stored: bool = False) -> DataFrame:
    listen = C.is_listen()
    measures = [
        F.count_if(listen).alias("listens"),
        F.count_if(C.is_type("like")).alias("total_likes"),
        F.count_if(C.is_type("dislike")).alias("dislikes"),
        *_listen_measures(s),
        F.count_if(listen & (C.organic == 0)).alias("algo_listens"),
        F.max(F.when(listen, C.length)).alias("track_length_seconds"),
    ]
    # Rows are never dealt out by track alone: the hit track would fill one task.
    items = _grouped(src, ["item_id"], measures, {"listeners": F.when(listen, C.uid)}, stored).withColumns(
        {
            "completion_rate": C.rate(F.col("completed_listens"), F.col("listens")),
            "short_listen_rate": C.rate(F.col("short_listens"), F.col("listens")),
            "organic_ratio": C.rate(F.col("organic_listens"), F.col("listens")),
        }
    )
    return with_content_tier(items, s, materialize).select(*CONTENT_COLUMNS)


def compact_daily_metrics(likes: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    return (
        likes.withColumn("time_period", C.period(s.day_seconds))
        .groupBy("time_period")
        .agg(
            F.count_distinct(C.uid).alias("dau"),
            F.count(F.lit(1)).alias("total_interactions"),
            F.count_if(C.organic == 1).alias("_organic"),
        )
        .withColumn("organic_ratio", C.rate(F.col("_organic"), F.col("total_interactions")))
        .select(*COMPACT_DAILY_COLUMNS)
    )


def compact_user_segments(likes: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    return (
        likes.groupBy("uid")
        .agg(
            F.count(F.lit(1)).alias("total_likes"),
            F.count_if(C.organic == 1).alias("organic_likes"),
            F.count_if(C.organic == 0).alias("algo_likes"),
        )
        .withColumn("segment", C.segment(F.col("total_likes"), F.col("organic_likes"), F.col("algo_likes"), s))
        .select(*COMPACT_USER_COLUMNS)
    )


def compact_content_health(likes: DataFrame, s: Settings = DEFAULT, materialize: bool = False) -> DataFrame:
    items = (
        likes.groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("total_likes"), F.count_if(C.organic == 1).alias("_organic"))
        .withColumn("organic_ratio", C.rate(F.col("_organic"), F.col("total_likes")))
    )
    return with_content_tier(items, s, materialize).select(*COMPACT_CONTENT_COLUMNS)


#: The columns that name a row of each mart.
MART_KEYS = {
    "mart_daily_metrics": ["time_period"],
    "mart_event_daily": ["time_period", "event_type", "is_organic"],
    "mart_user_segments": ["uid"],
    "mart_content_health": ["item_id"],
    "compact_daily_metrics": ["time_period"],
    "compact_user_segments": ["uid"],
    "compact_content_health": ["item_id"],
}


def mart_order(name: str) -> list:
    """Presentation order of a mart: rank order for content marts, keys otherwise."""
    if name in ("mart_content_health", "compact_content_health"):
        return [F.col("total_likes").desc(), F.col("item_id").asc()]
    return [F.col(k).asc() for k in MART_KEYS[name]]
