"""Column builders shared by the operators.

Every builder returns a `Column`, so it stays a JVM expression inside whole-stage
codegen. Three-valued logic is kept where the data model needs it: a comparison with
NULL is NULL, and the callers decide how unknown counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.config import DEFAULT, EVENT_TYPES, Settings

# Short names for the raw columns, resolved when used (a Column needs a running session).
_SHORT_NAMES = {
    "uid": "uid",
    "ts": "timestamp",
    "item": "item_id",
    "organic": "is_organic",
    "ratio": "played_ratio_pct",
    "length": "track_length_seconds",
    "etype": "event_type",
}


def __getattr__(name: str) -> Column:
    if name in _SHORT_NAMES:
        return F.col(_SHORT_NAMES[name])
    raise AttributeError(name)


def is_listen() -> Column:
    """event_type is exactly 'listen'; NULL when the type is NULL."""
    return F.col("event_type") == F.lit("listen")


def is_type(name: str) -> Column:
    return F.col("event_type") == F.lit(name)


def period(period_seconds: int, column: str = "timestamp") -> Column:
    """Integer period index: timestamp div period_seconds (NULL stays NULL)."""
    return F.expr(f"`{column}` div {int(period_seconds)}")


def clip_ratio(c: Column | None = None) -> Column:
    """Ratio clipped to 0..100; NULL stays NULL (unlike least/greatest, which drop it)."""
    c = F.col("played_ratio_pct") if c is None else c
    return F.when(c < 0, F.lit(0)).when(c > 100, F.lit(100)).otherwise(c)


def played_seconds_raw() -> Column:
    return F.when(is_listen(), F.col("track_length_seconds").cast("double") * F.col("played_ratio_pct").cast("double") / F.lit(100.0))


def played_seconds_capped() -> Column:
    return F.when(is_listen(), F.col("track_length_seconds").cast("double") * clip_ratio().cast("double") / F.lit(100.0))


def capped_product() -> Column:
    """length x clipped ratio as an exact integer, for listens only.

    Sums of this product divided once by 360,000 give played hours that do not depend
    on partitioning, unlike sums of per-row doubles.
    """
    return F.when(is_listen(), F.col("track_length_seconds") * clip_ratio())


def raw_product() -> Column:
    return F.when(is_listen(), F.col("track_length_seconds") * F.col("played_ratio_pct"))


def hours_from_products(c: Column) -> Column:
    """Played hours from a sum of length x ratio products; 0.0 when nothing was summed."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("double") / F.lit(360000.0)


def with_playback(df: DataFrame, period_seconds: int = DEFAULT.day_seconds) -> DataFrame:
    """Add time_period, is_listen and the raw and capped played seconds."""
    return df.withColumns(
        {
            "time_period": period(period_seconds),
            "is_listen": is_listen(),
            "played_seconds_raw": played_seconds_raw(),
            "played_seconds_capped": played_seconds_capped(),
        }
    )


def core_missing() -> Column:
    """Any of uid, item_id, timestamp, is_organic, event_type is NULL (never NULL itself)."""
    return F.col("uid").isNull() | F.col("item_id").isNull() | F.col("timestamp").isNull() | F.col("is_organic").isNull() | F.col("event_type").isNull()


def playback_mismatch() -> Column:
    """A listen lacks a playback field, or another event carries one (three-valued)."""
    listen = is_listen()
    return (listen & (F.col("played_ratio_pct").isNull() | F.col("track_length_seconds").isNull())) | (
        ~listen & (F.col("played_ratio_pct").isNotNull() | F.col("track_length_seconds").isNotNull())
    )


def invalid_organic() -> Column:
    return ~F.col("is_organic").isin(0, 1)


def invalid_type() -> Column:
    return ~F.col("event_type").isin(*EVENT_TYPES)


def any_true(columns: list[Column]) -> Column:
    """True when any column is true; NULL and false count as not true."""
    return reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in columns])


def count_distinct_with_null(c: Column) -> Column:
    """Distinct values of a column, NULL counting as one more value."""
    return F.count_distinct(F.struct(c))


def rate(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def segment(total_likes: Column, organic_likes: Column, algo_likes: Column, s: Settings = DEFAULT) -> Column:
    """User segment by likes: Cold, then Explorer, then Passive, else Mixed."""
    return (
        F.when(total_likes <= s.cold_max_likes, F.lit("Cold"))
        .when(rate(organic_likes, total_likes) > F.lit(s.dominant_share), F.lit("Explorer"))
        .when(rate(algo_likes, total_likes) > F.lit(s.dominant_share), F.lit("Passive"))
        .otherwise(F.lit("Mixed"))
    )


def completion_band(c: Column | None = None) -> Column:
    """Band of a played ratio; NULL and anything above 100 fall in '>100%'."""
    c = F.col("played_ratio_pct") if c is None else c
    return (
        F.when(c < 10, F.lit("0-9%"))
        .when(c < 50, F.lit("10-49%"))
        .when(c < 90, F.lit("50-89%"))
        .when(c <= 100, F.lit("90-100%"))
        .otherwise(F.lit(">100%"))
    )


def state_family() -> Column:
    """'like' for like/unlike, 'dislike' otherwise (callers pass actions only)."""
    return F.when(F.col("event_type").isin("like", "unlike"), F.lit("like")).otherwise(F.lit("dislike"))


def state_value() -> Column:
    """True for the positive actions like and dislike."""
    return F.col("event_type").isin("like", "dislike")


def decoded_event_type(family: Column, value: Column) -> Column:
    return (
        F.when(family == "like", F.when(value, F.lit("like")).otherwise(F.lit("unlike")))
        .otherwise(F.when(value, F.lit("dislike")).otherwise(F.lit("undislike")))
    )
