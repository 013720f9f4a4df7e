"""Like and dislike state histories, and snapshots read from them.

The state key is (uid, item_id, state_family); the two families are independent.
Every key in this module starts with (uid, item_id), so `state_transitions` shuffles
the actions once on that prefix and the bin aggregation, the first-state aggregation
and the ordered pass all reuse that partitioning. A key holds at most one candidate
per 5-second bin, so the ordered pass per key is bounded by the length of the log,
not by the volume of data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.config import DEFAULT, Settings
from encore.functions import columns as C

KEY = ("uid", "item_id", "state_family")

TRANSITION_COLUMNS = (
    "uid",
    "item_id",
    "state_family",
    "state_timestamp",
    "valid_from_day",
    "state_value",
    "is_synthetic",
    "is_offline_sync",
    "normalized_event_type",
    "sequence_eligible",
)


def encode_state(actions: DataFrame) -> DataFrame:
    return actions.withColumns({"state_family": C.state_family(), "state_value": C.state_value()})


def state_bins(clean: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """One candidate per key and timestamp; a bin holding both values is dropped."""
    actions = encode_state(clean.where(~C.is_listen()).select("uid", "item_id", "timestamp", "event_type", "is_offline_sync"))
    actions = actions.repartition("uid", "item_id")
    return (
        actions.groupBy(*KEY, "timestamp")
        .agg(
            F.bool_and("state_value").alias("_all"),
            F.bool_or("state_value").alias("_any"),
            F.bool_or("is_offline_sync").alias("is_offline_sync"),
        )
        .where(F.col("_all") == F.col("_any"))
        .select(
            *KEY,
            F.col("timestamp").alias("state_timestamp"),
            C.period(s.day_seconds).alias("valid_from_day"),
            F.col("_all").alias("state_value"),
            F.lit(False).alias("is_synthetic"),
            "is_offline_sync",
        )
    )


def initial_states(bins: DataFrame) -> DataFrame:
    """A synthetic 'true' state at -1 for keys whose first surviving bin is false."""
    first = bins.groupBy(*KEY).agg(F.min_by("state_value", "state_timestamp").alias("_first"))
    return first.where(~F.col("_first")).select(
        *KEY,
        F.lit(-1).cast("long").alias("state_timestamp"),
        F.lit(-1).cast("long").alias("valid_from_day"),
        F.lit(True).alias("state_value"),
        F.lit(True).alias("is_synthetic"),
        F.lit(False).alias("is_offline_sync"),
    )


def decode_state(transitions: DataFrame) -> DataFrame:
    return transitions.withColumns(
        {
            "normalized_event_type": C.decoded_event_type(F.col("state_family"), F.col("state_value")),
            "sequence_eligible": ~(F.col("is_offline_sync") | F.col("is_synthetic")),
        }
    )


def state_transitions(clean: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """First candidate of each key and every change of value, in time order.

    One ordered pass over the bins: a key whose first bin is false also emits the
    synthetic true state at -1 before it (the same rows as the union of the bins with
    `initial_states`), so the bins are computed and shuffled once.
    """
    bins = state_bins(clean, s)
    order = Window.partitionBy(*KEY).orderBy("state_timestamp")
    prev = F.lag("state_value").over(order)
    staged = bins.withColumn("_prev", prev)
    synthetic = F.struct(
        F.lit(-1).cast("long").alias("state_timestamp"),
        F.lit(-1).cast("long").alias("valid_from_day"),
        F.lit(True).alias("state_value"),
        F.lit(True).alias("is_synthetic"),
        F.lit(False).alias("is_offline_sync"),
    )
    actual = F.struct("state_timestamp", "valid_from_day", "state_value", "is_synthetic", "is_offline_sync")
    first_false = F.col("_prev").isNull() & ~F.col("state_value")
    changed = F.col("_prev").isNull() | (F.col("_prev") != F.col("state_value"))
    emitted = F.filter(F.array(F.when(first_false, synthetic), F.when(changed, actual)), lambda x: x.isNotNull())
    changes = staged.select(*KEY, F.inline(emitted))
    return decode_state(changes).select(*TRANSITION_COLUMNS)


def daily_snapshot(transitions: DataFrame) -> DataFrame:
    return transitions.groupBy(*KEY, "valid_from_day").agg(
        F.max_by("state_value", "state_timestamp").alias("state_at_end_of_day"),
        F.max("state_timestamp").alias("last_state_timestamp"),
        F.bool_or("is_synthetic").alias("contains_synthetic_transition"),
        F.bool_or("is_offline_sync").alias("contains_offline_sync_transition"),
    )


def latest_snapshot(transitions: DataFrame) -> DataFrame:
    like = F.col("state_family") == "like"
    dislike = F.col("state_family") == "dislike"
    return transitions.groupBy("uid", "item_id").agg(
        F.coalesce(F.max_by("state_value", F.when(like, F.col("state_timestamp"))), F.lit(False)).alias("is_liked"),
        F.coalesce(F.max_by("state_value", F.when(dislike, F.col("state_timestamp"))), F.lit(False)).alias(
            "is_disliked"
        ),
        F.bool_or(like).alias("like_state_observed"),
        F.bool_or(dislike).alias("dislike_state_observed"),
        F.max("state_timestamp").alias("last_state_timestamp"),
    )


def state_profile(transitions: DataFrame, daily: DataFrame, latest: DataFrame) -> DataFrame:
    t = transitions.agg(
        F.count(F.lit(1)).alias("normalized_transitions"),
        F.count_if(F.col("is_synthetic")).alias("synthetic_initial_states"),
        F.count_if(F.col("is_offline_sync")).alias("offline_sync_transitions"),
    )
    d = daily.agg(F.count(F.lit(1)).alias("daily_sparse_rows"))
    latest_rows = latest.agg(F.count(F.lit(1)).alias("latest_snapshot_rows"))
    return t.crossJoin(d).crossJoin(latest_rows)


def state_as_of_day(daily: DataFrame, as_of_day: int) -> DataFrame:
    """State of every key at the end of `as_of_day`, from the sparse daily rows."""
    return (
        daily.where(F.col("valid_from_day") <= F.lit(int(as_of_day)))
        .groupBy(*KEY)
        .agg(
            F.max("valid_from_day").alias("valid_from_day"),
            F.max_by("state_at_end_of_day", "valid_from_day").alias("state_value"),
        )
    )


def liked_pairs_per_day(daily: DataFrame, clean: DataFrame) -> DataFrame:
    """Liked and disliked pairs at the end of every day 0..last clean day.

    Each snapshot row that changes its key's state contributes +1 or -1 on its day
    (day -1 counts from day 0); per-day sums of these deltas, accumulated over the
    day axis, give the counts without building a key-by-day grid.
    """
    order = Window.partitionBy(*KEY).orderBy("valid_from_day")
    prev = F.coalesce(F.lag("state_at_end_of_day").over(order), F.lit(False))
    cur = F.col("state_at_end_of_day")
    delta = F.when(cur & ~prev, F.lit(1)).when(~cur & prev, F.lit(-1)).otherwise(F.lit(0))
    deltas = (
        daily.select(*KEY, "valid_from_day", "state_at_end_of_day")
        .withColumn("_delta", delta)
        .where(F.col("_delta") != 0)
        .groupBy(F.greatest(F.col("valid_from_day"), F.lit(0)).alias("time_period"))
        .agg(
            F.sum(F.when(F.col("state_family") == "like", F.col("_delta")).otherwise(0)).alias("_like"),
            F.sum(F.when(F.col("state_family") == "dislike", F.col("_delta")).otherwise(0)).alias("_dislike"),
        )
    )
    days = clean.agg(F.max("time_period").alias("_last")).select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("_last"))).alias("time_period")
    )
    running = Window.orderBy("time_period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        days.join(deltas, "time_period", "left")
        .select(
            "time_period",
            F.sum(F.coalesce(F.col("_like"), F.lit(0))).over(running).cast("long").alias("liked_pairs"),
            F.sum(F.coalesce(F.col("_dislike"), F.lit(0))).over(running).cast("long").alias("disliked_pairs"),
        )
    )
