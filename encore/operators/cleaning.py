"""Curation of the raw log into the clean layer.

Order matters and is fixed here: exact duplicates go first, then invalid rows, then
5-second bins are counted over what is left, and rows of bot bins are dropped while
the same user's other rows stay. The long-content threshold comes from raw listens.

Plan shape: valid rows are shuffled once, by user. Duplicate removal, the bins, their
labels on each row and the suspected-bot flag all work inside that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.config import DEFAULT, EVENT_COLUMNS, EVENT_TYPES, Settings
from encore.functions import columns as C
from encore.operators.profiling import length_p99
from encore.functions.stats import one_row_stack
from encore.operators.quality import deduplicate, quality_counters

CLEAN_COLUMNS = (
    *EVENT_COLUMNS,
    "events_in_5s",
    "unique_items_in_5s",
    "event_types_in_5s",
    "is_bot_session",
    "is_offline_sync",
    "is_suspected_bot_user",
    "time_period",
    "is_listen",
    "is_replayed_over_100pct",
    "is_long_content",
    "played_seconds_raw",
    "played_seconds_capped",
    "sequence_eligible",
)

BIN_COLUMNS = (
    "uid",
    "timestamp",
    "events_in_5s",
    "unique_items_in_5s",
    "event_types_in_5s",
    "is_bot_session",
    "is_offline_sync",
)


def invalid_row(s: Settings = DEFAULT):
    """True when any of the eight invalidating checks is true or unknown."""
    listen = C.is_listen()
    checks = [
        C.core_missing(),
        C.playback_mismatch(),
        C.invalid_organic(),
        C.invalid_type(),
        listen & (C.ratio < 0),
        listen & (C.length < 0),
        listen & (C.length <= 0),
        listen & (C.length > s.max_track_seconds),
    ]
    any_check = checks[0]
    for c in checks[1:]:
        any_check = any_check | c
    return F.coalesce(any_check, F.lit(True))


def drop_invalid(df: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    # The explicit key checks repeat part of the rule; stating them keeps every use of the
    # valid rows on the same filtered scan, so their duplicate-removal shuffle is shared.
    return df.where(~invalid_row(s) & C.uid.isNotNull() & C.ts.isNotNull())


def valid_events(raw: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Distinct rows that pass every invalidating check (seven columns).

    Valid rows are dealt out by user once. Copies, bins and the flags of a user then need
    no further shuffle, and a plan that uses these rows twice reads the same one again.
    """
    return deduplicate(drop_invalid(raw, s).repartition("uid"))


def classify_velocity(bins: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    n = F.col("events_in_5s")
    return bins.withColumns(
        {
            "is_bot_session": n >= s.bot_bin_min_events,
            "is_offline_sync": n.between(s.offline_sync_min_events, s.offline_sync_max_events),
        }
    )


def type_bit():
    """One bit per known event type, so the distinct types of a group are the bits set
    in a bitwise OR: a plain, code-generated aggregate instead of a set of strings."""
    bit = F.lit(0)
    for i, name in enumerate(EVENT_TYPES):
        bit = F.when(C.etype == name, F.lit(1 << i)).otherwise(bit)
    return bit


def velocity_bins(valid: DataFrame, s: Settings = DEFAULT, on_rows: bool = False) -> DataFrame:
    """Per (uid, timestamp) of valid distinct rows: counts and the two velocity labels.

    With `on_rows`, every valid row is returned beside the columns of its bin. Valid rows
    carry one of the five known types, so their distinct count is the number of bits in an
    OR of per-type bits; the last rank of a bin's tracks is the number of its tracks.
    """
    in_bin = Window.partitionBy("uid", "timestamp")
    ranked = valid.withColumn("_item", F.dense_rank().over(in_bin.orderBy("item_id")))
    measures = {"events_in_5s": F.count(F.lit(1)), "unique_items_in_5s": F.max("_item"), "event_types_in_5s": F.bit_or(type_bit())}
    if on_rows:
        bins = ranked.withColumns({name: measure.over(in_bin) for name, measure in measures.items()}).drop("_item")
    else:
        bins = ranked.groupBy("uid", "timestamp").agg(*(measure.alias(name) for name, measure in measures.items()))
    bins = bins.withColumns(
        {
            "unique_items_in_5s": F.col("unique_items_in_5s").cast("long"),
            "event_types_in_5s": F.bit_count("event_types_in_5s").cast("long"),
        }
    )
    return classify_velocity(bins, s)


def suspected_bot_users(bins: DataFrame) -> DataFrame:
    return (
        bins.where(F.col("is_bot_session"))
        .select("uid")
        .distinct()
        .withColumn("is_suspected_bot_user", F.lit(True))
    )


def kept_bins(bins: DataFrame) -> DataFrame:
    """Non-bot bins, or rows with the labels of such a bin, with the suspected-bot flag of their user.

    The flag is an OR over the user's bins in a window, so the bins are computed once. A user
    holds at most one bin per 5 seconds of the log.
    """
    user = Window.partitionBy("uid")
    return bins.withColumn("is_suspected_bot_user", F.bool_or("is_bot_session").over(user)).where(
        ~F.col("is_bot_session")
    )


def with_curation_flags(df: DataFrame, p99: DataFrame) -> DataFrame:
    """Replays over 100%, long content above the raw-listen threshold, and sequence
    eligibility (neither bot session nor offline sync) on rows carrying bin labels."""
    listen = C.is_listen()
    return df.withColumns(
        {
            "is_replayed_over_100pct": listen & (C.ratio > 100),
            "is_long_content": listen & (C.length > p99.scalar()),
            "sequence_eligible": ~(F.col("is_bot_session") | F.col("is_offline_sync")),
        }
    )


def assemble_clean(labelled: DataFrame, p99: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Drop the rows of bot bins from valid rows labelled with their bin, and add the curation columns."""
    return with_curation_flags(C.with_playback(kept_bins(labelled), s.day_seconds), p99).select(*CLEAN_COLUMNS)


def clean_events(raw: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    return assemble_clean(velocity_bins(valid_events(raw, s), s, True), length_p99(raw, s), s)


def clean_profile(clean: DataFrame) -> DataFrame:
    return clean.agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.count_if(F.col("is_offline_sync")).alias("offline_sync_rows"),
        F.count_if(F.col("is_suspected_bot_user")).alias("rows_of_suspected_bot_users"),
        F.count_if(F.col("is_long_content")).alias("long_content_rows"),
        F.count_if(F.col("is_replayed_over_100pct")).alias("replayed_over_100pct_rows"),
    )


def velocity_profile(bins: DataFrame) -> DataFrame:
    return bins.agg(
        F.count_if(F.col("is_bot_session")).alias("excluded_bot_bins"),
        F.count_if(F.col("is_offline_sync")).alias("offline_sync_bins"),
    )


def largest_bin(clean: DataFrame) -> DataFrame:
    """One row: the largest number of clean rows sharing uid and timestamp (0 if empty)."""
    per_bin = clean.groupBy("uid", "timestamp").agg(F.count(F.lit(1)).alias("_n"))
    return per_bin.agg(F.coalesce(F.max("_n"), F.lit(0)).alias("max_events_in_clean_5s_bin"))


def cleaning_summary(
    raw: DataFrame, bins: DataFrame, clean: DataFrame, s: Settings = DEFAULT, counters: DataFrame | None = None
) -> DataFrame:
    """Six metrics of a curation run.

    invalid_rows_removed adds eight overlapping raw counters, so a row failing several
    checks, or duplicated, counts more than once; it can exceed the rows removed.
    """
    q = (quality_counters(raw, s) if counters is None else counters).select(
        F.col("rows").alias("raw_rows"),
        F.col("exact_duplicate_rows").alias("exact_duplicates_removed"),
        (
            F.col("missing_core_fields")
            + F.col("invalid_is_organic")
            + F.col("invalid_event_type")
            + F.col("structural_playback_mismatch")
            + F.col("negative_played_ratio")
            + F.col("negative_track_length")
            + F.col("nonpositive_track_length")
            + F.col("track_length_over_4h")
        ).alias("invalid_rows_removed"),
    )
    row = (
        q.crossJoin(velocity_profile(bins).select(F.col("excluded_bot_bins").alias("bot_bins_excluded")))
        .crossJoin(clean.agg(F.count(F.lit(1)).alias("clean_rows")))
        .crossJoin(largest_bin(clean))
    )
    names = [
        "raw_rows",
        "exact_duplicates_removed",
        "invalid_rows_removed",
        "bot_bins_excluded",
        "clean_rows",
        "max_events_in_clean_5s_bin",
    ]
    entries = [(f"'{n}'", f"cast(`{n}` as bigint)") for n in names]
    return one_row_stack(row, entries, ["metric", "value"])


def removal_counts(raw: DataFrame, bins: DataFrame, clean: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Rows removed at each curation step, counted exactly so that they reconcile:
    raw_rows - exact_duplicates_removed - invalid_rows_removed_exact - bot_rows_removed = clean_rows.
    """
    distinct = deduplicate(raw)
    return (
        raw.agg(F.count(F.lit(1)).alias("raw_rows"))
        .crossJoin(distinct.agg(F.count(F.lit(1)).alias("_distinct"), F.count_if(invalid_row(s)).alias("invalid_rows_removed_exact")))
        .crossJoin(bins.agg(F.coalesce(F.sum(F.when(F.col("is_bot_session"), F.col("events_in_5s"))), F.lit(0)).alias("bot_rows_removed")))
        .crossJoin(clean.agg(F.count(F.lit(1)).alias("clean_rows")))
        .select(
            "raw_rows",
            (F.col("raw_rows") - F.col("_distinct")).alias("exact_duplicates_removed"),
            "invalid_rows_removed_exact",
            F.col("bot_rows_removed").cast("long"),
            "clean_rows",
        )
    )
