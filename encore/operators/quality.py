"""Data-quality checks on the raw log, the enriched layer and its row anomalies.

The counters run on raw rows, duplicates included. They accept either the raw log or
its distinct rows with a copy count (`with_copies`), weighting each row by its copies;
a log with many copies can be reduced once and profiled from the smaller table. Sequence checks
pre-aggregate actions per (pair, timestamp, type) before any ordered pass, so a group
of copies never reaches a window as individual rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.config import ACTION_TYPES, DEFAULT, DISLIKE_FAMILY, EVENT_COLUMNS, LIKE_FAMILY, Settings
from encore.functions import columns as C
from encore.functions.stats import COPIES, nearest_rank, one_row_stack, sql_str, weighted_count
from encore.operators.profiling import length_p99, listens

FLAG_COLUMNS = (
    "anomaly_missing_core",
    "anomaly_playback_structure",
    "anomaly_invalid_is_organic",
    "anomaly_invalid_event_type",
    "anomaly_negative_ratio",
    "anomaly_negative_length",
    "anomaly_nonpositive_length",
    "anomaly_hard_length",
    "anomaly_ratio_over_100",
    "review_long_track",
)
# The first eight flags make a row invalid; the last two are for review only.
INVALIDATING_FLAGS = FLAG_COLUMNS[:8]


def with_copies(raw: DataFrame) -> DataFrame:
    """Distinct rows of the raw log with the number of copies of each (map-side combined)."""
    return raw.groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias(COPIES))


def quality_counters(raw: DataFrame, s: Settings = DEFAULT, distinct: DataFrame | None = None) -> DataFrame:
    """Raw-log counters; `raw` may be the raw log or `with_copies` of it.

    Where a table of the log's `distinct` rows is at hand, its rows are counted instead of
    shuffling the log to find them.
    """
    listen = C.is_listen()

    def n(cond=None):
        return weighted_count(raw, cond)

    unique = F.count(F.lit(1)) if COPIES in raw.columns else F.count_distinct(F.struct(*EVENT_COLUMNS))
    counters = raw.agg(
        n().alias("rows"),
        n(C.core_missing()).alias("missing_core_fields"),
        n(C.invalid_organic()).alias("invalid_is_organic"),
        n(C.invalid_type()).alias("invalid_event_type"),
        n(C.playback_mismatch()).alias("structural_playback_mismatch"),
        n(C.ratio < 0).alias("negative_played_ratio"),
        n(C.length < 0).alias("negative_track_length"),
        n(listen & (C.ratio > 100)).alias("played_ratio_over_100"),
        n(listen & (C.length <= 0)).alias("nonpositive_track_length"),
        n(listen & (C.length > s.max_track_seconds)).alias("track_length_over_4h"),
        n(listen & (C.length.cast("double") * C.ratio.cast("double") / F.lit(100.0) > C.length)).alias(
            "played_seconds_over_track_length"
        ),
        *([unique.alias("unique_rows")] if distinct is None else []),
    )
    if distinct is not None:
        counters = counters.crossJoin(distinct.agg(F.count(F.lit(1)).alias("unique_rows")))
    return counters.withColumn("exact_duplicate_rows", F.col("rows") - F.col("unique_rows"))


def inconsistent_lengths(raw: DataFrame) -> DataFrame:
    return (
        listens(raw)
        .groupBy("item_id")
        .agg(C.count_distinct_with_null(C.length).alias("n_lengths"))
        .where(F.col("n_lengths") > 1)
    )


def long_tracks(raw: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    threshold = length_p99(raw, s)
    lis = listens(raw)
    count = lis.agg(weighted_count(lis, C.length > threshold.scalar()).alias("long_track_listens"))
    return threshold.crossJoin(count)


def contradictory_bins(raw: DataFrame) -> DataFrame:
    actions = raw.where(C.etype.isNotNull() & ~C.is_listen())
    return (
        actions.groupBy("uid", "item_id", "timestamp")
        .agg(*[F.bool_or(C.is_type(t)).alias(f"has_{t}") for t in ("like", "unlike", "dislike", "undislike")])
        .where((F.col("has_like") & F.col("has_unlike")) | (F.col("has_dislike") & F.col("has_undislike")))
    )


def _family_actions(raw: DataFrame) -> DataFrame:
    return raw.where(C.etype.isin("like", "unlike", "dislike", "undislike")).withColumn(
        "family", C.state_family()
    )


def first_events(raw: DataFrame) -> DataFrame:
    """Per family and (uid, item_id): the first action by timestamp (NULL first), then type."""
    first = F.min(F.struct(C.ts.isNotNull().alias("k"), F.coalesce(C.ts, F.lit(0)).alias("t"), C.etype.alias("e")))
    return (
        _family_actions(raw)
        .groupBy("family", "uid", "item_id")
        .agg(first.alias("_first"))
        .select(
            "family",
            "uid",
            "item_id",
            F.when(F.col("_first.k"), F.col("_first.t")).alias("first_timestamp"),
            F.col("_first.e").alias("first_event_type"),
        )
    )


def first_event_reversal(raw: DataFrame) -> DataFrame:
    return first_events(raw).where(F.col("first_event_type").isin("unlike", "undislike")).select(
        "family", "uid", "item_id", "first_timestamp"
    )


def sequence_counts(raw: DataFrame) -> DataFrame:
    """One row with the five checks of action order, from one table of actions per 5-second bin.

    Copies are counted per bin before the shuffle, so the ordered pass reads one row per bin
    in which a user acted on a track. In a bin, an action comes before its reversal.
    """
    actions = raw.where(C.etype.isin(*ACTION_TYPES))
    counts = [weighted_count(actions, C.is_type(t)).alias(t) for t in ACTION_TYPES]
    bins = actions.groupBy("uid", "item_id", "timestamp").agg(*counts)
    earlier = Window.partitionBy("uid", "item_id").orderBy(F.asc_nulls_first("timestamp")).rowsBetween(Window.unboundedPreceding, -1)
    both, checks = F.lit(False), []
    for action, reversal in (LIKE_FAMILY, DISLIKE_FAMILY):
        acted, reversed_ = F.col(action) > 0, F.col(reversal) > 0
        first = F.when(acted, action).when(reversed_, reversal)
        last = F.when(reversed_, reversal).when(acted, action)
        before = f"before_{action}"
        bins = bins.withColumn(before, F.last(last, ignorenulls=True).over(earlier))
        copies = F.greatest(F.col(action) - 1, F.lit(0)) + F.greatest(F.col(reversal) - 1, F.lit(0))
        checks += [
            F.count_if(F.col(before).isNull() & (first == reversal)).alias(f"first_event_is_{reversal}"),
            (F.coalesce(F.sum(copies), F.lit(0)) + F.count_if(F.col(before) == first)).alias(f"repeated_{action}_state"),
        ]
        both = both | (acted & reversed_)
    return bins.agg(F.count_if(both).alias("contradictory_state_bin"), *checks)


def state_family_profile(raw: DataFrame) -> DataFrame:
    """Both families, always two rows: first_is_reversal and repeated_same_transition."""
    entries = [(sql_str(a), f"first_event_is_{r}", f"repeated_{a}_state") for a, r in (LIKE_FAMILY, DISLIKE_FAMILY)]
    return one_row_stack(sequence_counts(raw), entries, ["family", "first_is_reversal", "repeated_same_transition"])


def length_counts(raw: DataFrame, p99: DataFrame) -> DataFrame:
    """One row: listens above the long-content threshold and tracks with several lengths.

    Both are read from one table of listens per track and length; a track with a second
    length has several.
    """
    events = listens(raw)
    lengths = events.groupBy("item_id", "track_length_seconds").agg(weighted_count(events).alias("listens"))
    nth = F.row_number().over(Window.partitionBy("item_id").orderBy("track_length_seconds"))
    long_listens = F.sum(F.when(C.length > p99.scalar(), F.col("listens")))
    return lengths.withColumn("nth", nth).agg(
        F.coalesce(long_listens, F.lit(0)).alias("track_length_over_p99"),
        F.count_if(F.col("nth") == 2).alias("inconsistent_item_length"),
    )


def burst_bins(raw: DataFrame) -> DataFrame:
    """Events, tracks and event types of every bin, NULL counting as a value.

    The last rank of a bin's tracks, and of its types, is their number, so the rows are
    shuffled once and no bin is held in memory.
    """
    in_bin = Window.partitionBy("uid", "timestamp")
    ranked = raw.withColumns(
        {"_item": F.dense_rank().over(in_bin.orderBy("item_id")), "_type": F.dense_rank().over(in_bin.orderBy("event_type"))}
    )
    return ranked.groupBy("uid", "timestamp").agg(
        weighted_count(raw).alias("events"),
        F.max("_item").cast("long").alias("items"),
        F.max("_type").cast("long").alias("event_types"),
    )


def burst_profile(bins: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    p999 = nearest_rank(bins.select("events"), "events", s.burst_quantile, "p999")
    counts = bins.agg(
        F.max("events").alias("max"),
        F.count_if(F.col("events") > 20).alias("bins_over_20"),
        F.count_if(F.col("events") > 100).alias("bins_over_100"),
    )
    return p999.crossJoin(counts)


# The anomaly catalogue: check, category, severity, threshold and meaning, in report order.
ANOMALY_CHECKS = (
    ("missing_core_fields", "schema", "invalid", "any core field is NULL", "uid, item_id, timestamp, is_organic or event_type is missing"),
    ("invalid_is_organic", "schema", "invalid", "not in {0, 1}", "organic flag outside the binary domain"),
    ("invalid_event_type", "schema", "invalid", "not one of the five types", "unknown, variant or junk event type"),
    ("structural_playback_mismatch", "schema", "invalid", "listen lacks or action has playback", "playback fields on the wrong event type"),
    ("negative_played_ratio", "playback", "invalid", "ratio < 0", "negative played ratio"),
    ("negative_track_length", "playback", "invalid", "length < 0", "negative track length"),
    ("nonpositive_track_length", "playback", "invalid", "listen length <= 0", "listen with zero or negative length"),
    ("track_length_over_4h", "playback", "invalid", "listen length > 14400", "listen longer than four hours"),
    ("played_ratio_over_100", "playback", "review", "listen ratio > 100", "replays; kept and flagged"),
    ("played_seconds_over_track_length", "playback", "review", "length x ratio / 100 > length", "played seconds above the track length"),
    ("track_length_over_p99", "playback", "review", "listen length > p99", "long content such as podcasts"),
    ("inconsistent_item_length", "metadata", "invalid", "more than one length per track", "a track reports several lengths"),
    ("exact_duplicate_rows", "duplicate", "duplicate", "all seven fields equal", "surplus copies of a row"),
    ("contradictory_state_bin", "sequence", "review", "action and reversal in one bin", "like with unlike or dislike with undislike in 5 s"),
    ("first_event_is_unlike", "sequence", "review", "first like-family action is unlike", "history starts with a reversal"),
    ("first_event_is_undislike", "sequence", "review", "first dislike-family action is undislike", "history starts with a reversal"),
    ("repeated_like_state", "sequence", "review", "same like-family action twice in a row", "repeated like state"),
    ("repeated_dislike_state", "sequence", "review", "same dislike-family action twice in a row", "repeated dislike state"),
    ("user_bin_over_p999", "velocity", "review", "more than 20 events in a user 5 s bin", "burst or offline sync"),
    ("user_bin_over_100", "velocity", "review", "more than 100 events in a user 5 s bin", "bot-like burst"),
)


def anomaly_summary(
    raw: DataFrame, s: Settings = DEFAULT, counters: DataFrame | None = None, p99: DataFrame | None = None
) -> DataFrame:
    """The twenty checks with their candidate counts, by candidates descending.

    `counters` and `p99` may pass in an already computed `quality_counters` row and
    long-content threshold.
    """
    counters = quality_counters(raw, s) if counters is None else counters
    bursts = burst_bins(raw).agg(
        F.count_if(F.col("events") > 20).alias("user_bin_over_p999"), F.count_if(F.col("events") > 100).alias("user_bin_over_100")
    )
    row = (
        counters.crossJoin(length_counts(raw, length_p99(raw, s) if p99 is None else p99))
        .crossJoin(sequence_counts(raw))
        .crossJoin(bursts)
    )
    entries = [
        (sql_str(cat), sql_str(check), sql_str(sev), sql_str(thr), f"cast(`{check}` as bigint)", sql_str(meaning))
        for check, cat, sev, thr, meaning in ANOMALY_CHECKS
    ]
    return one_row_stack(
        row, entries, ["category", "check", "severity", "threshold", "candidates", "meaning"]
    ).orderBy(F.col("candidates").desc())


def with_anomaly_flags(distinct_raw: DataFrame, p99: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Add the ten nullable flags; `p99` is the one-row long-content threshold.

    The threshold enters as a scalar subquery: computed once, then a constant inside the
    generated code of the projection.
    """
    listen = C.is_listen()
    threshold = p99.scalar()
    return distinct_raw.withColumns(
        {
            "anomaly_missing_core": C.core_missing(),
            "anomaly_playback_structure": C.playback_mismatch(),
            "anomaly_invalid_is_organic": C.invalid_organic(),
            "anomaly_invalid_event_type": C.invalid_type(),
            "anomaly_negative_ratio": listen & (C.ratio < 0),
            "anomaly_negative_length": listen & (C.length < 0),
            "anomaly_nonpositive_length": listen & (C.length <= 0),
            "anomaly_hard_length": listen & (C.length > s.max_track_seconds),
            "anomaly_ratio_over_100": listen & (C.ratio > 100),
            "review_long_track": listen & (C.length > threshold),
        }
    )


def deduplicate(events: DataFrame) -> DataFrame:
    """One row per seven-field tuple, NULL equal to NULL; map-side combine collapses copies."""
    if COPIES in events.columns:
        return events.drop(COPIES)
    return events.dropDuplicates(list(EVENT_COLUMNS))


def enrich(raw: DataFrame, s: Settings = DEFAULT, p99: DataFrame | None = None) -> DataFrame:
    """Distinct raw events with period, playback seconds and the ten flags."""
    base = C.with_playback(deduplicate(raw), s.day_seconds)
    return with_anomaly_flags(base, length_p99(raw, s) if p99 is None else p99, s)


def row_anomalies(enriched: DataFrame) -> DataFrame:
    return enriched.where(C.any_true([F.col(c) for c in FLAG_COLUMNS]))


def enriched_profile(enriched: DataFrame) -> DataFrame:
    return enriched.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("anomaly_ratio_over_100")).alias("ratio_over_100"),
        F.count_if(F.col("review_long_track")).alias("long_track_rows"),
    )
