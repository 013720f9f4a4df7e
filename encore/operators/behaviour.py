"""How users and tracks behave over time: sessions, retention, tiers by week, sync bursts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.config import DEFAULT, Settings
from encore.functions import columns as C


def tier_weekly_completion(clean: DataFrame, items: DataFrame) -> DataFrame:
    """Completion and skip rate per content tier and week.

    Listens are counted per track and week before the join, so a hit track meets its tier
    as a few rows. Rates are ratios of sums.
    """
    ratio = F.least(F.greatest(F.col("played_ratio_pct"), F.lit(0)), F.lit(100))
    weekly = (
        clean.where(C.is_listen())
        .groupBy(F.floor(F.col("time_period") / 7).alias("week"), "item_id")
        .agg(F.count("*").alias("listens"), F.count_if(ratio >= 90).alias("completed"), F.count_if(ratio < 10).alias("short"))
    )
    return (
        weekly.join(items.select("item_id", "content_tier"), "item_id")
        .groupBy("week", "content_tier")
        .agg(F.sum("listens").alias("listens"), F.sum("completed").alias("completed_listens"), F.sum("short").alias("short_listens"))
        .withColumn("completion_rate", C.rate(F.col("completed_listens"), F.col("listens")))
        .withColumn("short_listen_rate", C.rate(F.col("short_listens"), F.col("listens")))
    )


def user_retention_by_segment(clean: DataFrame, users: DataFrame, days: tuple[int, ...] = (7, 28)) -> DataFrame:
    """Share of each segment's users who are active again exactly so many days after their first day.

    A user whose day of return lies after the last day of the log is left out for that number.
    """
    first = clean.groupBy("uid").agg(F.min("time_period").alias("first_day"))
    last_day = clean.agg(F.max("time_period").alias("last_day"))
    active = clean.select("uid", "time_period").distinct()
    back = active.join(first, "uid").groupBy("uid", "first_day").agg(
        *(F.max((F.col("time_period") == F.col("first_day") + n).cast("long")).alias(f"back_{n}") for n in days)
    )
    rows = back.join(users.select("uid", "segment"), "uid").crossJoin(last_day)
    measures, columns = [F.count("*").alias("users")], ["segment", "users"]
    for n in days:
        seen = F.col("first_day") + n <= F.col("last_day")
        measures += [F.count_if(seen).alias(f"observed_{n}d"), F.count_if(seen & (F.col(f"back_{n}") == 1)).alias(f"returned_{n}d")]
        columns += [f"observed_{n}d", f"returned_{n}d", C.rate(F.col(f"returned_{n}d"), F.col(f"observed_{n}d")).alias(f"retention_{n}d")]
    return rows.groupBy("segment").agg(*measures).select(*columns)


def offline_sync_profile(bins: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Per user, the bins taken for offline syncs and the nearest ones outside their band."""
    size, synced = F.col("events_in_5s"), F.col("is_offline_sync")

    def among(test: Column) -> Column:
        return F.when(test, size)

    totals = bins.groupBy("uid").agg(
        F.sum(size).alias("events"), F.count_if(synced).alias("offline_sync_bins"),
        F.coalesce(F.sum(among(synced)), F.lit(0)).alias("offline_sync_events"),
        F.min(among(synced)).alias("smallest_sync_bin"), F.max(among(synced)).alias("largest_sync_bin"),
        F.max(among(~synced & ~F.col("is_bot_session"))).alias("largest_bin_below"),
        F.min(among(F.col("is_bot_session"))).alias("smallest_bin_above"),
    )
    return totals.select(
        "uid", "events", "offline_sync_bins", "offline_sync_events",
        C.rate(F.col("offline_sync_events"), F.col("events")).alias("offline_sync_share"),
        "smallest_sync_bin", "largest_sync_bin", "largest_bin_below", "smallest_bin_above",
    )


def _with_session(clean: DataFrame, gap_seconds: int) -> DataFrame:
    """Events in usable order, with the number of the user's session that each belongs to."""
    order = Window.partitionBy("uid").orderBy("timestamp")
    new = F.coalesce(F.col("timestamp") - F.lag("timestamp").over(order) > gap_seconds, F.lit(True))
    rows = clean.where("sequence_eligible").withColumn("new", new.cast("int"))
    # Rows of one timestamp belong together, so the running count covers all of them.
    return rows.withColumn("session", F.sum("new").over(order.rangeBetween(Window.unboundedPreceding, 0)))


def listening_sessions(clean: DataFrame, gap_seconds: int = 1_800) -> DataFrame:
    """Sittings of each user: a session ends where the next event is more than `gap_seconds` away.

    Offline syncs carry no usable order and are left out.
    """
    return _with_session(clean, gap_seconds).groupBy("uid", "session").agg(
        F.min("timestamp").alias("session_start"), F.max("timestamp").alias("session_end"), F.count("*").alias("events"),
        F.count_if(C.is_listen()).alias("listens"), F.count_if(C.is_listen() & (F.col("is_organic") == 1)).alias("organic_listens"),
        F.count_distinct("item_id").alias("unique_items"),
        (F.coalesce(F.sum("played_seconds_capped"), F.lit(0)) / 3600).cast("double").alias("played_hours"),
    ).drop("session")


def session_start_sources(clean: DataFrame, users: DataFrame, gap_seconds: int = 1_800) -> DataFrame:
    """How often a sitting's first listen was the user's own choice or recommended, by user segment.

    Where several listens share the first time, one organic listen makes the start organic.
    Sittings without a listen only count among `sittings`.
    """
    first = F.min(F.when(C.is_listen(), F.struct("timestamp", (F.col("is_organic") != 1).alias("recommended"))))
    sittings = _with_session(clean, gap_seconds).groupBy("uid", "session").agg(first.alias("first"))
    organic, recommended = F.col("organic_starts"), F.col("recommended_starts")
    return (
        sittings.join(users.select("uid", "segment"), "uid").groupBy("segment")
        .agg(
            F.count("*").alias("sittings"), F.count_if(~F.col("first.recommended")).alias("organic_starts"),
            F.count_if(F.col("first.recommended")).alias("recommended_starts"),
        )
        .withColumn("organic_start_rate", C.rate(organic, organic + recommended))
    )


def listen_concentration(clean: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """How strongly a week's listens pile up on few tracks, for self-chosen and recommended ones.

    `head_share` is the part of listens that goes to the top hundredth of tracks; `gini` is 0
    where all tracks are played equally often and nears 1 where one has nearly all. Both
    follow from how many tracks have each play count, so the tracks are never put in order.
    """
    group = ("week", "is_organic")
    plays = clean.where(C.is_listen()).groupBy(C.period(s.week_periods, "time_period").alias("week"), "is_organic", "item_id").count()
    counts = plays.groupBy(*group, F.col("count").alias("x")).agg(F.count("*").alias("m"))
    rising = Window.partitionBy(*group).orderBy("x").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(*group)
    counts = counts.withColumns({
        "below": F.coalesce(F.sum("m").over(rising), F.lit(0)),
        "n": F.sum("m").over(everything),
    })
    # Decimals keep the sum of places times counts exact where it passes 64 bits.
    x, m, below = (F.col(c).cast("decimal(18,0)") for c in ("x", "m", "below"))
    head = F.expr(f"(n + {s.head_items_per - 1}) div {s.head_items_per}")
    in_head = F.greatest(F.lit(0), F.least(F.col("m"), F.col("below") + F.col("m") - (F.col("n") - head)))
    sums = counts.groupBy(*group).agg(
        F.sum(F.col("x") * F.col("m")).alias("listens"), F.first("n").alias("tracks"),
        F.sum(F.col("x") * in_head).alias("head"), F.sum(x * (m * (2 * below + m + 1)).cast("decimal(38,0)")).alias("twice"),
    )
    listens, n = F.col("listens").cast("decimal(18,0)"), F.col("tracks").cast("decimal(18,0)")
    gini = (F.col("twice") - (n + 1) * listens).cast("double") / (n * listens).cast("double")
    return sums.select(*group, "listens", "tracks", C.rate(F.col("head"), F.col("listens")).alias("head_share"), gini.alias("gini"))


def discovery_outcomes(clean: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """What becomes of tracks when a user first hears them: finished, played again, liked.

    A pair's first listen tells whether the user found the track or was given it; where
    several listens share that time, one organic or completed listen is enough. Offline syncs
    carry no usable order and are left out. Each pair is aggregated once, without a join.
    """
    listen, ts = C.is_listen(), F.col("timestamp")

    def at_first(test: Column) -> Column:
        """The first listen's time, with False (which sorts first) if `test` holds for any listen then."""
        return F.min(F.when(listen, F.struct(ts.alias("at"), (~test).alias("fails"))))

    pairs = clean.where("sequence_eligible").groupBy("uid", "item_id").agg(
        at_first(F.col("is_organic") == 1).alias("organic"), at_first(F.col("played_ratio_pct") >= s.completed_ratio_pct).alias("completed"),
        F.max(F.when(listen, ts)).alias("last_listen"), F.max(F.when(C.is_type("like"), ts)).alias("last_like"),
    ).where("organic IS NOT NULL")
    at = F.col("organic.at")
    weeks = pairs.groupBy(
        F.floor(at / (s.day_seconds * s.week_periods)).alias("week"), F.when(F.col("organic.fails"), 0).otherwise(1).alias("is_organic")
    ).agg(
        F.count("*").alias("discoveries"), F.count_if(~F.col("completed.fails")).alias("completed"),
        F.count_if(F.col("last_listen") > at).alias("relistened"), F.count_if(F.col("last_like") >= at).alias("liked"),
    )
    rates = {"completion_rate": "completed", "relisten_rate": "relistened", "like_rate": "liked"}
    return weeks.select("*", *(C.rate(F.col(c), F.col("discoveries")).alias(name) for name, c in rates.items()))


def segment_migration(clean: DataFrame, block_days: int = 30, s: Settings = DEFAULT) -> DataFrame:
    """Users by segment before and after each block of days, for all users seen before it.

    A user's segment only changes in blocks with events of theirs. A quiet stretch is one step up
    in its first block and one down behind its last; summed over the blocks, the steps count
    all inactive users without a row for each user and block.
    """
    like = C.is_type("like")
    active = clean.groupBy("uid", C.period(block_days, "time_period").alias("block")).agg(
        F.count_if(like).alias("likes"), F.count_if(like & (F.col("is_organic") == 1)).alias("organic"),
        F.count_if(like & (F.col("is_organic") == 0)).alias("algo"),
    )
    order = Window.partitionBy("uid").orderBy("block")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)

    def segment_over(window) -> Column:
        return C.segment(*(F.coalesce(F.sum(c).over(window), F.lit(0)) for c in ("likes", "organic", "algo")), s)

    users = active.select(
        "block", F.lag("block").over(order).alias("previous"), F.lead("block").over(order).alias("next"),
        segment_over(earlier).alias("segment_before"), segment_over(so_far).alias("segment_after"),
    )
    moves = users.where("previous IS NOT NULL").groupBy("block", "segment_before", "segment_after").agg(F.count("*").alias("users"))
    begins, ends = (F.struct(at.alias("block"), F.lit(n).alias("step")) for at, n in ((F.col("block") + 1, 1), (F.col("next"), -1)))
    steps = users.select(F.col("segment_after").alias("segment"), F.inline(F.array(begins, ends))).where("block IS NOT NULL")
    steps = steps.groupBy("segment", "block").agg(F.sum("step").alias("step"))
    # From here on there are a few rows per block.
    blocks = active.select("block").distinct()
    grid = blocks.join(steps.select("segment", F.col("block").alias("since"), "step"), F.col("since") <= F.col("block"))
    quiet = grid.groupBy("block", F.col("segment").alias("segment_before"), F.col("segment").alias("segment_after")).agg(F.sum("step").alias("users"))
    counts = moves.unionByName(quiet).groupBy("block", "segment_before", "segment_after").agg(F.sum("users").alias("users")).where("users > 0")
    return counts.withColumn("share", C.rate(F.col("users"), F.sum("users").over(Window.partitionBy("block", "segment_before"))))
