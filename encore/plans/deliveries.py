"""Curated layers kept current while deliveries of one log arrive, late or corrected.

Every table is plain Parquet, partitioned by the refresh that wrote it, and only ever
appended to. The table `current`, written last, names the newest refresh of each delivery,
block of days and bucket of user-track pairs. A refresh that fails is never named there, so
readers keep the previous state and the delivery can simply be added again.

The layers always equal curating all current deliveries together. A delivery changes only
the 5-second bins that it has rows in. These are recomputed from all deliveries' rows, and the
other rows of their blocks of days are carried over as they are, without a shuffle; the daily
mart follows when it is refreshed. State histories span the log; of them, the pairs with an
action in a recomputed bin are.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.config import DEFAULT, EVENT_COLUMNS, Settings
from encore.functions import columns as C
from encore.functions.stats import nearest_rank_of_histogram
from encore.operators import cleaning, marts, state
from encore.sources.events import EVENT_SCHEMA, EVENT_TYPES_SPARK, conform
from encore.sources.sinks import publish, subfolders

#: Days of a block; a refresh rewrites whole blocks.
BLOCK_DAYS = 7
#: Slots that bins are hashed to for each row of a delivery, and the most slots (2 million words of bits).
SLOTS_PER_ROW = 16
MAX_SLOTS = 1 << 27
#: Buckets of (uid, item_id) that state histories are kept in.
STATE_BUCKETS = 64

BOT_BIN_COLUMNS = [c for c in cleaning.BIN_COLUMNS if c not in ("is_bot_session", "is_offline_sync")]
RAW_SCHEMA = T.StructType([*EVENT_SCHEMA.fields, T.StructField("delivery", T.StringType()), T.StructField("block", T.LongType())])


class ChangedBins:
    """The 5-second bins that some rows lie in, as bits of hashed bins, few enough to broadcast.

    Other bins that share a slot with one of them count as changed too. Each bin is wholly in
    or out, and recomputing an unchanged one gives the same rows.
    """

    def __init__(self, rows: DataFrame, count: int):
        slots = min(MAX_SLOTS, 1 << (SLOTS_PER_ROW * count).bit_length())
        slot = F.pmod(F.xxhash64("uid", "timestamp"), F.lit(slots))
        self._place = {"_word": F.shiftright(slot, 6), "_bit": (slot % 64).cast("int")}
        bits = F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits")
        self._words = rows.select(*(c.alias(name) for name, c in self._place.items())).groupBy("_word").agg(bits)

    def split(self, rows: DataFrame, changed: bool) -> DataFrame:
        """The rows in changed bins, or those in all other bins."""
        marked = rows.withColumns(self._place).join(F.broadcast(self._words), "_word", "left")
        found = F.coalesce(F.getbit("_bits", "_bit") == 1, F.lit(False))
        return marked.where(found == changed).select(*rows.columns)


class DeliveryStore:
    """Deliveries under `root` and the layers derived from them; one writer at a time."""

    def __init__(self, spark: SparkSession, root: str, s: Settings = DEFAULT):
        self.spark = spark
        self.root = root.rstrip("/")
        self.s = s

    def _append(self, df: DataFrame, table: str, refresh: int, *by: str, as_dealt: bool = False) -> None:
        """Append a refresh; `as_dealt` spares rows a shuffle that already lie in tasks of like size."""
        rows = df.withColumn("refresh", F.lit(refresh))
        # Rebalancing splits a partition with many rows over several tasks.
        rows = rows if as_dealt else rows.hint("rebalance", *by)
        rows.write.mode("append").option("compression", "zstd").partitionBy("refresh", *by).parquet(f"{self.root}/{table}")

    def _stored(self, table: str, schema: T.StructType | str) -> DataFrame:
        """All refreshes of a table; a refresh without rows leaves no file to take the schema from."""
        fields = schema.fields if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema).fields
        return self.spark.read.schema(T.StructType([*fields, T.StructField("refresh", T.LongType())])).parquet(f"{self.root}/{table}")

    def _newest(self, kind: str) -> dict[str, int]:
        """The newest refresh of each delivery, block or bucket: one entry each, whatever they hold."""
        if "current" not in subfolders(self.spark, self.root):
            return {}
        rows = self.spark.read.parquet(f"{self.root}/current").where(F.col("kind") == kind)
        return {r["name"]: r["refresh"] for r in rows.groupBy("name").agg(F.max("refresh").alias("refresh")).collect()}

    def _make_current(self, refresh: int, names: list[tuple[str, str]]) -> None:
        """Name a finished refresh as the newest of (kind, name); the last step of every change."""
        rows = [(kind, name, refresh) for kind, name in names]
        self.spark.createDataFrame(rows, "kind string, name string, refresh long").coalesce(1).write.mode("append").parquet(f"{self.root}/current")

    def _read(self, table: str, column: str, newest: dict[str, int], schema: T.StructType | str) -> DataFrame:
        """The rows of a table that belong to the newest refresh of their `column`."""
        rows = self._stored(table, schema).where(F.col("refresh").isin(sorted(set(newest.values()))))
        names = self.spark.createDataFrame(list(newest.items()), "name string, newest long")
        same = (F.col(column).cast("string") == names["name"]) & (F.col("refresh") == names["newest"])
        return rows.join(F.broadcast(names), same, "left_semi").drop("refresh")

    # Deliveries and the layers by day

    def delivery_ids(self) -> list[str]:
        return sorted(self._newest("delivery"))

    def _block(self) -> Column:
        return C.period(self.s.day_seconds * BLOCK_DAYS)

    def add(self, rows: DataFrame, delivery_id: str) -> list[int]:
        """Add a delivery, or replace the one with this id; the recomputed blocks of days.

        Adding the same rows again changes nothing.
        """
        refresh = time.time_ns()
        new = conform(rows, EVENT_TYPES_SPARK).withColumns({"delivery": F.lit(delivery_id), "block": self._block()})
        self._append(new, "deliveries", refresh, "delivery", "block", as_dealt=True)
        deliveries = self._newest("delivery")
        versions = {refresh, deliveries.get(delivery_id, refresh)}
        touched = self._stored("deliveries", RAW_SCHEMA).where(
            (F.col("delivery") == delivery_id) & F.col("refresh").isin(sorted(versions))
        )
        counts = {r["block"]: r["count"] for r in touched.groupBy("block").count().collect() if r["block"] is not None}
        blocks = sorted(counts)
        lengths = touched.where((F.col("refresh") == refresh) & C.is_listen() & F.col("track_length_seconds").isNotNull())
        self._append(lengths.groupBy("delivery", "track_length_seconds").agg(F.count("*").alias("_n")), "lengths", refresh)

        raw = self._read("deliveries", "delivery", deliveries | {delivery_id: refresh}, RAW_SCHEMA).where(F.col("block").isin(blocks))
        stored = {block: newest for block, newest in self._newest("block").items() if int(block) in counts}
        if stored:
            bins = ChangedBins(touched.where(F.col("block").isNotNull()), sum(counts.values()))
            raw = bins.split(raw, True)
            carried = bins.split(self._read("events", "block", stored, self._labelled(self._no_events()).schema), False)
            events = self._labelled(raw.select(*EVENT_COLUMNS)).unionByName(carried)
        else:
            events = self._labelled(raw.select(*EVENT_COLUMNS))
        self._append(events, "events", refresh, "block", as_dealt=True)
        # Rows that only the replaced version held changed their pairs' histories too.
        actions = raw.select("uid", "item_id", "event_type").unionByName(touched.select("uid", "item_id", "event_type"))
        self._append(actions.where(~C.is_listen()).select("uid", "item_id").distinct(), "changed_pairs", refresh)
        events = self._stored("events", self._labelled(self._no_events()).schema).where(F.col("refresh") == refresh)
        self._append(events.where("is_bot_session").select(*BOT_BIN_COLUMNS, "block").distinct(), "bot_bins", refresh, "block")
        self._make_current(refresh, [("delivery", delivery_id), *(("block", str(b)) for b in blocks)])
        return blocks

    def _no_events(self) -> DataFrame:
        return self.spark.createDataFrame([], EVENT_SCHEMA)

    def _labelled(self, raw: DataFrame) -> DataFrame:
        """Valid rows with the labels of their 5-second bin, bot bins included."""
        return cleaning.velocity_bins(cleaning.valid_events(raw, self.s), self.s, True).withColumn("block", self._block())

    def _daily(self, events: DataFrame) -> DataFrame:
        source = marts.scan_source(events.where(~F.col("is_bot_session")), self.s.day_seconds)
        return marts.mart_daily_metrics(source, self.s, stored=True).withColumn("block", F.expr(f"time_period div {BLOCK_DAYS}"))

    def _events(self, blocks: dict[str, int]) -> DataFrame:
        return self._read("events", "block", blocks, self._labelled(self._no_events()).schema).drop("block")

    def _bot_bins(self) -> DataFrame:
        schema = self._labelled(self._no_events()).select(*BOT_BIN_COLUMNS, "block").schema
        return self._read("bot_bins", "block", self._newest("block"), schema).drop("block")

    def length_p99(self) -> DataFrame:
        """The long-content threshold over the raw listens of all deliveries."""
        lengths = self._read("lengths", "delivery", self._newest("delivery"), "delivery string, track_length_seconds long, _n long")
        counts = lengths.groupBy("track_length_seconds").agg(F.sum("_n").alias("_n"))
        return nearest_rank_of_histogram(counts, "track_length_seconds", self.s.long_content_quantile, "length_p99")

    def clean(self) -> DataFrame:
        """The clean layer; its two flags that depend on the whole log are set when it is read."""
        # The bot bins are a small table of their own, so events can stay where they are.
        suspected = cleaning.suspected_bot_users(self._bot_bins().withColumn("is_bot_session", F.lit(True)))
        kept = self._events(self._newest("block")).where(~F.col("is_bot_session")).join(suspected, "uid", "left")
        kept = kept.withColumn("is_suspected_bot_user", F.coalesce("is_suspected_bot_user", F.lit(False)))
        return cleaning.with_curation_flags(C.with_playback(kept, self.s.day_seconds), self.length_p99()).select(*cleaning.CLEAN_COLUMNS)

    def _published(self, df: DataFrame, name: str) -> DataFrame:
        return self.spark.read.parquet(publish(df, f"{self.root}/{name}"))

    def refresh_clean(self) -> DataFrame:
        """Publish the current clean layer as one table and return it."""
        return self._published(self.clean(), "clean_events")

    def refresh_daily_metrics(self) -> DataFrame:
        """Recompute the daily mart for the blocks changed since the last call and publish it."""
        done, refresh = self._newest("daily"), time.time_ns()
        changed = {block: newest for block, newest in self._newest("block").items() if newest > done.get(block, 0)}
        if changed or not done:
            self._append(self._daily(self._events(changed)), "daily_metrics", refresh, "block")
            self._make_current(refresh, [("daily", block) for block in changed])
        schema = self._daily(self._labelled(self._no_events())).schema
        return self._published(self._read("daily_metrics", "block", self._newest("daily"), schema).drop("block"), "mart_daily_metrics")

    def refresh_bot_bins(self) -> DataFrame:
        return self._published(self._bot_bins(), "bot_bins_now")

    # State histories, in buckets of (uid, item_id)

    def refresh_state(self) -> DataFrame:
        """Bring the state transitions up to date and return the latest snapshot.

        Only pairs changed since the last call are recomputed; the other pairs of their
        buckets are carried over. The first call builds every bucket.
        """
        buckets = self._newest("bucket")
        done, refresh = max(buckets.values(), default=0), time.time_ns()
        if any(r > done for r in self._newest("delivery").values()):
            bucket = F.pmod(F.xxhash64("uid", "item_id"), F.lit(STATE_BUCKETS))
            actions = self.clean().where(~C.is_listen())
            if buckets:
                changed = self._stored("changed_pairs", "uid long, item_id long").where(F.col("refresh") > done)
                changed = changed.where("uid IS NOT NULL AND item_id IS NOT NULL").select("uid", "item_id").distinct()
                touched = [r[0] for r in changed.select(bucket).distinct().collect()]
                others = self.transitions().where(bucket.isin(touched))
                fresh = state.state_transitions(actions.join(changed, ["uid", "item_id"], "left_semi"), self.s)
                rows = others.join(changed, ["uid", "item_id"], "left_anti").unionByName(fresh)
            else:
                touched, rows = list(range(STATE_BUCKETS)), state.state_transitions(actions, self.s)
            self._append(rows.withColumn("bucket", bucket), "transitions", refresh, "bucket")
            self._make_current(refresh, [("bucket", str(b)) for b in touched])
        return self._published(state.latest_snapshot(self.transitions()), "latest_state")

    def transitions(self) -> DataFrame:
        schema = state.state_transitions(self._labelled(self._no_events()), self.s).schema
        return self._read("transitions", "bucket", self._newest("bucket"), schema.add("bucket", "long")).drop("bucket")


def late_delivery_profile(base: DataFrame, late: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Per day of the late delivery: rows, re-sent copies, new rows and new distinct rows.

    Only the distinct late rows are matched against the base log, with the late side
    as the build side of a semi join (AQE can broadcast it when it is small), so the
    base log is streamed and never shuffled as a whole for a small delivery.
    """
    keys = list(EVENT_COLUMNS)
    late_keys = late.select(*keys).dropDuplicates(keys)
    base_rows = base.select(*keys)
    cond = [base_rows[c].eqNullSafe(late_keys[c]) for c in keys]
    resent = (
        base_rows.join(late_keys, cond, "left_semi").dropDuplicates(keys).withColumn("_resent", F.lit(True))
    )
    cond_back = [late[c].eqNullSafe(resent[c]) for c in keys]
    flagged = late.join(resent, cond_back, "left").select(
        *[late[c] for c in keys], F.coalesce(resent["_resent"], F.lit(False)).alias("_resent")
    )
    per_row = flagged.withColumn("time_period", C.period(s.day_seconds))
    return per_row.groupBy("time_period").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_resent")).alias("resent_rows"),
        F.count_if(~F.col("_resent")).alias("new_rows"),
        F.count_distinct(F.when(~F.col("_resent"), F.struct(*keys))).alias("new_distinct_rows"),
    )
