"""Whether recommendations made from the past find tracks that users went on to play."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.config import DEFAULT, Settings
from encore.functions import columns as C
from encore.functions.stats import global_rank


def split_by_day(clean: DataFrame, test_days: int) -> tuple[DataFrame, DataFrame]:
    """Clean events before the last `test_days` days, and those within them."""
    last = clean.agg(F.max("time_period")).first()[0]
    edge = F.lit(None if last is None else last - test_days)
    return clean.where(F.col("time_period") <= edge), clean.where(F.col("time_period") > edge)


def new_tracks(touched: DataFrame, test: DataFrame) -> DataFrame:
    """(uid, item_id) listened to in the test days by known users, for the first time."""
    heard = test.where(C.is_listen()).select("uid", "item_id").distinct()
    return heard.join(touched, ["uid", "item_id"], "left_anti").join(touched.select("uid").distinct(), "uid", "left_semi")


def ranked_tracks(clean: DataFrame) -> DataFrame:
    """Every track with listens and its place by number of listens, ties by smaller id."""
    listens = clean.where(C.is_listen()).groupBy("item_id").agg(F.count("*").alias("listens"))
    return global_rank(listens, "listens", "item_id").select("item_id", "rank")


def popular_tracks(ranked: DataFrame, touched: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """For every user in `touched` (uid, item_id) the `top_k` most played tracks not in it.

    A user's list ends `top_k` places further down for each touched track above its end, so
    only that stretch of the ranking is written out for the user, not the catalogue.
    """
    places = touched.join(ranked, "item_id", "left").select("uid", "rank")
    nth = F.row_number().over(Window.partitionBy("uid").orderBy(F.asc_nulls_last("rank")))
    above = F.count_if(F.col("rank") - F.col("nth") < s.top_k)
    ends = places.withColumn("nth", nth).groupBy("uid").agg((above + s.top_k).alias("end"))
    offered = ends.select("uid", F.explode(F.sequence(F.lit(1).cast("long"), "end")).alias("rank"))
    furthest = ends.agg(F.max("end").alias("furthest"))
    head = ranked.join(F.broadcast(furthest), F.col("rank") <= F.col("furthest")).select("item_id", "rank")
    return offered.join(places, ["uid", "rank"], "left_anti").join(head, "rank").select("uid", "item_id")


def compare_methods(methods: dict[str, DataFrame], new: DataFrame) -> DataFrame:
    """Hits of each method's recommendations (uid, item_id) among the new tracks of the users who have any."""
    names = F.explode(F.array(*map(F.lit, methods))).alias("method")
    totals = new.agg(F.count_distinct("uid").alias("users"), F.count("*").alias("new_tracks")).select(names, "users", "new_tracks")
    listed = reduce(DataFrame.unionByName, (df.select(F.lit(name).alias("method"), "uid", "item_id") for name, df in methods.items()))
    rows = listed.join(new.select("uid").distinct(), "uid", "left_semi").join(new.withColumn("hit", F.lit(True)), ["uid", "item_id"], "left")
    found = rows.groupBy("method").agg(
        F.count("*").alias("recommendations"), F.count("hit").alias("hits"), F.count_distinct(F.when(F.col("hit"), F.col("uid"))).alias("users_hit")
    )
    both = totals.join(found, "method", "left").fillna(0, ["recommendations", "hits", "users_hit"])
    return both.select(
        "method", "users", "recommendations", "hits", "users_hit", C.rate(F.col("hits"), F.col("recommendations")).alias("precision"),
        C.rate(F.col("hits"), F.col("new_tracks")).alias("recall"), C.rate(F.col("users_hit"), F.col("users")).alias("hit_rate"),
    )
