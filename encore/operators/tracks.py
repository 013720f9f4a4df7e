"""Similar tracks by shared likers, and recommendations built on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.config import DEFAULT, Settings
from encore.functions import columns as C

#: Likes of one user that one task pairs with the user's other likes.
LIKES_PER_TASK = 1_000


def liked_tracks(latest: DataFrame) -> DataFrame:
    """(uid, item_id) of every track a user likes now, from the latest state snapshot."""
    return latest.where("is_liked").select("uid", "item_id")


def shared_likers(likes: DataFrame, likes_per_task: int = LIKES_PER_TASK) -> DataFrame:
    """Users in common of every two tracks that share any: a, b (a < b), common_users.

    Pairs come from each user's own likes, so tracks without a common user never meet. The
    likes of a heavy user are dealt into parts: each like is in one part on one side, and
    meets every part of the other side, so no task pairs all of them.
    """
    sizes = likes.groupBy("uid").agg(F.ceil(F.count("*") / likes_per_task).alias("parts"))
    dealt = likes.join(sizes, "uid")
    one = dealt.select("uid", F.pmod(F.xxhash64("item_id"), F.col("parts")).alias("part"), F.col("item_id").alias("a"))
    other = dealt.select("uid", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.col("item_id").alias("b"))
    pairs = one.join(other, ["uid", "part"]).where("a < b")
    return pairs.groupBy("a", "b").agg(F.count("*").alias("common_users"))


def similar_tracks(likes: DataFrame, s: Settings = DEFAULT, likes_per_task: int = LIKES_PER_TASK) -> DataFrame:
    """For every track the `top_k` tracks whose likers overlap most with its own.

    Similarity is the users liking both divided by those liking either. Every task keeps the
    best few of a track before they are ranked together, so a hit that shares a liker with
    most of the catalogue is never gathered whole.
    """
    common = shared_likers(likes, likes_per_task)
    likers = likes.groupBy("item_id").agg(F.count("*").alias("likers"))
    both = common.join(likers.select(F.col("item_id").alias("a"), F.col("likers").alias("likers_a")), "a").join(
        likers.select(F.col("item_id").alias("b"), F.col("likers").alias("likers_b")), "b"
    )
    similarity = C.rate(F.col("common_users"), F.col("likers_a") + F.col("likers_b") - F.col("common_users"))

    def listing(item: str, similar: str) -> Column:
        return F.struct(F.col(item).alias("item_id"), F.col(similar).alias("similar_item_id"))

    rows = both.select(F.inline(F.array(listing("a", "b"), listing("b", "a"))), "common_users", similarity.alias("similarity"))
    order = Window.partitionBy("item_id").orderBy(F.desc("similarity"), F.desc("common_users"), "similar_item_id")
    ranked = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= s.top_k)
    return ranked.select("item_id", "rank", "similar_item_id", "common_users", "similarity")


def growth_tracks(items: DataFrame) -> DataFrame:
    """Tracks outside the hits that are finished more reliably than hits, from the content mart.

    A track counts by the lower end of the 95% Wilson interval of its completion rate, so a
    few finished listens are not enough. The hits' rate is one row.
    """
    n, c = F.col("listens"), F.col("completed_listens")
    low = (c + 1.9208 - 1.96 * F.sqrt(c * (n - c) / n + 0.9604)) / (n + 3.8416)
    hits = items.where("content_tier = 'Head'").agg(C.rate(F.sum("completed_listens"), F.sum("listens")).alias("hits_rate"))
    others = items.where("content_tier != 'Head' AND listens > 0").withColumn("completion_low", low)
    better = others.join(F.broadcast(hits), F.col("completion_low") > F.col("hits_rate"))
    return better.select("item_id", "content_tier", "listens", "completion_rate", "completion_low", "organic_ratio")


def recommend_tracks(likes: DataFrame, similar: DataFrame, clean: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """For every user up to `top_k` untouched tracks that are similar to liked ones.

    Each liked track votes for the tracks similar to it; votes decide, then the best
    similarity, then the smaller id. Any clean event of the user with a track rules it out.
    """
    listed = similar.select("item_id", F.col("similar_item_id").alias("candidate"), "similarity")
    votes = likes.join(listed, "item_id").groupBy("uid", F.col("candidate").alias("item_id")).agg(
        F.count("*").alias("supporting_likes"), F.max("similarity").alias("best_similarity")
    )
    fresh = votes.join(clean.select("uid", "item_id").distinct(), ["uid", "item_id"], "left_anti")
    order = Window.partitionBy("uid").orderBy(F.desc("supporting_likes"), F.desc("best_similarity"), "item_id")
    ranked = fresh.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= s.top_k)
    return ranked.select("uid", "rank", "item_id", "supporting_likes", "best_similarity")
