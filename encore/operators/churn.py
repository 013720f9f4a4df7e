"""How likely users are to stay away, learned from users who left earlier in the same log.

The model sees users as they stood on some earlier days, when it is already known who came
back, and scores users as they stand on the day asked about. It reads nothing later.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Days without events that count as leaving, and days in which a user counts as active.
HORIZON = 28
#: Earlier days to learn from, in days before the last one whose outcome is known.
LOOKBACKS = (0, 7, 14, 21, 28, 56, 84)
#: Fewer leaving or staying users than this teach nothing; the time away ranks users then.
MIN_EXAMPLES = 30
FEATURES = ("away", "recent_days", "last_week_days", "recent_events", "age", "usual_gap", "away_to_gap")


def user_days(clean: DataFrame) -> DataFrame:
    """Events of each user and day."""
    return clean.groupBy("uid", F.col("time_period").alias("day")).agg(F.count("*").alias("events"))


def standing(days: DataFrame, as_of_days: list[int]) -> DataFrame:
    """Users active in the `HORIZON` days up to each given day, as they stood on it.

    `churned` tells whether they have no event in as many days after it. All given days are
    read in one pass; days far from them only count towards a user's age and active days.
    """
    day, as_of = F.col("day"), F.col("as_of")
    past = day <= as_of
    recent = past & (day > as_of - HORIZON)
    seen = days.withColumn("as_of", F.explode(F.array(*map(F.lit, as_of_days)))).where(day <= as_of + HORIZON)
    users = seen.groupBy("uid", "as_of").agg(
        F.max(F.when(past, day)).alias("last_active_day"),
        F.min(day).alias("first_day"),
        F.count_if(past).alias("active_days"),
        F.count_if(recent).alias("recent_days"),
        F.count_if(past & (day > as_of - 7)).alias("last_week_days"),
        F.log1p(F.coalesce(F.sum(F.when(recent, F.col("events"))), F.lit(0))).alias("recent_events"),
        (F.count_if(day > as_of) == 0).alias("churned"),
    )
    away = as_of - F.col("last_active_day")
    gap = (F.col("last_active_day") - F.col("first_day") + 1) / F.col("active_days")
    return users.where(F.col("recent_days") > 0).withColumns(
        {"away": away, "age": F.log1p(as_of - F.col("first_day")), "usual_gap": F.log1p(gap), "away_to_gap": F.log1p(away / gap)}
    )


def churn_risk(days: DataFrame, as_of_day: int | None = None) -> DataFrame:
    """Risk, from 0 to 1, that each user active up to `as_of_day` has no event in the next 28 days.

    `days` is a stored `user_days` table, which is read several times. The default day is the
    last one whose outcome the log still holds. `churned` is NULL where it ends too early.
    """
    last = days.agg(F.max("day")).first()[0]
    if last is None:
        return days.select("uid", F.col("day").alias("last_active_day"), F.lit(0.0).alias("risk"), F.lit(True).alias("churned"))
    as_of_day = last - HORIZON if as_of_day is None else as_of_day
    known = as_of_day <= last - HORIZON
    users = standing(days, [as_of_day])
    examples = standing(days.where(F.col("day") <= as_of_day), [as_of_day - HORIZON - back for back in LOOKBACKS])
    left, stayed = examples.agg(F.count_if("churned"), F.count_if(~F.col("churned"))).first()
    if min(left, stayed) < MIN_EXAMPLES:
        scored = users.withColumn("risk", F.col("away") / HORIZON)
    else:
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        labelled = vectors.transform(examples.withColumn("label", F.col("churned").cast("double")))
        model = LogisticRegression(regParam=0.001).fit(labelled.select("features", "label"))
        scored = model.transform(vectors.transform(users)).withColumn("risk", vector_to_array("probability")[1])
    return scored.select("uid", "last_active_day", "risk", F.when(F.lit(known), F.col("churned")).alias("churned"))
