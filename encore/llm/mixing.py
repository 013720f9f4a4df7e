"""Mixing sources to target weights with Pareto order sampling.

Each source has a target number of words. A document is first given the whole copies that
its expected number of copies contains; the remaining fraction is its chance of one more
copy. Documents are ranked by random odds divided by the odds of that chance, and taken in
that order until the source's target is met, so the sample has a fixed size although the
chances differ. Random numbers are hashes of the id, so a rerun takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.tables import written

WORD = r"[^\x20\x09-\x0D]+"
#: The ranking is cut into so many ranges; only the range holding the cut is ordered row by row.
RANGES = 4096


def source_targets(sources: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """Targets of sources given as (source, source_size), together as large as all sources.

    Sources take the weights in turn in code-point order, NULL last. None may exceed
    `max_repeats` times its size; what it can't take goes to the others by weight. That is
    one water level: a target is the level times the weight, or the source's limit.
    """
    by_name, everything = Window.orderBy(F.col("source").asc_nulls_last()), Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    table = sources.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn + 1))
    table = table.withColumn("limit", F.col("source_size") * float(max_repeats)).withColumn("fill", F.col("limit") / F.col("weight"))
    filled = Window.orderBy("fill", F.col("source").asc_nulls_last())
    below = F.coalesce(F.sum("limit").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - below) / rest
    return (
        table.withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target"))
    )


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (1, 2, 3),
    max_repeats: int = 3,
    preference: str | None = None,
    seed: int = 17,
) -> DataFrame:
    """How often the mix takes each document: id, key, size, source_size, target, copies, taken.

    `preference` names a numeric column: within a source, expected copies are in proportion
    to it (NULL and negative: 0). Sizes are words; NULL and empty texts have none, and such
    documents are never taken, nor is anything from a source without words. A source's
    taken words differ from its target by less than its next document. Rows that repeat id and
    text are separate copies and may be taken differently. `key` is the hash of the text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    liking = F.greatest(F.coalesce(F.col(preference).cast("double"), F.lit(0.0)), F.lit(0.0)) if preference else F.lit(1.0)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), text), 11)
    rows = written(
        docs.select(
            F.col(id_col).alias("id"), F.xxhash64(text).alias("key"), F.col(source_col).alias("source"),
            F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"), liking.alias("liking"),
            ((draw + 0.5) / float(2**53)).alias("u"), F.monotonically_increasing_id().alias("row"),
        ),
        "mix_sizes",
    )
    sums = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("liking")).alias("liked"))
    plan = written(source_targets(sums.drop("liked"), weights, max_repeats).alias("t").join(
        sums.alias("s"), F.col("t.source").eqNullSafe(F.col("s.source"))
    ).select("t.*", "s.liked"), "mix_targets")

    def with_source(left: DataFrame, right: DataFrame) -> DataFrame:
        right = right.withColumnRenamed("source", "_source")
        return left.join(right, left["source"].eqNullSafe(right["_source"]), "left").drop("_source")

    expected = F.when((F.col("size") > 0) & (F.col("liked") > 0),
                      F.least(F.lit(float(max_repeats)), F.col("target") * F.col("liking") / F.col("liked"))).otherwise(0.0)
    rows = with_source(rows, plan).withColumn("expected", expected).withColumn("copies", F.floor("expected"))
    chance = F.col("expected") - F.col("copies")
    odds = (F.col("u") / (1 - F.col("u"))) / (chance / (1 - chance))
    rows = rows.withColumn("odds", F.when(chance > 0, odds)).withColumn(
        "range", F.floor(F.col("odds") / (1 + F.col("odds")) * RANGES)
    )
    rows = written(rows.drop("liking", "liked", "expected"), "mix_chances")

    sampled = rows.where("odds IS NOT NULL")
    whole = rows.groupBy("source").agg(F.first("target").alias("target"), F.sum(F.col("copies") * F.col("size")).alias("whole"))
    ranges = sampled.groupBy("source", "range").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    # The cut lies in the last range that begins below what is still wanted.
    cut = with_source(ranges, whole.select("source", (F.col("target") - F.col("whole")).alias("wanted"))).where("before <= wanted")
    cut = cut.groupBy("source").agg(F.max("range").alias("cut"), F.max_by("before", "range").alias("before"), F.first("wanted").alias("wanted"))

    rows = with_source(rows, cut)
    at_cut = rows.where(F.col("range") == F.col("cut"))
    order = Window.partitionBy("source").orderBy("odds", "id", "key", "row")
    at_cut = at_cut.withColumn("reached", F.col("before") + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    at_cut = at_cut.withColumn("more", (F.col("reached") <= F.col("wanted")).cast("long")).drop("reached")
    others = rows.where(~F.col("range").eqNullSafe(F.col("cut")) | F.col("range").isNull()).withColumn(
        "more", F.coalesce(F.col("range") < F.col("cut"), F.lit(False)).cast("long")
    )
    chosen = written(at_cut.unionByName(others), "mix_chosen")

    # What is still missing is less than the next document; the best-fitting one left closes the gap.
    added = F.coalesce(F.sum(F.col("more") * F.col("size")), F.lit(0))
    missing = chosen.where("odds IS NOT NULL").groupBy("source").agg((F.first("wanted") - added).alias("missing"))
    off = F.abs(F.col("size") - F.col("missing"))
    left = with_source(chosen.where("odds IS NOT NULL AND more = 0"), missing).where(off < F.col("missing"))
    last = left.groupBy("source").agg(F.min(F.struct(off.alias("off"), "odds", "id", "key", "row")).alias("last")).select("source", "last")
    chosen = with_source(chosen, last)
    is_last = F.col("row") == F.col("last.row")
    copies = F.col("copies") + F.when(F.col("odds").isNotNull() & F.coalesce(is_last, F.lit(False)), 1).otherwise(F.col("more"))
    return chosen.select(
        F.col("id").alias(id_col), "key", "size", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"),
        copies.alias("copies"), (copies * F.col("size")).alias("taken"),
    )
