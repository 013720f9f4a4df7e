"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A new batch is reduced to its distinct
digests, anti-joined with the index (which needs no shuffle) and the unseen ones are
appended, so every later batch is checked against all earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tables import written

SPACE = r"[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without white space, as 32 bytes."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, ""), 256))


class DigestIndex:
    """A digest index kept as files under `path`, known to this session as table `name`.

    `buckets` is fixed when the index is made; size it so that one bucket fits a task.
    A session that reopens an index names the same path and bucket count.
    """

    def __init__(self, spark: SparkSession, path: str, name: str, buckets: int = 64):
        self.spark, self.name, self.buckets = spark, name, int(buckets)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{path}'"
        )

    def table(self) -> DataFrame:
        return self.spark.table(self.name)

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Index a batch and say for each of its rows which document stays.

        Of equal new texts the one with the most code points stays, then the smallest id
        (NULL ids last); texts equal to an indexed one leave the indexed document standing.
        Returns one row per input row: id, keep_id, group_size (rows of the batch with that
        text), kept, text_sha256. NULL texts count as empty. Rows that repeat the staying
        id within one text are all marked kept. Other columns are ignored.
        """
        text = F.col(text_col)
        size = F.length(F.coalesce(text, F.lit("")))
        rows = written(
            docs.select(F.col(id_col).cast("long").alias("id"), text_digest(text).alias("digest"), size.alias("size")), "digests"
        )
        rank = F.struct(-F.col("size"), F.col("id").isNull(), F.col("id"))
        groups = written(
            rows.groupBy("digest").agg(F.count("*").alias("group_size"), F.min(rank).alias("first"))
            .select("digest", "group_size", F.col("first.id").alias("keep_id")),
            "digest_groups",
        )
        # An index holds each digest once, so neither side of this join has a hot key.
        fresh = written(
            groups.select("digest", "keep_id").join(self.table().select("digest").hint("merge"), "digest", "left_anti"),
            "fresh_digests",
        )
        fresh.repartition(self.buckets, "digest").write.insertInto(self.name)
        staying = groups.select("digest", "group_size").join(self.table().hint("merge"), "digest")
        # Written first, so that both sides are shuffled for the join and a hot text can be split.
        return rows.join(written(staying, "staying_digests"), "digest").select(
            F.col("id").alias(id_col), "keep_id", "group_size",
            F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"),
        )
