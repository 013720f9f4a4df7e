"""Preparation of a text corpus for training, from raw documents to packed sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame; `run` writes what a stage
returns and hands the stored table to the next one. All stages but the last return
the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.jaccard import similar_texts
from encore.llm.lines import dedup_lines
from encore.llm.mixing import mix_sources
from encore.llm.packing import pack_sequences
from encore.llm.tables import read_table, text_key, written
from encore.llm.toxicity import score_toxicity


def _with_verdicts(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Rows of `docs`, as column `doc`, joined with one verdict (doc_id, key, ...) per id and text."""
    rows = docs.select(F.struct(*docs.columns).alias("doc"))
    same = rows["doc"]["doc_id"].eqNullSafe(verdicts["doc_id"]) & (text_key(rows["doc"]["text"]) == verdicts["key"])
    return rows.join(verdicts, same)


def _one_row_each(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """As `_with_verdicts`, but with the smallest of the rows that repeat a chosen id and text.

    `chosen.rows` says how many there are, so that only repeated ones are shuffled.
    """
    single = _with_verdicts(docs, chosen.where("rows = 1")).select("doc", *chosen.columns[2:])
    repeated = chosen.where("rows > 1")
    if repeated.isEmpty():
        return single
    one = _with_verdicts(docs, repeated).groupBy(*chosen.columns).agg(F.min("doc").alias("doc"))
    return single.unionByName(one.select("doc", *chosen.columns[2:]))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject.

    NULL and empty texts stay; rows that repeat id and text share one verdict.
    """
    scores = score_toxicity(docs, read_table(spark, folder, "labels"))
    clean = scores.where("predicted = 0").select("doc_id", "key").distinct()
    return _with_verdicts(docs, clean).select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that an earlier one holds; those left without text go.

    Texts that were NULL, empty or blank before stay. Rows that repeat id and text lose the
    same passages.
    """
    rest = dedup_lines(docs)
    emptied = (F.col("removed_lines") > 0) & (F.trim("text") == "")
    return rest.where(~F.coalesce(emptied, F.lit(False))).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of similar texts, the one with the smallest id.

    Texts without words, NULL ones included, are similar to nothing; of rows that repeat id
    and text one stays.
    """
    texts = written(similar_texts(docs), "similar_texts")
    rows = texts.where("root IS NOT NULL").groupBy("root", "doc_id", "key").agg(F.count("*").alias("rows"))
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "key", "rows")
    firsts = rows.groupBy("root").agg(F.min(rank).alias("first")).select("first.doc_id", "first.key", "first.rows")
    blank = texts.where("root IS NULL").select("doc_id", "key", F.lit(1).cast("long").alias("rows")).distinct()
    return _one_row_each(docs, written(firsts.unionByName(blank), "chosen_texts")).select("doc.*")


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them.

    Texts without words, NULL and empty ones among them, are never taken. Rows that repeat id
    and text count singly towards the targets; the copies taken of them are all alike.
    """
    mixed = mix_sources(docs).groupBy("doc_id", "key").agg(F.count("*").alias("rows"), F.sum("copies").alias("copies"))
    taken = _one_row_each(docs, written(mixed.where("copies > 0"), "taken_texts"))
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences as lists of documents and the words they take from each.

    Texts without words, NULL and empty ones among them, take no place.
    """
    return pack_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_copies),
    ("mixing", mix_to_targets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
