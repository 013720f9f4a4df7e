"""Reading input tables and writing intermediate ones to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.session import run_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """`df` written under the shared folder and read back.

    Later steps start from these files, so a lost executor costs no recomputation and
    a table that is read several times is computed once.
    """
    spark = df.sparkSession
    path = f"{run_dir(spark, name)}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_key(text: Column) -> Column:
    """A hash that, next to the id, names a document even where ids repeat or are NULL."""
    return F.xxhash64(text)
