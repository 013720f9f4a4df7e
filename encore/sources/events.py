"""Readers for the raw interaction log and the likes-only export.

Both check required column names (not types), drop extra columns and cast once to the
declared signed types, so every later operator sees one schema.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.config import EVENT_COLUMNS, LIKE_COLUMNS

EVENT_TYPES_SPARK = {
    "uid": T.LongType(),
    "timestamp": T.LongType(),
    "item_id": T.LongType(),
    "is_organic": T.IntegerType(),
    "played_ratio_pct": T.LongType(),
    "track_length_seconds": T.LongType(),
    "event_type": T.StringType(),
}

LIKE_TYPES_SPARK = {
    "uid": T.LongType(),
    "item_id": T.LongType(),
    "timestamp": T.LongType(),
    "is_organic": T.IntegerType(),
}

EVENT_SCHEMA = T.StructType([T.StructField(c, EVENT_TYPES_SPARK[c], True) for c in EVENT_COLUMNS])


class MissingColumnsError(ValueError):
    """Raised when a table lacks required columns; the message lists them sorted."""


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Fail, naming the missing columns in sorted order, when any name is absent."""
    present = set(df.columns)
    missing = sorted(set(names) - present)
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")


def conform(df: DataFrame, types: dict[str, T.DataType]) -> DataFrame:
    """Keep the declared columns, in declared order, cast to the declared types."""
    require_columns(df, types)
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in types.items()])


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Scan a raw seven-column log; fails on a missing path or missing columns."""
    return conform(spark.read.parquet(path), EVENT_TYPES_SPARK)


def read_likes(spark: SparkSession, path: str) -> DataFrame:
    """Scan the likes-only export; unsigned storage types are widened to signed ones."""
    return conform(spark.read.parquet(path), LIKE_TYPES_SPARK)


def table_path(folder: str, name: str) -> str:
    """Location of a named table in a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"
