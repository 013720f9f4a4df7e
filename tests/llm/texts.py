"""Small document tables for tests; all texts, names and credentials are made up."""

import os

import pytest

SCHEMA = "doc_id long, text string, source string, size long, key string"

def docs(spark, rows):
    """rows: (doc_id, text[, source]); the last two columns clash with names that operators use."""
    full = [(r[0], r[1], r[2] if len(r) > 2 else "a", -1, "x") for r in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(3)

def stored(spark, table="documents"):
    """Rows of a stored table, with its NULLs and repeated rows."""
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", f"{table}.parquet"))

ODD = [(None, None), (None, "one two"), (1, None), (2, ""), (3, " \n\t "), (4, "é" * 30), (5, "x" * 200_000), (5, "x" * 200_000)]
