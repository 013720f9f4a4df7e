"""Order-insensitive comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("multi_event", "multi_event_late", "likes")


def duckdb_frame(sql: str, folder: str, tables: tuple[str, ...] = TABLES) -> pd.DataFrame:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, f"{v:.9g}")
    try:
        if pd.isna(v):
            return (0, "")
    except (TypeError, ValueError):
        pass
    if isinstance(v, bool):
        return (1, str(v))
    if hasattr(v, "item"):
        v = v.item()
        if isinstance(v, float):
            return (1, f"{v:.9g}")
    if isinstance(v, int):
        return (1, f"{float(v):.9g}" if abs(v) > 2**53 else str(v))
    return (1, str(v))


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out)


def assert_same(spark_df, ref: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(ref.columns), (list(got.columns), list(ref.columns))
    a, b = rows_of(got, list(got.columns)), rows_of(ref, list(ref.columns))
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
