"""Nearest vectors by multi-index hashing of learned binary codes.

Vectors are centred and rotated so that the signs of their coordinates lose as little as
possible (iterative quantisation); the signs are a vector's code. Codes are cut into
substrings, each with an index of its own. If two codes differ in at most r bits, one of m
substrings differs in at most r / m of them, so probing each index with the query's
substring and its close variants finds every code within the radius. Those vectors are
then ranked by their true distance.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.tables import written

SUBSTRING = 16
#: Vectors indexed together by one task, and queries that visit them together.
SHARD, BLOCK = 16_384, 16_384


def usable(vector: Column) -> Column:
    """Neither NULL nor empty nor zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def learn_rotation(sample: np.ndarray, bits: int, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Centre and rotation (dimensions x bits) of a sample; bits beyond the dimensions get rotations of their own."""
    draw, centre = np.random.default_rng(7), sample.mean(axis=0)
    x = sample - centre
    _, directions = np.linalg.eigh(x.T @ x)
    parts, missing = [], bits
    while missing > 0:
        main = directions[:, ::-1][:, : min(missing, x.shape[1])]
        flat = x @ main
        turn, _ = np.linalg.qr(draw.normal(size=(main.shape[1],) * 2))
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.sign(flat @ turn).T @ flat)
            turn = (left @ right).T
        parts.append(main @ turn)
        missing -= main.shape[1]
    return centre, np.concatenate(parts, axis=1)


def encode(vectors: np.ndarray, centre: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Codes as one 16-bit number per substring."""
    bits = np.packbits((vectors - centre) @ rotation > 0, axis=1)
    return bits[:, 0::2].astype(np.uint16) << 8 | bits[:, 1::2]


def _distances(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors - queries) ** 2).sum(axis=-1))


def learn_radius(sample: np.ndarray, codes: np.ndarray, k: int, recall: float) -> int:
    """The radius that holds this share of the true neighbours of some sampled vectors.

    Neighbours in all data are nearer than those in a sample, so the recall there is higher.
    """
    seen = []
    for i in range(min(200, len(sample))):
        near = np.argsort(_distances(sample[i], sample), kind="stable")[: k + 1]
        seen.append(np.bitwise_count(codes[near] ^ codes[i]).sum(axis=1))
    return int(np.quantile(np.concatenate(seen), recall, method="higher"))


class MultiIndex:
    """One index per substring: rows in the order of their value, found by offsets."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.rows = [np.argsort(c, kind="stable") for c in codes.T]
        self.starts = [np.concatenate(([0], np.cumsum(np.bincount(c, minlength=1 << SUBSTRING)))) for c in codes.T]
        flips = [[0]] + [[sum(1 << b for b in c) for c in combinations(range(SUBSTRING), n)] for n in range(1, SUBSTRING + 1)]
        self.flips = [np.array(f, dtype=np.uint16) for f in flips]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Every row whose code differs from `code` in at most `radius` bits."""
        most = min(radius // len(code), SUBSTRING)
        masks = np.concatenate(self.flips[: most + 1])
        found = np.zeros(len(self.codes), dtype=bool)
        for value, rows, starts in zip(code, self.rows, self.starts):
            probes = (masks ^ value).astype(np.int64)
            begin, size = starts[probes], starts[probes + 1] - starts[probes]
            begin, size = begin[size > 0], size[size > 0]
            found[rows[np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())]] = True
        found = np.flatnonzero(found)
        return found[np.bitwise_count(self.codes[found] ^ code).sum(axis=1) <= radius]


def _searcher(model: tuple | None, k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    columns = ["query_id", "vec_id", "score"]

    def search(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(vectors):
            centre, rotation, radius = model
            x, ids = np.stack(vectors["vector"]).astype(np.float64), vectors["id"].to_numpy()
            q = np.stack(queries["vector"]).astype(np.float64)
            index = MultiIndex(encode(x, centre, rotation))
            for query, vector, code in zip(queries["id"], q, encode(q, centre, rotation)):
                r = radius
                while True:  # a wider radius where too few vectors are near
                    near = index.within(code, r)
                    near = near[ids[near] != query]
                    if len(near) >= k or r >= SUBSTRING * len(code):
                        break
                    r += len(code)
                score = _distances(vector, x[near])
                best = np.lexsort((ids[near], score))[:k]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][best], "score": score[best]}))
        return pd.concat(out) if out else pd.DataFrame(columns=columns).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    return search


def nearest_vectors(
    vectors: DataFrame, queries: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
    bits: int = 64, recall: float = 0.98, sample_rows: int = 5_000,
) -> DataFrame:
    """The `k` nearest other vectors of each row where `queries` holds: query_id, rank, vec_id, score.

    Nearness is Euclidean distance in double precision, ties go to the smaller id. Vectors
    that are not `usable`, rows without id and vectors of another length than the most
    usual one take no part. Rows that repeat an id and vector count once. The rotation and
    the radius are learned from at most `sample_rows` vectors; every vector is indexed.
    """
    vector = F.col(vector_col).cast("array<double>")
    rows = vectors.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), vector.alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks")
    ).where(usable(F.col("vector"))).dropDuplicates(["id", "vector"])
    rows = written(rows.withColumn("length", F.size("vector")), "vectors")
    lengths = rows.groupBy("length").count().orderBy(F.desc("count"), "length").first()
    rows = rows.where(F.col("length") == (lengths[0] if lengths else 0))
    count, asking = rows.agg(F.count("*"), F.count_if("asks")).first()

    model = None
    if count:
        sample = np.stack([np.array(r[0]) for r in rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector").collect()])
        centre, rotation = learn_rotation(sample, bits)
        model = (centre, rotation, learn_radius(sample, encode(sample, centre, rotation), k, recall))

    # Blocks of queries visit shards of vectors; each pair is one task's work.
    shards, blocks = max(1, math.ceil(count / SHARD)), max(1, math.ceil(asking / BLOCK))
    shard, block = F.pmod(F.xxhash64("id"), F.lit(shards)), F.pmod(F.xxhash64("id"), F.lit(blocks))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = rows.where("asks").select("id", "vector", block.alias("block"), every(shards).alias("shard"))
    right = rows.select("id", "vector", every(blocks).alias("block"), shard.alias("shard"))
    found = left.groupBy("block", "shard").cogroup(right.groupBy("block", "shard")).applyInPandas(
        _searcher(model, k), "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
