"""Best-fit packing of documents into training sequences of several permitted lengths.

For the longest piece left, every permitted length is tried: it is filled with the pieces
that fit best, and the length with the least cost per word is opened. At the end a sequence
shrinks to the shortest permitted length that holds it.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.tables import written

WORD = r"[^\x20\x09-\x0D]+"
#: Pieces packed together by one task; more would hardly fill sequences better.
GROUP = 20_000


def pack(lengths: np.ndarray, capacities: tuple[int, ...], overhead: int) -> list[list[int]]:
    """Positions of `lengths` (each from 1 to the largest capacity) in each sequence."""
    left = defaultdict(list)
    for i, n in enumerate(lengths):
        left[int(n)].append(i)
    below = list(range(max(capacities) + 1))  # the longest length in use at or below each length, or on the way to it

    def longest(n: int) -> int:
        path = []
        while n and not left.get(n):
            path.append(n)
            n = below[n] if below[n] < n else n - 1
        for p in path:
            below[p] = n
        return n

    def fill(capacity: int, first: int) -> list[int]:
        chosen, used, room = [first], {first: 1}, capacity - first
        n = longest(min(room, first))
        while n:
            if len(left[n]) > used.get(n, 0):
                used[n] = used.get(n, 0) + 1
                chosen.append(n)
                room -= n
                n = longest(min(room, n))
            else:
                n = longest(n - 1)
        return chosen

    sequences = []
    while first := longest(max(capacities)):
        options = [(c, fill(c, first)) for c in capacities if c >= first]
        _, chosen = min(options, key=lambda o: (o[0] + overhead) / sum(o[1]))
        sequences.append([left[n].pop() for n in chosen])
    return sequences


def pack_sequences(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    capacities: tuple[int, ...] = (512, 1024, 2048, 4096), overhead: int = 16,
) -> DataFrame:
    """One row per sequence: sequence_id, capacity, used, and arrays doc_ids, begins, lengths.

    Lengths are words. A document longer than the largest capacity is cut into pieces of
    that size and a rest; every word of every row lands in exactly one sequence, and rows
    that repeat are packed each. NULL, empty and blank texts have no words and appear in no
    sequence. `overhead` is the fixed cost of a sequence in words. Other columns are ignored.
    """
    most = max(capacities)
    sized = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(F.lit(3), id_col, text_col).alias("key"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("words"),
    ).where("words > 0")
    begins = F.sequence(F.lit(0).cast("long"), F.col("words") - 1, F.lit(most).cast("long"))
    pieces = sized.select("id", "key", "words", F.explode(begins).alias("begin")).select(
        "id", "key", "begin", F.least(F.lit(most), F.col("words") - F.col("begin")).alias("length")
    )
    pieces = written(pieces, "pieces")
    groups = max(1, math.ceil(pieces.count() / GROUP))

    def packed(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["key", "begin"], ignore_index=True)  # reruns agree
        rows = []
        for i, at in enumerate(pack(group["length"].to_numpy(), tuple(sorted(capacities)), overhead)):
            part = group.iloc[at]
            used = int(part["length"].sum())
            fits = min(c for c in capacities if c >= used)
            rows.append((f"{group['group'].iloc[0]}-{i}", fits, used, part["id"].tolist(), part["begin"].tolist(), part["length"].tolist()))
        return pd.DataFrame(rows, columns=["sequence_id", "capacity", "used", "doc_ids", "begins", "lengths"])

    # NULL ids would turn whole columns into floats, so they travel as text.
    kind = pieces.schema["id"].dataType.simpleString()
    pieces = pieces.withColumn("id", F.col("id").cast("string")).withColumn("group", F.pmod(F.xxhash64("key", "begin"), F.lit(groups)))
    result = pieces.groupBy("group").applyInPandas(
        packed, "sequence_id string, capacity long, used long, doc_ids array<string>, begins array<long>, lengths array<long>"
    )
    return result.withColumn("doc_ids", F.col("doc_ids").cast(f"array<{kind}>"))
