"""Jaccard join of texts on word shingles, with prefix filters under several token orders.

Two sets that are similar enough must share a token among the first few of each, whatever
order all tokens are put in. Texts that share such a token under a first order are
candidates; those that share too few under the other orders are dropped before any whole
set is read, and the rest are compared exactly. Every order puts very frequent tokens last, so common passages make no
candidates; which tokens count as frequent only changes the cost, never the result.

A group of near copies is never expanded into all pairs: members of a bucket are compared
with a few pivots first, and pairs that are connected by then need no comparison.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.graph import connected_components
from encore.llm.shingles import mix, shingle_set
from encore.llm.tables import text_key, written

#: At most so many frequent tokens are put last; a token is frequent from `COMMON` texts on.
FREQUENT, COMMON = 200_000, 16
#: Rows up to which a list of texts is sent to every executor; longer ones are shuffled.
SMALL = 1_000_000
#: Pivots of a bucket grow by this factor from one round to the next.
GROWTH = 8


def _needed(size: int, percent: int) -> int:
    """Tokens that a set's longer prefix must share with that of a similar set of the same size."""
    return max(1, min(percent, 100 - percent) * size // 200)


def _ordered_prefix(tokens: np.ndarray, frequent: np.ndarray, percent: int, order: int, needed: int = 1) -> np.ndarray:
    """The first tokens of a set under one of the orders; order 0 is by the hash itself.

    At most a hundredth of the set for each one that `percent` falls short of 100 is missing
    from a similar set, so with `needed` tokens more, that many of them are in its prefix too.
    """
    rank = mix(tokens + np.uint64(order)) if order else tokens
    short = _short(tokens)
    late = np.zeros(len(tokens), dtype=bool)
    if len(frequent):  # sorted, so each token costs one search however many are frequent
        late = frequent[np.minimum(np.searchsorted(frequent, short), len(frequent) - 1)] == short
    return tokens[np.lexsort((rank, late))[: len(tokens) + (-percent * len(tokens) // 100) + needed]]


def _longs(tokens: np.ndarray) -> np.ndarray:
    return tokens.view(np.int64)


def _short(tokens: np.ndarray) -> np.ndarray:
    """Half of a token's hash. A rare token that shares it with a frequent one is put last too."""
    return tokens.astype(np.uint32).view(np.int32)


def _frequent_tokens(texts: DataFrame, words: int) -> np.ndarray:
    """Short hashes of the tokens that most sets hold, over all texts.

    A token that a batch of texts holds only once is not counted there: very frequent ones
    come up again and again, and nearly all others never leave their task.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tokens, n = np.unique(np.concatenate([_short(shingle_set(t, words)) for t in batch["text"]]), return_counts=True)
            yield pd.DataFrame({"token": tokens[n > 1], "n": n[n > 1].astype(np.int32)})

    counts = texts.select("text").mapInPandas(counted, "token int, n int").groupBy("token").agg(F.sum("n").alias("n"))
    common = counts.where(F.col("n") >= COMMON).orderBy(F.desc("n"), "token").limit(FREQUENT)
    return np.sort(common.select("token").toPandas()["token"].to_numpy(dtype=np.int32))


def similar_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80, orders: int = 2
) -> DataFrame:
    """Group texts connected by a Jaccard similarity of at least `percent` hundredths.

    One row per input row: id, key (hash of the text), n_shingles, component_id (smallest
    id of the group), root (names the group also where ids repeat or are NULL). A text shorter than `words` words is one shingle. NULL, empty and
    blank texts have none, are linked with nothing and have no root. Ids may repeat or be NULL; a group
    without any id has NULL. Other columns are ignored. Sets are told apart by 64-bit hashes.
    """
    base = docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("key"), F.col(text_col).alias("text"))
    frequent = _frequent_tokens(base, words)

    def prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, words) for t in batch["text"]]
            nodes = [int(mix(np.uint64([np.bitwise_xor.reduce(mix(s)) + np.uint64(len(s))]))[0].view(np.int64)) if len(s) else None for s in sets]
            yield pd.DataFrame({
                "id": batch["id"], "key": batch["key"], "node": pd.array(nodes, dtype="Int64"), "n": [len(s) for s in sets],
                "tokens": [_longs(_ordered_prefix(s, frequent, percent, 0)) if len(s) else [] for s in sets],
                "needed": [_needed(len(s), percent) for s in sets],
                "others": [
                    [_longs(_ordered_prefix(s, frequent, percent, k, _needed(len(s), percent))) for k in range(1, orders)] for s in sets
                ],
            })

    schema = f"id {base.schema['id'].dataType.simpleString()}, key long, node long, n long, tokens array<long>, needed long, others array<array<long>>"
    texts = written(base.mapInPandas(prefixes, schema), "text_prefixes")

    # Equal sets are one node, so copies cost nothing from here on.
    nodes = texts.where("n > 0").select("node", "n", "tokens").dropDuplicates(["node"])
    index = nodes.select("node", "n", F.posexplode("tokens").alias("at", "token"))
    # Counting `n` keeps the columns of both sides equal, so Spark shuffles the sets once.
    shared = index.groupBy("token").agg(F.count("n").alias("members")).where("members > 1")
    buckets = written(index.join(shared, "token"), "token_buckets")

    roots = _roots(buckets, texts, lambda pairs: _sets_of(base, texts, pairs, words), percent)

    lowest = texts.where("n > 0").groupBy("node").agg(F.min("id").alias("lowest")).join(roots, "node", "left")
    lowest = lowest.withColumn("root", F.coalesce("root", "node"))
    groups = lowest.groupBy("root").agg(F.min("lowest").alias("component_id"))
    groups = written(lowest.select("node", "root").join(groups, "root").select("node", "root", "component_id"), "text_groups")
    return texts.join(groups, "node", "left").select(
        F.col("id").alias(id_col), "key", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"), "root",
    )


def _nodes_of(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()


def _promising(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose prefixes share enough tokens under each of the further orders."""
    prefixes = texts.join(_nodes_of(pairs), "node").select("node", "needed", "others").dropDuplicates(["node"])
    first, second = (prefixes.select(*(F.col(c).alias(f"{c}_{side}") for c in prefixes.columns)) for side in "ab")
    both = pairs.join(first, F.col("a") == F.col("node_a")).join(second, F.col("b") == F.col("node_b"))
    shared = F.zip_with("others_a", "others_b", lambda x, y: F.size(F.array_intersect(x, y)))
    return both.where(F.forall(shared, lambda n: n >= F.least("needed_a", "needed_b"))).select(*pairs.columns)


def _sets_of(base: DataFrame, texts: DataFrame, pairs: DataFrame, words: int) -> DataFrame:
    """Whole sets of the nodes in `pairs`."""
    wanted = _nodes_of(pairs)
    rows = texts.join(wanted, "node").groupBy("node", "id", "key").agg(F.count("*").alias("copies"))
    one = rows.groupBy("node").agg(F.min(F.struct("id", "key", "copies")).alias("row"))
    one = one.select("node", F.col("row.id").alias("_id"), F.col("row.key").alias("_key"), F.col("row.copies").alias("_copies"))
    one = written(one, "wanted_texts")
    picked = F.broadcast(one) if one.count() <= SMALL else one
    found = base.join(picked, base["id"].eqNullSafe(F.col("_id")) & (base["key"] == F.col("_key")))
    single = found.where("_copies = 1").select("node", "text")
    if not one.where("_copies > 1").isEmpty():  # rows that repeat id and text
        single = single.unionByName(found.where("_copies > 1").select("node", "text").dropDuplicates(["node"]))

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"node": batch["node"], "tokens": [_longs(shingle_set(t, words)) for t in batch["text"]]})

    return written(single.mapInPandas(whole, "node long, tokens array<long>"), "text_sets")


def _roots(buckets: DataFrame, texts: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Every node that hangs on another one, with the root of its group: node, root.

    Each node has a random place in (0, 1). In a bucket, a pair is compared in the round
    of the member with the lower place, and places are reached round by round, so every
    pair has its turn exactly once unless earlier links already connect it. Links of a round
    join whole groups, so only the roots of these groups take part in finding components.
    """
    place = (F.shiftrightunsigned(F.xxhash64("node"), 11) + 0.5) / float(2**53)
    members = buckets.withColumn("place", place)
    largest = buckets.agg(F.max("members")).first()[0] or 0
    roots = buckets.select("node", F.col("node").alias("root")).limit(0)
    below, above = 0, 2
    while below < largest:
        # Smaller buckets had all their pivots in earlier rounds.
        placed = members.where(F.col("members") > below).join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        reached = F.col("place") * F.col("members")
        pivots = placed.where((reached >= below) & (reached < above)).select(
            "token", *(F.col(c).alias(f"{c}_a") for c in ("node", "n", "at", "place", "root"))
        )
        # Sets whose first common token this is share at most what follows it in either.
        rest = F.least(F.col("n") - F.col("at"), F.col("n_a") - F.col("at_a"))
        enough = rest * (100 + percent) >= (F.col("n") + F.col("n_a")) * percent
        pairs = (
            pivots.join(placed, "token")
            .where((F.col("place_a") < F.col("place")) & (F.col("root_a") != F.col("root")) & enough)
            .select(F.col("node_a").alias("a"), F.col("node").alias("b"), "root_a", F.col("root").alias("root_b")).distinct()
        )
        pairs = written(_promising(written(pairs, "text_pairs"), texts), "promising_pairs")
        below, above = above, above * GROWTH
        if count := pairs.count():
            links = written(_similar(pairs, sets_of(pairs), percent, count <= SMALL), "text_links")
            if not links.isEmpty():
                roots = _merged(roots, written(connected_components(links), "joined_groups"))
    return roots


def _similar(pairs: DataFrame, sets: DataFrame, percent: int, few: bool) -> DataFrame:
    """Roots (a, b) of the pairs that are similar enough.

    Pairs go to the sets where they are few, so that only sets in question are shuffled.
    """
    shared = F.size(F.array_intersect("tokens_a", "tokens_b"))
    union = F.size("tokens_a") + F.size("tokens_b") - shared
    others = pairs.select("b").distinct()
    first = sets.select(*(F.col(c).alias(f"{c}_a") for c in sets.columns))
    first = first.join(F.broadcast(pairs) if few else pairs, F.col("node_a") == F.col("a"))
    second = sets.select(*(F.col(c).alias(f"{c}_b") for c in sets.columns))
    second = second.join(F.broadcast(others) if few else others, F.col("node_b") == F.col("b"), "left_semi")
    return (
        first.join(second, F.col("b") == F.col("node_b"))
        .where(shared * 100 >= union * percent)
        .select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))
    )


def _merged(roots: DataFrame, joined: DataFrame) -> DataFrame:
    """`roots` after the groups named in `joined` (node, root) became parts of larger ones."""
    joined = joined.where("node != root")
    moved = joined.select(F.col("node").alias("root"), F.col("root").alias("new"))
    old = roots.join(moved, "root", "left").select("node", F.coalesce("new", "root").alias("root"))
    return written(old.unionByName(joined), "text_roots")
