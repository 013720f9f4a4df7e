"""Phrases whose words stand together more often than chance, per language.

Phrases grow word by word. Frequent words get numbers; two frequent phrases of equal length
that overlap in all but one word make the next longer phrase, packed as the pair of their
numbers. These pairs are counted without loss in counting quotient filters, one for each
batch of texts, which are merged across the cluster quotient by quotient. A phrase can
only be frequent if both its parts are, so nothing frequent is missed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm import quotient_filter
from encore.llm.tables import written

#: Entries up to which a dictionary is sent to every executor; texts are joined with longer ones.
SMALL = 2_000_000
#: Pairs expected for one quotient, so a merged run stays small however large the corpus is.
RUN = 1 << 18
#: Numbers of words and phrases have at most so many bits.
ID_BITS = 31
#: Parts in which the phrases of a language are ranked at first.
PARTS = 64
#: Texts that a task holds in Python objects at a time.
TEXTS = 1_000

_LOWER = bytes(i + 32 if 65 <= i <= 90 else 32 if i == 9 else 10 if chr(i) in ".,;:!?\n\v\f\r" else i for i in range(256))


def _few(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of `batches`, at most `TEXTS` together, to bound a task's memory."""
    for batch in batches:
        for first in range(0, len(batch), TEXTS):
            yield batch.iloc[first : first + TEXTS]


def _pieces(text: bytes) -> Iterator[list[bytes]]:
    """Words of each piece between punctuation marks and line breaks; A-Z count as a-z."""
    for piece in text.translate(_LOWER).split(b"\n"):
        if words := [w for w in piece.split(b" ") if w]:
            yield words


def _numbered(df: DataFrame, name: str) -> DataFrame:
    """`df` written with `id`, 1, 2, 3, ... in the order of its stored rows."""
    rows = written(df.withColumn("_row", F.monotonically_increasing_id()), name)
    part = F.shiftright("_row", 33)
    sizes = rows.groupBy(part.alias("_part")).agg(F.count("*").alias("n"))  # a row per task
    before = F.coalesce(F.sum("n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("_part", before.alias("_start"))
    rows = rows.withColumn("_part", part).join(F.broadcast(starts), "_part")
    return rows.withColumn("id", F.col("_start") + F.col("_row").bitwiseAND((1 << 33) - 1) + 1).drop("_row", "_part", "_start")


def _word_numbers(texts: DataFrame, words: DataFrame, small: int) -> DataFrame:
    """Every text as the numbers of its frequent words; 0 stands for other words and breaks."""
    if words.count() <= small:
        numbers: dict[str, dict[bytes, int]] = {}
        for r in words.select("lang", "phrase", "id").toLocalIterator():
            numbers.setdefault(r["lang"], {})[r["phrase"].encode()] = r["id"]

        def looked_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in _few(batches):
                rows = []
                for lang, text in zip(batch["lang"], batch["text"]):
                    of = numbers.get(lang, {})
                    ids = (i for words in _pieces(bytes(text)) for i in (*(of.get(w, 0) for w in words), 0))
                    rows.append(np.fromiter(ids, dtype=np.int32))
                yield pd.DataFrame({"ids": pd.Series(rows, dtype=object)})

        return texts.mapInPandas(looked_up, "ids array<int>")

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [[w for words in _pieces(bytes(t)) for w in (*words, b"")] for t in batch["text"]]
            yield pd.DataFrame({"row": batch["row"], "lang": batch["lang"], "words": words})

    rows = written(texts.withColumn("row", F.monotonically_increasing_id()), "numbered_texts")
    at = rows.mapInPandas(split, "row long, lang string, words array<binary>").select("row", "lang", F.posexplode("words").alias("at", "word"))
    return _gathered(at.withColumn("phrase", F.col("word").cast("string")).join(words.select("lang", "phrase", "id"), ["lang", "phrase"]))


def _phrase_numbers(texts: DataFrame, phrases: DataFrame, small: int) -> DataFrame:
    """Numbers of the frequent phrases that start at each place, from those one word shorter."""
    if phrases.count() <= small:
        table = phrases.select("first", "second", "id").toPandas()
        pairs, ids = _pairs_of(table["first"].to_numpy(), table["second"].to_numpy()), table["id"].to_numpy()
        order = np.argsort(pairs)
        pairs, ids = pairs[order], ids[order]

        def looked_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in _few(batches):
                rows = []
                for row in batch["ids"]:
                    wanted = _pairs_of(row[:-1], row[1:])
                    at = np.minimum(np.searchsorted(pairs, wanted), len(pairs) - 1)
                    rows.append(np.where(pairs[at] == wanted, ids[at], 0).astype(np.int32))
                yield pd.DataFrame({"ids": pd.Series([r for r in rows if np.count_nonzero(r) > 1], dtype=object)})

        return texts.mapInPandas(looked_up, "ids array<int>")

    rows = written(texts.withColumn("row", F.monotonically_increasing_id()), "numbered_texts")
    following = F.slice("ids", 2, F.greatest(F.size("ids") - 1, F.lit(0)))
    at = rows.select("row", F.posexplode(F.arrays_zip(F.col("ids").alias("first"), following.alias("second"))).alias("at", "pair"))
    return _gathered(at.select("row", "at", "pair.*").join(phrases.select("first", "second", "id"), ["first", "second"]))


def _gathered(found: DataFrame) -> DataFrame:
    """Numbers (row, at, id) back in one array a text, with a 0 in every gap."""
    places = found.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("at", F.col("id").cast("int").alias("id")))).alias("p"))
    p = F.col("p")
    ids = F.transform(p, lambda x, i: F.when(
        (i > 0) & (F.get(p, i - 1)["at"] != x["at"] - 1), F.array(F.lit(0), x["id"])).otherwise(F.array(x["id"])))
    return places.select(F.flatten(ids).alias("ids"))


def _pairs_of(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Two neighbouring numbers as one; 0 where either is missing."""
    first, second = first.astype(np.uint64), second.astype(np.uint64)
    return np.where((first > 0) & (second > 0), (first << np.uint64(ID_BITS)) | second, np.uint64(0))


def _frequent_pairs(texts: DataFrame, least: int) -> DataFrame:
    """Neighbouring numbers that stand together at least `least` times: first, second, n."""
    total, largest = texts.agg(F.sum(F.size("ids")), F.max(F.array_max("ids"))).first()
    width = int(largest or 1).bit_length()
    bits = 2 * width
    quotient_bits = min(max((int(total or 1) // RUN).bit_length(), 1), bits - 1)
    low = np.uint64((1 << width) - 1)

    def filled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gap = np.zeros(1, dtype=np.int32)
        for batch in _few(batches):
            ids = np.concatenate([part for row in batch["ids"] for part in (row, gap)])
            both = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
            pairs = (ids[both].astype(np.uint64) << np.uint64(width)) | ids[both + 1].astype(np.uint64)
            yield pd.DataFrame(quotient_filter.build(pairs, bits, quotient_bits), columns=["quotient", "remainders", "counts"])

    def merged(key: tuple, runs: pd.DataFrame) -> pd.DataFrame:
        pairs, n = quotient_filter.merge(int(key[0]), list(runs["remainders"]), list(runs["counts"]), bits, quotient_bits, least)
        return pd.DataFrame({"first": (pairs >> np.uint64(width)).astype(np.int64), "second": (pairs & low).astype(np.int64), "n": n})

    filters = texts.mapInPandas(filled, "quotient long, remainders binary, counts binary")
    return filters.groupBy("quotient").applyInPandas(merged, "first long, second long, n long")


def count_phrases(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 100, longest: int = 5, small: int = SMALL
) -> tuple[DataFrame, DataFrame]:
    """Phrases (lang, phrase, words, n) found at least `least` times, and all words of each language (lang, n).

    All occurrences within pieces count, overlapping ones too. NULL and empty texts hold no
    words; a NULL language is `und`. Dictionaries of more than `small` entries are not sent
    to the executors but joined with the texts.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).cast("binary").alias("text")).where("text IS NOT NULL")

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _few(batches):
            for lang, rows in batch.groupby("lang"):
                n: Counter[bytes] = Counter()
                for text in rows["text"]:
                    for words in _pieces(bytes(text)):
                        n.update(words)
                yield pd.DataFrame({"lang": lang, "phrase": list(n), "n": list(n.values())})

    counts = texts.mapInPandas(counted, "lang string, phrase binary, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    counts = written(counts.withColumn("phrase", F.col("phrase").cast("string")), "word_counts")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("n"))

    level = _numbered(counts.where(F.col("n") >= least), "frequent_words").withColumn("last", F.col("phrase"))
    found = level.select("lang", "phrase", F.lit(1).alias("words"), "n")
    rows = written(_word_numbers(texts, level, small), "word_numbers")
    for size in range(2, longest + 1):
        pairs = _numbered(_frequent_pairs(rows, least), f"phrases_{size}")
        if pairs.isEmpty():
            break
        begin = level.select(F.col("id").alias("first"), "lang", F.col("phrase").alias("begin"))
        end = level.select(F.col("id").alias("second"), "last")
        if size < longest:
            rows = written(_phrase_numbers(rows, pairs, small), f"phrase_numbers_{size}")
        level = pairs.join(begin, "first").join(end, "second").withColumn("phrase", F.concat_ws(" ", "begin", "last"))
        level = written(level.select("id", "lang", "phrase", "last", "n"), f"named_phrases_{size}")
        found = found.unionByName(level.select("lang", "phrase", F.lit(size).alias("words"), "n"))
    return written(found, "phrase_counts"), written(totals, "language_words")


def find_collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 100, longest: int = 5, most: int = 2_000, small: int = SMALL
) -> DataFrame:
    """The `most` strongest phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase found `a` times is cut where its parts, found `l` and `r` times among `n` words,
    explain it best; the score is a thousand times how much oftener than chance they meet. Phrases that
    never occur outside a longer one are left to that one. Ties go to the commoner phrase,
    then to the first in byte order.
    """
    counts, totals = count_phrases(docs, text_col, lang_col, least, longest, small)
    words = F.split("phrase", " ")
    phrases = counts.where("words > 1").select("lang", "phrase", F.col("n").alias("a"), words.alias("w"))

    def part(begin, size):
        return F.array_join(F.slice("w", begin, size), " ")

    cuts = phrases.select("lang", "phrase", "a", "w", F.explode(F.sequence(F.lit(1), F.size("w") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.size("w") - F.col("k")).alias("right"))
    known = counts.select("lang", F.col("phrase").alias("part"), F.col("n").alias("times"))
    cuts = cuts.join(known.withColumnsRenamed({"part": "left", "times": "l"}), ["lang", "left"])
    cuts = cuts.join(known.withColumnsRenamed({"part": "right", "times": "r"}), ["lang", "right"]).join(totals, "lang")
    # Decimals keep these products exact where they pass 64 bits.
    whole = {c: F.col(c).cast("decimal(19,0)") for c in "alrn"}
    score = F.call_function("div", whole["a"] * whole["n"] * F.lit(1000).cast("decimal(4,0)"), whole["l"] * whole["r"])
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(weakest).select("lang", "phrase", "a", "n", "cut.*")

    # Every shorter phrase inside a phrase, with the most that any such longer one is found.
    sizes = phrases.where(F.size("w") > 2).select("lang", "a", "w", F.explode(F.sequence(F.lit(2), F.size("w") - 1)).alias("size"))
    inner = sizes.select("lang", "a", "w", "size", F.explode(F.sequence(F.lit(1), F.size("w") - F.col("size") + 1)).alias("at"))
    covered = inner.select("lang", part(F.col("at"), F.col("size")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(covered, ["lang", "phrase"], "left").where("longer IS NULL OR longer < a")
    strongest = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The strongest of each part first, so that no task ranks all phrases of a language.
    parts = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))).orderBy(*strongest)
    best = kept.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= most)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*strongest)).cast("long"))
    return ranked.where(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
