"""Line deduplication by overlapping windows of consecutive lines and sentences.

A line can be a whole paragraph with a copied passage inside, so lines are cut at sentence
ends first. A single short entry that repeats is often harmless (a heading, a greeting);
three in a row, or fewer that are long, are a copied passage. Every such window is hashed,
repeated windows are found over the whole corpus, and all but their first occurrence are
removed. Windows overlap, so the covered entries of a long passage merge into one run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.tables import text_key, written

WINDOW = 3
#: Fewer entries than a window are a passage too from so many characters on, about twenty words.
LONG = 120
#: Behind line breaks and sentence ends. What follows an end within 20 characters stays with the next
#: sentence, so abbreviations and one-word sentences make no entries. Only nearby text decides, so a
#: passage is cut alike wherever it stands.
CUTS = r"(?<=\n)|(?<=[.!?] )(?<=[^.!?\n]{20}..)|(?<=[。！？])(?<=[^。！？\n]{20}.)"


def _pieces(text: Column) -> Column:
    """The text cut into lines and sentences, each with the line break or space behind it."""
    return F.split(text, CUTS, -1)


def _entries(text: Column) -> Column:
    """Pieces that are not blank, trimmed, with their size and position in the text."""
    lines = F.transform(_pieces(text), lambda piece, i: F.struct(i.alias("i"), F.btrim(piece, F.lit(" \n")).alias("line")))
    full = F.filter(lines, lambda x: x["line"] != "")
    return F.transform(full, lambda x: F.struct(x["i"].alias("i"), x["line"].alias("line"), F.length(x["line"]).alias("size")))


def line_windows(docs: DataFrame, id_col: str, text_col: str, window: int = WINDOW) -> DataFrame:
    """Hashes, first and last piece of each window; a shorter document is one window.

    From each entry on, the fewest entries that are long together are a window as well.
    `row` numbers the rows of `docs` as long as the result is not computed again.
    """
    base = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("key"),
        _entries(F.col(text_col)).alias("e"),
    )
    e, n = F.col("e"), F.size("e")

    def at(i: Column, size: int) -> Column:
        parts = [F.get(e, i + k)["line"] for k in range(size)]
        return F.struct(
            F.xxhash64(*parts).alias("h1"), F.xxhash64(F.lit(size), *parts).alias("h2"),
            F.get(e, i)["i"].alias("begin"), F.get(e, F.least(i + size - 1, n - 1))["i"].alias("until"),
        )

    def starting(i: Column) -> Column:
        short, chars = F.when(F.lit(False), at(i, 1)), F.lit(0)
        for size in range(1, window):
            chars = chars + F.get(e, i + size - 1)["size"]  # NULL behind the last entry
            short = short.when(chars >= LONG, at(i, size))
        return F.array(F.when((i == 0) | (i + window <= n), at(i, window)), short)

    found = F.filter(F.flatten(F.transform(F.sequence(F.lit(0), n - 1), starting)), lambda w: w.isNotNull())
    return base.where(n > 0).select("row", "id", "key", F.explode(found).alias("w")).select("row", "id", "key", "w.*")


def repeated_runs(docs: DataFrame, id_col: str, text_col: str, window: int = WINDOW) -> DataFrame:
    """Per document the runs of pieces that repeat an earlier passage, sorted, as array `runs`.

    Most windows are unique. One hash of each finds those that may repeat; only these are
    compared by both hashes and get back the id and key of their document.
    """
    stored = written(line_windows(docs, id_col, text_col, window), "line_windows")
    maybe = stored.groupBy("h1").agg(F.count("*").alias("n")).where("n > 1").select("h1")
    windows = stored.select("row", "h1", "h2", "begin", "until").join(maybe, "h1")
    windows = written(windows.join(stored.select("row", "id", "key").distinct(), "row"), "repeated_windows")
    place = F.struct("id", "key", "begin")
    repeated = (
        windows.groupBy("h1", "h2").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1").drop("n")
    )
    later = (
        windows.join(repeated, ["h1", "h2"])
        .where(~place.eqNullSafe(F.col("first")))
        .select("id", "key", "begin", "until")
    )
    order = Window.partitionBy("id", "key").orderBy("begin", "until")
    reached = F.max("until").over(order.rowsBetween(Window.unboundedPreceding, -1))
    run = F.sum(F.when(F.col("begin") <= F.col("reached") + 1, 0).otherwise(1)).over(order)
    runs = later.withColumn("reached", reached).withColumn("run", run)
    return (
        runs.groupBy("id", "key", "run").agg(F.min("begin").alias("begin"), F.max("until").alias("until"))
        .groupBy("id", "key").agg(F.array_sort(F.collect_list(F.struct("begin", "until"))).alias("runs"))
    )


def _without(text: Column, runs: Column) -> Column:
    """The text's pieces outside the runs, copied slice by slice."""
    pieces = _pieces(text)

    def between(pieces: Column, i: Column) -> Column:
        begin = F.coalesce(F.get(runs, i - 1)["until"] + 1, F.lit(0))
        until = F.coalesce(F.get(runs, i)["begin"], F.size(pieces))
        kept = F.array_join(F.slice(pieces, begin + 1, until - begin), "")
        # A line whose end is removed still ends there.
        run = F.slice(pieces, until + 1, F.coalesce(F.get(runs, i)["until"] - until + 1, F.lit(0)))
        broken = kept.endswith(" ") & F.exists(run, lambda piece: piece.endswith("\n"))
        return F.when(broken, F.regexp_replace(kept, r" \z", "\n")).otherwise(kept)

    def joined(pieces: Column) -> Column:
        rest = F.array_join(F.transform(F.sequence(F.lit(0), F.size(runs)), lambda i: between(pieces, i)), "")
        at_end = F.element_at(runs, -1)["until"] == F.size(pieces) - 1
        return F.when(at_end, F.regexp_replace(rest, r"[ \n]\z", "")).otherwise(rest)

    # A lambda's argument, so that the text is cut once and not once a run.
    return F.get(F.transform(F.array(pieces), joined), 0)


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """`docs` with repeated passages removed from `text_col`, plus `removed_lines`.

    The first occurrence (smallest id, NULL first, then place in the text) stays. Lines and
    the sentences in them are compared without surrounding spaces; blank lines are skipped,
    but removed inside a run. Only whole sentences are removed: a passage's first and last
    words stay where they share a sentence with other text. Short texts of fewer entries
    than the window repeat another only as a whole. `removed_lines` counts sentences of a
    line singly. NULL and empty texts stay as they are. Rows that repeat both id and text are treated as one document,
    so both copies lose the same lines. An input column named `removed_lines` is replaced.
    """
    found = repeated_runs(docs, id_col, text_col, window)
    # As one column, the input can't clash with the names of what was found.
    names = [c for c in docs.columns if c != "removed_lines"]
    docs = docs.select(F.struct(*names).alias("doc"))
    text, runs = docs["doc"][text_col], F.col("runs")
    joined = docs.join(found, docs["doc"][id_col].eqNullSafe(found["id"]) & (text_key(text) == found["key"]), "left")
    removed = F.aggregate(runs, F.lit(0), lambda n, r: n + r["until"] - r["begin"] + 1)
    rest = F.when(runs.isNotNull(), _without(text, runs)).otherwise(text)
    kept = [(rest if c == text_col else F.col("doc")[c]).alias(c) for c in names]
    return joined.select(*kept, F.coalesce(removed, F.lit(0)).cast("long").alias("removed_lines"))
