"""Language identification with one Bloom filter for all languages.

Short runs of letters are typical of a language. Every cell of the filter holds one bit per
language instead of a single bit, so the cells of one n-gram, combined by AND, name all
languages that contain it. A text's n-grams are looked up this way and the bits counted per
language. Cells that other n-grams filled answer by mistake at a known rate, which is
subtracted before the counts are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.shingles import mix
from encore.llm.tables import written
from encore.llm.toxicity import fold_of

UNKNOWN = "und"
LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*")
#: Lengths of n-grams; a code point takes 21 bits, so three fit a 64-bit number without loss.
SIZES, POINT_BITS = (1, 2, 3), np.uint64(21)
#: Cells looked up for one n-gram, and languages whose bits fit one cell.
HASHES, PER_CELL = 3, 63
#: Characters of a text that are looked at together; longer texts take several rounds.
PIECE = 1 << 18


def ngrams(text: str | None) -> Iterator[np.ndarray]:
    """The packed n-grams of the lower-case words of a text, a space around each word."""
    words = " ".join(LETTERS.findall((text or "").lower()))
    for first in range(0, len(words), PIECE):
        piece = f" {words[first : first + PIECE]} "
        points = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
        packed = points
        for size in range(1, max(SIZES) + 1):
            if size > 1:
                packed = (packed[:-1] << POINT_BITS) | points[size - 1 :]
            if size in SIZES:
                yield packed


@dataclass(frozen=True)
class LanguageFilter:
    """`cells[i, j]` holds the bits of languages 63 j to 63 j + 62 in cell i."""

    languages: tuple[str, ...]
    cells: np.ndarray

    @staticmethod
    def places(grams: np.ndarray, cells: int) -> list[np.ndarray]:
        """The cells of each n-gram, by double hashing; `cells` is a power of two."""
        first = mix(grams)
        step = mix(first) | np.uint64(1)
        return [((first + np.uint64(i) * step) & np.uint64(cells - 1)).astype(np.int64) for i in range(HASHES)]

    def false_rates(self) -> np.ndarray:
        """Per language, how often an n-gram it doesn't contain is found all the same."""
        filled = [np.count_nonzero(self.cells[:, i // PER_CELL] & (1 << (i % PER_CELL))) for i in range(len(self.languages))]
        return (np.array(filled) / len(self.cells)) ** HASHES

    def hits(self, text: str | None) -> tuple[np.ndarray, int]:
        """Found n-grams per language, and all n-grams of the text."""
        found, total = np.zeros(len(self.languages), dtype=np.int64), 0
        for grams in ngrams(text):
            a, *others = self.places(grams, len(self.cells))
            masks = self.cells[a]
            for b in others:
                masks &= self.cells[b]
            total += len(grams)
            for i in range(len(self.languages)):
                found[i] += np.count_nonzero(masks[:, i // PER_CELL] & (1 << (i % PER_CELL)))
        return found, total


def learn_filter(
    texts: DataFrame, cells: int = 1 << 20, least: int = 3, share: float = 0.5, max_languages: int = 252
) -> LanguageFilter:
    """The filter of all rows of `texts` (text, lang), the commonest language first.

    An n-gram seen at least `least` times belongs to every language that uses it at least
    `share` times as often as the language using it most. Only the finished cells reach the
    driver: at most `cells` rows for every 63 languages. At most `max_languages` are learned.
    """
    common = texts.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages).collect()
    languages = tuple(r["lang"] for r in common)
    table = np.zeros((cells, -(-max(len(languages), 1) // PER_CELL)), dtype=np.int64)
    if not languages:
        return LanguageFilter((), table)
    place = {lang: i for i, lang in enumerate(languages)}

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                if lang not in place:
                    continue
                # Copies of a text cost one look; counts of long and short texts add up.
                parts = [np.unique(g, return_counts=True) for t in rows["text"] for g in ngrams(t)]
                if parts:
                    grams, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
                    n = np.bincount(at, weights=np.concatenate([c for _, c in parts])).astype(np.int64)
                    yield pd.DataFrame({"gram": grams.view(np.int64), "lang": place[lang], "n": n})

    counts = texts.select("text", "lang").mapInPandas(counted, "gram long, lang int, n long")
    counts = written(counts.groupBy("gram", "lang").agg(F.sum("n").alias("n")), "language_ngrams")
    totals = F.broadcast(counts.groupBy("lang").agg(F.sum("n").alias("total")))  # a row per language
    used = counts.join(totals, "lang").select("gram", "n", F.struct((F.col("n") / F.col("total")).alias("rate"), "lang").alias("use"))
    used = used.groupBy("gram").agg(F.sum("n").alias("n"), F.collect_list("use").alias("uses")).where(F.col("n") >= least)
    most = F.array_max("uses")["rate"]
    members = used.select("gram", F.explode(F.filter("uses", lambda u: u["rate"] >= most * share)).alias("use"))

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in LanguageFilter.places(batch["gram"].to_numpy().view(np.uint64), cells):
                yield pd.DataFrame({"cell": at, "lang": batch["lang"]})

    bits = members.select("gram", "use.lang").mapInPandas(placed, "cell long, lang int")
    bits = bits.withColumn("bit", F.expr(f"shiftleft(1L, lang % {PER_CELL})")).groupBy("cell", F.expr(f"lang div {PER_CELL}").alias("part"))
    filled = bits.agg(F.bit_or("bit").alias("bits")).toPandas()
    table[filled["cell"].to_numpy(), filled["part"].to_numpy()] = filled["bits"].to_numpy()
    return LanguageFilter(languages, table)


def identify_languages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", **learning
) -> DataFrame:
    """One row per input row: id, held_out, lang_pred, score.

    The filter is learned from all rows with a language outside the fifth that is held out by
    a hash of the id; predictions use the text alone. The score is the predicted language's
    share of all corrected counts. NULL texts and texts without a letter are `und` with
    score 0, as is everything where no row has a language. Equal counts go to the commoner
    language. NULL ids are neither learned from nor held out. Other columns are ignored.
    """
    held_out = fold_of(id_col) == 0
    known = docs.where(~held_out & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    model = learn_filter(known.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")), **learning)
    false = model.false_rates() if model.languages else np.zeros(0)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found, total = model.hits(text) if model.languages else (np.zeros(0), 0)
            if not total:
                rows.append((UNKNOWN, 0.0))
                continue
            likely = np.maximum(found - false * total, 0) / np.maximum(1 - false, 1e-9)
            best = int(likely.argmax())
            rows.append((model.languages[best], float(likely[best] / max(likely.sum(), 1e-9))))
        return pd.DataFrame(rows, columns=["lang_pred", "score"])

    rows = docs.select(F.col(id_col), F.coalesce(held_out, F.lit(False)).alias("held_out"), predicted(F.col(text_col)).alias("p"))
    return rows.select(id_col, "held_out", "p.*")
