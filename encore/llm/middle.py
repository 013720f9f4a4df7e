"""Fill-in-the-middle rearrangement of texts, and its exact inverse.

A model learns to fill gaps from texts whose middle stands at the end. Each text is cut at
two line ends into prefix, middle and suffix. Markers are put before the three parts in one
buffer, and neighbouring blocks of that buffer change places by rotation: both blocks are
reversed, then the whole. A rotation moves bytes without building a second text, and the
same rotation by the other block's length undoes it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"


def rotate(buffer: bytearray, begin: int, cut: int, until: int) -> None:
    """Exchange the blocks begin:cut and cut:until in place."""
    whole = np.frombuffer(buffer, dtype=np.uint8)
    for a, b in ((begin, cut), (cut, until), (begin, until)):
        half = (b - a) // 2
        low, high = whole[a : a + half], whole[b - half : b][::-1]
        kept = low.copy()
        low[:] = high
        high[:] = kept


def rearrange(text: bytes, first: int, second: int, form: str) -> bytes:
    """`text` cut at two byte positions, in prefix-suffix-middle or suffix-prefix-middle order."""
    buffer = bytearray(text)
    for at, marker in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        buffer[at:at] = marker
    middle, suffix = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    rotate(buffer, middle if form == PSM else 0, suffix, len(buffer))
    return bytes(buffer)


def restore(output: bytes, form: str) -> bytes:
    """The text that `rearrange` was given; plain texts are returned as they are."""
    if form == PLAIN:
        return output
    buffer = bytearray(output)
    begin = output.index(SUFFIX) if form == PSM else 0
    cut = output.index(MIDDLE if form == PSM else PREFIX)
    rotate(buffer, begin, cut, len(buffer))
    for marker in (SUFFIX, MIDDLE, PREFIX):
        at = buffer.index(marker)
        del buffer[at : at + len(marker)]
    return bytes(buffer)


def _characters(text: bytes) -> int:
    """Code points of UTF-8 text: every byte but those that continue a character."""
    data = np.frombuffer(text, dtype=np.uint8)
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def _ends(text: bytes) -> np.ndarray:
    """Byte positions behind 0, 1, ... n lines."""
    ends = np.flatnonzero(np.frombuffer(text, dtype=np.uint8) == 10) + 1
    rest = [len(text)] if text and not text.endswith(b"\n") else []
    return np.concatenate(([0], ends, rest)).astype(np.int64)


def _one(name: str, text: bytes, percent: int, spm_percent: int) -> tuple:
    """Lines, form, characters of prefix and middle, and the rearranged text."""
    digest = hashlib.sha256(name.encode()).digest()
    h1, h2, h3, h4 = (int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4))
    ends = _ends(text)
    n = len(ends) - 1
    if not text or h3 % 100 >= percent or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
        return n, PLAIN, None, None, text
    first, second = sorted((int(ends[h1 % (n + 1)]), int(ends[h2 % (n + 1)])))
    form = SPM if h4 % 100 < spm_percent else PSM
    return n, form, _characters(text[:first]), _characters(text[first:second]), rearrange(text, first, second, form)


def fill_in_middle(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 100, spm_percent: int = 50, seed: int = 7
) -> DataFrame:
    """One row per input row: id, n (lines), form, prefix_chars, middle_chars, output.

    `percent` of the texts are rearranged, `spm_percent` of those with the suffix first; a
    hash of seed and id decides, so reruns agree and rows that repeat an id are cut alike.
    Texts that hold a marker themselves stay plain, as do empty ones; NULL counts as
    empty. A NULL id hashes like an empty one. Other columns are ignored.
    """

    @F.pandas_udf("n long, form string, prefix_chars long, middle_chars long, output binary")
    def rearranged(names: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = [_one(name, bytes(text), percent, spm_percent) for name, text in zip(names, texts)]
        done = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
        return done.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).alias(id_col), rearranged(name, text).alias("r")).select(id_col, "r.*")
    return rows.withColumn("output", F.col("output").cast("string"))


def restored(output: Column, form: Column) -> Column:
    """The original text of an `output` and its `form`."""

    @F.pandas_udf("binary")
    def back(outputs: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([restore(bytes(o), f) for o, f in zip(outputs, forms)], dtype=object)

    return back(output.cast("binary"), form).cast("string")
