"""Rearranged texts against a plain string version, and the exact way back; all texts are made up."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from encore.llm.middle import fill_in_middle, rearrange, restore, restored
from encore.llm.queries import fill_gaps
from tests.llm.texts import ODD, docs, stored


def expected(doc_id, text):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def check(frame):
    rows = [(r.doc_id, r.text) for r in frame.select("doc_id", "text").collect()]
    out = fill_in_middle(frame)
    got = [tuple(r) for r in out.withColumn("back", restored(F.col("output"), F.col("form"))).collect()]
    assert sorted(map(repr, got)) == sorted(repr((i, *expected(i, t), t or "")) for i, t in rows)


def test_equals_plain_version(spark):
    texts = ["one line", "a\nb\n", "\n\n\n", "é\nüü\n漢字 text\nlast", "with <S> inside\nb", "<\nP>\n<", "a\r\nb\x0bc\n", "🙂\n" * 50]
    check(docs(spark, ODD + [(i, texts[i % len(texts)]) for i in range(10, 90)] + [(11, texts[1])]))


def test_stored_and_empty_tables(spark):
    check(stored(spark))
    assert fill_in_middle(docs(spark, ODD).limit(0)).collect() == []


def test_share_of_rearranged_texts(spark):
    forms = fill_in_middle(docs(spark, [(i, "a\nb\nc") for i in range(2000)]), percent=30, spm_percent=0)
    counts = {r.form: r["count"] for r in forms.groupBy("form").count().collect()}
    assert set(counts) == {"plain", "psm"} and 500 < counts["psm"] < 700


@settings(max_examples=300, deadline=None)
@given(st.binary(max_size=60), st.data(), st.sampled_from(["psm", "spm"]))
def test_way_back(text, data, form):
    if any(m in text for m in (b"<P>", b"<S>", b"<M>")):
        return
    a, b = sorted((data.draw(st.integers(0, len(text))), data.draw(st.integers(0, len(text)))))
    assert restore(rearrange(text, a, b, form), form) == text


def test_query_digests(spark, folder):
    rows = fill_gaps(spark, folder)
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    assert rows.count() == texts.count()
    assert rows.join(texts, "doc_id").where("restored_sha256 != text_sha256").count() == 0
