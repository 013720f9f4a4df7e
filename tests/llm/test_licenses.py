import re

from encore.llm.licenses import PHRASES, TEMPLATES, scan_licenses
from tests.llm.texts import ODD, docs, stored


def plain(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    at = [(i, k) for k, p in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    places = [i for i, _ in at]
    return len(words), len(at), min(places, default=None), max(places, default=None), ",".join(sorted({k for _, k in at}))


def check(df):
    want = sorted(str((r.doc_id, *plain(r.text))) for r in df.collect())
    got = [(r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in scan_licenses(df).collect()]
    assert sorted(map(str, got)) == want


def test_names_match_a_plain_search(spark):
    check(docs(spark, ODD + [(9, "The MIT-License, mit LICENSE; general public\nlicense apache licenses Éa_b İx"), (10, "mit license")]))
    check(stored(spark))


def test_changed_notices_are_found_by_their_words(spark):
    notice = next(t for a, t in TEMPLATES if a == "bsd")
    words = notice.split()
    changed = " ".join(words[:12] + ["indeed"] + words[12:30] + words[31:])
    rows = {r.doc_id: r for r in scan_licenses(docs(spark, [
        (1, f"some text {changed} more text"), (2, " ".join(sorted(words))), (3, " ".join(words[:8])), (4, f"{notice} x {notice}"),
    ])).collect()}
    assert rows[1].labels == "bsd" and 0.6 <= rows[1].score < 1 and rows[1].n_base == 0
    assert rows[2].labels == rows[3].labels == "" and rows[2].score == 0
    assert rows[4].labels == "bsd" and rows[4].score == 1 and len(rows[4].notices) == 2


def test_empty_table(spark):
    assert scan_licenses(docs(spark, ODD).limit(0)).count() == 0
