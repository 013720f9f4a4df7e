import hashlib
import re
import uuid

from encore.llm.digests import DigestIndex
from encore.session import run_dir
from tests.llm.texts import ODD, docs, stored


def index(spark):
    return DigestIndex(spark, run_dir(spark, "index"), f"index_{uuid.uuid4().hex}", buckets=4)


def bare(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def check(spark, df):
    rows, groups = df.collect(), {}
    for r in rows:
        groups.setdefault(bare(r.text), []).append((-len(r.text or ""), r.doc_id is None, r.doc_id))
    first = {t: min(g, key=lambda x: (x[0], x[1], x[2] or 0))[2] for t, g in groups.items()}
    want = [(r.doc_id, first[b], len(groups[b]), r.doc_id == first[b], hashlib.sha256(b.encode()).hexdigest())
            for r in rows for b in [bare(r.text)]]
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in index(spark).add(df).collect())


def test_groups_of_equal_texts(spark):
    check(spark, docs(spark, ODD + [(6, "one  two"), (7, "on e two"), (8, "one two")]))
    check(spark, stored(spark))


def test_later_batches_are_held_against_the_index(spark):
    known = index(spark)
    known.add(docs(spark, [(5, "a b"), (6, "c")])).collect()
    rows = {r.doc_id: (r.keep_id, r.kept) for r in known.add(docs(spark, [(1, "a  b  "), (2, "d"), (3, "d")])).collect()}
    assert rows == {1: (5, False), 2: (2, True), 3: (2, False)}
    again = {r.doc_id: r.kept for r in known.add(docs(spark, [(2, "d"), (4, "e")])).collect()}
    assert again == {2: True, 4: True} and known.table().count() == 4


def test_empty_table(spark):
    assert index(spark).add(docs(spark, ODD).limit(0)).count() == 0
