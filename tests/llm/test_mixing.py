import re
from collections import Counter, defaultdict

from encore.llm.mixing import mix_sources
from tests.llm.texts import ODD, docs, stored


def plain_targets(sizes):
    """Share by weight again and again until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, free, rest = {}, set(names), sum(sizes.values())
    while free:
        share = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        above = {s for s in free if share[s] > 3 * sizes[s]}
        if not above:
            return target | share
        target |= {s: 3.0 * sizes[s] for s in above}
        rest, free = rest - sum(3 * sizes[s] for s in above), free - above
    return target


def check(df):
    rows = df.collect()
    sizes = Counter()
    for r in rows:
        sizes[r.source] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
    target = plain_targets(sizes)
    got = mix_sources(df).join(df.select("doc_id", "source").distinct(), "doc_id").collect()
    taken, largest = defaultdict(int), defaultdict(int)
    for r in got:
        assert r.source_size == sizes[r.source] and abs(r.target - target[r.source]) < 1e-6 * max(1, r.target)
        assert r.taken == r.copies * r.size and 0 <= r.copies <= 3
        taken[r.source] += r.taken
        largest[r.source] = max(largest[r.source], r.size)
    for s in taken:
        assert abs(taken[s] - target[s]) <= largest[s] / 2
    assert sorted(map(str, mix_sources(df).collect())) == sorted(map(str, mix_sources(df.repartition(5)).collect()))
    return got


def test_sources_come_near_their_targets(spark):
    rows = [(i, "w " * (1 + i * 7 % 40), s) for i, s in enumerate([None] * 60 + ["b"] * 9 + ["é"] * 80 + ["a"] * 200)]
    got = check(docs(spark, rows + [(1000, None, "a"), (1001, "", "zz")]))
    assert len(got) == len(rows) + 2


def test_stored_documents(spark):
    check(stored(spark).dropDuplicates(["doc_id"]))


def test_preferred_documents_are_taken_more_often(spark):
    rows = [(i, "one two three", s) for i, s in enumerate(["a"] * 400 + ["b"] * 400)]
    df = docs(spark, rows).selectExpr("doc_id", "text", "source", "IF(doc_id % 2 = 0, 3, 1) AS liked")
    got = [r for r in mix_sources(df, preference="liked").collect() if r.doc_id < 400]
    even = sum(r.copies for r in got if r.doc_id % 2 == 0)
    odd = sum(r.copies for r in got if r.doc_id % 2)
    assert 2 < even / odd < 4.5 and abs(3 * (even + odd) - got[0].target) <= 3


def test_odd_rows_and_empty_table(spark):
    assert mix_sources(docs(spark, ODD)).count() == len(ODD)
    assert mix_sources(docs(spark, ODD).limit(0)).count() == 0
