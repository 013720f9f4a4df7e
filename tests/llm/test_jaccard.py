import random

import pytest

from encore.llm.graph import connected_components
from encore.llm.jaccard import similar_texts
from tests.llm.texts import ODD, docs, stored


def plain(rows, words, percent):
    """All pairs compared; returns (id, set size, smallest id reachable)."""
    sets = []
    for r in rows:
        w = (r.text or "").encode().lower().split()
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and min(len(a), len(b)) * 100 >= percent * max(len(a), len(b)):
                shared = len(a & b)
                if 100 * shared >= percent * (len(a) + len(b) - shared):
                    old, new = group[i], group[j]
                    group = [new if g == old else g for g in group]
    lowest = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None) for g in set(group)}
    return sorted(str((r.doc_id, len(s), lowest[g])) for r, s, g in zip(rows, sets, group))


def check(df, words, percent):
    got = similar_texts(df, words=words, percent=percent).collect()
    assert sorted(str((r.doc_id, r.n_shingles, r.component_id)) for r in got) == plain(df.collect(), words, percent)


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_groups_match_a_comparison_of_all_pairs(spark, words, percent):
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    rows, common = list(ODD), draw.choices(vocabulary, k=30)
    for i in range(12):
        text = draw.choices(vocabulary, k=draw.choice([4, 20, 60, 200]))
        for k in range(draw.choice([1, 2, 12])):
            copy = [draw.choice(vocabulary) if draw.random() < 0.02 else w for w in text]
            rows.append((100 * i + k + 10, " ".join(copy + common * (i % 2))))
    check(docs(spark, rows), words, percent)


def test_stored_documents(spark):
    check(stored(spark).where("length(text) < 1500 OR text IS NULL"), 3, 90)


def test_components_of_long_paths(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (95, 100), (7, 7)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == dict.fromkeys(range(41), 0) | dict.fromkeys((90, 95, 100), 90)


def test_empty_table(spark):
    assert similar_texts(docs(spark, ODD).limit(0)).count() == 0
