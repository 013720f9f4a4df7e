"""Collocations against a count of every phrase in plain Python; all texts are made up."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from encore.llm import quotient_filter
from encore.llm.collocations import find_collocations
from tests.llm.texts import ODD, stored


def expected(rows, least, longest, most):
    n, f = Counter(), defaultdict(Counter)
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, longest + 1):
                f[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, counts in f.items():
        frequent = {p: a for p, a in counts.items() if a >= least and len(p) > 1}
        covered = Counter()
        for p, a in frequent.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    covered[p[i : i + size]] = max(covered[p[i : i + size]], a)
        scored = []
        for p, a in frequent.items():
            if covered[p] < a:
                cuts = [(1000 * a * n[lang] // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p))]
                score, _, left, right = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (s, a, p, left, right) in enumerate(sorted(scored)[:most], 1):
            out.append((lang, rank, p.decode(), -a, left, right, n[lang], -s))
    return sorted(out)


def random_rows(seed, n=300):
    pick = random.Random(seed)
    words = ["alpha", "Beta", "gamma", "delta", "é", "ÉTA", "漢字", "x y", "zeta's", "42"]
    passage = "one passage that all of them share"
    rows = []
    for _ in range(n):
        text = "".join(pick.choice(words[: pick.randint(2, 10)]) + pick.choice([" ", " ", " ", "\t", "  ", ", ", ".\n", "\r"]) for _ in range(pick.randint(0, 40)))
        rows.append((text + (passage if pick.random() < 0.3 else ""), pick.choice(["en", "en", "fr", None, "und"])))
    return rows + [(t, "en") for _, t in ODD] + [("same same same same same same", "en")] * 20


def test_equals_plain_count(spark):
    rows = random_rows(1)
    docs = spark.createDataFrame([(t, lang, 1, "w") for t, lang in rows], "text string, lang string, n int, phrase string").repartition(5)
    want = expected(rows, 9, 5, 50)
    assert len({r[2] for r in want}) > 40 and any(r[2].count(" ") == 4 for r in want)
    assert sorted(map(tuple, find_collocations(docs, least=9, most=50).collect())) == want
    # Dictionaries that are too long to be sent to the executors.
    assert sorted(map(tuple, find_collocations(docs, least=9, most=50, small=0).collect())) == want


def test_stored_and_empty_tables(spark):
    docs = stored(spark)
    rows = [(r.text, r.lang) for r in docs.select("text", "lang").collect()]
    assert sorted(map(tuple, find_collocations(docs, least=20).collect())) == expected(rows, 20, 5, 2000)
    assert find_collocations(docs.limit(0)).collect() == []


@settings(max_examples=200, deadline=None)
@given(st.integers(2, 62), st.data())
def test_filters_lose_nothing(bits, data):
    quotient_bits = data.draw(st.integers(1, min(bits - 1, 12)))
    shards = data.draw(st.lists(st.lists(st.integers(0, min(2**bits - 1, 2**62)), max_size=30), max_size=4))
    runs = defaultdict(lambda: ([], []))
    for numbers in shards:
        for quotient, remainders, counts in quotient_filter.build(np.array(numbers, dtype=np.uint64), bits, quotient_bits):
            runs[quotient][0].append(remainders)
            runs[quotient][1].append(counts)
    got = Counter()
    for quotient, (remainders, counts) in runs.items():
        for number, n in zip(*quotient_filter.merge(quotient, remainders, counts, bits, quotient_bits, 1)):
            got[int(number)] += int(n)
    assert got == Counter(x for numbers in shards for x in numbers)
