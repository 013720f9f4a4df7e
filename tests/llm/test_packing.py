import random
from collections import Counter, defaultdict

import numpy as np

from encore.llm.packing import pack, pack_sequences
from tests.llm.texts import ODD, docs, stored


def check(df, capacities=(16, 64)):
    """Every word lands in one sequence, and each sequence has the shortest length that holds it."""
    want = Counter()
    for r in df.collect():
        if n := len((r.text or "").encode().split()):
            want[r.doc_id, n] += 1
    pieces, rows = defaultdict(list), pack_sequences(df, capacities=capacities).collect()
    for r in rows:
        assert r.used == sum(r.lengths) and r.capacity == min(c for c in capacities if c >= r.used)
        for i, begin, n in zip(r.doc_ids, r.begins, r.lengths):
            pieces[i].append((begin, n))
    assert {i: sum(n for _, n in p) for i, p in pieces.items()} == {
        i: sum(n * k for (j, n), k in want.items() if j == i) for i, _ in want}
    for (i, n), k in want.items():
        if k == 1 and sum(j == i for j, _ in want) == 1:
            at = 0
            for begin, size in sorted(pieces[i]):
                assert begin == at
                at += size
    assert len({r.sequence_id for r in rows}) == len(rows)
    return rows


def test_every_word_is_packed_once(spark):
    assert check(docs(spark, ODD + [(i + 10, "w " * (i * 13 % 150)) for i in range(90)]))
    assert pack_sequences(docs(spark, ODD).limit(0)).count() == 0


def test_stored_documents_fill_their_sequences(spark):
    rows = check(stored(spark), (512, 1024, 2048, 4096))
    assert sum(r.used for r in rows) > 0.97 * sum(r.capacity for r in rows)


def test_filling_is_near_the_lower_bound():
    draw = random.Random(3)
    lengths = np.array([draw.randint(1, 100) for _ in range(3000)])
    sequences = pack(lengths, (50, 100), 5)
    assert sorted(i for s in sequences for i in s) == list(range(3000))
    assert all(lengths[s].sum() <= 100 for s in sequences)
    assert len(sequences) <= 1.03 * lengths.sum() / 100 + 1
