import numpy as np
from pyspark.sql import functions as F

from encore.llm.nearest import MultiIndex, nearest_vectors
from tests.llm.texts import stored


def plain(rows, k=10):
    good = {r.vec_id: np.array(r.embedding, dtype=float) for r in rows
            if r.vec_id is not None and r.embedding and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)}
    best = {}
    for q in (i for i in good if i % 100 == 0):
        near = sorted((float(np.sqrt(((v - good[q]) ** 2).sum())), i) for i, v in good.items() if i != q)
        best[q] = near[:k]
    return best


def recall(df):
    want, got = plain(df.collect()), {}
    for r in nearest_vectors(df, F.col("vec_id") % 100 == 0).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.score, r.vec_id))
    assert want.keys() == got.keys()
    hits = 0
    for q, found in got.items():
        found.sort()
        assert [x[0] for x in found] == list(range(1, len(want[q]) + 1)) and found == sorted(found, key=lambda x: x[1:])
        hits += len({i for *_, i in found} & {i for _, i in want[q]})
    return hits / sum(map(len, want.values()))


def test_recall_on_stored_vectors(spark):
    assert recall(stored(spark, "embeddings").dropDuplicates(["vec_id"])) >= 0.9


def test_odd_vectors_take_no_part(spark):
    rows = [(i, [float(i % 7), 1.0, float(i)], 0) for i in range(30)] + [(100, [1.0, 1.0, 1.0], 1), (200, [1.0, 1.0, 1.0], 1)]
    rows += [(300, None, 0), (400, [0.0] * 3, 0), (500, [1.0, None, 2.0], 0), (600, [float("nan"), 1.0, 1.0], 0), (700, [float("inf")] * 3, 0), (None, [1.0] * 3, 0)]
    df = spark.createDataFrame(rows + rows[:3], "vec_id long, embedding array<float>, id int")
    assert recall(df) >= 0.9
    assert nearest_vectors(df.limit(0), F.lit(True)).count() == 0
    two = nearest_vectors(df.where("vec_id in (100, 200)"), F.lit(True)).collect()
    assert sorted(map(tuple, two)) == [(100, 1, 200, 0.0), (200, 1, 100, 0.0)]


def test_every_code_within_the_radius_is_found():
    codes = np.random.default_rng(2).integers(0, 1 << 16, (2000, 4)).astype(np.uint16)
    codes[1000:] = codes[:1000] ^ np.uint16(5)
    index = MultiIndex(codes)
    for radius in (0, 7, 8, 25, 64):
        want = np.flatnonzero(np.bitwise_count(codes ^ codes[3]).sum(axis=1) <= radius)
        assert (index.within(codes[3], radius) == want).all()
