import zlib

import numpy as np

from encore.llm.toxicity import fit_label_model, score_toxicity
from tests.llm.texts import ODD, docs

CALM = "the river runs past the old mill and the garden near the quiet village where people meet"


def test_marked_words_are_learned_from_labels(spark):
    """Words unknown to the built-in list, and forms of them never seen in a label."""
    rng, words = np.random.default_rng(4), CALM.split()
    rows, labels = list(ODD), []
    for i in range(10, 700):
        text = list(rng.choice(words, 60)) + [f"x{i}a"]
        toxic = i % 5 == 1
        if toxic:
            text[int(rng.integers(60))] = f"gralbo{chr(97 + i % 20)}{chr(97 + i % 17)}"
        rows.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    labels = spark.createDataFrame(labels + [(1, None), (10**6, 1)], "doc_id long, toxic int")
    got = score_toxicity(docs(spark, rows), labels).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5)
        assert r.predicted == int((r.doc_id or 0) >= 10 and r.doc_id % 5 == 1)


def test_every_marking_word_counts_alone(spark):
    """More than 200 marking words, two in a text; all words are made up."""
    rng, calm = np.random.default_rng(6), CALM.split()
    marks = ["".join(rng.choice(list("bcdfgklmnprstvz"), 8)) for _ in range(260)]
    pair = rng.permutation(np.arange(2600) % 130)  # by chance, so that no pair is mostly held out
    rows, labels = [], []
    for i in range(13_000):
        extra = [marks[pair[i // 5]], marks[pair[i // 5] + 130]] if i % 5 == 0 else []
        numbers = [str(100 * i + k) for k in range(20)]  # so that no two texts are near copies
        rows.append((i, " ".join(rng.permutation([*rng.choice(calm, 20), *numbers, *extra]))))
        labels.append((i, int(i % 5 == 0)))
    rows += [(20_000 + k, f"{CALM} {mark}") for k, mark in enumerate(marks)]
    got = score_toxicity(docs(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    assert [r.doc_id for r in got if r.predicted != int(r.doc_id % 5 == 0 or r.doc_id >= 20_000)] == []


def test_labels_overrule_the_word_list(spark):
    """A list word that is harmless in this corpus doesn't hide the word that marks its toxic texts."""
    rng, calm = np.random.default_rng(5), CALM.split()
    rows = []
    for i in range(3000):
        extra = ["grubnik"] if i % 10 == 0 else ["stupid"] if i % 10 < 3 else []
        rows.append((i, " ".join(rng.permutation([*rng.choice(calm, 20), *(str(100 * i + k) for k in range(20)), *extra]))))
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i, _ in rows], "doc_id long, toxic int")
    assert {r.doc_id for r in score_toxicity(docs(spark, rows), labels).collect() if r.predicted} == set(range(0, 3000, 10))


def test_without_labels_the_word_list_votes(spark):
    df = docs(spark, [(i, CALM) for i in range(40)] + [(50, f"{CALM} you idiot"), (51, f"stupid {CALM}")])
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.doc_id for r in score_toxicity(df, labels).collect() if r.predicted} == {50, 51}
    assert score_toxicity(df.limit(0), labels).count() == 0


def test_label_model_trusts_reliable_voters():
    rng = np.random.default_rng(0)
    truth = rng.random(20_000) < 0.2
    votes = np.column_stack([np.where(truth, rng.random(20_000) < a, rng.random(20_000) < b) for a, b in ((0.8, 0.01), (0.7, 0.02), (0.6, 0.02), (0.3, 0.3))])
    rows, which, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    chance = fit_label_model(rows, counts, 0.2)[which.ravel()]
    assert ((chance > 0.5) == truth).mean() > 0.93
