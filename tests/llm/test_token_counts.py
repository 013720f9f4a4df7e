import itertools
import math
import random

from encore.llm.token_counts import MARK, UnigramCounter, count_tokens, piece_scores
from tests.llm.texts import ODD, docs, stored


def plain(word, scores, unknown):
    """The best of all ways to cut a word; ties go to fewer tokens."""
    best = (-math.inf, 0)
    for cuts in itertools.product([0, 1], repeat=len(word) - 1):
        edges = [0, *(i + 1 for i, c in enumerate(cuts) if c), len(word)]
        total, tokens = 0.0, 0
        for a, b in zip(edges, edges[1:]):
            piece = word[a:b]
            if piece in scores:
                total, tokens = total + scores[piece], tokens + 1
            elif b - a == 1:
                size = len(piece.encode())
                total, tokens = total + unknown * size, tokens + size
            else:
                break
        else:
            best = max(best, (total, -tokens))
    return -best[1]


def test_counts_match_a_search_of_all_cuts():
    draw = random.Random(1)
    scores = {"".join(draw.choices("abcé", k=draw.randint(1, 4))): -draw.randint(1, 12) / 4 for _ in range(40)}
    scores.pop("é", None)
    counter = UnigramCounter(scores)
    words = {"".join(draw.choices("abcéx𝄞", weights=[9, 9, 9, 2, 1, 1], k=draw.randint(1, 9))) for _ in range(300)}
    assert counter.count(words) == {w: plain(w, scores, counter.unknown) for w in words}


def test_documents(spark):
    scores = piece_scores()
    counter = UnigramCounter(scores)
    for df in (docs(spark, ODD), stored(spark)):
        want = [(r.doc_id, len(w), sum(counter.count([MARK + x])[MARK + x] for x in w)) for r in df.collect() for w in [(r.text or "").split()]]
        got = [(r.doc_id, r.n_words, r.n_tokens) for r in count_tokens(df, scores).collect()]
        assert sorted(map(str, got)) == sorted(map(str, want))
    assert count_tokens(docs(spark, ODD).limit(0), scores).count() == 0
