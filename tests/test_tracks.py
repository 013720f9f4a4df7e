"""Similar and recommended tracks, play concentration and segment moves on small hand-made logs."""

from itertools import combinations

from encore.operators import behaviour, cleaning, tracks
from tests.events import action, listen, log

DAY = 86_400


def test_heavy_users_are_split_without_losing_pairs(spark):
    likes = {u: {i for i in range(30) if (i * u) % 7 < 4 or i == 3} for u in range(12)}
    df = spark.createDataFrame([(u, i) for u, items in likes.items() for i in items], "uid long, item_id long")
    want = {}
    for items in likes.values():
        for pair in combinations(sorted(items), 2):
            want[pair] = want.get(pair, 0) + 1
    for per_task in (4, 1000):
        assert {(r.a, r.b): r.common_users for r in tracks.shared_likers(df, per_task).collect()} == want


def test_ties_and_touched_tracks(spark):
    likes = spark.createDataFrame([(1, 10), (2, 10), (2, 11), (2, 12), (3, 99)], "uid long, item_id long")
    similar = tracks.similar_tracks(likes)
    got = {(r.item_id, r.rank): (r.similar_item_id, r.common_users, r.similarity) for r in similar.collect()}
    assert got[10, 1] == (11, 1, 0.5) and got[10, 2] == (12, 1, 0.5) and got[11, 1] == (12, 1, 1.0)
    assert not any(item == 99 for item, _ in got)
    clean = spark.createDataFrame([(1, 10), (1, 11), (2, 10), (2, 11), (2, 12)], "uid long, item_id long")
    rows = [tuple(r) for r in tracks.recommend_tracks(likes, similar, clean).collect()]
    assert rows == [(1, 1, 12, 1, 0.5)]


def test_concentration_of_equal_and_uneven_plays(spark):
    rows = [listen(1, 5 * k, 1) for k in range(9)] + [listen(2, 0, 2)] + [listen(1, 5 * k, k, organic=0) for k in range(4)]
    got = {r.is_organic: r for r in behaviour.listen_concentration(cleaning.clean_events(log(spark, rows))).collect()}
    assert (got[0].gini, got[0].head_share, got[0].tracks) == (0.0, 0.25, 4)
    assert (got[1].gini, got[1].head_share, got[1].listens) == (0.4, 0.9, 10)


def test_first_listen_with_several_rows(spark):
    rows = [
        listen(1, 100, 7, ratio=20, organic=0), listen(1, 100, 7, ratio=95, organic=0), listen(1, 100, 7, ratio=30),
        listen(2, 100, 7, ratio=95, organic=0), listen(2, 200, 7, ratio=10), action(2, 100, 7, "like"), action(1, 50, 7, "like"),
        action(3, 100, 7, "like"),
    ]
    got = {r.is_organic: tuple(r)[2:6] for r in behaviour.discovery_outcomes(cleaning.clean_events(log(spark, rows))).collect()}
    assert got == {1: (1, 1, 0, 0), 0: (1, 1, 1, 1)}


def test_quiet_users_stay_in_their_segment(spark):
    """User 1 likes in blocks 0 and 3 and rests between; nobody is active in block 2."""
    rows = [action(1, 5 * k, k, "like") for k in range(3)] + [action(1, 90 * DAY + 5 * k, 10 + k, "like") for k in range(4)]
    rows += [listen(2, 31 * DAY, 1), listen(3, 125 * DAY, 1)]
    got = {tuple(r) for r in behaviour.segment_migration(cleaning.clean_events(log(spark, rows))).collect()}
    assert got == {
        (1, "Cold", "Cold", 1, 1.0), (3, "Cold", "Cold", 1, 0.5), (3, "Cold", "Explorer", 1, 0.5),
        (4, "Cold", "Cold", 1, 1.0), (4, "Explorer", "Explorer", 1, 1.0),
    }
