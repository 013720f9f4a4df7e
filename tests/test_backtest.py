"""Recommendations held against later listening, and how sittings start."""

import random

from pyspark.sql import functions as F

from encore import queries as Q
from encore.operators import backtest, behaviour, cleaning
from tests.events import action, listen, log

DAY = 86_400


def test_popular_tracks_match_a_walk_down_the_ranking(spark):
    draw = random.Random(3)
    touched = {(u, i) for u in range(8) for i in range(60) if draw.random() < u / 8} | {(9, 99)}
    ranking = draw.sample(range(60), 45)  # the others have no listens
    ranked = spark.createDataFrame([(i, n + 1) for n, i in enumerate(ranking)], "item_id long, rank long")
    got = backtest.popular_tracks(ranked, spark.createDataFrame(sorted(touched), "uid long, item_id long")).collect()
    want = [(u, i) for u in {u for u, _ in touched} for i in [i for i in ranking if (u, i) not in touched][:10]]
    assert sorted(map(tuple, got)) == sorted(want)


def test_hits_are_new_tracks_of_known_users(spark):
    rows = [listen(1, 0, 5), listen(2, 0, 6), action(1, 5, 7, "like")]
    rows += [listen(1, 40 * DAY, i) for i in (5, 6, 7, 8)] + [listen(3, 40 * DAY, 5), action(2, 40 * DAY, 5, "like")]
    past, test = backtest.split_by_day(cleaning.clean_events(log(spark, rows)), 30)
    touched = past.select("uid", "item_id").distinct()
    new = backtest.new_tracks(touched, test)
    assert sorted(map(tuple, new.collect())) == [(1, 6), (1, 8)]
    popular = backtest.popular_tracks(backtest.ranked_tracks(past), touched)
    got = {r.method: tuple(r)[1:] for r in backtest.compare_methods({"popular": popular, "none": touched.limit(0)}, new).collect()}
    assert got == {"popular": (1, 1, 1, 1, 1.0, 0.5, 1.0), "none": (1, 0, 0, 0, None, 0.0, 0.0)}


def test_empty_log_still_lists_both_methods(spark):
    past, test = backtest.split_by_day(cleaning.clean_events(log(spark, [])), 30)
    new = backtest.new_tracks(past.select("uid", "item_id"), test)
    pairs = past.select("uid", "item_id")
    assert {tuple(r)[1:] for r in backtest.compare_methods({"a": pairs, "b": pairs}, new).collect()} == {(0, 0, 0, 0, None, None, None)}


def test_start_of_a_sitting_is_its_first_listen(spark):
    rows = [
        action(1, 0, 5, "like", organic=0), listen(1, 5, 5, organic=0), listen(1, 5, 6), listen(1, 10, 7, organic=0),  # organic
        listen(1, 5000, 5, organic=0), listen(1, 5005, 5),  # recommended
        action(1, 9000, 5, "unlike"),  # no listen
    ]
    users = spark.createDataFrame([(1, "Cold")], "uid long, segment string")
    got = behaviour.session_start_sources(cleaning.clean_events(log(spark, rows)), users).collect()
    assert [tuple(r) for r in got] == [("Cold", 3, 1, 1, 0.5)]


def test_stored_log_keeps_its_totals(spark, folder):
    folder = folder.replace("sf0.01", "sf0.001")
    starts = Q.session_start_sources(spark, folder).agg(F.sum("sittings"), F.sum(F.col("organic_starts") + F.col("recommended_starts"))).first()
    assert tuple(starts) == tuple(Q.listening_sessions(spark, folder).agg(F.count("*"), F.count_if(F.col("listens") > 0)).first())
    rows = {r.method: r for r in Q.recommendation_backtest(spark, folder).collect()}
    assert set(rows) == {"similar", "popular"} and rows["similar"].users == rows["popular"].users > 0
