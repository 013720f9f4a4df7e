"""State histories on a hand-worked case of one user and six tracks."""

import pytest
from pyspark.sql import functions as F

from encore.operators import cleaning, quality, state
from encore.operators.validation import validate_transitions
from tests.events import action, log


@pytest.fixture(scope="module")
def history(spark):
    def a(ts, item, kind):
        return action(1, ts, item, kind)

    rows = [
        a(100, 10, "like"), a(200, 10, "like"), a(300, 10, "unlike"), a(86500, 10, "like"),
        a(50, 11, "unlike"),
        a(400, 12, "like"), a(400, 12, "unlike"),
        a(500, 13, "like"), a(500, 13, "unlike"), a(600, 13, "unlike"),
        a(700, 14, "like"), a(800, 14, "dislike"),
        a(900, 15, "dislike"), a(905, 15, "undislike"), a(910, 15, "undislike"),
    ]
    return log(spark, rows)


def test_transitions(history):
    clean = cleaning.clean_events(history)
    t = state.state_transitions(clean)
    got = sorted((r.item_id, r.normalized_event_type, r.state_timestamp) for r in t.collect())
    assert got == sorted(
        [
            (10, "like", 100), (10, "unlike", 300), (10, "like", 86500),
            (11, "like", -1), (11, "unlike", 50),
            (13, "like", -1), (13, "unlike", 600),
            (14, "like", 700), (14, "dislike", 800),
            (15, "dislike", 900), (15, "undislike", 905),
        ]
    )
    assert t.where("is_synthetic").count() == 2
    assert state.daily_snapshot(t).count() == 9
    latest = {r.item_id: (r.is_liked, r.is_disliked) for r in state.latest_snapshot(t).collect()}
    assert latest == {10: (True, False), 11: (False, False), 13: (False, False), 14: (True, True), 15: (False, False)}


def test_sequence_checks(history):
    assert quality.contradictory_bins(history).count() == 2
    prof = {r.family: (r.first_is_reversal, r.repeated_same_transition) for r in quality.state_family_profile(history).collect()}
    assert prof == {"like": (1, 2), "dislike": (0, 1)}


def test_as_of_day_and_liked_pairs(history):
    clean = cleaning.clean_events(history)
    daily = state.daily_snapshot(state.state_transitions(clean))
    day0 = {(r.item_id, r.state_family): r.state_value for r in state.state_as_of_day(daily, 0).collect()}
    assert day0[(10, "like")] is False and day0[(14, "dislike")] is True
    assert state.state_as_of_day(daily, -1).count() == 2
    pairs = {r.time_period: (r.liked_pairs, r.disliked_pairs) for r in state.liked_pairs_per_day(daily, clean).collect()}
    # End of day 0: item 14 liked; item 14 disliked. End of day 1: item 10 liked again.
    assert pairs == {0: (1, 1), 1: (2, 1)}


def test_values_alternate(history):
    t = state.state_transitions(cleaning.clean_events(history))
    assert all(r.passed for r in validate_transitions(t).collect())
    assert t.groupBy("uid", "item_id", "state_family", "state_timestamp").count().where(F.col("count") > 1).count() == 0
