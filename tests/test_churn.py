"""Churn risk on small made-up tables of active days."""

import pytest

from encore.operators.churn import churn_risk

AS_OF = 120


def scores(spark, rows, as_of_day=AS_OF):
    days = spark.createDataFrame(rows, "uid long, day long, events long")
    return {r.uid: r for r in churn_risk(days, as_of_day).collect()}


@pytest.fixture(scope="module")
def habits():
    """Users with a gap of 1 to 12 days between active days; every second one leaves on a day of their own."""
    rows = []
    for uid in range(240):
        end = 20 + uid * 7 % 130 if uid % 2 else 160
        rows += [(uid, day, 1 + uid % 5) for day in range(uid % 12, end, 1 + uid % 12)]
    return rows


def test_leaving_users_have_the_higher_risk(spark, habits):
    found = scores(spark, habits)
    active = {uid for uid, day, _ in habits if AS_OF - 28 < day <= AS_OF}
    later = {uid for uid, day, _ in habits if AS_OF < day <= AS_OF + 28}
    assert set(found) == active and {uid for uid, r in found.items() if r.churned} == active - later
    assert all(r.last_active_day == max(d for u, d, _ in habits if u == uid and d <= AS_OF) for uid, r in found.items())
    left, stayed = ([r.risk for r in found.values() if r.churned is churned] for churned in (True, False))
    assert sum(a > b for a in left for b in stayed) > 0.85 * len(left) * len(stayed) > 0
    assert all(0 <= r.risk <= 1 for r in found.values())


def test_later_events_do_not_change_the_risk(spark, habits):
    now, then = scores(spark, habits), scores(spark, [r for r in habits if r[1] <= AS_OF])
    assert {uid: r.risk for uid, r in then.items()} == pytest.approx({uid: r.risk for uid, r in now.items()})
    assert {r.churned for r in then.values()} == {None}


def test_time_away_ranks_users_of_a_short_log(spark):
    found = scores(spark, [(1, 0, 1), (1, 14, 2), (2, 28, 1), (2, 56, 1)], as_of_day=None)
    assert {uid: (r.last_active_day, r.risk, r.churned) for uid, r in found.items()} == {1: (14, 0.5, True), 2: (28, 0.0, False)}
    assert scores(spark, [], as_of_day=None) == {}
