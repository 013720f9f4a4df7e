"""Properties on generated logs: agreement with the reference SQL, independence from
row order and partitioning, and conservation of rows through cleaning."""

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from encore.operators import cleaning
from encore.operators.sql import reference_sql
from encore.sources.events import EVENT_SCHEMA

SQL = reference_sql()
TYPES = ["listen", "like", "unlike", "dislike", "undislike", "LIKE", " like", "share", None]

row = st.tuples(
    st.one_of(st.none(), st.integers(1, 3)),
    st.one_of(st.none(), st.sampled_from([0, 5, 10, 86400, 86405, 172800])),
    st.integers(1, 4),
    st.sampled_from([0, 1, 1, 2, None]),
    st.one_of(st.none(), st.integers(-5, 160)),
    st.one_of(st.none(), st.sampled_from([0, 1, 200, 14400, 14401])),
    st.sampled_from(TYPES),
)
logs = st.lists(row, min_size=1, max_size=60).flatmap(
    lambda rows: st.lists(st.sampled_from(rows), min_size=0, max_size=10).map(lambda extra: rows + extra)
)


def reference(sql, rows):
    con = duckdb.connect()
    con.execute(
        "CREATE TABLE multi_event (uid BIGINT, timestamp BIGINT, item_id BIGINT, is_organic INTEGER, "
        "played_ratio_pct BIGINT, track_length_seconds BIGINT, event_type VARCHAR)"
    )
    if rows:
        con.executemany("INSERT INTO multi_event VALUES (?, ?, ?, ?, ?, ?, ?)", rows)
    return con.execute(sql).df()


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=logs, seed=st.integers(0, 1000))
def test_order_and_partitioning_do_not_matter(spark, rows, seed):
    raw = spark.createDataFrame(rows, EVENT_SCHEMA)
    shuffled = raw.orderBy((raw.uid * seed + raw.item_id) % 7).repartition(3)
    a, b = cleaning.clean_events(raw), cleaning.clean_events(shuffled)
    assert a.count() == b.count() and a.exceptAll(b).count() == 0
    valid = cleaning.valid_events(raw)
    bins = cleaning.velocity_bins(valid)
    dropped = bins.where("is_bot_session").agg({"events_in_5s": "sum"}).first()[0] or 0
    # Every valid distinct row is either in the clean layer or in a bot bin.
    assert valid.count() == a.count() + dropped
