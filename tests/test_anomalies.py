"""All twenty counts of the anomaly catalogue on one small log."""

from encore.operators import quality
from tests.events import action, listen, log


def anomalies(spark, rows):
    return {r.check: r.candidates for r in quality.anomaly_summary(log(spark, rows)).collect()}


def test_every_count_of_the_catalogue(spark):
    rows = [
        *[listen(1, 0, item) for item in range(101)],  # over 20 and over 100 events in one bin
        *[listen(2, 5, item) for item in range(21)],  # over 20
        listen(3, 0, 200), listen(3, 0, 200), listen(3, 0, 200),  # two surplus copies
        listen(3, 10, 201, ratio=150),  # replay: over 100 and longer than the track
        listen(3, 15, 202, ratio=-5),
        listen(3, 20, 203, length=-1),
        listen(3, 25, 204, length=0),
        listen(3, 30, 205, length=14_401), listen(3, 35, 205, length=300),  # too long; two lengths
        listen(3, 40, 206, length=None),  # no length
        listen(3, 45, 207, organic=2),
        listen(None, 50, 208),
        (3, 55, 209, 1, None, None, "share"),
        # Likes: two at once, one more, then a like and its reversal in one bin.
        action(4, 0, 1, "like"), action(4, 0, 1, "like", organic=0), action(4, 5, 1, "like"),
        action(4, 10, 1, "like"), action(4, 10, 1, "unlike"), action(4, 15, 1, "unlike"),
        action(4, 5, 2, "unlike"), action(4, None, 3, "unlike"), action(4, 0, 3, "like"),
        # Dislikes: a contradiction in the same bin as one of likes counts once.
        action(4, 10, 1, "undislike"), action(4, 10, 1, "dislike"), action(4, 20, 1, "undislike"),
        action(5, 0, 1, "undislike"), action(5, 5, 1, "undislike"), action(5, 10, 1, "like"),
    ]
    assert anomalies(spark, rows) == {
        "missing_core_fields": 2, "invalid_is_organic": 1, "invalid_event_type": 1, "structural_playback_mismatch": 1,
        "negative_played_ratio": 1, "negative_track_length": 1, "nonpositive_track_length": 2, "track_length_over_4h": 1,
        "played_ratio_over_100": 1, "played_seconds_over_track_length": 2, "track_length_over_p99": 1,
        "inconsistent_item_length": 1, "exact_duplicate_rows": 2, "contradictory_state_bin": 1,
        "first_event_is_unlike": 2, "first_event_is_undislike": 1, "repeated_like_state": 4, "repeated_dislike_state": 2,
        "user_bin_over_p999": 2, "user_bin_over_100": 1,
    }


def test_no_events_no_anomalies(spark):
    found = anomalies(spark, [])
    assert len(found) == 20 and set(found.values()) == {0}
