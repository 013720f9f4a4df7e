"""Small hand-made event logs for boundary tests."""

from encore.sources.events import EVENT_SCHEMA


def log(spark, rows):
    """rows: (uid, timestamp, item_id, is_organic, ratio, length, event_type)."""
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def listen(uid, ts, item, ratio=50, length=200, organic=1):
    return (uid, ts, item, organic, ratio, length, "listen")


def action(uid, ts, item, kind, organic=1):
    return (uid, ts, item, organic, None, None, kind)
