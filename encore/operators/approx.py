"""Approximate counterparts of exact measures, for very large logs.

Distinct counts use HyperLogLog++ sketches, quantiles use Greenwald-Khanna summaries;
both merge partial sketches map-side, so no group is ever materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import columns as C
from encore.operators.profiling import listens

# Relative standard deviation of the distinct-count sketches; 5% tolerance is five deviations.
DISTINCT_RSD = 0.01
# Log2 of the cells of a track's sketch, which holds single values while it has few.
LISTENER_SKETCH = 14
# Greenwald-Khanna accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_daily_active_users(src: DataFrame) -> DataFrame:
    return src.groupBy("time_period").agg(
        F.approx_count_distinct("uid", DISTINCT_RSD).cast("double").alias("dau_estimate"),
        F.approx_count_distinct("item_id", DISTINCT_RSD).cast("double").alias("active_items_estimate"),
    )


def approx_item_listeners(src: DataFrame) -> DataFrame:
    return (
        src.where(C.is_listen())
        .groupBy("item_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("uid", LISTENER_SKETCH)).cast("double").alias("listeners_estimate"))
    )


def approx_track_length_p99(raw: DataFrame, q: float = 0.99) -> DataFrame:
    lis = listens(raw)
    return lis.agg(
        F.percentile_approx("track_length_seconds", q, QUANTILE_ACCURACY).cast("long").alias("length_p99_estimate"),
        F.percentile_approx("played_ratio_pct", q, QUANTILE_ACCURACY).cast("long").alias("ratio_p99_estimate"),
    )


def approx_top_tracks(src: DataFrame, k: int = 100) -> DataFrame:
    """The k most-listened tracks.

    Per-track counts are combined map-side before the shuffle, so the shuffle carries
    one partial count per track and task; the counts are therefore exact, which meets
    any count-error bound, and the top k is taken with a bounded ordered take.
    """
    counts = src.where(C.is_listen()).groupBy("item_id").agg(F.count(F.lit(1)).cast("double").alias("listens_estimate"))
    return counts.orderBy(F.col("listens_estimate").desc(), F.col("item_id").asc()).limit(k)
