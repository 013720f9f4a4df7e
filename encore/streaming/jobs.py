"""Streaming ingestion of the raw log into a delivery store.

Each micro-batch is registered in the store under its batch id inside `foreachBatch`.
The checkpoint records which input files were read, and a replayed batch carries the
same id, so it replaces its own delivery instead of adding rows twice: a stop and
restart loses nothing and counts nothing twice. A batch recomputes the days it touches
from every delivered row of those days, so a late row counts in the bin and day of its
own timestamp, and a bin that grows past 100 events leaves the clean layer even if its
rows were part of an earlier result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.config import DEFAULT, Settings
from encore.plans.deliveries import DeliveryStore
from encore.sources.sinks import is_folder


def ingest(
    spark: SparkSession,
    source: str,
    store_root: str,
    files_per_batch: int = 1_000,
    s: Settings = DEFAULT,
    keep_state: bool = False,
    keep_daily: bool = False,
) -> DeliveryStore:
    """Read `source` (a folder of Parquet files, or one file) as a stream until it is drained.

    Every micro-batch takes up to `files_per_batch` files and refreshes the layers of the days
    it touches, with `keep_state` also the state histories of the pairs it touches, and with
    `keep_daily` the daily mart.
    """
    store = DeliveryStore(spark, store_root, s)
    reader = spark.readStream.schema(spark.read.parquet(source).schema).option("maxFilesPerTrigger", files_per_batch)
    if not is_folder(spark, source):
        # A stream watches folders, so a single file is named by a filter on its own.
        source, _, name = source.rpartition("/")
        reader = reader.option("pathGlobFilter", name)
    stream = reader.parquet(source)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        store.add(batch, f"batch-{batch_id:012d}")
        if keep_state:
            store.refresh_state()
        if keep_daily:
            store.refresh_daily_metrics()

    query = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", f"{store.root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return store


def stream_clean_events(spark: SparkSession, source: str, store_root: str, s: Settings = DEFAULT) -> DataFrame:
    """The clean layer after the stream is drained, published as one table."""
    return ingest(spark, source, store_root, s=s).refresh_clean()


def stream_daily_metrics(spark: SparkSession, source: str, store_root: str, s: Settings = DEFAULT) -> DataFrame:
    """The daily mart; each batch rewrites only the days it touched."""
    return ingest(spark, source, store_root, s=s, keep_daily=True).refresh_daily_metrics()


def stream_latest_state(spark: SparkSession, source: str, store_root: str, s: Settings = DEFAULT) -> DataFrame:
    """The latest like and dislike state, upserted after every batch."""
    return ingest(spark, source, store_root, s=s, keep_state=True).refresh_state()


def stream_bot_bins(spark: SparkSession, source: str, store_root: str, s: Settings = DEFAULT) -> DataFrame:
    return ingest(spark, source, store_root, s=s).refresh_bot_bins()
