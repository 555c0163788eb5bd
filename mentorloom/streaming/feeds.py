"""Streaming notification feed: each user's 50 newest notifications, kept
current while notifications arrive (late, or more than once).

Each micro-batch is first cut to the newest rows of every user, before any
shuffle, so a user who gets a third of all notices costs no more than others.
Those rows then compete with the users' current feeds. A late row enters
wherever its created_at ranks, and a repeated row is recognised by id: a row
that once fell out of the feed can never re-enter, as only newer rows displace it.

The feeds of the users that a batch touched are written under ``batch_id=N``
(overwritten on replay, so a restarted query is idempotent) and the current feed
is, per user, the rows of the latest batch that touched that user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mentorloom.schema import COLUMNS
from mentorloom.streaming.sources import table_stream

FEED_SIZE = 50
_COLS = COLUMNS["notifications"]


def newest(rows: DataFrame, k: int = FEED_SIZE) -> DataFrame:
    """The ``k`` newest rows of every user; later ids first among equal times."""
    order = Window.partitionBy("user_id").orderBy(F.desc_nulls_last("created_at"), F.desc("id"))
    return rows.where("user_id is not null").dropDuplicates(["id"]).withColumn("_rank", F.row_number().over(order)).where(
        F.col("_rank") <= k).drop("_rank")


def _latest(written: DataFrame) -> DataFrame:
    last = written.groupBy("user_id").agg(F.max("batch_id").alias("batch_id"))
    return written.join(last, ["user_id", "batch_id"], "left_semi").select(*_COLS)


def _batch_writer(out: str, k: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = newest(batch.select(*_COLS), k)
        if batch_id:
            # A batch may have been empty, so the folder's schema is given.
            written = spark.read.schema(batch.select(*_COLS).schema.add("batch_id", "long")).parquet(out).where(F.col("batch_id") < batch_id)
            touched = written.join(fresh.select("user_id").distinct(), "user_id", "left_semi")
            fresh = newest(fresh.unionByName(_latest(touched)), k)
        fresh.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
    return write


def run_feed_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                    k: int = FEED_SIZE, files_per_batch: int | None = None):
    """Start the feed over the Parquet files under ``source``; returns the query."""
    return (
        table_stream(spark, "notifications", source, files_per_batch).writeStream
        .foreachBatch(_batch_writer(out, k))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_feed(spark: SparkSession, out: str) -> DataFrame:
    """The current feed: per user, the rows of the latest batch that touched it."""
    return _latest(spark.read.parquet(out))
