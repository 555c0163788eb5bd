"""Streaming conversation list: every user's partners with the latest
message, its time and the unread count, kept current while messages arrive
(late, or more than once).

Repeated deliveries are dropped by id before aggregating (the dedupe state
holds one key per message, the only exact way to count distinct unread
messages without a bound on lateness). The aggregation per (user, partner)
is a streaming ``max`` / ``count_if`` / ``max_by`` whose state is one row per
conversation; a late message counts wherever its created_at ranks, because
``max_by`` compares (created_at, id) rather than arrival order.

Updated conversations are written per micro-batch under ``batch_id=N``;
names and roles of partners are attached when the list is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mentorloom.operators.messaging import conversation_summary, message_ends, with_partner_profile
from mentorloom.sources.tables import Tables
from mentorloom.streaming.sources import table_stream


def conversation_stream(stream: DataFrame) -> DataFrame:
    unique = stream.dropDuplicates(["id"])
    return conversation_summary(message_ends(unique))


def run_conversation_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                            files_per_batch: int | None = None):
    stream = table_stream(spark, "messages", source, files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite") \
            .parquet(f"{out}/batch_id={batch_id}")

    return (
        conversation_stream(stream).writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_conversations(t: Tables, out: str) -> DataFrame:
    """The current conversation list with partner profiles."""
    df = t.spark.read.parquet(out)
    w = Window.partitionBy("user_id", "other_user_id")
    latest = df.withColumn("_last", F.max("batch_id").over(w)).filter(
        F.col("batch_id") == F.col("_last")).drop("_last", "batch_id")
    return with_partner_profile(t, latest)
