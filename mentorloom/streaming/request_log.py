"""The request log applied as a stream, in micro-batches.

Requests may arrive in any order and more than once. Each micro-batch is stored
first; then the requests whose predecessors have all arrived are applied by the
whole-log job, in seq order, and the others wait. The tables in the source folder
are never rewritten: each step writes only the rows that its requests name, under
the last seq it applied, and the current tables are the source with the newest
version of those rows in place. A step that a stop interrupted is written again
under the same name, so a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentorloom.operators.changes import _lifetimes
from mentorloom.operators.request_log import apply_change_requests, merge_changes
from mentorloom.plans.lineage import cut_lineage
from mentorloom.schema import COLUMNS, PLATFORM_TABLES, SCHEMAS
from mentorloom.sources.tables import Tables
from mentorloom.streaming.sources import table_stream


def _stored(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return None
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def _applied_to(spark: SparkSession, out: str) -> int:
    """The last seq up to which everything is applied; 0 at the start."""
    steps = _stored(spark, f"{out}/steps", "upto long, requests long")
    return 0 if steps is None else steps.agg(F.max("upto")).first()[0] or 0


def _tables(spark: SparkSession, base: str, out: str, done: int, copies: bool = False) -> Tables:
    """The tables after all steps to ``done``, with removed rows and lifetimes; with
    ``copies``, re-delivered rows of the source are still in them."""
    source = Tables.load(spark, base)
    frames = {}
    for name in PLATFORM_TABLES:
        frames[name] = _lifetimes(source.delivered(name) if copies else source[name])
        changes = _stored(spark, f"{out}/changes/{name}")
        if changes is not None:
            row = F.struct(*COLUMNS[name], "_since", "_until")
            newest = changes.where(F.col("upto") <= done).groupBy("id").agg(F.max_by(row, "upto").alias("row"))
            frames[name] = merge_changes(frames[name], newest.select("row.*"))
    return Tables.of(spark, frames)


def _unbroken_to(waiting: DataFrame, done: int) -> int:
    """The last seq before the first that is missing after ``done``."""
    seqs = waiting.select("seq").union(waiting.sparkSession.range(1).select(F.lit(done).cast("long")))
    return seqs.join(waiting.select((F.col("seq") - 1).alias("seq")), "seq", "left_anti").agg(F.min("seq")).first()[0]


def apply_arrived(spark: SparkSession, base: str, out: str, complete: bool = False) -> None:
    """Apply the stored requests that are next in turn; with ``complete``, when no more
    will come, all of them, missing numbers or not."""
    done = _applied_to(spark, out)
    arrived = _stored(spark, f"{out}/arrived")
    if arrived is None:
        return
    waiting = arrived.select(*SCHEMAS["change_requests"].names).where(F.col("seq") > done).dropDuplicates(["seq"])
    upto = waiting.agg(F.max("seq")).first()[0] if complete else _unbroken_to(waiting, done)
    if upto is None or upto <= done:
        return
    log = cut_lineage(waiting.where(F.col("seq") <= upto))
    # Only the rows that requests name are written here; copies of those are dropped with them.
    result = apply_change_requests(_tables(spark, base, out, done, copies=True), log)
    for name, df in result.changed.items():
        df.write.mode("overwrite").parquet(f"{out}/changes/{name}/upto={upto}")
    result.outcomes.write.mode("overwrite").parquet(f"{out}/outcomes/upto={upto}")
    log.agg(F.count("*").alias("requests")).write.mode("overwrite").parquet(f"{out}/steps/upto={upto}")


def run_request_log_stream(spark: SparkSession, base: str, source: str, out: str,
                           checkpoint: str, files_per_batch: int | None = None):
    """Apply the request-log files under ``source`` to the tables in ``base``."""
    def store_and_apply(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/arrived/batch={batch_id}")
        apply_arrived(spark, base, out)

    return (
        table_stream(spark, "change_requests", source, files_per_batch).writeStream
        .foreachBatch(store_and_apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_tables(spark: SparkSession, base: str, out: str) -> dict[str, DataFrame]:
    """The tables as of the last step, without removed rows."""
    t = _tables(spark, base, out, _applied_to(spark, out))
    return {n: t[n].where("_until is null").select(*COLUMNS[n]) for n in PLATFORM_TABLES}


def read_outcomes(spark: SparkSession, out: str) -> DataFrame:
    """Outcomes of all applied requests."""
    return spark.read.schema("seq long, kind string, outcome string, reason string, upto long").parquet(f"{out}/outcomes").where(
        F.col("upto") <= _applied_to(spark, out)).drop("upto")
