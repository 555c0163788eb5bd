"""Cutting lineage between long chains of stages.

Materialized frames go to the shared folder the cluster names in
``spark.checkpoint.dir``, so a lost executor costs a re-read rather than a
recomputation of the whole chain: through a reliable ``checkpoint()``, or as
Parquet where later stages read few of the columns or rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from mentorloom.plans.scratch import job_folder


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the cluster's checkpoint folder and return a frame reading it."""
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        sc.setCheckpointDir(folder)
    return df.checkpoint(eager=True)


def store_step(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet in a fresh folder and return a frame reading it. Readers
    scan only the columns they use, in tasks by size however many frames ``df`` united,
    and joins know how small it is."""
    path = job_folder(df.sparkSession, "steps")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
