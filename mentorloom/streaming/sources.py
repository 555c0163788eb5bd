"""File-stream sources over the table folders."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from mentorloom.schema import SCHEMAS


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def table_stream(spark: SparkSession, name: str, path: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of one table. ``path`` is a folder of files
    (new files are picked up as they land) or a single file, which is read
    from its folder through a file-name filter."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, fname = posixpath.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", fname).parquet(folder)
