"""Sinks: write any report or table as a dataset.

Parquet keeps every type as is; line-delimited JSON is written with
``ignoreNullFields=false`` so NULL columns stay present in every record;
a database table is written through Spark's JDBC writer in parallel, one
connection per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

FORMATS = ("parquet", "json", "jdbc")

# Timestamps keep their microseconds in JSON (the default keeps milliseconds).
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def export_results(df: DataFrame, path: str, format: str = "parquet", mode: str = "overwrite",
                   jdbc_table: str | None = None, properties: dict | None = None) -> None:
    """Write ``df`` to ``path`` as Parquet, JSON lines, or (``format='jdbc'``,
    ``path`` a JDBC URL) into ``jdbc_table``."""
    if format == "parquet":
        df.write.mode(mode).parquet(path)
    elif format == "json":
        df.write.mode(mode).options(**JSON_OPTIONS).json(path)
    elif format == "jdbc":
        if not jdbc_table:
            raise ValueError("jdbc_table is required for format='jdbc'")
        df.write.mode(mode).jdbc(path, jdbc_table, properties=properties or {})
    else:
        raise ValueError(f"unknown format {format!r}; expected one of {FORMATS}")


def read_back(spark: SparkSession, path: str, format: str, schema: StructType) -> DataFrame:
    """Read an exported dataset with the schema it was written with."""
    if format == "json":
        return spark.read.schema(schema).options(**JSON_OPTIONS).json(path)
    return spark.read.schema(schema).parquet(path)
