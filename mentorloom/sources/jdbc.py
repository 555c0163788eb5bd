"""Bulk read of the platform tables from the relational store over JDBC.

Each table is split into ``partitions`` ranges of ``id`` between its min and
max, read by that many parallel connections, and cast to the declared schema
(a missing column fails, as for the Parquet loader).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentorloom.schema import PLATFORM_TABLES, SCHEMAS


def id_bounds(spark: SparkSession, url: str, table: str, properties: dict) -> tuple[int, int]:
    q = f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, q, properties=properties).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def load_jdbc_table(spark: SparkSession, url: str, table: str, partitions: int,
                    properties: dict | None = None) -> DataFrame:
    props = dict(properties or {})
    lo, hi = id_bounds(spark, url, table, props)
    df = spark.read.jdbc(url, table, column="id", lowerBound=lo, upperBound=hi + 1,
                         numPartitions=max(1, partitions), properties=props)
    cols = {c.lower(): c for c in df.columns}
    missing = [f.name for f in SCHEMAS[table].fields if f.name.lower() not in cols]
    if missing:
        raise ValueError(f"{table}: missing columns {missing}")
    return df.select(*[F.col(cols[f.name.lower()]).cast(f.dataType).alias(f.name)
                       for f in SCHEMAS[table].fields])


def load_jdbc(spark: SparkSession, url: str, partitions: int,
              properties: dict | None = None, tables=PLATFORM_TABLES) -> dict[str, DataFrame]:
    """Typed frames of the platform tables read in parallel ranges of id."""
    return {t: load_jdbc_table(spark, url, t, partitions, properties) for t in tables}
