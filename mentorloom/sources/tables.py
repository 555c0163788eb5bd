"""Typed scans of the platform tables.

``Tables`` is a lazy bundle: each table is read with its declared schema on
first use, checked against the schema stored in the files, and reduced to one
copy of every re-delivered row (copies share their id, or their seq for the
request log, and are identical, so keeping any one is exact).
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mentorloom.plans.lineage import store_step
from mentorloom.schema import RAW_TABLES, ROW_KEY, SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def check_schema(spark: SparkSession, name: str, path: str) -> None:
    """Fail unless every declared column is stored with exactly its declared type."""
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    problems = []
    for field in SCHEMAS[name].fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()},"
                f" declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name} at {path}: " + "; ".join(problems))


def read_raw(spark: SparkSession, base: str, name: str, validate: bool = True) -> DataFrame:
    """All rows of one table as delivered, read by its declared schema."""
    path = table_path(base, name)
    if validate:
        check_schema(spark, name, path)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def keep_one_copy(df: DataFrame, name: str) -> DataFrame:
    """One row per delivery key. Map-side partial aggregation collapses copies
    before the shuffle, so a row delivered many times costs no skew."""
    return df.dropDuplicates([ROW_KEY[name]])


class Tables:
    """The platform tables, deduplicated, read lazily from one folder.

    Frames can also be supplied directly (``Tables.of``), e.g. the output
    of a bulk change or an in-memory test table; those are used as given.
    """

    def __init__(self, spark: SparkSession, base: str | None = None, frames: dict | None = None,
                 validate: bool = True, copies_removed: bool = False):
        self.spark = spark
        self.base = base
        self.validate = validate
        self.copies_removed = copies_removed
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._given = set(self._frames)
        #: Highest id used per table, where the rows at hand do not tell it.
        self.highest_ids: dict[str, int] = {}

    @classmethod
    def load(cls, spark: SparkSession, base: str, validate: bool = True,
             copies_removed: bool = False) -> Tables:
        """Tables read from ``base``. With ``copies_removed`` (a folder written by
        ``write_tables``) no deduplication shuffle runs, and filters on any
        column reach the Parquet scan."""
        return cls(spark, base=base, validate=validate, copies_removed=copies_removed)

    @classmethod
    def of(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> Tables:
        return cls(spark, frames=frames)

    def raw(self, name: str) -> DataFrame:
        if self.base is None:
            raise KeyError(f"no folder to read {name} from")
        return read_raw(self.spark, self.base, name, self.validate)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            raw = self.raw(name)
            self._frames[name] = raw if self.copies_removed else keep_one_copy(raw, name)
        return self._frames[name]

    def where(self, name: str, condition: Column) -> DataFrame:
        """The rows of one table that meet ``condition``, one copy of each.

        Copies are identical, so the condition may come first: it then reaches
        the Parquet scan, and only the rows it keeps are shuffled to drop copies."""
        if name in self._given or self.copies_removed:
            return self[name].filter(condition)
        return keep_one_copy(self.raw(name).filter(condition), name)

    def delivered(self, name: str) -> DataFrame:
        """The rows of one table as they came, re-delivered copies included: for work
        that copies cannot change, such as taking distinct values."""
        return self[name] if name in self._given or self.copies_removed else self.raw(name)

    def whole(self, name: str) -> DataFrame:
        """One copy of every row, for jobs that write whole tables: the keys delivered
        more than once are found first, and only their rows are shuffled."""
        if name in self._given or self.copies_removed:
            return self[name]
        raw, key = self.raw(name), F.col(ROW_KEY[name])
        again = store_step(raw.groupBy(key.alias("_again")).count().where("count > 1").select("_again"))
        same = key.eqNullSafe(F.col("_again"))
        return raw.join(again, same, "left_anti").unionByName(keep_one_copy(raw.join(again, same, "left_semi"), name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_TABLES:
            raise AttributeError(name)
        return self[name]

    def replace(self, **frames: DataFrame) -> Tables:
        """A new bundle with some tables swapped for new frames."""
        merged = {n: self[n] for n in self._loaded_or_known()}
        merged.update(frames)
        return Tables(self.spark, base=self.base, frames=merged, validate=self.validate,
                      copies_removed=self.copies_removed)

    def _loaded_or_known(self) -> Iterable[str]:
        return list(self._frames)


def load_tables(spark: SparkSession, base: str, names: Iterable[str] = RAW_TABLES) -> DataFrame:
    """Per-table counts of a validated load: rows as delivered and rows kept.

    Every table's schema is checked first (a mismatch raises before any data
    is read). The counts come from one aggregate per table; counting distinct
    keys uses partial aggregation, so repeated keys collapse map-side.
    """
    parts = []
    for name in names:
        raw = read_raw(spark, base, name)
        key = ROW_KEY[name]
        parts.append(
            raw.agg(
                F.count(F.lit(1)).alias("rows_read"),
                F.count_distinct(F.col(key)).alias("rows_kept"),
            ).select(F.lit(name).alias("table_name"), "rows_read", "rows_kept")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_tables(tables: Tables, out: str, names: Iterable[str] = RAW_TABLES,
                 mode: str = "overwrite") -> None:
    """Write the deduplicated tables, one Parquet dataset each, for later jobs."""
    for name in names:
        tables.whole(name).write.mode(mode).parquet(table_path(out, name))


# Plain SQL for the load counts: rows as delivered and distinct delivery keys.
LOAD_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, "
    f"CAST(count(DISTINCT {ROW_KEY[name]}) AS BIGINT) AS rows_kept FROM {name}"
    for name in RAW_TABLES
)
