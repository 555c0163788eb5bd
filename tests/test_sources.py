import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mentorloom.schema import RAW_TABLES, SCHEMAS
from mentorloom.sources import export
from mentorloom.sources.tables import SchemaMismatch, Tables, load_tables, write_tables

from oracle import rows_of_spark


def test_load_tables_counts(spark, sf001):
    got = {r.table_name: (r.rows_read, r.rows_kept) for r in load_tables(spark, sf001).collect()}
    assert set(got) == set(RAW_TABLES)
    for name in RAW_TABLES:
        t = pq.read_table(os.path.join(sf001, f"{name}.parquet"))
        key = "seq" if name == "change_requests" else "id"
        assert got[name] == (t.num_rows, len(set(t.column(key).to_pylist()))), name


def test_load_counts_match_sql(spark, sf001):
    from mentorloom.sources.tables import LOAD_TABLES_SQL

    from oracle import assert_same_rows, duck

    assert_same_rows(load_tables(spark, sf001), duck(sf001), LOAD_TABLES_SQL)


def test_schema_mismatch_fails(spark, scratch):
    # A users table whose id is stored as text, and one lacking a column.
    bad = os.path.join(scratch, "bad")
    os.makedirs(bad)
    pq.write_table(pa.table({"id": ["1"], "email": ["a@b"]}), os.path.join(bad, "users.parquet"))
    with pytest.raises(SchemaMismatch):
        Tables.load(spark, bad).users.count()


def test_written_tables_load_without_dedup(spark, sf0001, scratch):
    t = Tables.load(spark, sf0001)
    write_tables(t, scratch)
    clean = Tables.load(spark, scratch, copies_removed=True)
    for name in ("users", "messages", "change_requests"):
        assert sorted(rows_of_spark(clean[name])) == sorted(rows_of_spark(t[name]))
    plan = clean.courses.filter(F.col("is_active"))._jdf.queryExecution().executedPlan()
    assert "Exchange" not in plan.toString()
    assert "is_active" in plan.toString().split("PushedFilters")[1][:200]


@pytest.mark.parametrize("fmt", ["parquet", "json"])
def test_export_round_trip_keeps_types_and_nulls(spark, sf0001, scratch, fmt):
    t = Tables.load(spark, sf0001)
    for name in ("opportunities", "users", "enrollments"):
        path = os.path.join(scratch, f"{name}.{fmt}")
        export.export_results(t[name], path, fmt)
        back = export.read_back(spark, path, fmt, SCHEMAS[name])
        assert back.schema == t[name].schema
        assert sorted(rows_of_spark(back)) == sorted(rows_of_spark(t[name]))
    if fmt == "json":
        line = open([os.path.join(path, f) for f in sorted(os.listdir(path))
                     if f.endswith(".json")][0]).readline()
        assert "completed_at" in line  # NULL fields are written, not dropped


def test_whole_tables_shuffle_only_repeated_rows(spark, scratch):
    schema = SCHEMAS["messages"]
    rows = spark.range(300).select(*[
        F.col("id").cast(f.dataType).alias(f.name) if f.name in ("id", "message") else F.lit(None).cast(f.dataType).alias(f.name)
        for f in schema])
    # Made-up messages; those with the ids 0 to 9 came three times.
    few = rows.where("id < 10")
    rows.union(few).union(few).write.parquet(os.path.join(scratch, "messages.parquet"))
    whole = Tables.load(spark, scratch).whole("messages")
    assert sorted(r.id for r in whole.collect()) == list(range(300))
    assert whole.columns == schema.names
    plan = whole._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" not in plan and plan.count("BroadcastHashJoin") == 2
