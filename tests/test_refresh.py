"""The nightly refresh against a one-by-one replay of the log over the clean tables."""

import os

import pytest
import sequential
from test_changes import assert_tables

from mentorloom.operators import reports
from mentorloom.operators.refresh import nightly_refresh
from mentorloom.schema import PLATFORM_TABLES, SCHEMAS
from mentorloom.sources.tables import Tables


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_equals_replay_over_clean_tables(spark, scratch, sample):
    base, out = os.path.join(os.environ["TEST_DATA_DIR"], sample), scratch + "/night"
    counts = {r.table_name: r for r in nightly_refresh(Tables.load(spark, base), out, lowest_id=50_000).collect()}
    w = sequential.World(out + "/clean", base)
    before = {name: set(rows) for name, rows in w.tables().items()}
    export = sequential.World(base)
    w.base = {k: max(v, 49_999) for k, v in export.base.items()}
    outcomes, _ = sequential.run_all(w)

    new = Tables.load(spark, out + "/tables", copies_removed=True)
    assert_tables({n: new[n] for n in PLATFORM_TABLES}, w)
    for name, rows in w.tables().items():
        c = counts[name]
        assert (c.rows_before, c.rows_after) == (len(before[name]), len(rows))
        assert c.rows_after == c.rows_before + c.rows_added - c.rows_removed
        assert c.rows_added >= len(set(rows) - before[name])
    rejected = {(r.seq, r.reason) for r in spark.read.parquet(out + "/rejected.parquet").collect()}
    assert rejected == {(s, o[1]) for s, o in outcomes.items() if isinstance(o, tuple) and o[0] == "rejected"}
    next_ids = {r.table_name: r.next_id for r in spark.read.parquet(out + "/next_ids.parquet").collect()}
    assert all(next_ids[n] > max([0, *rows]) for n, rows in w.tables().items())
    totals = spark.read.parquet(out + "/reports/platform_totals.parquet").collect()
    assert totals == reports.platform_totals(new).collect()


def test_quarantine_lists_every_rule_a_row_breaks(spark, scratch):
    """A made-up message breaks three rules, of which one alone would not quarantine it."""
    frames = {n: spark.createDataFrame([], s) for n, s in SCHEMAS.items()}
    row = {"id": 7, "sender_id": 99, "subject": "x" * 256}
    fine = {"id": 8, "sender_id": 99, "message": "kept: a missing sender alone is no reason"}
    user = {"id": 1, "email": "a@b.test", "password_hash": "h" * 256, "first_name": "A", "last_name": "B", "role": "student"}
    for name, rows in (("messages", [row, fine]), ("users", [user]), ("skillshowcase", [{"id": 3, "user_id": 1, "title": "t", "category": "c"}])):
        frames[name] = spark.createDataFrame([{c: r.get(c) for c in SCHEMAS[name].names} for r in rows], SCHEMAS[name])
    nightly_refresh(Tables.of(spark, frames), scratch + "/one")
    got = {(r.table_name, r.id): r.rules for r in spark.read.parquet(scratch + "/one/quarantine.parquet").collect()}
    assert got == {("messages", 7): ["foreign_key:sender_id", "not_null:message", "too_long:subject"],
                   ("users", 1): ["too_long:password_hash"], ("skillshowcase", 3): ["parent_quarantined:user_id"]}
