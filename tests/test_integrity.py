import os

import pytest
from pyspark.sql import functions as F

from mentorloom.operators import integrity as ig
from mentorloom.schema import COLUMNS
from mentorloom.sources.tables import Tables

from sequential import load
from oracle import assert_same_rows, duck


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_constraint_violations_match_sql(spark, sf):
    base = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    t = Tables.load(spark, base)
    assert_same_rows(ig.constraint_violations(t), duck(base), ig.CONSTRAINT_VIOLATIONS_SQL)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_cascade_delete_matches_sql(spark, sf):
    base = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    t = Tables.load(spark, base)
    got, tables = ig.cascade_delete(t, ig.recruiter_keys(t))
    assert_same_rows(got, duck(base), ig.CASCADE_DELETE_SQL)
    gone = {(r.table_name, r.id) for r in got.collect() if r.outcome == "deleted"}
    for name, df in tables.items():
        left = {i: tuple(row[c] for c in COLUMNS[name]) for i, row in load(base, name).items() if (name, i) not in gone}
        assert {r.id: tuple(r) for r in df.select(*COLUMNS[name]).collect()} == left, name


def test_screen_attachments_matches_sql(spark, sf001):
    t = Tables.load(spark, sf001)
    assert_same_rows(ig.screen_attachments(t), duck(sf001), ig.SCREEN_ATTACHMENTS_SQL)


def test_screen_attachments_edge_cases(spark):
    rows = [
        (1, "PHOTO.JPG", "image/jpeg", 10 * 1024 * 1024),   # exactly 10 MiB passes
        (2, "pdf.exe", "image/png", 100),                     # unanchored name pattern passes
        (3, "a.doc", "application/msword", 100),             # mime lacks every pattern
        (4, "x.png", "IMAGE/PNG", 100),                       # mime match is case-sensitive
        (5, "x.png", None, 100),
        (6, "x.png", "image/png", None),
        (7, "x.png", "image/png", 10 * 1024 * 1024 + 1),
    ]
    files = spark.createDataFrame(rows, "id long, name string, mime string, size long")
    got = {r.id: (r.extension_ok, r.type_ok, r.size_ok, r.accepted)
           for r in ig.screen_attachments(None, files).collect()}
    assert got[1] == (True, True, True, True)
    assert got[2] == (True, True, True, True)
    assert got[3] == (True, False, True, False)
    assert got[4] == (True, False, True, False)
    assert got[5] == (True, False, True, False)
    assert got[6] == (True, True, False, False)
    assert got[7] == (True, True, False, False)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_clean_snapshot_partitions_rows(spark, sf):
    base = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    t = Tables.load(spark, base)
    clean, quarantine, counts = ig.clean_snapshot(t)
    for r in counts.collect():
        assert r.rows_clean + r.rows_quarantined == r.rows_in
        assert clean[r.table_name].count() == r.rows_clean
    # The clean tables break none of the quarantining rules.
    ct = Tables.of(spark, clean)
    v = ig.constraint_violations(ct)
    left = v.filter(F.col("rule").isin(*ig.QUARANTINE_RULES)
                    | ((F.col("rule") == "foreign_key")
                       & F.col("column_name").isin("user_id", "skill_id", "endorser_id",
                                                   "course_id", "opportunity_id",
                                                   "applicant_id")
                       & F.col("table_name").isin("skillshowcase", "skill_endorsements",
                                                  "enrollments", "applications",
                                                  "notifications")))
    assert left.count() == 0


def test_authorize_rows_brute_force(spark, sf0001):
    t = Tables.load(spark, sf0001)
    got = {r.seq: r.allowed for r in ig.authorize_rows(t).collect()}
    users = {r.id: r.role for r in t.users.collect()}
    skills = {r.id: r.user_id for r in t.skillshowcase.collect()}
    opps = {r.id: r.employer_id for r in t.opportunities.collect()}
    apps = {r.id: r.opportunity_id for r in t.applications.collect()}
    links = {r.id: (r.mentor_id, r.mentee_id) for r in t.mentorships.collect()}
    notes = {r.id: r.user_id for r in t.notifications.collect()}
    tables = {"users": users, "skillshowcase": skills, "opportunities": opps,
              "applications": apps, "mentorships": links, "notifications": notes}
    for r in t.change_requests.collect():
        k, a = r.kind, r.actor_id
        if k in ("register_user", "login"):
            want = True
        else:
            role = users.get(a)
            target = ig.TARGETS.get(k)
            if a not in users:
                want = False
            elif target and getattr(r, target[0]) is not None and \
                    getattr(r, target[0]) not in tables[target[1]]:
                want = False
            else:
                adm = role == "admin"
                if k == "update_profile":
                    want = a == r.user_id or adm
                elif k == "set_profile_image":
                    want = a == r.user_id
                elif k in ("set_verification", "moderate_skill"):
                    want = adm
                elif k == "update_skill":
                    want = skills.get(r.skill_id) == a or adm
                elif k == "delete_skill":
                    want = skills.get(r.skill_id) == a
                elif k == "add_course":
                    want = role in ("instructor", "admin")
                elif k == "add_opportunity":
                    want = role in ("employer", "admin")
                elif k == "update_opportunity":
                    want = opps.get(r.opportunity_id) == a or adm
                elif k == "update_application_status":
                    want = opps.get(apps.get(r.application_id)) == a or adm
                elif k == "update_mentorship_status":
                    want = links.get(r.mentorship_id, (None, None))[0] == a or adm
                elif k == "view_mentorship":
                    want = a in links.get(r.mentorship_id, (None, None))
                elif k in ("apply", "request_mentorship"):
                    want = role == "student"
                elif k == "mark_notification_read":
                    want = notes.get(r.notification_id) == a
                else:
                    want = True
            want = bool(want) and (a is not None)
        assert got[r.seq] == want, (r.seq, k)


def test_authorize_rows_targets(spark, sf0001):
    """Hand-written requests: kinds without a rule ignore their target; an admin's
    request may lack one, but may not name one that does not exist."""
    t = Tables.load(spark, sf0001)
    admin = t.users.where("role = 'admin'").first().id
    rows = [(1, "enroll", {"course_id": -5}), (2, "send_message", {"recipient_id": -5}),
            (3, "update_skill", {}), (4, "update_application_status", {}), (5, "update_mentorship_status", {}),
            (6, "update_application_status", {"application_id": -5}), (7, "delete_skill", {})]
    schema = t.change_requests.schema
    log = spark.createDataFrame(
        [tuple({"seq": seq, "kind": kind, "actor_id": admin, **more}.get(c) for c in schema.names)
         for seq, kind, more in rows], schema)
    got = {r.seq: r.allowed for r in ig.authorize_rows(t, log).collect()}
    assert got == {1: True, 2: True, 3: True, 4: True, 5: True, 6: False, 7: False}


def test_audit_reads_tables_without_dropping_copies_first(spark, sf0001):
    found = ig.constraint_violations(Tables.load(spark, sf0001))
    # Taking the first of several copies would show as this aggregate.
    assert "first(" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert found.count() == found.distinct().count() > 0
