import os

import pytest

from mentorloom.operators import changes as ch
from mentorloom.schema import COLUMNS
from mentorloom.sources.tables import Tables

import sequential

KINDS = [
    ("register_user", ch.register_users), ("update_profile", ch.update_profiles),
    ("set_profile_image", ch.set_profile_images), ("set_verification", ch.set_verification),
    ("add_skill", ch.add_skills), ("update_skill", ch.update_skills),
    ("delete_skill", ch.delete_skills), ("moderate_skill", ch.moderate_skills),
    ("add_endorsement", ch.add_endorsements), ("add_course", ch.add_courses),
    ("enroll", ch.add_enrollments), ("update_progress", ch.update_progress),
    ("add_opportunity", ch.add_opportunities), ("update_opportunity", ch.update_opportunities),
    ("apply", ch.add_applications), ("update_application_status", ch.update_application_status),
    ("request_mentorship", ch.request_mentorships),
    ("update_mentorship_status", ch.update_mentorship_status),
    ("send_message", ch.send_messages), ("mark_conversation_read", ch.mark_conversations_read),
    ("mark_notification_read", ch.mark_notifications_read),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def world(request, spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return base, Tables.load(spark, base)


def assert_tables(got, world):
    """Every column of every row equals the replay's."""
    for name, df in got.items():
        columns = COLUMNS[name]
        want = {i: tuple(row[c] for c in columns) for i, row in world.tables()[name].items()}
        rows = df.select(*columns).collect()
        assert len(rows) == len(want), name
        wrong = [(tuple(r), want.get(r.id)) for r in rows if tuple(r) != want.get(r.id)]
        assert not wrong, (name, len(wrong), wrong[:2])


@pytest.mark.parametrize("kind,fn", KINDS, ids=[k for k, _ in KINDS])
def test_batch_equals_one_at_a_time(world, kind, fn):
    base, t = world
    w = sequential.World(base)
    want, want_notes = sequential.run(w, kind)
    res = fn(t)
    rows = res.outcomes.collect()
    if kind.startswith("mark_"):
        got = {r[0]: r[1] for r in rows}
    else:
        got = {r.seq: (r.outcome, r.reason) for r in rows}
    assert len(rows) == len(got)
    assert got == want
    if res.notices is not None:
        notes = {r.seq: (r.user_id, r.message) for r in res.notices.collect()}
        assert notes == want_notes
        for r in w.requests(kind):
            if r["seq"] in want_notes:
                row = sequential.note_row(r, kind, *want_notes[r["seq"]], w.base["notes"])
                w.notes[row["id"]] = row
    assert_tables(res.tables, w)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_whole_log_equals_one_at_a_time(spark, sf):
    from mentorloom.operators.request_log import apply_change_requests

    base = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    w = sequential.World(base)
    want, want_notes = sequential.run_all(w)
    kinds = {r["seq"]: r["kind"] for r in w.log}
    want = {s: (("applied", None) if kinds[s].startswith("mark_") else v) for s, v in want.items()}
    res = apply_change_requests(Tables.load(spark, base))
    got = {r.seq: (r.outcome, r.reason) for r in res.outcomes.collect()}
    assert set(got) == set(kinds)
    diff = {s: (kinds[s], got[s], want[s]) for s in want if got[s] != want[s]}
    assert diff == {}
    notes = {r.seq: (r.user_id, r.message) for r in res.notices.collect()}
    assert notes == want_notes
    assert_tables(res.tables, w)


def test_stored_steps_are_read_in_tasks_by_size(spark):
    from functools import reduce

    from mentorloom.plans.lineage import store_step

    parts = reduce(lambda a, b: a.union(b), [spark.range(i, i + 1, numPartitions=1) for i in range(200)])
    stored = store_step(parts)
    assert sorted(r.id for r in stored.collect()) == list(range(200))
    assert stored.rdd.getNumPartitions() < 100
