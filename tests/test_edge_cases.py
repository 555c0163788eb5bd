import datetime as dt
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mentorloom.functions.expressions import like_term
from mentorloom.operators import catalogs, messaging, recommend, reports
from mentorloom.schema import SCHEMAS
from mentorloom.sources.tables import Tables

from oracle import _key, rows_of_spark

T0 = dt.datetime(2023, 5, 1, 12, 0)


def frame(spark, name, rows):
    """A small table with its declared schema; unspecified columns are NULL."""
    cols = SCHEMAS[name].fieldNames()
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, SCHEMAS[name])


def tables(spark, **named):
    frames = {n: frame(spark, n, named.get(n, [])) for n in SCHEMAS}
    return Tables.of(spark, frames)


def user(i, role="student", **kw):
    return dict(id=i, email=f"u{i}@x", password_hash="h", first_name="F", last_name=f"L{i}",
                role=role, created_at=T0, **kw)


def test_like_term_keeps_wildcards_and_drops_idle_escapes():
    assert like_term("a%b") == "%a%b%"
    assert like_term("a_b") == "%a_b%"
    assert like_term("a\\x") == "%ax%"
    assert like_term("a\\%") == "%a\\%%"
    assert like_term("ab\\") == "%ab%"


@pytest.mark.parametrize("page,limit,want", [
    ("2", "50", (2, 50)), ("0", "0", (1, 20)), ("-3", "500", (1, 100)),
    ("abc", "12abc", (1, 12)), (None, None, (1, 20)), ("3", "-5", (3, 1)),
])
def test_page_arguments_are_parsed_leniently(page, limit, want):
    assert catalogs.page_args(page, limit) == want


def test_joined_row_counts_and_plain_counts(spark):
    # Skill 1 has three endorsements, skill 2 none: joined rows 3 + 1.
    t = tables(
        spark,
        users=[user(1), user(2), user(3), user(4)],
        skillshowcase=[dict(id=1, user_id=1, title="a", category="C", created_at=T0),
                       dict(id=2, user_id=1, title="b", category="C", created_at=T0)],
        skill_endorsements=[dict(id=i, skill_id=1, endorser_id=i + 1, rating=r, created_at=T0)
                            for i, r in ((1, 5), (2, 4), (3, None))],
    )
    got = {r.user_id: r for r in reports.user_skill_stats(t).collect()}
    assert (got[1].skills_count, got[1].distinct_skills, got[1].avg_rating) == (4, 2, 4.5)
    assert (got[2].skills_count, got[2].distinct_skills, got[2].avg_rating) == (0, 0, 0.0)
    cat = reports.skill_category_stats(t).collect()[0]
    assert (cat.skill_count, cat.distinct_skills, cat.avg_rating) == (4, 2, 4.5)


def test_null_mentor_in_open_link_empties_that_users_mentor_list(spark):
    t = tables(
        spark,
        users=[user(1), user(2), user(3, "mentor"), user(4, "instructor")],
        skillshowcase=[dict(id=1, user_id=3, title="a", category="C", created_at=T0),
                       dict(id=2, user_id=4, title="b", category="D", created_at=T0)],
        mentorships=[dict(id=1, mentor_id=None, mentee_id=1, status="pending", created_at=T0),
                     dict(id=2, mentor_id=3, mentee_id=2, status="active", created_at=T0)],
    )
    got = {}
    for r in recommend.recommend_mentors(t).collect():
        got.setdefault(r.user_id, []).append(r.id)
    assert 1 not in got
    assert got[2] == [4]
    assert got[3] == [3, 4]


def test_message_to_oneself_counts_once(spark):
    t = tables(
        spark,
        users=[user(1), user(2)],
        messages=[dict(id=1, sender_id=1, recipient_id=1, message="note", is_read=False,
                       created_at=T0),
                  dict(id=2, sender_id=2, recipient_id=1, message="hi", is_read=None,
                       created_at=T0),
                  dict(id=3, sender_id=1, recipient_id=2, message="yo", is_read=False,
                       created_at=T0)],
    )
    got = {(r.user_id, r.other_user_id): (r.unread_count, r.last_message)
           for r in messaging.conversation_list(t).collect()}
    assert got[(1, 1)] == (1, "note")
    # NULL is_read is not unread; ties on time go to the higher id.
    assert got[(1, 2)] == (0, "yo")
    assert got[(2, 1)] == (1, "yo")


@settings(max_examples=5, deadline=None)
@given(limit=st.integers(min_value=1, max_value=40))
def test_pages_add_up_to_the_total(spark, limit):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    t = Tables.load(spark, base)
    args = dict(search="a", sort_by="title", order="asc")
    tot = catalogs.browse_skills_totals(t, search="a", limit=limit).collect()[0]
    seen = []
    for page in range(1, tot.pages + 1):
        seen += [r.id for r in catalogs.browse_skills(t, page=page, limit=limit, **args)
                 .select("id").collect()]
    assert len(seen) == len(set(seen)) == tot.total


@pytest.mark.parametrize("fn", [reports.course_analytics, messaging.conversation_list,
                                recommend.recommend_courses])
def test_repartitioning_changes_no_result(spark, sf0001, fn):
    t = Tables.load(spark, sf0001)
    shuffled = Tables.of(spark, {n: t[n].repartition(7, F.rand(seed=3)) for n in SCHEMAS})
    assert sorted(rows_of_spark(fn(shuffled)), key=_key) == sorted(rows_of_spark(fn(t)), key=_key)


def test_trend_cutoff_is_inclusive_and_month_windows(spark):
    at_cut = dt.datetime(2023, 2, 1, 0, 0, 0)
    just_before = dt.datetime(2023, 1, 31, 23, 59, 59, 999999)
    late = dt.datetime(2023, 12, 15, 8, 30)
    t = tables(
        spark,
        users=[dict(user(1), created_at=at_cut), dict(user(2), created_at=just_before),
               dict(user(3, "mentor"), created_at=late)],
        skillshowcase=[dict(id=1, user_id=1, title="a", category="C", created_at=at_cut),
                       dict(id=2, user_id=1, title="b", category="C", created_at=late),
                       dict(id=3, user_id=1, title="c", category="C", created_at=just_before)],
    )
    growth = {(r.month, r.role): r.new_users for r in reports.user_growth(t).collect()}
    assert growth == {(dt.datetime(2023, 2, 1), "student"): 1,
                      (dt.datetime(2023, 12, 1), "mentor"): 1}
    year = {(r.category, r.month): r.skill_count for r in reports.skill_trend(t).collect()}
    assert year == {("C", dt.datetime(2023, 2, 1)): 1, ("C", dt.datetime(2023, 12, 1)): 1}
    quarter = reports.skill_trend(t, timeframe="3 months").collect()
    assert [(r.month, r.skill_count) for r in quarter] == [(dt.datetime(2023, 12, 1), 1)]


def test_search_terms_keep_like_wildcards(spark):
    t = tables(spark, users=[dict(user(1), first_name="Abc"), dict(user(2), first_name="axc"),
                             dict(user(3), first_name="a%c"), dict(user(4), first_name="zz")])
    from mentorloom.operators import search

    assert [r.id for r in search.search_users(t, "a_c").collect()] == [1, 2, 3]
    assert [r.id for r in search.search_users(t, "a%c").collect()] == [1, 2, 3]
    assert [r.id for r in search.search_users(t, "").collect()] == []
    assert search.search_suggestions(t, "a").count() == 0


def test_browse_puts_null_sort_keys_first_when_descending(spark):
    t = tables(
        spark,
        users=[user(1)],
        skillshowcase=[dict(id=i, user_id=1, title=f"t{i}", category="C", skill_level=lvl,
                            created_at=T0) for i, lvl in ((1, "beginner"), (2, None),
                                                          (3, "advanced"))],
    )
    desc = [r.id for r in catalogs.browse_skills(t, sort_by="skill_level", order="desc")
            .collect()]
    asc = [r.id for r in catalogs.browse_skills(t, sort_by="skill_level", order="ASC")
           .collect()]
    assert desc == [2, 1, 3]
    assert asc == [3, 1, 2]
    junk = [r.id for r in catalogs.browse_skills(t, sort_by="nonsense", order="sideways")
            .collect()]
    assert junk == [3, 2, 1]
