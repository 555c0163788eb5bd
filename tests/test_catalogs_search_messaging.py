import os

import pytest

from mentorloom.operators import catalogs as c
from mentorloom.operators import messaging as m
from mentorloom.operators import search as s
from mentorloom.sources.tables import Tables

from oracle import assert_same_rows, duck

CASES = [
    ("user_profiles", lambda t: c.user_profiles(t), c.USER_PROFILES_SQL),
    ("users_by_email", lambda t: c.users_by_email(t), c.USERS_BY_EMAIL_SQL),
    ("user_directory", lambda t: c.user_directory(t), c.USER_DIRECTORY_SQL),
    ("user_skills", lambda t: c.user_skills(t), c.USER_SKILLS_SQL),
    ("browse_skills", lambda t: c.browse_skills(t, **c.BROWSE_SKILLS_PARAMS), c.BROWSE_SKILLS_SQL),
    ("browse_skills_totals",
     lambda t: c.browse_skills_totals(
         t, **{k: v for k, v in c.BROWSE_SKILLS_PARAMS.items() if k not in ("sort_by", "order")}),
     c.BROWSE_SKILLS_TOTALS_SQL),
    ("skill_endorsement_list", lambda t: c.skill_endorsement_list(t), c.SKILL_ENDORSEMENT_LIST_SQL),
    ("course_catalog", lambda t: c.course_catalog(t), c.COURSE_CATALOG_SQL),
    ("course_details", lambda t: c.course_details(t), c.COURSE_DETAILS_SQL),
    ("user_enrollments", lambda t: c.user_enrollments(t), c.USER_ENROLLMENTS_SQL),
    ("opportunity_board", lambda t: c.opportunity_board(t), c.OPPORTUNITY_BOARD_SQL),
    ("opportunity_applicants", lambda t: c.opportunity_applicants(t), c.OPPORTUNITY_APPLICANTS_SQL),
    ("user_applications", lambda t: c.user_applications(t), c.USER_APPLICATIONS_SQL),
    ("user_mentorships", lambda t: c.user_mentorships(t), c.USER_MENTORSHIPS_SQL),
    ("mentorship_details", lambda t: c.mentorship_details(t), c.MENTORSHIP_DETAILS_SQL),
    ("search_users", lambda t: s.search_users(t, "ka"), s.SEARCH_USERS_SQL),
    ("search_skills", lambda t: s.search_skills(t, "data"), s.SEARCH_SKILLS_SQL),
    ("search_courses", lambda t: s.search_courses(t, "cloud"), s.SEARCH_COURSES_SQL),
    ("search_opportunities", lambda t: s.search_opportunities(t, "Security"),
     s.SEARCH_OPPORTUNITIES_SQL),
    ("global_search", lambda t: s.global_search(t, "ka"), s.GLOBAL_SEARCH_SQL),
    ("search_suggestions", lambda t: s.search_suggestions(t, "da"), s.SEARCH_SUGGESTIONS_SQL),
    ("inbox", lambda t: m.inbox(t), m.INBOX_SQL),
    ("conversation_threads", lambda t: m.conversation_threads(t), m.CONVERSATION_THREADS_SQL),
    ("conversation_list", lambda t: m.conversation_list(t), m.CONVERSATION_LIST_SQL),
    ("notification_feed", lambda t: m.notification_feed(t), m.NOTIFICATION_FEED_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[x[0] for x in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, name, fn, sql, sf):
    base = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    t = Tables.load(spark, base)
    assert_same_rows(fn(t), duck(base), sql)


def test_complete_profiles_nest_the_flat_forms(spark, sf0001):
    from pyspark.sql import functions as F

    from mentorloom.operators import reports as r

    t = Tables.load(spark, sf0001)
    cp = c.complete_profiles(t)
    assert cp.count() == t.users.count()
    flat = cp.select("user_id", F.explode("skills").alias("s")).select("user_id", "s.id",
                                                                       "s.avg_rating")
    assert sorted(flat.collect()) == sorted(
        c.user_skills(t).filter(F.col("user_id").isin([x.id for x in t.users.collect()]))
        .select("user_id", "id", "avg_rating").collect())
    # Skills inside a profile are ordered by rating, then endorsement count, both descending.
    for row in cp.select("skills").collect():
        keys = [(s.avg_rating, s.endorsement_count) for s in row.skills]
        assert keys == sorted(keys, reverse=True)
    stats = cp.select("user_id", "courseStats.*")
    assert sorted(stats.collect()) == sorted(r.user_enrollment_stats(t).collect())
