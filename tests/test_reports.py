import os

import pytest

from mentorloom.operators import reports as r
from mentorloom.sources.tables import Tables

from oracle import assert_same_rows, duck

CASES = [
    (r.course_analytics, r.COURSE_ANALYTICS_SQL),
    (r.opportunity_stats, r.OPPORTUNITY_STATS_SQL),
    (r.skill_category_stats, r.SKILL_CATEGORY_STATS_SQL),
    (r.popular_skill_categories, r.POPULAR_SKILL_CATEGORIES_SQL),
    (r.skill_trend, r.SKILL_TREND_SQL),
    (r.user_growth, r.USER_GROWTH_SQL),
    (r.platform_totals, r.PLATFORM_TOTALS_SQL),
    (r.user_skill_stats, r.USER_SKILL_STATS_SQL),
    (r.user_enrollment_stats, r.USER_ENROLLMENT_STATS_SQL),
    (r.user_application_stats, r.USER_APPLICATION_STATS_SQL),
    (r.user_mentorship_stats, r.USER_MENTORSHIP_STATS_SQL),
    (r.available_mentors, r.AVAILABLE_MENTORS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_report_matches_sql(spark, fn, sql, sf):
    base = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    t = Tables.load(spark, base)
    assert_same_rows(fn(t), duck(base), sql)


def test_dashboard_parts_agree(spark, sf001):
    t = Tables.load(spark, sf001)
    d = r.user_dashboard(t).selectExpr(
        "user_id", "skills.skills_count", "skills.avg_rating",
        "enrollments.total_enrollments", "enrollments.completed_courses",
        "enrollments.avg_progress", "applications.total_applications",
        "applications.accepted_applications",
    )
    sql = f"""
    SELECT s.user_id, s.skills_count, s.avg_rating, e.total_enrollments, e.completed_courses,
           e.avg_progress, a.total_applications, a.accepted_applications
    FROM ({r.USER_SKILL_STATS_SQL}) s JOIN ({r.USER_ENROLLMENT_STATS_SQL}) e USING (user_id)
         JOIN ({r.USER_APPLICATION_STATS_SQL}) a USING (user_id)
    """
    assert_same_rows(d, duck(sf001), sql)


def test_rounding_is_exact_half_away(spark):

    from mentorloom.functions.expressions import round_ratio

    rows = [(2300, 160, 14.38), (23, 160, 0.14), (201, 200, 1.01), (1, 8, 0.13), (-1, 8, -0.13), (0, 5, 0.0),
            (5, 0, None), (2, 3, 0.67), (1, 200, 0.01), (1, 201, 0.0)]
    df = spark.createDataFrame(rows, "n long, d long, want double")
    got = df.select(round_ratio("n", "d").alias("g"), "want").collect()
    for g, w in [(x.g, x.want) for x in got]:
        assert g == w
