"""Aggregate reports: course, opening and skill analytics, platform totals,
per-user statistics and the mentor directory.

Each report aggregates child tables per parent key first (see
``mentorloom.functions.aggregates``) and only then joins, so no join
multiplies rows and every shuffle carries at most one row per key and map
task. The "joined-row" counts that the platform historically reported
(Σ max(1, n) over a parent's children) are reproduced by arithmetic on
those per-key counts, next to plain counts that do not inflate.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentorloom.functions.aggregates import (
    application_stats,
    enrollment_stats,
    skill_totals,
)
from mentorloom.functions.expressions import (
    mean,
    month_start,
    months_before,
    round_ratio,
    ts_ntz,
)
from mentorloom.sources.tables import Tables

AS_OF = _dt.datetime(2024, 2, 1)

# Roles that may take mentees.
MENTOR_ROLES = ("mentor", "instructor", "employer")


def course_analytics(t: Tables) -> DataFrame:
    """Enrollment figures per (category, difficulty_level), inactive courses included."""
    stats = enrollment_stats(t.enrollments)
    c = t.courses.select("id", "category", "difficulty_level")
    joined = c.join(stats, c["id"] == stats["course_id"], "left")
    g = joined.groupBy("category", "difficulty_level").agg(
        F.coalesce(F.sum("enrolled"), F.lit(0)).alias("total_enrollments"),
        F.coalesce(F.sum("completions"), F.lit(0)).alias("completions"),
        F.sum("progress_sum").alias("progress_sum"),
        F.coalesce(F.sum("progress_n"), F.lit(0)).alias("progress_n"),
    )
    return g.select(
        "category",
        "difficulty_level",
        F.col("total_enrollments").cast("long").alias("total_enrollments"),
        F.col("completions").cast("long").alias("completions"),
        F.when(F.col("total_enrollments") > 0, round_ratio("progress_sum", "progress_n"))
        .alias("avg_progress"),
        F.when(
            F.col("total_enrollments") > 0,
            round_ratio(F.col("completions") * 100, F.col("total_enrollments")),
        ).alias("completion_rate"),
    ).orderBy(F.desc("total_enrollments"), "category", "difficulty_level")


COURSE_ANALYTICS_SQL = """
WITH c AS (SELECT DISTINCT * FROM courses),
     e AS (SELECT DISTINCT * FROM enrollments),
     j AS (SELECT c.category, c.difficulty_level, e.id AS eid, e.completed, e.progress_percentage
           FROM c LEFT JOIN e ON e.course_id = c.id),
     g AS (SELECT category, difficulty_level,
                  CAST(count(eid) AS BIGINT) AS total_enrollments,
                  CAST(count(eid) FILTER (WHERE completed) AS BIGINT) AS completions,
                  CAST(sum(progress_percentage) AS BIGINT) AS ps,
                  CAST(count(progress_percentage) AS BIGINT) AS pn
           FROM j GROUP BY category, difficulty_level)
SELECT category, difficulty_level, total_enrollments, completions,
       CASE WHEN total_enrollments = 0 OR pn = 0 THEN NULL
            ELSE sign(ps) * ((200 * abs(ps) + pn) // (2 * pn)) / 100.0 END AS avg_progress,
       CASE WHEN total_enrollments = 0 THEN NULL
            ELSE ((200 * completions * 100 + total_enrollments) // (2 * total_enrollments)) / 100.0
       END AS completion_rate
FROM g
"""


def opportunity_stats(t: Tables) -> DataFrame:
    """Application volume per opening type over active openings.

    total_opportunities and active_opportunities keep the historical
    joined-row counts (Σ max(1, a) and Σ a); distinct_opportunities and
    mean_applications are the plain figures.
    """
    stats = application_stats(t.applications)
    o = t.where("opportunities", F.col("is_active")).select("id", "type")
    j = o.join(stats, o["id"] == stats["opportunity_id"], "left").select(
        "type",
        F.coalesce("applied", F.lit(0)).alias("a"),
        F.coalesce("accepted", F.lit(0)).alias("acc"),
    )
    g = j.groupBy("type").agg(
        F.sum(F.greatest(F.col("a"), F.lit(1))).cast("long").alias("total_opportunities"),
        F.sum("a").cast("long").alias("active_opportunities"),
        F.sum("acc").cast("long").alias("accepted_applications"),
        F.count(F.lit(1)).alias("distinct_opportunities"),
    )
    return g.select(
        "type",
        "total_opportunities",
        "active_opportunities",
        round_ratio("active_opportunities", "total_opportunities").alias(
            "applications_per_opportunity"
        ),
        "accepted_applications",
        "distinct_opportunities",
        mean("active_opportunities", "distinct_opportunities").alias("mean_applications"),
    ).orderBy("type")


OPPORTUNITY_STATS_SQL = """
WITH o AS (SELECT DISTINCT * FROM opportunities),
     a AS (SELECT DISTINCT * FROM applications),
     per AS (SELECT o.id, o.type, count(a.id) AS n,
                    count(a.id) FILTER (WHERE a.status = 'accepted') AS acc
             FROM o LEFT JOIN a ON a.opportunity_id = o.id
             WHERE o.is_active GROUP BY o.id, o.type),
     g AS (SELECT type, CAST(sum(greatest(n, 1)) AS BIGINT) AS total_opportunities,
                  CAST(sum(n) AS BIGINT) AS active_opportunities,
                  CAST(sum(acc) AS BIGINT) AS accepted_applications,
                  CAST(count(*) AS BIGINT) AS distinct_opportunities
           FROM per GROUP BY type)
SELECT type, total_opportunities, active_opportunities,
       ((200 * active_opportunities + total_opportunities) // (2 * total_opportunities)) / 100.0
         AS applications_per_opportunity,
       accepted_applications, distinct_opportunities,
       active_opportunities / distinct_opportunities AS mean_applications
FROM g
"""


def skill_category_stats(t: Tables) -> DataFrame:
    """Per category: joined-row skill count, distinct skills, endorsement-weighted mean rating."""
    s = skill_totals(t.skillshowcase.select("id", "category"), t.skill_endorsements)
    g = s.groupBy("category").agg(
        F.sum(F.greatest(F.col("endorsements"), F.lit(1))).cast("long").alias("skill_count"),
        F.count(F.lit(1)).alias("distinct_skills"),
        F.sum("rating_sum").alias("rs"),
        F.sum("rated").alias("rn"),
    )
    return g.select(
        "category",
        "skill_count",
        "distinct_skills",
        F.coalesce(mean("rs", "rn"), F.lit(0.0)).alias("avg_rating"),
    ).orderBy(F.desc("skill_count"), "category")


SKILL_CATEGORY_STATS_SQL = """
WITH s AS (SELECT DISTINCT * FROM skillshowcase),
     e AS (SELECT DISTINCT * FROM skill_endorsements),
     per AS (SELECT s.id, s.category, count(e.id) AS n, sum(e.rating) AS rs, count(e.rating) AS rn
             FROM s LEFT JOIN e ON e.skill_id = s.id GROUP BY s.id, s.category)
SELECT category, CAST(sum(greatest(n, 1)) AS BIGINT) AS skill_count,
       CAST(count(*) AS BIGINT) AS distinct_skills,
       coalesce(CAST(sum(rs) AS DOUBLE) / nullif(sum(rn), 0), 0.0) AS avg_rating
FROM per GROUP BY category
"""


def popular_skill_categories(t: Tables, k: int = 10) -> DataFrame:
    """Top-k categories by number of skills, with the mean of per-skill mean ratings."""
    s = skill_totals(t.skillshowcase.select("id", "category"), t.skill_endorsements)
    per_skill = s.select(
        "category", F.coalesce(mean("rating_sum", "rated"), F.lit(0.0)).alias("skill_mean")
    )
    g = per_skill.groupBy("category").agg(
        F.count(F.lit(1)).alias("count"), F.avg("skill_mean").alias("avg_rating")
    )
    return g.orderBy(F.desc("count"), F.asc("category")).limit(k)


POPULAR_SKILL_CATEGORIES_SQL = """
WITH s AS (SELECT DISTINCT * FROM skillshowcase),
     e AS (SELECT DISTINCT * FROM skill_endorsements),
     per AS (SELECT s.id, s.category, coalesce(avg(e.rating), 0) AS m
             FROM s LEFT JOIN e ON e.skill_id = s.id GROUP BY s.id, s.category)
SELECT category, CAST(count(*) AS BIGINT) AS count, avg(m) AS avg_rating
FROM per GROUP BY category ORDER BY count DESC, category ASC LIMIT 10
"""


def _window_months(timeframe: str) -> int:
    return 3 if timeframe == "3 months" else 12


def skill_trend(t: Tables, as_of: _dt.datetime = AS_OF, timeframe: str = "1year") -> DataFrame:
    """New skills per category and calendar month since the cutoff (3 or 12 months)."""
    cutoff = months_before(as_of, _window_months(timeframe))
    s = t.where("skillshowcase", F.col("created_at") >= ts_ntz(cutoff))
    return (
        s.groupBy("category", month_start("created_at").alias("month"))
        .agg(F.count(F.lit(1)).alias("skill_count"))
        .orderBy("month", "skill_count", "category")
    )


SKILL_TREND_SQL = """
SELECT category, CAST(date_trunc('month', created_at) AS TIMESTAMP) AS month,
       CAST(count(DISTINCT id) AS BIGINT) AS skill_count
FROM skillshowcase WHERE created_at >= TIMESTAMP '2023-02-01 00:00:00'
GROUP BY 1, 2
"""


def user_growth(t: Tables, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """New accounts per calendar month and role over the last twelve months."""
    cutoff = months_before(as_of, 12)
    u = t.where("users", F.col("created_at") >= ts_ntz(cutoff))
    return (
        u.groupBy(month_start("created_at").alias("month"), "role")
        .agg(F.count(F.lit(1)).alias("new_users"))
        .orderBy("month", "role")
    )


USER_GROWTH_SQL = """
SELECT CAST(date_trunc('month', created_at) AS TIMESTAMP) AS month, role,
       CAST(count(DISTINCT id) AS BIGINT) AS new_users
FROM users WHERE created_at >= TIMESTAMP '2023-02-01 00:00:00'
GROUP BY 1, 2
"""


def platform_totals(t: Tables) -> DataFrame:
    """One row of platform-wide totals: one aggregate pass per table, joined as single rows."""
    u = t.users.agg(
        F.count(F.lit(1)).alias("total_users"),
        F.count_if(F.col("role") == "student").alias("students"),
        F.count_if(F.col("role") == "employer").alias("employers"),
        F.count_if(F.col("role") == "mentor").alias("mentors"),
    )
    s = t.skillshowcase.agg(F.count(F.lit(1)).alias("total_skills"))
    c = t.courses.agg(F.count(F.lit(1)).alias("total_courses"))
    o = t.opportunities.agg(F.count_if(F.col("is_active")).alias("active_opportunities"))
    a = t.applications.agg(F.count(F.lit(1)).alias("total_applications"))
    return u.crossJoin(s).crossJoin(c).crossJoin(o).crossJoin(a)


PLATFORM_TOTALS_SQL = """
SELECT (SELECT CAST(count(DISTINCT id) AS BIGINT) FROM users) AS total_users,
       (SELECT CAST(count(DISTINCT id) AS BIGINT) FROM users WHERE role = 'student') AS students,
       (SELECT CAST(count(DISTINCT id) AS BIGINT) FROM users WHERE role = 'employer') AS employers,
       (SELECT CAST(count(DISTINCT id) AS BIGINT) FROM users WHERE role = 'mentor') AS mentors,
       (SELECT CAST(count(DISTINCT id) AS BIGINT) FROM skillshowcase) AS total_skills,
       (SELECT CAST(count(DISTINCT id) AS BIGINT) FROM courses) AS total_courses,
       (SELECT CAST(count(DISTINCT id) AS BIGINT) FROM opportunities WHERE is_active)
         AS active_opportunities,
       (SELECT CAST(count(DISTINCT id) AS BIGINT) FROM applications) AS total_applications
"""


def _keys(t: Tables, users: DataFrame | None) -> DataFrame:
    """User ids to report on: all users, or those named by ``users`` (a frame with ``id``)."""
    ids = t.users.select("id")
    if users is not None:
        ids = ids.join(users.select("id"), "id", "left_semi")
    return ids


def _skill_part(t: Tables) -> DataFrame:
    s = skill_totals(t.skillshowcase.select("id", "user_id"), t.skill_endorsements)
    return s.groupBy("user_id").agg(
        F.sum(F.greatest(F.col("endorsements"), F.lit(1))).cast("long").alias("skills_count"),
        F.count(F.lit(1)).alias("distinct_skills"),
        F.sum("rating_sum").alias("rs"),
        F.sum("rated").alias("rn"),
    )


def user_skill_stats(t: Tables, users: DataFrame | None = None) -> DataFrame:
    """Per user: joined-row skill count, distinct skills, mean endorsement rating."""
    p = _skill_part(t)
    k = _keys(t, users)
    j = k.join(p, k["id"] == p["user_id"], "left")
    return j.select(
        k["id"].alias("user_id"),
        F.coalesce("skills_count", F.lit(0)).cast("long").alias("skills_count"),
        F.coalesce("distinct_skills", F.lit(0)).cast("long").alias("distinct_skills"),
        F.coalesce(mean("rs", "rn"), F.lit(0.0)).alias("avg_rating"),
    )


USER_SKILL_STATS_SQL = """
WITH u AS (SELECT DISTINCT * FROM users),
     s AS (SELECT DISTINCT * FROM skillshowcase),
     e AS (SELECT DISTINCT * FROM skill_endorsements),
     j AS (SELECT u.id AS user_id, s.id AS sid, e.id AS eid, e.rating
           FROM u LEFT JOIN s ON s.user_id = u.id LEFT JOIN e ON e.skill_id = s.id)
SELECT user_id, CAST(count(sid) AS BIGINT) AS skills_count,
       CAST(count(DISTINCT sid) AS BIGINT) AS distinct_skills,
       coalesce(avg(rating), 0.0) AS avg_rating
FROM j GROUP BY user_id
"""


def _enrollment_part(t: Tables) -> DataFrame:
    return t.enrollments.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_enrollments"),
        F.count_if(F.coalesce(F.col("completed"), F.lit(False))).alias("completed_courses"),
        F.sum(F.col("progress_percentage").cast("long")).alias("ps"),
        F.count("progress_percentage").alias("pn"),
    )


def user_enrollment_stats(t: Tables, users: DataFrame | None = None) -> DataFrame:
    """Per user: enrollments, completions and unrounded mean progress (0 if none)."""
    p = _enrollment_part(t)
    k = _keys(t, users)
    j = k.join(p, k["id"] == p["user_id"], "left")
    return j.select(
        k["id"].alias("user_id"),
        F.coalesce("total_enrollments", F.lit(0)).cast("long").alias("total_enrollments"),
        F.coalesce("completed_courses", F.lit(0)).cast("long").alias("completed_courses"),
        F.coalesce(mean("ps", "pn"), F.lit(0.0)).alias("avg_progress"),
    )


USER_ENROLLMENT_STATS_SQL = """
WITH u AS (SELECT DISTINCT * FROM users),
     e AS (SELECT DISTINCT * FROM enrollments)
SELECT u.id AS user_id, CAST(count(e.id) AS BIGINT) AS total_enrollments,
       CAST(count(e.id) FILTER (WHERE e.completed) AS BIGINT) AS completed_courses,
       coalesce(avg(e.progress_percentage), 0.0) AS avg_progress
FROM u LEFT JOIN e ON e.user_id = u.id GROUP BY u.id
"""


def _application_part(t: Tables) -> DataFrame:
    return t.applications.groupBy("applicant_id").agg(
        F.count(F.lit(1)).alias("total_applications"),
        F.count_if(F.col("status") == "accepted").alias("accepted_applications"),
    )


def user_application_stats(t: Tables, users: DataFrame | None = None) -> DataFrame:
    """Per user: applications and acceptances (status exactly 'accepted')."""
    p = _application_part(t)
    k = _keys(t, users)
    j = k.join(p, k["id"] == p["applicant_id"], "left")
    return j.select(
        k["id"].alias("user_id"),
        F.coalesce("total_applications", F.lit(0)).cast("long").alias("total_applications"),
        F.coalesce("accepted_applications", F.lit(0)).cast("long").alias("accepted_applications"),
    )


USER_APPLICATION_STATS_SQL = """
WITH u AS (SELECT DISTINCT * FROM users),
     a AS (SELECT DISTINCT * FROM applications)
SELECT u.id AS user_id, CAST(count(a.id) AS BIGINT) AS total_applications,
       CAST(count(a.id) FILTER (WHERE a.status = 'accepted') AS BIGINT) AS accepted_applications
FROM u LEFT JOIN a ON a.applicant_id = u.id GROUP BY u.id
"""


def user_mentorship_stats(t: Tables, users: DataFrame | None = None) -> DataFrame:
    """Per user: active links as mentor and as mentee (a self-link counts in both)."""
    active = t.where("mentorships", F.col("status") == "active")
    ends = active.select(
        F.explode(
            F.array(
                F.struct(F.col("mentor_id").alias("uid"), F.lit(True).alias("as_mentor")),
                F.struct(F.col("mentee_id").alias("uid"), F.lit(False).alias("as_mentor")),
            )
        ).alias("e")
    ).select("e.uid", "e.as_mentor")
    p = ends.filter(F.col("uid").isNotNull()).groupBy("uid").agg(
        F.count_if(F.col("as_mentor")).alias("mentoring_count"),
        F.count_if(~F.col("as_mentor")).alias("being_mentored_count"),
    )
    k = _keys(t, users)
    j = k.join(p, k["id"] == p["uid"], "left")
    return j.select(
        k["id"].alias("user_id"),
        F.coalesce("mentoring_count", F.lit(0)).cast("long").alias("mentoring_count"),
        F.coalesce("being_mentored_count", F.lit(0)).cast("long").alias("being_mentored_count"),
    )


USER_MENTORSHIP_STATS_SQL = """
WITH u AS (SELECT DISTINCT * FROM users),
     m AS (SELECT DISTINCT * FROM mentorships WHERE status = 'active')
SELECT u.id AS user_id,
       CAST((SELECT count(*) FROM m WHERE m.mentor_id = u.id) AS BIGINT) AS mentoring_count,
       CAST((SELECT count(*) FROM m WHERE m.mentee_id = u.id) AS BIGINT) AS being_mentored_count
FROM u
"""


def user_dashboard(t: Tables, users: DataFrame | None = None) -> DataFrame:
    """Every user's dashboard: skill, enrollment and application summaries as structs.

    The three summaries are aggregated per user independently and joined on
    user_id, so each is one shuffle and the joins line up on one key.
    """
    k = _keys(t, users)
    sp, ep, ap = _skill_part(t), _enrollment_part(t), _application_part(t)
    j = (
        k.join(sp, k["id"] == sp["user_id"], "left")
        .join(ep, k["id"] == ep["user_id"], "left")
        .join(ap, k["id"] == ap["applicant_id"], "left")
    )
    return j.select(
        k["id"].alias("user_id"),
        F.struct(
            F.coalesce(sp["skills_count"], F.lit(0)).cast("long").alias("skills_count"),
            F.coalesce(mean("rs", "rn"), F.lit(0.0)).alias("avg_rating"),
        ).alias("skills"),
        F.struct(
            F.coalesce("total_enrollments", F.lit(0)).cast("long").alias("total_enrollments"),
            F.coalesce("completed_courses", F.lit(0)).cast("long").alias("completed_courses"),
            F.coalesce(mean("ps", "pn"), F.lit(0.0)).alias("avg_progress"),
        ).alias("enrollments"),
        F.struct(
            F.coalesce("total_applications", F.lit(0)).cast("long").alias("total_applications"),
            F.coalesce("accepted_applications", F.lit(0)).cast("long")
            .alias("accepted_applications"),
        ).alias("applications"),
    )


def write_user_dashboards(t: Tables, path: str, mode: str = "overwrite") -> None:
    """Write the dashboards as a table keyed by user: hash-partitioned and
    sorted on user_id, so point lookups and later joins on user_id prune
    row groups."""
    d = user_dashboard(t)
    d.repartition("user_id").sortWithinPartitions("user_id").write.mode(mode).parquet(path)


def available_mentors(t: Tables, skill_category: str | None = None,
                      cap_active: bool = False) -> DataFrame:
    """Mentors, instructors and employers open to mentees (mentee_count < 5).

    mentee_count keeps the historical joined-row count A × J (A active links
    as mentor, J = Σ max(1, endorsements) over the user's skills, 1 without
    skills); active_mentees is A. ``cap_active`` applies the < 5 cap to A
    instead. A category filter keeps only users with a skill in it and
    narrows every aggregate to those skills.
    """
    people = t.where("users", F.col("role").isin(*MENTOR_ROLES))
    skills = t.skillshowcase.select("id", "user_id", "category")
    if skill_category:
        skills = skills.filter(F.col("category") == skill_category)
    st = skill_totals(skills, t.skill_endorsements)
    sk = st.groupBy("user_id").agg(
        F.sum(F.greatest(F.col("endorsements"), F.lit(1))).cast("long").alias("j"),
        F.array_join(F.array_sort(F.collect_set("category")), ", ").alias("skill_categories"),
        F.sum("rating_sum").alias("rs"),
        F.sum("rated").alias("rn"),
    )
    links = (
        t.where("mentorships", F.col("status") == "active")
        .groupBy("mentor_id")
        .agg(F.count(F.lit(1)).alias("a"))
    )
    j = people.join(sk, people["id"] == sk["user_id"], "left" if not skill_category else "inner")
    j = j.join(links, j["id"] == links["mentor_id"], "left")
    out = j.select(
        "id", "first_name", "last_name", "bio", "experience", "profile_image", "location",
        "is_verified",
        (F.coalesce("a", F.lit(0)) * F.coalesce("j", F.lit(1))).cast("long").alias("mentee_count"),
        F.coalesce("a", F.lit(0)).cast("long").alias("active_mentees"),
        "skill_categories",
        round_ratio("rs", "rn").alias("avg_skill_rating"),
    )
    cap = F.col("active_mentees") if cap_active else F.col("mentee_count")
    return out.filter(cap < 5).orderBy(
        F.desc_nulls_last("avg_skill_rating"), F.asc("mentee_count"), F.asc("id")
    )


AVAILABLE_MENTORS_SQL = """
WITH u AS (SELECT DISTINCT * FROM users WHERE role IN ('mentor', 'instructor', 'employer')),
     s AS (SELECT DISTINCT * FROM skillshowcase),
     e AS (SELECT DISTINCT * FROM skill_endorsements),
     m AS (SELECT DISTINCT * FROM mentorships WHERE status = 'active'),
     a AS (SELECT mentor_id, count(*) AS a FROM m GROUP BY mentor_id),
     js AS (SELECT u.id, s.id AS sid, s.category, e.id AS eid, e.rating
            FROM u JOIN s ON s.user_id = u.id LEFT JOIN e ON e.skill_id = s.id),
     agg AS (SELECT id, count(*) AS j, string_agg(DISTINCT category, ', ' ORDER BY category) AS cats,
                    sum(rating) AS rs, count(rating) AS rn
             FROM js GROUP BY id)
SELECT u.id, u.first_name, u.last_name, u.bio, u.experience, u.profile_image, u.location,
       u.is_verified,
       CAST(coalesce(a.a, 0) * coalesce(agg.j, 1) AS BIGINT) AS mentee_count,
       CAST(coalesce(a.a, 0) AS BIGINT) AS active_mentees,
       agg.cats AS skill_categories,
       CASE WHEN coalesce(agg.rn, 0) = 0 THEN NULL
            ELSE ((200 * agg.rs + agg.rn) // (2 * agg.rn)) / 100.0 END AS avg_skill_rating
FROM u LEFT JOIN agg ON agg.id = u.id LEFT JOIN a ON a.mentor_id = u.id
WHERE coalesce(a.a, 0) * coalesce(agg.j, 1) < 5
"""
