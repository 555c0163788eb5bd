"""Reports across tables: how long users stay active, and which skills are short."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentorloom.functions.expressions import is_true, month_start
from mentorloom.sources.tables import Tables

#: What counts as being active: table, the column of the user who acts, and its time.
ACTIVITY = (
    ("skillshowcase", "user_id", "created_at"),
    ("skill_endorsements", "endorser_id", "created_at"),
    ("enrollments", "user_id", "enrolled_at"),
    ("applications", "applicant_id", "applied_at"),
    ("messages", "sender_id", "created_at"),
)


def _month(c: str) -> Column:
    """Calendar months since year 0, so that months subtract."""
    return F.year(c) * 12 + F.month(c)


def user_retention(t: Tables) -> DataFrame:
    """How many users of each sign-up month are active in each later month.

    One row per ``cohort_month`` and ``months_since`` with an active user:
    ``cohort_size``, ``active_users`` and ``retention``. Activity shrinks to one row
    per user and month before it meets the users, so an account that sends a tenth
    of all messages costs as much as any other."""
    acts = reduce(DataFrame.union, [
        t.delivered(name).select(F.col(user).alias("id"), _month(at).alias("month")) for name, user, at in ACTIVITY])
    users = t.delivered("users").where("created_at is not null").select(
        "id", month_start("created_at").alias("cohort_month"), _month("created_at").alias("joined")).distinct()
    size = users.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    active = acts.where("id is not null and month is not null").distinct().join(users, "id").where("month >= joined").groupBy(
        "cohort_month", (F.col("month") - F.col("joined")).alias("months_since")).agg(F.count("*").alias("active_users"))
    return active.join(size, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_users",
        (F.col("active_users") / F.col("cohort_size")).alias("retention"))


def _category(c: Column | str) -> Column:
    """Categories are compared without outer spaces and case."""
    return F.lower(F.trim(c)).alias("category")


def skill_gap(t: Tables) -> DataFrame:
    """Per skill category: active openings that ask for it, users who hold it, users
    who completed a course in it, users who did either, and active courses.

    Users are reduced to one row per category and user that says which of both holds,
    so a single pass counts all three groups."""
    users = t.delivered("users").select(F.col("id").alias("user_id"), F.lit(True).alias("present")).distinct()
    holds = t.delivered("skillshowcase").select(_category("category"), "user_id", F.lit(True).alias("holds"), F.lit(False).alias("graduated"))
    taught = t.delivered("courses").select(F.col("id").alias("course_id"), _category("category"), is_true("is_active").alias("active")).distinct()
    passed = t.delivered("enrollments").where("completed").select("user_id", "course_id").distinct().join(taught, "course_id").select(
        "category", "user_id", F.lit(False).alias("holds"), F.lit(True).alias("graduated"))
    people = holds.union(passed).groupBy("category", "user_id").agg(
        F.max("holds").alias("holds"), F.max("graduated").alias("graduated")).join(users, "user_id", "left").groupBy("category").agg(
        F.count_if(F.col("present") & F.col("holds")).alias("holders"), F.count_if(F.col("present") & F.col("graduated")).alias("graduates"),
        F.count("present").alias("qualified"))
    asked = t.delivered("opportunities").where("is_active").select(
        "id", F.explode("required_skills").alias("skill")).select("id", _category("skill")).distinct().groupBy(
        "category").agg(F.count("*").alias("openings"))
    courses = taught.groupBy("category").agg(F.count_if("active").alias("courses"))
    counts = ("openings", "holders", "graduates", "qualified", "courses")
    parts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [asked, people, courses])
    total = parts.where("category is not null").groupBy("category").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
    return total.select("category", *counts, F.when(F.col("qualified") > 0, F.col("openings") / F.col("qualified")).alias(
        "openings_per_qualified"))


USER_RETENTION_SQL = """
WITH u AS (SELECT DISTINCT id, date_trunc('month', created_at) AS cohort FROM users WHERE created_at IS NOT NULL),
     a AS (SELECT user_id AS id, created_at AS made FROM skillshowcase
           UNION SELECT endorser_id, created_at FROM skill_endorsements
           UNION SELECT user_id, enrolled_at FROM enrollments
           UNION SELECT applicant_id, applied_at FROM applications
           UNION SELECT sender_id, created_at FROM messages)
SELECT CAST(cohort AS TIMESTAMP) AS cohort_month,
       CAST(date_diff('month', cohort, date_trunc('month', made)) AS INTEGER) AS months_since,
       any_value(n) AS cohort_size, count(DISTINCT u.id) AS active_users, active_users / cohort_size AS retention
FROM u JOIN a USING (id) JOIN (SELECT cohort, count(*) AS n FROM u GROUP BY 1) USING (cohort)
WHERE date_trunc('month', made) >= cohort GROUP BY cohort, 2
"""

SKILL_GAP_SQL = """
WITH s AS (SELECT user_id, lower(trim(category)) AS category FROM skillshowcase),
     c AS (SELECT id, is_active, lower(trim(category)) AS category FROM courses),
     o AS (SELECT id, lower(trim(skill)) AS category
           FROM (SELECT id, unnest(required_skills) AS skill FROM opportunities WHERE is_active)),
     h AS (SELECT category, user_id FROM s WHERE user_id IN (SELECT id FROM users)),
     g AS (SELECT category, user_id FROM enrollments e JOIN c ON c.id = e.course_id
           WHERE completed AND user_id IN (SELECT id FROM users)),
     k AS (SELECT category FROM s UNION SELECT category FROM c UNION SELECT category FROM o)
SELECT *, openings / nullif(qualified, 0) AS openings_per_qualified FROM (SELECT category,
       (SELECT count(DISTINCT id) FROM o WHERE o.category = k.category) AS openings,
       (SELECT count(DISTINCT user_id) FROM h WHERE h.category = k.category) AS holders,
       (SELECT count(DISTINCT user_id) FROM g WHERE g.category = k.category) AS graduates,
       (SELECT count(DISTINCT user_id) FROM (SELECT * FROM h UNION SELECT * FROM g) q
        WHERE q.category = k.category) AS qualified,
       (SELECT count(DISTINCT id) FROM c WHERE is_active AND c.category = k.category) AS courses
FROM k WHERE category IS NOT NULL)
"""
