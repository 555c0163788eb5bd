"""Recommendations for every user at once: courses, mentors, openings.

Joining users to items on a shared category would produce nearly
users × items rows, since categories are few. The ranking of items does not
depend on the user, which allows an exact plan that never forms those pairs:

1. Rank the eligible items inside each *bucket* (a category for courses, a
   required skill for openings, one global bucket for mentors and for users
   without skills).
2. A user with x excluded items in a bucket can only need that bucket's
   ranks 1 .. k + x: every item ranked above a recommended one is either
   excluded or itself recommended.
3. Explode ``sequence(1, k + x)`` per (user, bucket) and equi-join on
   (bucket, rank); drop exclusions, keep the top k per user.

Work is Σ (k + x) over (user, bucket) pairs, linear in users and in their
exclusions. Each bucket is first trimmed to the ranks that the user with the
most exclusions could need (one small aggregate, the only eager step);
``row_number() <= M`` is planned as a partial group limit before the shuffle,
so even a bucket holding a third of all items ships at most M rows per map
task. Adaptive execution broadcasts the ranked side if it measures it to be
small and splits hot (bucket, rank) keys otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentorloom.functions.expressions import full_name
from mentorloom.schema import COLUMNS
from mentorloom.sources.tables import Tables

# Roles that can be recommended as mentors.
MENTOR_ROLES = ("mentor", "instructor")
# Link states that already tie a mentee to a mentor.
OPEN_LINK_STATES = ("pending", "active")


def _user_ids(t: Tables, users: DataFrame | None) -> DataFrame:
    ids = t.users.select(F.col("id").alias("user_id"))
    if users is not None:
        ids = ids.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    return ids


def _user_categories(t: Tables, ids: DataFrame) -> DataFrame:
    return (
        t.skillshowcase.select("user_id", "category")
        .join(ids, "user_id", "left_semi")
        .distinct()
    )


def _rank_in_bucket(items: DataFrame, bucket: str, m: int, order) -> DataFrame:
    w = Window.partitionBy(bucket).orderBy(*order)
    return items.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= F.lit(m))


def _rank_global(items: DataFrame, m: int, order) -> DataFrame:
    top = items.orderBy(*order).limit(m)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def _most_ranks(excluded: DataFrame, k: int) -> int:
    """No user needs more ranks of a bucket than k and all of their exclusions."""
    return k + (excluded.groupBy("user_id").count().agg(F.max("count")).first()[0] or 0)


def _expand(need: DataFrame, keys: list[str]) -> DataFrame:
    return need.select(*keys, F.explode(F.sequence(F.lit(1), F.col("n"))).alias("rank"))


def _top_k(cand: DataFrame, k: int, order) -> DataFrame:
    w = Window.partitionBy("user_id").orderBy(*order)
    return cand.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k).drop("_r")


def _newest():
    return [F.desc("created_at"), F.desc("id")]


def recommend_courses(t: Tables, users: DataFrame | None = None, k: int = 5) -> DataFrame:
    """For every user with skills, the k newest active courses (with an
    existing instructor) in their skill categories that they are not
    enrolled in. A user with an enrollment lacking a course gets none."""
    ids = _user_ids(t, users)
    uc = _user_categories(t, ids)
    items = t.where("courses", F.col("is_active")).join(
        t.users.select(F.col("id").alias("instructor_id")), "instructor_id", "left_semi"
    ).select("id", "category", "created_at")
    enr = t.enrollments.select("user_id", "course_id")
    blocked = enr.filter(F.col("course_id").isNull()).select("user_id").distinct()
    taken = enr.filter(F.col("course_id").isNotNull()).distinct()

    x = (
        taken.join(items, taken["course_id"] == items["id"], "inner")
        .groupBy("user_id", "category")
        .agg(F.count(F.lit(1)).alias("x"))
    )
    need = uc.join(x, ["user_id", "category"], "left").select(
        "user_id", "category", (F.lit(k) + F.coalesce("x", F.lit(0))).alias("n")
    )
    ranked = _rank_in_bucket(items, "category", _most_ranks(taken, k), _newest())

    cand = _expand(need, ["user_id", "category"]).join(ranked, ["category", "rank"], "inner")
    cand = cand.select("user_id", "id", "created_at").join(
        taken.select("user_id", F.col("course_id").alias("id")), ["user_id", "id"], "left_anti"
    )
    top = _top_k(cand, k, _newest()).join(blocked, "user_id", "left_anti")
    courses = t.courses.alias("c")
    instr = t.users.select(F.col("id").alias("iid"),
                           full_name("first_name", "last_name").alias("instructor_name"))
    out = top.select("user_id", F.col("id").alias("cid")).join(
        courses, F.col("cid") == F.col("c.id"), "inner"
    ).join(instr, F.col("c.instructor_id") == F.col("iid"), "inner")
    return out.select("user_id", *[F.col(f"c.{c}") for c in COLUMNS["courses"]],
                      "instructor_name")


RECOMMEND_COURSES_SQL = """
WITH u AS (SELECT DISTINCT * FROM users), s AS (SELECT DISTINCT * FROM skillshowcase),
     c AS (SELECT DISTINCT * FROM courses), e AS (SELECT DISTINCT * FROM enrollments),
     uc AS (SELECT DISTINCT s.user_id, s.category FROM s JOIN u ON u.id = s.user_id),
     ec AS (SELECT c.*, i.first_name || ' ' || i.last_name AS instructor_name
            FROM c JOIN u i ON i.id = c.instructor_id WHERE c.is_active),
     cand AS (SELECT DISTINCT uc.user_id, ec.* FROM uc JOIN ec ON ec.category = uc.category
              WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.user_id = uc.user_id AND e.course_id = ec.id)
                AND NOT EXISTS (SELECT 1 FROM e WHERE e.user_id = uc.user_id AND e.course_id IS NULL))
SELECT user_id, id, title, description, instructor_id, category, difficulty_level, duration_hours,
       price, is_active, created_at, instructor_name
FROM cand QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id DESC) <= 5
"""


def recommend_mentors(t: Tables, users: DataFrame | None = None, k: int = 5) -> DataFrame:
    """For every user, up to k mentors or instructors owning a skill, smallest
    ids first, except those with a pending or active link to that user as
    mentee. A user with such a link lacking a mentor gets none."""
    ids = _user_ids(t, users)
    owners = t.skillshowcase.select(F.col("user_id").alias("id")).filter(F.col("id").isNotNull())
    cands = t.where("users", F.col("role").isin(*MENTOR_ROLES)).select("id").join(
        owners, "id", "left_semi"
    )
    links = t.where("mentorships",
        F.col("status").isin(*OPEN_LINK_STATES) & F.col("mentee_id").isNotNull()
    ).select(F.col("mentee_id").alias("user_id"), F.col("mentor_id").alias("id"))
    blocked = links.filter(F.col("id").isNull()).select("user_id").distinct()
    excl = links.filter(F.col("id").isNotNull()).distinct()
    x = excl.join(cands, "id", "left_semi").groupBy("user_id").agg(F.count(F.lit(1)).alias("x"))
    need = ids.join(x, "user_id", "left").select(
        "user_id", (F.lit(k) + F.coalesce("x", F.lit(0))).alias("n")
    )
    ranked = _rank_global(cands, _most_ranks(excl, k), [F.asc("id")])
    cand = _expand(need, ["user_id"]).join(ranked, "rank", "inner").select("user_id", "id")
    cand = cand.join(excl, ["user_id", "id"], "left_anti")
    top = _top_k(cand, k, [F.asc("id")]).join(blocked, "user_id", "left_anti")
    areas = (
        t.where("skillshowcase", F.col("user_id").isNotNull())
        .join(top.select(F.col("id").alias("user_id")).distinct(), "user_id", "left_semi")
        .groupBy(F.col("user_id").alias("aid"))
        .agg(F.array_join(F.array_sort(F.collect_set("category")), ", ").alias("expertise_areas"))
    )
    prof = t.users.select(F.col("id").alias("pid"), "first_name", "last_name", "bio",
                          "profile_image")
    out = top.join(prof, top["id"] == prof["pid"], "inner").join(
        areas, top["id"] == areas["aid"], "left"
    )
    return out.select("user_id", "id", "first_name", "last_name", "bio", "profile_image",
                      "expertise_areas")


RECOMMEND_MENTORS_SQL = """
WITH u AS (SELECT DISTINCT * FROM users), s AS (SELECT DISTINCT * FROM skillshowcase),
     m AS (SELECT DISTINCT * FROM mentorships),
     c AS (SELECT u.id, u.first_name, u.last_name, u.bio, u.profile_image,
                  string_agg(DISTINCT s.category, ', ' ORDER BY s.category) AS expertise_areas
           FROM u JOIN s ON s.user_id = u.id WHERE u.role IN ('mentor', 'instructor')
           GROUP BY ALL),
     cand AS (SELECT u.id AS user_id, c.* FROM u, c
              WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.mentee_id = u.id AND m.mentor_id = c.id
                                AND m.status IN ('pending', 'active'))
                AND NOT EXISTS (SELECT 1 FROM m WHERE m.mentee_id = u.id AND m.mentor_id IS NULL
                                AND m.status IN ('pending', 'active')))
SELECT user_id, id, first_name, last_name, bio, profile_image, expertise_areas
FROM cand QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY id) <= 5
"""


def recommend_opportunities(t: Tables, users: DataFrame | None = None, k: int = 5) -> DataFrame:
    """For every user, the k newest active openings (with an existing
    employer) not yet applied to, whose required skills share an element with
    the user's skill categories; a user without skills matches every such
    opening. A user with an application lacking an opening gets none."""
    ids = _user_ids(t, users)
    uc = _user_categories(t, ids).withColumnRenamed("category", "skill")
    skilled = uc.select("user_id").distinct()
    unskilled = ids.join(skilled, "user_id", "left_anti")
    items = t.where("opportunities", F.col("is_active")).join(
        t.users.select(F.col("id").alias("employer_id")), "employer_id", "left_semi"
    ).select("id", "created_at", "required_skills")
    entries = items.select(
        "id", "created_at", F.explode(F.array_distinct("required_skills")).alias("skill")
    ).filter(F.col("skill").isNotNull())
    apps = t.applications.select(F.col("applicant_id").alias("user_id"), "opportunity_id")
    blocked = apps.filter(F.col("opportunity_id").isNull()).select("user_id").distinct()
    applied = apps.filter(F.col("opportunity_id").isNotNull()).select(
        "user_id", F.col("opportunity_id").alias("id")
    ).distinct()

    xs = applied.join(entries, "id", "inner").groupBy("user_id", "skill").agg(
        F.count(F.lit(1)).alias("x")
    )
    need_s = uc.join(xs, ["user_id", "skill"], "left").select(
        "user_id", "skill", (F.lit(k) + F.coalesce("x", F.lit(0))).alias("n")
    )
    x0 = applied.join(items, "id", "left_semi").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("x")
    )
    need_0 = unskilled.join(x0, "user_id", "left").select(
        "user_id", (F.lit(k) + F.coalesce("x", F.lit(0))).alias("n")
    )
    m = _most_ranks(applied, k)
    ranked_s = _rank_in_bucket(entries, "skill", m, _newest())
    ranked_0 = _rank_global(items.select("id", "created_at"), m, _newest())
    c1 = (
        _expand(need_s, ["user_id", "skill"])
        .join(ranked_s, ["skill", "rank"], "inner")
        .select("user_id", "id", "created_at")
        .distinct()
    )
    c0 = _expand(need_0, ["user_id"]).join(ranked_0, "rank", "inner").select(
        "user_id", "id", "created_at"
    )
    cand = c1.unionByName(c0).join(applied, ["user_id", "id"], "left_anti")
    top = _top_k(cand, k, _newest()).join(blocked, "user_id", "left_anti")
    opps = t.opportunities.alias("o")
    emp = t.users.select(F.col("id").alias("eid"),
                         full_name("first_name", "last_name").alias("employer_name"))
    out = top.select("user_id", F.col("id").alias("oid")).join(
        opps, F.col("oid") == F.col("o.id"), "inner"
    ).join(emp, F.col("o.employer_id") == F.col("eid"), "inner")
    return out.select("user_id", *[F.col(f"o.{c}") for c in COLUMNS["opportunities"]],
                      "employer_name")


RECOMMEND_OPPORTUNITIES_SQL = """
WITH u AS (SELECT DISTINCT * FROM users), s AS (SELECT DISTINCT * FROM skillshowcase),
     o AS (SELECT DISTINCT * FROM opportunities), a AS (SELECT DISTINCT * FROM applications),
     uc AS (SELECT DISTINCT s.user_id, s.category FROM s JOIN u ON u.id = s.user_id),
     eo AS (SELECT o.*, e.first_name || ' ' || e.last_name AS employer_name
            FROM o JOIN u e ON e.id = o.employer_id WHERE o.is_active),
     cand AS (SELECT u.id AS user_id, eo.* FROM u, eo
              WHERE (NOT EXISTS (SELECT 1 FROM uc WHERE uc.user_id = u.id)
                     OR EXISTS (SELECT 1 FROM uc WHERE uc.user_id = u.id
                                AND list_contains(eo.required_skills, uc.category)))
                AND NOT EXISTS (SELECT 1 FROM a WHERE a.applicant_id = u.id
                                AND a.opportunity_id = eo.id)
                AND NOT EXISTS (SELECT 1 FROM a WHERE a.applicant_id = u.id
                                AND a.opportunity_id IS NULL))
SELECT user_id, id, employer_id, title, description, type, location, salary_min, salary_max,
       required_skills, experience_level, is_remote, is_active, application_deadline, created_at,
       employer_name
FROM cand QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id DESC) <= 5
"""
