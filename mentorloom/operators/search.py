"""Text search over users, skills, courses and openings, and search suggestions.

Matching is a case-insensitive contains in which '%' and '_' in the term act
as wildcards. Each search keeps the ``limit`` matches with the smallest ids:
the filter runs first, the top-k is taken with a distributed
``TakeOrderedAndProject`` (a per-partition top-k, then one small merge), and
only then are names and ratings attached, so the enrichment joins touch at
most ``limit`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentorloom.functions.aggregates import skill_ratings
from mentorloom.functions.expressions import any_contains_ci, contains_ci, full_name, mean
from mentorloom.schema import COLUMNS
from mentorloom.sources.tables import Tables

ENTITIES = ("users", "skills", "courses", "opportunities")


def _names(t: Tables, key: str, name_col: str) -> DataFrame:
    return t.users.select(F.col("id").alias(key), full_name("first_name", "last_name").alias(name_col))


def search_users(t: Tables, term: str, limit: int = 20) -> DataFrame:
    """Users whose first name, last name or bio contains the term."""
    cols = ["id", "first_name", "last_name", "role", "bio", "location", "is_verified"]
    if not term:
        return t.users.select(*cols).limit(0)
    u = t.where("users", any_contains_ci(["first_name", "last_name", "bio"], term))
    return u.select(*cols).orderBy("id").limit(limit)


def _skill_matches(t: Tables, term: str) -> DataFrame:
    s = t.where("skillshowcase", any_contains_ci(["title", "description", "category"], term))
    owners = _names(t, "owner_id", "user_name")
    return s.join(owners, s["user_id"] == owners["owner_id"], "inner").drop("owner_id")


def search_skills(t: Tables, term: str, limit: int = 20) -> DataFrame:
    """Skills with an existing owner whose title, description or category contains the term."""
    if not term:
        base = t.skillshowcase.select(*COLUMNS["skillshowcase"]).limit(0)
        return base.withColumn("user_name", F.lit(None).cast("string")).withColumn(
            "avg_rating", F.lit(None).cast("double"))
    top = _skill_matches(t, term).orderBy("id").limit(limit)
    ends = t.skill_endorsements.join(
        top.select(F.col("id").alias("skill_id")), "skill_id", "left_semi"
    )
    r = skill_ratings(ends)
    j = top.join(r, top["id"] == r["skill_id"], "left")
    return j.select(
        *COLUMNS["skillshowcase"], "user_name",
        F.coalesce(mean("rating_sum", "rated"), F.lit(0.0)).alias("avg_rating"),
    ).orderBy("id")


def search_courses(t: Tables, term: str, limit: int = 20) -> DataFrame:
    """Active courses whose title, description or category contains the term."""
    named = any_contains_ci(["title", "description", "category"], term) if term else F.lit(False)
    c = t.where("courses", F.col("is_active") & named)
    top = c.orderBy("id").limit(limit)
    i = _names(t, "instr_id", "instructor_name")
    return top.join(i, top["instructor_id"] == i["instr_id"], "left").select(
        *COLUMNS["courses"], "instructor_name"
    ).orderBy("id")


def search_opportunities(t: Tables, term: str, limit: int = 20) -> DataFrame:
    """Active openings whose title or description contains the term, or whose
    required skills hold an element equal to it exactly."""
    named = (
        contains_ci("title", term)
        | contains_ci("description", term)
        | F.coalesce(F.array_contains("required_skills", F.lit(term)), F.lit(False))
    ) if term else F.lit(False)
    o = t.where("opportunities", F.col("is_active") & named)
    top = o.orderBy("id").limit(limit)
    e = _names(t, "emp_id", "employer_name")
    return top.join(e, top["employer_id"] == e["emp_id"], "left").select(
        *COLUMNS["opportunities"], "employer_name"
    ).orderBy("id")


def global_search(t: Tables, term: str, type: str = "all", limit: int = 20) -> DataFrame:
    """Search every entity kind at once; one row per (entity, id), up to ``limit`` per kind."""
    wanted = ENTITIES if type == "all" else tuple(e for e in ENTITIES if e == type)
    parts = []
    for entity in wanted:
        if entity == "users":
            df = search_users(t, term, limit)
        elif entity == "skills":
            df = (_skill_matches(t, term).orderBy("id").limit(limit) if term
                  else t.skillshowcase.limit(0))
        elif entity == "courses":
            df = search_courses(t, term, limit)
        else:
            df = search_opportunities(t, term, limit)
        parts.append(df.select(F.lit(entity).alias("entity"), F.col("id")))
    if not parts:
        return t.users.select(F.lit("users").alias("entity"), "id").limit(0)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def search_suggestions(t: Tables, term: str, per_source: int = 3) -> DataFrame:
    """Up to three distinct completions each from skill categories, course
    categories and opening types; nothing for terms under two characters."""
    sources = [
        (t.skillshowcase, "category", "skill"),
        (t.courses, "category", "course"),
        (t.opportunities, "type", "opportunity"),
    ]
    parts = []
    for df, col, kind in sources:
        v = df.select(F.col(col).alias("suggestion")).filter(F.col("suggestion").isNotNull())
        if term and len(term) >= 2:
            v = v.filter(contains_ci("suggestion", term))
        else:
            v = v.limit(0)
        parts.append(
            v.distinct().orderBy("suggestion").limit(per_source)
            .select("suggestion", F.lit(kind).alias("type"))
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


SEARCH_USERS_SQL = """
SELECT DISTINCT id, first_name, last_name, role, bio, location, is_verified FROM users
WHERE lower(first_name) LIKE '%ka%' OR lower(last_name) LIKE '%ka%' OR lower(bio) LIKE '%ka%'
ORDER BY id LIMIT 20
"""

SEARCH_SKILLS_SQL = """
WITH s AS (SELECT DISTINCT * FROM skillshowcase), u AS (SELECT DISTINCT * FROM users),
     e AS (SELECT DISTINCT * FROM skill_endorsements),
     m AS (SELECT s.*, u.first_name || ' ' || u.last_name AS user_name FROM s JOIN u ON u.id = s.user_id
           WHERE lower(s.title) LIKE '%data%' OR lower(s.description) LIKE '%data%'
              OR lower(s.category) LIKE '%data%' ORDER BY s.id LIMIT 20)
SELECT m.*, coalesce((SELECT avg(rating) FROM e WHERE e.skill_id = m.id), 0.0) AS avg_rating FROM m
"""

SEARCH_COURSES_SQL = """
WITH c AS (SELECT DISTINCT * FROM courses), u AS (SELECT DISTINCT * FROM users),
     m AS (SELECT * FROM c WHERE is_active AND (lower(title) LIKE '%cloud%'
             OR lower(description) LIKE '%cloud%' OR lower(category) LIKE '%cloud%')
           ORDER BY id LIMIT 20)
SELECT m.*, u.first_name || ' ' || u.last_name AS instructor_name
FROM m LEFT JOIN u ON u.id = m.instructor_id
"""

SEARCH_OPPORTUNITIES_SQL = """
WITH o AS (SELECT DISTINCT * FROM opportunities), u AS (SELECT DISTINCT * FROM users),
     m AS (SELECT * FROM o WHERE is_active AND (lower(title) LIKE '%security%'
             OR lower(description) LIKE '%security%' OR list_contains(required_skills, 'Security'))
           ORDER BY id LIMIT 20)
SELECT m.*, u.first_name || ' ' || u.last_name AS employer_name
FROM m LEFT JOIN u ON u.id = m.employer_id
"""

GLOBAL_SEARCH_SQL = """
WITH u AS (SELECT DISTINCT * FROM users), s AS (SELECT DISTINCT * FROM skillshowcase),
     c AS (SELECT DISTINCT * FROM courses), o AS (SELECT DISTINCT * FROM opportunities)
SELECT * FROM (SELECT 'users' AS entity, id FROM u WHERE lower(first_name) LIKE '%ka%'
               OR lower(last_name) LIKE '%ka%' OR lower(bio) LIKE '%ka%' ORDER BY id LIMIT 20)
UNION ALL
SELECT * FROM (SELECT 'skills', s.id FROM s JOIN u ON u.id = s.user_id
               WHERE lower(s.title) LIKE '%ka%' OR lower(s.description) LIKE '%ka%'
                  OR lower(s.category) LIKE '%ka%' ORDER BY s.id LIMIT 20)
UNION ALL
SELECT * FROM (SELECT 'courses', id FROM c WHERE is_active AND (lower(title) LIKE '%ka%'
               OR lower(description) LIKE '%ka%' OR lower(category) LIKE '%ka%')
               ORDER BY id LIMIT 20)
UNION ALL
SELECT * FROM (SELECT 'opportunities', id FROM o WHERE is_active AND (lower(title) LIKE '%ka%'
               OR lower(description) LIKE '%ka%' OR list_contains(required_skills, 'ka'))
               ORDER BY id LIMIT 20)
"""

SEARCH_SUGGESTIONS_SQL = """
SELECT * FROM (SELECT DISTINCT category AS suggestion, 'skill' AS type FROM skillshowcase
               WHERE lower(category) LIKE '%da%' ORDER BY 1 LIMIT 3)
UNION ALL
SELECT * FROM (SELECT DISTINCT category, 'course' FROM courses
               WHERE lower(category) LIKE '%da%' ORDER BY 1 LIMIT 3)
UNION ALL
SELECT * FROM (SELECT DISTINCT type, 'opportunity' FROM opportunities
               WHERE lower(type) LIKE '%da%' ORDER BY 1 LIMIT 3)
"""
