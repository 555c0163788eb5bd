"""Catalogs, profiles and enrichment joins.

Every child table is aggregated per parent key before it meets its parent
(see ``mentorloom.functions.aggregates``), names are attached with one join
to ``users`` on a key that is unique there, and ordering follows each page's
own order: newest first, ties broken by id in the direction of the last sort
key so results are deterministic. Joins from a large child table to a hot
parent row (an onboarding course, a platform account) rely on AQE's skew-join
splitting rather than on broadcasting a table that grows with the data.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentorloom.functions.aggregates import application_stats, enrollment_stats, skill_ratings
from mentorloom.functions.expressions import (
    contains_ci,
    full_name,
    is_true,
    mean,
    round_ratio,
)
from mentorloom.schema import COLUMNS
from mentorloom.sources.tables import Tables

PROFILE_COLUMNS = [c for c in COLUMNS["users"] if c not in ("password_hash", "updated_at")]


def _select_keys(df: DataFrame, keys: DataFrame | None, on: str, key_col: str = "id") -> DataFrame:
    if keys is None:
        return df
    return df.join(keys.select(F.col(key_col).alias(on)), on, "left_semi")


def user_profiles(t: Tables, users: DataFrame | None = None) -> DataFrame:
    """Public profile of every user: account columns except the hash and update time."""
    return _select_keys(t.users, users, "id").select(*PROFILE_COLUMNS)


USER_PROFILES_SQL = """
SELECT DISTINCT id, email, first_name, last_name, role, bio, education, experience, phone,
       location, profile_image, is_verified, created_at FROM users
"""


def login_requests(t: Tables) -> DataFrame:
    return t.where("change_requests", F.col("kind") == "login").select("seq", "email")


def users_by_email(t: Tables, requests: DataFrame | None = None) -> DataFrame:
    """Account(s) whose email equals each login request's email exactly.

    ``requests`` holds (seq, email); by default the logged login attempts.
    An email held by two accounts gives two rows; no match gives none.
    """
    req = requests if requests is not None else login_requests(t)
    u = t.users.drop("password_hash")
    return req.join(u, "email", "inner").select("seq", *[c for c in u.columns])


USERS_BY_EMAIL_SQL = """
WITH r AS (SELECT DISTINCT seq, email FROM change_requests WHERE kind = 'login'),
     u AS (SELECT DISTINCT * FROM users)
SELECT r.seq, u.id, u.email, u.first_name, u.last_name, u.role, u.bio, u.education,
       u.experience, u.phone, u.location, u.profile_image, u.is_verified, u.created_at,
       u.updated_at
FROM r JOIN u ON u.email = r.email
"""


def user_directory(t: Tables) -> DataFrame:
    """Admin directory of all accounts, newest first."""
    return t.users.select(
        "id", "email", "first_name", "last_name", "role", "is_verified", "created_at"
    ).orderBy(F.desc("created_at"), F.desc("id"))


USER_DIRECTORY_SQL = """
SELECT DISTINCT id, email, first_name, last_name, role, is_verified, created_at FROM users
"""


def _rated_skills(t: Tables, skills: DataFrame | None = None) -> DataFrame:
    s = skills if skills is not None else t.skillshowcase
    r = skill_ratings(t.skill_endorsements)
    return s.join(r, s["id"] == r["skill_id"], "left").drop("skill_id")


def user_skills(t: Tables, users: DataFrame | None = None, by: str | None = "newest") -> DataFrame:
    """Every owned skill with its mean rating (0 if none) and endorsement count.

    ``by='newest'`` orders each user's skills newest first; ``by='rating'``
    orders them by rating, then endorsement count, both descending; ``None``
    leaves them unordered.
    """
    s = t.where("skillshowcase", F.col("user_id").isNotNull())
    s = _select_keys(s, users, "user_id")
    j = _rated_skills(t, s)
    out = j.select(
        *COLUMNS["skillshowcase"],
        F.coalesce(mean("rating_sum", "rated"), F.lit(0.0)).alias("avg_rating"),
        F.coalesce("endorsements", F.lit(0)).cast("long").alias("endorsement_count"),
    )
    if by is None:
        return out
    if by == "rating":
        return out.orderBy("user_id", F.desc("avg_rating"), F.desc("endorsement_count"),
                           F.desc("id"))
    return out.orderBy("user_id", F.desc("created_at"), F.desc("id"))


USER_SKILLS_SQL = """
WITH s AS (SELECT DISTINCT * FROM skillshowcase WHERE user_id IS NOT NULL),
     e AS (SELECT DISTINCT * FROM skill_endorsements)
SELECT s.id, s.user_id, s.title, s.description, s.category, s.skill_level, s.portfolio_url,
       s.file_path, s.created_at, coalesce(avg(e.rating), 0.0) AS avg_rating,
       CAST(count(e.id) AS BIGINT) AS endorsement_count
FROM s LEFT JOIN e ON e.skill_id = s.id
GROUP BY s.id, s.user_id, s.title, s.description, s.category, s.skill_level, s.portfolio_url,
         s.file_path, s.created_at
"""

# Sort keys a skill-catalog query may name; anything else sorts by created_at.
SKILL_SORT_FIELDS = ("created_at", "title", "category", "skill_level", "rating")

_INT_PREFIX = re.compile(r"^\s*([+-]?\d+)")


def leading_int(value) -> int | None:
    """The integer a lenient parser reads from the start of ``value``, if any."""
    if value is None:
        return None
    if isinstance(value, bool):
        return None
    if isinstance(value, int):
        return value
    if isinstance(value, float):
        return int(value) if value == value and abs(value) != float("inf") else None
    m = _INT_PREFIX.match(str(value))
    return int(m.group(1)) if m else None


def page_args(page, limit) -> tuple[int, int]:
    """Page ≥ 1 (junk means 1); limit clamped to 1–100 (0 or junk means 20)."""
    p = leading_int(page) or 1
    lim = leading_int(limit) or 20
    return max(1, p), max(1, min(100, lim))


def numeric_or_none(value) -> float | None:
    if value is None or (isinstance(value, str) and value.strip() == ""):
        return None
    try:
        x = float(str(value).strip())
    except ValueError:
        return None
    return None if x != x else x


def _browse_frame(t: Tables, category=None, skill_level=None, search=None,
                  min_rating=None) -> DataFrame:
    wanted = F.lit(True)
    if category not in (None, ""):
        wanted &= F.col("category") == category
    if skill_level not in (None, ""):
        wanted &= F.col("skill_level") == skill_level
    if search not in (None, ""):
        wanted &= contains_ci("title", search) | contains_ci("description", search)
    s = t.where("skillshowcase", wanted)
    u = t.users.select(
        F.col("id").alias("owner_id"),
        full_name("first_name", "last_name").alias("user_name"),
        F.col("profile_image").alias("user_image"),
    )
    s = s.join(u, s["user_id"] == u["owner_id"], "inner").drop("owner_id")
    j = _rated_skills(t, s).withColumn("raw_mean", mean("rating_sum", "rated"))
    threshold = numeric_or_none(min_rating)
    if threshold is not None:
        j = j.filter(F.col("raw_mean") >= F.lit(threshold))
    return j.select(
        *COLUMNS["skillshowcase"],
        "user_name",
        "user_image",
        F.coalesce("raw_mean", F.lit(0.0)).alias("avg_rating"),
        F.coalesce("endorsements", F.lit(0)).cast("long").alias("endorsement_count"),
    )


def _sort_columns(sort_by, order) -> list[Column]:
    field = sort_by if sort_by in SKILL_SORT_FIELDS else "created_at"
    key = "avg_rating" if field == "rating" else field
    asc = str(order).upper() == "ASC" if order is not None else False
    if asc:
        return [F.asc_nulls_last(key), F.asc("id")]
    return [F.desc_nulls_first(key), F.desc("id")]


def browse_skills(t: Tables, category=None, skill_level=None, search=None, min_rating=None,
                  sort_by="created_at", order="DESC", page=1, limit=20) -> DataFrame:
    """One filtered, sorted page of the public skill catalog.

    Skills whose owner exists; exact category and level; title or
    description contains ``search``; the raw mean rating is at least
    ``min_rating`` (unrated skills drop out; ignored when not numeric).
    """
    p, lim = page_args(page, limit)
    f = _browse_frame(t, category, skill_level, search, min_rating)
    return f.orderBy(*_sort_columns(sort_by, order)).offset((p - 1) * lim).limit(lim)


def browse_skills_totals(t: Tables, category=None, skill_level=None, search=None,
                         min_rating=None, page=1, limit=20) -> DataFrame:
    """Paging totals for a skill-catalog query: page, limit, total, pages."""
    p, lim = page_args(page, limit)
    f = _browse_frame(t, category, skill_level, search, min_rating)
    return f.agg(F.count(F.lit(1)).alias("total")).select(
        F.lit(p).cast("long").alias("page"),
        F.lit(lim).cast("long").alias("limit"),
        F.col("total").cast("long").alias("total"),
        F.ceil(F.col("total") / F.lit(lim)).cast("long").alias("pages"),
    )


BROWSE_SKILLS_PARAMS = dict(category="Data Science", search="ka", min_rating="3",
                            sort_by="rating", order="asc", page=2, limit=50)

_BROWSE_CORE_SQL = """
WITH s AS (SELECT DISTINCT * FROM skillshowcase),
     u AS (SELECT DISTINCT * FROM users),
     e AS (SELECT DISTINCT * FROM skill_endorsements),
     m AS (SELECT s.id, s.user_id, s.title, s.description, s.category, s.skill_level,
                  s.portfolio_url, s.file_path, s.created_at,
                  u.first_name || ' ' || u.last_name AS user_name, u.profile_image AS user_image,
                  coalesce(avg(e.rating), 0.0) AS avg_rating,
                  CAST(count(e.id) AS BIGINT) AS endorsement_count
           FROM s JOIN u ON s.user_id = u.id LEFT JOIN e ON e.skill_id = s.id
           WHERE s.category = 'Data Science'
             AND (lower(s.title) LIKE '%ka%' OR lower(s.description) LIKE '%ka%')
           GROUP BY ALL HAVING avg(e.rating) >= 3)
"""

BROWSE_SKILLS_SQL = _BROWSE_CORE_SQL + """
SELECT * FROM m ORDER BY avg_rating ASC, id ASC LIMIT 50 OFFSET 50
"""

BROWSE_SKILLS_TOTALS_SQL = _BROWSE_CORE_SQL + """
SELECT CAST(2 AS BIGINT) AS page, CAST(50 AS BIGINT) AS "limit",
       CAST(count(*) AS BIGINT) AS total, CAST(ceil(count(*) / 50.0) AS BIGINT) AS pages FROM m
"""


def _endorsers(t: Tables) -> DataFrame:
    return t.users.select(
        F.col("id").alias("eu_id"),
        full_name("first_name", "last_name").alias("endorser_name"),
        F.col("profile_image").alias("endorser_image"),
    )


def skill_endorsement_list(t: Tables, skills: DataFrame | None = None) -> DataFrame:
    """Every endorsement with its endorser's name and picture, newest first per skill."""
    e = _select_keys(t.skill_endorsements, skills, "skill_id")
    u = _endorsers(t)
    return (
        e.join(u, e["endorser_id"] == u["eu_id"], "inner")
        .select(*COLUMNS["skill_endorsements"], "endorser_name", "endorser_image")
        .orderBy("skill_id", F.desc("created_at"), F.desc("id"))
    )


SKILL_ENDORSEMENT_LIST_SQL = """
WITH e AS (SELECT DISTINCT * FROM skill_endorsements), u AS (SELECT DISTINCT * FROM users)
SELECT e.*, u.first_name || ' ' || u.last_name AS endorser_name, u.profile_image AS endorser_image
FROM e JOIN u ON u.id = e.endorser_id
"""


def skill_details(t: Tables, skills: DataFrame | None = None) -> DataFrame:
    """Each skill's detail page with its owner and its endorsements nested, newest first.

    The nested list is as long as the skill's endorsement count; for skills
    with very many endorsements, ``skill_endorsement_list`` is the flat form.
    """
    s = _select_keys(t.skillshowcase, skills, "id")
    owners = t.users.select(
        F.col("id").alias("owner_id"),
        full_name("first_name", "last_name").alias("user_name"),
        F.col("profile_image").alias("user_image"),
        F.col("bio").alias("user_bio"),
    )
    s = s.join(owners, s["user_id"] == owners["owner_id"], "inner").drop("owner_id")
    e = t.skill_endorsements.join(
        s.select(F.col("id").alias("sid")), F.col("skill_id") == F.col("sid"), "left_semi"
    )
    u = _endorsers(t)
    e = e.join(u, e["endorser_id"] == u["eu_id"], "inner")
    entry = F.struct(
        F.col("created_at").alias("k1"),
        F.col("id").alias("k2"),
        F.struct(*COLUMNS["skill_endorsements"], "endorser_name", "endorser_image").alias("v"),
    )
    nested = e.groupBy(F.col("skill_id").alias("sid")).agg(
        F.sort_array(F.collect_list(entry), asc=False).alias("items")
    ).select("sid", F.transform("items", lambda x: x["v"]).alias("endorsements"))
    out = s.join(nested, s["id"] == nested["sid"], "left")
    empty = F.array().cast(nested.schema["endorsements"].dataType)
    return out.select(
        *COLUMNS["skillshowcase"], "user_name", "user_image", "user_bio",
        F.coalesce("endorsements", empty).alias("endorsements"),
    )


def _instructors(t: Tables, extra: bool = False) -> DataFrame:
    cols = [
        F.col("id").alias("instr_id"),
        full_name("first_name", "last_name").alias("instructor_name"),
    ]
    if extra:
        cols += [F.col("bio").alias("instructor_bio"),
                 F.col("profile_image").alias("instructor_image")]
    return t.users.select(*cols)


def course_catalog(t: Tables, category=None, difficulty=None, search=None) -> DataFrame:
    """The active course catalog with instructor names and enrollment counts, newest first."""
    c = t.where("courses", F.col("is_active"))
    if category not in (None, ""):
        c = c.filter(F.col("category") == category)
    if difficulty not in (None, ""):
        c = c.filter(F.col("difficulty_level") == difficulty)
    if search not in (None, ""):
        c = c.filter(contains_ci("title", search) | contains_ci("description", search))
    i = _instructors(t)
    st = enrollment_stats(t.enrollments)
    j = c.join(i, c["instructor_id"] == i["instr_id"], "left").join(
        st, c["id"] == st["course_id"], "left"
    )
    return j.select(
        *COLUMNS["courses"], "instructor_name",
        F.coalesce("enrolled", F.lit(0)).cast("long").alias("enrollment_count"),
    ).orderBy(F.desc("created_at"), F.desc("id"))


COURSE_CATALOG_SQL = """
WITH c AS (SELECT DISTINCT * FROM courses WHERE is_active),
     u AS (SELECT DISTINCT * FROM users),
     e AS (SELECT DISTINCT * FROM enrollments)
SELECT c.*, u.first_name || ' ' || u.last_name AS instructor_name,
       CAST((SELECT count(*) FROM e WHERE e.course_id = c.id) AS BIGINT) AS enrollment_count
FROM c LEFT JOIN u ON u.id = c.instructor_id
"""


def course_details(t: Tables, courses: DataFrame | None = None) -> DataFrame:
    """Detail page of every course, inactive too, with instructor profile and enrollment figures."""
    c = _select_keys(t.courses, courses, "id")
    i = _instructors(t, extra=True)
    st = enrollment_stats(t.enrollments)
    j = c.join(i, c["instructor_id"] == i["instr_id"], "left").join(
        st, c["id"] == st["course_id"], "left"
    )
    return j.select(
        *COLUMNS["courses"], "instructor_name", "instructor_bio", "instructor_image",
        F.coalesce("enrolled", F.lit(0)).cast("long").alias("enrollment_count"),
        round_ratio("progress_sum", "progress_n").alias("avg_progress"),
    )


COURSE_DETAILS_SQL = """
WITH c AS (SELECT DISTINCT * FROM courses),
     u AS (SELECT DISTINCT * FROM users),
     e AS (SELECT DISTINCT * FROM enrollments),
     st AS (SELECT course_id, count(*) AS n, sum(progress_percentage) AS ps,
                   count(progress_percentage) AS pn FROM e GROUP BY course_id)
SELECT c.*, u.first_name || ' ' || u.last_name AS instructor_name, u.bio AS instructor_bio,
       u.profile_image AS instructor_image, CAST(coalesce(st.n, 0) AS BIGINT) AS enrollment_count,
       CASE WHEN coalesce(st.pn, 0) = 0 THEN NULL
            ELSE sign(st.ps) * ((200 * abs(st.ps) + st.pn) // (2 * st.pn)) / 100.0 END
         AS avg_progress
FROM c LEFT JOIN u ON u.id = c.instructor_id LEFT JOIN st ON st.course_id = c.id
"""


def user_enrollments(t: Tables, users: DataFrame | None = None) -> DataFrame:
    """Each user's enrollments with course title, description, category and level."""
    e = _select_keys(t.enrollments, users, "user_id")
    c = t.courses.select(
        F.col("id").alias("cid"), "title", "description", "category", "difficulty_level"
    )
    return (
        e.join(c, e["course_id"] == c["cid"], "inner")
        .select(*COLUMNS["enrollments"], "title", "description", "category", "difficulty_level")
        .orderBy("user_id", F.desc("enrolled_at"), F.desc("id"))
    )


USER_ENROLLMENTS_SQL = """
WITH e AS (SELECT DISTINCT * FROM enrollments), c AS (SELECT DISTINCT * FROM courses)
SELECT e.*, c.title, c.description, c.category, c.difficulty_level
FROM e JOIN c ON c.id = e.course_id
"""


def _employers(t: Tables) -> DataFrame:
    return t.users.select(
        F.col("id").alias("emp_id"), full_name("first_name", "last_name").alias("employer_name")
    )


def opportunity_board(t: Tables, type=None, location=None, remote=None, search=None) -> DataFrame:
    """Active openings with employer names and application counts, newest first."""
    o = t.where("opportunities", F.col("is_active"))
    if type not in (None, ""):
        o = o.filter(F.col("type") == type)
    if location not in (None, ""):
        o = o.filter(contains_ci("location", location))
    if remote is True or str(remote).lower() == "true":
        o = o.filter(is_true("is_remote"))
    if search not in (None, ""):
        o = o.filter(contains_ci("title", search) | contains_ci("description", search))
    emp = _employers(t)
    st = application_stats(t.applications)
    j = o.join(emp, o["employer_id"] == emp["emp_id"], "left").join(
        st, o["id"] == st["opportunity_id"], "left"
    )
    return j.select(
        *COLUMNS["opportunities"], "employer_name",
        F.coalesce("applied", F.lit(0)).cast("long").alias("application_count"),
    ).orderBy(F.desc("created_at"), F.desc("id"))


OPPORTUNITY_BOARD_SQL = """
WITH o AS (SELECT DISTINCT * FROM opportunities WHERE is_active),
     u AS (SELECT DISTINCT * FROM users),
     a AS (SELECT DISTINCT * FROM applications)
SELECT o.*, u.first_name || ' ' || u.last_name AS employer_name,
       CAST((SELECT count(*) FROM a WHERE a.opportunity_id = o.id) AS BIGINT) AS application_count
FROM o LEFT JOIN u ON u.id = o.employer_id
"""


def opportunity_applicants(t: Tables, opportunities: DataFrame | None = None) -> DataFrame:
    """Each opening's applications with applicant contact and background, latest first."""
    a = _select_keys(t.applications, opportunities, "opportunity_id")
    u = t.users.select(
        F.col("id").alias("uid"),
        full_name("first_name", "last_name").alias("applicant_name"),
        F.col("email").alias("applicant_email"),
        "profile_image", "bio", "education", "experience",
    )
    return (
        a.join(u, a["applicant_id"] == u["uid"], "inner")
        .drop("uid")
        .orderBy("opportunity_id", F.desc("applied_at"), F.desc("id"))
    )


OPPORTUNITY_APPLICANTS_SQL = """
WITH a AS (SELECT DISTINCT * FROM applications), u AS (SELECT DISTINCT * FROM users)
SELECT a.*, u.first_name || ' ' || u.last_name AS applicant_name, u.email AS applicant_email,
       u.profile_image, u.bio, u.education, u.experience
FROM a JOIN u ON u.id = a.applicant_id
"""


def user_applications(t: Tables, users: DataFrame | None = None) -> DataFrame:
    """Each user's applications with the opening's title, type, location and employer."""
    a = _select_keys(t.applications, users, "applicant_id")
    o = t.opportunities.select(
        F.col("id").alias("oid"), F.col("title").alias("opportunity_title"),
        F.col("type").alias("opportunity_type"), "location", "employer_id",
    )
    emp = _employers(t)
    oe = o.join(emp, o["employer_id"] == emp["emp_id"], "inner")
    return (
        a.join(oe, a["opportunity_id"] == oe["oid"], "inner")
        .select(*COLUMNS["applications"], "opportunity_title", "opportunity_type", "location",
                "employer_name")
        .orderBy("applicant_id", F.desc("applied_at"), F.desc("id"))
    )


USER_APPLICATIONS_SQL = """
WITH a AS (SELECT DISTINCT * FROM applications), o AS (SELECT DISTINCT * FROM opportunities),
     u AS (SELECT DISTINCT * FROM users)
SELECT a.*, o.title AS opportunity_title, o.type AS opportunity_type, o.location,
       u.first_name || ' ' || u.last_name AS employer_name
FROM a JOIN o ON o.id = a.opportunity_id JOIN u ON u.id = o.employer_id
"""


def user_mentorships(t: Tables, users: DataFrame | None = None) -> DataFrame:
    """Each user's mentorships in any status, as mentor or mentee, with both names."""
    m = t.mentorships
    mentor = t.users.select(F.col("id").alias("mr_id"),
                            full_name("first_name", "last_name").alias("mentor_name"))
    mentee = t.users.select(F.col("id").alias("me_id"),
                            full_name("first_name", "last_name").alias("mentee_name"))
    j = m.join(mentor, m["mentor_id"] == mentor["mr_id"], "inner").join(
        mentee, m["mentee_id"] == mentee["me_id"], "inner"
    )
    j = j.withColumn("user_id", F.explode(F.array_distinct(F.array("mentor_id", "mentee_id"))))
    j = _select_keys(j, users, "user_id")
    return j.select("user_id", *COLUMNS["mentorships"], "mentor_name", "mentee_name").orderBy(
        "user_id", F.desc("created_at"), F.desc("id")
    )


USER_MENTORSHIPS_SQL = """
WITH m AS (SELECT DISTINCT * FROM mentorships), u AS (SELECT DISTINCT * FROM users),
     j AS (SELECT m.*, a.first_name || ' ' || a.last_name AS mentor_name,
                  b.first_name || ' ' || b.last_name AS mentee_name
           FROM m JOIN u a ON a.id = m.mentor_id JOIN u b ON b.id = m.mentee_id),
     k AS (SELECT mentor_id AS user_id, * FROM j UNION SELECT mentee_id AS user_id, * FROM j)
SELECT user_id, id, mentor_id, mentee_id, status, focus_area, started_at, ended_at, created_at,
       mentor_name, mentee_name FROM k
"""


def view_requests(t: Tables) -> DataFrame:
    return t.where("change_requests", F.col("kind") == "view_mentorship").select(
        "seq", "actor_id", "mentorship_id"
    )


def mentorship_details(t: Tables, requests: DataFrame | None = None) -> DataFrame:
    """The mentorship behind each view request whose actor takes part in it.

    ``requests`` holds (seq, actor_id, mentorship_id). The join is an
    equi-join on the mentorship id with the participant test as a residual,
    so it never pairs a request with more than one row.
    """
    r = requests if requests is not None else view_requests(t)
    m = t.mentorships
    j = r.join(m, r["mentorship_id"] == m["id"], "inner").filter(
        (F.col("actor_id") == F.col("mentor_id")) | (F.col("actor_id") == F.col("mentee_id"))
    )
    return j.select("seq", *[m[c] for c in COLUMNS["mentorships"]])


MENTORSHIP_DETAILS_SQL = """
WITH r AS (SELECT DISTINCT seq, actor_id, mentorship_id FROM change_requests
           WHERE kind = 'view_mentorship'),
     m AS (SELECT DISTINCT * FROM mentorships)
SELECT r.seq, m.* FROM r JOIN m ON m.id = r.mentorship_id
WHERE r.actor_id = m.mentor_id OR r.actor_id = m.mentee_id
"""


def complete_profiles(t: Tables, users: DataFrame | None = None) -> DataFrame:
    """Each user's complete profile: the public profile, their skills ordered
    by rating then endorsement count (an empty list when none), enrollment
    statistics and active-mentorship counts, as nested records.

    The skill list is as long as the user's skills; ``user_skills`` is the
    flat form for users with very many skills.
    """
    from mentorloom.operators.reports import user_enrollment_stats, user_mentorship_stats

    prof = user_profiles(t, users)
    sk = user_skills(t, users, by=None)
    entry = F.struct(
        (-F.col("avg_rating")).alias("k1"), (-F.col("endorsement_count")).alias("k2"),
        (-F.col("id")).alias("k3"),
        F.struct(*sk.columns).alias("v"),
    )
    lists = sk.groupBy(F.col("user_id").alias("sid")).agg(
        F.sort_array(F.collect_list(entry)).alias("items")
    ).select("sid", F.transform("items", lambda x: x["v"]).alias("skills"))
    es = user_enrollment_stats(t, users)
    ms = user_mentorship_stats(t, users)
    j = (prof.join(lists, prof["id"] == lists["sid"], "left")
         .join(es, prof["id"] == es["user_id"], "left")
         .join(ms.withColumnRenamed("user_id", "m_uid"), prof["id"] == F.col("m_uid"), "left"))
    empty = F.array().cast(lists.schema["skills"].dataType)
    return j.select(
        prof["id"].alias("user_id"),
        F.struct(*[prof[c] for c in PROFILE_COLUMNS]).alias("user"),
        F.coalesce("skills", empty).alias("skills"),
        F.struct("total_enrollments", "completed_courses", "avg_progress").alias("courseStats"),
        F.struct("mentoring_count", "being_mentored_count").alias("mentorshipStats"),
    )
