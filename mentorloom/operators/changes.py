"""Validated bulk changes from the platform's request log.

Each operator takes the requests of one kind and applies them, in ``seq``
order, to the tables as given, with the result it would have if the
requests were applied one at a time. No operator loops over requests: every
order dependency has a set-based form.

* **append** (a unique key must be new): validate, then the *first* valid
  request per key wins: ``groupBy(key).agg(min(seq))`` (map-side partial, so a
  key holding a third of the log costs no skew), joined back on ``seq``.
* **overwrite**: validate, then the *last* valid request per key wins:
  ``groupBy(key).agg(max_by(struct, seq))``, left-joined onto the table; the
  request's values replace the old ones even when NULL.
* **remove**: validate, first valid per key, then anti joins for the rows
  that cascade.

New ids are the highest id used plus ``seq`` (positive and unique): repeatable
with no global sort. Entity frames may carry ``_since`` (the seq that created a
row; absent or 0 for stored rows) and ``_until`` (the seq that removed it);
lookups then see a row only between the two, which lets the whole-log job
reuse these operators stage by stage.

Judged requests are stored once; outcomes, tables and notices
derive from them. Every operator returns a ``ChangeResult``: per-request outcomes
(seq, outcome, reason), the applied rows, the updated tables and any notices.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mentorloom.functions.expressions import is_filled, is_true, longer_than, text_or_null
from mentorloom.plans.lineage import store_step
from mentorloom.schema import COLUMNS
from mentorloom.sources.tables import Tables

NOTICE_COLUMNS = ["seq", "user_id", "type", "title", "message", "is_read", "created_at"]


@dataclass
class ChangeResult:
    outcomes: DataFrame
    applied: DataFrame | None = None
    tables: dict[str, DataFrame] = field(default_factory=dict)
    notices: DataFrame | None = None


# ---------------------------------------------------------------- helpers

def requests_of(t: Tables, kind: str) -> DataFrame:
    """Requests of one kind, one row per seq."""
    return t.where("change_requests", F.col("kind") == kind)


def _lifetimes(df: DataFrame) -> DataFrame:
    if "_since" not in df.columns:
        df = df.withColumn("_since", F.lit(0).cast("long"))
    if "_until" not in df.columns:
        df = df.withColumn("_until", F.lit(None).cast("long"))
    return df


def _alive(prefix: str) -> Column:
    """The looked-up row existed at the request's seq."""
    since, until = F.col(f"{prefix}_since"), F.col(f"{prefix}_until")
    return (
        F.col(f"{prefix}_rowid").isNotNull()
        & (F.coalesce(since, F.lit(0)) < F.col("seq"))
        & (until.isNull() | (F.col("seq") < until))
    )


def _lookup(df: DataFrame, prefix: str, key: str, cols: dict[str, str]) -> DataFrame:
    """Entity columns renamed with a prefix, keyed for a left join on ``key``. Ids in
    requests mean stored rows, never rows that earlier requests inserted."""
    df = _lifetimes(df).where("_since = 0")
    sel = [F.col("id").alias(key), F.col("id").alias(f"{prefix}_rowid"),
           F.col("_since").alias(f"{prefix}_since"), F.col("_until").alias(f"{prefix}_until")]
    sel += [F.col(src).alias(dst) for dst, src in cols.items()]
    return df.select(*sel)


def _attach(r: DataFrame, entity: DataFrame, prefix: str, key: str, cols: dict[str, str]) -> DataFrame:
    """Left join of requests to the entity rows they name, keyed on ``key``."""
    return r.join(_lookup(entity, prefix, key, cols), key, "left")


def with_actor(t: Tables, r: DataFrame) -> DataFrame:
    """Attach the actor's role and email from users (as of the request)."""
    j = _attach(r, t.users, "actor", "actor_id",
                {"actor_role_raw": "role", "actor_email": "email"})
    ok = _alive("actor")
    return j.withColumn("actor_exists", ok).withColumn(
        "actor_role", F.when(ok, F.col("actor_role_raw"))
    )


def first_failure(*checks: tuple[str, Column]) -> Column:
    """The reason of the first failing check, NULL when all pass."""
    return F.coalesce(*[F.when(is_true(cond), F.lit(reason)) for reason, cond in checks],
                      F.lit(None).cast("string"))


def outcomes_of(r: DataFrame, reason: str = "_why") -> DataFrame:
    return r.select(
        "seq",
        F.when(F.col(reason).isNull(), F.lit("applied")).otherwise(F.lit("rejected"))
        .alias("outcome"),
        F.col(reason).alias("reason"),
    )


def _admin() -> Column:
    return F.col("actor_role") == F.lit("admin")


def _new_ids(t: Tables, name: str, applied: DataFrame) -> DataFrame:
    """applied with ``new_id``: the highest id that table ``name`` has used, plus seq.

    A bundle that holds only part of a table, or whose deleted rows had higher ids,
    states that id in ``highest_ids``; otherwise the stored rows tell it."""
    if name in t.highest_ids:
        return applied.withColumn("new_id", F.lit(t.highest_ids[name]).cast("long") + F.col("seq"))
    base = t[name].agg(F.coalesce(F.max("id"), F.lit(0)).cast("long").alias("_base"))
    return applied.crossJoin(base).withColumn("new_id", F.col("_base") + F.col("seq")).drop("_base")


def _append(table: DataFrame, rows: DataFrame, name: str) -> DataFrame:
    cols = COLUMNS[name]
    t2 = table
    extra = [c for c in ("_since", "_until") if c in table.columns or c in rows.columns]
    for c in extra:
        if c not in t2.columns:
            t2 = t2.withColumn(c, F.lit(0 if c == "_since" else None).cast("long"))
        if c not in rows.columns:
            rows = rows.withColumn(c, F.lit(0 if c == "_since" else None).cast("long"))
    return t2.select(*cols, *extra).unionByName(rows.select(*cols, *extra))


def _overwrite(table: DataFrame, latest: DataFrame, key: str, values: list[str],
               target_cols: list[str]) -> DataFrame:
    """Replace ``target_cols`` of matched rows by ``latest``'s struct ``v`` fields."""
    lk = latest.select(F.col(key).alias("_k"), "v")
    j = table.join(lk, table["id"] == lk["_k"], "left")
    out = []
    for c in table.columns:
        if c in target_cols:
            src = values[target_cols.index(c)]
            out.append(F.when(F.col("_k").isNotNull(), F.col(f"v.{src}")).otherwise(table[c])
                       .alias(c))
        else:
            out.append(table[c])
    return j.select(*out)


def _latest(applied: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Per key, the values of the last applied request (by seq)."""
    return applied.groupBy(key).agg(F.max_by(F.struct(*cols), F.col("seq")).alias("v"))


def _firsts(cands: DataFrame, keys: list[str]) -> DataFrame:
    """seq of the first candidate per key, flagged ``_first``."""
    return cands.groupBy(*keys).agg(F.min("seq").alias("seq")).select(
        "seq", F.lit(True).alias("_first")
    )


def notices(df: DataFrame, user: Column, type_: str, title: str, message: Column) -> DataFrame:
    """Notice rows (one per request) stamped with the request's ts, unread."""
    return df.select(
        "seq", user.cast("long").alias("user_id"), F.lit(type_).alias("type"),
        F.lit(title).alias("title"), message.alias("message"), F.lit(False).alias("is_read"),
        F.col("ts").alias("created_at"),
    )


def append_notices(t: Tables, new: DataFrame) -> DataFrame:
    """The notifications table with notice rows appended (id = highest id + seq)."""
    rows = _new_ids(t, "notifications", new).withColumn("id", F.col("new_id")).withColumn(
        "_since", F.col("seq"))
    return _append(t.notifications, rows, "notifications")


# ----------------------------------------------------------------- users

def register_users(t: Tables, r: DataFrame | None = None) -> ChangeResult:
    """New accounts: four required fields, length limits, and an email that is
    new (exactly) among users and earlier applied requests."""
    r = r if r is not None else requests_of(t, "register_user")
    r = r.withColumn("_r0", first_failure(
        ("missing_field", ~(is_filled("email") & is_filled("password_hash")
                            & is_filled("first_name") & is_filled("last_name"))),
        ("too_long", longer_than("email", 255) | longer_than("first_name", 255)
         | longer_than("last_name", 255) | longer_than("role", 50)),
    ))
    cands = r.filter(F.col("_r0").isNull())
    # An email is taken for a request when an account holding it existed
    # before the request's seq (stored accounts exist from the start).
    held = _lifetimes(t.users).groupBy("email").agg(
        F.min(F.coalesce("_since", F.lit(0))).alias("_held_since"))
    free = cands.join(held, "email", "left").filter(
        F.col("_held_since").isNull() | (F.col("_held_since") >= F.col("seq")))
    firsts = _firsts(free, ["email"])
    r = r.join(firsts, "seq", "left").withColumn(
        "_why", F.coalesce("_r0", F.when(F.col("_first").isNull(), F.lit("duplicate"))))
    r = store_step(r)
    applied = _new_ids(t, "users", r.filter(F.col("_why").isNull()))
    rows = applied.select(
        F.col("new_id").alias("id"), "email", "password_hash", "first_name", "last_name",
        F.coalesce("role", F.lit("student")).alias("role"),
        *[F.lit(None).cast("string").alias(c) for c in
          ("bio", "education", "experience", "phone", "location", "profile_image")],
        F.lit(False).alias("is_verified"), F.col("ts").alias("created_at"),
        F.col("ts").alias("updated_at"), F.col("seq").alias("_since"),
    )
    return ChangeResult(
        outcomes=outcomes_of(r),
        applied=rows.drop("password_hash", "_since"),
        tables={"users": _append(t.users, rows, "users")},
    )


_PROFILE_FIELDS = ["bio", "education", "experience", "phone", "location"]


def update_profiles(t: Tables, r: DataFrame | None = None) -> ChangeResult:
    """Self or admin replaces bio, education, experience, phone and location
    together (NULL erases) and sets updated_at; unknown users are no-ops."""
    r = with_actor(t, r if r is not None else requests_of(t, "update_profile"))
    r = r.withColumn("_why", first_failure(
        ("missing_field", F.col("user_id").isNull()),
        ("forbidden", ~(is_true(F.col("actor_id") == F.col("user_id")) | is_true(_admin()))),
        ("too_long", longer_than("phone", 20) | longer_than("location", 255)),
    ))
    r = store_step(r)
    applied = r.filter(F.col("_why").isNull())
    latest = _latest(applied, "user_id", _PROFILE_FIELDS + ["ts"])
    users = _overwrite(t.users, latest, "user_id", _PROFILE_FIELDS + ["ts"],
                       _PROFILE_FIELDS + ["updated_at"])
    return ChangeResult(outcomes_of(r), applied.select("seq", "ts", "user_id", *_PROFILE_FIELDS),
                        {"users": users})


def set_profile_images(t: Tables, r: DataFrame | None = None) -> ChangeResult:
    """The user alone sets profile_image to a required path of at most 255
    characters; updated_at is left alone."""
    r = r if r is not None else requests_of(t, "set_profile_image")
    r = r.withColumn("_why", first_failure(
        ("missing_field", F.col("user_id").isNull()),
        ("forbidden", ~is_true(F.col("actor_id") == F.col("user_id"))),
        ("missing_field", ~is_filled("path")),
        ("too_long", longer_than("path", 255)),
    ))
    r = store_step(r)
    applied = r.filter(F.col("_why").isNull())
    latest = _latest(applied, "user_id", ["path"])
    users = _overwrite(t.users, latest, "user_id", ["path"], ["profile_image"])
    return ChangeResult(outcomes_of(r), applied.select("seq", "user_id", "path"),
                        {"users": users})


def _user_target(t: Tables, r: DataFrame) -> DataFrame:
    r = _attach(r, t.users, "target", "user_id", {})
    return r.withColumn("target_exists", _alive("target"))


def set_verification(t: Tables, r: DataFrame | None = None) -> ChangeResult:
    """Admins set is_verified and updated_at; every applied request notifies the user."""
    r = with_actor(t, r if r is not None else requests_of(t, "set_verification"))
    r = _user_target(t, r)
    r = r.withColumn("_why", first_failure(
        ("missing_field", F.col("user_id").isNull()),
        ("forbidden", ~is_true(_admin())),
        ("foreign_key", ~F.col("target_exists")),
    ))
    r = store_step(r)
    applied = r.filter(F.col("_why").isNull())
    latest = _latest(applied, "user_id", ["is_verified", "ts"])
    users = _overwrite(t.users, latest, "user_id", ["is_verified", "ts"],
                       ["is_verified", "updated_at"])
    n = notify_verification(applied)
    return ChangeResult(outcomes_of(r), applied.select("seq", "ts", "user_id", "is_verified"),
                        {"users": users, "notifications": append_notices(t, n)}, n)


def notify_verification(applied: DataFrame) -> DataFrame:
    msg = F.when(is_true("is_verified"), F.lit("Your account has been verified!")).otherwise(
        F.lit("Your account verification has been revoked."))
    return notices(applied, F.col("user_id"), "verification", "Verification Update", msg)


# ---------------------------------------------------------------- skills

_SKILL_LIMITS = (("title", 255), ("category", 255), ("skill_level", 50),
                 ("portfolio_url", 500), ("file_path", 500))


def _too_long(limits) -> Column:
    cond = F.lit(False)
    for c, n in limits:
        cond = cond | longer_than(c, n)
    return cond


def add_skills(t: Tables, r: DataFrame | None = None) -> ChangeResult:
    """Skills added to the actor's showcase: title and category required."""
    r = with_actor(t, r if r is not None else requests_of(t, "add_skill"))
    r = r.withColumn("_why", first_failure(
        ("missing_field", ~(is_filled("title") & is_filled("category"))),
        ("too_long", _too_long(_SKILL_LIMITS)),
        ("foreign_key", ~F.col("actor_exists")),
    ))
    r = store_step(r)
    applied = _new_ids(t, "skillshowcase", r.filter(F.col("_why").isNull()))
    rows = applied.select(
        F.col("new_id").alias("id"), F.col("actor_id").alias("user_id"), "title", "description",
        "category", "skill_level", "portfolio_url", "file_path", F.col("ts").alias("created_at"),
        F.col("seq").alias("_since"),
    )
    return ChangeResult(outcomes_of(r), rows.drop("_since"),
                        {"skillshowcase": _append(t.skillshowcase, rows, "skillshowcase")})


def _skill_target(t: Tables, r: DataFrame) -> DataFrame:
    r = _attach(r, t.skillshowcase, "sk", "skill_id",
                {"sk_owner": "user_id", "sk_title": "title"})
    return r.withColumn("skill_present", _alive("sk"))


_SKILL_EDIT = ["title", "description", "category", "skill_level", "portfolio_url"]


def update_skills(t: Tables, r: DataFrame | None = None) -> ChangeResult:
    """Owners or admins replace title, description, category, level and
    portfolio link of a present skill (NULL erases)."""
    r = with_actor(t, r if r is not None else requests_of(t, "update_skill"))
    r = _skill_target(t, r)
    r = r.withColumn("_why", first_failure(
        ("missing_field", F.col("skill_id").isNull()),
        ("not_found", ~F.col("skill_present")),
        ("forbidden", ~(is_true(F.col("actor_id") == F.col("sk_owner")) | is_true(_admin()))),
        ("missing_field", ~(is_filled("title") & is_filled("category"))),
        ("too_long", _too_long(_SKILL_LIMITS)),
    ))
    r = store_step(r)
    applied = r.filter(F.col("_why").isNull())
    latest = _latest(applied, "skill_id", _SKILL_EDIT)
    skills = _overwrite(t.skillshowcase, latest, "skill_id", _SKILL_EDIT, _SKILL_EDIT)
    return ChangeResult(outcomes_of(r), applied.select("seq", "skill_id", *_SKILL_EDIT),
                        {"skillshowcase": skills})


def _remove_skills(t: Tables, removed: DataFrame) -> dict[str, DataFrame]:
    """Tables without the removed skills (``removed`` has skill_id, seq) and
    their endorsements. Rows carrying lifetimes are closed rather than dropped."""
    gone = removed.select(F.col("skill_id").alias("_gid"), F.col("seq").alias("_gseq"))
    out = {}
    for name, key in (("skillshowcase", "id"), ("skill_endorsements", "skill_id")):
        df = t[name]
        if "_since" in df.columns:
            j = df.join(gone, df[key] == gone["_gid"], "left")
            until = F.when(F.col("_gseq").isNotNull()
                           & (F.coalesce("_until", F.lit(None).cast("long")).isNull()),
                           F.col("_gseq")).otherwise(F.col("_until"))
            out[name] = j.withColumn("_until", until).drop("_gid", "_gseq")
        else:
            out[name] = df.join(gone, df[key] == gone["_gid"], "left_anti")
    return out


def delete_skills(t: Tables, r: DataFrame | None = None) -> ChangeResult:
    """The owner (no admin override) removes a present skill and its
    endorsements; a second delete of the same skill is not_found."""
    r = r if r is not None else requests_of(t, "delete_skill")
    r = _skill_target(t, r)
    ok = F.col("skill_present") & is_true(F.col("actor_id") == F.col("sk_owner"))
    firsts = _firsts(r.filter(ok), ["skill_id"])
    r = r.join(firsts, "seq", "left").withColumn("_why", first_failure(
        ("missing_field", F.col("skill_id").isNull()),
        ("not_found", F.col("_first").isNull()),
    ))
    r = store_step(r)
    applied = r.filter(F.col("_why").isNull())
    tables = _remove_skills(t, applied.select("skill_id", "seq"))
    return ChangeResult(outcomes_of(r), applied.select("seq", "skill_id"), tables)


def moderate_skills(t: Tables, r: DataFrame | None = None) -> ChangeResult:
    """Admins moderate skills; 'reject' on a present skill removes it (with its
    endorsements) and notifies its owner. Other actions are no-ops."""
    r = with_actor(t, r if r is not None else requests_of(t, "moderate_skill"))
    r = _skill_target(t, r)
    r = r.withColumn("_why", first_failure(
        ("missing_field", F.col("skill_id").isNull()),
        ("forbidden", ~is_true(_admin())),
    ))
    r = store_step(r)
    applied = r.filter(F.col("_why").isNull())
    removing = applied.filter((F.col("action") == "reject") & F.col("skill_present"))
    firsts = _firsts(removing, ["skill_id"])
    removed = removing.join(firsts, "seq", "left_semi")
    tables = _remove_skills(t, removed.select("skill_id", "seq"))
    n = notify_moderation(removed)
    tables["notifications"] = append_notices(t, n)
    return ChangeResult(outcomes_of(r), removed.select("seq", "skill_id"), tables, n)


def notify_moderation(removed: DataFrame) -> DataFrame:
    msg = F.concat(F.lit('Your skill "'), text_or_null("sk_title"),
                   F.lit('" has been removed. Reason: '), text_or_null("reason"))
    return notices(removed, F.col("sk_owner"), "moderation", "Content Moderated", msg)


def _pair_rows(df: DataFrame, a: str, b: str) -> DataFrame:
    return _lifetimes(df).select(F.col(a).alias("_pa"), F.col(b).alias("_pb"),
                                 F.col("_since").alias("_ps"), F.col("_until").alias("_pu"))


def _stored_pair_alive(r: DataFrame, pairs: DataFrame, a: str, b: str) -> DataFrame:
    """Flag ``pair_alive``: a row with this pair existed at the request's seq."""
    hit = r.select("seq", a, b).join(
        pairs, (F.col(a) == F.col("_pa")) & (F.col(b) == F.col("_pb")), "inner"
    ).filter((F.coalesce("_ps", F.lit(0)) < F.col("seq"))
             & (F.col("_pu").isNull() | (F.col("seq") < F.col("_pu"))))
    flags = hit.select("seq").distinct().withColumn("pair_alive", F.lit(True))
    return r.join(flags, "seq", "left").withColumn("pair_alive", is_true("pair_alive"))


def add_endorsements(t: Tables, r: DataFrame | None = None) -> ChangeResult:
    """One endorsement per skill and endorser: rating 1–5 required; a pair
    stored or applied earlier is a duplicate; the skill and actor must exist."""
    r = with_actor(t, r if r is not None else requests_of(t, "add_endorsement"))
    r = _skill_target(t, r).withColumn("endorser", F.col("actor_id"))
    r = _stored_pair_alive(r, _pair_rows(t.skill_endorsements, "skill_id", "endorser_id"),
                           "skill_id", "endorser")
    r0 = first_failure(
        ("missing_field", F.col("skill_id").isNull()),
        ("missing_field", ~is_filled("rating", numeric=True)),
        ("out_of_range", ~F.col("rating").between(1, 5)),
        ("duplicate", F.col("pair_alive")),
        ("foreign_key", ~(F.col("skill_present") & F.col("actor_exists"))),
    )
    r = r.withColumn("_r0", r0)
    firsts = _firsts(r.filter(F.col("_r0").isNull()), ["skill_id", "endorser"])
    r = r.join(firsts, "seq", "left").withColumn(
        "_why", F.coalesce("_r0", F.when(F.col("_first").isNull(), F.lit("duplicate"))))
    r = store_step(r)
    applied = _new_ids(t, "skill_endorsements", r.filter(F.col("_why").isNull()))
    rows = applied.select(
        F.col("new_id").alias("id"), "skill_id", F.col("actor_id").alias("endorser_id"), "rating",
        "comment", F.col("ts").alias("created_at"), F.col("seq").alias("_since"),
    )
    return ChangeResult(outcomes_of(r), rows.drop("_since"), {
        "skill_endorsements": _append(t.skill_endorsements, rows, "skill_endorsements")})


# --------------------------------------------------------------- courses

def add_courses(t: Tables, r: DataFrame | None = None) -> ChangeResult:
    """Instructors or admins create active courses they teach; NULL price means 0."""
    r = with_actor(t, r if r is not None else requests_of(t, "add_course"))
    r = r.withColumn("_why", first_failure(
        ("forbidden", ~is_true(F.col("actor_role").isin("instructor", "admin"))),
        ("missing_field", ~(is_filled("title") & is_filled("description")
                            & is_filled("category"))),
        ("too_long", _too_long((("title", 255), ("category", 255), ("difficulty_level", 50)))),
    ))
    r = store_step(r)
    applied = _new_ids(t, "courses", r.filter(F.col("_why").isNull()))
    rows = applied.select(
        F.col("new_id").alias("id"), "title", "description", F.col("actor_id").alias("instructor_id"),
        "category", "difficulty_level", "duration_hours",
        F.coalesce("price", F.lit(0).cast("decimal(10,2)")).alias("price"),
        F.lit(True).alias("is_active"), F.col("ts").alias("created_at"),
        F.col("seq").alias("_since"),
    )
    return ChangeResult(outcomes_of(r), rows.drop("_since"),
                        {"courses": _append(t.courses, rows, "courses")})


def _course_target(t: Tables, r: DataFrame) -> DataFrame:
    r = _attach(r, t.courses, "co", "course_id", {"co_title": "title"})
    return r.withColumn("course_exists", _alive("co"))


def add_enrollments(t: Tables, r: DataFrame | None = None) -> ChangeResult:
    """One enrollment per actor and course, starting at 0 progress."""
    r = with_actor(t, r if r is not None else requests_of(t, "enroll"))
    r = _course_target(t, r).withColumn("learner", F.col("actor_id"))
    r = _stored_pair_alive(r, _pair_rows(t.enrollments, "user_id", "course_id"),
                           "learner", "course_id")
    r = r.withColumn("_r0", first_failure(
        ("missing_field", F.col("course_id").isNull()),
        ("duplicate", F.col("pair_alive")),
        ("foreign_key", ~(F.col("course_exists") & F.col("actor_exists"))),
    ))
    firsts = _firsts(r.filter(F.col("_r0").isNull()), ["learner", "course_id"])
    r = r.join(firsts, "seq", "left").withColumn(
        "_why", F.coalesce("_r0", F.when(F.col("_first").isNull(), F.lit("duplicate"))))
    r = store_step(r)
    applied = _new_ids(t, "enrollments", r.filter(F.col("_why").isNull()))
    rows = applied.select(
        F.col("new_id").alias("id"), F.col("actor_id").alias("user_id"), "course_id",
        F.lit(0).alias("progress_percentage"), F.lit(False).alias("completed"),
        F.col("ts").alias("enrolled_at"), F.lit(None).cast("timestamp_ntz").alias("completed_at"),
        F.col("seq").alias("_since"),
    )
    return ChangeResult(outcomes_of(r), rows.drop("_since"),
                        {"enrollments": _append(t.enrollments, rows, "enrollments")})


def update_progress(t: Tables, r: DataFrame | None = None) -> ChangeResult:
    """Progress 0–100 (NULL allowed) on the actor's enrollment; exactly 100
    completes it and notifies the learner, every time."""
    r = r if r is not None else requests_of(t, "update_progress")
    r = r.withColumn("learner", F.col("actor_id"))
    r = _stored_pair_alive(r, _pair_rows(t.enrollments, "user_id", "course_id"),
                           "learner", "course_id")
    r = r.withColumn("_why", first_failure(
        ("missing_field", F.col("course_id").isNull()),
        ("out_of_range", F.col("progress_percentage").isNotNull()
         & ~F.col("progress_percentage").between(0, 100)),
        ("not_found", ~F.col("pair_alive")),
    ))
    r = store_step(r)
    applied = r.filter(F.col("_why").isNull())
    latest = applied.groupBy("learner", "course_id").agg(
        F.max_by(F.struct("progress_percentage", "ts"), F.col("seq")).alias("v"))
    e = t.enrollments
    lk = latest.select(F.col("learner").alias("_u"), F.col("course_id").alias("_c"), "v")
    j = e.join(lk, (e["user_id"] == lk["_u"]) & (e["course_id"] == lk["_c"]), "left")
    hit = F.col("_u").isNotNull()
    done = F.col("v.progress_percentage").eqNullSafe(F.lit(100))
    cols = []
    for c in e.columns:
        if c == "progress_percentage":
            cols.append(F.when(hit, F.col("v.progress_percentage")).otherwise(e[c]).alias(c))
        elif c == "completed":
            cols.append(F.when(hit, done).otherwise(e[c]).alias(c))
        elif c == "completed_at":
            cols.append(F.when(hit, F.when(done, F.col("v.ts"))).otherwise(e[c]).alias(c))
        else:
            cols.append(e[c])
    enrollments = j.select(*cols)
    completing = _course_target(t, applied.filter(
        F.col("progress_percentage").eqNullSafe(F.lit(100))))
    n = notify_completion(completing)
    return ChangeResult(outcomes_of(r), applied.select("seq", "learner", "course_id",
                                                       "progress_percentage"),
                        {"enrollments": enrollments,
                         "notifications": append_notices(t, n)}, n)


def notify_completion(completing: DataFrame) -> DataFrame:
    msg = F.concat(F.lit("Congratulations! You completed: "), text_or_null("co_title"))
    return notices(completing, F.col("actor_id"), "completion", "Course Completed!", msg)


# --------------------------------------------------------- opportunities

_OPP_LIMITS = (("title", 255), ("location", 255), ("type", 50), ("experience_level", 50))
_OPP_EDIT = ["title", "description", "location", "salary_min", "salary_max", "required_skills",
             "experience_level", "is_remote", "application_deadline", "is_active"]


def add_opportunities(t: Tables, r: DataFrame | None = None) -> ChangeResult:
    """Employers or admins post active openings they own."""
    r = with_actor(t, r if r is not None else requests_of(t, "add_opportunity"))
    r = r.withColumn("_why", first_failure(
        ("forbidden", ~is_true(F.col("actor_role").isin("employer", "admin"))),
        ("missing_field", ~(is_filled("title") & is_filled("description") & is_filled("type"))),
        ("too_long", _too_long(_OPP_LIMITS)),
    ))
    r = store_step(r)
    applied = _new_ids(t, "opportunities", r.filter(F.col("_why").isNull()))
    rows = applied.select(
        F.col("new_id").alias("id"), F.col("actor_id").alias("employer_id"), "title",
        "description", "type", "location", "salary_min", "salary_max", "required_skills",
        "experience_level", "is_remote", F.lit(True).alias("is_active"), "application_deadline",
        F.col("ts").alias("created_at"), F.col("seq").alias("_since"),
    )
    return ChangeResult(outcomes_of(r), rows.drop("_since"),
                        {"opportunities": _append(t.opportunities, rows, "opportunities")})


def _opp_target(t: Tables, r: DataFrame) -> DataFrame:
    r = _attach(r, t.opportunities, "op", "opportunity_id",
                {"op_employer": "employer_id", "op_title": "title"})
    return r.withColumn("opp_exists", _alive("op"))


def update_opportunities(t: Tables, r: DataFrame | None = None) -> ChangeResult:
    """The opening's employer or an admin replaces ten columns (NULL erases);
    type and employer stay."""
    r = with_actor(t, r if r is not None else requests_of(t, "update_opportunity"))
    r = _opp_target(t, r)
    r = r.withColumn("_why", first_failure(
        ("missing_field", F.col("opportunity_id").isNull()),
        ("not_found", ~F.col("opp_exists")),
        ("forbidden", ~(is_true(F.col("actor_id") == F.col("op_employer")) | is_true(_admin()))),
        ("missing_field", ~(is_filled("title") & is_filled("description"))),
        ("too_long", _too_long(_OPP_LIMITS)),
    ))
    r = store_step(r)
    applied = r.filter(F.col("_why").isNull())
    latest = _latest(applied, "opportunity_id", _OPP_EDIT)
    opps = _overwrite(t.opportunities, latest, "opportunity_id", _OPP_EDIT, _OPP_EDIT)
    return ChangeResult(outcomes_of(r), applied.select("seq", "opportunity_id", *_OPP_EDIT),
                        {"opportunities": opps})


def add_applications(t: Tables, r: DataFrame | None = None) -> ChangeResult:
    """Students apply once per opening; inactive or expired openings accept."""
    r = with_actor(t, r if r is not None else requests_of(t, "apply"))
    r = _opp_target(t, r).withColumn("applicant", F.col("actor_id"))
    r = _stored_pair_alive(r, _pair_rows(t.applications, "opportunity_id", "applicant_id"),
                           "opportunity_id", "applicant")
    r = r.withColumn("_r0", first_failure(
        ("missing_field", F.col("opportunity_id").isNull()),
        ("forbidden", ~is_true(F.col("actor_role") == "student")),
        ("duplicate", F.col("pair_alive")),
        ("foreign_key", ~F.col("opp_exists")),
    ))
    firsts = _firsts(r.filter(F.col("_r0").isNull()), ["opportunity_id", "applicant"])
    r = r.join(firsts, "seq", "left").withColumn(
        "_why", F.coalesce("_r0", F.when(F.col("_first").isNull(), F.lit("duplicate"))))
    r = store_step(r)
    applied = _new_ids(t, "applications", r.filter(F.col("_why").isNull()))
    rows = applied.select(
        F.col("new_id").alias("id"), "opportunity_id", F.col("actor_id").alias("applicant_id"),
        "cover_letter", "resume_path", F.lit("pending").alias("status"),
        F.col("ts").alias("applied_at"), F.col("seq").alias("_since"),
    )
    return ChangeResult(outcomes_of(r), rows.drop("_since"),
                        {"applications": _append(t.applications, rows, "applications")})


def _titles_then(r: DataFrame, key: str, title: str, edits: DataFrame) -> DataFrame:
    """``r`` with ``title`` as it was at each request's seq: that of the last edit
    (seq, opportunity_id, title) before it, if any. Only requests on edited rows are
    put in order, in one pass over each row's edits and requests."""
    edits = edits.select(F.col("opportunity_id").alias(key), "seq", F.col("title").alias("_edit"))
    asked = r.select(key, "seq").join(edits.select(key).distinct(), key, "left_semi")
    past = Window.partitionBy(key).orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    then = asked.withColumn("_asked", F.lit(True)).unionByName(edits, allowMissingColumns=True).withColumn(
        "_then", F.last("_edit", ignorenulls=True).over(past)).where("_asked").select("seq", "_then")
    return r.join(then, "seq", "left").withColumn(title, F.coalesce("_then", title)).drop("_then")


def update_application_status(t: Tables, r: DataFrame | None = None, edits: DataFrame | None = None) -> ChangeResult:
    """The opening's employer or an admin sets an application's status (any
    string); every applied request notifies the applicant. ``edits`` of openings
    that ``t`` does not show yet give each notice the title of its time."""
    r = with_actor(t, r if r is not None else requests_of(t, "update_application_status"))
    r = _attach(r, t.applications, "ap", "application_id",
                {"ap_opp": "opportunity_id", "ap_applicant": "applicant_id"})
    r = _attach(r, t.opportunities, "apo", "ap_opp",
                {"apo_employer": "employer_id", "apo_title": "title"})
    found = _alive("ap") & _alive("apo")
    r = r.withColumn("_why", first_failure(
        ("missing_field", F.col("application_id").isNull()),
        ("not_found", ~found),
        ("forbidden", ~(is_true(F.col("actor_id") == F.col("apo_employer")) | is_true(_admin()))),
        ("too_long", longer_than("status", 50)),
    ))
    r = store_step(r)
    applied = r.filter(F.col("_why").isNull())
    latest = _latest(applied, "application_id", ["status"])
    apps = _overwrite(t.applications, latest, "application_id", ["status"], ["status"])
    n = notify_application(applied if edits is None else _titles_then(applied, "ap_opp", "apo_title", edits))
    return ChangeResult(outcomes_of(r), applied.select("seq", "application_id", "status"),
                        {"applications": apps,
                         "notifications": append_notices(t, n)}, n)


def notify_application(applied: DataFrame) -> DataFrame:
    msg = F.concat(F.lit('Your application for "'), text_or_null("apo_title"),
                   F.lit('" has been '), text_or_null("status"))
    return notices(applied, F.col("ap_applicant"), "application", "Application Update", msg)


# ----------------------------------------------------------- mentorships

def request_mentorships(t: Tables, r: DataFrame | None = None) -> ChangeResult:
    """Students request a mentor once per pair (any status); a NULL mentor is
    accepted and never collides."""
    r = with_actor(t, r if r is not None else requests_of(t, "request_mentorship"))
    r = _attach(r, t.users, "mn", "mentor_id", {})
    r = r.withColumn("mentee", F.col("actor_id"))
    r = _stored_pair_alive(r, _pair_rows(t.mentorships, "mentor_id", "mentee_id"),
                           "mentor_id", "mentee")
    r = r.withColumn("_r0", first_failure(
        ("forbidden", ~is_true(F.col("actor_role") == "student")),
        ("duplicate", F.col("pair_alive")),
        ("foreign_key", F.col("mentor_id").isNotNull() & ~_alive("mn")),
    ))
    ok = r.filter(F.col("_r0").isNull())
    firsts = _firsts(ok.filter(F.col("mentor_id").isNotNull()), ["mentor_id", "mentee"])
    r = r.join(firsts, "seq", "left").withColumn("_why", F.coalesce(
        "_r0",
        F.when(F.col("mentor_id").isNotNull() & F.col("_first").isNull(), F.lit("duplicate"))))
    r = store_step(r)
    applied = _new_ids(t, "mentorships", r.filter(F.col("_why").isNull()))
    rows = applied.select(
        F.col("new_id").alias("id"), "mentor_id", F.col("actor_id").alias("mentee_id"),
        F.lit("pending").alias("status"), "focus_area",
        F.lit(None).cast("timestamp_ntz").alias("started_at"),
        F.lit(None).cast("timestamp_ntz").alias("ended_at"), F.col("ts").alias("created_at"),
        F.col("seq").alias("_since"),
    )
    return ChangeResult(outcomes_of(r), rows.drop("_since"),
                        {"mentorships": _append(t.mentorships, rows, "mentorships")})


def update_mentorship_status(t: Tables, r: DataFrame | None = None) -> ChangeResult:
    """The link's mentor or an admin sets its status: 'active' sets started_at,
    'completed' or 'cancelled' sets ended_at (anything else clears it); every
    applied request notifies the mentee."""
    r = with_actor(t, r if r is not None else requests_of(t, "update_mentorship_status"))
    r = _attach(r, t.mentorships, "ln", "mentorship_id",
                {"ln_mentor": "mentor_id", "ln_mentee": "mentee_id"})
    r = r.withColumn("_why", first_failure(
        ("missing_field", F.col("mentorship_id").isNull()),
        ("not_found", ~_alive("ln")),
        ("forbidden", ~(is_true(F.col("actor_id") == F.col("ln_mentor")) | is_true(_admin()))),
        ("too_long", longer_than("status", 50)),
    ))
    r = store_step(r)
    applied = r.filter(F.col("_why").isNull())
    latest = applied.groupBy("mentorship_id").agg(
        F.max_by(F.struct("status", "ts"), F.col("seq")).alias("v"),
        F.max_by(F.col("ts"), F.when(F.col("status") == "active", F.col("seq")))
        .alias("started"),
    )
    m = t.mentorships
    lj = latest.select(F.col("mentorship_id").alias("_k"), "v", "started")
    j = m.join(lj, m["id"] == lj["_k"], "left")
    hit = F.col("_k").isNotNull()
    ending = F.col("v.status").isin("completed", "cancelled")
    cols = []
    for c in m.columns:
        if c == "status":
            cols.append(F.when(hit, F.col("v.status")).otherwise(m[c]).alias(c))
        elif c == "started_at":
            cols.append(F.when(hit & F.col("started").isNotNull(), F.col("started"))
                        .otherwise(m[c]).alias(c))
        elif c == "ended_at":
            cols.append(F.when(hit, F.when(is_true(ending), F.col("v.ts"))).otherwise(m[c])
                        .alias(c))
        else:
            cols.append(m[c])
    n = notify_mentorship(applied)
    return ChangeResult(outcomes_of(r), applied.select("seq", "mentorship_id", "status"),
                        {"mentorships": j.select(*cols),
                         "notifications": append_notices(t, n)}, n)


def notify_mentorship(applied: DataFrame) -> DataFrame:
    msg = F.concat(F.lit("Your mentorship status has been updated to: "), text_or_null("status"))
    return notices(applied, F.col("ln_mentee"), "mentorship", "Mentorship Update", msg)


# -------------------------------------------------------------- messages

def send_messages(t: Tables, r: DataFrame | None = None) -> ChangeResult:
    """Direct messages, unread, each notifying its recipient."""
    r = with_actor(t, r if r is not None else requests_of(t, "send_message"))
    r = _attach(r, t.users, "rc", "recipient_id", {})
    r = r.withColumn("_why", first_failure(
        ("missing_field", ~is_filled("recipient_id", numeric=True)),
        ("missing_field", ~is_filled("message")),
        ("too_long", longer_than("subject", 255)),
        ("foreign_key", ~(_alive("rc") & F.col("actor_exists"))),
    ))
    r = store_step(r)
    applied = _new_ids(t, "messages", r.filter(F.col("_why").isNull()))
    rows = applied.select(
        F.col("new_id").alias("id"), F.col("actor_id").alias("sender_id"), "recipient_id",
        "subject", "message", F.lit(False).alias("is_read"), F.col("ts").alias("created_at"),
        F.col("seq").alias("_since"),
    )
    n = notify_message(applied)
    return ChangeResult(outcomes_of(r), rows.drop("_since"),
                        {"messages": _append(t.messages, rows, "messages"),
                         "notifications": append_notices(t, n)}, n)


def notify_message(applied: DataFrame) -> DataFrame:
    msg = F.concat(F.lit("You have a new message from "), text_or_null("actor_email"))
    return notices(applied, F.col("recipient_id"), "message", "New Message", msg)


def mark_conversations_read(t: Tables, r: DataFrame | None = None) -> ChangeResult:
    """Every message from other_user_id to the actor becomes read.

    ``marked`` counts the messages each request turned from not-read (false
    or NULL) to read: those of its (sender, recipient) pair that no earlier
    request after the message's creation had turned. Stored messages meet only
    the first request of their pair; messages sent within the log find the next
    one in a single ordered pass over the pair's messages and requests.
    """
    r = r if r is not None else requests_of(t, "mark_conversation_read")
    valid = r.select(F.col("other_user_id").alias("_s"), F.col("actor_id").alias("_r"), F.col("seq").alias("_mark")).where(
        "_s is not null and _r is not null")
    msgs = t.messages.select("id", F.col("sender_id").alias("_s"), F.col("recipient_id").alias("_r"),
                             F.col("is_read").alias("_was"),
                             *([F.coalesce("_since", F.lit(0)).alias("_sent")] if "_since" in t.messages.columns else []))
    stored = msgs.where("_sent = 0").drop("_sent") if "_sent" in msgs.columns else msgs
    first_mark = stored.join(valid.groupBy("_s", "_r").agg(F.min("_mark").alias("_mark")), ["_s", "_r"])
    if "_sent" in msgs.columns:
        back = Window.partitionBy("_s", "_r").orderBy(F.desc("_at")).rowsBetween(Window.unboundedPreceding, 0)
        sent = msgs.where("_sent > 0").withColumnRenamed("_sent", "_at").unionByName(
            valid.withColumn("_at", F.col("_mark")), allowMissingColumns=True)
        first_mark = first_mark.unionByName(sent.withColumn("_mark", F.min("_mark").over(back)).where(
            "id is not null and _mark is not null").drop("_at"))
    first_mark = store_step(first_mark.select("id", "_mark", "_was"))
    counted = first_mark.filter(~is_true("_was")).groupBy("_mark").agg(
        F.count(F.lit(1)).alias("marked"))
    out = r.select("seq").join(counted.withColumnRenamed("_mark", "seq"), "seq", "left").select(
        "seq", F.coalesce("marked", F.lit(0)).cast("long").alias("marked"))
    m = t.messages
    marked_ids = first_mark.select(F.col("id").alias("_mid"))
    mm = m.join(marked_ids, m["id"] == marked_ids["_mid"], "left")
    msgs2 = mm.select(*[F.when(F.col("_mid").isNotNull(), F.lit(True)).otherwise(m[c]).alias(c)
                        if c == "is_read" else m[c] for c in m.columns])
    return ChangeResult(out, None, {"messages": msgs2})


def mark_notifications_read(t: Tables, r: DataFrame | None = None) -> ChangeResult:
    """A notification owned by the actor and not yet read becomes read;
    ``changed`` is true for the request that turned it."""
    r = r if r is not None else requests_of(t, "mark_notification_read")
    n = _lookup(t.notifications, "nt", "notification_id",
                {"nt_user": "user_id", "nt_read": "is_read"})
    j = r.select("seq", "actor_id", "notification_id").join(n, "notification_id", "left")
    ok = _alive("nt") & is_true(F.col("actor_id") == F.col("nt_user")) & ~is_true("nt_read")
    firsts = _firsts(j.filter(ok), ["notification_id"])
    j = store_step(j.join(firsts, "seq", "left"))
    out = j.select("seq", is_true("_first").alias("changed"))
    ids = j.filter(F.col("_first")).select(F.col("notification_id").alias("_nid"))
    nt = t.notifications
    nn = nt.join(ids, nt["id"] == ids["_nid"], "left")
    notes2 = nn.select(*[F.when(F.col("_nid").isNotNull(), F.lit(True)).otherwise(nt[c]).alias(c)
                         if c == "is_read" else nt[c] for c in nt.columns])
    return ChangeResult(out, None, {"notifications": notes2})
