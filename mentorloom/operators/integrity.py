"""Integrity of the platform tables: audit, quarantine, cascading delete,
request authorization and upload screening.

The store that exported the tables did not enforce its declared rules, so
these jobs re-check them in bulk. Row-local rules (required columns, lengths,
the rating check) are one pass per table that emits an array of broken rules
per row and explodes it. Unique keys are checked by aggregating the lowest id
per key (partial aggregation, skew-free) and joining it back on the key.
Foreign keys are anti joins from the child's non-NULL values to the parent's
ids; AQE splits the partitions of hot values (platform accounts referenced by
millions of rows).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentorloom.functions.expressions import is_true
from mentorloom.plans.lineage import cut_lineage
from mentorloom.schema import (
    FOREIGN_KEYS,
    MAX_LENGTH,
    PLATFORM_TABLES,
    RATING_RANGE,
    REQUIRED,
    UNIQUE,
)
from mentorloom.sources.tables import Tables

VIOLATION_COLUMNS = ["table_name", "id", "rule", "column_name"]

# Rules whose rows are moved to quarantine by themselves; a foreign key
# problem quarantines a row only on a cascading reference.
QUARANTINE_RULES = ("not_null", "too_long", "check", "unique")


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _row_rules(name: str, df: DataFrame) -> DataFrame | None:
    checks: list[Column] = []
    for c in REQUIRED.get(name, ()):
        checks.append(F.when(F.col(c).isNull(), F.struct(F.lit("not_null").alias("rule"),
                                                          F.lit(c).alias("column_name"))))
    for c, n in MAX_LENGTH.get(name, {}).items():
        checks.append(F.when(F.length(c) > n, F.struct(F.lit("too_long").alias("rule"),
                                                       F.lit(c).alias("column_name"))))
    if name == "skill_endorsements":
        lo, hi = RATING_RANGE
        checks.append(F.when(F.col("rating").isNotNull() & ~F.col("rating").between(lo, hi),
                             F.struct(F.lit("check").alias("rule"),
                                      F.lit("rating").alias("column_name"))))
    if not checks:
        return None
    broken = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return (
        df.select("id", F.explode(broken).alias("v"))
        .select(F.lit(name).alias("table_name"), "id", "v.rule", "v.column_name")
    )


def _unique_rule(name: str, df: DataFrame) -> DataFrame | None:
    cols = UNIQUE.get(name)
    if not cols:
        return None
    keyed = df.select("id", *cols).filter(reduce(lambda a, b: a & b,
                                                 [F.col(c).isNotNull() for c in cols]))
    first = keyed.groupBy(*cols).agg(F.min("id").alias("first_id"))
    later = keyed.join(first, list(cols), "inner").filter(F.col("id") > F.col("first_id"))
    return later.select(F.lit(name).alias("table_name"), "id", F.lit("unique").alias("rule"),
                        F.lit("+".join(cols)).alias("column_name"))


def dangling(t: Tables, child: str, column: str, parent: str) -> DataFrame:
    """Rows of ``child`` whose non-NULL ``column`` is no id of ``parent``."""
    c = t[child].select("id", F.col(column).alias("ref")).filter(F.col("ref").isNotNull())
    p = t[parent].select(F.col("id").alias("ref"))
    return c.join(p, "ref", "left_anti").select("id")


def constraint_violations(t: Tables) -> DataFrame:
    """One row per (table_name, id, rule, column_name) broken in the store's tables.

    Re-delivered copies break the same rules, so they are dropped from the few rows
    found instead of from every table."""
    parts = []
    for name in PLATFORM_TABLES:
        df = t.delivered(name)
        for p in (_row_rules(name, df), _unique_rule(name, df)):
            if p is not None:
                parts.append(p)
    parts.extend(_foreign_key_rule(t))
    return _union_all(parts).select(*VIOLATION_COLUMNS).distinct()


def _foreign_key_rule(t: Tables) -> list[DataFrame]:
    """Dangling references, one anti join per parent table: the references of
    every child column naming that parent are unioned first, so the parent's
    ids are shuffled once however many columns point at it."""
    by_parent: dict[str, list[tuple[str, str]]] = {}
    for child, column, parent, _ in FOREIGN_KEYS:
        by_parent.setdefault(parent, []).append((child, column))
    parts = []
    for parent, refs in by_parent.items():
        named = _union_all([
            t.delivered(child).select(F.lit(child).alias("table_name"), "id",
                                      F.lit(column).alias("column_name"), F.col(column).alias("ref"))
            .filter(F.col("ref").isNotNull())
            for child, column in refs
        ])
        ids = t.delivered(parent).select(F.col("id").alias("ref"))
        parts.append(named.join(ids, "ref", "left_anti").select(
            "table_name", "id", F.lit("foreign_key").alias("rule"), "column_name"))
    return parts


def _quarantine_reasons(t: Tables) -> DataFrame:
    """(table_name, id, rule, column_name) of every rule that quarantined rows break,
    those included that would not quarantine a row alone. Rows whose parent is
    quarantined are too, two levels down from users."""
    v = cut_lineage(constraint_violations(t))
    cascading = {(c, col) for c, col, _, cascade in FOREIGN_KEYS if cascade}
    cascading_cols = reduce(lambda a, b: a | b, [
        (F.col("table_name") == x) & (F.col("column_name") == y) for x, y in sorted(cascading)
    ])
    direct = v.filter(F.col("rule").isin(*QUARANTINE_RULES) | ((F.col("rule") == "foreign_key") & cascading_cols))
    reasons = {name: direct.filter(F.col("table_name") == name) for name in PLATFORM_TABLES}

    def propagate(child: str) -> None:
        extra = []
        for c, col, parent, cascade in FOREIGN_KEYS:
            if c != child or not cascade:
                continue
            bad_parents = reasons[parent].select(F.col("id").alias("ref")).distinct()
            rows = t.delivered(child).select("id", F.col(col).alias("ref")).join(bad_parents, "ref", "left_semi")
            extra.append(rows.select(F.lit(child).alias("table_name"), "id",
                                     F.lit("parent_quarantined").alias("rule"),
                                     F.lit(col).alias("column_name")))
        if extra:
            reasons[child] = _union_all([reasons[child], *extra])

    # Parents before children: users, then skills, then their dependants.
    for child in ("skillshowcase", "skill_endorsements", "enrollments", "applications",
                  "notifications"):
        propagate(child)
    found = cut_lineage(_union_all([reasons[n] for n in PLATFORM_TABLES]).distinct())
    return v.join(found.select("table_name", "id"), ["table_name", "id"], "left_semi").union(found).distinct()


def clean_snapshot(t: Tables) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    """Clean copies of the ten tables, the quarantine, and per-table counts.

    Returns (clean tables by name, quarantine (table_name, id, rules),
    counts (table_name, rows_in, rows_clean, rows_quarantined)).
    """
    reasons = _quarantine_reasons(t)
    quarantine = cut_lineage(reasons.groupBy("table_name", "id").agg(
        F.array_sort(F.collect_set(F.concat_ws(":", "rule", "column_name"))).alias("rules")
    ))
    clean = {}
    for name in PLATFORM_TABLES:
        bad = quarantine.filter(F.col("table_name") == name).select("id")
        clean[name] = t.whole(name).join(bad, "id", "left_anti")
    rows_in = _union_all([
        t[name].agg(F.count(F.lit(1)).alias("rows_in")).select(
            F.lit(name).alias("table_name"), "rows_in")
        for name in PLATFORM_TABLES
    ])
    rows_q = quarantine.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows_quarantined"))
    counts = rows_in.join(rows_q, "table_name", "left").select(
        "table_name", "rows_in",
        (F.col("rows_in") - F.coalesce("rows_quarantined", F.lit(0))).alias("rows_clean"),
        F.coalesce("rows_quarantined", F.lit(0)).alias("rows_quarantined"))
    return clean, quarantine, counts


def clean_snapshot_counts(t: Tables) -> DataFrame:
    return clean_snapshot(t)[2]


def write_clean_snapshot(t: Tables, out: str, mode: str = "overwrite") -> DataFrame:
    """Write the clean tables under ``out/clean/<table>.parquet`` and the
    quarantine under ``out/quarantine.parquet``; return the counts."""
    clean, quarantine, counts = clean_snapshot(t)
    for name, df in clean.items():
        df.write.mode(mode).parquet(f"{out}/clean/{name}.parquet")
    quarantine.write.mode(mode).parquet(f"{out}/quarantine.parquet")
    return counts


# Plain (non-cascading) references that make a user undeletable.
_PLAIN_USER_REFS = [(c, col) for c, col, p, cascade in FOREIGN_KEYS
                    if p == "users" and not cascade]


def _cascade_plan(t: Tables, keys: DataFrame) -> tuple[DataFrame, DataFrame, dict[str, DataFrame]]:
    keys = t.users.select("id").join(keys.select("id"), "id", "left_semi")
    refs = _union_all([t[c].select(F.col(col).alias("id")) for c, col in _PLAIN_USER_REFS])
    refused = keys.join(refs.filter(F.col("id").isNotNull()).distinct(), "id", "left_semi")
    gone_users = keys.join(refused, "id", "left_anti")
    uid = gone_users.select(F.col("id").alias("ref"))
    gone_skills = t.skillshowcase.join(uid, F.col("user_id") == F.col("ref"), "left_semi")
    sid = gone_skills.select(F.col("id").alias("ref"))
    e = t.skill_endorsements
    gone_end = e.join(sid, e["skill_id"] == sid["ref"], "left_semi").unionByName(
        e.join(uid, e["endorser_id"] == uid["ref"], "left_semi")
    ).select("id").distinct()
    removed = {
        "users": gone_users,
        "skillshowcase": gone_skills.select("id"),
        "skill_endorsements": gone_end,
        "enrollments": t.enrollments.join(uid, F.col("user_id") == F.col("ref"), "left_semi")
        .select("id"),
        "applications": t.applications.join(uid, F.col("applicant_id") == F.col("ref"),
                                             "left_semi").select("id"),
        "notifications": t.notifications.join(uid, F.col("user_id") == F.col("ref"),
                                              "left_semi").select("id"),
    }
    return keys, refused, removed


def cascade_delete(t: Tables, keys: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete the users in ``keys`` (a frame with ``id``) and everything cascading from
    them. Returns one row per affected row, (table_name, id, outcome) with outcome
    'deleted' or, for a user still referenced by a plain link, 'refused' (nothing is
    removed for it), and the tables that lose rows as they are afterwards."""
    _, refused, removed = _cascade_plan(t, keys)
    parts = [refused.select(F.lit("users").alias("table_name"), "id",
                            F.lit("refused").alias("outcome"))]
    for name, ids in removed.items():
        parts.append(ids.select(F.lit(name).alias("table_name"), "id",
                                F.lit("deleted").alias("outcome")))
    # Worked out once, for the answer and for every table.
    affected = cut_lineage(_union_all(parts).distinct())
    gone = affected.where("outcome = 'deleted'")
    return affected, {name: t[name].join(gone.where(F.col("table_name") == name).select("id"), "id", "left_anti")
                      for name in removed}


def recruiter_keys(t: Tables) -> DataFrame:
    """Accounts whose role is exactly 'recruiter' (not a platform role)."""
    return t.where("users", F.col("role") == "recruiter").select("id")


# Target id column of each request kind whose access rule looks at a target, and
# the table it names.
TARGETS = {
    "update_profile": ("user_id", "users"),
    "set_profile_image": ("user_id", "users"),
    "set_verification": ("user_id", "users"),
    "update_skill": ("skill_id", "skillshowcase"),
    "delete_skill": ("skill_id", "skillshowcase"),
    "moderate_skill": ("skill_id", "skillshowcase"),
    "update_opportunity": ("opportunity_id", "opportunities"),
    "apply": ("opportunity_id", "opportunities"),
    "update_application_status": ("application_id", "applications"),
    "update_mentorship_status": ("mentorship_id", "mentorships"),
    "view_mentorship": ("mentorship_id", "mentorships"),
    "request_mentorship": ("mentor_id", "users"),
    "mark_notification_read": ("notification_id", "notifications"),
}


def _owners(t: Tables) -> DataFrame:
    """Every row a request can name: (target_table, target_id), its owner and, for
    a mentorship, the mentee as its second owner."""
    posted = t.applications.select("id", "opportunity_id").join(
        t.opportunities.select(F.col("id").alias("opportunity_id"), "employer_id"), "opportunity_id", "left")
    none = F.lit(None).cast("long")
    return _union_all([
        df.select(F.lit(name).alias("target_table"), F.col("id").alias("target_id"),
                  F.col(owner).alias("owner"), second.alias("second_owner"))
        for name, df, owner, second in (
            ("users", t.users, "id", none), ("skillshowcase", t.skillshowcase, "user_id", none),
            ("opportunities", t.opportunities, "employer_id", none),
            ("applications", posted, "employer_id", none),
            ("mentorships", t.mentorships, "mentor_id", F.col("mentee_id")),
            ("notifications", t.notifications, "user_id", none))
    ]).withColumn("target_found", F.lit(True))


def authorize_rows(t: Tables, requests: DataFrame | None = None) -> DataFrame:
    """Label each request (seq, kind, allowed) by the platform's access rule for its kind.

    A request names at most one target, so one join with the rows of all target
    tables finds its owner. Requests without a target take their seq as join key
    under a table name that does not exist, which spreads them evenly. Kinds
    without a rule are open to every existing account, whatever their target.
    """
    r = requests if requests is not None else t.change_requests
    k, actor = F.col("kind"), F.col("actor_id")
    named = F.coalesce(*[F.when(k == kind, F.col(column)) for kind, (column, _) in TARGETS.items()])
    table = F.coalesce(*[F.when((k == kind) & F.col(column).isNotNull(), F.lit(name))
                         for kind, (column, name) in TARGETS.items()])
    r = r.select("seq", "kind", "actor_id", named.isNotNull().alias("has_target"),
                 F.coalesce(table, F.lit("")).alias("target_table"), F.coalesce(named, F.col("seq")).alias("target_id"))
    role = t.users.select(F.col("id").alias("actor_id"), F.col("role").alias("actor_role"),
                          F.lit(True).alias("actor_found"))
    j = r.join(role, "actor_id", "left").join(_owners(t), ["target_table", "target_id"], "left")
    admin, own = F.col("actor_role") == "admin", actor == F.col("owner")
    rule = (
        F.when(k.isin("update_profile", "update_skill", "update_opportunity", "update_application_status",
                      "update_mentorship_status"), own | admin)
        .when(k.isin("set_profile_image", "delete_skill", "mark_notification_read"), own)
        .when(k.isin("set_verification", "moderate_skill"), admin)
        .when(k == "add_course", F.col("actor_role").isin("instructor", "admin"))
        .when(k == "add_opportunity", F.col("actor_role").isin("employer", "admin"))
        .when(k == "view_mentorship", own | (actor == F.col("second_owner")))
        .when(k.isin("apply", "request_mentorship"), F.col("actor_role") == "student")
        .otherwise(F.lit(True))
    )
    target_ok = ~F.col("has_target") | F.col("target_found").isNotNull()
    allowed = k.isin("register_user", "login") | (F.col("actor_found").isNotNull() & target_ok & is_true(rule))
    return j.select("seq", "kind", is_true(allowed).alias("allowed"))


# File types the platform accepts: the name and the declared media type must
# each contain one of these (unanchored).
ALLOWED_FILE_PATTERN = "jpeg|jpg|png|pdf|doc"
# Largest accepted upload: 10 MiB.
MAX_UPLOAD_BYTES = 10 * 1024 * 1024


def screen_attachments(t: Tables, files: DataFrame | None = None) -> DataFrame:
    """Per upload: extension_ok, type_ok, size_ok and accepted (all three)."""
    u = files if files is not None else t.uploads
    ext = is_true(F.lower("name").rlike(ALLOWED_FILE_PATTERN))
    typ = is_true(F.col("mime").rlike(ALLOWED_FILE_PATTERN))
    size = is_true(F.col("size") <= F.lit(MAX_UPLOAD_BYTES))
    return u.select(
        "id", ext.alias("extension_ok"), typ.alias("type_ok"), size.alias("size_ok"),
        (ext & typ & size).alias("accepted"),
    )


SCREEN_ATTACHMENTS_SQL = """
SELECT DISTINCT id,
       coalesce(regexp_matches(lower(name), 'jpeg|jpg|png|pdf|doc'), false) AS extension_ok,
       coalesce(regexp_matches(mime, 'jpeg|jpg|png|pdf|doc'), false) AS type_ok,
       coalesce(size <= 10485760, false) AS size_ok,
       coalesce(regexp_matches(lower(name), 'jpeg|jpg|png|pdf|doc'), false)
         AND coalesce(regexp_matches(mime, 'jpeg|jpg|png|pdf|doc'), false)
         AND coalesce(size <= 10485760, false) AS accepted
FROM uploads
"""

CASCADE_DELETE_SQL = """
WITH u AS (SELECT DISTINCT * FROM users), s AS (SELECT DISTINCT * FROM skillshowcase),
     e AS (SELECT DISTINCT * FROM skill_endorsements), en AS (SELECT DISTINCT * FROM enrollments),
     a AS (SELECT DISTINCT * FROM applications), n AS (SELECT DISTINCT * FROM notifications),
     keys AS (SELECT id FROM u WHERE role = 'recruiter'),
     refs AS (SELECT instructor_id AS id FROM courses UNION SELECT employer_id FROM opportunities
              UNION SELECT mentor_id FROM mentorships UNION SELECT mentee_id FROM mentorships
              UNION SELECT sender_id FROM messages UNION SELECT recipient_id FROM messages),
     refused AS (SELECT id FROM keys WHERE id IN (SELECT id FROM refs WHERE id IS NOT NULL)),
     gone AS (SELECT id FROM keys WHERE id NOT IN (SELECT id FROM refused)),
     gs AS (SELECT id FROM s WHERE user_id IN (SELECT id FROM gone))
SELECT 'users' AS table_name, id, 'refused' AS outcome FROM refused
UNION SELECT 'users', id, 'deleted' FROM gone
UNION SELECT 'skillshowcase', id, 'deleted' FROM gs
UNION SELECT 'skill_endorsements', id, 'deleted' FROM e
      WHERE skill_id IN (SELECT id FROM gs) OR endorser_id IN (SELECT id FROM gone)
UNION SELECT 'enrollments', id, 'deleted' FROM en WHERE user_id IN (SELECT id FROM gone)
UNION SELECT 'applications', id, 'deleted' FROM a WHERE applicant_id IN (SELECT id FROM gone)
UNION SELECT 'notifications', id, 'deleted' FROM n WHERE user_id IN (SELECT id FROM gone)
"""


def _violations_sql() -> str:
    parts = []
    for name in PLATFORM_TABLES:
        for c in REQUIRED.get(name, ()):
            parts.append(f"SELECT '{name}', id, 'not_null', '{c}' FROM {name} WHERE {c} IS NULL")
        for c, n in MAX_LENGTH.get(name, {}).items():
            parts.append(f"SELECT '{name}', id, 'too_long', '{c}' FROM {name} WHERE length({c}) > {n}")
        if name == "skill_endorsements":
            parts.append("SELECT 'skill_endorsements', id, 'check', 'rating' FROM skill_endorsements"
                         " WHERE rating < 1 OR rating > 5")
        cols = UNIQUE.get(name)
        if cols:
            same = " AND ".join(f"y.{c} = x.{c}" for c in cols)
            filled = " AND ".join(f"x.{c} IS NOT NULL" for c in cols)
            parts.append(f"SELECT '{name}', x.id, 'unique', '{'+'.join(cols)}' FROM {name} x"
                         f" WHERE {filled} AND EXISTS (SELECT 1 FROM {name} y WHERE {same}"
                         f" AND y.id < x.id)")
    for child, col, parent, _ in FOREIGN_KEYS:
        parts.append(f"SELECT '{child}', id, 'foreign_key', '{col}' FROM {child}"
                     f" WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT id FROM {parent})")
    body = "\nUNION ALL ".join(parts)
    return ("SELECT DISTINCT col0 AS table_name, col1 AS id, col2 AS rule, col3 AS column_name"
            f" FROM ({body}) v(col0, col1, col2, col3)")


# Plain SQL stating the audit, written per rule as simple filters and
# correlated subqueries over the raw tables.
CONSTRAINT_VIOLATIONS_SQL = _violations_sql()
