"""Apply the whole request log to the platform tables.

Only rows that some request can read or change are taken out of the tables (by
the ids, pairs and emails that requests name). The log is applied to those, one
dependency stage after another, and each table is merged with its changed rows
once, at the end; the work between grows with the log, not with the tables.

The result is that of applying requests one by one in ``seq`` order. Every row a
stage creates carries ``_since`` (the creating request's seq) and every removed
row ``_until`` (the removing request's seq); the operators in
``mentorloom.operators.changes`` see a row only between the two. Where requests
of several kinds set the same value, or a notice quotes one, the seq decides.
Ids in requests mean stored rows, never rows that the log inserts.

Each stage is stored, so the plan stays small and a lost executor recomputes one
stage, not the whole log.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentorloom.functions.expressions import is_true
from mentorloom.operators import changes as ch
from mentorloom.plans.lineage import store_step
from mentorloom.schema import COLUMNS, PLATFORM_TABLES
from mentorloom.sources.tables import Tables

# Kinds that only read: they are answered by lookups and change nothing.
READ_ONLY_KINDS = ("login", "view_mentorship")

#: How requests name rows: table, its columns, and the request columns they equal
#: (one list for each way).
NAMED_BY = (
    ("users", ["id"], [["actor_id"], ["user_id"], ["mentor_id"], ["recipient_id"]]), ("users", ["email"], [["email"]]),
    ("skillshowcase", ["id"], [["skill_id"]]), ("skill_endorsements", ["skill_id"], [["skill_id"]]),
    ("courses", ["id"], [["course_id"]]), ("enrollments", ["user_id", "course_id"], [["actor_id", "course_id"]]),
    ("opportunities", ["id"], [["opportunity_id"]]), ("applications", ["id"], [["application_id"]]),
    ("applications", ["opportunity_id", "applicant_id"], [["opportunity_id", "actor_id"]]),
    ("mentorships", ["id"], [["mentorship_id"]]), ("mentorships", ["mentor_id", "mentee_id"], [["mentor_id", "actor_id"]]),
    ("messages", ["sender_id", "recipient_id"], [["other_user_id", "actor_id"]]),
    ("notifications", ["id"], [["notification_id"]]),
)


@dataclass
class LogResult:
    outcomes: DataFrame              # seq, kind, outcome, reason
    tables: dict[str, DataFrame]     # the ten tables after the log
    notices: DataFrame               # notice rows emitted, one per request at most
    changed: dict[str, DataFrame]    # rows read or changed, with _since and _until


def _named_rows(t: Tables, log: DataFrame) -> dict[str, DataFrame]:
    """The rows of each table that requests in ``log`` name. Re-delivered copies are
    dropped last, from these rows alone."""
    found: dict[str, DataFrame] = {}

    def add(name: str, columns: list[str], keys: DataFrame) -> None:
        rows = ch._lifetimes(t.delivered(name)).join(keys.toDF(*columns).dropna().distinct(), columns, "left_semi").select(
            *COLUMNS[name], "_since", "_until")
        found[name] = found[name].union(rows) if name in found else rows

    for name, columns, named in NAMED_BY:
        add(name, columns, reduce(DataFrame.union, [log.select(*way) for way in named]))
    # An application is decided by the employer of its opening.
    found["applications"] = store_step(found["applications"].dropDuplicates(["id"]))
    add("opportunities", ["id"], found["applications"].select("opportunity_id"))
    return {name: rows.dropDuplicates(["id"]) for name, rows in found.items()}


def _kind(log: DataFrame, kind: str) -> DataFrame:
    return log.filter(F.col("kind") == kind)


def _tag(res_outcomes: DataFrame, kind: str) -> DataFrame:
    if "outcome" not in res_outcomes.columns:
        return res_outcomes.select("seq", F.lit(kind).alias("kind"),
                                   F.lit("applied").alias("outcome"),
                                   F.lit(None).cast("string").alias("reason"))
    return res_outcomes.select("seq", F.lit(kind).alias("kind"), "outcome", "reason")


def _remove_skills_together(cur: Tables, log: DataFrame):
    """Deletes and moderation on skills: the first removing request per skill wins.
    Also returns the moderation requests that removed a skill."""
    dels = ch._skill_target(cur, _kind(log, "delete_skill"))
    mods = ch._skill_target(cur, ch.with_actor(cur, _kind(log, "moderate_skill")))
    del_ok = F.col("skill_present") & is_true(F.col("actor_id") == F.col("sk_owner"))
    mod_ok = (is_true(F.col("actor_role") == "admin") & (F.col("action") == "reject")
              & F.col("skill_present"))
    cands = dels.filter(del_ok).select("seq", "skill_id").unionByName(
        mods.filter(mod_ok).select("seq", "skill_id"))
    firsts = store_step(ch._firsts(cands, ["skill_id"]))
    dels = store_step(dels.join(firsts, "seq", "left").withColumn("_why", ch.first_failure(
        ("missing_field", F.col("skill_id").isNull()),
        ("not_found", F.col("_first").isNull()),
    )))
    mods = store_step(mods.join(firsts, "seq", "left").withColumn("_why", ch.first_failure(
        ("missing_field", F.col("skill_id").isNull()),
        ("forbidden", ~is_true(F.col("actor_role") == "admin")),
    )))
    removed = dels.filter(F.col("_first")).select("skill_id", "seq").unionByName(
        mods.filter(F.col("_first")).select("skill_id", "seq"))
    tables = ch._remove_skills(cur, removed)
    return ch.outcomes_of(dels), ch.outcomes_of(mods), tables, mods.filter(F.col("_first"))


def _close_orphan_endorsements(cur: Tables) -> DataFrame:
    """Endorsements added to a skill that a later request removed end with it."""
    e = cur.skill_endorsements
    s = cur.skillshowcase.select(F.col("id").alias("_sid"), F.col("_until").alias("_s_until"))
    j = e.join(s, e["skill_id"] == s["_sid"], "left")
    until = F.when(F.col("_until").isNull() & F.col("_s_until").isNotNull(),
                   F.col("_s_until")).otherwise(F.col("_until"))
    return j.withColumn("_until", until).drop("_sid", "_s_until")


def _stage(cur: Tables, updates: dict[str, DataFrame]) -> Tables:
    frames = {n: cur[n] for n in PLATFORM_TABLES}
    frames.update({n: store_step(df) for n, df in updates.items()})
    out = Tables.of(cur.spark, frames)
    out.highest_ids = cur.highest_ids
    return out


def highest_ids(t: Tables) -> dict[str, int]:
    """The highest id of each table's stored rows."""
    tops = reduce(DataFrame.union, [
        ch._lifetimes(t.delivered(n)).where("_since = 0").agg(F.lit(n).alias("name"), F.max("id").alias("top")) for n in PLATFORM_TABLES])
    return {r["name"]: r["top"] or 0 for r in tops.collect()}


def apply_change_requests(t: Tables, log: DataFrame | None = None) -> LogResult:
    """Apply the whole log (default: ``t.change_requests``) in seq order.

    Inserted rows take the table's highest id plus the request's seq; ``t.highest_ids``
    may set higher ones. Notices to users who don't exist are not stored. If ``t``
    already carries ``_since`` and ``_until`` from earlier requests, the log
    continues from there with the same checks and ids as in one run."""
    log = store_step((log if log is not None else t.change_requests).sortWithinPartitions("kind"))
    cur = _stage(t, _named_rows(t, log))
    cur.highest_ids = {n: max(top, t.highest_ids.get(n, 0)) for n, top in highest_ids(t).items()}
    outs, notes = [], []

    def run(kind, fn, **options):
        nonlocal cur
        res = fn(cur, _kind(log, kind), **options)
        outs.append(_tag(res.outcomes, kind))
        if res.notices is not None:
            notes.append(res.notices)
        upd = {k: v for k, v in res.tables.items() if k != "notifications" or res.notices is None}
        cur = _stage(cur, upd)
        return res

    run("register_user", ch.register_users)
    edited = run("update_profile", ch.update_profiles).applied
    run("set_profile_image", ch.set_profile_images)
    verified = run("set_verification", ch.set_verification).applied
    touched = ch._latest(edited.select("user_id", "seq", "ts").union(verified.select("user_id", "seq", "ts")), "user_id", ["ts"])
    cur = _stage(cur, {"users": ch._overwrite(cur.users, touched, "user_id", ["ts"], ["updated_at"])})

    run("add_skill", ch.add_skills)
    d_out, m_out, removed_tables, moderated = _remove_skills_together(cur, log)
    outs += [_tag(d_out, "delete_skill"), _tag(m_out, "moderate_skill")]
    cur = _stage(cur, removed_tables)
    run("update_skill", ch.update_skills)
    # A removed skill was edited only before its removal, so it kept its title of that time.
    titles = cur.skillshowcase.select(F.col("id").alias("skill_id"), F.col("title").alias("sk_title"))
    notes.append(ch.notify_moderation(moderated.drop("sk_title").join(titles, "skill_id")))
    run("add_endorsement", ch.add_endorsements)
    cur = _stage(cur, {"skill_endorsements": _close_orphan_endorsements(cur)})
    run("add_course", ch.add_courses)
    run("enroll", ch.add_enrollments)
    run("update_progress", ch.update_progress)
    run("add_opportunity", ch.add_opportunities)
    run("apply", ch.add_applications)
    edits = ch.update_opportunities(cur, _kind(log, "update_opportunity"))
    outs.append(_tag(edits.outcomes, "update_opportunity"))
    run("update_application_status", ch.update_application_status, edits=edits.applied)
    cur = _stage(cur, edits.tables)
    run("request_mentorship", ch.request_mentorships)
    run("update_mentorship_status", ch.update_mentorship_status)
    run("send_message", ch.send_messages)
    run("mark_conversation_read", ch.mark_conversations_read)
    run("mark_notification_read", ch.mark_notifications_read)

    all_notes = store_step(reduce(lambda a, b: a.unionByName(b), notes))
    present = t.delivered("users").select(F.col("id").alias("user_id")).distinct()
    stored = all_notes.join(present, "user_id", "left_semi").unionByName(all_notes.where("user_id is null"))
    cur = _stage(cur, {"notifications": ch.append_notices(cur, stored)})
    for kind in READ_ONLY_KINDS:
        outs.append(_tag(_kind(log, kind).select("seq"), kind))

    changed = {n: ch._lifetimes(cur[n]).select(*COLUMNS[n], "_since", "_until") for n in PLATFORM_TABLES}
    tables = {n: merge_changes(ch._lifetimes(t[n]), changed[n]).where("_until is null").select(*COLUMNS[n])
              for n in PLATFORM_TABLES}
    return LogResult(store_step(reduce(lambda a, b: a.unionByName(b), outs)), tables, all_notes, changed)


def merge_changes(stored: DataFrame, changed: DataFrame) -> DataFrame:
    """``stored`` with the rows of ``changed`` in place of those with the same id."""
    return stored.join(changed.select("id"), "id", "left_anti").unionByName(changed)


def write_log_result(res: LogResult, out: str, mode: str = "overwrite") -> None:
    """Write the new tables, the outcomes and the notices under ``out``."""
    for name, df in res.tables.items():
        df.write.mode(mode).parquet(f"{out}/tables/{name}.parquet")
    res.outcomes.write.mode(mode).parquet(f"{out}/outcomes.parquet")
    res.notices.write.mode(mode).parquet(f"{out}/notices.parquet")
