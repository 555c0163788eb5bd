"""Named jobs: each reads the platform tables from one folder and returns the
result of one operator with the platform's standing parameters.

Every function takes ``(spark, base)`` where ``base`` holds one Parquet
dataset per table (``users.parquet``, ...). They are the entry points a
scheduler or the command line calls; the operators themselves take a
``Tables`` bundle and keyword parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mentorloom.operators import (
    accounts,
    catalogs,
    changes,
    insights,
    integrity,
    messaging,
    recommend,
    refresh,
    related,
    reports,
    reputation,
    request_log,
    search,
    word_index,
)
from mentorloom.plans.scratch import job_folder
from mentorloom.schema import COLUMNS
from mentorloom.sources import export
from mentorloom.sources import tables as _tables
from mentorloom.sources.tables import Tables
from mentorloom.streaming import conversations, feeds
from mentorloom.streaming import request_log as log_stream


def _t(spark: SparkSession, base: str) -> Tables:
    return Tables.load(spark, base)


# Aggregate reports
def course_analytics(spark: SparkSession, base: str) -> DataFrame:
    return reports.course_analytics(_t(spark, base))


def opportunity_stats(spark: SparkSession, base: str) -> DataFrame:
    return reports.opportunity_stats(_t(spark, base))


def skill_category_stats(spark: SparkSession, base: str) -> DataFrame:
    return reports.skill_category_stats(_t(spark, base))


def popular_skill_categories(spark: SparkSession, base: str) -> DataFrame:
    return reports.popular_skill_categories(_t(spark, base))


def skill_trend(spark: SparkSession, base: str) -> DataFrame:
    return reports.skill_trend(_t(spark, base), timeframe="1year")


def user_growth(spark: SparkSession, base: str) -> DataFrame:
    return reports.user_growth(_t(spark, base))


def platform_totals(spark: SparkSession, base: str) -> DataFrame:
    return reports.platform_totals(_t(spark, base))


def user_skill_stats(spark: SparkSession, base: str) -> DataFrame:
    return reports.user_skill_stats(_t(spark, base))


def user_enrollment_stats(spark: SparkSession, base: str) -> DataFrame:
    return reports.user_enrollment_stats(_t(spark, base))


def user_application_stats(spark: SparkSession, base: str) -> DataFrame:
    return reports.user_application_stats(_t(spark, base))


def user_mentorship_stats(spark: SparkSession, base: str) -> DataFrame:
    return reports.user_mentorship_stats(_t(spark, base))


def user_dashboard(spark: SparkSession, base: str) -> DataFrame:
    """Writes the dashboards as a table keyed by user and returns it."""
    out = job_folder(spark, "user_dashboard")
    reports.write_user_dashboards(_t(spark, base), out)
    return spark.read.parquet(out)


def available_mentors(spark: SparkSession, base: str) -> DataFrame:
    return reports.available_mentors(_t(spark, base))


# Catalogs and profiles
def user_profiles(spark: SparkSession, base: str) -> DataFrame:
    return catalogs.user_profiles(_t(spark, base))


def complete_profiles(spark: SparkSession, base: str) -> DataFrame:
    return catalogs.complete_profiles(_t(spark, base))


def users_by_email(spark: SparkSession, base: str) -> DataFrame:
    return catalogs.users_by_email(_t(spark, base))


def user_directory(spark: SparkSession, base: str) -> DataFrame:
    return catalogs.user_directory(_t(spark, base))


def user_skills(spark: SparkSession, base: str) -> DataFrame:
    return catalogs.user_skills(_t(spark, base))


def browse_skills(spark: SparkSession, base: str) -> DataFrame:
    return catalogs.browse_skills(_t(spark, base), **catalogs.BROWSE_SKILLS_PARAMS)


def browse_skills_totals(spark: SparkSession, base: str) -> DataFrame:
    p = {k: v for k, v in catalogs.BROWSE_SKILLS_PARAMS.items() if k not in ("sort_by", "order")}
    return catalogs.browse_skills_totals(_t(spark, base), **p)


def skill_details(spark: SparkSession, base: str) -> DataFrame:
    return catalogs.skill_details(_t(spark, base))


def skill_endorsement_list(spark: SparkSession, base: str) -> DataFrame:
    return catalogs.skill_endorsement_list(_t(spark, base))


def course_catalog(spark: SparkSession, base: str) -> DataFrame:
    return catalogs.course_catalog(_t(spark, base))


def course_details(spark: SparkSession, base: str) -> DataFrame:
    return catalogs.course_details(_t(spark, base))


def user_enrollments(spark: SparkSession, base: str) -> DataFrame:
    return catalogs.user_enrollments(_t(spark, base))


def opportunity_board(spark: SparkSession, base: str) -> DataFrame:
    return catalogs.opportunity_board(_t(spark, base))


def opportunity_applicants(spark: SparkSession, base: str) -> DataFrame:
    return catalogs.opportunity_applicants(_t(spark, base))


def user_applications(spark: SparkSession, base: str) -> DataFrame:
    return catalogs.user_applications(_t(spark, base))


def user_mentorships(spark: SparkSession, base: str) -> DataFrame:
    return catalogs.user_mentorships(_t(spark, base))


def mentorship_details(spark: SparkSession, base: str) -> DataFrame:
    return catalogs.mentorship_details(_t(spark, base))


# Search
def search_users(spark: SparkSession, base: str) -> DataFrame:
    return search.search_users(_t(spark, base), "ka", 20)


def search_skills(spark: SparkSession, base: str) -> DataFrame:
    return search.search_skills(_t(spark, base), "data", 20)


def search_courses(spark: SparkSession, base: str) -> DataFrame:
    return search.search_courses(_t(spark, base), "cloud", 20)


def search_opportunities(spark: SparkSession, base: str) -> DataFrame:
    return search.search_opportunities(_t(spark, base), "Security", 20)


def global_search(spark: SparkSession, base: str) -> DataFrame:
    return search.global_search(_t(spark, base), "ka", "all", 20)


def search_suggestions(spark: SparkSession, base: str) -> DataFrame:
    return search.search_suggestions(_t(spark, base), "da")


# Recommendations
def recommend_courses(spark: SparkSession, base: str) -> DataFrame:
    return recommend.recommend_courses(_t(spark, base))


def recommend_mentors(spark: SparkSession, base: str) -> DataFrame:
    return recommend.recommend_mentors(_t(spark, base))


def recommend_opportunities(spark: SparkSession, base: str) -> DataFrame:
    return recommend.recommend_opportunities(_t(spark, base))


# Standing, likeness, retention and supply
def user_reputation(spark: SparkSession, base: str) -> DataFrame:
    return reputation.user_reputation(_t(spark, base))


def related_courses(spark: SparkSession, base: str) -> DataFrame:
    return related.related_courses(_t(spark, base))


def user_retention(spark: SparkSession, base: str) -> DataFrame:
    return insights.user_retention(_t(spark, base))


def skill_gap(spark: SparkSession, base: str) -> DataFrame:
    return insights.skill_gap(_t(spark, base))


def search_index(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Writes the word index under ``out`` and returns it."""
    return word_index.write_index(word_index.search_index(_t(spark, base)), out or job_folder(spark, "search_index"))


def merge_accounts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Writes the tables after the merge under ``out``; returns one row per affected row."""
    merge = accounts.merge_accounts(_t(spark, base))
    accounts.write_merge(merge, out or job_folder(spark, "merge_accounts"))
    return merge.affected


# Messages and feeds
def inbox(spark: SparkSession, base: str) -> DataFrame:
    return messaging.inbox(_t(spark, base))


def conversation_threads(spark: SparkSession, base: str) -> DataFrame:
    return messaging.conversation_threads(_t(spark, base))


def conversation_list(spark: SparkSession, base: str) -> DataFrame:
    return messaging.conversation_list(_t(spark, base))


def notification_feed(spark: SparkSession, base: str) -> DataFrame:
    return messaging.notification_feed(_t(spark, base))


def reply_times(spark: SparkSession, base: str) -> DataFrame:
    return messaging.reply_times(_t(spark, base))


# Loading
def load_tables(spark: SparkSession, base: str) -> DataFrame:
    """Validates and counts the raw tables and writes the deduplicated ones."""
    counts = _tables.load_tables(spark, base)
    _tables.write_tables(Tables.load(spark, base), job_folder(spark, "load_tables"))
    return counts


# Integrity
def constraint_violations(spark: SparkSession, base: str) -> DataFrame:
    return integrity.constraint_violations(_t(spark, base))


def clean_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Writes the clean tables and the quarantine; returns per-table counts."""
    out = job_folder(spark, "clean_snapshot")
    return integrity.write_clean_snapshot(_t(spark, base), out)


def cascade_delete(spark: SparkSession, base: str) -> DataFrame:
    """Deletes the 'recruiter' accounts and what cascades from them; writes the
    remaining tables and returns one row per affected row."""
    t, out = _t(spark, base), job_folder(spark, "cascade_delete")
    affected, tables = integrity.cascade_delete(t, integrity.recruiter_keys(t))
    for name, df in tables.items():
        df.write.parquet(f"{out}/{name}.parquet")
    return affected


def authorize_rows(spark: SparkSession, base: str) -> DataFrame:
    return integrity.authorize_rows(_t(spark, base))


def screen_attachments(spark: SparkSession, base: str) -> DataFrame:
    return integrity.screen_attachments(_t(spark, base))


# Bulk changes: each writes the tables it changes and returns the outcomes.
def _change(spark: SparkSession, base: str, fn, name: str) -> DataFrame:
    res = fn(_t(spark, base))
    out = job_folder(spark, name)
    for tn, df in res.tables.items():
        df.select(*COLUMNS[tn]).write.parquet(f"{out}/{tn}.parquet")
    return res.outcomes


def _notices(spark: SparkSession, base: str, fn) -> DataFrame:
    """The notices that applied changes emit; writes no tables."""
    return fn(_t(spark, base)).notices.select(*changes.NOTICE_COLUMNS)


def register_users(spark: SparkSession, base: str) -> DataFrame:
    return _change(spark, base, changes.register_users, "register_users")


def update_profiles(spark: SparkSession, base: str) -> DataFrame:
    return _change(spark, base, changes.update_profiles, "update_profiles")


def set_profile_images(spark: SparkSession, base: str) -> DataFrame:
    return _change(spark, base, changes.set_profile_images, "set_profile_images")


def set_verification(spark: SparkSession, base: str) -> DataFrame:
    return _change(spark, base, changes.set_verification, "set_verification")


def add_skills(spark: SparkSession, base: str) -> DataFrame:
    return _change(spark, base, changes.add_skills, "add_skills")


def update_skills(spark: SparkSession, base: str) -> DataFrame:
    return _change(spark, base, changes.update_skills, "update_skills")


def delete_skills(spark: SparkSession, base: str) -> DataFrame:
    return _change(spark, base, changes.delete_skills, "delete_skills")


def moderate_skills(spark: SparkSession, base: str) -> DataFrame:
    return _change(spark, base, changes.moderate_skills, "moderate_skills")


def add_endorsements(spark: SparkSession, base: str) -> DataFrame:
    return _change(spark, base, changes.add_endorsements, "add_endorsements")


def add_courses(spark: SparkSession, base: str) -> DataFrame:
    return _change(spark, base, changes.add_courses, "add_courses")


def add_enrollments(spark: SparkSession, base: str) -> DataFrame:
    return _change(spark, base, changes.add_enrollments, "add_enrollments")


def update_progress(spark: SparkSession, base: str) -> DataFrame:
    return _change(spark, base, changes.update_progress, "update_progress")


def add_opportunities(spark: SparkSession, base: str) -> DataFrame:
    return _change(spark, base, changes.add_opportunities, "add_opportunities")


def update_opportunities(spark: SparkSession, base: str) -> DataFrame:
    return _change(spark, base, changes.update_opportunities, "update_opportunities")


def add_applications(spark: SparkSession, base: str) -> DataFrame:
    return _change(spark, base, changes.add_applications, "add_applications")


def update_application_status(spark: SparkSession, base: str) -> DataFrame:
    return _change(spark, base, changes.update_application_status, "update_application_status")


def request_mentorships(spark: SparkSession, base: str) -> DataFrame:
    return _change(spark, base, changes.request_mentorships, "request_mentorships")


def update_mentorship_status(spark: SparkSession, base: str) -> DataFrame:
    return _change(spark, base, changes.update_mentorship_status, "update_mentorship_status")


def send_messages(spark: SparkSession, base: str) -> DataFrame:
    return _change(spark, base, changes.send_messages, "send_messages")


def mark_conversations_read(spark: SparkSession, base: str) -> DataFrame:
    return _change(spark, base, changes.mark_conversations_read, "mark_conversations_read")


def mark_notifications_read(spark: SparkSession, base: str) -> DataFrame:
    return _change(spark, base, changes.mark_notifications_read, "mark_notifications_read")


# Notices derived from applied changes
def notify_message(spark: SparkSession, base: str) -> DataFrame:
    return _notices(spark, base, changes.send_messages)


def notify_completion(spark: SparkSession, base: str) -> DataFrame:
    return _notices(spark, base, changes.update_progress)


def notify_application(spark: SparkSession, base: str) -> DataFrame:
    return _notices(spark, base, changes.update_application_status)


def notify_mentorship(spark: SparkSession, base: str) -> DataFrame:
    return _notices(spark, base, changes.update_mentorship_status)


def notify_verification(spark: SparkSession, base: str) -> DataFrame:
    return _notices(spark, base, changes.set_verification)


def notify_moderation(spark: SparkSession, base: str) -> DataFrame:
    return _notices(spark, base, changes.moderate_skills)


# Whole log, batch and streaming
def nightly_refresh(spark: SparkSession, base: str, out: str | None = None,
                    lowest_id: int | dict[str, int] = 1) -> DataFrame:
    """Writes the next clean tables and their reports under ``out``; returns what the
    log added to and removed from each table."""
    return refresh.nightly_refresh(_t(spark, base), out or job_folder(spark, "nightly_refresh"), lowest_id)


def apply_change_requests(spark: SparkSession, base: str) -> DataFrame:
    """Applies the whole request log; writes the new tables, outcomes and
    notices; returns (seq, kind, outcome, reason) for every request."""
    res = request_log.apply_change_requests(_t(spark, base))
    request_log.write_log_result(res, job_folder(spark, "apply_change_requests"))
    return res.outcomes


def change_requests_stream(spark: SparkSession, base: str) -> DataFrame:
    out = job_folder(spark, "change_requests_stream")
    q = log_stream.run_request_log_stream(
        spark, base, _tables.table_path(base, "change_requests"), f"{out}/result",
        f"{out}/checkpoint")
    q.awaitTermination()
    log_stream.apply_arrived(spark, base, f"{out}/result", complete=True)
    return log_stream.read_outcomes(spark, f"{out}/result")


def notification_feed_stream(spark: SparkSession, base: str) -> DataFrame:
    out = job_folder(spark, "notification_feed_stream")
    q = feeds.run_feed_stream(spark, _tables.table_path(base, "notifications"),
                              f"{out}/feed", f"{out}/checkpoint")
    q.awaitTermination()
    return feeds.read_feed(spark, f"{out}/feed")


def conversation_list_stream(spark: SparkSession, base: str) -> DataFrame:
    out = job_folder(spark, "conversation_list_stream")
    q = conversations.run_conversation_stream(spark, _tables.table_path(base, "messages"),
                                              f"{out}/list", f"{out}/checkpoint")
    q.awaitTermination()
    return conversations.read_conversations(_t(spark, base), f"{out}/list")


# Sinks
def export_results(spark: SparkSession, base: str) -> DataFrame:
    """Exports every raw table as line-delimited JSON (NULL fields kept), reads
    each back with its declared schema and reports rows written and read."""
    from pyspark.sql import functions as F

    from mentorloom.schema import RAW_TABLES, SCHEMAS

    t = _t(spark, base)
    out = job_folder(spark, "export_results")
    parts = []
    for name in RAW_TABLES:
        path = f"{out}/{name}.json"
        rows = t.whole(name)
        export.export_results(rows, path, "json")
        back = export.read_back(spark, path, "json", SCHEMAS[name])
        parts.append(rows.agg(F.count(F.lit(1)).alias("rows_written")).crossJoin(
            back.agg(F.count(F.lit(1)).alias("rows_read_back"))).select(
            F.lit(name).alias("table_name"), F.lit("json").alias("format"),
            "rows_written", "rows_read_back"))
    res = parts[0]
    for p in parts[1:]:
        res = res.unionByName(p)
    return res
