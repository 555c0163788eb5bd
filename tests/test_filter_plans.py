"""Filters reach the scan, below the shuffle that drops re-delivered rows."""

import pytest

from mentorloom.functions.expressions import like_term
from mentorloom.operators import changes
from mentorloom.plans import jobs
from mentorloom.sources.tables import Tables


@pytest.mark.parametrize(("job", "column"), [
    (jobs.skill_trend, "created_at"), (jobs.course_catalog, "is_active"),
    (jobs.search_users, "first_name"), (jobs.users_by_email, "kind")])
def test_filter_runs_before_the_first_shuffle(spark, sf0001, job, column):
    plan = job(spark, sf0001)._jdf.queryExecution().sparkPlan().toString()
    lines = plan.splitlines()
    found = [i for i, line in enumerate(lines) if "Filter" in line and f"{column}#" in line]
    assert any("FileScan" in "".join(lines[i + 1:i + 3]) for i in found)


def test_change_requests_are_filtered_by_kind_in_the_scan(spark, sf0001):
    plan = changes.requests_of(Tables.load(spark, sf0001), "enroll")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(kind,enroll)" in plan


@pytest.mark.parametrize(("term", "pattern"), [
    ("a\\\\b", "%a\\\\b%"), ("\\\\", "%\\\\%"), ("a\\b", "%ab%"), ("50\\%", "%50\\%%"), ("end\\", "%end%"), ("a_b", "%a_b%")])
def test_backslashes_are_read_with_the_next_character(term, pattern):
    assert like_term(term) == pattern
