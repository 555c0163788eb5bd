"""Per-key aggregates shared by the reports and catalogs.

They carry counts and exact integer sums, never means, so they roll up to
any coarser grouping exactly. Aggregating the child table *before* joining it
to its parent is what keeps hot keys (onboarding courses, hot openings,
heavily endorsed skills) from multiplying rows or skewing a join: each
aggregate is one row per key, built with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skill_ratings(endorsements: DataFrame) -> DataFrame:
    """skill_id, endorsements (rows), rated (non-NULL ratings), rating_sum."""
    return endorsements.groupBy("skill_id").agg(
        F.count(F.lit(1)).alias("endorsements"),
        F.count("rating").alias("rated"),
        F.sum(F.col("rating").cast("long")).alias("rating_sum"),
    )


def enrollment_stats(enrollments: DataFrame) -> DataFrame:
    """course_id, enrolled (rows), completions, progress_n, progress_sum."""
    return enrollments.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("enrolled"),
        F.count_if(F.coalesce(F.col("completed"), F.lit(False))).alias("completions"),
        F.count("progress_percentage").alias("progress_n"),
        F.sum(F.col("progress_percentage").cast("long")).alias("progress_sum"),
    )


def application_stats(applications: DataFrame) -> DataFrame:
    """opportunity_id, applied (rows), accepted (status exactly 'accepted')."""
    return applications.groupBy("opportunity_id").agg(
        F.count(F.lit(1)).alias("applied"),
        F.count_if(F.col("status") == F.lit("accepted")).alias("accepted"),
    )


def skill_totals(skills: DataFrame, endorsements: DataFrame) -> DataFrame:
    """Skills with their rating aggregate attached (zeros when unendorsed)."""
    r = skill_ratings(endorsements)
    return (
        skills.join(r, skills["id"] == r["skill_id"], "left")
        .drop("skill_id")
        .withColumn("endorsements", F.coalesce("endorsements", F.lit(0)))
        .withColumn("rated", F.coalesce("rated", F.lit(0)))
        .withColumn("rating_sum", F.coalesce("rating_sum", F.lit(0)))
    )
