"""Courses that share learners.

Every learner links all pairs of their courses. A learner of very many courses
is split: their courses are dealt into groups of about ``GROUP``, and each pair
of groups is joined on its own, so the pairs spread evenly over the cluster
however many courses one learner takes or learners one course has. Pairs are
counted once, in id order, with partial counts before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mentorloom.functions.expressions import is_true
from mentorloom.sources.tables import Tables

#: Courses of one learner that are paired in one group.
GROUP = 200


def shared_learners(learners: DataFrame) -> DataFrame:
    """``low``, ``high``, ``shared`` for every two courses with a common learner, from
    distinct (user_id, course_id) rows."""
    taken = learners.groupBy("user_id").agg(F.ceil(F.count("*") / GROUP).alias("groups")).where("user_id is not null")
    dealt = learners.join(taken, "user_id").withColumn("own", F.pmod(F.xxhash64("course_id"), "groups"))
    # Row i of the grid of groups meets column i: each pair of groups is one join key.
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("other")
    low = dealt.select("user_id", F.col("course_id").alias("low"), F.col("own").alias("row"), every).withColumnRenamed("other", "column")
    high = dealt.select("user_id", F.col("course_id").alias("high"), F.col("own").alias("column"), every).withColumnRenamed("other", "row")
    return low.join(high, ["user_id", "row", "column"]).where("low < high").groupBy("low", "high").agg(
        F.count("*").alias("shared"))


def related_courses(t: Tables, k: int = 5) -> DataFrame:
    """For every course the ``k`` active courses most like it by their learners:
    ``course_id``, ``related_id``, ``position``, ``shared_learners`` and ``similarity``
    (learners of both courses by learners of either). Equally similar courses follow
    by more shared learners, then by id; a course that shares none has no row."""
    active = t.delivered("courses").select(F.col("id").alias("course_id"), is_true("is_active").alias("active")).distinct()
    learners = t.delivered("enrollments").select("user_id", "course_id").where("user_id is not null").distinct().join(
        active, "course_id", "left_semi")
    size = learners.groupBy("course_id").agg(F.count("*").alias("learners")).join(active, "course_id")
    pairs = shared_learners(learners)
    for side in ("low", "high"):
        pairs = pairs.join(size.select(*[F.col(c).alias(f"{side}_{c}") for c in size.columns]).withColumnRenamed(
            f"{side}_course_id", side), side)

    def towards(course: str, related: str) -> Column:
        return F.struct(F.col(course).alias("course_id"), F.col(related).alias("related_id"), F.col(f"{related}_active").alias("active"))

    both = pairs.select("shared", (F.col("low_learners") + F.col("high_learners") - F.col("shared")).alias("either"),
                        F.explode(F.array(towards("low", "high"), towards("high", "low"))).alias("to")).where("to.active")
    # Eighteen digits of the fraction, cut off: exact order for up to a billion learners.
    rank = both.select("to.course_id", "to.related_id", "shared", "either", F.expr(
        "cast(shared as decimal(19,0)) * cast(1000000000000000000 as decimal(19,0)) div cast(either as decimal(19,0))").alias("fraction"))
    best = Window.partitionBy("course_id").orderBy(F.desc("fraction"), F.desc("shared"), "related_id")
    return rank.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k).select(
        "course_id", "related_id", "position", F.col("shared").alias("shared_learners"),
        (F.col("shared") / F.col("either")).alias("similarity"))


RELATED_COURSES_SQL = """
WITH e AS (SELECT DISTINCT user_id, course_id FROM enrollments
           WHERE user_id IS NOT NULL AND course_id IN (SELECT id FROM courses)),
     n AS (SELECT course_id, count(*) AS learners FROM e GROUP BY 1),
     p AS (SELECT a.course_id, b.course_id AS related_id, count(*) AS shared
           FROM e a JOIN e b ON a.user_id = b.user_id AND a.course_id != b.course_id
           WHERE b.course_id IN (SELECT id FROM courses WHERE is_active) GROUP BY 1, 2),
     s AS (SELECT p.*, shared / (x.learners + y.learners - shared) AS similarity
           FROM p JOIN n x ON x.course_id = p.course_id JOIN n y ON y.course_id = p.related_id)
SELECT course_id, related_id,
       CAST(row_number() OVER (PARTITION BY course_id ORDER BY similarity DESC, shared DESC, related_id) AS INTEGER)
         AS position, shared AS shared_learners, similarity
FROM s QUALIFY position <= 5
"""
