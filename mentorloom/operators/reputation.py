"""Standing of every user, from who endorses their skills.

Each user hands on 85 percent of their own standing to the users whose skills
they rated, in proportion to the ratings given; what users who rated nobody
would hand on is spread over everyone, and everyone starts with an equal base.
The mean standing is 1.

Spreading evenly and the equal base only scale the result, so the rounds solve
``x = 1 + 0.85 * inflow(x)`` over the links alone, and ``x`` is divided by its
mean at the end. Since every ``x`` is at least 1, the largest change of a round
bounds the relative error of every value, at any number of users and whatever the
round started from. So after every few rounds the best mix of them starts the next.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentorloom.plans.lineage import cut_lineage
from mentorloom.schema import RATING_RANGE
from mentorloom.sources.tables import Tables

#: Share of a user's standing that is handed on.
DAMPING = 0.85
#: Rounds planned together: they share one shuffle of the links.
ROUNDS = 8


def endorsement_weights(t: Tables) -> DataFrame:
    """``giver``, ``owner``, ``weight``: the sum of valid ratings that one existing
    user gave to the skills of another."""
    rated = t.where("skill_endorsements", F.col("rating").between(*RATING_RANGE)).select(
        "skill_id", F.col("endorser_id").alias("giver"), "rating")
    owners = t.delivered("skillshowcase").select(
        F.col("id").alias("skill_id"), F.col("user_id").alias("owner")).distinct()
    users = t.delivered("users").select("id").distinct()
    pairs = rated.join(owners, "skill_id").where("giver != owner").groupBy("giver", "owner").agg(
        F.sum("rating").alias("weight"))
    for end in ("giver", "owner"):
        pairs = pairs.join(users.withColumnRenamed("id", end), end, "left_semi")
    return pairs


def _round(links: DataFrame, standing: DataFrame) -> DataFrame:
    """Append the next value to every user's ``xs``. Links of users to themselves carry
    nothing but the values so far, so each round reads the last one once."""
    return links.join(standing, "user_id").select(
        F.col("owner").alias("user_id"), (F.element_at("xs", -1) * F.col("share")).alias("part"),
        F.when(F.col("user_id") == F.col("owner"), F.col("xs")).alias("xs"),
    ).groupBy("user_id").agg(F.concat(F.max("xs"), F.array(1 + DAMPING * F.sum("part"))).alias("xs"))


def _blend(now: DataFrame) -> list[float]:
    """Weights, one for each value of ``xs`` but the first, whose mix of the rounds
    changes least (reduced rank extrapolation). Only sums of products leave Spark."""
    steps = [F.element_at("xs", i + 2) - F.element_at("xs", i + 1) for i in range(ROUNDS)]
    pairs = [(i, j) for i in range(ROUNDS) for j in range(i + 1)]
    sums = now.agg(*[F.sum(steps[i] * steps[j]) for i, j in pairs]).first()
    gram = np.zeros((ROUNDS, ROUNDS))
    for (i, j), total in zip(pairs, sums, strict=True):
        gram[i, j] = gram[j, i] = total
    scale = 1 / np.sqrt(np.diag(gram))
    weights = np.linalg.pinv(gram * np.outer(scale, scale), rcond=1e-12, hermitian=True) @ scale * scale
    return [float(w) for w in weights / weights.sum()]


def user_reputation(t: Tables, tolerance: float = 2e-7) -> DataFrame:
    """``user_id``, ``reputation`` of every user, within ``tolerance`` (relative) of
    the exact solution. Missing ratings, ratings out of range and endorsements of
    absent skills, of one's own or by absent users don't count."""
    weights = endorsement_weights(t)
    given = weights.groupBy("giver").agg(F.sum("weight").alias("total"))
    links = cut_lineage(weights.join(given, "giver").select("giver", "owner", (F.col("weight") / F.col("total")).alias("share")))
    # Users without any link keep x = 1 and need no rounds.
    linked = links.select(F.explode(F.array("giver", "owner")).alias("user_id")).distinct()
    links = cut_lineage(links.union(linked.select("user_id", "user_id", F.lit(0.0))).withColumnRenamed("giver", "user_id"))
    start = linked.withColumn("xs", F.array(F.lit(1.0)))
    while True:
        now = start
        for _ in range(ROUNDS):
            now = _round(links, now)
        now = cut_lineage(now)
        change = now.agg(F.max(F.abs(F.element_at("xs", -1) - F.element_at("xs", -2)))).first()[0] or 0.0
        if change <= tolerance / 2:  # dividing by the mean can double the error
            break
        mixed = [F.element_at("xs", i + 2) * w for i, w in enumerate(_blend(now))]
        start = now.select("user_id", F.array(reduce(add, mixed)).alias("xs"))
    now = now.select("user_id", F.element_at("xs", -1).alias("x"))
    users = t.delivered("users").select(F.col("id").alias("user_id")).distinct()
    everyone = users.join(now, "user_id", "left").select("user_id", F.coalesce("x", F.lit(1.0)).alias("x"))
    n, extra = users.count(), now.agg(F.coalesce(F.sum(F.col("x") - 1), F.lit(0.0))).first()[0]
    return everyone.select("user_id", (F.col("x") * (n / (n + extra) if n else 1.0)).alias("reputation"))
