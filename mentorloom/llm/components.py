"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentorloom.plans.lineage import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` (its least node) for every end of ``links`` (a, b).

    In each round every node's links are moved to the least node among it and
    its neighbours, first the greater neighbours' and then the lesser ones', until
    only links to the least node of each component remain. Both steps reduce to
    minima per node, which Spark adds up before the shuffle, and rounds grow with
    the logarithm of the longest path."""
    both = F.array(F.struct(F.col("a").alias("a"), F.col("b").alias("b")),
                   F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    now = cut_lineage(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        # Greater neighbours move to the least of each node's neighbourhood.
        around = now.select(F.explode(both).alias("l")).select("l.*")
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Then each node and its lesser neighbours move to the least of those.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(
            F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        new = cut_lineage(small)
        total = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        if new.agg(F.count("*"), total).first() == now.agg(F.count("*"), total).first():
            return new.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                new.select("b", "b").distinct())
        now = new
