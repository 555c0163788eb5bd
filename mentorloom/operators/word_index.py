"""A word index over users, skills, courses and openings.

The index holds how often each word stands in each searchable row. On disk it is
split into buckets by the word's hash, about ``BUCKET_ROWS`` rows each, and
sorted by word within its files: looking up a word reads one bucket's folder,
and there only the row groups whose word range fits. Rows are dealt to tasks by
word, entity and id, so a word that stands everywhere is written by many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mentorloom.plans.lineage import cut_lineage
from mentorloom.sources.tables import Tables

#: A longest run of letters, combining marks and numbers.
WORD = r"[\p{L}\p{M}\p{N}]+"
BUCKET_ROWS = 10_000_000
#: Small row groups, as a lookup reads one or two of them.
ROW_GROUP_BYTES = 1 << 20


def words(texts: Column) -> Column:
    """All words of an array of texts, lower-cased one by one, repeats included."""
    found = F.transform(texts, lambda t: F.regexp_extract_all(F.coalesce(t, F.lit("")), F.lit(WORD), F.lit(0)))
    return F.transform(F.flatten(found), F.lower)


def search_index(t: Tables) -> DataFrame:
    """``word``, ``entity``, ``id``, ``occurrences`` over the rows that a search covers:
    users, skills with an existing owner, active courses and active openings."""
    owners = t.delivered("users").select(F.col("id").alias("user_id")).distinct()
    rows = {
        "users": (t.users, F.array("first_name", "last_name", "bio")),
        "skills": (t.skillshowcase.join(owners, "user_id", "left_semi"), F.array("title", "description", "category")),
        "courses": (t.where("courses", F.col("is_active")), F.array("title", "description", "category")),
        "opportunities": (t.where("opportunities", F.col("is_active")), F.concat(
            F.array("title", "description"), F.coalesce("required_skills", F.array().cast("array<string>")))),
    }
    found = reduce(DataFrame.union, [
        df.select(F.explode(words(texts)).alias("word"), F.lit(entity).alias("entity"), "id")
        for entity, (df, texts) in rows.items()])
    return found.groupBy("word", "entity", "id").agg(F.count("*").alias("occurrences"))


def _bucket(word: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(buckets)).cast("int")


def write_index(index: DataFrame, out: str, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Write ``index`` under ``out`` and return it as written."""
    spark = index.sparkSession
    index = cut_lineage(index)
    buckets = index.count() // bucket_rows + 1
    order = ["bucket", "word", "entity", "id"]
    index.withColumn("bucket", _bucket(F.col("word"), buckets)).repartitionByRange(*order).sortWithinPartitions(
        *order).write.partitionBy("bucket").option("parquet.block.size", ROW_GROUP_BYTES).parquet(f"{out}/words")
    spark.range(1).select(F.lit(buckets).alias("buckets")).write.parquet(f"{out}/layout")
    return spark.read.schema(index.schema).parquet(f"{out}/words")


def look_up(spark: SparkSession, out: str, word: str) -> DataFrame:
    """``entity``, ``id``, ``occurrences`` of one word (in any case), from the index under ``out``."""
    buckets = spark.read.parquet(f"{out}/layout").first()["buckets"]
    asked = F.lower(F.lit(word))
    return spark.read.schema("word string, entity string, id long, occurrences long, bucket int").parquet(f"{out}/words").where(
        (F.col("bucket") == _bucket(asked, buckets)) & (F.col("word") == asked)).select("entity", "id", "occurrences")


def find_rows(spark: SparkSession, out: str, text: str) -> DataFrame:
    """``entity``, ``id`` and ``score`` of the rows that hold every word of ``text``; the
    score adds up how often they stand there."""
    asked = spark.range(1).select(F.array_distinct(words(F.array(F.lit(text)))).alias("w")).first()["w"]
    if not asked:
        return look_up(spark, out, "").select("entity", "id", F.lit(0).cast("long").alias("score"))
    hits = reduce(DataFrame.union, [look_up(spark, out, w) for w in asked])
    return hits.groupBy("entity", "id").agg(F.sum("occurrences").alias("score"), F.count("*").alias("words")).where(
        F.col("words") == len(asked)).select("entity", "id", "score")
