"""From raw documents to packed training sequences, one stage after another.

Each stage takes the documents that the one before it kept, as written to
Parquet, and the folder of tables. All but the last return the columns of
``documents``. A stage changes or drops only what it is for: clean, unique
documents reach the last stage as they came.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mentorloom.llm import contamination, jaccard_join, packing, resampling, secrets
from mentorloom.llm.queries import read_table, vocabulary
from mentorloom.plans.scratch import job_folder


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, each with as many underscores as it takes to differ from all columns."""
    taken = {c.lower() for c in df.columns}
    return [next(n for n in (name + "_" * i for i in count()) if n not in taken) for name in names]


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents sampled by their likeness to ones labelled good."""
    return resampling.keep_sampled(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group that shares at least 80
    percent of its five-word shingles. Of rows that share both id and text, as when
    one was delivered twice, one is kept. Rows without an id or text are all kept."""
    groups = jaccard_join.similar_components(docs.select("doc_id", "text"))
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    (number,) = free_names(docs, "number")
    # Both steps need the rows of an id together, so that texts are moved only once.
    unique = docs.where("doc_id is not null").join(copies, "doc_id", "left_anti").withColumn(
        number, F.row_number().over(Window.partitionBy("doc_id", "text").orderBy("text"))).where(
        (F.col(number) == 1) | F.col("text").isNull())
    return unique.select(docs.columns).union(docs.where("doc_id is null"))


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out; drop documents that mostly consist of them."""
    return contamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the text."""
    return docs.withColumn("text", secrets.masked(F.col("text"), secrets.secret_spans(F.col("text"))))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of up to 2048 tokens."""
    return packing.pack_documents(docs, vocabulary(), end_id=1)


STAGES = [
    ("quality classifier", select_quality),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmarks),
    ("secret scans", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each stage's result is written first."""
    docs, folder = read_table(spark, sf_dir, "documents"), job_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
