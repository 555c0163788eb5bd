"""The document operators as jobs over a folder of tables, one Parquet dataset each."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mentorloom.llm import (
    contamination,
    jaccard_join,
    lm_scoring,
    minhash_dedup,
    packing,
    resampling,
    secrets,
    source_audit,
    token_files,
    toxic_spans,
    url_rules,
    vector_codes,
)
from mentorloom.plans.scratch import job_folder

#: Site rules of the page filter; the longest that fits a URL decides.
SITE_RULES = [
    url_rules.site_rule("org", "/", allow=True),
    url_rules.site_rule("example.org", "/es/", allow=False),
    url_rules.site_rule("example.org", "/en/1", allow=False),
    url_rules.site_rule("com", "/fr/", allow=True),
    url_rules.site_rule("com", "/de/", allow=False),
]


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def vocabulary(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that the variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(doc_id: str = "doc_id") -> Column:
    """One of five folds, from the document's id alone."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5


def text_scores(spark: SparkSession, base: str) -> DataFrame:
    """Probability of every document, learnt from four fifths of them."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    scored = lm_scoring.score_texts(docs, F.coalesce(fold() != 1, F.lit(True)))
    return scored.select("doc_id", (fold() == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Where each document holds credentials, by kind."""
    docs = read_table(spark, base, "documents")
    found = docs.select("doc_id", secrets.secret_spans(F.col("text")).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(rank: int) -> Column:
        return F.size(F.filter("found", lambda s: s["rank"] == rank)).cast("long")

    return found.select(
        "doc_id", of_kind(0).alias("n_assign"), of_kind(1).alias("n_access"), of_kind(2).alias("n_hex"),
        F.sha2(listed(F.filter("found", lambda s: s["rank"] < len(secrets.PATTERNS))), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"))


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Which pages to keep, by their URLs."""
    pages = read_table(spark, base, "pages").select("page_id", "url")
    rules = SITE_RULES + [url_rules.word_rule(w) for w in url_rules.HOST_WORDS]
    return url_rules.judge(pages, rules).select("page_id", "host", "path", "rule", "verdict", "pattern")


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    labels = read_table(spark, base, "labels").where((fold() != 0) & F.col("toxic").isNotNull())
    # A bounded sample of labels, so that the join moves only their documents.
    chosen = labels.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id")).limit(toxic_spans.SAMPLE_ROWS)
    field = toxic_spans.fit(docs.join(F.broadcast(chosen), "doc_id"))
    found = docs.select("doc_id", toxic_spans.toxicity(F.col("text"), field, spark).alias("found"))
    return found.select("doc_id", (fold() == 0).alias("held_out"), F.col("found.score").alias("score"),
                        (F.col("found.score") >= 0.5).cast("int").alias("predicted"), F.col("found.spans").alias("spans"))


def benchmark_overlaps(spark: SparkSession, base: str) -> DataFrame:
    """What each document shares with benchmark items."""
    docs, items = read_table(spark, base, "documents"), read_table(spark, base, "benchmark")
    found = docs.select("doc_id", contamination.overlap_column(F.col("text"), items).alias("found"))
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return found.select(
        "doc_id", F.col("found.n_words").alias("n_words"), hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.size("found.spans") > 0).alias("contaminated"), F.col("found.spans").alias("spans"))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    pieces = packing.pack_documents(read_table(spark, base, "documents"), vocabulary(), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share 90 percent of their three-word shingles."""
    return jaccard_join.similar_components(read_table(spark, base, "documents"), width=3, percent=90)


def stored_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents written as compressed token ids and read back."""
    path = job_folder(spark, "token_files")
    token_files.write_token_files(read_table(spark, base, "documents"), path, vocabulary(), end_id=2)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def quality_sample(spark: SparkSession, base: str) -> DataFrame:
    """Every document's importance weight and whether it is sampled."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    return resampling.sampled(docs.select("doc_id", "text"), labels)


def source_distances(spark: SparkSession, base: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that mark each."""
    return source_audit.audit_sources(read_table(spark, base, "documents"))


def vector_compression(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding as one byte per part, with its error and that of its label."""
    codes, books = vector_codes.compress(read_table(spark, base, "embeddings").select("vec_id", "embedding", "label"))
    labels = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.array_join(F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "").alias("code"),
        "error", "label_error", F.lit(hashlib.sha256(books.components().encode()).hexdigest()).alias("codebooks_sha256"))


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share 80 percent of their word pairs, and which to keep."""
    return minhash_dedup.near_duplicates(read_table(spark, base, "documents"), width=2, percent=80)
