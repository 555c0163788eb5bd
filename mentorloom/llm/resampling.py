"""Quality selection by importance resampling.

Two generative models give the probability of a text's hashed word n-grams:
one of texts labelled good, one of all texts. The ratio of the two is a
document's importance weight. Documents are sampled without replacement in
proportion to their weights: with independent Gumbel noise added to the log
weights, the k greatest sums are such a sample.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mentorloom.llm.texts import mix, shingles, text_slices
from mentorloom.plans.lineage import cut_lineage

#: Buckets that word n-grams are hashed into.
BUCKETS = 1 << 10
#: Labelled texts that the target model and the sample's size are fitted on, at most.
LABELLED_ROWS = 20_000
#: Occurrences that the target model takes from the model of all texts.
PRIOR = 4 * BUCKETS

_PIECE = re.compile(r"\w+|[^\w\s]+")


def buckets_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and row of every word, run of signs, and pair of neighbours. A piece
    that repeats the one before it counts as a repetition, whatever it says."""
    pieces = []
    for text in texts.to_pylist():
        found = _PIECE.findall(text or "")
        pieces.append(" ".join([p if p != q else "\x01" for p, q in zip(found, ["", *found], strict=False)]))
    pieces = pa.array(pieces, pa.large_string())
    one, row_one = shingles(pieces, 1)
    two, row_two = shingles(pieces, 2)
    both = np.concatenate([one, mix(two + np.uint64(1))])
    return (both % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([row_one, row_two])


def _counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for _, texts in text_slices(batch.column(0)):
            total += np.bincount(buckets_of(texts)[0], minlength=BUCKETS)
    seen = np.flatnonzero(total)
    yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in a one-column frame of texts."""
    rows = texts.mapInArrow(_counts, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(BUCKETS)
    total[rows["bucket"]] = rows["n"]
    return total


def log_weight(text: Column, texts: DataFrame, good: DataFrame) -> Column:
    """Log ratio of a text's probability in ``good`` to that in all ``texts`` (frames of
    one column).
    A null text, or one without words or signs, has a ratio of 1 (0 in logs)."""
    raw = bucket_counts(texts) + 0.5
    raw /= raw.sum()
    # Buckets that few good texts could have shown keep close to the share in all texts.
    target = bucket_counts(good) + PRIOR * raw
    ratio = texts.sparkSession.sparkContext.broadcast(np.log(target / target.sum() / raw))

    @F.arrow_udf(T.DoubleType())
    def weight(column: pa.Array) -> pa.Array:
        out = []
        for _, part in text_slices(column):
            bucket, row = buckets_of(part)
            out.append(np.bincount(row, ratio.value[bucket], minlength=len(part)))
        return pa.array(np.concatenate(out) if out else [], pa.float64())

    return weight(text)


def gumbel(key: Column, seed: int = 0) -> Column:
    """Standard Gumbel noise that depends on the key alone."""
    uniform = (F.xxhash64(key, F.lit(seed)).bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def top_k_floor(keys: DataFrame, column: str, k: int, bins: int = 4096) -> float:
    """A value that exactly ``k`` rows reach, ties apart, found by counting rows in
    ever narrower ranges: no sort, and a few thousand counts at a time."""
    low, high, _ = keys.agg(F.min(column), F.max(column), F.count(column)).first()
    if k <= 0 or low is None:
        return float("inf")
    for _ in range(6):
        width = (high - low) / bins
        if width <= 0 or low + width == low:
            break
        slot = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1)).alias("slot")
        counts = dict(keys.where(F.col(column).between(low, high)).groupBy(slot).count().collect())
        for s in sorted(counts, reverse=True):
            if k <= counts[s]:
                break
            k -= counts[s]
        if counts[s] == k:
            return low + s * width
        low, high = low + s * width, low + (s + 1) * width
    return low


def _best_floor(labelled: list[tuple[float, int]]) -> float:
    """The log weight that parts good from bad texts best: the middle of the gap
    after which the shares of good texts kept and bad ones left out add up to most."""
    labelled = sorted(labelled)
    good = sum(q for _, q in labelled)
    bad = len(labelled) - good
    if not good or not bad:
        return float("-inf")
    best, floor, kept, out = 1.0, float("-inf"), good, 0
    for (w, q), (after, _) in zip(labelled, [*labelled[1:], (labelled[-1][0], 0)], strict=True):
        kept, out = kept - q, out + 1 - q
        if after > w and kept / good + out / bad > best:
            best, floor = kept / good + out / bad, (w + after) / 2
    return floor


def quality_keys(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 seed: int = 0, rows: int = LABELLED_ROWS) -> tuple[Column, Column, float]:
    """Columns with each document's log weight and sampling key, and the key from
    which documents are sampled.

    ``labels`` holds ``quality``, 1 for good and 0 for bad. The target model learns
    from one half of at most ``rows`` labelled documents; on the other half, the
    weight that parts good from bad is found. As many documents are sampled as
    have at least that weight. Without labels of both kinds all are sampled.
    """
    chosen = labels.where(f"quality is not null and {id_col} is not null").select(id_col, "quality").orderBy(
        F.xxhash64(id_col), id_col).limit(rows)
    text = F.col(text_col).cast("string")
    known = cut_lineage(docs.select(id_col, text.alias(text_col)).join(F.broadcast(chosen), id_col))
    fit = F.xxhash64(F.col(id_col), F.lit("half")) % 2 == 0
    weight = log_weight(text, docs.select(text), known.where(fit & (F.col("quality") == 1)).select(text))
    held = known.where(~fit).select(weight, F.col("quality").cast("int"))
    floor = _best_floor([tuple(r) for r in held.collect()])
    key = weight + gumbel(F.col(id_col), seed)
    keys = cut_lineage(docs.select(weight.alias("weight"), F.col(id_col).alias("id"))).select(
        "weight", (F.col("weight") + gumbel(F.col("id"), seed)).alias("key"))
    k = keys.where(F.col("weight") >= floor).count()
    return weight, key, top_k_floor(keys, "key", k)


def sampled(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``log_weight``, ``key`` and ``kept`` of every document."""
    weight, _, floor = quality_keys(docs, labels, id_col, text_col)
    scored = docs.select(F.col(id_col).alias("doc_id"), weight.alias("log_weight"))
    return scored.withColumn("key", F.col("log_weight") + gumbel(F.col("doc_id"))).withColumn("kept", F.col("key") >= floor)


def keep_sampled(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The sampled rows of ``docs``, with all their columns. Null and empty texts have
    a log weight of 0 and are sampled like others; repeated rows share their fate."""
    _, key, floor = quality_keys(docs, labels, id_col, text_col)
    return docs.where(key >= floor)
