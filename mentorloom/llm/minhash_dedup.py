"""Near-duplicate documents by MinHash, verified step by step.

Each document is the set of its distinct word shingles, and ``HASHES`` independent
minima of that set sign it: two signatures agree in a place with the probability
of the sets' similarity. Signatures are cut into bands; documents that agree in a
whole band are candidates, which misses a pair at the limit less than once in ten
million.

Candidates are compared a batch of places at a time. After each batch the
agreements so far give the posterior probability that the pair is similar enough,
and it is dropped once that is below ``MISS``. What survives is compared on the
full sets, so every link is exact.

Equal sets are one node throughout. In each band group all nodes are first compared
with one hub, the node with the most company over all bands, so that a large group of
copies costs one comparison each. Only nodes that are then in different components meet
one another, and a sketch of each set tells most of those apart before a pair is made.
Should many be left, as in a group of copies that are mostly too far from its hub, the
groups take other hubs first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentorloom.llm.components import components
from mentorloom.llm.texts import mix, shingles, text_slices
from mentorloom.plans.lineage import cut_lineage

HASHES = 128
#: Places of one band.
ROWS = 4
#: Places that are compared between two decisions.
BATCH = 16
#: A pair is dropped when it is similar enough with less than this probability.
MISS = 1e-7

#: More pairs than this for each node call for another round of hubs.
PAIRS_PER_NODE = 8
#: Up to this many ids are sent to the tasks (16 bytes each); more are joined by shuffling.
SENT_IDS = 500_000

#: Odd factors; multiplying by each puts the hashed shingles in another order.
_FACTORS = mix(np.arange(5001, 5001 + HASHES, dtype=np.uint64)) | np.uint64(1)
#: Bits of a set's parity sketch: each tells whether an odd number of shingles fall on it.
PARITY_BITS = 1024
_SIGNED = "doc_id long, n long, one long, two long, signature binary, parity array<long>"


def least_matches(compared: int, similarity: float, miss: float = MISS) -> int:
    """The fewest agreements in ``compared`` places that leave a posterior probability of at
    least ``miss`` for a similarity of ``similarity`` or more, if all were as likely before.

    The posterior is a beta distribution, whose tail is a sum of binomial terms."""
    tail, n = 0.0, compared + 1
    for matches in range(n):
        tail += comb(n, matches) * similarity**matches * (1 - similarity) ** (n - matches)
        if tail >= miss:
            return matches
    return n


def distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each row in ascending order, row by row, and the size of each set."""
    hashes, row = shingles(texts, width)
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], np.bincount(row[new], minlength=len(texts))


def _per_row(combine: np.ufunc, values: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``combine`` over the values of each row; 0 for rows without any."""
    out = np.zeros(len(size), np.uint64)
    filled = np.flatnonzero(size)
    if len(filled):
        out[filled] = combine.reduceat(values, (size.cumsum() - size)[filled])
    return out


def _signed(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in text_slices(batch.column(1)):
            sets, size = distinct_shingles(texts, width)
            marks = np.stack([_per_row(np.minimum, sets * f >> np.uint64(32), size) for f in _FACTORS], 1).astype(np.uint32)
            slots = np.repeat(np.arange(len(size)), size) * PARITY_BITS + (sets % np.uint64(PARITY_BITS)).astype(np.int64)
            odd = (np.bincount(slots, minlength=len(size) * PARITY_BITS) & 1).astype(np.uint8)
            parity = np.packbits(odd).view(np.int64)
            yield pa.record_batch([
                batch.column(0).slice(first, len(texts)), pa.array(size, pa.int64()),
                pa.array(_per_row(np.add, mix(sets), size).view(np.int64)), pa.array(_per_row(np.add, mix(~sets), size).view(np.int64)),
                pa.array([m.tobytes() for m in marks], pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.arange(len(size) + 1) * (PARITY_BITS // 64), pa.int32()), pa.array(parity)),
            ], ["doc_id", "n", "one", "two", "signature", "parity"])


def _likely(batches: Iterable[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """The pairs whose signatures, compared batch by batch, never make them unlikely."""
    for batch in batches:
        left, right = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint32).reshape(-1, HASHES) for i in (2, 3))
        alive, matches = np.arange(len(left)), np.zeros(len(left), np.int64)
        for at in range(0, HASHES, BATCH):
            matches = matches + (left[alive, at:at + BATCH] == right[alive, at:at + BATCH]).sum(1)
            stay = matches >= least_matches(at + BATCH, similarity)
            alive, matches = alive[stay], matches[stay]
        yield batch.select([0, 1]).take(pa.array(alive))


def _full_sets(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The whole sets of the wanted documents. Of several texts under one id, the one whose
    hash is asked for."""
    for batch in batches:
        for first, texts in text_slices(batch.column(1)):
            sets, size = distinct_shingles(texts, width)
            here = batch.slice(first, len(texts))
            found = pa.array(_per_row(np.add, mix(sets), size).view(np.int64) == here.column(2).to_numpy())
            grams = pa.ListArray.from_arrays(pa.array(np.r_[0, size.cumsum()], pa.int32()), pa.array(sets.view(np.int64)))
            yield pa.record_batch([here.column(0), grams], ["node", "grams"]).filter(found)


def _verified(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The (a, b) pairs of nodes that are similar enough: first by signature, then in full."""
    for side in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("signature").alias(f"{side}_signature")), side)
    likely = cut_lineage(pairs.select("a", "b", "a_signature", "b_signature").mapInArrow(
        lambda b: _likely(b, percent / 100), "a long, b long"))
    wanted = cut_lineage(likely.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes.select("node", "one"), "node"))
    if wanted.count() <= SENT_IDS:
        wanted = F.broadcast(wanted)  # the texts stay where they are
    sets = cut_lineage(texts.join(wanted, F.col("doc_id") == F.col("node")).select("node", "text", "one").mapInArrow(
        lambda b: _full_sets(b, width), "node long, grams array<long>").dropDuplicates(["node"]))
    for side in ("a", "b"):
        likely = likely.join(sets.select(F.col("node").alias(side), F.col("grams").alias(f"{side}_grams")), side)
    both = F.size(F.array_intersect("a_grams", "b_grams"))
    return cut_lineage(likely.where(100 * both >= percent * (F.size("a_grams") + F.size("b_grams") - both)).select("a", "b"))


def _may_be_alike(a: str, b: str, percent: int) -> Column:
    """Sizes must be near, and every parity bit that differs stands for a shingle or more
    that only one of the sets has."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    apart = sum(F.bit_count(F.col(f"{a}.parity")[i].bitwiseXOR(F.col(f"{b}.parity")[i])) for i in range(PARITY_BITS // 64))
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & (
        apart <= n + m - 2 * F.ceil(percent * (n + m) / (100 + percent)))


def _to_hubs(rows: DataFrame, rank: Column) -> DataFrame:
    """Pairs (a, b) of each node and the node of the highest ``rank`` in its bands, if they
    are in different components."""
    hubs = rows.groupBy("band").agg(F.max_by(F.struct(F.col("node").alias("hub"), F.col("component").alias("joined")), F.struct(rank, "node")).alias("h"))
    return rows.join(hubs.select("band", "h.*"), "band").where("component != joined").select(
        F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row of ``docs``.

    Documents are linked if ``percent`` percent or more of their distinct ``width``-word
    shingles are common; ``component_id`` is the least id that links lead to, and the
    document with that id is the one to keep. A text of fewer words is one shingle.
    Null and empty texts have none; they and rows without an id are linked with nothing
    and kept. Repeated rows get the same result each; other columns are ignored."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    signed = cut_lineage(texts.mapInArrow(lambda b: _signed(b, width), _SIGNED))
    nodes = cut_lineage(signed.where("n > 0 and doc_id is not null").groupBy("one", "two", "n").agg(
        F.min("doc_id").alias("node"), *[F.first(c).alias(c) for c in ("signature", "parity")]))

    size = 4 * ROWS  # bytes of a band
    bands = F.array(*[F.xxhash64(F.lit(i), F.substring("signature", i * size + 1, size)) for i in range(HASHES // ROWS)])
    rows = nodes.select("node", F.explode(bands).alias("band"))
    company = rows.groupBy("band").agg(F.count("*").alias("m")).where("m > 1")
    shared = cut_lineage(rows.join(company, "band"))
    mark = nodes.select("node", F.struct("n", "parity").alias("mark"))

    def verified(pairs: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(mark.select(F.col("node").alias(side), F.col("mark").alias(f"{side}_mark")), side)
        return _verified(pairs.where(_may_be_alike("a_mark", "b_mark", percent)).select("a", "b"), nodes, texts, width, percent)

    weight = shared.groupBy("node").agg(F.sum("m").alias("weight"))
    links = verified(_to_hubs(shared.join(weight, "node").withColumn("component", F.col("node")), F.col("weight")))
    many = PAIRS_PER_NODE * nodes.count()
    for turn in count():
        # Nodes that share a band but not yet a component; a band of two leaves none.
        placed = shared.where("m > 2").join(components(links), "node", "left").select(
            "band", "node", F.coalesce("component", "node").alias("component"))
        mixed = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        left = cut_lineage(placed.join(mixed.select("band"), "band", "left_semi").join(mark, "node"))
        a, b = (left.select("band", F.struct("node", "component").alias(s), F.col("mark").alias(f"{s}_mark")) for s in ("a", "b"))
        across = a.join(b, "band").where((F.col("a.component") < F.col("b.component")) & _may_be_alike("a_mark", "b_mark", percent))
        new = verified(_to_hubs(left, F.xxhash64("node", "band", F.lit(turn)))) if across.count() > many else None
        if new is None or new.isEmpty():
            break
        links = links.union(new)
    more = _verified(across.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct(), nodes, texts, width, percent)

    found = nodes.join(components(links.union(more)), "node", "left").select(
        "one", "two", "n", F.coalesce("component", "node").alias("component"))
    linked = F.col("doc_id").isNotNull() & (F.col("n") > 0)
    return signed.join(found, ["one", "two", "n"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(linked, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"),
        (~linked | (F.col("doc_id") == F.col("component"))).alias("kept"))
