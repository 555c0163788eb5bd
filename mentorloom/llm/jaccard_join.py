"""Exact similarity join of documents on word n-grams, and its components.

A document is the set of its distinct n-grams. All n-grams follow one order,
rare ones first. Two sets that are alike enough must share one of the first few
n-grams of each (the prefix), have similar sizes, hold their shared n-grams at
similar places, and differ in few bits of a hashed sketch; only pairs that pass
these filters are compared, once, in full.

Equal sets are first merged into one node. Within each shared prefix n-gram the
nodes are then compared with one hub instead of with one another, so a group of
copies costs as many comparisons as it has members; only nodes that this leaves
in different components are still compared pairwise. Whole sets are moved for one
partner of each node first, and for its others only if that has not joined them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentorloom.llm.components import components
from mentorloom.llm.texts import mix, shingles, text_slices
from mentorloom.plans.lineage import cut_lineage

#: Slots that n-grams are counted in to tell rare from frequent ones.
SLOTS = 1 << 18
#: Bits of a set's parity sketch: each tells whether an odd number of n-grams fall on it.
PARITY_BITS = 1024
#: Sets of more n-grams than this also have a longer sketch, of at least two bits for each.
SHORT_SET = 256

#: Bits of the filter for documents whose whole sets are compared.
FILTER_BITS = 1 << 23

_SKETCH = "doc_id long, n long, one long, two long, prefix array<long>, parity array<long>, detail binary"


def _slot_counts(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros(SLOTS, np.int64)
    for batch in batches:
        for _, texts in text_slices(batch.column(0)):
            total += np.bincount((shingles(texts, width)[0] % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
    seen = np.flatnonzero(total)
    yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["slot", "n"])


def _sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each row's distinct n-grams in ascending order."""
    hashes, row = shingles(texts, width)
    hashes = hashes[np.argsort(row, kind="stable")]
    ends = np.bincount(row, minlength=len(texts)).cumsum()
    for start, end in zip([0, *ends], ends, strict=False):
        yield np.unique(hashes[start:end])


def _parity(grams: np.ndarray, bits: int = PARITY_BITS) -> np.ndarray:
    odd = np.bincount((grams % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _detail(grams: np.ndarray) -> bytes:
    """The longer sketch; its length is a power of two, so that it folds to any shorter one."""
    return _parity(grams, 1 << (2 * len(grams) - 1).bit_length()).tobytes() if len(grams) > SHORT_SET else b""


def _least_apart(a: bytes, b: bytes) -> int:
    """How many n-grams, at least, only one of two sets has, by their longer sketches."""
    if not a or not b:
        return 0
    size = min(len(a), len(b)) // 8
    left, right = (np.bitwise_xor.reduce(np.frombuffer(x, np.uint64).reshape(-1, size)) for x in (a, b))
    return int(np.bitwise_count(left ^ right).sum())


def _still_near(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose longer sketches differ in no more bits than ``most``; and in how many."""
    for batch in batches:
        apart = np.array([_least_apart(a, b) for a, b in zip(*(batch.column(i).to_pylist() for i in (3, 4)), strict=True)], np.int64)
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(apart)], ["a", "b", "apart"]).filter(
            pa.array(apart <= batch.column(2).to_numpy()))


def _sketches(batches: Iterable[pa.RecordBatch], width: int, percent: int,
              frequency: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Size, hash, rare-first prefix and parity sketch of every document's set."""
    for batch in batches:
        for first, texts in text_slices(batch.column(1)):
            rows = []
            for grams in _sets(texts, width):
                n = len(grams)
                rare = np.lexsort((grams, frequency[(grams % np.uint64(SLOTS)).astype(np.int64)]))
                size = n - -(-percent * n // 100) + 1 if n else 0
                rows.append((n, int(mix(grams).sum().astype(np.int64)), int(mix(~grams).sum().astype(np.int64)),
                             grams[rare[:size]].astype(np.int64),
                             _parity(grams), _detail(grams)))
            n, one, two, prefix, parity, detail = zip(*rows, strict=True)
            yield pa.record_batch([
                batch.column(0).slice(first, len(texts)), pa.array(n, pa.int64()), pa.array(one, pa.int64()),
                pa.array(two, pa.int64()), pa.array(prefix, pa.list_(pa.int64())), pa.array(parity, pa.list_(pa.int64())),
                pa.array(detail, pa.binary()),
            ], ["doc_id", "n", "one", "two", "prefix", "parity", "detail"])


def _full_sets(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in text_slices(batch.column(1)):
            yield pa.record_batch([batch.column(0).slice(first, len(texts)), pa.array(
                [g.astype(np.int64) for g in _sets(texts, width)], pa.list_(pa.int64()))], ["node", "grams"])


def _overlap(a: Column, b: Column, percent: int) -> Column:
    """Common n-grams that sets of these sizes need; a fraction counts as one."""
    return F.ceil(percent * (a + b) / (100 + percent))


def _most_apart(a: Column, b: Column, percent: int) -> Column:
    """How many n-grams only one of two sets of these sizes may have."""
    return a + b - 2 * _overlap(a, b, percent)


def _may_be_alike(a: dict[str, Column], b: dict[str, Column], percent: int) -> Column:
    """Length and positional filter for sets that share an n-gram at ``at``."""
    most = F.least(a["at"], b["at"]) + F.least(a["n"] - a["at"], b["n"] - b["at"])
    return (100 * F.least(a["n"], b["n"]) >= percent * F.greatest(a["n"], b["n"])) & (
        most >= _overlap(a["n"], b["n"], percent))


def _may_differ_little(a: dict[str, Column], b: dict[str, Column], percent: int) -> Column:
    """Suffix filter: every parity bit that differs stands for an n-gram or more that
    only one of the sets has."""
    apart = reduce(add, [F.bit_count(a["parity"][i].bitwiseXOR(b["parity"][i])) for i in range(PARITY_BITS // 64)])
    return apart <= _most_apart(a["n"], b["n"], percent)


def _side(prefix: str, *names: str) -> dict[str, Column]:
    return {n: F.col(f"{prefix}_{n}") for n in names}


def _named(df: DataFrame, prefix: str, *names: str) -> list[Column]:
    return [df[n].alias(f"{prefix}_{n}") for n in names]


def _id_filter(ids: DataFrame) -> np.ndarray:
    """A bit for every hash that some id has: of fixed size, whatever the number of ids."""
    slot = F.xxhash64("id").bitwiseAND(FILTER_BITS - 1)
    words = ids.select((slot / 64).cast("int").alias("word"), F.expr("shiftleft(1L, cast(xxhash64(id) & 63 as int))").alias("bit"))
    rows = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[rows["word"]] = rows["bits"]
    return np.unpackbits(table.view(np.uint8), bitorder="little").astype(bool)


def _verified(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The (a, b) pairs whose whole sets are alike enough. Texts are read again where
    they lie; only the sets of documents in ``pairs`` are moved, and those of a few
    others that the filter lets through."""
    wanted = texts.sparkSession.sparkContext.broadcast(
        _id_filter(pairs.select(F.explode(F.array("a", "b")).alias("id"))))

    def sets_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = (b.filter(pa.array(wanted.value[b.column(2).to_numpy()])) for b in batches)
        yield from _full_sets((b for b in chosen if b.num_rows), width)

    slot = F.xxhash64("doc_id").bitwiseAND(FILTER_BITS - 1).alias("slot")
    # Checkpointed before rows of one id are reduced to one: that shuffle then serves both joins.
    sets = cut_lineage(texts.select("doc_id", "text", slot).mapInArrow(
        sets_of, "node long, grams array<long>")).dropDuplicates(["node"])
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("grams").alias(f"{side}_grams")), side)
    a, b = F.size("a_grams"), F.size("b_grams")
    return cut_lineage(pairs.where(
        F.size(F.array_intersect("a_grams", "b_grams")) >= _overlap(a, b, percent)).select("a", "b"))


def _links(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Verified pairs that join all nodes which the alike ones among ``pairs`` join."""
    for side in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("n").alias(f"{side}_n"), F.col("detail").alias(f"{side}_detail")), side)
    near = cut_lineage(pairs.select("a", "b", _most_apart(F.col("a_n"), F.col("b_n"), percent).alias("most"), "a_detail", "b_detail").mapInArrow(
        _still_near, "a long, b long, apart long"))
    nearest = cut_lineage(near.groupBy("a").agg(F.min_by("b", F.struct("apart", "b")).alias("b")))
    links = _verified(nearest, texts, width, percent)
    rest = near.select("a", "b").join(nearest, ["a", "b"], "left_anti")
    joined = components(links)
    for side in ("a", "b"):
        rest = rest.join(joined.select(F.col("node").alias(side), F.col("component").alias(f"{side}_in")), side, "left")
    rest = cut_lineage(rest.where(F.coalesce("a_in", "a") != F.coalesce("b_in", "b")).select("a", "b"))
    return links if rest.isEmpty() else links.union(_verified(rest, texts, width, percent))


def similar_components(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` (distinct ``width``-word n-grams of its text) and
    ``component_id`` of every row of ``docs``.

    Two documents are linked if they have at least ``percent`` percent of all their
    n-grams in common; ``component_id`` is the least id that links lead to. A text of
    fewer words is a single n-gram. Null and empty texts have none and are linked
    with nothing, as are rows without an id. Rows with the same id count as one
    document; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    counts = texts.select("text").mapInArrow(lambda b: _slot_counts(b, width), "slot long, n long").groupBy(
        "slot").agg(F.sum("n").alias("n")).toPandas()  # SLOTS rows at most
    table = np.zeros(SLOTS, np.int64)
    table[counts["slot"]] = counts["n"]
    frequency = docs.sparkSession.sparkContext.broadcast(table)
    sketches = cut_lineage(texts.mapInArrow(lambda b: _sketches(b, width, percent, frequency.value), _SKETCH))

    nodes = cut_lineage(sketches.where("n > 0 and doc_id is not null").groupBy("one", "two", "n").agg(
        F.min("doc_id").alias("node"), F.first("prefix").alias("prefix"), F.first("parity").alias("parity"),
        F.first("detail").alias("detail")))
    grams = nodes.select("node", "n", F.posexplode("prefix").alias("at", "gram"))
    often = grams.groupBy("gram").agg(F.count("*").alias("m")).where("m > 1")
    shared = cut_lineage(grams.join(often, "gram"))
    parity = nodes.select("node", "parity")

    # The hub of an n-gram is the node that shares its n-grams with the most others.
    central = shared.groupBy("node").agg(F.sum("m").alias("weight"))
    hubs = shared.join(central, "node").groupBy("gram").agg(F.max(F.struct("weight", "n", "node", "at")).alias("hub"))
    shared = cut_lineage(shared.join(
        hubs.select("gram", *[F.col(f"hub.{c}").alias(f"hub_{c}") for c in ("n", "node", "at")]), "gram").where("node != hub_node"))
    to_hub = shared.where(_may_be_alike({"n": F.col("n"), "at": F.col("at")}, _side("hub", "n", "at"), percent)).select(
        F.col("node").alias("a_node"), F.col("n").alias("a_n"), F.col("hub_node").alias("b_node"),
        F.col("hub_n").alias("b_n")).distinct()
    for side in ("a", "b"):
        to_hub = to_hub.join(parity.select(*_named(parity, side, "node", "parity")), f"{side}_node")
    near = to_hub.where(_may_differ_little(_side("a", "n", "parity"), _side("b", "n", "parity"), percent))
    links = _links(near.select(F.col("a_node").alias("a"), F.col("b_node").alias("b")), nodes, texts, width, percent)

    # What is left: nodes other than the hub that share an n-gram but are in different
    # components. An n-gram of two nodes leaves none.
    placed = shared.where("m > 2").select("gram", "node", "n", "at").join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = placed.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    left = cut_lineage(placed.join(mixed.select("gram"), "gram", "left_semi").join(parity, "node").select(
        "gram", "node", "n", "at", "component", "parity"))
    a, b = (left.select("gram", *_named(left, side, "node", "n", "at", "component", "parity")) for side in ("a", "b"))
    across = a.join(b, "gram").where(
        (F.col("a_component") < F.col("b_component"))
        & _may_be_alike(_side("a", "n", "at"), _side("b", "n", "at"), percent)
        & _may_differ_little(_side("a", "n", "parity"), _side("b", "n", "parity"), percent))
    more = _links(across.select(F.col("a_node").alias("a"), F.col("b_node").alias("b")).distinct(), nodes, texts, width, percent)

    found = nodes.join(components(links.union(more)), "node", "left").select(
        "one", "two", "n", F.coalesce("component", "node").alias("component"))
    return sketches.join(found, ["one", "two", "n"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull() & (F.col("n") > 0), F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))
