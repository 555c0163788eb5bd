"""How far the vocabularies of text sources lie apart.

Every source of a language gives each term of the language a share of a billion,
by its smoothed count there. The distance of two sources sums, over all terms,
the squared difference of their shares by their sum.

The counts of a source form a segment tree over the term ids. Trees are
hash-consed: equal runs of counts, such as the many terms that a source never
uses, are one node, however often they occur and in whichever source. Two trees
are priced by walking both at once, and each pair of nodes is priced once.

Terms are dealt into blocks, each with a subtree of every source, so that a task
holds about ``CELLS`` counts however many terms and sources there are. Spark adds
up the prices of the blocks.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentorloom.llm.texts import LOWER
from mentorloom.plans.lineage import cut_lineage

#: A term is a run of letters; bytes from 0x80 are those of non-ASCII characters.
TERM = re.compile(rb"[a-z\x80-\xff]+")
#: Documents of the language that a term must occur in.
LEAST_DOCUMENTS = 10
SHARE = 10**9
CELLS = 1 << 17
#: Node pairs that are walked at once.
FRONT = 1 << 21

_PRICED = "lang string, source string, item string, part string, value long"


def _term_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of a batch hold each term, and how often, by language and source."""
    for batch in batches:
        seen: dict[tuple, list[Counter]] = defaultdict(lambda: [Counter(), Counter()])
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            terms = TERM.findall(text.encode().translate(LOWER))
            docs, times = seen[lang, source]
            times.update(terms)
            docs.update(set(terms))
        for (lang, source), (docs, times) in seen.items():
            n = len(times)
            yield pa.record_batch([
                pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()),
                pa.array(list(times), pa.binary()).cast(pa.string()), pa.array([docs[t] for t in times], pa.int64()),
                pa.array(times.values(), pa.int64())], ["lang", "source", "term", "docs", "n"])


def shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """Smoothed share of each count, in whole billionths from 1 up; exact at any size."""
    return np.array([1 + SHARE * (int(c) + 2) // (int(total) + 2 * int(terms)) for c in counts], np.int64)


def price(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


class Forest:
    """Segment trees, one per row of a matrix of counts, that share equal nodes."""

    def __init__(self, counts: np.ndarray):
        width = 1 << max(counts.shape[1] - 1, 0).bit_length()
        padded = np.full((len(counts), width), -1, np.int64)  # -1: no term, which costs nothing
        padded[:, :counts.shape[1]] = counts
        #: Distinct counts; a leaf is the place of its count here.
        self.counts, nodes = np.unique(padded, return_inverse=True)
        nodes = nodes.reshape(padded.shape)
        #: For each level above the leaves, the left and right child of every node.
        self.children: list[tuple[np.ndarray, np.ndarray]] = []
        while nodes.shape[1] > 1:
            size = int(nodes.max()) + 1
            pairs, up = np.unique(nodes[:, ::2] * size + nodes[:, 1::2], return_inverse=True)
            self.children.append((pairs // size, pairs % size))
            nodes = up.reshape(len(counts), -1)
        self.roots = nodes[:, 0]

    def distances(self, a: np.ndarray, b: np.ndarray, shares: np.ndarray) -> np.ndarray:
        """The distance of trees ``a[i]`` and ``b[i]``, for every i; ``shares`` holds a row of
        shares for each tree, one for each of ``counts``."""
        walk, left, right = np.arange(len(a)), self.roots[a], self.roots[b]
        back = []
        for lefts, rights in reversed(self.children):
            size = len(lefts)
            key, place = np.unique((walk * size + left) * size + right, return_inverse=True)
            walk, left, right = key // (size * size), key // size % size, key % size
            back.append(place)
            walk = np.concatenate([walk, walk])
            left, right = (np.concatenate([lefts[x], rights[x]]) for x in (left, right))
        size = len(self.counts)
        key, place = np.unique((walk * size + left) * size + right, return_inverse=True)
        walk, left, right = key // (size * size), key // size % size, key % size
        void = self.counts[left] < 0
        cost = np.where(void, 0, price(shares[a[walk], left], np.where(void, 1, shares[b[walk], right])))[place]
        for place in reversed(back):
            half = len(cost) // 2
            cost = (cost[:half] + cost[half:])[place]
        return cost


def _audit_block(rows: pa.Table, top: int) -> pa.Table:
    """Prices of one block: of all pairs of sources, and of each source's terms against the
    language. Rows without a term name the sources; the one without a source, the language."""
    data = rows.to_pydict()
    lang = data["lang"][0]
    heads = {s: (n, v) for s, t, n, v in zip(data["source"], data["term"], data["n"], data["total"], strict=True) if t is None}
    names = sorted(s for s in heads if s is not None)
    total_of = {t: v for t, v in zip(data["term"], data["total"], strict=True) if t is not None}
    terms = sorted(total_of, key=lambda t: (-total_of[t], t))  # alike counts side by side
    counts = np.zeros((len(names) + 1, len(terms)), np.int64)
    row, column = {s: i for i, s in enumerate(names)}, {t: i for i, t in enumerate(terms)}
    for s, t, n in zip(data["source"], data["term"], data["n"], strict=True):
        if t is not None:
            counts[row[s], column[t]] = n
    counts[-1] = [total_of[t] for t in terms]

    sources, items, parts, values = [], [], [], []
    a, b = np.triu_indices(len(names), 1)
    if terms:
        forest = Forest(counts)
        by_count = np.stack([shares(forest.counts, *heads[s]) for s in [*names, None]])
        step = max(1, FRONT // len(terms))
        found = np.concatenate([forest.distances(a[i:i + step], b[i:i + step], by_count) for i in range(0, len(a), step)] or [a])
        place = np.searchsorted(forest.counts, counts)
        of_lang = by_count[-1][place[-1]]
        alphabet = np.argsort(np.argsort(np.array(terms, object)))
        for i, s in enumerate(names):
            own = by_count[i][place[i]]
            over = np.flatnonzero((counts[i] > 0) & (own > of_lang))
            cost = price(own[over], of_lang[over])
            best = np.lexsort((alphabet[over], -cost))[:top]
            sources += [s] * len(best)
            items += [terms[over[j]] for j in best]
            values += cost[best].tolist()
        parts = ["term"] * len(items)
    else:
        found = np.zeros(len(a), np.int64)
    for x, y in ((a, b), (b, a)):
        sources += [names[i] for i in x]
        items += [names[i] for i in y]
        parts += ["pair"] * len(x)
        values += found.tolist()
    n = len(values)
    return pa.table({"lang": pa.array([lang] * n, pa.string()), "source": pa.array(sources, pa.string()),
                     "item": pa.array(items, pa.string()), "part": pa.array(parts, pa.string()), "value": pa.array(values, pa.int64())})


def audit_sources(docs: DataFrame, top: int = 10) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value``, ``rank`` of every source.

    Part ``pair`` lists the other sources of the language, farthest first; part ``term``
    the ``top`` terms that the source uses more than the language does. Equal values
    follow by item. Null texts, languages and sources count as empty. Terms in fewer
    than LEAST_DOCUMENTS documents of the language count nowhere; without any term left
    all distances are 0."""
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = cut_lineage(rows.mapInArrow(_term_counts, "lang string, source string, term string, docs long, n long").groupBy(
        "lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n")))
    kept = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("total")).where(
        F.col("docs") >= LEAST_DOCUMENTS).drop("docs")
    used = cut_lineage(counts.drop("docs").join(kept, ["lang", "term"]))

    groups = rows.select("lang", "source").distinct().join(
        used.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left").select(
        "lang", "source", F.coalesce("n", F.lit(0)).alias("n"))
    langs = groups.groupBy("lang").agg(F.sum("n").alias("n"), F.count("*").alias("sources")).join(
        used.select("lang", "term").distinct().groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left").select(
        "lang", "n", F.coalesce("terms", F.lit(0)).alias("terms"),
        F.greatest(F.lit(1), F.ceil(F.coalesce("terms", F.lit(0)) * F.col("sources") / CELLS)).alias("blocks"))
    langs = cut_lineage(langs)  # one row per language

    # Every block gets a row for the language and one for each source, with their sums.
    heads = groups.join(langs.drop("n"), "lang").unionByName(langs.withColumn("source", F.lit(None).cast("string"))).select(
        "lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), "source",
        F.lit(None).cast("string").alias("term"), "n", F.col("terms").alias("total"))
    cells = used.join(langs.select("lang", "blocks"), "lang").select(
        "lang", F.pmod(F.xxhash64("term"), "blocks").alias("block"), "source", "term", "n", "total")
    priced = heads.union(cells).groupBy("lang", "block").applyInArrow(lambda t: _audit_block(t, top), _PRICED)
    value = priced.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return value.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top)).select(
        "lang", "source", "part", "item", "value", "rank")
