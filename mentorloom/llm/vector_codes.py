"""Compression of vectors to one byte per part, in whole numbers only.

Each vector is scaled to integers and cut into ``PARTS`` parts; a part is stored
as the number of the nearest entry of its codebook. Codebooks start from the
vectors with the least ids and are refined for a few rounds, each entry moving to
the floor of the mean of the parts that chose it.

The nearest entry is found after an integer Walsh-Hadamard transform of parts and
entries, padded with zeros to a power of two: it multiplies every squared distance
by that power and gathers most of a smooth difference in the first coefficients.
Squared differences are added in order of sequency, and entries that already
exceed the full distance of a likely one drop out early, which never changes the
result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentorloom.plans.lineage import cut_lineage

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4

#: Parts that are compared at once, so that their distances stay in the processor's cache.
BLOCK = 1024
#: Coefficients between two eliminations.
STRIDE = 4


def walsh(x: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row, zero-padded, in order of sequency (the
    number of sign changes of the base function)."""
    size = 1 << max(x.shape[1] - 1, 0).bit_length()
    out = np.zeros((len(x), size), x.dtype)
    out[:, :x.shape[1]] = x
    half = 1
    while half < size:
        pairs = out.reshape(len(x), -1, 2, half)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), size)
        half *= 2
    # Row i of the transform has as many sign changes as the Gray code that its reversed bits spell.
    bits = size.bit_length() - 1
    gray = [s ^ (s >> 1) for s in range(size)]
    return out[:, [int(f"{g:0{bits}b}"[::-1], 2) if bits else 0 for g in gray]]


def exact_type(*arrays: np.ndarray) -> type:
    """The narrowest integers that hold every scaled squared distance between the rows."""
    peak = max((max(abs(int(a.max())), abs(int(a.min()))) for a in arrays if a.size), default=0)
    width = arrays[0].shape[1]
    most = 2 * width * width * (2 * peak) ** 2
    return np.int32 if most < 2**31 else np.int64 if most < 2**63 else object


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the first of equally near ones, and the squared distance."""
    kind = exact_type(parts, entries)
    p, e = walsh(parts.astype(kind)), np.ascontiguousarray(walsh(entries.astype(kind)).T)
    size = len(e)
    choice, distance = np.zeros(len(p), np.int64), np.zeros(len(p), np.int64 if kind is not object else object)
    for start in range(0, len(p), BLOCK):
        block = p[start:start + BLOCK]
        total = np.zeros((len(block), e.shape[1]), kind)
        at, row = 0, None
        while at < size and row is None:
            for c in range(at, min(at + STRIDE, size)):
                step = block[:, c, None] - e[c]
                total += step * step
            at = min(at + STRIDE, size)
            if at < size:
                likely = total.argmin(1)
                rest = block[:, at:] - e[at:, likely].T
                bound = total[np.arange(len(block)), likely] + (rest * rest).sum(1)
                alive = total <= bound[:, None]
                if alive.mean() < 0.1:
                    row, entry = np.nonzero(alive)
        if row is None:
            best = total.argmin(1)
            found = total[np.arange(len(block)), best]
        else:
            rest = block[row, at:] - e[at:, entry].T
            left = total[row, entry] + (rest * rest).sum(1)
            order = np.lexsort((entry, left, row)) if kind is not object else np.array(
                sorted(range(len(row)), key=lambda i: (row[i], left[i], entry[i])))
            first = order[np.r_[True, np.diff(row[order]) > 0]]
            best, found = entry[first], left[first]
        choice[start:start + BLOCK], distance[start:start + BLOCK] = best, found // size
    return choice, distance


@dataclass
class Codebooks:
    """For each part its entries, one row each."""
    entries: list[np.ndarray]

    def components(self) -> str:
        """All components in decimal, by part, entry and place, joined by commas."""
        return ",".join(str(v) for book in self.entries for v in book.ravel().tolist())


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id`` and the ``whole`` numbers of every vector without missing, infinite or
    undefined components; other columns are kept if their names are free."""
    v, rest = F.col(vector_col), [c for c in vectors.columns if c not in (id_col, vector_col, "vec_id", "whole")]
    sound = v.isNotNull() & F.forall(v, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return vectors.where(sound).select(
        F.col(id_col).alias("vec_id"), F.transform(v, lambda x: F.floor(x.cast("double") * SCALE)).alias("whole"), *rest)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _sums(batches: Iterable[pa.RecordBatch], books: Codebooks, width: int) -> Iterator[pa.RecordBatch]:
    """Per part and entry, how many parts of this task chose it and the sums of their components."""
    size = width // PARTS
    total = [np.zeros((len(b), size), np.int64) for b in books.entries]
    count = [np.zeros(len(b), np.int64) for b in books.entries]
    for batch in batches:
        whole = _matrix(batch.column(0), width)
        for k, book in enumerate(books.entries):
            part = whole[:, k * size:(k + 1) * size]
            chosen, _ = nearest(part, book)
            np.add.at(total[k], chosen, part)
            count[k] += np.bincount(chosen, minlength=len(book))
    for k in range(PARTS):
        used = np.flatnonzero(count[k])
        yield pa.record_batch([pa.array(np.full(len(used), k)), pa.array(used), pa.array(count[k][used]),
                               pa.array(list(total[k][used]), pa.list_(pa.int64()))], ["part", "entry", "n", "sums"])


def fit_codebooks(whole: DataFrame) -> Codebooks:
    """Codebooks of ``whole_vectors``. Of size ENTRIES or the number of vectors, whichever
    is less; only sums per entry leave the tasks, so their size does not grow with the data."""
    first = whole.orderBy("vec_id", "whole").limit(ENTRIES).select("whole").collect()
    if not first:
        return Codebooks([])
    start = np.array([r["whole"] for r in first], np.int64)
    width = start.shape[1]
    if width % PARTS:
        raise ValueError(f"vectors of {width} components can't be cut into {PARTS} equal parts")
    books = Codebooks([p.copy() for p in np.split(start, PARTS, axis=1)])
    for _ in range(ROUNDS):
        sums = whole.select("whole").mapInArrow(lambda b, now=books: _sums(b, now, width), "part long, entry long, n long, sums array<long>")
        wide = [F.sum(F.element_at("sums", i + 1).cast("decimal(38,0)")) for i in range(width // PARTS)]
        rows = sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*wide).alias("sums")).collect()
        new = [b.copy() for b in books.entries]
        for r in rows:
            new[r["part"]][r["entry"]] = [int(s) // r["n"] for s in r["sums"]]
        books = Codebooks(new)
    return books


def encode(whole: DataFrame, books: Codebooks) -> DataFrame:
    """``vec_id``, ``code`` (an entry number per part), ``error`` (squared distance of the
    vector to its entries) and the other columns of ``whole``."""
    kept = [c for c in whole.columns if c not in ("vec_id", "whole", "code", "error")]

    def codes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            parts = np.split(_matrix(batch.column(1), sum(b.shape[1] for b in books.entries)), PARTS, axis=1)
            found = [nearest(p, b) for p, b in zip(parts, books.entries, strict=True)]
            yield pa.record_batch([
                batch.column(0), pa.array(list(np.stack([c for c, _ in found], 1)), pa.list_(pa.int64())),
                pa.array(sum(d for _, d in found), pa.int64()), *batch.columns[2:]], ["vec_id", "code", "error", *kept])

    rows = whole.select("vec_id", "whole", *kept)
    types = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    schema = ", ".join([f"vec_id {types['vec_id']}", "code array<long>", "error long", *[f"`{c}` {types[c]}" for c in kept]])
    return rows.mapInArrow(codes, schema)


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, Codebooks]:
    """Codes of all sound vectors, and the codebooks that decode them.

    Vectors that are null or hold a null, infinite or undefined component are left out.
    Rows that share an id are coded each; a table without sound vectors gives no rows.
    All vectors must have the same number of components."""
    whole = whole_vectors(vectors, id_col, vector_col)
    books = fit_codebooks(whole)
    return cut_lineage(encode(whole, books)), books


def decode(code: list[int], books: Codebooks) -> np.ndarray:
    """The vector that a code stands for."""
    return np.concatenate([b[c] for c, b in zip(code, books.entries, strict=True)]) / SCALE
