"""Packing documents into training sequences of a fixed number of tokens.

Each document's ids and an end id are cut into full windows and one rest. The
rests are placed by best-fit decreasing: longest first, each into the open
sequence with the least room that still holds it, which a segment tree over
the remaining room finds in O(log window). Every task packs its own documents
in pools of a fixed size, so memory is bounded and nothing is shuffled; the
padding left over is at most about one sequence per pool.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentorloom.llm.texts import TokenIds, read_vocabulary, text_slices

WINDOW = 2048
#: Rests are packed once so many of their ids have gathered in a task.
POOL_IDS = 4_000_000

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


class OpenSequences:
    """Open sequences by their remaining room, in a segment tree of counts."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(window + 1)]

    def _add(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, sequence: int, room: int) -> None:
        if room:
            self.by_room[room].append(sequence)
            self._add(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least room of at least ``size``."""
        node = size + self.leaves
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return self.by_room[room].pop(), room


def best_fit(sizes: list[int], window: int = WINDOW) -> list[tuple[int, int]]:
    """(sequence, offset) of each size, packed longest first; ties keep their order."""
    tree, placed, made = OpenSequences(window), [(0, 0)] * len(sizes), 0
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        found = tree.take(sizes[i])
        if found is None:
            found, made = (made, window), made + 1
        sequence, room = found
        placed[i] = sequence, window - room
        tree.put(sequence, room - sizes[i])
    return placed


def _packed(batches: Iterable[pa.RecordBatch], spec: str, end_id: int, window: int,
            pool_ids: int) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in PIECES.split(", ")]
    kinds = [pa.binary() if n == "ids" else pa.int64() for n in names]
    model, end = TokenIds.of(spec), end_id.to_bytes(4, "little")
    sequence = TaskContext.get().partitionId() << 33
    rests: list[tuple] = []
    waiting = 0

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    def packed_rests() -> list[tuple]:
        nonlocal sequence, waiting
        placed = best_fit([r[2] for r in rests], window)
        rows = [(*r, sequence + s, at) for r, (s, at) in zip(rests, placed, strict=True)]
        sequence += 1 + max(s for s, _ in placed)
        rests.clear()
        waiting = 0
        return rows

    for got in batches:
        for first, texts in text_slices(got.column(1), model.SLICE_BYTES):
            rows = []
            for doc, ids in zip(got.column(0).slice(first, len(texts)).to_pylist(),
                                model.encode(texts), strict=True):
                ids += end
                n = len(ids) // 4
                full = n - n % window
                for at in range(0, full, window):
                    rows.append((doc, at, window, ids[4 * at:4 * (at + window)], n, sequence, 0))
                    sequence += 1
                if full < n:
                    rests.append((doc, full, n - full, ids[4 * full:], n))
                    waiting += n - full
            if rows:
                yield batch(rows)
            if waiting >= pool_ids:
                yield batch(packed_rests())
    model.clear()
    if rests:
        yield batch(packed_rests())


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, window: int = WINDOW,
                   pool_ids: int = POOL_IDS, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Token sequences of at most ``window`` ids, one row per piece of a document.

    ``ids`` holds the piece as little-endian 32-bit integers, ``start`` its place
    in the document and ``offset`` its place in the sequence. ``vocabulary`` is
    the path of a ``tokenizers`` file. A null or empty text is its end id alone;
    a null id stays null; repeated rows are packed each on their own; an empty
    table gives no rows; other columns are ignored. Sequence ids derive from the
    task's number, so read ``docs`` from files, whose order a retried task keeps.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def pack(batches):
        return _packed(batches, spec.value, end_id, window, pool_ids)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(pack, PIECES)
