"""Token-id datasets: documents stored as compressed, checksummed id segments.

Documents are sorted by id across the files. Each row of the dataset is one
segment: the ids of consecutive documents in the coding of ``id_codec``, with
the documents' ids and lengths. Segments are of bounded size and can be read
on their own; Spark's writer commits them, so a lost executor leaves no
half-written file.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mentorloom.llm.id_codec import decode_ids, encode_ids
from mentorloom.llm.texts import TokenIds, read_vocabulary, text_slices

#: A segment is closed once it holds so many ids.
SEGMENT_IDS = 4_000_000

_SEGMENTS = pa.schema([("file", pa.int64()), ("segment", pa.int64()), ("n_ids", pa.int64()),
                       ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                       ("data", pa.binary())])
_SEGMENTS_DDL = ("file long, segment long, n_ids long, doc_ids array<long>, lengths array<long>, "
                 "data binary")
_DOCS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])


def _segments(batches: Iterable[pa.RecordBatch], spec: str, end_id: int) -> Iterator[pa.RecordBatch]:
    model, end = TokenIds.of(spec), end_id.to_bytes(4, "little")
    file, segment = TaskContext.get().partitionId(), 0
    docs: list[int | None] = []
    ids: list[bytes] = []
    size = 0

    def row() -> pa.RecordBatch:
        stream = np.frombuffer(b"".join(ids), "<u4")
        return pa.RecordBatch.from_pylist([{
            "file": file, "segment": segment, "n_ids": len(stream), "doc_ids": docs,
            "lengths": [len(i) // 4 for i in ids], "data": encode_ids(stream)}], _SEGMENTS)

    for batch in batches:
        for first, texts in text_slices(batch.column(1), model.SLICE_BYTES):
            docs += batch.column(0).slice(first, len(texts)).to_pylist()
            new = [i + end for i in model.encode(texts)]
            ids += new
            size += sum(map(len, new)) // 4
            if size >= SEGMENT_IDS:
                yield row()
                docs, ids, size, segment = [], [], 0, segment + 1
    if docs:
        yield row()


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write every document's token ids and an end id under ``path``.

    ``vocabulary`` is the path of a ``tokenizers`` file. Files and rows follow
    ascending document ids, null ids first; a null or empty text is its end id
    alone; repeated rows are each stored; an empty table gives an empty dataset.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(lambda batches: _segments(batches, spec.value, end_id), _SEGMENTS_DDL)
     .write.parquet(path))


def _documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    TokenIds.drop_kept()  # writing tasks leave theirs to each other, in workers that may now read
    for batch in batches:
        for row in batch.to_pylist():
            data, at, rows = decode_ids(row["data"]).astype("<u4").tobytes(), 0, []
            for doc, n in zip(row["doc_ids"], row["lengths"], strict=True):
                rows.append({"doc_id": doc, "start": row["before"] + at, "ids": data[4 * at:4 * (at + n)]})
                at += n
            yield pa.RecordBatch.from_pylist(rows, _DOCS)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a dataset: ``doc_id``, ``start`` (ids of all documents before
    it) and ``ids`` (little-endian 32-bit integers, the end id last). Raises if a
    block's ids do not match its checksum."""
    segments = spark.read.schema(_SEGMENTS_DDL).parquet(path)
    # One row for each file: few enough to add up in a single task.
    files = segments.groupBy("file").agg(F.sum("n_ids").alias("n")).select(
        "file", (F.sum("n").over(Window.orderBy("file")) - F.col("n")).alias("files_before"))
    in_file = Window.partitionBy("file").orderBy("segment")
    starts = segments.select("file", "segment", (F.sum("n_ids").over(in_file) - F.col("n_ids")).alias("in_file")).join(
        files, "file").select("file", "segment", (F.col("files_before") + F.col("in_file")).alias("before"))
    return segments.join(F.broadcast(starts), ["file", "segment"]).select(
        "before", "doc_ids", "lengths", "data").mapInArrow(_documents, "doc_id long, start long, ids binary")
