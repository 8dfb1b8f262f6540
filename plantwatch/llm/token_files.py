"""Token ids as binary files that training jobs can map into memory.

A file holds documents in ascending id order: all their ids in one array,
and Elias-Fano coded lists of document ids and of the document boundaries in that array, in
place of 64-bit tables. Layout, little-endian:

    magic ``TOKENS1\\n`` | task, number within the task (u32 each) | documents, leading documents
    without an id, lowest document id, ids (i64 each) | bytes of an id (u32: 2 or 4) |
    document ids less the lowest | boundaries | ids | one line feed

Spark's own writers and readers carry the bytes, so files go to any store that
Spark reaches, and a task that runs again replaces its output.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from plantwatch.llm import elias_fano
from plantwatch.llm.batches import slices, stored, text_or_empty
from plantwatch.llm.tokens import encoder

_HEAD = struct.Struct("<8sIIqqqqI")
MAGIC = b"TOKENS1\n"
#: Text bytes that one file covers; a longer document has a file of its own.
FILE_TEXT_BYTES = 16 << 20


def to_file(docs: list[int | None], packed: list[bytes], task: int, number: int, id_bytes: int) -> bytes:
    """One file's content, without the closing line feed. ``docs`` ascend, nulls first."""
    ends = np.cumsum([0, *(len(x) // 4 for x in packed)])
    known = [x for x in docs if x is not None]
    lowest = known[0] if known else 0
    ids = np.frombuffer(b"".join(packed), "<u4")
    if len(ids) and ids.max() >= 256 ** id_bytes:
        raise ValueError(f"token id {ids.max()} does not fit {id_bytes} bytes")
    ids = ids.astype(f"<u{id_bytes}")
    return b"".join([
        _HEAD.pack(MAGIC, task, number, len(docs), len(docs) - len(known), lowest, int(ends[-1]), id_bytes),
        elias_fano.encode(np.array([x - lowest for x in known], np.uint64)), elias_fano.encode(ends), ids.tobytes()])


class TokenFile:
    """Reads one file's content."""

    def __init__(self, content: bytes):
        magic, self.task, self.number, self.n, self._nulls, self._lowest, self.n_ids, id_bytes = _HEAD.unpack_from(content)
        if magic != MAGIC:
            raise ValueError("not a token file")
        rest = memoryview(content)[_HEAD.size:]
        self._docs = elias_fano.EliasFano(rest)
        self.bounds = elias_fano.EliasFano(rest[self._docs.size:])
        self.ids = np.frombuffer(rest, f"<u{id_bytes}", self.n_ids, self._docs.size + self.bounds.size)

    def docs(self) -> list[int | None]:
        """The document ids, in order."""
        return [None] * self._nulls + [int(x) + self._lowest for x in self._docs.all()]

    def document(self, i: int) -> np.ndarray:
        """The ids of document ``i`` of this file."""
        return self.ids[self.bounds.select(i):self.bounds.select(i + 1)]


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = 2, id_bytes: int = 2,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode documents and write them below ``path`` in ascending order of their ids.

    A null text counts as empty and gives the end id alone. Documents without an id come first;
    rows that share an id are ordered by their text. Other columns are not read.
    """
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts, end, task = encoder(vocabulary), np.uint32(end_id).tobytes(), TaskContext.get().partitionId()
        held, packed, size, number = [], [], 0, 0

        def content() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([to_file(held, packed, task, number, id_bytes)], pa.binary())], names=["content"])

        for batch in slices(batches, 1):
            if held and size + batch.column(1).nbytes > FILE_TEXT_BYTES:
                yield content()
                held, packed, size, number = [], [], 0, number + 1
            held += batch.column(0).to_pylist()
            packed += [x + end for x in encode_texts(batch.column(1).to_pylist())]
            size += batch.column(1).nbytes
        if held:
            yield content()

    rows = docs.select(F.col(id_column).cast("long").alias("id"), text_or_empty(text_column).alias("text"))
    (rows.repartitionByRange("id").sortWithinPartitions("id", "text")
     .mapInArrow(encode, "content binary").select(F.col("content").cast("string"))
     .write.option("maxRecordsPerFile", 1).text(path))


def _sizes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of ids of each file, from its first bytes."""
    for batch in batches:
        for head in batch.column(0):
            _, task, number, _, _, _, n_ids, _ = _HEAD.unpack(head.as_py())
            yield pa.RecordBatch.from_pylist([{"task": task, "number": number, "n_ids": n_ids}])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files below ``path``: ``id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it; ``ids`` holds 32-bit little-endian integers.
    """
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                file = TokenFile(content.as_py())
                bounds, ids = file.bounds.all().astype(np.int64), file.ids.astype("<u4").tobytes()
                spans = pa.Array.from_buffers(pa.binary(), file.n, [None, pa.py_buffer((4 * bounds).astype(np.int32)),
                                                                   pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file.task] * file.n, pa.int64()), pa.array([file.number] * file.n, pa.int64()),
                     pa.array(file.docs(), pa.int64()), pa.array(bounds[:-1]), pa.array(np.diff(bounds)), spans],
                    names=["task", "number", "id", "start", "n_tokens", "ids"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    earlier = Window.orderBy("task", "number").rowsBetween(Window.unboundedPreceding, -1)
    counts = files.select(F.substring("content", 1, _HEAD.size)).mapInArrow(_sizes, "task long, number long, n_ids long")
    # A row per file. Stored, so that Spark knows how small it is and leaves the ids where they are.
    offsets = stored(counts.select("task", "number", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before")), "file-offsets")
    return (files.mapInArrow(read, "task long, number long, id long, start long, n_tokens long, ids binary")
            .join(offsets, ["task", "number"])
            .select("id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids"))
