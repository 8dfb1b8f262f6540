"""Encodes and decodes whole texts with a SentencePiece model.

The model's pieces never cross from a word to the white space marker of
the next, so a text is cut before each run of markers and every distinct marked word is segmented
only once; its ids are then put at each position where the word stands.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from plantwatch.llm.batches import slices, text_or_empty

#: Marked words remembered per worker, and the longest one worth remembering.
REMEMBERED, REMEMBERED_CHARS = 800_000, 64
#: A run of spaces and the word behind it; each space stands for a marker.
MARKED_WORD = re.compile(" +[^ ]*")

_workers: dict[int, "MarkedWords"] = {}


def read_model(path: str) -> bytes:
    """The content of a model file, to be sent along with a job."""
    with open(path, "rb") as file:
        return file.read()


class MarkedWords(dict):
    """Maps a marked word to its ids, packed as 32-bit little-endian integers."""

    def __init__(self, model: bytes):
        super().__init__()
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        self.processor = SentencePieceProcessor(model_proto=model)
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = spec.normalizer_spec
        self.separable = (rules.name == "identity" and rules.add_dummy_prefix and not rules.remove_extra_whitespaces
                          and rules.escape_whitespaces and not spec.trainer_spec.treat_whitespace_as_suffix
                          and not any(re.search("[^▁]▁", p.piece) for p in spec.pieces))

    def __missing__(self, word: str) -> bytes:
        # The library puts the first marker itself, but none before an empty text.
        ids = self.processor.encode(word[1:]) if len(word) > 1 else [self.processor.piece_to_id("▁")]
        packed = array("I", ids).tobytes()
        if len(word) <= REMEMBERED_CHARS:
            self[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The packed ids of a whole text."""
        if not self.separable or "▁" in text:  # a marker in the text itself would look like a space
            return array("I", self.processor.encode(text)).tobytes()
        return b"".join(map(self.__getitem__, MARKED_WORD.findall(f" {text}"))) if text else b""


def marked_words(model: bytes) -> MarkedWords:
    """This worker's table for ``model``, kept between tasks."""
    key = hash(model)
    if key not in _workers:
        _workers.clear()
        _workers[key] = MarkedWords(model)
    return _workers[key]


def encode_texts(docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, ids``: the ids of each whole text, without begin or end ids.

    A null text counts as empty and has no ids. Repeated rows stay. Other columns are not read.
    """
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = marked_words(model)
        for batch in slices(batches, 1):
            if len(words) > REMEMBERED:
                words.clear()
            packed = [words.encode(text) for text in batch.column(1).to_pylist()]
            ends = array("i", [0])
            for ids in packed:
                ends.append(ends[-1] + len(ids) // 4)
            values = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(packed))])
            lists = pa.ListArray.from_arrays(pa.Array.from_buffers(pa.int32(), len(ends), [None, pa.py_buffer(ends)]), values)
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=["id", "ids"])

    return docs.select(F.col(id_column).cast("long"), text_or_empty(text_column)).mapInArrow(encode, "id long, ids array<int>")


def decode_ids(encoded: DataFrame, model: bytes) -> DataFrame:
    """Add ``text``, decoded from the column ``ids``, to ``id`` and ``ids``; null ids give an empty text."""
    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = marked_words(model).processor
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [processor.decode(ids) if ids else "" for ids in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=["id", "ids", "text"])

    return encoded.select("id", "ids").mapInArrow(decode, "id long, ids array<int>, text string")
