"""Finds secrets in texts: known shapes, and strings near sensitive words that do not compress.

Three patterns find assignments, access keys and long hexadecimal strings. A further
pass takes every long unbroken string shortly behind a sensitive word and measures how
many bytes it adds to the compressed text around it, with a compressor that already knows common
identifiers and how often characters come in code. Words, paths and repeated names cost little; random keys cost
nearly as many bytes as they carry.
"""

from __future__ import annotations

import bisect
import functools
import importlib
import inspect
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from plantwatch.llm.batches import slices, text_or_empty

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
#: Words that make a string behind them sensitive, how near it has to start, and how it looks.
SENSITIVE = re.compile(r"(?i:password|passwd|secret|token|key|credential|auth|bearer|private|signature)", re.ASCII)
REACH, STRING = 48, re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: Modules whose sources show what identifiers, paths and prose look like.
SOURCES = ("argparse", "configparser", "http.client", "http.server", "urllib.request", "urllib.parse", "logging.config", "smtplib", "ssl",
           "subprocess", "json.decoder", "hashlib", "hmac", "getpass", "netrc", "imaplib", "ftplib", "shutil", "tarfile", "datetime",
           "calendar", "email.message", "xmlrpc.client", "unittest.mock")
DICTIONARY_BYTES = 64 << 10
#: Characters on both sides that count as surroundings, and the added bytes for each byte from which a string is a secret.
#: Ordinary names with digits reach about 0.8; random letters and digits start there and mostly exceed 0.9.
CONTEXT, LEAST_NOVELTY = 256, 0.84

_SPANS = "array<struct<kind:string,start:int,stop:int>>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))


def known_shapes(text: str) -> list[tuple[str, int, int]]:
    """Spans that match a known shape; those of one kind never overlap."""
    return ([("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
            + [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
            + [("hex", *m.span()) for m in HEX.finditer(text)])


@functools.cache
def code_dictionary() -> bytes:
    """A compression dictionary trained on code and the prose in it. It holds common strings and how often each character comes."""
    import zstandard

    texts = [inspect.getsource(importlib.import_module(name)) for name in SOURCES]
    parts = [part.encode() for text in texts for part in text.split("\n\n") if part.strip()]
    return zstandard.train_dictionary(DICTIONARY_BYTES, parts, level=3).as_bytes()


class Novelty:
    """Measures how new a string is to its surroundings and to a dictionary."""

    def __init__(self, dictionary: bytes) -> None:
        import zstandard

        self._compressor = zstandard.ZstdCompressor(level=3, write_content_size=False,
                                                    dict_data=zstandard.ZstdCompressionDict(dictionary))

    def share(self, text: str, start: int, stop: int) -> float:
        """The compressed bytes that the string adds to the text around it, for each of its own bytes."""
        around = (text[max(0, start - CONTEXT):start] + "\n" + text[stop:stop + CONTEXT] + "\n").encode()
        string = text[start:stop].encode()
        size = lambda data: len(self._compressor.compress(data))
        return (size(around + string) - size(around)) / len(string)


def novel_strings(text: str, taken: list[tuple[str, int, int]], novelty: Novelty) -> list[tuple[str, int, int]]:
    """Incompressible strings behind sensitive words, apart from those that overlap ``taken`` spans."""
    found, done = [], 0
    starts, stops = [], []  # of taken spans, overlapping ones joined
    for _, start, stop in sorted(taken, key=lambda span: span[1]):
        if stops and start <= stops[-1]:
            stops[-1] = max(stops[-1], stop)
        else:
            starts.append(start)
            stops.append(stop)
    for word in SENSITIVE.finditer(text):
        at = max(word.end(), done)
        while (string := STRING.search(text, at, min(len(text), word.end() + REACH + 16))) and string.start() <= word.end() + REACH:
            start, at = string.start(), STRING.match(text, string.start()).end()
            done = at
            mixed = any(c.isdigit() for c in text[start:at]) and any(c.isalpha() for c in text[start:at])
            before = bisect.bisect_left(starts, at) - 1
            if mixed and not (before >= 0 and stops[before] > start) and novelty.share(text, start, at) >= LEAST_NOVELTY:
                found.append(("novel", start, at))
    return found


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, spans``: for each row the secrets of its whole text, by start and then kind.

    Positions count characters, the stop is exclusive. A null or empty text has an
    empty list. Repeated rows stay. Other columns are not read.
    """
    dictionary = code_dictionary()

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = Novelty(dictionary)
        for batch in slices(batches, 1):
            spans = []
            for text in batch.column(1).to_pylist():
                found = known_shapes(text)
                found += novel_strings(text, found, novelty)
                found.sort(key=lambda span: (span[1], KINDS.index(span[0])))
                spans.append([{"kind": kind, "start": start, "stop": stop} for kind, start, stop in found])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, _SPAN_TYPE)], names=["id", "spans"])

    return docs.select(F.col(id_column).alias("id"), text_or_empty(text_column)).mapInArrow(
        scan, f"id {docs.schema[id_column].dataType.simpleString()}, spans {_SPANS}")


def redact(docs: DataFrame, text_column: str = "text", mark: str = "<secret>") -> DataFrame:
    """``docs`` with every secret in ``text_column`` replaced by ``mark``.

    Overlapping spans are replaced together. A null text stays null; other columns are untouched.
    """
    position, dictionary = docs.columns.index(text_column), code_dictionary()
    kept = docs.withColumn(text_column, F.col(text_column).cast("string"))

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = Novelty(dictionary)
        for batch in slices(batches, position):
            texts = batch.column(position).to_pylist()
            for i, text in enumerate(texts):
                found = known_shapes(text) if text else []
                found += novel_strings(text, found, novelty) if text else []
                parts, at = [], 0
                for _, start, stop in sorted(found, key=lambda span: span[1:]):
                    if start >= at:
                        parts += [text[at:start], mark]
                    at = max(at, stop)
                if found:
                    texts[i] = "".join([*parts, text[at:]])
            columns = list(batch.columns)
            columns[position] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return kept.mapInArrow(clean, kept.schema)


def as_text(spans: Column) -> Column:
    """Spans written as ``kind:start:stop``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")
