"""Packs tokenised documents into training sequences of a fixed length.

Documents are encoded, closed with an end id and cut only where they exceed
a sequence. The sum-of-squares rule then places each piece: among the open
sequences and a new one, it takes the place after which the sum of the squared
counts of open sequences per remaining gap is smallest. That keeps many different
gaps on offer, so nearly every sequence ends full.

Only piece sizes are packed, in groups of bounded size dealt by a hash, so the
work spreads with the corpus; each group leaves a few sequences unfilled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from plantwatch.llm.batches import free_name, slices, text_or_empty
from plantwatch.llm.tokens import REMEMBERED, encoder

PIECES = "id long, piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 4096, end_id: int = 1,
                 id_column: str = "doc_id", text_column: str = "text", remembered: int = REMEMBERED) -> DataFrame:
    """Cut each document's ids into pieces of at most ``capacity``.

    Returns ``id, piece, start, length, ids``; ``ids`` holds 32-bit little-endian
    integers. A null text counts as empty and gives a piece with the end id alone.
    Repeated rows are separate documents. Other columns are not read. ``remembered`` words are encoded only once per worker;
    fewer take less memory and more time.
    """
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(vocabulary, remembered), np.uint32(end_id).tobytes()
        for batch in slices(batches, 1):
            rows = []
            for doc, packed in zip(batch.column(0).to_pylist(), encode(batch.column(1).to_pylist())):
                packed += end
                for piece, at in enumerate(range(0, len(packed), 4 * capacity)):
                    ids = packed[at:at + 4 * capacity]
                    rows.append((doc, piece, at // 4, len(ids) // 4, ids))
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in
                 zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                names=["id", "piece", "start", "length", "ids"])

    return docs.select(F.col(id_column).cast("long"), text_or_empty(text_column)).mapInArrow(cut, PIECES)


def place_by_squares(sizes: Iterable[int], capacity: int) -> tuple[list[int], list[int]]:
    """The sequence and the offset of each size, taken in the given order."""
    count = np.zeros(capacity + 1, np.int64)  # open sequences by remaining gap
    open_by_gap: dict[int, list[int]] = defaultdict(list)
    sequences, offsets, opened = [], [], 0
    never = np.iinfo(np.int64).max
    for size in sizes:
        before, after = count[size:], count[:capacity - size + 1]
        change = np.where(before > 0, 2 * (after - before) + 2, never)
        if before[0]:
            change[0] = 1 - 2 * before[0]  # a full sequence counts no more
        change[-1] = 2 * after[-1] + 1 if size < capacity else 0  # a new sequence
        rest = int(change.argmin())
        gap = rest + size
        if gap == capacity:
            sequence, opened = opened, opened + 1
        else:
            sequence = open_by_gap[gap].pop()
            count[gap] -= 1
        if rest:
            open_by_gap[rest].append(sequence)
            count[rest] += 1
        sequences.append(sequence)
        offsets.append(capacity - gap)
    return sequences, offsets


def pack(pieces: DataFrame, capacity: int = 4096, pieces_per_group: int = 50_000, length_column: str = "length",
         rows: int | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a length from 1 to ``capacity``.

    ``rows`` is roughly how many rows there are, if known; else they are counted.
    Rows are dealt over groups by a hash of all their columns.
    """
    rows = pieces.count() if rows is None else rows
    group, order = free_name(pieces, "group"), free_name(pieces, "order")
    spread = F.xxhash64(*pieces.columns)
    dealt = (pieces.withColumn(order, spread)
             .withColumn(group, F.pmod(F.shiftright(order, 20), F.lit(max(1, round(rows / pieces_per_group))))))

    def place(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(order, kind="stable")
        sequences, offsets = place_by_squares(frame[length_column].tolist(), capacity)
        frame["sequence_id"] = np.array(sequences, np.int64) + (int(frame[group].iloc[0]) << 32)
        frame["offset"] = np.array(offsets, np.int64)
        return frame.drop(columns=[group, order])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return dealt.groupBy(group).applyInPandas(place, f"{schema}, sequence_id long, offset long")
