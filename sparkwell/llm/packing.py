"""Packs tokenized documents into training sequences of a fixed length by best fit."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwell.llm.tokens import chunk_tokenizer

PIECES = ("piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")


class OpenBins:
    """At most ``limit`` open sequences of ``capacity`` tokens, found through a bitset of free space.

    Bit ``f`` is set while an open sequence has ``f`` free tokens, so the tightest sequence
    that can take a piece is the lowest set bit at or above the piece's length. When a new
    sequence would exceed the limit, the fullest one closes.
    """

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self._free = 0
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]
        self._open = self._made = 0

    def _take(self, free: int) -> int:
        number = self._bins[free].pop()
        if not self._bins[free]:
            self._free &= ~(1 << free)
        self._open -= 1
        return number

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and the offset in it where a piece of ``length`` tokens goes."""
        fits = self._free >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            number = self._take(free)
        else:
            free, number = self.capacity, self._made
            self._made += 1
            if self._open == self.limit:
                self._take((self._free & -self._free).bit_length() - 1)
        if free > length:
            self._bins[free - length].append(number)
            self._free |= 1 << (free - length)
            self._open += 1
        return number, self.capacity - free


def cut(n: int, size: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of ``n`` tokens: all of ``size`` but the first, which takes the rest."""
    first = n % size or size
    return [(0, min(first, n))] + [(start, size) for start in range(first, n, size)]


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 1024, end_id: int = 2, open_bins: int = 4096) -> DataFrame:
    """Tokenize whole texts and place every token of every document in a sequence.

    ``tokenizer`` is the path of a tokenizer file. A document is its text's ids and then
    ``end_id``; one longer than ``capacity`` is cut into pieces of that length, the first of
    which may be shorter. Returns ``id_col`` and per piece ``piece``, ``start`` (tokens of
    the document before it), ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit
    integers), ``sequence_id`` and ``offset``; the pieces of a sequence follow each other
    without a gap.

    Each task packs the documents it reads, batch by batch, so nothing is shuffled, memory
    holds one batch and the open sequences, and a task that runs again gives the same
    placement. A null text is an empty one, rows that repeat are packed as often as they
    occur, other columns are ignored, and an empty table gives no rows.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode = chunk_tokenizer(tokenizer).encode
        bins, base = OpenBins(capacity, open_bins), TaskContext.get().partitionId() << 40
        end = np.array([end_id], np.uint32)
        for batch in batches:
            pieces = []
            for row, text in enumerate(batch.column(1)):
                ids = np.concatenate([encode(text.as_py() or ""), end])
                for piece, (start, length) in enumerate(cut(len(ids), capacity)):
                    crc = zlib.crc32(ids[start:start + length].astype("<u4", copy=False))
                    pieces.append((length, row, piece, start, crc))
            # Within a batch the long pieces go first and the short ones fill what they leave.
            pieces.sort(key=lambda p: (-p[0], p[1], p[2]))
            placed = [bins.place(p[0]) for p in pieces]
            length, row, piece, start, crc = zip(*pieces) if pieces else [()] * 5
            columns = (start, length, crc, [base + number for number, _ in placed], [offset for _, offset in placed])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32())]
                + [pa.array(c, pa.int64()) for c in columns],
                names=[id_col, "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(pack, f"`{id_col}` {id_type}, {PIECES}")
