"""Packing of token sequences into fixed-length training windows.

Each partition packs its documents in one pass with a fixed number of open
windows.  A piece goes into the window it fills best.  When it fits in none, the
fullest window is filled up with the piece's start and emitted, and the rest goes
on.  At the end the partition's leftovers are merged: the emptiest windows fill
up the fullest, and the one window that stays partly filled is cut into lengths
that are powers of two, which need no padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tessera.llm.texts import TextEncoder, id_and_text, in_batches, rows_of

# A sequence id is the partition's number above this many bits of a counter.
_COUNTER_BITS = 40

Piece = tuple[object, int, int, np.ndarray]  # document id, start, document tokens, ids


class Packer:
    """Bounded-space packing of pieces into windows of ``length`` tokens."""

    def __init__(self, length: int, open_windows: int):
        self.length = length
        self.open: list[list[Piece]] = [[] for _ in range(open_windows)]
        self.used = [0] * open_windows

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place a piece; yields the windows that this completes."""
        doc, start, total, ids = piece
        while len(ids) >= self.length:
            yield [(doc, start, total, ids[:self.length])]
            start, ids = start + self.length, ids[self.length:]
        if not len(ids):
            return
        fits = [i for i, used in enumerate(self.used) if used + len(ids) <= self.length]
        if fits:
            best = max(fits, key=self.used.__getitem__)
        else:
            best = max(range(len(self.used)), key=self.used.__getitem__)
            room = self.length - self.used[best]
            self._put(best, (doc, start, total, ids[:room]))
            yield self._take(best)
            start, ids = start + room, ids[room:]
        self._put(best, (doc, start, total, ids))
        if self.used[best] == self.length:
            yield self._take(best)

    def finish(self) -> Iterator[list[Piece]]:
        """Merge what is left in the open windows and yield it."""
        left = sorted((window for window in self.open if window),
                      key=lambda window: -sum(len(p[3]) for p in window))
        merged: list[Piece] = [piece for window in left for piece in window]
        room, window = 0, []
        total = sum(len(p[3]) for p in merged)
        for doc, start, tokens, ids in merged:
            while len(ids):
                if not room:
                    room = min(self.length, 1 << (total.bit_length() - 1))
                    room = self.length if total >= self.length else room
                part = ids[:room]
                window.append((doc, start, tokens, part))
                start, ids = start + len(part), ids[len(part):]
                room, total = room - len(part), total - len(part)
                if not room:
                    yield window
                    window = []

    def _put(self, i: int, piece: Piece) -> None:
        self.open[i].append(piece)
        self.used[i] += len(piece[3])

    def _take(self, i: int) -> list[Piece]:
        window, self.open[i], self.used[i] = self.open[i], [], 0
        return window


def pack_documents(docs: DataFrame, id_col: str, text_col: str, *, tokenizer: str,
                   end_id: int = 0, length: int = 1024, open_windows: int = 32) -> DataFrame:
    """Token pieces of every document, placed in sequences of ``length`` tokens.

    One row per piece: ``id`` of its document, ``start`` (ids of the document before
    it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (place in the
    sequence) and ``token_ids`` (little-endian unsigned 32-bit).  A document is its
    ids and then ``end_id``, so null and empty texts are one token.  Every token
    lies in exactly one piece, and a sequence shorter than ``length`` has a length
    that is a power of two.  Sequences never span partitions, so nothing is
    shuffled and a lost task is packed again alike.  Repeated rows are packed as
    often as they come.
    """
    plain = id_and_text(docs, id_col, text_col)
    id_type = plain.schema["id"].dataType.simpleString()
    arrow = pa.schema([("id", _arrow_type(plain)), ("start", pa.int64()), ("length", pa.int64()),
                       ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                       ("offset", pa.int64()), ("token_ids", pa.binary())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder.of(os.path.expandvars(tokenizer))
        first = TaskContext.get().partitionId() << _COUNTER_BITS

        def windows() -> Iterator[list[Piece]]:
            packer = Packer(length, open_windows)
            for doc, text in rows_of(batches, "id", "text"):
                ids = np.append(encoder.encode(text), np.uint32(end_id)).astype("<u4")
                yield from packer.add((doc, 0, len(ids), ids))
            yield from packer.finish()

        def rows() -> Iterator[tuple]:
            for number, window in enumerate(windows(), first):
                offset = 0
                for doc, start, tokens, ids in window:
                    yield doc, start, len(ids), tokens, number, offset, ids.tobytes()
                    offset += len(ids)

        yield from in_batches(rows(), arrow)

    return plain.mapInArrow(pack, f"id {id_type}, start long, length long, doc_tokens long, "
                                  "sequence_id long, offset long, token_ids binary")


def _arrow_type(plain: DataFrame) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(plain.schema["id"].dataType)
