"""Packing documents into fixed training windows by the sum-of-squares rule.

Each document is encoded and closed with an end id. What fills whole windows is
cut off first. The rest goes where it leaves the smallest sum, over all fill
levels, of the squared number of partly filled windows at that level: an array
counts the open windows of each level, and every possible level (or a new
window) is scored at once. This keeps levels of many sizes available, so most
rests find a window that they fill exactly.

A task keeps a limited number of open windows. Once it has that many, a rest that
fills none exactly is cut: its front fills a window of the most crowded level, which
lowers the sum the most, and what is left of it is placed again. When a task has no
more documents, its open windows are joined and cut anew, which leaves one window
with padding.

Every task packs its own part of the table: there is no shuffle, and a task
holds only its open windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from admitflow.llm.token_ids import TextEncoder

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class OpenWindows:
    """At most ``limit`` partly filled windows by fill level; each is a list of (doc_id, start, doc_tokens, ids)."""

    def __init__(self, window: int, limit: int = 512):
        self.window, self.limit, self.open = window, limit, 0
        self.count = np.zeros(window + 1, np.int64)
        self.at: dict[int, list[list[tuple]]] = {}

    def level_for(self, size: int) -> int:
        """The level, 0 for a new window, where a piece lets the squared counts grow least."""
        levels = np.arange(self.window - size + 1)
        after = np.where(levels + size < self.window, 2 * self.count[levels + size] + 1, 0)
        growth = np.where(self.count[levels] > 0, after - 2 * self.count[levels] + 1, np.iinfo(np.int64).max)
        if self.open < self.limit or size == self.window:
            growth[0] = after[0]
        return int(np.argmin(growth))

    def _take(self, level: int) -> list[tuple]:
        if not level:
            return []
        self.count[level] -= 1
        self.open -= 1
        return self.at[level].pop()

    def place(self, piece: tuple) -> list[list[tuple]]:
        """Put a piece where the rule wants it; gives the windows back that are full now."""
        full = []
        while True:
            doc_id, start, total, ids = piece
            level = self.level_for(len(ids))
            if level + len(ids) == self.window:
                return [*full, [*self._take(level), piece]]
            too_full = self.count[self.window - len(ids) + 1 : self.window]
            if self.open < self.limit or not too_full.any():
                break
            level = self.window - len(ids) + 1 + int(too_full.argmax())
            room = self.window - level
            full.append([*self._take(level), (doc_id, start, total, ids[:room])])
            piece = (doc_id, start + room, total, ids[room:])
        pieces = [*self._take(level), piece]
        self.count[level + len(ids)] += 1
        self.open += 1
        self.at.setdefault(level + len(ids), []).append(pieces)
        return full

    def drain(self) -> Iterator[list[tuple]]:
        """The open windows' pieces, cut anew into full windows and a last one."""
        row, room = [], self.window
        for level in sorted(self.at, reverse=True):
            for doc_id, start, total, ids in (piece for pieces in self.at[level] for piece in pieces):
                while len(ids):
                    row.append((doc_id, start, total, ids[:room]))
                    start, ids, room = start + len(row[-1][3]), ids[room:], room - len(row[-1][3])
                    if not room:
                        yield row
                        row, room = [], self.window
        if row:
            yield row


def pack_documents(documents: DataFrame, tokenizer: str, window: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece: where its document's ids lie in the packed windows.

    ``ids`` holds the piece's ids as little-endian unsigned 32-bit integers,
    ``start`` is its place in the document and ``offset`` its place in window
    ``sequence_id``. Each id of a document, the end id included, lies in exactly
    one piece. A null or empty text gives the end id alone. Every row is a
    document of its own, also when its doc_id is null or repeated. Other columns
    are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)  # a vocabulary file of fixed size

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, open_windows = TextEncoder(shared.value), OpenWindows(window)
        sequence = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []

        def close(pieces: list[tuple]) -> None:
            nonlocal sequence
            offset = 0
            for doc_id, start, total, ids in pieces:
                rows.append((doc_id, start, len(ids), total, sequence, offset, ids.tobytes()))
                offset += len(ids)
            sequence += 1

        def flush() -> pa.RecordBatch:
            kinds = [pa.int64()] * 6 + [pa.binary()]
            names = [x.split()[0] for x in PIECES.split(", ")]
            out = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
            rows.clear()
            return out

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encoder.encode(text.as_py()), np.array(end_id, "<u4"))
                whole = len(ids) // window * window
                for start in range(0, whole, window):
                    close([(doc_id, start, len(ids), ids[start : start + window])])
                if whole < len(ids):
                    for full in open_windows.place((doc_id, whole, len(ids), ids[whole:].copy())):
                        close(full)
                if len(rows) >= 4096:
                    yield flush()
        for pieces in open_windows.drain():
            close(pieces)
        if rows:
            yield flush()

    return documents.select("doc_id", "text").mapInArrow(pack, PIECES)
