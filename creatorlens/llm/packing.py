"""Packing tokenised documents into fixed windows with bounded memory.

Each partition keeps a fixed number of open windows.  A document goes into the
window that it leaves fullest.  When none has room, the fullest window is topped
up with the document's first tokens and emitted.  What remains open at the end of
each partition is merged in a second pass, whose last windows are cut to powers
of two, so they need no padding."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.llm.tokens import TokenIds
from creatorlens.session import materialize, ship_package

WINDOW = 2048
OPEN_WINDOWS = 16
END_OF_DOCUMENT = 1
#: Pieces, at most a window of ids each, that a task holds before it hands them on.
HELD_PIECES = 512
#: Partitions whose open windows one task merges.
MERGED_PARTITIONS = 512


class Packer:
    """Windows of one partition.  Pieces are (document, start, ids, document length)."""

    def __init__(self, first_sequence: int, window: int, open_windows: int):
        self.next, self.window, self.most = first_sequence, window, open_windows
        self.open: list[list] = []  # [tokens, pieces]
        self.done: list[tuple] = []  # (document, start, ids, document length, sequence, offset)

    def _emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for document, start, ids, length in pieces:
            self.done.append((document, start, ids, length, self.next, offset))
            offset += len(ids) // 4
        self.next += 1

    def add(self, document, start: int, ids: bytes, length: int) -> None:
        while len(ids) // 4 >= self.window:
            self._emit([(document, start, ids[:4 * self.window], length)])
            start, ids = start + self.window, ids[4 * self.window:]
        while ids:
            size = len(ids) // 4
            room = [w for w in self.open if w[0] + size <= self.window]
            if room:
                best = max(room, key=lambda w: w[0])
            elif len(self.open) < self.most:
                best = [0, []]
                self.open.append(best)
            else:
                best = max(self.open, key=lambda w: w[0])
                size = self.window - best[0]
            best[1].append((document, start, ids[:4 * size], length))
            best[0] += size
            start, ids = start + size, ids[4 * size:]
            if best[0] == self.window:
                self.open = [w for w in self.open if w is not best]
                self._emit(best[1])

    def merge(self) -> list[tuple]:
        """Join the open windows; returns the pieces of the last, partly full one."""
        rest = [piece for window in sorted(self.open, key=lambda w: -w[0]) for piece in window[1]]
        self.open, self.most = [], 1
        for piece in rest:
            self.add(*piece)
        last, self.open = self.open, []
        return last[0][1] if last else []

    def close(self, pieces: list[tuple]) -> None:
        """Emit pieces as windows whose lengths are powers of two."""
        left = sum(len(p[2]) // 4 for p in pieces)
        while left:
            size = room = 1 << (left.bit_length() - 1)
            now, later = [], []
            for document, start, ids, length in pieces:
                part = ids[:4 * room]
                if part:
                    now.append((document, start, part, length))
                if len(ids) > len(part):
                    later.append((document, start + len(part) // 4, ids[len(part):], length))
                room -= len(part) // 4
            self._emit(now)
            pieces, left = later, left - size


def _rows(pieces: list[tuple], id_type, open_task: int | None, with_ids: bool) -> pa.RecordBatch:
    """Piece rows; ids are kept for pieces still to be merged, or when asked for."""
    shown = pieces if with_ids or open_task is not None else []
    ends = np.cumsum([0, *(len(p[2]) // 4 for p in shown)], dtype=np.int32)
    ids = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(p[2] for p in shown), "<i4")) if shown \
        else pa.nulls(len(pieces), pa.list_(pa.int32()))
    column = lambda i, kind: pa.array([p[i] for p in pieces], kind)
    return pa.RecordBatch.from_arrays([
        column(0, id_type), column(1, pa.int64()), pa.array([len(p[2]) // 4 for p in pieces], pa.int64()),
        pa.array([zlib.crc32(p[2]) for p in pieces], pa.int64()), column(3, pa.int64()),
        column(4, pa.int64()), column(5, pa.int64()),
        ids,
        pa.array([open_task] * len(pieces), pa.int64()),
    ], ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids", "open_task"])


def _pack(tokenizer: str, id_type, window: int, open_windows: int, with_ids: bool):
    def run(batches):
        from pyspark import TaskContext

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        task = TaskContext.get().partitionId()
        encode, packer = TokenIds(tokenizer), Packer(task << 32, window, open_windows)
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            for document, ids in zip(batch.column("id").to_pylist(), encode(texts)):
                ids = ids.astype("<u4").tobytes() + end
                packer.add(document, 0, ids, len(ids) // 4)
                if len(packer.done) >= HELD_PIECES:
                    yield _rows(packer.done, id_type, None, with_ids)
                    packer.done = []
        rest = packer.merge()
        yield _rows(packer.done, id_type, None, with_ids)
        yield _rows([(*piece, None, None) for piece in rest], id_type, task, with_ids)
    return run


def _merge(id_type, window: int, open_windows: int, with_ids: bool):
    def run(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: (r["open_task"], str(r["id"]), r["start"]))
        packer = Packer((1 << 62) + (rows[0]["open_task"] // MERGED_PARTITIONS << 32), window, open_windows)
        for row in rows:
            packer.add(row["id"], row["start"], np.array(row["ids"], "<u4").tobytes(), row["doc_tokens"])
        packer.close(packer.merge())
        return pa.Table.from_batches([_rows(packer.done, id_type, None, with_ids)])
    return run


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   window: int = WINDOW, open_windows: int = OPEN_WINDOWS, with_ids: bool = False) -> DataFrame:
    """One row a piece: id, start (the document's tokens before it), length,
    ids_crc32, doc_tokens, sequence_id, offset in the sequence and, with
    ``with_ids``, the piece's token ids.

    ``tokenizer`` is a tokenizer file that every executor can read.  A document is
    its ids and an end mark; a null or empty text is the mark alone.  Each row is
    packed for itself, repeated ids included.  Other columns are ignored."""
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = dict(docs.dtypes)["id"]
    id_type = pa.string() if kind == "string" else pa.int64()
    schema = (f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
              "offset long, ids array<int>, open_task long")
    packed = materialize(docs.mapInArrow(_pack(tokenizer, id_type, window, open_windows, with_ids), schema), "packed")
    merged = packed.where("open_task is not null").groupBy(F.floor(F.col("open_task") / MERGED_PARTITIONS)) \
        .applyInArrow(_merge(id_type, window, open_windows, with_ids), schema)
    done = packed.where("open_task is null").union(merged).drop("open_task").withColumnRenamed("id", id_col)
    return done if with_ids else done.drop("ids")
