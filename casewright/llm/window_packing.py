"""Online packing of token streams into training windows, in bounded space.

Every task packs its documents as they come and keeps a fixed number of windows
open.  A document goes whole into the fullest window that has room for it.  When
none has, the fullest window is topped up with the document's first tokens and
handed on, so windows leave a task full and at most one document is cut for each.
What the tasks leave open is merged in groups of tasks until one group is left;
its last tokens are dealt to windows whose lengths are powers of two, which need
no padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewright.llm.store import stored
from casewright.llm.word_ids import WordEncoder
from casewright.sources.tables import read_table

CAPACITY = 2048
#: Windows that a task keeps open.
OPEN_WINDOWS = 32
#: Tasks whose open windows are merged in one.
MERGED_TASKS = 64
#: The id that ends every document.
END = 1
#: Bytes of ids that a task holds before it hands rows on.
BATCH_BYTES = 8_000_000
PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
                    ("task", pa.int64()), ("open", pa.bool_())])
PIECE_COLUMNS = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
                 "task long, open boolean")
#: A piece: document, its tokens before the piece, the piece's ids, the document's tokens.
Piece = tuple[int | None, int, bytes, int]


class OpenWindows:
    """A fixed number of open windows; full ones are returned as soon as they are."""

    def __init__(self, capacity: int = CAPACITY, slots: int = OPEN_WINDOWS):
        self.capacity, self.slots = capacity, slots
        self.windows: list[tuple[int, list[Piece]]] = []  # room and pieces

    def _put(self, at: int, piece: Piece) -> Iterator[list[Piece]]:
        room, pieces = self.windows[at]
        pieces.append(piece)
        room -= len(piece[2]) // 4
        if room:
            self.windows[at] = room, pieces
        else:
            del self.windows[at]
            yield pieces

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place a piece, cutting it where no open window has room."""
        doc_id, start, ids, doc_tokens = piece
        while ids:
            length = len(ids) // 4
            rooms = [room for room, _ in self.windows]
            fitting = min((room for room in rooms if room >= length), default=0)
            if fitting:
                yield from self._put(rooms.index(fitting), (doc_id, start, ids, doc_tokens))
                return
            if length >= self.capacity or len(rooms) < self.slots:
                at, room = len(rooms), self.capacity
                self.windows.append((room, []))
            else:
                room = min(rooms)
                at = rooms.index(room)
            yield from self._put(at, (doc_id, start, ids[:4 * room], doc_tokens))
            start, ids = start + room, ids[4 * room:]

    def close(self) -> Iterator[list[Piece]]:
        """Pour the open windows together; the last tokens fill windows of ever smaller powers of two."""
        left = [piece for _, pieces in sorted(self.windows, key=lambda w: w[0]) for piece in pieces]
        total = sum(len(ids) for _, _, ids, _ in left) // 4
        pieces = iter(left)
        doc_id, start, ids, doc_tokens = next(pieces, (None, 0, b"", 0))
        while total:
            room = length = self.capacity if total >= self.capacity else 1 << total.bit_length() - 1
            window = []
            while room:
                taken = ids[:4 * room]
                window.append((doc_id, start, taken, doc_tokens))
                start, ids, room = start + len(taken) // 4, ids[len(taken):], room - len(taken) // 4
                if not ids:
                    doc_id, start, ids, doc_tokens = next(pieces, (None, 0, b"", 0))
            yield window
            total -= length


def _packed(pieces: Iterable[Piece], windows: OpenWindows, task: int, turn: int, last: bool) -> Iterator[pa.RecordBatch]:
    """Rows of all windows that `pieces` make; those still open are marked unless it is the last turn."""
    rows: list[tuple] = []
    name, held = (turn << 58) | (task << 32), 0

    def write(window: list[Piece], is_open: bool) -> None:
        nonlocal name, held
        offset = 0
        for doc_id, start, ids, doc_tokens in window:
            length = len(ids) // 4
            rows.append((doc_id, start, length, ids, doc_tokens, name, offset, task, is_open))
            offset, held = offset + length, held + len(ids)
        name += 1

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECES)], schema=PIECES)

    for piece in pieces:
        for window in windows.add(piece):
            write(window, False)
        if held >= BATCH_BYTES:
            yield batch()
            rows, held = [], 0
    for window in windows.close() if last else [pieces for _, pieces in windows.windows]:
        write(window, not last)
    if rows:
        yield batch()


def pack_windows(docs: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY, slots: int = OPEN_WINDOWS,
                 merged_tasks: int = MERGED_TASKS) -> DataFrame:
    """Tokenize every whole text, end it with id 1, and pack all ids; one row per piece of a document.

    Reads `doc_id` and `text`; a null text is empty and still has its end.
    Returns doc_id, start, length, ids (little-endian unsigned 32-bit numbers),
    doc_tokens, sequence_id and offset.  `capacity` must be a power of two, so
    that every window's length is one.  Repeated rows are packed as often as
    they occur, and an empty table stays empty.
    """
    if capacity & (capacity - 1):
        raise ValueError("the capacity must be a power of two")

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_dir)
        end = END.to_bytes(4, "little")

        def pieces() -> Iterator[Piece]:
            for batch in batches:
                for doc_id, text in zip(batch.column(0), batch.column(1)):
                    ids = encoder.encode(text.as_py() or "") + end
                    yield doc_id.as_py(), 0, ids, len(ids) // 4

        yield from _packed(pieces(), OpenWindows(capacity, slots), TaskContext.get().partitionId(), 0, False)

    def merge(turn: int, last: bool):
        def one(key: tuple, group: pa.Table) -> pa.Table:
            order = [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
            columns = group.select(["doc_id", "start", "ids", "doc_tokens"]).take(
                pa.compute.sort_indices(group, order)).to_pydict().values()
            made = _packed(zip(*columns), OpenWindows(capacity, slots), key[0].as_py(), turn, last)
            return pa.Table.from_batches(made, PIECES)
        return one

    now = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        first, PIECE_COLUMNS), "windows")
    done, turn, last = now.where("not open"), 1, False
    while not last:
        waiting = now.where("open")
        highest = waiting.agg(F.max("task")).first()[0]
        last = highest is None or highest < merged_tasks
        now = stored(waiting.groupBy(F.floor(F.col("task") / merged_tasks).alias("group")).applyInArrow(
            merge(turn, last), PIECE_COLUMNS), "windows")
        done, turn = done.unionByName(now.where("not open")), turn + 1
    return done.drop("task", "open")


def window_ids(pieces: DataFrame) -> DataFrame:
    """One row per window: sequence_id, n_pieces and all its ids in order, as they go into training."""
    inside = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.count("*").alias("n_pieces"), inside.alias("_in")).select(
        "sequence_id", "n_pieces", F.aggregate("_in", F.lit(b""), lambda joined, piece: F.concat(joined, piece["ids"])).alias("ids"))


def run_pack_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens stand in the windows, with a checksum of every piece."""
    pieces = pack_windows(read_table(spark, tables_dir, "documents"), os.environ["TOKENIZER_DIR"])
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
