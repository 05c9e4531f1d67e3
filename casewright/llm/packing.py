"""Best-fit packing of tokenized documents into sequences, with certified bin counts.

Pieces are packed in bounded partitions by best-fit decreasing.  A lower bound
from dual-feasible functions says how few sequences a partition could need; a
partition that meets it is finished.  From the others, the emptiest sequences
are broken up, their pieces meet those of other partitions, and are packed
again.  A new packing is taken only if it needs fewer sequences.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewright.llm.byte_ids import ByteEncoder
from casewright.llm.store import stored
from casewright.sources.tables import read_table

CAPACITY = 2048
#: Pieces that one task packs at a time.
PARTITION_PIECES = 4000
ROUNDS = 4
#: The share of an uncertified partition's sequences that are broken up.
EXCHANGED = 0.25
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def tokenized_pieces(docs: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize every whole text, end it with id 0, and cut what exceeds a sequence.

    Reads `doc_id` and `text`; a null text is empty and still has its id 0.
    Of a cut document all pieces but the first fill a sequence.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(tokenizer_dir)
        end = bytes(4)
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                n, key = len(ids) // 4, doc_id.as_py()
                at, length = 0, n % capacity or capacity
                for piece in range(-(-n // capacity)):
                    rows.append((key, piece, at, length, zlib.crc32(ids[4 * at:4 * (at + length)])))
                    at, length = at + length, capacity
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECES)


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins below which no packing exists.

    Each dual-feasible function maps sizes so that no full bin's sum exceeds
    the capacity; the mapped total divided by the capacity bounds the count.
    One family drops sizes below t and rounds sizes above capacity - t up to
    a whole bin, the other rounds sizes down to multiples of 1/k.
    """
    if not len(lengths):
        return 0
    sizes, counts = np.unique(lengths.astype(np.int64), return_counts=True)
    best = 0
    for t in np.unique(np.minimum(sizes, capacity - sizes).clip(0)):
        mapped = np.where(sizes > capacity - t, capacity, np.where(sizes < t, 0, sizes))
        best = max(best, -(-int((mapped * counts).sum()) // capacity))
    for k in range(1, 21):
        whole = (k + 1) * sizes % capacity == 0
        mapped = np.where(whole, k * sizes, (k + 1) * sizes // capacity * capacity)
        best = max(best, -(-int((mapped * counts).sum()) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset of every piece.

    The longest piece goes first, each into the fullest bin that still has
    room.  Bins stand in stacks by their room, and one bit per room says
    whether its stack holds any.
    """
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = n_bins = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        if fitting := rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, at, n_bins = capacity, n_bins, n_bins + 1
        bins[i], offsets[i] = at, capacity - room
        if room > length:
            by_room[room - length].append(at)
            rooms |= 1 << (room - length)
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = CAPACITY, partition_pieces: int = PARTITION_PIECES) -> DataFrame:
    """Add `sequence_id` and `offset` to every row; `length` must lie in 1 to `capacity`.

    Repeated rows are packed as often as they occur; an empty table stays
    empty.  Sequence ids are unique but not dense.
    """
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in pieces.schema)}, " \
             "sequence_id long, offset long, _open boolean"
    n = pieces.count()

    def packed(rows: DataFrame, groups: int, turn: int) -> DataFrame:
        def one(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
            lengths = group["length"].to_numpy()
            bins, offsets = best_fit_decreasing(lengths, capacity)
            used = int(bins.max()) + 1
            if turn and used >= group["sequence_id"].nunique():
                names, bins = np.unique(group["sequence_id"].to_numpy(), return_inverse=True)
                offsets, used = group["offset"].to_numpy(), len(names)
            else:
                names = ((turn << 56) | (int(key[0]) << 24)) + np.arange(used, dtype=np.int64)
            opened = np.zeros(used, bool)
            if used > fewest_bins(lengths, capacity):
                fill = np.bincount(bins, weights=lengths, minlength=used)
                opened[np.argsort(fill, kind="stable")[:max(2, int(used * EXCHANGED))]] = True
                opened &= fill < capacity
            return group.drop(columns="_group").assign(sequence_id=names[bins], offset=offsets, _open=opened[bins])

        by = "sequence_id" if turn else "_row"
        if not turn:
            rows = rows.withColumn("_row", F.xxhash64(*rows.columns))
        rows = rows.withColumn("_group", F.pmod(F.xxhash64(by, F.lit(turn)), F.lit(groups))).drop("_row", "_open")
        return stored(rows.groupBy("_group").applyInPandas(one, schema), "packing")

    groups = max(1, -(-n // partition_pieces))
    done, now = [], packed(pieces, groups, 0)
    for turn in range(1, ROUNDS):
        waiting = now.filter("_open")
        n_open = waiting.count() if groups > 1 else 0
        if not n_open:
            break
        done.append(now.filter("not _open"))
        groups = max(1, -(-n_open // partition_pieces))
        now = packed(waiting, groups, turn)
    for rows in done:
        now = now.unionByName(rows)
    return now.drop("_open")


def pack_documents(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Tokenize and pack all documents; one row per piece.

    The texts are tokenized once and the narrow table of pieces is stored.
    """
    return pack(stored(tokenized_pieces(docs, tokenizer_dir), "pieces"))


def run_pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), os.environ["TOKENIZER_DIR"])
