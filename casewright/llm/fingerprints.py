"""Document fingerprints from which the differing parts of two versions can be read.

A fingerprint is an invertible Bloom lookup table of the text's paragraph
digests: each digest is added to three cells that hold a count, a sum and a
check sum.  Subtracting the tables of two versions cancels what they share.  A
cell left with a single digest gives it away; removing that one uncovers
others until the table is empty.  If it does not empty, the differences were too
many for its size, and both versions are entered into larger tables.

Long paragraphs are cut after words that their own hash picks out, so an edit
changes only the pieces around it.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewright.llm.shingles import EXACT_BYTES, mix, word_hashes
from casewright.sources.tables import read_table

#: One word in so many ends a piece; cells of each of the three parts of the smallest table.
PIECE_WORDS, BASE_CELLS = 8, 8
#: Documents per range of ids, the most ranges, and characters that a task takes up at a time.
RANGE_DOCS, MAX_RANGES, BLOCK_CHARS = 1000, 4096, 1_000_000
RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def piece_digests(texts: list[str]) -> list[np.ndarray]:
    """The distinct digests of each text's paragraphs, long ones in pieces."""
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    starts = np.cumsum([0, *map(len, encoded)])
    data = np.frombuffer(b"".join(encoded), np.uint8)
    hashes, owner, at = word_hashes(data, starts[:-1], EXACT_BYTES)
    if not len(hashes):
        return [np.zeros(0, np.uint64)] * len(texts)
    lines = np.searchsorted(np.flatnonzero(data == 10), at)
    new = np.append(True, (owner[1:] != owner[:-1]) | (lines[1:] != lines[:-1])
                    | (hashes[:-1] % np.uint64(PIECE_WORDS) == 0))
    begins = np.flatnonzero(new)
    place = np.arange(len(hashes)) - np.repeat(begins, np.diff(np.append(begins, len(hashes))))
    digests = mix(np.add.reduceat(mix(hashes + place.astype(np.uint64)), begins))
    edges = np.searchsorted(owner[begins], np.arange(len(texts) + 1))
    return [np.unique(digests[a:b]) for a, b in zip(edges[:-1], edges[1:])]


@dataclass
class Tables:
    """The tables of many texts side by side; `width` cells in each of three parts."""
    width: int
    counts: np.ndarray
    sums: np.ndarray
    checks: np.ndarray

    @classmethod
    def of(cls, sets: list[np.ndarray], width: int) -> Tables:
        n = len(sets) * 3 * width
        made = cls(width, np.zeros(n, np.int64), np.zeros(n, np.uint64), np.zeros(n, np.uint64))
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        if len(owner):
            made.add(owner, np.concatenate(sets), np.ones(len(owner), np.int64))
        return made

    def add(self, owner: np.ndarray, digests: np.ndarray, times: np.ndarray) -> None:
        signed, check = digests * times.astype(np.uint64), mix(digests) * times.astype(np.uint64)
        for part in range(3):
            inside = mix(digests + np.uint64(part + 1)) % np.uint64(self.width)
            cell = (owner * 3 + part) * self.width + inside.astype(np.int64)
            np.add.at(self.counts, cell, times)
            np.add.at(self.sums, cell, signed)
            np.add.at(self.checks, cell, check)

    def minus(self, other: Tables) -> Tables:
        return Tables(self.width, self.counts - other.counts, self.sums - other.sums, self.checks - other.checks)

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Empty the tables; per table, what only the first and only the second held, and whether it emptied."""
        n = len(self.counts) // (3 * self.width)
        only = np.zeros((2, n), np.int64)
        while True:
            single = np.flatnonzero(np.abs(self.counts) == 1)
            sign = self.counts[single]
            digests = self.sums[single] * sign.astype(np.uint64)
            sure = mix(digests) == self.checks[single] * sign.astype(np.uint64)
            owner, digests, sign = single[sure] // (3 * self.width), digests[sure], sign[sure]
            if not len(owner):
                break
            _, first = np.unique(mix(digests) + owner.astype(np.uint64), return_index=True)
            owner, digests, sign = owner[first], digests[first], sign[first]
            np.add.at(only, ((sign < 0).astype(np.int64), owner), 1)
            self.add(owner, digests, -sign)
        emptied = ~self.counts.reshape(n, -1).any(axis=1) & ~self.sums.reshape(n, -1).any(axis=1)
        return only[0], only[1], emptied

    def texts(self) -> list[str]:
        """Each table as text."""
        cells = np.zeros(len(self.counts), np.dtype([("n", "<i4"), ("sum", "<u8"), ("check", "<u4")]))
        cells["n"], cells["sum"], cells["check"] = self.counts, self.sums, self.checks & np.uint64(0xFFFFFFFF)
        return [base64.b64encode(row.tobytes()).decode() for row in cells.reshape(-1, 3 * self.width)]


def likeness(left: list[np.ndarray], right: list[np.ndarray], width: int = BASE_CELLS) -> np.ndarray:
    """The share of pieces that each two versions have in common, read from their tables.

    Starts with tables that fit the difference in size and doubles them for
    the pairs that fail.  Two texts without pieces are alike.
    """
    out = np.ones(len(left))
    n_left, n_right = (np.array([len(s) for s in side], np.int64) for side in (left, right))
    fitting = np.maximum(width, np.abs(n_left - n_right) * 2 // 3)
    widths = width << np.ceil(np.log2(fitting / width)).astype(np.int64)
    waiting = np.arange(len(left))
    while len(waiting):
        now = widths[waiting].min(initial=1 << 62)
        mine = waiting[widths[waiting] == now]
        both = (Tables.of([side[i] for i in mine], int(now)) for side in (left, right))
        gone, new, emptied = next(both).minus(next(both)).peel()
        union = np.maximum(n_left[mine] + new, 1)
        out[mine[emptied]] = np.where(n_left[mine] + new, (n_left[mine] - gone) / union, 1.0)[emptied]
        widths[mine] *= 2
        waiting = np.setdiff1d(waiting, mine[emptied])
    return out


def _with_next(docs: DataFrame) -> DataFrame:
    """Documents in ranges of ids, sorted, each range followed by the first document after it.

    Only ids are read to find the ranges, and each text is shuffled once.  The
    driver keeps one id per range.  Null ids come first.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    key = F.coalesce("doc_id", F.lit(-1 << 63))
    n_ranges = min(MAX_RANGES, -(-docs.count() // RANGE_DOCS))
    limits = docs.stat.approxQuantile("doc_id", [i / n_ranges for i in range(1, n_ranges)], 0.2 / n_ranges) \
        if n_ranges > 1 else []
    limits = np.unique(np.array(limits or [], np.float64)).astype(np.int64)

    def range_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.searchsorted(limits, batch.column(0).to_numpy(), side="right")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own, pa.int32())], names=["id", "range"])

    first = docs.select(key.alias("id")).distinct().mapInArrow(range_of, "id long, range int").groupBy("range").agg(F.min("id").alias("id"))
    heads = sorted((r.id, r.range) for r in first.collect())
    ids, before = np.array([h[0] for h in heads], np.int64), np.array([h[1] for h in heads[-1:] + heads[:-1]], np.int32)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every document in its own range, and the first of a range also behind the range before."""
        for batch in batches:
            keys = batch.column("key").to_numpy()
            head = np.searchsorted(ids, keys).clip(max=len(ids) - 1)
            is_head = np.flatnonzero(ids[head] == keys)
            own = np.searchsorted(limits, keys, side="right")
            for rows, ranges, after in ((np.arange(len(keys)), own, False), (is_head, before[head[is_head]], True)):
                part = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text"), pa.array(ranges, pa.int32()), pa.array(np.full(len(rows), after))],
                    names=["doc_id", "text", "range", "after"])

    placed = docs.select("doc_id", "text", key.alias("key")).mapInArrow(place, "doc_id long, text string, range int, after boolean")
    return (placed.repartition("range").sortWithinPartitions("range", "after", key, F.xxhash64("text"))
            .select("doc_id", "text", "range", "after"))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited version of it.

    The edited version keeps the first half of the text and continues with
    the start of the next document in the order of ids; the last document is
    followed by the first.  Reads `doc_id` and `text`; a null text is empty.
    `near_edited` and `near_next` are the shares of pieces in common with the
    edited version and with the next document.
    """
    def finish(ids: list, texts: list[str], following: list[str]) -> pa.RecordBatch:
        halves = [len(t) // 2 for t in texts]
        edited = [t[:len(t) - h] + n[:h] for t, n, h in zip(texts, following, halves)]
        own, changed, after = piece_digests(texts), piece_digests(edited), piece_digests(following)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()),
             pa.array([hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in edited], pa.string()),
             pa.array(Tables.of(own, BASE_CELLS).texts(), pa.string()),
             pa.array(Tables.of(changed, BASE_CELLS).texts(), pa.string()),
             pa.array(likeness(own, changed)), pa.array(likeness(own, after))],
            names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, following, chars = [], [], [], 0
        waiting = None  # the document whose next one has not come yet
        for batch in batches:
            for doc_id, text, place, after in zip(*batch.columns):
                text, place, after = text.as_py(), place.as_py(), after.as_py()
                if waiting and waiting[2] == place:
                    ids.append(waiting[0])
                    texts.append(waiting[1])
                    following.append(text)
                    chars += len(waiting[1])
                waiting = None if after else (doc_id.as_py(), text, place)
                if chars >= BLOCK_CHARS:
                    yield finish(ids, texts, following)
                    ids, texts, following, chars = [], [], [], 0
        if ids:
            yield finish(ids, texts, following)

    return _with_next(docs).mapInArrow(run, RESULT)


def run_fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints and likenesses of all documents."""
    return fingerprint_documents(read_table(spark, tables_dir, "documents"))
