"""Compression of vectors into short codes, one codebook entry for each part of a vector.

Vectors are cut into equal parts, and every part position has its own codebook,
refined in rounds of assigning parts to their nearest entries and moving the
entries.  The parts are put into metric trees once.  A round then visits balls
of parts instead of single ones: whatever an entry owns whole is added up from
the ball's stored sum.  All arithmetic that decides is on whole numbers, so the
result doesn't depend on how the table is spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewright.llm.metric_tree import Tree
from casewright.llm.store import stored
from casewright.llm.vectors import is_finite, scaled, widest
from casewright.sources.tables import read_table

SCALE, PARTS, ENTRIES, ROUNDS = 4096, 8, 16, 6
#: Vectors whose parts share a tree.
BLOCK = 4096
_TREES = ("order", "points", "balls", "radii")


def _part_trees(vectors: DataFrame, width: int, parts: int, scale: int) -> DataFrame:
    """Blocks of vectors: their ids and labels, and a tree for each part position."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = -(-batch.num_rows // BLOCK)
            for i in range(pieces):
                start, end = (batch.num_rows * k // pieces for k in (i, i + 1))
                ids, labels, column = batch.slice(start, end - start).columns
                trees = [Tree.build(part) for part in np.split(scaled(column, width, scale), parts, axis=1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids.to_pylist()], pa.list_(pa.int64())), pa.array([labels.to_pylist()], pa.list_(pa.int64()))]
                    + [pa.array([[getattr(t, name).tobytes() for t in trees]], pa.list_(pa.binary())) for name in _TREES],
                    names=["ids", "labels", *_TREES])

    schema = "ids array<long>, labels array<long>, " + ", ".join(f"{name} array<binary>" for name in _TREES)
    return stored(vectors.mapInArrow(run, schema), "part_trees")


def _read_trees(batch: pa.RecordBatch, row: int, part_width: int) -> Iterator[Tree]:
    for order, points, balls, radii in zip(*(batch.column(name)[row].as_py() for name in _TREES)):
        yield Tree(np.frombuffer(order, np.int64), np.frombuffer(points, np.int64).reshape(-1, part_width),
                   np.frombuffer(balls, np.int64).reshape(-1, 4), np.frombuffer(radii))


def _refined(trees: DataFrame, books: np.ndarray) -> np.ndarray:
    """Move every entry to the rounded-down mean of the parts that it owns; unused ones stay."""
    n_parts, n_entries, part_width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((n_parts, n_entries, part_width + 1), np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                for part, tree in enumerate(_read_trees(batch, row, part_width)):
                    totals[part] += tree.totals(books[part])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(totals.size)), pa.array(totals.ravel())], names=["slot", "total"])

    summed = trees.select(*_TREES).mapInArrow(run, "slot long, total long").groupBy("slot").agg(F.sum("total"))
    totals = np.zeros(n_parts * n_entries * (part_width + 1), np.int64)
    for slot, total in summed.collect():  # one number per component of the codebooks
        totals[slot] = total
    totals = totals.reshape(n_parts, n_entries, part_width + 1)
    counts = totals[:, :, -1:]
    return np.where(counts > 0, totals[:, :, :-1] // np.maximum(counts, 1), books)


def compress_vectors(embeddings: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                     scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """The code of every vector, and the codebooks as an array by part, entry and position.

    Reads `vec_id`, `embedding` and `label`.  Rows without a vector or with a
    null, NaN or infinite component are left out.  Components x count as
    floor(scale * x), which must stay below 2**24 in size; vectors shorter than
    the longest end in zeros, and so does the longest until it can be cut into
    equal parts.  Codebooks start from the vectors of the smallest ids, so a
    table with fewer vectors than `entries` gives smaller codebooks.  Repeated
    rows stay.  Returns vec_id, label, codes (the entry of each part) and error
    (the squared distances to the entries, summed).
    """
    vectors = embeddings.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding").where(
        is_finite(F.col("embedding")))
    width = max(1, -(-widest(vectors, "embedding") // parts)) * parts
    first = vectors.orderBy("vec_id", "embedding").limit(entries).select("embedding").toArrow()
    books = np.stack(np.split(scaled(first.column(0).combine_chunks(), width, scale), parts, axis=1))
    trees = _part_trees(vectors, width, parts, scale)
    for _ in range(rounds if len(first) else 0):
        books = _refined(trees, books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                codes, errors = zip(*(t.codes(b) for t, b in zip(_read_trees(batch, row, width // parts), books)))
                listed = pa.ListArray.from_arrays(np.arange(len(codes[0]) + 1, dtype=np.int32) * parts,
                                                  np.column_stack(codes).ravel().astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids")[row].values, batch.column("labels")[row].values, listed, pa.array(sum(errors))],
                    names=["vec_id", "label", "codes", "error"])

    return trees.mapInArrow(run, "vec_id long, label long, codes array<int>, error long"), books


def run_compress_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings as codes of 8 entries, with the error of each vector and of its label."""
    coded, books = compress_vectors(read_table(spark, tables_dir, "embeddings"))
    coded = stored(coded, "vector_codes")
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "_label")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "").alias("code"),
        "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
