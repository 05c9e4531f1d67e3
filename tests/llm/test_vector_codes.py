"""Vector codes against plain k-means.  All vectors are made up for the tests."""

import hashlib

import numpy as np
import pytest

from casewright.llm.metric_tree import Tree
from casewright.llm.vector_codes import compress_vectors, run_compress_vectors


def plain_codes(ids, rows, parts, entries, rounds):
    """Codes, errors and codebooks, part by part and point by point."""
    codes, errors, books = [], 0, []
    for points in np.split(rows, parts, axis=1):
        book = points[np.argsort(ids, kind="stable")[:entries]]
        for turn in range(rounds + 1):
            away = ((points[:, None] - book) ** 2).sum(2)
            own = away.argmin(1)
            if turn < rounds:
                book = np.array([points[own == i].sum(0) // (own == i).sum() if (own == i).any() else b for i, b in enumerate(book)])
        codes.append(own)
        errors = errors + away.min(1)
        books.append(book)
    return np.column_stack(codes), errors, np.stack(books)


@pytest.mark.parametrize("spread", [3, 500])
def test_trees_find_the_nearest_of_all_entries(spread):
    rng = np.random.default_rng(spread)
    points = np.concatenate([rng.integers(-spread, spread, (1500, 4)), np.tile([[1, 1, 1, 1]], (900, 1))])
    entries = np.concatenate([points[:12], points[3:5], [[1, 1, 1, 2]]])
    away = ((points[:, None] - entries) ** 2).sum(2)
    tree = Tree.build(points)
    codes, errors = tree.codes(entries)
    assert (codes == away.argmin(1)).all() and (errors == away.min(1)).all()
    totals = tree.totals(entries)
    for i in range(len(entries)):
        own = points[codes == i]
        assert totals[i].tolist() == [*own.sum(0), len(own)]


def test_codes_equal_plain_rounds(spark):
    rng = np.random.default_rng(6)
    vectors = np.round(rng.normal(size=(400, 16)), 1)
    vectors[50:200] = vectors[7]
    ids = rng.permutation(400)
    rows = [(int(i), v.tolist(), int(i) % 3 or None, 0) for i, v in zip(ids, vectors)]
    odd = [(-1, None, 1, 0), (-2, [None] * 16, 1, 0), (-3, [float("nan")] * 16, 1, 0), (-4, [float("-inf")] * 16, 1, 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int, error int").repartition(5)
    coded, books = compress_vectors(table, parts=4, entries=6, rounds=3)
    codes, errors, want = plain_codes(ids, np.floor(4096 * vectors.astype("float32").astype(float)).astype(int), 4, 6, 3)
    assert (books == want).all()
    assert {r.vec_id: (r.codes, r.error) for r in coded.collect()} == {
        int(i): (c.tolist(), e) for i, c, e in zip(ids, codes, errors)}


def test_few_short_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0, 3.0], 1), (1, [1.0, 2.0, 3.0], 1), (2, [], None)],
                                  "vec_id long, embedding array<double>, label int")
    coded, books = compress_vectors(table)
    assert books.shape == (8, 3, 1)
    assert sorted((r.vec_id, r.error) for r in coded.collect()) == [(1, 0), (1, 0), (2, 0)]
    assert compress_vectors(table.limit(0))[0].count() == 0


def test_table_query(spark, sf01):
    table = spark.read.parquet(f"{sf01}/embeddings.parquet").toPandas()
    rows = np.floor(4096 * np.stack(table.embedding).astype(float)).astype(int)
    codes, errors, books = plain_codes(table.vec_id, rows, 8, 16, 6)
    by_label = dict(zip(table.label, errors))
    by_label = {label: errors[table.label == label].sum() for label in by_label}
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    want = {(i, "".join(f"{c:02x}" for c in code), e, by_label[label], digest)
            for i, code, e, label in zip(table.vec_id, codes, errors, table.label)}
    assert {tuple(r) for r in run_compress_vectors(spark, sf01).collect()} == want
