"""Hard negatives against all scores.  All vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from casewright.llm import hard_negatives
from casewright.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, rank int, block int"


def plain_negatives(ids, labels, rows, is_anchor, positives=5, negatives=3):
    """Every anchor against every row."""
    out = set()
    for a in np.flatnonzero(is_anchor):
        scores = rows @ rows[a]
        order = np.lexsort([ids, -scores])
        for p in [i for i in order if labels[i] == labels[a] and i != a][:positives]:
            fits = [n for n in order if labels[n] != labels[a] and 50 * scores[p] <= 100 * scores[n] <= 95 * scores[p]]
            out |= {(int(ids[a]), int(ids[p]), rank, int(ids[n]), int(scores[p]), int(scores[n]))
                    for rank, n in enumerate(fits[:negatives], 1)}
    return out


@pytest.mark.parametrize("block, step, kind", [(8192, 1024, "spread"), (70, 16, "spread"), (70, 16, "clustered"), (300, 64, "whole")])
def test_negatives_equal_all_scores(spark, monkeypatch, block, step, kind):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "STEP", step)
    monkeypatch.setattr(hard_negatives, "PER_CENTER", 8)
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(500, 8)) * rng.uniform(0.1, 2, (500, 1))
    if kind == "clustered":
        vectors = rng.normal(size=(6, 8))[rng.integers(0, 6, 500)] + 0.1 * vectors
    if kind == "whole":
        vectors = np.round(vectors)  # many equal scores
    vectors[20:120] = vectors[3]
    vectors[121] = 0
    ids, labels = rng.permutation(500), rng.integers(0, 4, 500)
    labels[:5] = 9
    odd = [(501, 1, None), (502, None, [1.0] * 8), (503, 1, [None] * 8), (504, 1, [float("nan")] * 8), (None, 1, [1.0] * 8),
           (505, 1, [float("inf")] * 8), (int(ids[0]), int(labels[0]), vectors[0].tolist())]
    rows = [(int(i), int(label), v.tolist()) for i, label, v in zip(ids, labels, vectors)] + odd
    table = spark.createDataFrame([(*r, 0, 0) for r in rows], SCHEMA).repartition(4)
    got = [tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % 5 == 0).collect()]
    scaled = np.floor(256 * vectors.astype("float32").astype(float)).astype(int)
    assert len(got) == len(set(got)) and set(got) == plain_negatives(ids, labels, scaled, ids % 5 == 0)


def test_no_rows(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).count() == 0
