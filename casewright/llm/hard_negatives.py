"""Hard negatives for contrastive training, from candidate lists shared by clusters of anchors.

Anchors that point in similar directions form a cluster.  For a cluster, every
candidate has an upper bound on its score with any member: the angle to the
cluster's centre, less the widest angle of a member.  The candidates are sorted
by that bound once, and every member walks the list until what it has found
beats the bound of all that is left.  The table is cut into blocks, so that no
task holds more than one block of candidates and one of anchors; what the
blocks find is merged by rank.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewright.llm.store import stored
from casewright.llm.vectors import is_finite, scaled, widest

#: Candidates and anchors that one task compares.
BLOCK = 8192
#: Candidates that a cluster's members take from their list at a time, and members that walk together.
STEP, WALKERS = 1024, 512
#: Anchors from which cluster centres are fitted, and anchors per centre.
FITTED, PER_CENTER = 8192, 64
#: Raises every bound, as a part of the vectors' lengths, above what rounding can take from it.
SLACK = 1e-6
NONE = np.iinfo(np.int64).min


def directions(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors and lengths; a zero vector stays zero."""
    lengths = np.sqrt((rows.astype(float) ** 2).sum(1))
    return rows / np.maximum(lengths, 1e-300)[:, None], lengths


def fit_centers(rows: np.ndarray, rounds: int = 5) -> np.ndarray:
    """Directions around which the rows gather."""
    units, _ = directions(rows)
    centers = units[:: PER_CENTER] if len(units) else np.zeros((1, rows.shape[1]))
    for _ in range(rounds if len(units) else 0):
        own = (units @ centers.T).argmax(1)
        sums = np.zeros_like(centers)
        np.add.at(sums, own, units)
        centers = np.where(sums.any(1)[:, None], directions(sums)[0], centers)
    return centers


class Block:
    """One block of candidates, in the order of their ids.

    A score and a candidate's place go into one whole number, so that the
    greatest number is the highest score and, of equal ones, the smallest id.
    """

    def __init__(self, table: pa.Table, width: int, scale: int):
        self.ids, self.labels, self.rows = _columns(table, width, scale)
        self.units, self.lengths = directions(self.rows)

    def keys(self, scores: np.ndarray, places: np.ndarray) -> np.ndarray:
        return scores * len(self.ids) + (len(self.ids) - 1 - places)

    def found(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores behind the keys."""
        scores, places = np.divmod(keys, len(self.ids))
        return self.ids[len(self.ids) - 1 - places], scores

    def shared_lists(self, anchors: np.ndarray, centers: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each cluster: its members, the candidates by falling bound, and the bounds for an anchor of length 1."""
        units, _ = directions(anchors)
        own = (units @ centers.T).argmax(1)
        for cluster in np.unique(own):
            members = np.flatnonzero(own == cluster)
            center = directions(units[members].sum(0)[None])[0][0]
            widest_angle = np.arccos(np.clip(units[members] @ center, -1, 1)).max()
            angles = np.arccos(np.clip(self.units @ center, -1, 1))
            bounds = self.lengths * (np.cos(np.maximum(angles - widest_angle, 0)) + SLACK)
            order = np.argsort(-bounds, kind="stable")
            for i in range(0, len(members), WALKERS):
                yield members[i:i + WALKERS], order, bounds[order]

    def walk(self, anchors: np.ndarray, order: np.ndarray, bounds: np.ndarray,
             take: Callable[[np.ndarray, np.ndarray, np.ndarray], None], settled: Callable[[np.ndarray], np.ndarray]) -> None:
        """Give `take` the scores of the listed candidates, step by step, for the anchors that aren't `settled`.

        `settled` takes each anchor's highest score still possible.
        """
        lengths = np.sqrt((anchors.astype(float) ** 2).sum(1))
        for i in range(0, len(order), STEP):
            walking = np.flatnonzero(~settled(np.where(bounds[i] > 0, lengths * (1 + SLACK), lengths * (1 - SLACK)) * bounds[i]))
            if not len(walking):
                break
            places = order[i:i + STEP]
            take(walking, places, np.rint(anchors[walking].astype(float) @ self.rows[places].T.astype(float)).astype(np.int64))


def _columns(table: pa.Table, width: int, scale: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and whole-number vectors by rising id; of rows with one id, the smallest."""
    rows = scaled(table["embedding"].combine_chunks(), width, scale)
    ids, labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
    order = np.argsort(ids, kind="stable")
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort([*rows.T[::-1], labels, ids])
        order = order[np.r_[True, np.diff(ids[order]) > 0]]
    return ids[order], labels[order], rows[order]


def _best(keys: np.ndarray, more: np.ndarray) -> np.ndarray:
    """The greatest keys of each row of both, as many as `keys` has columns, in falling order."""
    n = keys.shape[1]
    both = np.concatenate([keys, more], axis=1)
    return -np.sort(-np.partition(both, both.shape[1] - n, axis=1)[:, -n:], axis=1)


def _paired(rows: DataFrame, anchors: DataFrame, blocks: int, slabs: int, find, schema: str) -> DataFrame:
    """Apply `find` to every block of candidates with every slab of anchors."""
    left = rows.withColumn("slab", F.explode(F.sequence(F.lit(0), F.lit(slabs - 1)))).withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    # The aliases keep the two sides apart, which come from one table.
    right = anchors.select(*(F.col(c).alias(c) for c in anchors.columns)).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn(
        "slab", F.pmod(F.xxhash64("vec_id"), F.lit(slabs)).cast("int"))
    return left.groupBy("block", "slab").cogroup(right.groupBy("block", "slab")).applyInArrow(find, schema)


def mine_hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        lowest: int = 50, highest: int = 95, scale: int = 256) -> DataFrame:
    """For each anchor's nearest rows of its own label, the nearest rows of other labels that are not too near.

    Reads `vec_id`, `label` and `embedding`; `is_anchor` says which rows are
    anchors, and all rows are candidates.  Components x count as
    floor(scale * x), and a score is the inner product.  Higher scores come
    first, then smaller ids.  A negative's score lies between `lowest` and
    `highest` per cent of the positive's.  Rows with a null id or label, without
    a vector, or with a null, NaN or infinite component take no part; rows that
    share an id count once, by the smallest label and vector; shorter vectors
    end in zeros.  Scores must stay below 2**49 in size.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding", is_anchor.alias("_anchor")).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite(F.col("embedding")))
    anchors, rows = rows.where("_anchor").drop("_anchor"), rows.drop("_anchor")
    width = max(1, widest(rows, "embedding"))
    blocks, slabs = (max(1, -(-table.count() // BLOCK)) for table in (rows, anchors))
    sample = anchors.orderBy(F.xxhash64("vec_id")).limit(FITTED).select("embedding").toArrow()
    centers = fit_centers(scaled(sample.column(0).combine_chunks(), width, scale))

    def find_positives(candidates: pa.Table, wanted: pa.Table) -> pa.Table:
        out = []
        if candidates.num_rows and wanted.num_rows:
            block = Block(candidates, width, scale)
            ids, labels, vectors = _columns(wanted, width, scale)
            for members, order, bounds in block.shared_lists(vectors, centers):
                best = np.full((len(members), positives), NONE)

                def take(walking, places, scores):
                    own = members[walking, None]
                    fits = (labels[own] == block.labels[places]) & (ids[own] != block.ids[places])
                    best[walking] = _best(best[walking], np.where(fits, block.keys(scores, places), NONE))

                def settled(possible):
                    return (best[:, -1] != NONE) & (best[:, -1] // len(block.ids) > possible)

                block.walk(vectors[members], order, bounds, take, settled)
                at, _ = np.nonzero(best != NONE)
                out.append(np.stack([ids[members[at]], *block.found(best[best != NONE])]))
        return pa.table(list(np.concatenate([np.zeros((3, 0), np.int64), *out], axis=1)), ["anchor_id", "positive_id", "positive_score"])

    def find_negatives(candidates: pa.Table, wanted: pa.Table) -> pa.Table:
        out = []
        if candidates.num_rows and wanted.num_rows:
            block = Block(candidates, width, scale)
            ids, labels, vectors = _columns(wanted, width, scale)
            of = dict(zip(wanted["vec_id"].to_pylist(), wanted["positives"].to_pylist()))
            pairs = np.array([[(p["positive_id"], p["positive_score"]) for p in of[i]] + [(0, -1)] * (positives - len(of[i]))
                              for i in ids.tolist()])
            least, most = -(-lowest * pairs[:, :, 1] // 100), highest * pairs[:, :, 1] // 100  # empty below a score of 0
            for members, order, bounds in block.shared_lists(vectors, centers):
                best = np.full((positives, len(members), negatives), NONE)

                def take(walking, places, scores):
                    keys = np.where(labels[members[walking], None] != block.labels[places], block.keys(scores, places), NONE)
                    for found, low, high in zip(best, least[members[walking]].T, most[members[walking]].T):
                        fits = (scores >= low[:, None]) & (scores <= high[:, None])
                        some = fits.any(1)
                        found[walking[some]] = _best(found[walking[some]], np.where(fits[some], keys[some], NONE))

                def settled(possible):
                    third = best[:, :, -1].T
                    full = (third != NONE) & (third // len(block.ids) > possible[:, None])
                    return (full | (least[members] > most[members]) | (least[members] > possible[:, None])).all(1)

                block.walk(vectors[members], order, bounds, take, settled)
                which, at, _ = np.nonzero(best != NONE)
                out.append(np.stack([ids[members[at]], *pairs[members[at], which].T, *block.found(best[best != NONE])]))
        return pa.table(list(np.concatenate([np.zeros((5, 0), np.int64), *out], axis=1)),
                        ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    def first(found: DataFrame, key: list[str], kind: str, n: int) -> DataFrame:
        by_rank = Window.partitionBy(*key).orderBy(F.desc(f"{kind}_score"), f"{kind}_id")
        return found.withColumn("rank", F.row_number().over(by_rank)).where(F.col("rank") <= n)

    near = first(_paired(rows, anchors, blocks, slabs, find_positives, "anchor_id long, positive_id long, positive_score long"),
                 ["anchor_id"], "positive", positives)
    near = stored(near.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")), "positives")
    found = _paired(rows, anchors.join(near, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), blocks, slabs, find_negatives,
                    "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return first(found, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
