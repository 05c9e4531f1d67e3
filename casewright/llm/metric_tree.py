"""Metric trees built from the middle out, and nearest codebook entries found over whole balls.

About sqrt(n) anchors are spread over n points, each owning the points nearest
to it.  Upwards, the two balls whose joint ball is smallest are merged until one
is left; downwards, each anchor's points are treated likewise.  Every ball knows
the sum and the number of its points.  Entries of a codebook are then assigned
from the root: a ball hands down only the entries that may still own one of its
points, and once a single entry is left, it takes the whole ball.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Balls of at most so many points are not divided.
LEAF = 24


def anchors(points: np.ndarray) -> np.ndarray:
    """The number of the anchor that owns each point; equal points have the same.

    Each new anchor is the point farthest from its own.  It takes over the points
    nearer to it, which by the triangle inequality lie more than half the way
    between the two anchors from their old one.
    """
    owner = np.zeros(len(points), np.int64)
    away = np.sqrt(((points - points[0]) ** 2).sum(1, dtype=np.float64))
    pivots = [0]
    while len(pivots) ** 2 < len(points):
        far = int(away.argmax())
        if not away[far]:
            break
        apart = np.sqrt(((points[pivots] - points[far]) ** 2).sum(1, dtype=np.float64))
        maybe = np.flatnonzero(away > 0.499 * apart[owner])
        now = np.sqrt(((points[maybe] - points[far]) ** 2).sum(1, dtype=np.float64))
        nearer = now < away[maybe]
        owner[maybe[nearer]], away[maybe[nearer]] = len(pivots), now[nearer]
        pivots.append(far)
    return owner


def _grown(points: np.ndarray, rows: np.ndarray) -> tuple:
    """A ball (size, rows, left, right) over `rows`; a leaf has rows, any other ball has two parts."""
    own = points[rows]
    owner = anchors(own) if len(rows) > LEAF else np.zeros(1, np.int64)
    if not owner.any():
        return len(rows), rows, None, None
    order = np.argsort(owner, kind="stable")
    groups = np.split(rows[order], np.flatnonzero(np.diff(owner[order])) + 1)
    balls = [_grown(points, g) for g in groups]
    centers = np.array([points[g].mean(0) for g in groups])
    radii = np.array([np.sqrt(((points[g] - c) ** 2).sum(1).max()) for g, c in zip(groups, centers)])
    sizes = np.array([len(g) for g in groups], float)

    def joint(i: int) -> np.ndarray:
        """The radius of the ball around ball i and each other one; infinite for itself and for merged ones."""
        apart = np.sqrt(((centers - centers[i]) ** 2).sum(1))
        return np.where(np.isinf(radii) | (np.arange(len(radii)) == i), np.inf,
                        np.maximum(np.maximum(radii, radii[i]), (apart + radii + radii[i]) / 2))

    together = np.array([joint(i) for i in range(len(balls))])
    for _ in range(len(balls) - 1):
        i, j = divmod(int(together.argmin()), len(balls))
        balls[i] = balls[i][0] + balls[j][0], None, balls[i], balls[j]
        radii[i] = together[i, j]
        centers[i] = (sizes[i] * centers[i] + sizes[j] * centers[j]) / (sizes[i] + sizes[j])
        sizes[i] += sizes[j]
        radii[j] = np.inf
        together[j], together[:, j] = np.inf, np.inf
        together[i] = together[:, i] = joint(i)
    return balls[i]


@dataclass
class Tree:
    """Points in tree order and the balls over them.

    `order` holds the points' first positions.  Each row of `balls` has the
    ball's first point, the one behind its last, and its two parts (0: a leaf).
    """

    order: np.ndarray
    points: np.ndarray
    balls: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> Tree:
        order, balls, at = [], [], 0
        waiting = [(_grown(points, np.arange(len(points))), -1, 0)]
        while waiting:
            (size, rows, left, right), parent, side = waiting.pop()
            if parent >= 0:
                balls[parent][side] = len(balls)
            if rows is None:
                waiting += [(right, len(balls), 3), (left, len(balls), 2)]
            balls.append([at, at + size, 0, 0])
            if rows is not None:
                order.append(rows)
                at += size
        order = np.concatenate(order)
        points = points[order]
        radii = [np.sqrt(((points[a:b] - points[a:b].mean(0)) ** 2).sum(1).max()) for a, b, _, _ in balls]
        return cls(order, points, np.array(balls), np.array(radii))

    def __post_init__(self):
        running = np.concatenate([np.zeros_like(self.points[:1]), self.points.cumsum(0)])
        self.counts = self.balls[:, 1] - self.balls[:, 0]
        self.sums = running[self.balls[:, 1]] - running[self.balls[:, 0]]
        self.centers = self.sums / self.counts[:, None]

    def owners(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Balls that one entry owns whole, with that entry, and the remaining points with theirs.

        A point belongs to its nearest entry, of several to the first.
        """
        apart = np.sqrt(((entries[:, None] - entries) ** 2).sum(2, dtype=np.float64))
        numbers = np.arange(len(entries))
        balls, listed = np.zeros(1, np.int64), np.ones((1, len(entries)), bool)
        whole, whole_entry, points, point_entry = [], [], [], []
        while len(balls):
            away = ((self.centers[balls, None] - entries) ** 2).sum(2)
            away[~listed] = np.inf
            nearest = away.argmin(1)
            # Over the ball, the difference of two squared distances moves by at most 2 * radius * their distance.
            gap = away - away.min(1)[:, None]
            reach = 2 * self.radii[balls, None] * apart[nearest]
            beaten = (gap > reach + 1e-9 * away) | (reach == 0)
            listed &= ~beaten | (numbers == nearest[:, None])
            owned = listed.sum(1) == 1
            whole.append(balls[owned])
            whole_entry.append(nearest[owned])
            parts = self.balls[balls, 2:]
            leaf = ~owned & (parts[:, 0] == 0)
            if leaf.any():
                rows = np.concatenate([np.arange(a, b) for a, b in self.balls[balls[leaf], :2]])
                exact = ((self.points[rows, None] - entries) ** 2).sum(2)
                exact[~np.repeat(listed[leaf], self.counts[balls[leaf]], 0)] = np.iinfo(np.int64).max
                points.append(rows)
                point_entry.append(exact.argmin(1))
            inner = ~owned & ~leaf
            balls, listed = parts[inner].ravel(), np.repeat(listed[inner], 2, 0)
        none = [np.zeros(0, np.int64)]
        return tuple(np.concatenate(found or none) for found in (whole, whole_entry, points, point_entry))

    def totals(self, entries: np.ndarray) -> np.ndarray:
        """Sum and, in the last column, number of each entry's points."""
        whole, whole_entry, points, point_entry = self.owners(entries)
        out = np.zeros((len(entries), entries.shape[1] + 1), np.int64)
        np.add.at(out, whole_entry, np.column_stack([self.sums[whole], self.counts[whole]]))
        np.add.at(out, point_entry, np.column_stack([self.points[points], np.ones(len(points), np.int64)]))
        return out

    def codes(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's entry and squared distance to it, in the points' first order."""
        whole, whole_entry, points, point_entry = self.owners(entries)
        code = np.zeros(len(self.points), np.int64)
        for (a, b, _, _), entry in zip(self.balls[whole], whole_entry):
            code[a:b] = entry
        code[points] = point_entry
        out, error = np.empty_like(code), np.empty_like(code)
        out[self.order], error[self.order] = code, ((self.points - entries[code]) ** 2).sum(1)
        return out, error
