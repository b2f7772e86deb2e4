"""Cover trees over unit vectors, and the pairs of vectors of two trees that lie close together.

A tree has levels of nodes with halving radii; the vectors of a node lie in one
stretch of the tree's order and the first of them is its centre. Two trees are
walked together from the top: a pair of nodes is dropped when centres and
covering radii show that all their vectors are too far apart, taken whole when
they show that all are close enough, and split into the nodes below otherwise.
"""

from __future__ import annotations

import numpy as np

RADII = [2.0**-i for i in range(7)]
ROWS, PAIRS, SLACK = 256, 400_000, 1e-7


def spans(firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers from each of ``firsts`` on, as many as ``sizes`` says, one stretch after the other."""
    return np.arange(sizes.sum()) + np.repeat(firsts - np.cumsum(sizes) + sizes, sizes)


def net(points: np.ndarray, radius: float) -> list[np.ndarray]:
    """The points in groups, each within ``radius`` of its first one."""
    groups, free, least = [], np.ones(len(points), bool), 1 - radius**2 / 2
    while free.any():
        some = np.flatnonzero(free)[:ROWS]
        near = points[some] @ points.T >= least
        for i, row in zip(some, near, strict=True):
            if free[i]:
                free[i] = False
                others = np.flatnonzero(row & free)
                free[others] = False
                groups.append(np.concatenate([[i], others]))
    return groups


class CoverTree:
    def __init__(self, points: np.ndarray):
        self.order = np.arange(len(points))
        starts = np.zeros(1, np.int64)
        self.starts: list[np.ndarray] = []
        for radius in RADII:
            below = []
            for a, b in zip(starts, np.append(starts[1:], len(points)), strict=True):
                if b - a == 1:
                    below.append(a)
                    continue
                groups = net(points[self.order[a:b]], radius)
                self.order[a:b] = self.order[a:b][np.concatenate(groups)]
                below += (a + np.cumsum([0, *map(len, groups[:-1])])).tolist()
            starts = np.array(below, np.int64)
            self.starts.append(starts)
        self.starts.append(np.arange(len(points)))
        self.points = points[self.order]
        self.ends = [np.append(s[1:], len(points)) for s in self.starts]
        self.radii = []
        for s, e in zip(self.starts, self.ends, strict=True):
            cosines = np.einsum("ij,ij->i", self.points, self.points[np.repeat(s, e - s)])
            self.radii.append(np.sqrt(np.maximum(0, 2 - 2 * np.minimum.reduceat(cosines, s))))

    def below(self, level: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First node of the next level under each node, and how many there are."""
        first = np.searchsorted(self.starts[level + 1], self.starts[level][nodes])
        return first, np.searchsorted(self.starts[level + 1], self.ends[level][nodes]) - first


def joined(links: np.ndarray, count: int) -> np.ndarray:
    """Fewest links that connect the same points (numbered below ``count``): each to the smallest it is connected with."""
    root = np.arange(count)
    while True:
        least = np.minimum(root[links[:, 0]], root[links[:, 1]])
        new = root.copy()
        np.minimum.at(new, links[:, 0], least)
        np.minimum.at(new, links[:, 1], least)
        new = new[new]
        if (new == root).all():
            moved = np.flatnonzero(root != np.arange(count))
            return np.stack([moved, root[moved]], axis=1)
        root = new


def close_pairs(a: CoverTree, b: CoverTree, weight_a: np.ndarray, weight_b: np.ndarray, least_cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per vector the weight of all vectors of the other tree with at least that cosine, and links that connect them.

    Weights, sums and links follow the order in which the vectors were given;
    in the links, those of ``b`` are numbered after those of ``a``.
    """
    limit, last = np.sqrt(2 - 2 * least_cosine), len(a.starts) - 1
    upto_a, upto_b = (np.concatenate([[0], np.cumsum(w[t.order])]) for w, t in ((weight_a, a), (weight_b, b)))
    change_a, change_b = np.zeros(len(a.points) + 1), np.zeros(len(b.points) + 1)
    links = np.zeros((0, 2), np.int64)

    def take(level: int, i: np.ndarray, j: np.ndarray) -> None:
        """Links all vectors of nodes ``i`` with all of nodes ``j``."""
        nonlocal links
        si, ei, sj, ej = a.starts[level][i], a.ends[level][i], b.starts[level][j], b.ends[level][j]
        for change, s, e, other in ((change_a, si, ei, upto_b[ej] - upto_b[sj]), (change_b, sj, ej, upto_a[ei] - upto_a[si])):
            np.add.at(change, s, other)
            np.add.at(change, e, -other)
        left = np.stack([spans(si, ei - si), np.repeat(sj, ei - si) + len(a.points)], axis=1)
        right = np.stack([np.repeat(si, ej - sj), spans(sj, ej - sj) + len(a.points)], axis=1)
        links = joined(np.concatenate([links, left, right]), len(a.points) + len(b.points))

    def sift(level: int, i: np.ndarray, j: np.ndarray, cosines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Takes the pairs that are close as a whole; returns those to split."""
        if level == last:
            close = cosines >= least_cosine
            if close.any():
                take(level, i[close], j[close])
            return i[:0], j[:0]
        apart, reach = np.sqrt(np.maximum(0, 2 - 2 * cosines)), a.radii[level][i] + b.radii[level][j]
        whole = apart + reach <= limit - SLACK
        if whole.any():
            take(level, i[whole], j[whole])
        split = ~whole & (apart <= reach + limit + SLACK)
        return i[split], j[split]

    todo = []
    for at in range(0, len(a.starts[0]), ROWS):
        cosines = a.points[a.starts[0][at : at + ROWS]] @ b.points[b.starts[0]].T
        apart = np.sqrt(np.maximum(0, 2 - 2 * cosines))
        i, j = np.nonzero(apart <= a.radii[0][at : at + ROWS, None] + b.radii[0] + limit + SLACK)
        todo.append((0, *sift(0, i + at, j, cosines[i, j])))
    while todo:
        level, i, j = todo.pop()
        if not len(i):
            continue
        (fi, ni), (fj, nj) = a.below(level, i), b.below(level, j)
        if len(i) > 1 and (ni * nj).sum() > PAIRS:
            half = len(i) // 2
            todo += [(level, i[:half], j[:half]), (level, i[half:], j[half:])]
            continue
        within = spans(np.zeros(len(i), np.int64), ni * nj)
        per = np.repeat(nj, ni * nj)
        i, j = np.repeat(fi, ni * nj) + within // per, np.repeat(fj, ni * nj) + within % per
        for at in range(0, len(i), PAIRS):
            ii, jj = i[at : at + PAIRS], j[at : at + PAIRS]
            cosines = np.einsum("ij,ij->i", a.points[a.starts[level + 1][ii]], b.points[b.starts[level + 1][jj]])
            todo.append((level + 1, *sift(level + 1, ii, jj, cosines)))
    sums_a, sums_b = np.zeros(len(a.points)), np.zeros(len(b.points))
    sums_a[a.order], sums_b[b.order] = np.cumsum(change_a)[:-1], np.cumsum(change_b)[:-1]
    given = np.concatenate([a.order, b.order + len(a.points)])
    return sums_a.round().astype(np.int64), sums_b.round().astype(np.int64), given[links]
