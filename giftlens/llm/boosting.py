"""Gradient-boosted trees for two classes, fitted and applied in numpy.

The fit is for small samples: values are binned once, and each split is chosen
from per-bin sums. Chosen features can be constrained, so that the score never
falls (+1) or never rises (-1) as the feature grows. A fitted model is a set of
flat node arrays, and a batch of rows goes down all trees level by level.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BINS = 64
LEAF_ROWS = 10
L2 = 1.0


class Trees(NamedTuple):
    """Node arrays: a row goes to ``left`` if its ``feature`` is at most ``threshold``,
    else to the node after it. Leaves have ``left`` = themselves and a ``value``."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int
    base: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each of the rows."""
        score = np.full(len(rows), self.base)
        each = np.arange(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            for _ in range(self.depth):
                left = self.left[node]
                right = (rows[each, self.feature[node]] > self.threshold[node]) & (left != node)
                node = left + right
            score += self.value[node]
        return 1 / (1 + np.exp(-score))


def fit(rows: np.ndarray, label: np.ndarray, monotone: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2) -> Trees:
    """Trees for ``label`` (0 or 1) from ``rows``; ``monotone`` has +1, -1 or 0 for each feature.

    With labels of one class only, or none, every row gets that class (class 1
    if there are no rows).
    """
    seen = np.unique(label)
    if seen.size < 2:
        base = 30.0 if not seen.size or seen[0] else -30.0
        return Trees(np.empty(0, int), np.zeros(1, int), np.zeros(1), np.zeros(1, int), np.zeros(1), 0, base)
    cuts = [np.unique(np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1])) for x in rows.T]
    bins = np.stack([np.searchsorted(c, x, side="left") for c, x in zip(cuts, rows.T, strict=True)], axis=1)
    feature, threshold, left, value, roots = [], [], [], [], []
    share = label.mean()
    base = float(np.log(share / (1 - share)))
    score = np.full(len(label), base)

    def node() -> int:
        for column, empty in ((feature, 0), (threshold, 0.0), (left, len(feature)), (value, 0.0)):
            column.append(empty)
        return len(left) - 1

    def grow(at: int, members: np.ndarray, low: float, high: float, levels: int) -> None:
        g, h = slope[members], curve[members]
        value[at] = float(np.clip(g.sum() / (h.sum() + L2), low, high))
        best = (1e-6, None)
        if levels and members.size >= 2 * LEAF_ROWS:
            for f, edges in enumerate(cuts):
                b = bins[members, f]
                gs, hs, ns = (np.cumsum(np.bincount(b, w, edges.size + 1))[:-1] for w in (g, h, None))
                lo = np.clip(gs / (hs + L2), low, high)
                hi = np.clip((g.sum() - gs) / (h.sum() - hs + L2), low, high)
                gain = sum(2 * s * v - (t + L2) * v * v for s, t, v in ((gs, hs, lo), (g.sum() - gs, h.sum() - hs, hi)))
                gain -= 2 * g.sum() * value[at] - (h.sum() + L2) * value[at] ** 2
                gain[(ns < LEAF_ROWS) | (members.size - ns < LEAF_ROWS) | (monotone[f] * (hi - lo) < 0)] = 0
                if gain.size and gain.max() > best[0]:
                    cut = int(gain.argmax())
                    best = (gain[cut], (f, cut, (lo[cut] + hi[cut]) / 2))
        if best[1] is None:
            score[members] += rate * value[at]
            value[at] *= rate
            return
        f, cut, middle = best[1]
        feature[at], threshold[at], value[at] = f, float(cuts[f][cut]), 0.0
        left[at] = node()
        node()
        below = bins[members, f] <= cut
        # A constrained split also bounds all later leaves on both of its sides.
        bounds = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}.get(int(monotone[f]), ((low, high),) * 2)
        grow(left[at], members[below], *bounds[0], levels - 1)
        grow(left[at] + 1, members[~below], *bounds[1], levels - 1)

    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = label - p, p * (1 - p)
        roots.append(node())
        grow(roots[-1], np.arange(len(label)), -np.inf, np.inf, depth)
    return Trees(*map(np.array, (roots, feature, threshold, left, value)), depth, base)
