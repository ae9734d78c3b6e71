"""An additive model of binned features and feature pairs, boosted in cycles.

Every feature is cut into bins and has a table with one value per bin; chosen
pairs of features have a table over both. A score is the sum of the looked-up
values. Training goes round the features again and again, each time fitting a
shallow tree to what the model still gets wrong and adding a small part of it
to the feature's table. Pairs follow once the single tables are fitted.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

BINS = 32
ROUNDS = 150
RATE = 0.1
PAIRS = 4
PAIR_BINS = 8
# Added to the second derivatives of a leaf; keeps small leaves near zero.
SHRINK = 1.0


def _leaf(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient / (weight + SHRINK)


def _gain(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient**2 / (weight + SHRINK)


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """A value per bin: a tree of at most ``depth`` cuts on the way to a leaf."""
    if depth and len(gradient) > 1:
        left_g, left_w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
        gains = _gain(left_g, left_w) + _gain(gradient.sum() - left_g, weight.sum() - left_w)
        cut = int(gains.argmax()) + 1
        if gains[cut - 1] > _gain(gradient.sum(), weight.sum()) + 1e-9:
            halves = (slice(None, cut), slice(cut, None))
            return np.concatenate([_shallow_tree(gradient[h], weight[h], depth - 1) for h in halves])
    return np.full(len(gradient), _leaf(gradient.sum(), weight.sum()))


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The best tree with one cut along each of two features, and its gain."""
    def corners(cell: np.ndarray) -> np.ndarray:
        low = cell.cumsum(0).cumsum(1)
        a = low[:-1, :-1]
        b, c = low[:-1, -1:] - a, low[-1:, :-1] - a
        return np.stack([a, b, c, low[-1, -1] - a - b - c])

    g, w = corners(gradient), corners(weight)
    gains = _gain(g, w).sum(0)
    i, j = np.unravel_index(gains.argmax(), gains.shape)
    table = np.empty_like(gradient)
    values = _leaf(g[:, i, j], w[:, i, j])
    table[: i + 1, : j + 1], table[: i + 1, j + 1 :], table[i + 1 :, : j + 1], table[i + 1 :, j + 1 :] = values
    return table, float(gains[i, j])


@dataclass
class BoostedBins:
    """Learnt cuts and tables; ``score`` gives the probability of label 1."""

    base: float = 0.0
    cuts: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pair_cuts: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int, np.ndarray]] = field(default_factory=list)

    def score(self, features: np.ndarray) -> np.ndarray:
        """One probability per row of ``features``."""
        total = np.full(len(features), self.base)
        for column, cuts, values in zip(features.T, self.cuts, self.tables, strict=True):
            total += values[np.searchsorted(cuts, column, "right")]
        for i, j, values in self.pairs:
            one, other = (np.searchsorted(self.pair_cuts[k], features[:, k], "right") for k in (i, j))
            total += values[one, other]
        return 1 / (1 + np.exp(-total))


def _cuts(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.arange(1, bins) / bins))


def fit(features: np.ndarray, labels: np.ndarray, rounds: int = ROUNDS, pairs: int = PAIRS) -> BoostedBins:
    """The model for labels 0 and 1; without rows, one that scores one half."""
    labels = labels.astype(float)
    base = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    model = BoostedBins(float(base))
    if not len(labels):
        return BoostedBins(0.0, [np.array([])] * features.shape[1], [np.zeros(1)] * features.shape[1])
    model.cuts = [_cuts(column, BINS) for column in features.T]
    model.pair_cuts = [_cuts(column, PAIR_BINS) for column in features.T]
    binned = [np.searchsorted(c, column, "right") for c, column in zip(model.cuts, features.T, strict=True)]
    model.tables = [np.zeros(len(c) + 1) for c in model.cuts]
    total = np.full(len(labels), model.base)

    def residuals() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    for _ in range(rounds):
        for own, values in zip(binned, model.tables, strict=True):
            sums = [np.bincount(own, r, len(values)) for r in residuals()]
            step = RATE * _shallow_tree(*sums)
            values += step
            total += step[own]

    coarse = [np.searchsorted(c, column, "right") for c, column in zip(model.pair_cuts, features.T, strict=True)]
    wide = [len(c) + 1 for c in model.pair_cuts]

    def cells(i: int, j: int) -> list[np.ndarray]:
        at = coarse[i] * wide[j] + coarse[j]
        return [np.bincount(at, r, wide[i] * wide[j]).reshape(wide[i], wide[j]) for r in residuals()]

    possible = [(i, j) for i, j in combinations(range(len(wide)), 2) if min(wide[i], wide[j]) > 1]
    chosen = sorted(possible, key=lambda pair: -_quadrants(*cells(*pair))[1])[:pairs]
    model.pairs = [(i, j, np.zeros((wide[i], wide[j]))) for i, j in chosen]
    for _ in range(rounds if chosen else 0):
        for i, j, values in model.pairs:
            step = RATE * _quadrants(*cells(i, j))[0]
            values += step
            total += step[coarse[i], coarse[j]]
    return model
