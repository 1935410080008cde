"""Gradient-boosted decision trees for small tables of features, in numpy."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

DEPTH = 3
ROUNDS = 60
RATE = 0.2
LEAF_PENALTY = 1.0


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class BoostedTrees:
    """Full binary trees of depth DEPTH: split features and limits by node, and values by leaf."""

    start: float = 0.0
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)
    slope: float = 1.0
    shift: float = 0.0

    def raw(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        for features, limits, leaves in self.trees:
            total += leaves[route(x, features, limits)]
        return total

    def probability(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * self.raw(x) + self.shift)


def route(x: np.ndarray, features: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """The leaf that each row falls into."""
    node = np.zeros(len(x), np.int64)
    for _ in range(DEPTH):
        node = 2 * node + 1 + (x[np.arange(len(x)), features[node]] > limits[node])
    return node - (2**DEPTH - 1)


def best_split(x: np.ndarray, gradient: np.ndarray, weight: np.ndarray) -> tuple[int, float]:
    """Feature and limit of the largest gain; without any gain all rows go left."""
    best = (0.0, 0, np.inf)
    total, mass = gradient.sum(), weight.sum()
    for feature in range(x.shape[1]):
        values, place = np.unique(x[:, feature], return_inverse=True)
        if len(values) < 2:
            continue
        left = np.cumsum(np.bincount(place, gradient))[:-1]
        light = np.cumsum(np.bincount(place, weight))[:-1]
        gain = (left**2 / (light + LEAF_PENALTY) + (total - left) ** 2 / (mass - light + LEAF_PENALTY)
                - total**2 / (mass + LEAF_PENALTY))
        at = int(gain.argmax())
        if gain[at] > best[0] + 1e-9:
            best = (gain[at], feature, (values[at] + values[at + 1]) / 2)
    return best[1:]


def train(x: np.ndarray, y: np.ndarray) -> BoostedTrees:
    """Fit logistic loss on four fifths of the rows, and the scale of the scores on the rest."""
    held = np.arange(len(y)) % 5 == 0
    model = fit(x[~held], y[~held])
    raw = model.raw(x[held])
    # Two parameters by Newton's method; the penalty keeps them finite on separable rows.
    design, wanted, found = np.stack([raw, np.ones(len(raw))], 1), y[held], np.array([1.0, 0.0])
    for _ in range(20):
        p = sigmoid(design @ found)
        curve = design.T @ (design * (p * (1 - p))[:, None]) + np.eye(2)
        found = found - np.linalg.solve(curve, design.T @ (p - wanted) + found - [1.0, 0.0])
    model.slope, model.shift = found
    return model


def fit(x: np.ndarray, y: np.ndarray) -> BoostedTrees:
    share = np.clip(y.mean(), 0.01, 0.99)
    model = BoostedTrees(float(np.log(share / (1 - share))))
    score = np.full(len(y), model.start)
    for _ in range(ROUNDS):
        p = sigmoid(score)
        gradient, weight = y - p, p * (1 - p)
        features, limits = np.zeros(2**DEPTH - 1, np.int64), np.full(2**DEPTH - 1, np.inf)
        node = np.zeros(len(y), np.int64)
        for level in range(DEPTH):
            for at in range(2**level - 1, 2 ** (level + 1) - 1):
                rows = node == at
                if rows.any():
                    features[at], limits[at] = best_split(x[rows], gradient[rows], weight[rows])
            node = 2 * node + 1 + (x[np.arange(len(x)), features[node]] > limits[node])
        leaf = node - (2**DEPTH - 1)
        leaves = RATE * np.bincount(leaf, gradient, 2**DEPTH) / (np.bincount(leaf, weight, 2**DEPTH) + LEAF_PENALTY)
        model.trees.append((features, limits, leaves))
        score += leaves[leaf]
    return model
