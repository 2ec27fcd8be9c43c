"""Gradient-boosted trees for two classes, fitted on a bounded sample and applied in SQL or to arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

_NUM_BINS = 32
# The L2 penalty on a leaf's value.
_L2_PENALTY = 1.0
_SMALL_RESIDUAL = 0.2


@dataclass(frozen=True)
class Tree:
    """A complete binary tree. Node i sends a row to node 2i + 2 if its feature exceeds its threshold, else to 2i + 1.

    A node that wasn't worth splitting has an infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def values(self, points: np.ndarray) -> np.ndarray:
        """The leaf value of each row."""
        nodes = np.zeros(len(points), np.intp)
        firsts = np.arange(len(points)) * points.shape[1]
        for _ in range(len(self.features).bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (points.take(firsts + self.features[nodes]) > self.thresholds[nodes])
            )
        return self.leaves[nodes - len(self.features)]

    def sql(self, names: Sequence[str], node: int = 0) -> str:
        """The leaf value as an expression over the columns `names`."""
        if node >= len(self.features):
            return f"{self.leaves[node - len(self.features)]:.17e}"
        below = self.sql(names, 2 * node + 1)
        if np.isinf(self.thresholds[node]):
            return below
        above = self.sql(names, 2 * node + 2)
        return f"if(`{names[self.features[node]]}` > {self.thresholds[node]:.17e}, {above}, {below})"


@dataclass(frozen=True)
class BoostedTrees:
    """The log odds of the positive class: a `prior`, plus one leaf of every tree."""

    prior: float
    trees: Sequence[Tree]

    def log_odds(self, points: np.ndarray) -> np.ndarray:
        """The log odds of each row of a matrix."""
        points = np.ascontiguousarray(points)
        return sum(
            (tree.values(points) for tree in self.trees),
            np.full(len(points), self.prior),
        )

    def log_odds_column(self, names: Sequence[str]) -> Column:
        """The same as a built-in expression over the feature columns `names`."""
        return expr(
            " + ".join(
                [f"{self.prior:.17e}", *(tree.sql(names) for tree in self.trees)]
            )
        )


def fit_trees(
    points: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    rate: float = 0.3,
    feature_share: float = 1.0,
) -> BoostedTrees:
    """Fit by Newton steps on the logistic loss, with splits chosen from histograms of quantile bins.

    Each tree sees a random `feature_share` of the features, so that the model doesn't rest on a single one. Without
    examples of both classes there are no trees, and without any the log odds are 0.
    """
    positives = int(labels.sum())
    prior = float(np.log((positives + 1) / (len(labels) - positives + 1)))
    if positives in (0, len(labels)):
        return BoostedTrees(prior, [])
    points = np.ascontiguousarray(points)
    edges = np.array(
        [
            np.quantile(
                values, np.arange(_NUM_BINS - 1) / (_NUM_BINS - 1), method="lower"
            )
            for values in points.T
        ]
    )
    bins = np.column_stack(
        [
            np.searchsorted(own, values).astype(np.uint8)
            for own, values in zip(edges, points.T)
        ]
    )

    random = np.random.default_rng(0)
    fitted = []
    log_odds = np.full(len(labels), prior)
    for _ in range(trees):
        seen = np.sort(
            random.permutation(len(edges))[: max(1, round(len(edges) * feature_share))]
        )
        chances = 1 / (1 + np.exp(-log_odds))
        # A row that is nearly right already takes part only now and then, and counts for more when it does.
        turnout = np.minimum(np.abs(labels - chances) / _SMALL_RESIDUAL, 1)
        rows = np.flatnonzero(random.random(len(labels)) < turnout)
        residuals, curvatures = (
            values[rows] / turnout[rows]
            for values in (labels - chances, chances * (1 - chances))
        )
        tree = _grow_tree(
            bins[rows][:, seen], edges[seen], residuals, curvatures, depth
        )
        fitted.append(Tree(seen[tree.features], tree.thresholds, rate * tree.leaves))
        log_odds += fitted[-1].values(points)
    return BoostedTrees(prior, fitted)


def _grow_tree(
    bins: np.ndarray,
    edges: np.ndarray,
    residuals: np.ndarray,
    curvatures: np.ndarray,
    depth: int,
) -> Tree:
    """One tree, a level at a time."""
    rows, width = bins.shape
    cells = np.ascontiguousarray(bins) + np.arange(width) * _NUM_BINS
    weights = [np.repeat(values, width) for values in (residuals, curvatures)]
    nodes = np.zeros(rows, np.intp)
    features = []
    thresholds = []
    for level in range(depth):
        places = (cells + nodes[:, None] * width * _NUM_BINS).ravel()
        histograms = np.array(
            [
                np.bincount(places, values, width * _NUM_BINS << level)
                for values in weights
            ]
        )
        running = histograms.reshape(2, -1, width, _NUM_BINS).cumsum(axis=3)
        below = running[..., :-1]
        whole = running[..., -1:]
        gains = (
            _loss_reduction(below)
            + _loss_reduction(whole - below)
            - _loss_reduction(whole)
        ).reshape(1 << level, -1)
        feature, last_bin = np.divmod(gains.argmax(axis=1), _NUM_BINS - 1)
        worthwhile = gains.max(axis=1) > 1e-6
        features.append(feature)
        thresholds.append(np.where(worthwhile, edges[feature, last_bin], np.inf))
        nodes = 2 * nodes + (
            worthwhile[nodes]
            & (bins[np.arange(rows), feature[nodes]] > last_bin[nodes])
        )
    leaves = np.bincount(nodes, residuals, 1 << depth) / (
        np.bincount(nodes, curvatures, 1 << depth) + _L2_PENALTY
    )
    return Tree(np.concatenate(features), np.concatenate(thresholds), leaves)


def _loss_reduction(sums: np.ndarray) -> np.ndarray:
    """How far the loss falls when rows with these sums of residuals and curvatures get their own best value."""
    return sums[0] ** 2 / (sums[1] + _L2_PENALTY)
