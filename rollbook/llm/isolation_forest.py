"""Isolation forest (Liu, Ting and Zhou, 2008): outliers take fewer random splits to isolate."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np


class IsolationForest:
    """Isolation trees stored as arrays in heap layout: node n has children 2n and 2n + 1."""

    def __init__(self, samples: Sequence[np.ndarray], rng: np.random.Generator) -> None:
        """Fit one tree per sample. All samples must have the same number of points."""
        sample_size = len(samples[0])
        self._height = max(1, math.ceil(math.log2(sample_size)))
        self._usual_path = max(1.0, average_path_length(sample_size))
        shape = (len(samples), 2**self._height)
        self._feature = np.zeros(shape, np.intp)
        self._cut = np.full(shape, np.inf)
        self._path = np.zeros(shape)
        for tree, points in enumerate(samples):
            self._grow(tree, 1, points, rng)

    def anomaly(self, points: np.ndarray) -> np.ndarray:
        """Return each point's anomaly score in [0, 1]: about 0.5 for inliers, higher for outliers."""
        trees = np.arange(len(self._cut))
        nodes = np.ones((len(points), len(trees)), np.intp)
        for _ in range(self._height):
            values = np.take_along_axis(points, self._feature[trees, nodes], axis=1)
            nodes = 2 * nodes + (values > self._cut[trees, nodes])
        path_lengths = self._path[trees, nodes - 2**self._height]
        return 2 ** (-path_lengths.mean(axis=1) / self._usual_path)

    def _grow(
        self, tree: int, node: int, points: np.ndarray, rng: np.random.Generator
    ) -> None:
        depth = node.bit_length() - 1
        splittable_features = np.flatnonzero((points != points[:1]).any(axis=0))
        if depth == self._height or not len(splittable_features):
            # Points always go left below a leaf, so every traversal takes the same number of steps.
            bottom_node = node << (self._height - depth)
            self._path[tree, bottom_node - 2**self._height] = (
                depth + average_path_length(len(points))
            )
            return
        feature = rng.choice(splittable_features)
        values = points[:, feature]
        threshold = rng.uniform(values.min(), values.max())
        self._feature[tree, node], self._cut[tree, node] = feature, threshold
        self._grow(tree, 2 * node, points[values <= threshold], rng)
        self._grow(tree, 2 * node + 1, points[values > threshold], rng)


def average_path_length(n_points: int) -> float:
    """Return the expected number of additional splits to isolate one of ``n_points`` points."""
    if n_points <= 2:
        return max(n_points - 1.0, 0.0)
    return 2 * (math.log(n_points - 1) + np.euler_gamma) - 2 * (n_points - 1) / n_points
