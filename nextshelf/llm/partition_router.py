"""Learn a partitioning of vector space from a sample (Dong et al., "Neural LSH", 2020).

The sample's k-NN graph is split into balanced partitions with a small edge cut. A small neural
network is then trained to predict which partitions contain a vector's neighbours.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from nextshelf.functions.arrays import run_positions

# Maximum partition size relative to the mean.
MAX_IMBALANCE = 1.05
PROPAGATION_ITERATIONS = 12
HIDDEN_UNITS = 256
BATCH_ROWS = 256
EPOCHS = 12
MIN_STEPS = 150
LEARNING_RATE = 0.01


def build_balanced_partitions(
    points: np.ndarray, neighbours: np.ndarray, partition_count: int
) -> np.ndarray:
    """Partition the points by size-constrained label propagation, initialised by median splits."""
    point_count = len(points)
    sources = np.repeat(np.arange(point_count), neighbours.shape[1])
    edge_src = np.r_[sources, neighbours.ravel()]
    edge_dst = np.r_[neighbours.ravel(), sources]
    labels = _split_by_median(points, partition_count)
    for _ in range(PROPAGATION_ITERATIONS):
        centres = np.zeros((partition_count, points.shape[1]), points.dtype)
        np.add.at(centres, labels, points)
        # Similarity to a partition's centre is weighted below one edge, so it only breaks ties.
        votes = (
            points
            @ centres.T
            / (2 * np.bincount(labels).max() + 1).astype(points.dtype)
        )
        np.add.at(
            votes.reshape(-1),
            edge_src * partition_count + labels[edge_dst],
            points.dtype.type(1),
        )
        labels = _assign_with_capacity(
            votes, math.ceil(MAX_IMBALANCE * point_count / partition_count)
        )
    return labels


def _split_by_median(points: np.ndarray, partition_count: int) -> np.ndarray:
    labels = np.zeros(len(points), np.int64)
    if partition_count > 1:
        centred = points - points.mean(axis=0)
        projection = centred[:, centred.var(axis=0).argmax()]
        for _ in range(8):
            projection = centred @ (projection @ centred)
            projection /= np.abs(projection).max() or 1
        half = partition_count // 2
        low, high = np.split(
            np.argsort(projection, kind="stable"),
            [len(points) * half // partition_count],
        )
        labels[low] = _split_by_median(points[low], half)
        labels[high] = half + _split_by_median(points[high], partition_count - half)
    return labels


def _assign_with_capacity(votes: np.ndarray, capacity: int) -> np.ndarray:
    """Greedily assign each point to its highest-voted partition with remaining capacity.

    An oversubscribed partition accepts the points with the most votes.
    """
    labels = np.empty(len(votes), np.int64)
    free_slots = np.full(votes.shape[1], capacity)
    unassigned = np.arange(len(votes))
    while len(unassigned):
        preferred = np.where(free_slots > 0, votes[unassigned], -np.inf).argmax(axis=1)
        order = np.lexsort([-votes[unassigned, preferred], preferred])
        unassigned = unassigned[order]
        preferred = preferred[order]
        is_accepted = run_positions(preferred) < free_slots[preferred]
        labels[unassigned[is_accepted]] = preferred[is_accepted]
        free_slots -= np.bincount(preferred[is_accepted], minlength=len(free_slots))
        unassigned = unassigned[~is_accepted]
    return labels


@dataclass(frozen=True)
class Router:
    """An MLP with one hidden layer and a skip connection that maps unit vectors to partitions."""

    weights: list[np.ndarray]

    @classmethod
    def fit(
        cls,
        points: np.ndarray,
        neighbour_labels: np.ndarray,
        partition_count: int,
        seed: int,
    ) -> Router:
        """Fit each point's distribution of ``neighbour_labels`` with Adam on cross-entropy loss."""
        rng = np.random.default_rng(seed)
        dim = points.shape[1]
        shapes = [
            (HIDDEN_UNITS,),
            (HIDDEN_UNITS, partition_count),
            (dim, partition_count),
            (partition_count,),
        ]
        w_hidden = rng.standard_normal((dim, HIDDEN_UNITS), np.float32) / 4
        router = cls([w_hidden, *(np.zeros(shape, np.float32) for shape in shapes)])
        first_moments, second_moments = (
            [np.zeros_like(w) for w in router.weights] for _ in range(2)
        )
        steps = max(MIN_STEPS, EPOCHS * len(points) // BATCH_ROWS)
        for step in range(steps):
            batch_idx = rng.integers(len(points), size=BATCH_ROWS)
            grads = router._gradients(points[batch_idx], neighbour_labels[batch_idx])
            for weight, grad, m, v in zip(
                router.weights, grads, first_moments, second_moments
            ):
                m += 0.1 * (grad - m)
                v += 0.01 * (grad**2 - v)
                weight -= LEARNING_RATE * (1 - step / steps) * m / (np.sqrt(v) + 1e-8)
        return router

    def logits(self, points: np.ndarray) -> np.ndarray:
        """Return the unnormalised log-probability of each partition."""
        return self._layers(points)[1]

    def _layers(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        w_hidden, b_hidden, w_out, w_skip, b_out = self.weights
        hidden = np.maximum(points @ w_hidden + b_hidden, 0)
        return hidden, hidden @ w_out + points @ w_skip + b_out

    def _gradients(
        self, points: np.ndarray, neighbour_labels: np.ndarray
    ) -> list[np.ndarray]:
        hidden, logits = self._layers(points)
        d_out = np.exp(logits - logits.max(axis=1, keepdims=True))
        d_out /= d_out.sum(axis=1, keepdims=True)
        for labels in neighbour_labels.T:
            d_out[np.arange(len(points)), labels] -= 1 / neighbour_labels.shape[1]
        d_hidden = (d_out @ self.weights[2].T) * (hidden > 0)
        return [
            points.T @ d_hidden,
            d_hidden.sum(0),
            hidden.T @ d_out,
            points.T @ d_out,
            d_out.sum(0),
        ]
