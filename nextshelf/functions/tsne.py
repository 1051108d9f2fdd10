"""t-SNE (van der Maaten and Hinton, 2008) on a bounded patch of the embedding within one task.

2D coordinates are represented as complex numbers ``x + iy``.
"""

from dataclasses import dataclass

import numpy as np

BISECTION_STEPS = 20
MOMENTUM = 0.8


def neighbour_weights(sq_distances: np.ndarray, perplexity: float) -> np.ndarray:
    """Compute Gaussian affinities per row of squared distances, calibrated to ``perplexity``."""
    scaled_distances = sq_distances - sq_distances.min(axis=1, keepdims=True)
    scaled_distances /= np.maximum(
        scaled_distances.mean(axis=1, keepdims=True), np.finfo(float).tiny
    )
    log_precision = np.zeros((len(scaled_distances), 1))
    for step in range(BISECTION_STEPS):
        weights = np.exp(-scaled_distances * np.exp(log_precision))
        weights /= weights.sum(axis=1, keepdims=True)
        entropy = -(weights * np.log(weights + 1e-300)).sum(axis=1, keepdims=True)
        log_precision += np.where(entropy > np.log(perplexity), 8, -8) / 2**step
    return weights


@dataclass(frozen=True)
class TsnePatch:
    """A subset of points to optimise while the rest of the embedding is held fixed.

    Attributes:
        starts: start offset of each point's edges; every point has at least one edge.
        targets: target index of each edge, into the patch's points followed by ``pinned``.
        weights: joint probability of each edge.
        pinned: fixed coordinates of neighbours outside the patch.
        crowds: (x, y, variance, size) rows for clusters summarising all points outside the patch.
    """

    starts: np.ndarray
    targets: np.ndarray
    weights: np.ndarray
    pinned: np.ndarray
    crowds: np.ndarray

    def descend(
        self,
        coords: np.ndarray,
        exaggeration: float,
        learning_rate: float,
        num_steps: int,
    ) -> np.ndarray:
        """Run gradient descent with momentum and adaptive gains.

        ``exaggeration`` scales the attractive forces.
        """
        points = np.c_[coords.real, coords.imag].astype(np.float32)
        velocity = np.zeros_like(points)
        gains = np.ones_like(points)
        kernel = np.empty((len(points), len(points) + len(self.crowds)), np.float32)
        for _ in range(num_steps):
            gradient = 4 * (
                exaggeration * self._attraction(points)
                - self._repulsion(points, kernel)
            )
            gains = np.maximum(
                np.where(gradient * velocity < 0, gains + 0.2, gains * 0.8), 0.01
            )
            velocity = MOMENTUM * velocity - learning_rate * gains * gradient
            points += velocity
        return points.astype(np.float64) @ [1, 1j]

    def _attraction(self, points: np.ndarray) -> np.ndarray:
        coords = points.view(np.complex64).ravel()
        deltas = coords.repeat(np.diff(self.starts, append=len(self.targets)))
        deltas -= np.concatenate([coords, self.pinned], dtype=np.complex64).take(
            self.targets
        )
        deltas *= self.weights / (1 + deltas.real**2 + deltas.imag**2)
        return np.add.reduceat(deltas, self.starts).view(np.float32).reshape(-1, 2)

    def _repulsion(self, points: np.ndarray, kernel: np.ndarray) -> np.ndarray:
        """Compute repulsive forces, estimating the normaliser from the patch's mean kernel sum."""
        singletons = np.c_[points, np.tile(np.float32([0, 1]), (len(points), 1))]
        centroids, variances, sizes = np.hsplit(
            np.vstack([singletons, self.crowds], dtype=np.float32), [2, 3]
        )
        sq_norms = np.square(centroids).sum(axis=1, keepdims=True)
        ones = np.ones_like(sizes)
        augmented_points = np.hstack([centroids, sq_norms + 1, ones])[: len(points)]
        np.matmul(
            augmented_points,
            np.hstack([-2 * centroids, ones, sq_norms + variances]).T,
            out=kernel,
        )
        np.divide(1, kernel, out=kernel)
        np.fill_diagonal(kernel, 0)
        normaliser = (kernel @ sizes).mean() * sizes.sum()
        weighted_sums = np.square(kernel, out=kernel) @ np.hstack(
            [centroids * sizes, sizes]
        )
        return (weighted_sums[:, 2:] * points - weighted_sums[:, :2]) / normaliser
