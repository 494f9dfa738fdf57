"""Learn a vector space partition from a bounded sample (Dong, Indyk, Razenshteyn and Wagner, 2020).

The sample's k-NN graph is split into balanced partitions with a small edge cut. A small classifier is then trained
to predict which partitions contain a vector's neighbours, which extends the partitioning to the whole space.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from sojourn.llm.ragged import positions_in_runs, run_start_mask

_GRAPH_DEGREE = 10
_MAX_IMBALANCE = 0.1
_SWEEPS = 40
_TRAINING_STEPS = 400
_BATCH_SIZE = 512
_LEARNING_RATE = 2.0
_MOMENTUM = 0.9


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to unit length. Scaling a query does not change its neighbours."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def build_knn_graph(points: np.ndarray, degree: int) -> np.ndarray:
    """Return the indices of the ``degree`` nearest neighbours of each unit vector in ``points``, including itself."""
    blocks = np.array_split(points, -(-len(points) // 128))
    return np.vstack(
        [
            np.argpartition(block @ points.T, -degree, axis=1)[:, -degree:].copy()
            for block in blocks
        ]
    )


def _bisect(points: np.ndarray, n_parts: int) -> np.ndarray:
    """Assign points to equal-sized partitions by recursive bisection along the first principal component."""
    labels = np.zeros(len(points), dtype=np.int64)
    if n_parts > 1:
        centred = points - points.mean(axis=0)
        axis = centred[0]
        for _ in range(16):
            axis = centred.T @ (centred @ axis)
            axis /= np.linalg.norm(axis) or 1
        half = n_parts // 2
        left, right = np.split(
            np.argsort(centred @ axis, kind="stable"), [len(points) * half // n_parts]
        )
        labels[left], labels[right] = _bisect(points[left], half), half + _bisect(
            points[right], n_parts - half
        )
    return labels


def _within_quota(groups: np.ndarray, quotas: np.ndarray) -> np.ndarray:
    """Return a mask of the first ``quotas[group]`` members of each group."""
    order = np.argsort(groups, kind="stable")
    allowed = np.empty(len(groups), dtype=bool)
    allowed[order] = (
        positions_in_runs(run_start_mask(groups[order])) < quotas[groups[order]]
    )
    return allowed


def balanced_partition(
    points: np.ndarray, graph: np.ndarray, n_parts: int, rng: np.random.Generator
) -> np.ndarray:
    """Partition ``graph`` by size-constrained label propagation: nodes adopt their neighbours' most common label."""
    nodes = np.arange(len(graph))
    src = np.repeat(nodes, graph.shape[1])
    dst = graph.ravel()
    src, dst = src[src != dst], dst[src != dst]
    src, dst = np.append(src, dst), np.append(dst, src)
    min_size, max_size = (
        round(len(graph) / n_parts * (1 + sign * _MAX_IMBALANCE)) for sign in (-1, 1)
    )

    labels = _bisect(points, n_parts)
    for _ in range(_SWEEPS):
        votes = np.bincount(
            src * n_parts + labels[dst], minlength=len(graph) * n_parts
        ).reshape(-1, n_parts)
        best_labels = votes.argmax(axis=1)
        sizes = np.bincount(labels, minlength=n_parts)
        gains = votes[nodes, best_labels] - votes[nodes, labels]
        # Move only a random half per iteration, otherwise neighbours would swap labels indefinitely.
        candidates = np.flatnonzero((gains > 0) & (rng.random(len(graph)) < 0.5))
        candidates = candidates[np.argsort(-gains[candidates], kind="stable")]
        candidates = candidates[
            _within_quota(best_labels[candidates], max_size - sizes)
        ]
        candidates = candidates[_within_quota(labels[candidates], sizes - min_size)]
        labels[candidates] = best_labels[candidates]
    return labels


@dataclass(frozen=True)
class Router:
    """A softmax classifier that maps a vector's direction to the cells most likely to contain its neighbours."""

    weights: np.ndarray
    bias: np.ndarray

    @property
    def n_cells(self) -> int:
        return len(self.bias)

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        return l2_normalise(vectors) @ self.weights + self.bias

    def routes(self, vectors: np.ndarray) -> np.ndarray:
        """Return all cell ids for each vector, sorted by descending probability."""
        return np.argsort(-self.logits(vectors), axis=1, kind="stable")

    @classmethod
    def fit(cls, sample: np.ndarray, points_per_cell: int) -> Router:
        """Fit a router with one cell per ``points_per_cell`` distinct normalised vectors in ``sample``."""
        points = np.unique(l2_normalise(sample).astype(np.float32), axis=0)
        rng = np.random.default_rng(0)
        n_cells = max(1, len(points) // points_per_cell)
        graph = build_knn_graph(points, min(_GRAPH_DEGREE + 1, len(points)))
        neighbour_cells = balanced_partition(points, graph, n_cells, rng)[graph]

        centre = points.mean(axis=0)
        scale = np.linalg.norm(points.std(axis=0)) or 1
        inputs = np.column_stack([(points - centre) / scale, np.ones(len(points))])
        weights, velocity = np.zeros((2, inputs.shape[1], n_cells))
        for _ in range(_TRAINING_STEPS):
            batch = rng.integers(len(points), size=_BATCH_SIZE)
            logits = inputs[batch] @ weights
            errors = np.exp(logits - logits.max(axis=1, keepdims=True))
            errors /= errors.sum(axis=1, keepdims=True)
            np.subtract.at(
                errors,
                (np.arange(_BATCH_SIZE)[:, None], neighbour_cells[batch]),
                1 / graph.shape[1],
            )
            velocity = (
                _MOMENTUM * velocity
                - _LEARNING_RATE * inputs[batch].T @ errors / _BATCH_SIZE
            )
            weights += velocity
        return cls(weights[:-1] / scale, weights[-1] - centre @ weights[:-1] / scale)
