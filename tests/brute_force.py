"""Brute-force reference implementations of computations that cannot be expressed in SQL."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

import numpy as np


def pagerank_scores(
    nodes: Sequence[int], edges: Mapping[tuple[int, int], int], damping: float = 0.85
) -> np.ndarray:
    """Solve for the PageRank fixed point using the dense transition matrix."""
    index = {node: position for position, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in edges.items():
        weights[index[source], index[target]] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return np.linalg.solve(np.eye(len(nodes)) - damping * transitions.T, teleport)


def clipped(values: Sequence[int]) -> list[int]:
    """Apply sigma clipping: drop values more than three standard deviations from the mean until convergence."""
    mean = Fraction(sum(values), len(values))
    variance = Fraction(sum(value * value for value in values), len(values)) - mean**2
    inliers = [value for value in values if (value - mean) ** 2 <= 9 * variance]
    return inliers if len(inliers) == len(values) else clipped(inliers)
