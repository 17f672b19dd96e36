"""Reference implementations of graph metrics, for graphs that fit in memory."""

from collections import Counter
from collections.abc import Hashable, Mapping, Sequence

import numpy as np

Weights = Mapping[tuple[Hashable, Hashable], float]


def exact_page_rank(
    nodes: Sequence[Hashable], weights: Weights, damping: float = 0.85
) -> dict[Hashable, float]:
    node_index = {node: i for i, node in enumerate(nodes)}
    n_nodes = len(nodes)
    transitions = np.zeros((n_nodes, n_nodes))
    for (src, dst), weight in weights.items():
        transitions[node_index[src], node_index[dst]] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(n_nodes) - damping * transitions.T,
        np.full(n_nodes, (1 - damping) / n_nodes),
    )
    return dict(zip(nodes, scores, strict=True))


def modularity(weights: Weights, labels: Mapping[Hashable, Hashable]) -> float:
    total_weight = sum(weights.values())
    internal_weight = 0
    community_degrees = Counter()
    for (src, dst), weight in weights.items():
        internal_weight += weight * (labels[src] == labels[dst])
        community_degrees[labels[src]] += weight
        community_degrees[labels[dst]] += weight
    return internal_weight / total_weight - sum(
        (degree / (2 * total_weight)) ** 2 for degree in community_degrees.values()
    )
