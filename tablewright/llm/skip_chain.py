"""A skip-chain conditional random field, with loopy belief propagation for inference.

In addition to the edges between adjacent tokens, skip edges connect distant mentions of the same
word, so evidence from an unambiguous mention propagates to ambiguous ones. See Sutton and McCallum,
"Collective Segmentation and Labeling of Distant Entities in Information Extraction" (2004).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Fixed so that a document's labels don't depend on the other documents in its batch.
MESSAGE_PASSING_ITERATIONS = 10


@dataclass(frozen=True)
class Graph:
    """Nodes with one feature index per template, and ``(source, target)`` edges grouped by type.

    Edges point from the earlier token to the later one. Within an edge type, each node has at most
    one outgoing and one incoming edge.
    """

    features: np.ndarray
    edges: Sequence[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class SkipChainCRF:
    """Log potentials: ``unary[label, feature]``, ``pairwise[type, source label, target label]``."""

    unary: np.ndarray
    pairwise: np.ndarray

    def marginals(self, graph: Graph) -> tuple[np.ndarray, np.ndarray]:
        """Return marginals by label and node, and expected label-pair counts by edge type."""
        scores = sum(
            self.unary.take(feature_ids, axis=1) for feature_ids in graph.features
        )
        potentials = np.exp(self.pairwise)
        # Log-space messages from each edge to its source and target nodes.
        messages = [np.zeros((2, len(scores), len(src))) for src, _ in graph.edges]
        beliefs = scores
        pair_counts = np.zeros_like(potentials)
        for _ in range(MESSAGE_PASSING_ITERATIONS):
            for edge_type, (endpoints, potential) in enumerate(
                zip(graph.edges, potentials)
            ):
                previous = messages[edge_type]
                src, dst = (
                    _softmax(beliefs.take(e, 1) - msg)
                    for e, msg in zip(endpoints, previous)
                )
                backward = potential @ dst
                forward = potential.T @ src
                messages[edge_type] = np.log([backward, forward])
                for nodes, delta in zip(endpoints, messages[edge_type] - previous):
                    beliefs[:, nodes] += delta
                normalizer = (src * backward).sum(axis=0)
                pair_counts[edge_type] = potential * ((src / normalizer) @ dst.T)
        return _softmax(beliefs), pair_counts


def fit_crf(
    graph: Graph,
    labels: np.ndarray,
    label_count: int,
    feature_count: int,
    steps: int = 80,
    l2_penalty: float = 0.05,
) -> SkipChainCRF:
    """Maximise the L2-regularised log-likelihood of ``labels`` using Adam and loopy BP marginals.

    Only the off-diagonal pairwise weights (label disagreement) are learned. If agreement on a label
    were rewarded, any word repeated often enough would be assigned that label.
    """
    one_hot = np.eye(label_count)[:, labels]
    true_pairs = np.array(
        [one_hot[:, src] @ one_hot[:, dst].T for src, dst in graph.edges]
    )
    model = SkipChainCRF(
        np.zeros((label_count, feature_count)), np.zeros_like(true_pairs)
    )
    optimizers = _Adam(model.unary), _Adam(model.pairwise)
    feature_ids = graph.features.ravel()
    off_diagonal = 1 - np.eye(label_count)
    for step in range(steps):
        node_marginals, expected_pairs = model.marginals(graph)
        residuals = np.tile(one_hot - node_marginals, len(graph.features))
        unary_grad = np.array(
            [np.bincount(feature_ids, row, feature_count) for row in residuals]
        )
        for optimizer, grad in zip(
            optimizers, (unary_grad, (true_pairs - expected_pairs) * off_diagonal)
        ):
            optimizer.step(
                grad - l2_penalty * optimizer.weights, rate=0.5 * (1 - step / steps)
            )
    return model


class _Adam:
    """Adam optimiser for in-place gradient ascent, without bias correction."""

    DECAYS = 0.7, 0.9

    def __init__(self, weights: np.ndarray) -> None:
        self.weights = weights
        self._mean = 0.0
        self._square = 0.0

    def step(self, gradient: np.ndarray, rate: float) -> None:
        beta1, beta2 = self.DECAYS
        self._mean = beta1 * self._mean + (1 - beta1) * gradient
        self._square = beta2 * self._square + (1 - beta2) * gradient**2
        self.weights += rate * self._mean / (np.sqrt(self._square) + 1e-8)


def _softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(scores - scores.max(axis=0))
    return weights / weights.sum(axis=0)
