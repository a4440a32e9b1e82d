"""A skip-chain conditional random field (Sutton and McCallum, 2004), with loopy belief propagation.

Chain edges connect adjacent tokens, and skip edges connect distant mentions of the same word so that evidence
propagates between them. Skip edges create cycles, so messages are passed along all edges in parallel for a fixed
number of iterations. Arrays have shape ``(n_labels, n_tokens)`` and cover a whole batch of texts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_STEPS = 6
_MIN_LOGIT = -30


class Graph(NamedTuple):
    """Token features and edges for a batch of texts. Each token has at most one incoming and one outgoing skip edge."""

    features: list[np.ndarray]
    """One array per template, holding each token's feature id."""
    chained: np.ndarray
    """Whether each token except the last has a chain edge to the next token."""
    skip_from: np.ndarray
    skip_to: np.ndarray
    skip_types: np.ndarray


class Weights(NamedTuple):
    """Log potentials, indexed by (label, feature), (label, next label) and (label, label, skip type) respectively."""

    features: np.ndarray
    chain: np.ndarray
    skips: np.ndarray


class _Messages(NamedTuple):
    """Each token's unary potential and incoming messages from adjacent tokens and its previous and next mentions."""

    own: np.ndarray
    left: np.ndarray
    right: np.ndarray
    earlier: np.ndarray
    later: np.ndarray


def compute_marginals(graph: Graph, weights: Weights) -> np.ndarray:
    """Return the approximate marginal probability of each label for each token."""
    unary, left, right, earlier, later = _propagate_beliefs(graph, weights)
    return _normalise(unary * left * right * earlier * later)


def _normalise(values: np.ndarray) -> np.ndarray:
    values /= values.sum(axis=0)
    return values


def _propagate_beliefs(graph: Graph, weights: Weights) -> _Messages:
    logits = sum(
        weights.features.take(feature_ids, axis=1) for feature_ids in graph.features
    )
    unary = np.exp(np.maximum(logits - logits.max(axis=0), _MIN_LOGIT))
    _, left, right, earlier, later = messages = _Messages(
        unary, *(np.ones_like(unary) for _ in range(4))
    )
    chain_potentials = np.exp(weights.chain)
    skip_potentials = np.exp(weights.skips)[:, :, graph.skip_types]
    chain_breaks = np.flatnonzero(~graph.chained)
    sources = graph.skip_from
    targets = graph.skip_to
    for _ in range(_STEPS):
        with_skips = unary * earlier * later
        left[:, 1:] = _normalise(chain_potentials.T @ (with_skips * left))[:, :-1]
        right[:, :-1] = _normalise(chain_potentials @ (with_skips * right))[:, 1:]
        left[:, chain_breaks + 1] = right[:, chain_breaks] = 1
        with_chain = unary * left * right
        forward = with_chain.take(sources, axis=1) * earlier.take(sources, axis=1)
        backward = with_chain.take(targets, axis=1) * later.take(targets, axis=1)
        earlier[:, targets] = _normalise(
            np.einsum("abe,ae->be", skip_potentials, forward)
        )
        later[:, sources] = _normalise(
            np.einsum("abe,be->ae", skip_potentials, backward)
        )
    return messages


def fit(
    graph: Graph,
    labels: np.ndarray,
    shape: tuple[int, int, int],
    epochs: int = 100,
    learning_rate: float = 0.6,
    l2_penalty: float = 0.3,
) -> Weights:
    """Maximise the L2-regularised log-likelihood of ``labels`` with RMSProp, using beliefs as approximate marginals.

    ``shape`` is ``(n_labels, n_features, n_skip_types)``.
    """
    n_labels, n_features, n_skip_types = shape
    weight_shapes = (
        (n_labels, n_features),
        (n_labels, n_labels),
        (n_labels, n_labels, n_skip_types),
    )
    weights = Weights(
        *(np.zeros(weight_shape, np.float32) for weight_shape in weight_shapes)
    )
    one_hot_labels = np.eye(n_labels, dtype=np.float32)[:, labels]
    observed_counts = _expected_counts(
        graph, weights, _Messages(one_hot_labels, *[np.ones_like(one_hot_labels)] * 4)
    )
    squared_grad_sums = [np.ones_like(param) for param in weights]
    for step_size in np.linspace(learning_rate, 0, epochs, endpoint=False).tolist():
        expected_counts = _expected_counts(
            graph, weights, _propagate_beliefs(graph, weights)
        )
        for param, observed, expected, squared_grad_sum in zip(
            weights, observed_counts, expected_counts, squared_grad_sums
        ):
            gradient = observed - expected - l2_penalty * param
            squared_grad_sum += gradient**2
            param += step_size * gradient / np.sqrt(squared_grad_sum)
            squared_grad_sum *= 0.9
    return weights


def _expected_counts(graph: Graph, weights: Weights, messages: _Messages) -> Weights:
    """Return the expected feature count for each weight under the beliefs implied by ``messages``."""
    unary, left, right, earlier, later = messages
    beliefs = _normalise(unary * left * right * earlier * later)
    feature_ids = np.concatenate(graph.features)
    n_templates = len(graph.features)
    feature_counts = [
        np.bincount(
            feature_ids, np.tile(belief, n_templates), weights.features.shape[1]
        )
        for belief in beliefs
    ]

    def pairwise_beliefs(
        source_beliefs: np.ndarray, potentials: np.ndarray, target_beliefs: np.ndarray
    ) -> np.ndarray:
        joint = source_beliefs[:, None] * potentials * target_beliefs[None]
        return joint / joint.sum(axis=(0, 1))

    chain_sources = np.flatnonzero(graph.chained)
    sources = graph.skip_from
    targets = graph.skip_to
    chain_beliefs = pairwise_beliefs(
        (beliefs / right)[:, chain_sources],
        np.exp(weights.chain)[:, :, None],
        (beliefs / left)[:, chain_sources + 1],
    )
    skip_potentials = np.exp(weights.skips)[:, :, graph.skip_types]
    skip_beliefs = pairwise_beliefs(
        (beliefs / later)[:, sources], skip_potentials, (beliefs / earlier)[:, targets]
    )
    return Weights(
        np.array(feature_counts),
        chain_beliefs.sum(axis=2),
        skip_beliefs @ np.eye(weights.skips.shape[2])[graph.skip_types],
    )
