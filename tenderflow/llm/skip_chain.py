"""A skip-chain conditional random field (CRF) with edges between adjacent and repeated tokens.

Skip edges between distant repeats create cycles, so marginals are computed with loopy belief
propagation (Sutton and McCallum, 2004). All documents in a chunk share one graph, with no edges
between documents, and messages are updated together until convergence. Arrays are indexed by label
on their first axis.
"""

import warnings
from dataclasses import dataclass

import numpy as np

from tenderflow.llm.fitting import minimize

TOLERANCE = 1e-7

# Messages can oscillate around a cycle, so updates are damped by half after this many sweeps.
_UNDAMPED_SWEEPS = 12
# Evidence propagates across any graph within one sweep per edge. Allow this many sweeps on top.
_MAX_EXTRA_SWEEPS = 10_000


@dataclass(frozen=True)
class TokenGraph:
    """Hashed ``features`` (templates x tokens), fixed log potentials, and edges (2 x n) by type."""

    features: np.ndarray
    prior: np.ndarray
    edges: tuple[np.ndarray, ...]


@dataclass(frozen=True)
class SkipChainCrf:
    """Log potentials: ``weights`` by label and feature, and symmetric ``pairs`` by edge type."""

    weights: np.ndarray
    pairs: np.ndarray

    def unary(self, graph: TokenGraph) -> np.ndarray:
        return graph.prior + sum(
            self.weights.take(buckets, axis=1) for buckets in graph.features
        )

    def marginals(
        self, graph: TokenGraph, evidence: np.ndarray | float = 0.0
    ) -> np.ndarray:
        """Return per-token label probabilities, adding ``evidence`` to the unary log potentials."""
        beliefs, _ = propagate_beliefs(
            self.unary(graph) + evidence, graph.edges, self.pairs
        )
        return _normalize(beliefs)[0]


def propagate_beliefs(
    unary: np.ndarray, edges: tuple[np.ndarray, ...], pairwise: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Run sum-product and return the log beliefs and the cavity beliefs at each edge's endpoints.

    A cavity belief excludes the message from that edge. An edge is skipped while no message to its
    endpoints changes by more than ``TOLERANCE``, so a slowly converging text does not affect the
    others. Convergence is not guaranteed on graphs with cycles; a warning is issued if it fails.
    """
    beliefs = unary.copy()
    is_active = np.ones(unary.shape[1], bool)
    incoming = [np.zeros((len(unary), *ends.shape)) for ends in edges]
    for sweep in range(sum(ends.shape[1] for ends in edges) + _MAX_EXTRA_SWEEPS):
        active_edges = [
            np.flatnonzero(is_active[left] | is_active[right]) for left, right in edges
        ]
        is_active[:] = False
        for all_ends, active, factor, messages in zip(
            edges, active_edges, np.exp(pairwise), incoming
        ):
            ends, previous = all_ends.take(active, axis=1), messages.take(
                active, axis=2
            )
            cavity, _ = _normalize(beliefs.take(ends, axis=1) - previous)
            deltas = np.log(np.tensordot(factor, cavity, axes=1))[:, ::-1] - previous
            is_active[ends[np.abs(deltas).max(axis=0) > TOLERANCE]] = True
            if sweep >= _UNDAMPED_SWEEPS:
                deltas /= 2
            messages[:, :, active] = previous + deltas
            for label_beliefs, delta in zip(beliefs, deltas):
                np.add.at(label_beliefs, ends.ravel(), delta.ravel())
        if not is_active.any():
            break
    else:
        warnings.warn(
            f"The beliefs of {is_active.sum()} tokens did not settle", RuntimeWarning
        )
    return beliefs, [
        beliefs.take(ends, axis=1) - msgs for ends, msgs in zip(edges, incoming)
    ]


def fit_crf(
    initial: SkipChainCrf, graph: TokenGraph, labels: np.ndarray, l2: float
) -> SkipChainCrf:
    """Maximize the Bethe likelihood of ``labels`` under a Gaussian prior centred on ``initial``.

    The weights of label 0 and the same-label pairwise potentials are frozen as baselines.
    Parameters of labels with no training examples are also frozen, since the model could only learn
    that those labels never occur. Pairwise potentials are clipped so that no edge favours
    disagreement, because messages do not converge around a cycle of such edges.
    """
    is_seen = np.bincount(labels, minlength=len(initial.weights)) > 0
    free_pairs = np.outer(is_seen, is_seen) & ~np.eye(len(is_seen), dtype=bool)
    free_labels = np.flatnonzero(is_seen[1:]) + 1
    used_buckets, features = np.unique(graph.features.ravel(), return_inverse=True)
    graph = TokenGraph(features.reshape(graph.features.shape), graph.prior, graph.edges)

    def build_crf(params: np.ndarray) -> SkipChainCrf:
        pair_deltas, weight_deltas = np.split(params, [initial.pairs.size])
        weights = initial.weights.take(used_buckets, axis=1)
        weights[free_labels] += weight_deltas.reshape(
            len(free_labels), len(used_buckets)
        )
        return SkipChainCrf(
            weights,
            np.minimum(initial.pairs + pair_deltas.reshape(initial.pairs.shape), 0),
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, unary_grad, pair_grad = bethe_loss(build_crf(params), graph, labels)
        weight_grad = [
            np.bincount(
                features,
                np.tile(unary_grad[label], len(graph.features)),
                len(used_buckets),
            )
            for label in free_labels
        ]
        in_bounds = initial.pairs.ravel() + params[: initial.pairs.size] <= 0
        gradient = np.concatenate(
            [(pair_grad * free_pairs).ravel() * in_bounds, *weight_grad]
        )
        return loss + l2 / 2 * (params @ params), gradient + l2 * params

    initial_params = np.zeros(initial.pairs.size + len(free_labels) * len(used_buckets))
    fitted = build_crf(
        minimize(objective, initial_params, max_steps=40, tolerance=1e-3)
    )
    weights = initial.weights.copy()
    weights[:, used_buckets] = fitted.weights
    return SkipChainCrf(weights, fitted.pairs)


def bethe_loss(
    crf: SkipChainCrf, graph: TokenGraph, labels: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood (exact on trees) and its unary and pairwise gradients."""
    unary = crf.unary(graph)
    token_indices = np.arange(len(labels))
    beliefs, cavities = propagate_beliefs(unary, graph.edges, crf.pairs)
    unary_grad, node_log_norms = _normalize(beliefs)
    loss = node_log_norms.sum() - unary[labels, token_indices].sum()
    unary_grad[labels, token_indices] -= 1

    pair_grad = np.zeros_like(crf.pairs)
    for log_factor, grad, ends, cavity in zip(
        crf.pairs, pair_grad, graph.edges, cavities
    ):
        probs, cavity_log_norms = _normalize(cavity)
        left, right = probs[:, 0], probs[:, 1]
        edge_norms = (left * (np.exp(log_factor) @ right)).sum(axis=0)
        loss += (
            np.log(edge_norms).sum()
            + cavity_log_norms.sum()
            - node_log_norms[ends].sum()
        )
        loss -= log_factor[tuple(labels[ends])].sum()
        grad += np.exp(log_factor) * ((left / edge_norms) @ right.T)
        np.subtract.at(grad, tuple(labels[ends]), 1)
    return loss, unary_grad, (pair_grad + pair_grad.transpose(0, 2, 1)) / 2


def _normalize(log_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax over labels and its log normalizers (log-sum-exp)."""
    log_max = log_values.max(axis=0)
    values = np.exp(log_values - log_max)
    totals = values.sum(axis=0)
    return values / totals, log_max + np.log(totals)
