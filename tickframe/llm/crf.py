"""A skip-chain conditional random field with vectorised loopy belief propagation.

In addition to the edges between adjacent tokens, a skip edge connects each mention of a word to its
lead: the mention in the same text that is least likely to be background under the linear chain
alone. This avoids the quadratic cost of connecting all pairs, while evidence still reaches every
mention in two hops. All skip edges share one potential. Label 0 is the background label.
"""

from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np

from tickframe.llm.tasks import run_starts

MESSAGE_PASSING_ROUNDS = 6
_CHAIN_ONLY_ROUNDS = 2
_FULL_VOTES = 2
_INITIAL_AGREEMENT_WEIGHT = 3
_MOMENTUM = 0.7


@dataclass(frozen=True)
class Graph:
    """A CRF graph over the concatenated tokens of a batch of texts.

    ``features`` has one row per feature template, holding each token's weight index. ``chained``
    marks tokens with an edge to the next token. ``mentions`` are grouped by their ``words`` value.
    ``sparse`` stores sparse features as two rows: token indices and weight indices.
    """

    features: np.ndarray
    chained: np.ndarray
    mentions: np.ndarray
    words: np.ndarray
    sparse: np.ndarray = field(default_factory=lambda: np.zeros((2, 0), np.intp))


class Weights(NamedTuple):
    """Log potentials indexed by (feature, label), (label, next label) and (lead, follower) label."""

    unary: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


class Beliefs:
    """Belief propagation state after ``rounds`` of synchronous, bidirectional message passing.

    Arrays have one row per label. Skip edges run from ``leads`` to ``followers``. With up to three
    mentions of a word this is standard sum-product. Beyond that, follower messages are scaled to a
    total weight of two, so that frequency alone cannot outweigh the lead's context.
    """

    def __init__(
        self, graph: Graph, weights: Weights, rounds: int = MESSAGE_PASSING_ROUNDS
    ) -> None:
        self._chained = graph.chained
        self._breaks = np.flatnonzero(~graph.chained)
        self._chain = np.exp(weights.chain)
        self._skip = np.exp(weights.skip)
        scores = sum(weights.unary.take(row, axis=0) for row in graph.features).T.copy()
        for row, sparse_weights in zip(
            scores, weights.unary.take(graph.sparse[1], axis=0).T
        ):
            row += np.bincount(graph.sparse[0], sparse_weights, len(row))
        self._evidence = np.exp(np.maximum(scores - scores.max(axis=0), -40))
        # Product of the unary evidence and all incoming skip-edge messages.
        self._local = self._evidence.copy()
        self._forward = np.ones_like(scores)
        self._backward = np.ones_like(scores)

        for _ in range(_CHAIN_ONLY_ROUNDS):
            self._pass_along_chain()
        self.leads, self.followers = self._skip_edges(graph)
        self._upward = np.ones((len(scores), len(self.leads)), scores.dtype)
        for _ in range(rounds - _CHAIN_ONLY_ROUNDS):
            self._pass_along_skips()
            self._pass_along_chain()
        self.marginals = _normalize_messages(
            self._local * self._forward * self._backward
        )

    def expected_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the expected label-pair counts for the chain edges and the skip edges."""

        def expected_counts(
            potential: np.ndarray, left: np.ndarray, right: np.ndarray
        ) -> np.ndarray:
            normalizers = (left * (potential @ right)).sum(axis=0)
            return potential * ((left / normalizers) @ right.T)

        chained = self._chained
        return (
            expected_counts(
                self._chain, self._from_left[:, chained], self._from_right[:, chained]
            ),
            expected_counts(self._skip, self._from_lead, self._from_follower),
        )

    def _skip_edges(self, graph: Graph) -> tuple[np.ndarray, np.ndarray]:
        background_probs = _normalize_messages(
            self._with_chain(self._evidence, graph.mentions)
        )[0]
        order = np.lexsort((background_probs, graph.words))
        tokens = graph.mentions[order]
        group_starts = run_starts(graph.words[order])
        leads = np.repeat(
            tokens[group_starts], np.diff(group_starts, append=len(tokens))
        )
        return leads[tokens != leads], tokens[tokens != leads]

    def _pass_along_chain(self) -> None:
        self._from_left = (self._local * self._forward)[:, :-1]
        self._from_right = (self._local * self._backward)[:, 1:]
        self._forward[:, 1:] = _normalize_messages(self._chain.T @ self._from_left)
        self._backward[:, :-1] = _normalize_messages(self._chain @ self._from_right)
        self._forward[:, self._breaks + 1] = self._backward[:, self._breaks] = 1

    def _pass_along_skips(self) -> None:
        leads, lead_index, degree = np.unique(
            self.leads, return_inverse=True, return_counts=True
        )
        self._from_follower = self._with_chain(self._evidence, self.followers)
        self._from_lead = self._with_chain(self._local, self.leads) / self._upward
        downward = _normalize_messages(self._skip.T @ self._from_lead)
        edge_weights = np.minimum(_FULL_VOTES / degree[lead_index], 1)
        log_messages = (
            np.log(_normalize_messages(self._skip @ self._from_follower)) * edge_weights
        )
        self._upward = np.exp(log_messages, dtype=downward.dtype)
        pooled = np.exp(
            [np.bincount(lead_index, row, len(leads)) for row in log_messages]
        )
        self._local[:, self.followers] = (
            self._evidence.take(self.followers, axis=1) * downward
        )
        self._local[:, leads] = self._evidence.take(leads, axis=1) * pooled

    def _with_chain(self, values: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Multiply the ``values`` of the given tokens by their forward and backward messages."""
        token_values, forward, backward = (
            array.take(tokens, axis=1)
            for array in (values, self._forward, self._backward)
        )
        return token_values * forward * backward


def train(
    graph: Graph,
    labels: np.ndarray,
    feature_count: int,
    label_count: int,
    steps: int = 60,
    learning_rate: float = 0.25,
    l2_penalty: float = 0.3,
) -> Weights:
    """Maximise the L2-regularised likelihood using RMSProp with momentum and approximate marginals.

    The learning rate decays linearly to zero to keep the weights from oscillating near the optimum.
    """
    # Most features never occur, so reindex to the active ones for training.
    active_features = np.union1d(graph.features, graph.sparse[1])
    sparse = np.array([graph.sparse[0], active_features.searchsorted(graph.sparse[1])])
    graph = replace(
        graph, features=active_features.searchsorted(graph.features), sparse=sparse
    )
    sizes = (len(active_features), label_count, label_count)
    weights = Weights(*[np.zeros((size, label_count), np.float32) for size in sizes])
    # Initialise mentions of a word to agree, or uninformative contexts would be learnt as cues first.
    np.fill_diagonal(weights.skip[1:, 1:], _INITIAL_AGREEMENT_WEIGHT)
    one_hot = np.eye(label_count, dtype=np.float32)[:, labels]
    observed_chain = (
        one_hot[:, :-1][:, graph.chained] @ one_hot[:, 1:][:, graph.chained].T
    )
    token_indices = np.append(
        np.tile(np.arange(len(labels)), len(graph.features)), graph.sparse[0]
    )
    feature_indices = np.append(graph.features, graph.sparse[1])
    second_moments = [np.ones_like(param) for param in weights]
    velocities = [np.zeros_like(param) for param in weights]
    for step_size in np.linspace(learning_rate, 0, steps, endpoint=False):
        beliefs = Beliefs(graph, weights)
        errors = (one_hot - beliefs.marginals).take(token_indices, axis=1)
        unary = np.array(
            [
                np.bincount(feature_indices, error, len(active_features))
                for error in errors
            ]
        ).T
        expected_chain, expected_skip = beliefs.expected_pairs()
        observed_skip = one_hot[:, beliefs.leads] @ one_hot[:, beliefs.followers].T
        grads = (unary, observed_chain - expected_chain, observed_skip - expected_skip)
        for param, grad, second_moment, velocity in zip(
            weights, grads, second_moments, velocities
        ):
            grad = grad - l2_penalty * param
            second_moment += grad**2 - second_moment / 10
            velocity += (
                grad / np.sqrt(second_moment + 1e-3) - (1 - _MOMENTUM) * velocity
            )
            param += step_size * velocity
    unary = np.zeros((feature_count, label_count), np.float32)
    unary[active_features] = weights.unary
    return weights._replace(unary=unary)


def _normalize_messages(messages: np.ndarray) -> np.ndarray:
    messages *= 1 / messages.sum(axis=0)
    return messages
