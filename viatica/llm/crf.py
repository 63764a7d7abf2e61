"""A binary linear-chain conditional random field (based on Lafferty, McCallum and Pereira, 2001).

An item's feature weights sum to its emission score for label 1. Each pair of consecutive labels
adds a transition score, which depends on the type of boundary (joint) between the two items.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from viatica.llm.arrays import TimeMajorLayout, lengths_to_offsets

# An item's feature names, and the type of its boundary with the previous item.
Item = tuple[tuple[str, ...], int]

_STEP_SIZE, _MOMENTUM, _MEMORY = 0.2, 0.9, 0.99


@dataclass(frozen=True)
class LinearChainCRF:
    """CRF parameters: feature ``weights`` and ``transitions[boundary type, previous label, current label]``."""

    weights: dict[str, float]
    transitions: np.ndarray

    def decode(self, sequences: Sequence[Sequence[Item]]) -> list[np.ndarray]:
        """Return the most likely labels for each sequence using Viterbi decoding. Unknown features are ignored."""
        score = cache(
            lambda features: sum(self.weights.get(name, 0.0) for name in features)
        )
        batch = _SequenceBatch(sequences)
        path_scores = np.array(
            [(0.0, score(features)) for features, _ in batch.items]
        ).reshape(-1, 2)
        backpointers = np.zeros(path_scores.shape, int)
        for prev, curr in batch.steps():
            candidates = (
                path_scores[prev, :, None] + self.transitions[batch.joints[curr]]
            )
            backpointers[curr] = candidates.argmax(axis=1)
            path_scores[curr] += candidates.max(axis=1)
        labels = path_scores.argmax(axis=1)
        for prev, curr in batch.steps(backwards=True):
            labels[prev] = np.where(
                labels[curr], backpointers[curr, 1], backpointers[curr, 0]
            )
        return np.split(batch.in_given_order(labels).astype(bool), batch.edges[1:-1])


def fit_crf(
    sequences: Sequence[Sequence[Item]],
    labels: Sequence[Sequence[bool]],
    joint_kinds: int,
    l2_penalty: float = 1.0,
    iterations: int = 120,
) -> LinearChainCRF:
    """Fit a CRF with Adam, maximizing the L2-regularized conditional log-likelihood of ``labels``."""
    batch = _SequenceBatch(sequences)
    targets = np.array([label for sequence in labels for label in sequence], int)[
        batch.order
    ]
    # Many items share a feature set, so deduplicate the sets and score each one once.
    feature_sets, item_set_ids = _factorize(features for features, _ in batch.items)
    names, feature_ids = _factorize(
        name for features in feature_sets for name in features
    )
    set_ids = np.repeat(np.arange(len(feature_sets)), list(map(len, feature_sets)))
    observed_pairs = np.zeros((joint_kinds, 2, 2))
    for prev, curr in batch.steps():
        np.add.at(observed_pairs, (batch.joints[curr], targets[prev], targets[curr]), 1)

    params, first_moment, second_moment = np.zeros(
        (3, len(names) + observed_pairs.size)
    )
    weights = params[: len(names)]
    transitions = params[len(names) :].reshape(observed_pairs.shape)
    for step in range(1, iterations + 1):
        scores = np.bincount(set_ids, weights[feature_ids], len(feature_sets))
        marginals, expected_pairs = _forward_backward(
            batch, scores[item_set_ids], transitions
        )
        residuals = np.bincount(item_set_ids, targets - marginals)
        gradient = np.append(
            np.bincount(feature_ids, residuals[set_ids], len(names)),
            observed_pairs - expected_pairs,
        )
        gradient -= l2_penalty * params
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _MEMORY) * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - _MOMENTUM**step)
            / np.sqrt(second_moment / (1 - _MEMORY**step) + 1e-12)
        )
        params += _STEP_SIZE * direction
    return LinearChainCRF(dict(zip(names, weights.tolist())), transitions)


class _SequenceBatch(TimeMajorLayout):
    """The items of multiple sequences, in time-major order."""

    def __init__(self, sequences: Sequence[Sequence[Item]]) -> None:
        self.edges = lengths_to_offsets([len(sequence) for sequence in sequences])
        super().__init__(self.edges)
        flat_items = [item for sequence in sequences for item in sequence]
        self.items = [flat_items[index] for index in self.order.tolist()]
        self.joints = np.array([boundary_type for _, boundary_type in self.items], int)


def _factorize(values: Iterable[Hashable]) -> tuple[list, np.ndarray]:
    """Return the distinct values and each input value's index among them."""
    code_by_value: dict[Hashable, int] = {}
    codes = np.fromiter(
        (code_by_value.setdefault(value, len(code_by_value)) for value in values), int
    )
    return list(code_by_value), codes


def _forward_backward(
    batch: _SequenceBatch, scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's marginal probability of label 1, and the expected label pair counts."""
    emissions = np.column_stack([np.zeros_like(scores), scores])
    forward = emissions.copy()
    backward = np.zeros_like(emissions)
    expected_pairs = np.zeros_like(transitions)
    for prev, curr in batch.steps():
        pair_scores = forward[prev, :, None] + transitions[batch.joints[curr]]
        forward[curr] += np.logaddexp(pair_scores[:, 0], pair_scores[:, 1])
    for prev, curr in batch.steps(backwards=True):
        pair_scores = (
            transitions[batch.joints[curr]]
            + (emissions[curr] + backward[curr])[:, None, :]
        )
        backward[prev] = np.logaddexp(pair_scores[:, :, 0], pair_scores[:, :, 1])
        log_z = np.logaddexp(*(forward[prev] + backward[prev]).T)
        np.add.at(
            expected_pairs,
            batch.joints[curr],
            np.exp(forward[prev, :, None] + pair_scores - log_z[:, None, None]),
        )
    negative_scores, positive_scores = (forward + backward).T
    return (
        np.exp(positive_scores - np.logaddexp(negative_scores, positive_scores)),
        expected_pairs,
    )
