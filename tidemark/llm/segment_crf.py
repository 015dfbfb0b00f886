"""A semi-Markov conditional random field (Sarawagi and Cohen 2004).

The model labels whole token segments, so a feature can span an entire entity. Features are hashed
ids in an array indexed by ``[end, offset, feature]``, for the segment from token ``end - offset``
to token ``end`` inclusive. The mask ``allowed[end, offset]`` marks the valid segments. Label 0 is a
single token outside any entity; it scores zero, as do transitions to and from it.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

FEATURE_BITS = 18

_IMPOSSIBLE_SCORE = -1e4
_ROUNDING = 1e-3
_UNITS = 126
_BATCH_SIZE = 32

# An entity's start token (inclusive), stop token (exclusive) and label.
Segment = tuple[int, int, int]


class Example(NamedTuple):
    """A token sequence and its ground-truth entities."""

    features: np.ndarray
    allowed: np.ndarray
    entities: Sequence[Segment]


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute labelled segment marginals and expected transition counts with forward-backward.

    Inputs are indexed as ``scores[sequence, end, offset, label]`` and ``transitions[label, next]``.
    """
    n, length, max_width, n_labels = scores.shape
    alpha_start, alpha_end = np.zeros((2, n, length + 1, n_labels))
    starts_by_end = [
        np.arange(end, max(end - max_width, -1), -1) for end in range(length)
    ]
    for end, starts in enumerate(starts_by_end):
        path_scores = alpha_start[:, starts] + scores[:, end, : len(starts)]
        alpha_end[:, end + 1] = np.logaddexp.reduce(path_scores, axis=1)
        alpha_start[:, end + 1] = np.logaddexp.reduce(
            alpha_end[:, end + 1, :, None] + transitions, axis=1
        )

    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    start_probs = np.zeros_like(alpha_start)
    start_probs[:, length, 0] = 1
    for end, starts in reversed(list(enumerate(starts_by_end))):
        prev_probs = np.exp(
            alpha_end[:, end + 1, :, None] + transitions - alpha_start[:, end + 1, None]
        )
        transition_probs = start_probs[:, end + 1, None] * prev_probs
        transition_counts += transition_probs.sum(axis=0)
        path_scores = (
            alpha_start[:, starts]
            + scores[:, end, : len(starts)]
            - alpha_end[:, end + 1, None]
        )
        marginals[:, end, : len(starts)] = transition_probs.sum(axis=2)[
            :, None
        ] * np.exp(path_scores)
        start_probs[:, starts] += marginals[:, end, : len(starts)]
    return marginals, transition_counts


@dataclass(frozen=True)
class SegmentCRF:
    """A semi-Markov CRF with feature weights ``weights[feature, label - 1]``.

    ``steps`` holds the transition scores between the labels of adjacent entities.
    """

    weights: np.ndarray
    steps: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: Sequence[Example],
        n_kinds: int,
        epochs: int = 6,
        learning_rate: float = 0.3,
    ) -> "SegmentCRF":
        """Maximize the conditional likelihood with AdaGrad on length-bucketed mini-batches."""
        weights = np.zeros((1 << FEATURE_BITS, n_kinds), np.float32)
        model = cls(weights, np.zeros((n_kinds + 1, n_kinds + 1)))
        weight_accum = np.ones_like(weights)
        transition_accum = np.ones((n_kinds, n_kinds))
        rng = np.random.default_rng(0)
        lengths = np.array([len(e.allowed) for e in examples])
        for _ in range(epochs):
            order = np.argsort(lengths * rng.uniform(0.7, 1.3, len(lengths)))
            for batch_start in rng.permutation(range(0, len(order), _BATCH_SIZE)):
                batch = [
                    examples[i] for i in order[batch_start : batch_start + _BATCH_SIZE]
                ]
                active, weight_grad, transition_grad = model._gradient(batch)
                weight_accum[active] += weight_grad**2
                transition_accum += transition_grad**2
                weights[active] += (
                    learning_rate * weight_grad / np.sqrt(weight_accum[active])
                )
                model.steps[1:, 1:] += (
                    learning_rate * transition_grad / np.sqrt(transition_accum)
                )
        return model

    def _scores(self, features: np.ndarray) -> np.ndarray:
        return self.weights.take(features.T, axis=0).sum(axis=0)

    def _gradient(
        self, batch: Sequence[Example]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the active feature ids, their weight gradients and the transition gradients.

        Each gradient is the observed count minus the expected count.
        """
        allowed = np.zeros((len(batch), *max(e.allowed.shape for e in batch)), bool)
        for padded, example in zip(allowed, batch):
            padded[: len(example.allowed)] = example.allowed
        features = np.concatenate(
            [example.features[example.allowed] for example in batch]
        )
        scores = np.full((*allowed.shape, len(self.steps)), _IMPOSSIBLE_SCORE)
        scores[:, :, 0, 0] = 0
        scores[allowed, 1:] = self._scores(features)
        segment_grad, transition_grad = (
            -expected for expected in forward_backward(scores, self.steps)
        )
        for i, example in enumerate(batch):
            label_by_stop = {stop: label for _, stop, label in example.entities}
            for start, stop, label in example.entities:
                segment_grad[i, stop - 1, stop - 1 - start, label] += 1
                transition_grad[label_by_stop.get(start, 0), label] += 1
        errors = segment_grad[allowed, 1:]
        has_error = np.abs(errors).max(axis=1) > 1e-4
        active, inverse = np.unique(features[has_error].ravel(), return_inverse=True)
        feature_errors = errors[has_error].repeat(features.shape[1], axis=0)
        weight_grad = np.column_stack(
            [np.bincount(inverse, e, len(active)) for e in feature_errors.T]
        )
        return active, weight_grad, transition_grad[1:, 1:]

    @cached_property
    def _ceilings(self) -> tuple[np.ndarray, float]:
        """Each feature's maximum weight, quantized to int8 by rounding up, and the scale factor.

        Summing these gives an upper bound on a segment's score. At one byte per feature, the table
        fits in the CPU cache.
        """
        scale = float(np.abs(self.weights).max(initial=1)) / _UNITS
        max_weights = self.weights.max(axis=1, initial=-_UNITS * scale)
        return np.ceil(max_weights / scale).astype(np.int8), scale

    def candidates(
        self, features: np.ndarray, allowed: np.ndarray
    ) -> list[tuple[Segment, float]]:
        """Return scored entities that could outscore label 0 given best-case transitions."""
        weight_bounds, scale = self._ceilings
        bounds = np.zeros(allowed.T.shape, np.int32)
        for feature in features.T:
            bounds += weight_bounds.take(feature)
        viable = allowed & (
            bounds.T >= math.floor(-(2 * self.steps.max() + _ROUNDING) / scale)
        )
        if not viable.any():
            return []
        ends, offsets = np.nonzero(viable)
        scores = self._scores(features[ends, offsets])
        rows, kinds = np.nonzero(scores + 2 * self.steps.max() > 0)
        segments = np.column_stack(
            [ends[rows] - offsets[rows], ends[rows] + 1, kinds + 1]
        )
        return list(zip(map(tuple, segments.tolist()), scores[rows, kinds].tolist()))

    def decode(self, candidates: Iterable[tuple[Segment, float]]) -> list[Segment]:
        """Find the highest-scoring combination of boundaries and labels by Viterbi decoding.

        Only token boundaries where a candidate starts or ends are visited. Each path is a tuple of
        ``(score, last entity, previous path)``.
        """
        by_start, paths_by_stop = {}, {}
        for segment, score in candidates:
            by_start.setdefault(segment[0], []).append((segment, score))
            paths_by_stop.setdefault(segment[1], [])
        best = (0.0, None, None)
        for boundary in sorted(by_start | paths_by_stop):
            adjacent = paths_by_stop.pop(boundary, [])
            for segment, score in by_start.get(boundary, []):
                prefixes = [
                    (path[0] + self.steps[path[1][2], segment[2]], path)
                    for path in adjacent
                ]
                prefix_score, path = max(
                    [(best[0], best), *prefixes], key=lambda prefix: prefix[0]
                )
                paths_by_stop[segment[1]].append((prefix_score + score, segment, path))
            best = max([best, *adjacent], key=lambda path: path[0])
        entities = []
        while best[1]:
            _, segment, best = best
            entities.append(segment)
        return entities[::-1]
