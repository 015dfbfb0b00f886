"""The tagger's optimizations must not change its scores. The card number is synthetic."""

from collections import Counter

import numpy as np

from tidemark.llm import pii_features
from tidemark.llm.segment_crf import FEATURE_BITS, SegmentCRF

TOKENS = pii_features.token_texts(
    "Zorblat paid with 4111 1111 1111 1111 today.\nThen more words"
)


def test_token_features_are_cached_across_texts(monkeypatch):
    calls = Counter()
    describe = pii_features._describe
    monkeypatch.setattr(
        pii_features, "_describe", lambda t: calls.update([t]) or describe(t)
    )
    for _ in range(3):
        pii_features.segment_features([*TOKENS, "Quuxley"])
    assert calls["Quuxley"] == max(calls.values()) == 1


def test_rounded_bounds_preserve_all_candidates():
    weights = np.random.default_rng(0).normal(-0.3, 1, (1 << FEATURE_BITS, 1))
    features, allowed = pii_features.segment_features(TOKENS)
    ends, extra_tokens = np.nonzero(allowed & (weights[features, 0].sum(axis=2) > 0))
    candidates = SegmentCRF(weights, np.zeros((2, 2))).candidates(features, allowed)
    assert candidates and [segment[:2] for segment, _ in candidates] == list(
        zip(ends - extra_tokens, ends + 1)
    )
