"""Tokenization and segment feature extraction for PII detection."""

import re
import struct
from collections.abc import Iterator, Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

from tidemark.llm.segment_crf import FEATURE_BITS
from tidemark.llm.sequences import FIRST_BASE, RollingHash

MAX_ENTITY_TOKENS = 10
# Entities cannot span this token.
BREAK = "\n"

# Training uses the tokens around each cue match. MATCH_ALL_CUES matches the entire text.
DEFAULT_CUES = re.compile(
    r"""[0-9@]+                                    # numbers and mail addresses
      | [\[(]at[\])]                               # disguised mail addresses
      | (?:Mrs?|Ms|Dr|Prof)\.                      # a title
      | [A-ZÀ-Þ][a-zß-ÿ]{1,30}\ [A-ZÀ-Þ][a-zß-ÿ]   # two capitalized words""",
    re.VERBOSE,
)
MATCH_ALL_CUES = re.compile(".+", re.DOTALL)

_TOKEN = re.compile(r"\w++(?:[-.@%+/:']\w++)*+|[^\w\s]|\n")
_REST_OF_WORD = re.compile(r"\S*")
_CONTEXT_CHARS = 40
_LOWER_CASE_SHAPE = xxh3_64_intdigest(b"a")
_LUHN_DOUBLED = np.array([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
_CARD_DIGITS = 14
_MAX_DIGITS = 24
# One hash seed per feature template.
_SEEDS = np.array(
    [[xxh3_64_intdigest(bytes([feature_id]))] for feature_id in range(15)], np.uint64
)
_MULTIPLIER, _STIR_SHIFT, _SLOT_SHIFT = (
    np.array(value, np.uint64) for value in (FIRST_BASE, 29, 64 - FEATURE_BITS)
)
_TOKEN_FEATURES_FORMAT = "6Q"
_TOKEN_CACHE_SIZE = 1 << 17
_MAX_CACHED_TOKEN_CHARS = 40


def tokenize(text: str) -> list[re.Match]:
    """Return a regex match for each token in the text."""
    return list(_TOKEN.finditer(text))


def token_texts(text: str) -> list[str]:
    """Return token strings without offsets, which is faster than :func:`tokenize`."""
    return _TOKEN.findall(text)


def regions(text: str, cues: re.Pattern = DEFAULT_CUES) -> Iterator[list[re.Match]]:
    """Yield the tokens in the context window around each cue, merging overlapping windows."""
    start = end = 0
    for cue in cues.finditer(text):
        if cue.start() - _CONTEXT_CHARS > end:
            if end:
                yield list(_TOKEN.finditer(text, start, end))
            start = max(text.rfind(" ", end, cue.start() - _CONTEXT_CHARS), end)
        if (context_end := min(cue.end() + _CONTEXT_CHARS, len(text))) > end:
            end = _REST_OF_WORD.match(text, context_end).end()
    if end:
        yield list(_TOKEN.finditer(text, start, end))


def _character_class(c: str) -> str:
    return "9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c


def _extract_digits(text: str) -> bytes:
    return re.sub("[^0-9]+", "", text).encode()


def _describe(token: str) -> bytes:
    """Return a token's packed features, including its fine and coarse shapes (Aa99 and Aa9)."""
    if token.isalpha() and token.islower():
        word_hash = xxh3_64_intdigest(token.encode())
        return struct.pack(
            _TOKEN_FEATURES_FORMAT,
            word_hash,
            _LOWER_CASE_SHAPE,
            _LOWER_CASE_SHAPE,
            1,
            0,
            0,
        )
    fine_shape = re.sub(r"([Aa])\1+", r"\1", "".join(map(_character_class, token)))
    forms = token.lower(), fine_shape, re.sub("9+", "9", fine_shape)
    hashes = (xxh3_64_intdigest(form.encode()) for form in forms)
    return struct.pack(
        _TOKEN_FEATURES_FORMAT,
        *hashes,
        "a" in fine_shape.lower(),
        token == BREAK,
        len(_extract_digits(token)),
    )


class _TokenFeatureCache(dict):
    """Bounded cache for :func:`_describe`. Unlike ``lru_cache``, it can be pickled with a job."""

    def __missing__(self, token: str) -> bytes:
        if len(self) >= _TOKEN_CACHE_SIZE:
            self.clear()
        features = _describe(token)
        if len(token) <= _MAX_CACHED_TOKEN_CHARS:
            self[token] = features
        return features


_TOKEN_FEATURE_CACHE = _TokenFeatureCache()


def _running(values: Sequence[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


def _mix_bits(hashes: np.ndarray) -> np.ndarray:
    return hashes ^ (hashes >> _STIR_SHIFT)


def _combine_hashes(hashes: np.ndarray, parts: Sequence[np.ndarray]) -> np.ndarray:
    for part in parts:
        hashes = (_mix_bits(hashes) ^ part) * _MULTIPLIER
    return hashes


def _hash_to_feature_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> _SLOT_SHIFT).view(np.int64)


def _digit_feature_indices() -> tuple[np.ndarray, np.ndarray]:
    """Precompute exact and coarse feature indices by digit count, letter flag and Luhn validity."""
    n_digits, *flags = np.indices((_MAX_DIGITS + 1, 2, 2), np.uint64).reshape(3, -1)
    exact = (n_digits, *flags)
    coarse = (n_digits >= _CARD_DIGITS, *flags)
    return _hash_to_feature_indices(
        _combine_hashes(_SEEDS[4], exact)
    ), _hash_to_feature_indices(_combine_hashes(_SEEDS[5], coarse))


_DIGIT_FEATURE_INDICES = _digit_feature_indices()


def _passes_luhn(digits: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return whether each ``digits[start:end]`` slice passes the Luhn check."""
    digit_values = np.frombuffer(digits, np.uint8) - ord("0")
    index_parity = np.arange(len(digit_values)) % 2
    doubled = _LUHN_DOUBLED[digit_values]
    prefix_sums = np.array(
        [
            _running(np.where(index_parity == parity, doubled, digit_values))
            for parity in (0, 1)
        ]
    )
    return (prefix_sums[ends % 2, ends] - prefix_sums[ends % 2, starts]) % 10 == 0


def segment_features(tokens: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed segment features and a mask of valid segments, in the CRF's input layout."""
    packed = b"".join(
        map(_TOKEN_FEATURE_CACHE.__getitem__, (BREAK, BREAK, *tokens, BREAK))
    )
    token_features = np.frombuffer(packed, np.uint64).reshape(len(tokens) + 3, -1)
    word, fine_shape, coarse_shape, has_letter, is_break, digit_counts = (
        token_features.T.copy()
    )
    # Keep tokens on the last axis until the final transpose; NumPy is slow on short inner loops.
    last_idx = np.arange(2, len(tokens) + 2)
    first_idx = np.maximum(last_idx - np.arange(MAX_ENTITY_TOKENS)[:, None], 1)

    def sum_per_segment(values: np.ndarray) -> np.ndarray:
        prefix_sums = values.cumsum()
        return (prefix_sums[2:-1] - (prefix_sums - values)[first_idx]).view(np.int64)

    n_digits = np.minimum(sum_per_segment(digit_counts), _MAX_DIGITS)
    is_card_candidate = n_digits >= _CARD_DIGITS
    passes_luhn = np.zeros(first_idx.shape, np.int64)
    if is_card_candidate.any():
        digit_offsets = _running(digit_counts)
        candidate_last_idx = last_idx[is_card_candidate.nonzero()[1]]
        starts = digit_offsets[first_idx[is_card_candidate]]
        ends = digit_offsets[candidate_last_idx + 1]
        passes_luhn[is_card_candidate] = _passes_luhn(
            _extract_digits("".join(tokens)), starts, ends
        )
    digit_key = (
        (n_digits << 2)
        + (np.minimum(sum_per_segment(has_letter), 1) << 1)
        + passes_luhn
    )
    segment_fine_shape, segment_coarse_shape = (
        RollingHash(shapes).between(first_idx, last_idx + 1)
        for shapes in (fine_shape, coarse_shape)
    )
    prev_idx = np.arange(-1, len(word) - 1)
    prev_coarse_shape = coarse_shape[prev_idx]
    prev_word = word[prev_idx]
    prev2_word = word[prev_idx - 1]

    # Features that depend only on the segment start are hashed once per token, not per segment.
    def hash_start_feature(feature_id: int, *parts: np.ndarray) -> np.ndarray:
        return _hash_to_feature_indices(_combine_hashes(_SEEDS[feature_id], parts))[
            first_idx
        ]

    def hash_crossed_feature(
        feature_id: int, parts: Sequence[np.ndarray], other: np.ndarray
    ) -> np.ndarray:
        return _hash_to_feature_indices(
            (_mix_bits(_combine_hashes(_SEEDS[feature_id], parts))[first_idx] ^ other)
            * _MULTIPLIER
        )

    def hash_segment_feature(feature_id: int, *parts: np.ndarray) -> np.ndarray:
        return _hash_to_feature_indices(_combine_hashes(_SEEDS[feature_id], parts))

    features = np.empty((len(_SEEDS), *first_idx.shape), np.int32)
    features[0] = hash_segment_feature(0)
    features[1] = hash_segment_feature(1, segment_fine_shape)
    features[2] = hash_segment_feature(2, segment_coarse_shape)
    features[3] = hash_segment_feature(
        3, segment_fine_shape, passes_luhn.view(np.uint64)
    )
    features[4], features[5] = (
        indices[digit_key] for indices in _DIGIT_FEATURE_INDICES
    )
    features[6] = hash_segment_feature(
        6, segment_coarse_shape, n_digits.view(np.uint64)
    )
    features[7] = hash_crossed_feature(7, [coarse_shape], coarse_shape[2:-1])
    features[8] = hash_crossed_feature(8, [coarse_shape], word[2:-1])
    features[9] = hash_start_feature(9, prev_coarse_shape, coarse_shape)
    features[10] = hash_segment_feature(10, coarse_shape[2:-1], coarse_shape[3:])
    features[11] = hash_start_feature(11, prev_word, coarse_shape)
    features[12] = hash_crossed_feature(12, [prev_word], segment_coarse_shape)
    features[13] = hash_start_feature(13, prev2_word, prev_word, coarse_shape)
    features[14] = hash_crossed_feature(
        14, [prev2_word, prev_word], segment_coarse_shape
    )
    return features.T, (sum_per_segment(is_break) == 0).T
