"""Quality rules based on repetition within a document."""

import operator
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.rows import make_row_udf, utf8_bytes, with_fields
from tidemark.llm.sequences import RollingHash, coverage_mask, word_hashes

SYMBOLS = b"#*$%&|<>"
# Maximum fraction of a text's characters in duplicate n-grams, keyed by n (Rae et al. 2021).
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}

_SHORT_WINDOW = 3
_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_lines bigint, n_dup_lines bigint, "
    "dup_line_chars bigint, n_repeat_words bigint, dup_ngram_chars map<int, bigint>"
)


@dataclass(frozen=True)
class RepetitionRules:
    """The minimum word count and maximum repetition ratios a document must meet to pass."""

    min_words: int = 50
    max_repeat_word_percent: int = 50
    max_dup_line_chars: float = 0.2
    max_dup_ngram_chars: Mapping[int, float] = field(default_factory=NGRAM_LIMITS.copy)


def _find_duplicate_positions(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of duplicated values, with and without their first occurrences."""
    sorted_hashes = np.sort(hashes)
    duplicates = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicates):
        return np.empty(0, int), np.empty(0, int)
    positions = np.flatnonzero(
        duplicates.take(duplicates.searchsorted(hashes), mode="clip") == hashes
    )
    return positions, np.delete(
        positions, np.unique(hashes[positions], return_index=True)[1]
    )


def _to_single_byte_chars(text: bytes) -> bytes:
    """Re-encode UTF-8 text as one byte per code point, replacing non-Latin-1 characters."""
    return text.decode(errors="replace").encode("latin-1", "replace")


def _compute_line_metrics(text: bytes) -> tuple[int, int, int]:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    seen, dup_chars = set(), 0
    for line in lines:
        if line in seen:
            dup_chars += sum(map(len, _to_single_byte_chars(line).split()))
        seen.add(line)
    return len(lines), len(lines) - len(seen), dup_chars


def _compute_metrics(lengths: list[int], text: bytes) -> tuple:
    words = text.split()
    single_byte_words = words if text.isascii() else _to_single_byte_chars(text).split()
    word_lengths = np.fromiter(map(len, single_byte_words), np.int64, len(words))
    rolling_hash = RollingHash(word_hashes(words))
    dup_positions, _ = _find_duplicate_positions(rolling_hash.every(_SHORT_WINDOW))
    n_repeat_words = int(coverage_mask(dup_positions, _SHORT_WINDOW, len(words)).sum())
    dup_ngram_chars = dict.fromkeys(lengths, 0)
    for n in lengths:
        _, repeat_positions = _find_duplicate_positions(rolling_hash.every(n))
        if not len(repeat_positions):
            break
        dup_ngram_chars[n] = int(
            word_lengths[coverage_mask(repeat_positions, n, len(words))].sum()
        )
    n_symbols = len(text) - len(text.translate(None, SYMBOLS))
    counts = (
        len(words),
        int(word_lengths.sum()),
        n_symbols,
        *_compute_line_metrics(text),
        n_repeat_words,
    )
    return *counts, list(dup_ngram_chars.items())


def _failure_conditions(rules: RepetitionRules) -> dict[str, Column]:
    word_chars = F.col("word_chars")
    return {
        "too_short": F.col("n_words") < rules.min_words,
        "repeat_words": (
            100 * F.col("n_repeat_words")
            > rules.max_repeat_word_percent * F.col("n_words")
        ),
        "dup_line_chars": F.col("dup_line_chars")
        > rules.max_dup_line_chars * word_chars,
    } | {
        f"dup_{n}gram_chars": F.col("dup_ngram_chars")[n] > threshold * word_chars
        for n, threshold in sorted(rules.max_dup_ngram_chars.items())
    }


def judge_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Compute full-text repetition metrics and evaluate ``rules`` in one scan with no shuffle.

    Adds the following columns. Character counts are in code points and exclude word separators.

    - ``n_words``, ``word_chars`` and ``n_symbols``, the count of characters from ``SYMBOLS``;
    - ``n_lines``, the non-blank line count, and ``n_dup_lines`` and ``dup_line_chars`` for lines
      that duplicate an earlier line;
    - ``n_repeat_words``, the words covered by duplicate trigrams, including first occurrences;
    - ``dup_ngram_chars``, the characters in duplicate n-grams per n, excluding first occurrences;
    - ``failed_rules``, ``base_failed`` (too short, or too many repeated words) and ``kept``.

    Null and empty texts have all-zero metrics and fail as too short. A ratio equal to its threshold
    passes. Rows are processed independently, so ids may be null or duplicated.
    Empty input returns no rows. Input columns are preserved unless an output has the same name.
    """
    metrics_udf = make_row_udf(
        partial(_compute_metrics, sorted(rules.max_dup_ngram_chars)), _METRICS_SCHEMA
    )
    failures = _failure_conditions(rules)
    failed_rules = F.array(
        *(F.when(condition, name) for name, condition in failures.items())
    )
    result_cols = {
        "failed_rules": F.array_compact(failed_rules),
        "base_failed": failures["too_short"] | failures["repeat_words"],
        "kept": ~reduce(operator.or_, failures.values()),
    }
    return with_fields(docs, metrics_udf(utf8_bytes())).withColumns(result_cols)
