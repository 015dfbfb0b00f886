"""Naive reference implementations of the corpus operators."""

import hashlib
import re
from collections import Counter

import numpy as np
from xxhash import xxh64_intdigest


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def deduplicate_substrings(texts, window):
    tokenized = [split_words(text) for text in texts]
    starts = [range(len(ws) - window + 1) for ws in tokenized]
    counts = Counter(
        tuple(ws[i : i + window])
        for ws, offsets in zip(tokenized, starts)
        for i in offsets
    )
    deduplicated = []
    for ws, offsets in zip(tokenized, starts):
        duplicate_starts = [i for i in offsets if counts[tuple(ws[i : i + window])] > 1]
        drop_indices = {i + j for i in duplicate_starts for j in range(window)}
        deduplicated.append(
            [word for i, word in enumerate(ws) if i not in drop_indices]
        )
    return deduplicated


def deduplicate_lines(texts):
    def key(line):
        return lower_ascii(line.strip(" \t\n\v\f\r"))

    owners = {}
    for doc_id in sorted(texts):
        for line in texts[doc_id].split("\n"):
            owners.setdefault(key(line), doc_id)
    return [
        "\n".join(
            x for x in texts[i].split("\n") if len(key(x)) < 10 or owners[key(x)] == i
        )
        for i in sorted(texts)
    ]


def simhash(text):
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(s.encode(), seed=42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def components(ids, fingerprints, max_distance=3):
    hashes, labels = np.array(fingerprints, np.uint64), {}
    for root in np.argsort(ids):
        stack = [] if root in labels else [root]
        labels.setdefault(root, ids[root])
        while stack:
            neighbours = np.flatnonzero(
                np.bitwise_count(hashes ^ hashes[stack.pop()]) <= max_distance
            )
            stack += [i for i in neighbours if i not in labels]
            labels |= dict.fromkeys(neighbours, ids[root])
    return [labels[i] for i in range(len(ids))]


def min_substring_edit_distance(pattern, text):
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``."""
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def _extract_digits(match):
    return [int(c) for c in match[0] if c.isdigit()]


def _is_card_number(match):
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        lambda match: len(match[2]) >= 6,
    ),
    ("access", "AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    ("hex", "[0-9a-f]+", lambda match: len(match[0]) >= 24),
]
PII_PATTERNS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    ("card", r"[0-9]([\x20-]?[0-9])+", _is_card_number),
    (
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
]


def pattern_spans(text, patterns):
    spans = [
        (kind, *match.span())
        for kind, regex, is_valid in patterns
        for match in re.finditer(regex, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def span_report(text, patterns):
    spans = pattern_spans(text, patterns)
    serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
    counts = [sum(span[0] == kind for span in spans) for kind, *_ in patterns]
    return *counts, hashlib.sha256(serialized.encode()).hexdigest()
