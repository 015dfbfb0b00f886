"""NumPy encodings of text as word or character sequences, and rolling hashes over them."""

import unicodedata
from functools import cache

import numpy as np
from xxhash import xxh3_64_intdigest

# Two unrelated odd multipliers, for two independent 64-bit hashes of the same window.
FIRST_BASE = 0x9E3779B97F4A7C15
SECOND_BASE = 0xD6E8FEB86659FD93

SPACE = ord(" ")


class RollingHash:
    """A polynomial rolling hash modulo 2**64 that hashes any window in constant time."""

    def __init__(self, symbols: np.ndarray, base: int = FIRST_BASE):
        powers = np.full(len(symbols), base, np.uint64).cumprod()
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * powers, out=self._sums[1:])
        inverse_bases = np.full(len(symbols), pow(base, -1, 1 << 64), np.uint64)
        inverse_bases[:1] = 1
        self._rewind = inverse_bases.cumprod()

    def at(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """Hash the windows of size ``length`` that begin at ``starts``."""
        return self.between(starts, starts + length)

    def between(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Hash the windows from ``starts`` (inclusive) to ``stops`` (exclusive)."""
        return (self._sums[stops] - self._sums[starts]) * self._rewind[starts]

    def every(self, length: int) -> np.ndarray:
        """Hash all sliding windows of size ``length``, in order."""
        sums = self._sums[length:] - self._sums[:-length]
        return sums * self._rewind[: len(sums)]


def word_hashes(words: list[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def coverage_mask(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Mark which of ``n`` positions are covered by the windows of size ``length`` at ``starts``."""
    deltas = np.zeros(n + 1, np.int32)
    deltas[starts] += 1
    deltas[starts + length] -= 1
    return deltas[:n].cumsum() > 0


@cache
def folding_table(categories: str) -> np.ndarray:
    """Build a table that lowercases these major Unicode categories and maps the rest to spaces."""
    characters = map(chr, range(1 << 16))
    folded = (
        c.lower()[0] if unicodedata.category(c)[0] in categories else " "
        for c in characters
    )
    return np.fromiter(map(ord, folded), np.uint16)


def code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def normalize_chars(text: str, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Map characters through ``table``, strip leading spaces and collapse repeated spaces.

    Returns the code points and their original offsets. Characters outside the table are unchanged.
    """
    codes = code_points(text)
    folded = np.where(codes < len(table), table.take(codes, mode="clip"), codes)
    keep_mask = folded != SPACE
    keep_mask[1:] = keep_mask[1:] | keep_mask[:-1]
    offsets = np.flatnonzero(keep_mask)
    return folded[offsets], offsets
