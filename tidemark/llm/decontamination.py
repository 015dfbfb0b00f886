"""Detect benchmark passages in documents using approximate string matching.

By the q-gram lemma, a passage of m characters shares at least m + 1 - q(k + 1) q-grams with any
text within k edits of it, and they lie on k + 1 adjacent diagonals. Shared q-grams are therefore
counted in overlapping diagonal bands (Rasmussen, Stoye and Myers 2006). In each band that meets
this threshold, a window slides over every offset of the item, and the windows that also meet the
threshold for shorter q-grams are aligned. Neither filter produces false negatives.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import itemgetter

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.rows import make_row_udf, row_key, unique_column_name, utf8_bytes
from tidemark.llm.sequences import (
    RollingHash,
    code_points,
    normalize_chars,
    folding_table,
)
from tidemark.workspace import write_table

LEAKS_SCHEMA = "array<struct<item_id: bigint, start: int, end: int, edits: int>>"
_RANKED_LEAKS_SCHEMA = (
    "array<struct<item_id: bigint, start: int, end: int, rank: int, edits: int>>"
)

# Letters, marks and numbers are compared; all other characters are treated as separators.
_COMPARED_UNICODE_CATEGORIES = "LMN"
# Per-task batch sizes for characters, q-gram hits, bands and windows.
_CHARS_AT_ONCE = 1 << 18
_HITS_AT_ONCE = 1 << 20
_BAND_BATCH_SIZE = 256
_WINDOW_BATCH_SIZE = 1024
# Number of passage start offsets covered by each indexed section of an item.
_SECTION_OFFSETS = 320
# A single long shared word can pass the q-gram threshold, but not the threshold for this shorter q.
_SHORT_Q = 4


@dataclass(frozen=True)
class MatchRule:
    """Matching criteria for leaks. Comparison ignores case, punctuation and spacing.

    A passage is any substring of an item with ``quote_chars`` to ``passage_chars`` characters.
    A document leaks the item if it has a substring within ``error_rate`` edits per character of a
    passage. A shorter item is treated as a single passage, and items below ``min_chars`` are
    ignored as too short to indicate copying. ``q`` affects speed and caps the edit budget at one
    less than the number of non-overlapping q-grams in the passage.
    """

    passage_chars: int = 80
    error_rate: float = 0.1
    q: int = 7
    min_chars: int = 20
    quote_chars: int = 50

    def __post_init__(self):
        if (
            not 1 <= self.q <= self.min_chars <= self.passage_chars
            or self.error_rate < 0
        ):
            raise ValueError(
                "Need 1 <= q <= min_chars <= passage_chars and error_rate >= 0"
            )

    def budget(self, length: int) -> int:
        """Return the maximum edit distance allowed for a passage of ``length`` characters."""
        return min(int(length * self.error_rate), length // self.q - 1)

    def lengths(self) -> range:
        """Return a long item's passage lengths, bounded by ``min_chars`` and ``passage_chars``."""
        min_length = min(max(self.quote_chars, self.min_chars), self.passage_chars)
        return range(min_length, self.passage_chars + 1)

    def sections(self, normalized: str) -> list[str]:
        """Split normalized item text into overlapping sections so each passage fits within one."""
        if len(normalized) < self.min_chars:
            return []
        starts = range(
            0, max(len(normalized) - self.passage_chars, 0) + 1, _SECTION_OFFSETS
        )
        return [
            normalized[i : i + _SECTION_OFFSETS + self.passage_chars - 1]
            for i in starts
        ]


def _merge_overlapping_matches(matches: Iterable[Sequence]) -> list[list]:
    """Merge overlapping (item, start, end, rank, edits) matches per item, keeping the best rank."""
    leaks, last_by_item = [], {}
    for item_id, start, end, *score in sorted(matches, key=itemgetter(1)):
        if (leak := last_by_item.get(item_id)) and start <= leak[2]:
            leak[2:] = max(leak[2], end), *min(leak[3:], score)
        else:
            last_by_item[item_id] = [item_id, start, end, *score]
            leaks.append(last_by_item[item_id])
    return leaks


def _extract_windows(chars: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a row of ``length`` characters per start offset, zero-padded where out of bounds."""
    positions = starts[:, None] + np.arange(length)
    return chars.take(positions, mode="clip") * (
        (positions >= 0) & (positions < len(chars))
    )


class PassageIndex:
    """An inverted index of hashed q-grams for one block of benchmark item sections."""

    def __init__(
        self, sections: Sequence[tuple[int, str]], rule: MatchRule, table: np.ndarray
    ):
        self.item_ids, texts = zip(*sections)
        self.q = rule.q
        self.width = rule.passage_chars
        self.table = table
        self.lengths = np.array([len(text) for text in texts])
        self.starts = self.lengths.cumsum() - self.lengths
        self.chars = code_points("".join(texts))
        self.budgets = np.array(
            [rule.budget(length) for length in range(self.width + 1)]
        )
        # Any matching passage has a matching prefix of the shortest length with the same budget.
        _, breakpoints = np.unique(self.budgets[rule.lengths()], return_index=True)
        self.windows = np.minimum(
            rule.lengths().start + breakpoints, self.lengths[:, None]
        )
        self.needed = (
            self.windows + 1 - rule.q * (self.budgets[self.windows] + 1)
        ).min(axis=1)
        self.step = max(int(self.budgets.max()), 1)

        hashes = RollingHash(self.chars).every(rule.q)
        section = np.repeat(np.arange(len(texts)), self.lengths)[: len(hashes)]
        offset = np.arange(len(hashes)) - self.starts[section]
        in_bounds = offset + rule.q <= self.lengths[section]
        bits = min(len(hashes).bit_length() + 4, 24)
        self.shift = np.uint64(64 - bits)
        slots = (hashes[in_bounds] >> self.shift).view(np.int64)
        # Adding a text position to a posting gives section * stride + origin + diagonal.
        self.stride = self.step << 32
        self.origin = self.step * (int(self.lengths.max()) // self.step + 2)
        self.postings = (section * self.stride + self.origin - offset)[in_bounds][
            np.argsort(slots)
        ]
        self.bounds = np.zeros((1 << bits) + 1, np.int32)
        np.add.at(self.bounds, slots + 1, np.int32(1))
        np.cumsum(self.bounds, dtype=np.int32, out=self.bounds)

    def _bands(self, chars: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (sections, lowest diagonals) for bands that meet the hit threshold.

        Each band spans ``2 * step`` diagonals.
        """
        slots = (RollingHash(chars).every(self.q) >> self.shift).view(np.int64)
        slot_starts = self.bounds[slots]
        slot_sizes = self.bounds[1:][slots] - slot_starts
        chunk_size = max(_HITS_AT_ONCE // int(slot_sizes.max(initial=1)), self.width)
        for start in range(0, len(slots), chunk_size):
            stop = start + chunk_size + self.width + self.step
            positions = start + np.flatnonzero(slot_sizes[start:stop] > 0)
            n = slot_sizes[positions]
            indices = np.repeat(slot_starts[positions] - n.cumsum() + n, n) + np.arange(
                n.sum()
            )
            hits = self.postings[indices] + np.repeat(positions, n)
            bins, counts = np.unique(hits // self.step, return_counts=True)
            counts[:-1] += counts[1:] * (bins[1:] - bins[:-1] == 1)
            band_starts = bins[counts >= self.needed[bins >> 32]] * self.step
            for i in range(0, len(band_starts), _BAND_BATCH_SIZE):
                sections, diagonals = np.divmod(
                    band_starts[i : i + _BAND_BATCH_SIZE], self.stride
                )
                yield sections, diagonals - self.origin

    def _slide(
        self, chars: np.ndarray, sections: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Return candidate windows for alignment as rows of (section, offset, text start).

        An alignment deviates at most ``step`` diagonals from its hits, so each band is padded by
        that much on both sides. An edit affects at most q of a window's q-grams; all others must
        occur in the band.
        """
        q = min(self.q, _SHORT_Q)
        lengths = self.lengths[sections]
        starts = diagonals - self.step
        max_len = lengths.max()
        text_windows = sliding_window_view(
            _extract_windows(chars, starts, max_len + 4 * self.step - 1), max_len, 1
        )
        matches = (
            text_windows
            == _extract_windows(self.chars, self.starts[sections], max_len)[:, None]
        )
        for _ in range(q - 1):
            matches = matches[:, :, 1:] & matches[:, :, :-1]
        cum_misses = np.zeros((len(sections), max_len + 1), np.int32)
        np.cumsum(~matches.any(axis=1), axis=1, out=cum_misses[:, 1 : max_len + 2 - q])
        window_sizes = self.windows[sections].T[:, :, None]
        offsets = np.arange(max_len + 1 - window_sizes.min())
        flat_starts = np.arange(0, cum_misses.size, max_len + 1)[:, None] + offsets
        misses = (
            cum_misses.take(flat_starts + (window_sizes + 1 - q), mode="clip")
            - cum_misses[:, : len(offsets)]
        )
        is_candidate = (misses <= q * self.budgets[window_sizes]) & (
            offsets <= lengths[:, None] - window_sizes
        )
        bands, offsets = np.nonzero(is_candidate.any(axis=0))
        return np.column_stack([sections[bands], offsets, starts[bands] + offsets])

    def _align(self, chars: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Find each window's best passage within the edit budget using banded alignment.

        Returns rows of (section, start, end, rank, edits). Each dynamic programming cell stores
        edits * band_width + the alignment's starting diagonal, minus the cost of reaching the
        cell's own diagonal by insertions. This reduces insertions to a running minimum.
        """
        (sections, offsets, starts), band_width = windows.T, 4 * self.step
        diagonals = np.arange(band_width, dtype=np.int32)[:, None]
        text_windows = _extract_windows(
            chars, starts, band_width + self.width - 1
        ).T.copy()
        passages = _extract_windows(
            self.chars, self.starts[sections] + offsets, self.width
        ).T.copy()
        min_lengths = self.windows[sections, 0]
        max_lengths = np.minimum(self.lengths[sections] - offsets, self.width)
        best = np.full((4, len(windows)), no_match := 2 * self.width)
        prev_row = diagonals - diagonals * band_width
        for length, expected in enumerate(passages[: max_lengths.max()], 1):
            row = (
                text_windows[length - 1 : length - 1 + band_width] != expected
            ) * np.int32(band_width) + prev_row
            np.minimum(row[:-1], prev_row[1:] + 2 * band_width, out=row[:-1])
            for shift in (1 << bit for bit in range(self.step.bit_length())):
                row[shift:] = np.minimum(row[shift:], row[:-shift])
            prev_row = row
            if length >= min_lengths.min():
                cost, end_diag = np.divmod(
                    (row * band_width + diagonals * (band_width * band_width + 1)).min(
                        axis=0
                    ),
                    band_width,
                )
                edits, start_diag = np.divmod(cost, band_width)
                candidate = np.array(
                    [
                        starts + start_diag,
                        starts + end_diag + length,
                        2 * edits - length,
                        edits,
                    ]
                )
                is_better = (
                    (min_lengths <= length)
                    & (length <= max_lengths)
                    & (candidate[2] < best[2])
                )
                np.copyto(
                    best, candidate, where=is_better & (edits <= self.budgets[length])
                )
        best[:2] = best[:2].clip(0, len(chars))
        return np.column_stack([sections, *best])[best[2] != no_match]

    def _windows(self, chars: np.ndarray) -> Iterator[np.ndarray]:
        for start in range(0, len(chars), _CHARS_AT_ONCE):
            chunk = chars[start : start + _CHARS_AT_ONCE + self.width + self.step]
            for sections, diagonals in self._bands(chunk):
                windows = self._slide(chars, sections, start + diagonals)
                for i in range(0, len(windows), _WINDOW_BATCH_SIZE):
                    yield windows[i : i + _WINDOW_BATCH_SIZE]

    def ranked_search(self, text: bytes) -> list[tuple]:
        """Return the leaks in a text, each with the rank and edit distance of its best passage.

        A passage's rank is ``2 * edits - length``; lower is better.
        """
        chars, offsets = normalize_chars(text.decode(errors="replace"), self.table)
        leaks = []
        for windows in self._windows(chars):
            sections, starts, ends, *scores = self._align(chars, windows).T
            columns = np.array(
                [offsets[starts], offsets[ends - 1] + 1, *scores]
            ).tolist()
            leaks += _merge_overlapping_matches(
                zip((self.item_ids[section] for section in sections), *columns)
            )
        return list(map(tuple, _merge_overlapping_matches(leaks)))

    def search(self, text: bytes) -> list[tuple]:
        """Return the leaks in a text as (item_id, start, end, edits) tuples.

        Overlapping matches of an item are merged, keeping the edit distance of the best-ranked one.
        """
        return [(*span, edits) for *span, _, edits in self.ranked_search(text)]


def _split_into_sections(
    benchmark: DataFrame, rule: MatchRule, table: np.ndarray
) -> DataFrame:
    def split_item(text: bytes) -> list[str]:
        chars, _ = normalize_chars(text.decode(errors="replace"), table)
        return rule.sections(chars.tobytes().decode("utf-32-le").rstrip(" "))

    items = benchmark.select(
        "item_id",
        make_row_udf(split_item, "array<string>")(utf8_bytes()).alias("sections"),
    )
    return items.select("item_id", F.explode("sections").alias("section")).distinct()


def _materialize_leaks(docs: DataFrame, leaks: Column) -> DataFrame:
    """Materialize one row per distinct leak, with the document's key in ``row``."""
    doc_leaks = docs.select(row_key().alias("row"), leaks.alias("leaks"))
    return write_table(doc_leaks.select("row", F.inline("leaks")).distinct())


def _merge_leaks(matches: DataFrame) -> DataFrame:
    """Merge overlapping matches of each item and collect them into ``leaks`` per ``row``."""
    window = Window.partitionBy("row", "item_id").orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = matches.withColumn("opens", F.col("start") > prev_max_end)
    runs = flagged.withColumn("run", F.count_if("opens").over(window))
    edits = F.min(F.struct("rank", "edits"))["edits"]
    leak = F.struct("item_id", F.min("start"), F.max("end"), edits)
    merged = runs.groupBy("row", "item_id", "run").agg(leak.alias("leak"))
    return merged.groupBy("row").agg(
        F.collect_list("leak").cast(LEAKS_SCHEMA).alias("leaks")
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_passages: int = 40_000,
) -> DataFrame:
    """Add a ``leaks`` column of spans matching items in ``benchmark`` (``item_id``, ``text``).

    Items are broadcast in blocks roughly the size of ``block_passages`` passages, so a benchmark
    of any size fits in memory. A single block needs one scan and no shuffle. With multiple blocks,
    each scan materializes only its matches, which are then merged and joined to the corpus. The
    result is the same either way.

    Rows are processed independently, regardless of id, and long texts are not truncated. Null and
    empty texts have no leaks. Null, empty and duplicate items are ignored; an item without an id
    is reported with a null id. An empty benchmark yields empty ``leaks`` arrays, and an empty
    corpus yields no rows. Other columns pass through; an existing ``leaks`` column is replaced.
    """
    table = folding_table(_COMPARED_UNICODE_CATEGORIES)
    sections = write_table(_split_into_sections(benchmark, rule, table))
    n_chars = sections.agg(F.sum(F.length("section"))).first()[0] or 1
    n_blocks = math.ceil(n_chars / (block_passages * rule.passage_chars))

    def search_block(block: int, method: Callable, return_type: str) -> Column:
        block_sections = sections.filter(
            F.pmod(F.xxhash64("item_id", "section"), F.lit(n_blocks)) == block
        )
        if not (rows := block_sections.collect()):
            return F.array().cast(return_type)
        return make_row_udf(
            partial(method, PassageIndex(rows, rule, table)), return_type
        )(utf8_bytes())

    if n_blocks == 1:
        return docs.withColumn(
            "leaks", F.sort_array(search_block(0, PassageIndex.search, LEAKS_SCHEMA))
        )
    ranked_leaks = (
        search_block(n, PassageIndex.ranked_search, _RANKED_LEAKS_SCHEMA)
        for n in range(n_blocks)
    )
    matches = reduce(
        DataFrame.union, (_materialize_leaks(docs, leaks) for leaks in ranked_leaks)
    )
    key_col = unique_column_name(docs, "key")
    leaks_col = unique_column_name(docs, "leaks")
    merged = write_table(_merge_leaks(matches)).toDF(key_col, leaks_col)
    joined = docs.withColumn(key_col, row_key()).join(merged, key_col, "left")
    empty_leaks = F.array().cast(LEAKS_SCHEMA)
    return joined.withColumn(
        "leaks", F.sort_array(F.coalesce(leaks_col, empty_leaks))
    ).drop(key_col, leaks_col)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return the documents with no :func:`find_leaks` matches, without the ``leaks`` column."""
    return find_leaks(docs, benchmark, rule).filter(F.size("leaks") == 0).drop("leaks")
