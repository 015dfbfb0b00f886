"""Substring deduplication: remove long word sequences that occur more than once in a corpus.

A difference cover modulo a period is a set of residues whose differences give all residues. Any two
positions can therefore be moved onto cover positions by a common shift of less than one period
(Burkhardt and Kärkkäinen 2003). Two identical windows thus contain an identical, shorter anchor at
cover positions in both texts. Only these anchors, about one per four words, are compared across
the corpus, and only duplicate anchors are extended to the full windows that contain them.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.rows import (
    explode_rows,
    make_row_udf,
    minimal_row_key,
    unique_column_name,
    utf8_bytes,
    with_fields,
)
from tidemark.llm.sequences import (
    FIRST_BASE,
    SECOND_BASE,
    RollingHash,
    coverage_mask,
    word_hashes,
)
from tidemark.workspace import write_table

# Perfect difference sets, keyed by period. These are the sparsest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

_RESULT_SCHEMA = (
    "n_words bigint, n_removed bigint, kept_text string, "
    "removed_words array<struct<start: int, end: int>>"
)


class _WindowDeduplicator:
    """Per-document deduplication steps. A unique anchor or window occurs once in the corpus."""

    def __init__(self, length: int):
        self.length = length
        # Use the largest period that keeps anchors at least 2/5 of a window so they stay selective.
        self.period = max(p for p in DIFFERENCE_COVERS if p == 1 or 5 * p <= 3 * length)

    def _anchor_mask(self, n_words: int) -> np.ndarray:
        mask = np.zeros(
            n_words - self.length + self.period if n_words >= self.length else 0, bool
        )
        for residue in DIFFERENCE_COVERS[self.period]:
            mask[residue :: self.period] = True
        return mask

    def _window_mask(self, n_words: int, unique_anchors: np.ndarray) -> np.ndarray:
        """Return a mask of the windows that contain a duplicate anchor."""
        is_duplicate = self._anchor_mask(n_words)
        is_duplicate[unique_anchors] = False
        prefix_sums = np.concatenate([[0], is_duplicate.cumsum()])
        return prefix_sums[self.period :] > prefix_sums[: -self.period]

    def anchors(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and hash of each anchor."""
        words = word_hashes(text.split())
        starts = np.flatnonzero(self._anchor_mask(len(words)))
        return starts, RollingHash(words).at(
            starts, self.length - self.period + 1
        ).view(np.int64)

    def extend(self, text: bytes, unique_anchors: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start position and both hashes of each window with a duplicate anchor."""
        words = text.split()
        starts = np.flatnonzero(self._window_mask(len(words), unique_anchors))
        if not len(starts):
            return starts, starts, starts
        symbols = word_hashes(words)
        hashers = (RollingHash(symbols, base) for base in (FIRST_BASE, SECOND_BASE))
        return starts, *(
            hasher.at(starts, self.length).view(np.int64) for hasher in hashers
        )

    def cut(
        self, text: bytes, unique_anchors: np.ndarray, unique_windows: np.ndarray
    ) -> tuple:
        """Remove duplicate windows and return the fields of ``_RESULT_SCHEMA``.

        ``kept_text`` is None if nothing is removed, to avoid sending unchanged text back to Spark.
        """
        data = np.frombuffer(b" " + text, np.uint8)
        non_space = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        offsets = np.append(np.flatnonzero(non_space[1:] & ~non_space[:-1]), len(text))
        n_words = len(offsets) - 1
        is_duplicate = self._window_mask(n_words, unique_anchors)
        is_duplicate[unique_windows] = False
        if not is_duplicate.any():
            return n_words, 0, None, []
        removed = coverage_mask(np.flatnonzero(is_duplicate), self.length, n_words)
        boundaries = np.flatnonzero(np.diff(removed, prepend=False, append=False))
        splits = [0, *offsets[boundaries].tolist(), len(text)]
        kept_bytes = b"".join(
            text[start:end] for start, end in zip(splits[::2], splits[1::2])
        )
        removed_ranges = list(zip(boundaries[::2].tolist(), boundaries[1::2].tolist()))
        return (
            n_words,
            int(removed.sum()),
            kept_bytes.decode(errors="replace"),
            removed_ranges,
        )


def _unique_hash_starts(hashed: DataFrame, key: str, output_col: str) -> DataFrame:
    """Collect, per document, the start positions of hashes that occur only once in the corpus.

    Selecting unique hashes instead of duplicates avoids a join on the hash, because the aggregate
    already holds the single location. It also limits skew: partial aggregation reduces even a
    passage found in a third of all documents to one row per hash in each task.
    """
    hash_cols = [column for column in hashed.columns if column not in (key, "start")]
    # Flatten the key, since aggregating a struct would force a sort-based aggregation.
    key_cols = hashed.schema[key].dataType.names
    location_aggs = (F.min(column).alias(column) for column in (*key_cols, "start"))
    flat = hashed.select(*hash_cols, f"{key}.*", "start")
    unique = (
        flat.groupBy(*hash_cols)
        .agg(F.count("*").alias("n"), *location_aggs)
        .filter(F.col("n") == 1)
    )
    starts = (
        unique.repartition(*key_cols)
        .groupBy(*key_cols)
        .agg(F.collect_list("start").alias(output_col))
    )
    return write_table(starts.select(F.struct(*key_cols).alias(key), output_col))


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in ``docs``.

    All occurrences are removed, including repeats within a document. Duplicates are detected on the
    original input by comparing 128-bit window hashes. Adds ``n_words``, ``n_removed``,
    ``removed_words`` (word index ranges) and ``kept_text``, which preserves the original whitespace
    of the remaining words.

    Null texts stay null and have zero words; texts shorter than a window are unchanged. Duplicate
    rows count as repeated occurrences. Ids may be null or duplicated, and texts may be any length.
    Empty input returns no rows. Other columns are preserved unless an output column has the same
    name.
    """
    if window < 1:
        raise ValueError("A window holds at least one word")
    deduplicator = _WindowDeduplicator(window)
    key, anchors_col, windows_col = (
        unique_column_name(docs, prefix) for prefix in ("key", "anchors", "windows")
    )
    keyed = docs.withColumn(key, minimal_row_key(docs))

    hashed = explode_rows(
        keyed,
        F.col(key),
        deduplicator.anchors,
        [utf8_bytes()],
        "start int, hash bigint",
    )
    keyed = keyed.join(_unique_hash_starts(hashed, key, anchors_col), key, "left")
    inputs = [utf8_bytes(), F.col(anchors_col)]
    schema = "start int, high bigint, low bigint"
    hashed = explode_rows(keyed, F.col(key), deduplicator.extend, inputs, schema)
    keyed = keyed.join(_unique_hash_starts(hashed, key, windows_col), key, "left")

    result = with_fields(
        keyed,
        make_row_udf(deduplicator.cut, _RESULT_SCHEMA)(*inputs, F.col(windows_col)),
    )
    kept_text = F.coalesce("kept_text", "text")
    return result.withColumn("kept_text", kept_text).drop(key, anchors_col, windows_col)
