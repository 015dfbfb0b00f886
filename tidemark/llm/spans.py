"""Text span matching, merging and redaction using only built-in Spark functions.

Spans are arrays of ``(kind, start, end)``. Every function runs in near-linear time in the number of
spans, so texts with many matches need no special handling.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.arrays import bind

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"

# Appending to an array copies it, so prefix scans are computed in blocks of this size.
_BLOCK = 128


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a prefix scan of a non-empty integer array with ``combine``, with a leading zero."""

    def accumulate(acc: Column, value: Column) -> Column:
        return F.concat(acc, F.array(combine(F.element_at(acc, -1), value)))

    def scan(items: Column) -> Column:
        def add_block(blocks: Column, start: Column) -> Column:
            carry = F.slice(F.element_at(blocks, -1), -1, 1)
            scanned = F.aggregate(F.slice(items, start, _BLOCK), carry, accumulate)
            return F.concat(blocks, F.array(F.slice(scanned, 2, _BLOCK)))

        block_starts = F.sequence(F.lit(1), F.size(items), F.lit(_BLOCK))
        zero = F.array(F.array(F.lit(0))).cast("array<array<int>>")
        return F.flatten(F.aggregate(block_starts, zero, add_block))

    return bind(values, scan)


def _running_max_end(spans: Column) -> Column:
    """Return an array whose element ``i`` is the maximum end offset before span ``i``."""
    return _running(spans["end"], F.greatest)


@dataclass(frozen=True)
class Pattern:
    """A span matcher for the leftmost non-overlapping Java regex matches that pass ``accept``.

    A rejected match still consumes its characters. ``needs`` is a substring that every match must
    contain; texts without it are skipped.
    """

    kind: str
    regex: str
    accept: Callable[[Column], Column] = F.isnotnull
    needs: str = ""

    def find(self, text: Column) -> Column:
        """Return the spans matching this pattern in a non-null text."""

        def make_span(match: Column, end: Column) -> Column:
            return F.struct(F.lit(self.kind), end - F.length(match), end)

        def locate_matches(matches: Column, accepted: Column) -> Column:
            gaps = F.slice(F.split(text, self.regex), 1, F.size(matches))
            deltas = F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
            spans = bind(
                _running(deltas, operator.add),
                lambda ends: F.transform(
                    matches, lambda match, i: make_span(match, ends[i + 1])
                ),
            )
            accepted_spans = F.filter(spans, lambda _, i: accepted[i]).cast(
                SPANS_SCHEMA
            )
            return F.when(F.array_contains(accepted, True), accepted_spans)

        def validate_and_locate(matches: Column) -> Column:
            accept_mask = F.transform(matches, lambda match: self.accept(match))
            return bind(accept_mask, lambda accepted: locate_matches(matches, accepted))

        result = bind(
            F.regexp_extract_all(text, F.lit(self.regex), 0), validate_and_locate
        )
        return F.coalesce(
            F.when(text.contains(self.needs), result), F.array().cast(SPANS_SCHEMA)
        )


def _merge_span_groups(groups: Sequence[Column]) -> Column:
    """Tag each ``span`` with its ``group`` index, then concatenate and stable-sort by start."""

    def tag_spans(group: int, spans: Column) -> Column:
        def make_entry(span: Column, position: Column) -> Column:
            tiebreakers = F.lit(group).alias("group"), position.alias("place")
            return F.struct(
                span["start"].alias("start"), *tiebreakers, span.alias("span")
            )

        return F.transform(spans, make_entry)

    return F.sort_array(F.concat(*(tag_spans(*group) for group in enumerate(groups))))


def find_pattern_spans(text: Column, patterns: Sequence[Pattern]) -> Column:
    """Return the spans of all patterns, sorted by start and then by pattern order."""
    return _merge_span_groups([pattern.find(text) for pattern in patterns])["span"]


def add_spans(existing: Column, extra: Column) -> Column:
    """Merge ``extra`` into the sorted ``existing`` spans, skipping extras inside another span."""

    def prune(entries: Column) -> Column:
        def drop_contained(max_ends: Column) -> Column:
            return F.filter(
                entries,
                lambda e, i: (e["group"] == 0) | (e["span"]["end"] > max_ends[i]),
            )

        pruned = bind(_running_max_end(entries["span"]), drop_contained)
        return F.when(F.size(entries) > 1, pruned).otherwise(entries)

    return bind(_merge_span_groups([existing, extra]), prune)["span"]


def count_kind(spans: Column, kind: str) -> Column:
    """Count the spans of the given kind."""
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    parts = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(parts, ",")


def redact(text: Column, spans: Column) -> Column:
    """Replace the sorted spans with ``<KIND>``. Overlapping spans share the first placeholder."""

    def rebuild_text(characters: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def redact_span(span: Column, i: Column) -> Column:
            placeholder = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            chunk = F.concat(slice_text(max_ends[i], span["start"]), placeholder)
            return F.when(span["start"] >= max_ends[i], chunk)

        tail = slice_text(F.element_at(max_ends, -1), F.size(characters))
        return F.concat(F.array_join(F.transform(spans, redact_span), ""), tail)

    masked = bind(
        F.split(text, ""),
        lambda chars: bind(
            _running_max_end(spans), lambda ends: rebuild_text(chars, ends)
        ),
    )
    return F.when(F.size(spans) > 0, masked).otherwise(text)
