import random

import numpy as np
import pytest

from tests.llm import by_hand
from tests.llm.corpus import (
    BENCHMARK_ITEM,
    collect_by_id,
    make_corpus,
    generate_text,
    collect_spans_by_id,
    table,
)
from tidemark.llm import decontamination
from tidemark.llm.decontamination import (
    MatchRule,
    PassageIndex,
    decontaminate,
    find_leaks,
)
from tidemark.llm.line_dedup import remove_shared_lines
from tidemark.llm.sequences import code_points, folding_table


def benchmark(spark, items):
    return table(spark, items, "item_id bigint, text string")


def corrupt_text(text, n_edits, rng, alphabet="abc"):
    """Apply ``n_edits`` random deletions, substitutions or insertions as synthetic test noise."""
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        char = rng.choice(alphabet)
        text = text[:pos] + rng.choice(["", char, char + text[pos]]) + text[pos + 1 :]
    return text


def min_passage_edit_distance(item, text, rule):
    """Return the best passage's edit distance, fully aligning every passage at every offset.

    Returns None if no passage is within its edit budget.
    """
    min_length = min(len(item), rule.quote_chars)
    chars = code_points(text)
    positions, matches = np.arange(len(text) + 1), []
    for offset in range(len(item) - min_length + 1):
        row = np.zeros_like(positions)
        for n, item_char in enumerate(item[offset : offset + rule.passage_chars], 1):
            row = np.append(
                n, np.minimum(row[:-1] + (chars != ord(item_char)), row[1:] + 1)
            )
            row = np.minimum.accumulate(row - positions) + positions
            if n >= min_length and (edits := row.min()) <= rule.budget(n):
                matches.append((2 * edits - n, edits, item[offset : offset + n]))
    return (
        by_hand.min_substring_edit_distance(min(matches)[2], text) if matches else None
    )


@pytest.mark.parametrize("at_once", [1, 1 << 20])
@pytest.mark.parametrize(
    "rule", [MatchRule(40, 0.15, 4, 8), MatchRule(30, 0.0, 5, 5), MatchRule()]
)
def test_filtered_banded_search_matches_full_alignment(monkeypatch, rule, at_once):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", at_once)
    monkeypatch.setattr(decontamination, "_CHARS_AT_ONCE", 45 * at_once)
    rng, outcomes = random.Random(1), set()

    def random_string(min_length, max_length):
        return "".join(rng.choices("abc", k=rng.randint(min_length, max_length)))

    for _ in range(60):
        passages = [random_string(rule.min_chars, rule.passage_chars) for _ in range(2)]
        n_edits = rng.randint(0, 2 * rule.budget(len(passages[1])) + 2)
        text = (
            random_string(0, 50)
            + corrupt_text(passages[1], n_edits, rng)
            + random_string(0, 3)
        )
        index = PassageIndex(list(enumerate(passages)), rule, folding_table("L"))
        leaks = index.search(text.encode())
        for item_id, passage in enumerate(passages):
            expected = min_passage_edit_distance(passage, text, rule)
            if by_hand.min_substring_edit_distance(passage, text) <= rule.budget(
                len(passage)
            ):
                assert expected is not None
            assert (
                min((leak[3] for leak in leaks if leak[0] == item_id), default=None)
                == expected
            )
            outcomes.add(expected is None)
        for item_id, start, end, edits in leaks:
            assert (
                min_passage_edit_distance(passages[item_id], text[start:end], rule)
                == edits
            )
    assert outcomes == {True, False}


@pytest.mark.parametrize("inserted", [True, False])
def test_detects_match_with_max_indels_at_any_offset(inserted):
    passage = "".join(random.Random(2).choices("abcdefghijklmnop", k=80))
    chunks = [passage[pos : pos + 9] for pos in range(0, 80, 9)]
    corrupted = "z".join(chunks) if inserted else "".join(chunk[:8] for chunk in chunks)
    index = PassageIndex([(0, passage)], MatchRule(), folding_table("L"))
    for offset in range(20):
        assert [
            leak[3] for leak in index.search(("y" * offset + corrupted).encode())
        ] == [8]


@pytest.mark.parametrize(
    "length, n_edits", [(50, 0), (50, 5), (65, 6), (80, 0), (80, 8)]
)
def test_detects_excerpt_at_every_offset_of_long_item(length, n_edits):
    item = "".join(random.Random(4).choices("abcdefghijklmnop", k=450))
    rule = MatchRule()
    index = PassageIndex(
        [(0, part) for part in rule.sections(item)], rule, folding_table("L")
    )
    for offset in range(len(item) - length + 1):
        # Put the synthetic edits in the middle so that a shorter passage cannot exclude them.
        excerpt = item[offset : offset + length]
        pos = (length - n_edits) // 2
        text = (
            "y" * 30
            + excerpt[:pos]
            + "z" * n_edits
            + excerpt[pos + n_edits :]
            + "y" * 30
        )
        [(_, start, end, edits)] = index.search(text.encode())
        assert 22 <= start <= 30 <= end - length <= 38 and edits == n_edits


def test_detects_partial_item_after_line_dedup(spark):
    first = BENCHMARK_ITEM[:100]
    middle = BENCHMARK_ITEM[100:160]
    last = BENCHMARK_ITEM[160:]
    item = f"{first}\n{middle}\n{last}"
    deduplicated = remove_shared_lines(
        make_corpus(spark, [f"{first}\n{last}", f"{generate_text(1, 30)}\n{item}"])
    )
    docs = deduplicated.selectExpr("doc_id", "kept_text AS text").filter("doc_id = 1")
    [row] = find_leaks(docs, benchmark(spark, [(7, item)])).collect()
    assert first not in row.text and last not in row.text
    assert [leak.item_id for leak in row.leaks] == [7]


def test_long_item_spanning_blocks_yields_single_leak(spark):
    item = generate_text(7, 250)
    docs = make_corpus(spark, [item, corrupt_text(item, 70, random.Random(5))])
    items = benchmark(spark, [(7, item)])
    single_block = collect_spans_by_id(find_leaks(docs, items), "leaks")
    assert single_block[0] == [(7, 0, len(item), 0)]
    assert (
        collect_spans_by_id(find_leaks(docs, items, block_passages=10), "leaks")
        == single_block
    )


def test_leak_offsets_refer_to_original_text(spark):
    reformatted = "!! ".join(BENCHMARK_ITEM.upper().split())
    texts = [
        f"😀 é -- {reformatted}?",
        f"{generate_text(1, 30)} {corrupt_text(BENCHMARK_ITEM, 12, random.Random(3))}",
        f"{generate_text(2, 30)} {BENCHMARK_ITEM[50:170]} {generate_text(3, 30)}",
        f"{generate_text(4, 30)} {BENCHMARK_ITEM[50:100]} {generate_text(5, 30)}",
        f"{generate_text(4, 30)} {BENCHMARK_ITEM[50:85]} {generate_text(5, 30)}",
        None,
    ]
    docs = make_corpus(spark, texts)
    items = benchmark(spark, [(7, BENCHMARK_ITEM)])
    leaks = collect_spans_by_id(find_leaks(docs, items), "leaks")
    assert leaks[0] == [(7, 7, 7 + len(reformatted), 0)]
    assert [len(spans) for spans in leaks] == [1, 1, 1, 1, 0, 0]
    assert collect_by_id(decontaminate(docs, items), "text") == texts[4:]


def test_multi_block_benchmark_matches_single_block(spark):
    items = [(i or None, generate_text(100 + i, 30)) for i in range(6)]
    docs = make_corpus(
        spark,
        [f"{items[i][1]} {generate_text(i, 9)} {items[i - 1][1]}" for i in range(6)],
    )
    single_block = collect_spans_by_id(
        find_leaks(docs, benchmark(spark, items)), "leaks"
    )
    multi_block = find_leaks(docs, benchmark(spark, items), block_passages=12)
    assert all(len(spans) == 2 for spans in single_block)
    assert collect_spans_by_id(multi_block, "leaks") == single_block
    assert (
        collect_spans_by_id(find_leaks(docs, benchmark(spark, [])), "leaks") == [[]] * 6
    )


def test_multi_block_search_preserves_separate_leaks_and_edge_case_rows(spark):
    repeated_item = f"{BENCHMARK_ITEM} {generate_text(1, 30)} {BENCHMARK_ITEM}"
    rows = [
        (0, 1, repeated_item),
        (1, 1, repeated_item),
        (2, 1, BENCHMARK_ITEM),
        (3, None, BENCHMARK_ITEM),
        (4, None, None),
    ]
    docs = table(spark, rows, "row int, doc_id bigint, text string")
    items = benchmark(spark, [(7, BENCHMARK_ITEM)])
    multi_block = sorted(find_leaks(docs, items, block_passages=3).collect())
    assert [len(row.leaks) for row in multi_block] == [2, 2, 1, 1, 0]
    assert multi_block == sorted(find_leaks(docs, items).collect())
