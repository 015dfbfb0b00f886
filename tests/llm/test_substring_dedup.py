import random

import pytest

from tests.llm import by_hand
from tests.llm.corpus import collect_by_id, make_corpus, generate_text, table
from tidemark.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_passages


@pytest.mark.parametrize("period, residues", DIFFERENCE_COVERS.items())
def test_difference_covers_are_complete(period, residues):
    assert {(a - b) % period for a in residues for b in residues} == set(range(period))


def test_removes_full_windows_at_all_offsets_and_ignores_shorter_matches(spark):
    def make_tokens(prefix, n):
        return [f"{prefix}.{i}" for i in range(n)]

    texts, expected = [], []
    for length in (34, 35):
        for a in range(21):
            for b in range(21):
                for offset, suffix_len in ((a, 0), (b, a % 3)):
                    unique = make_tokens(len(texts), offset + suffix_len)
                    shared = make_tokens(f"{length}-{a}-{b}", length)
                    texts.append(" ".join(unique[:offset] + shared + unique[offset:]))
                    expected.append(35 * (length == 35))
    assert (
        collect_by_id(remove_repeated_passages(make_corpus(spark, texts)), "n_removed")
        == expected
    )


@pytest.mark.parametrize("window", [1, 12])
def test_matches_brute_force_on_two_word_vocabulary(spark, window):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices("ab", k=rng.randrange(60))) + f" {i}" for i in range(30)
    ]
    deduplicated_texts = collect_by_id(
        remove_repeated_passages(make_corpus(spark, texts), window), "kept_text"
    )
    assert [
        text.split() for text in deduplicated_texts
    ] == by_hand.deduplicate_substrings(texts, window)


def test_removes_frequent_passage_from_all_documents_and_preserves_whitespace(spark):
    texts = [f" {i}é\n\n{generate_text(0, 50)}  end{i}\tof {i}\n" for i in range(300)]
    rows = (
        remove_repeated_passages(make_corpus(spark, texts)).orderBy("doc_id").collect()
    )
    assert [row.kept_text for row in rows] == [
        f" {i}é\n\nend{i}\tof {i}\n" for i in range(300)
    ]
    assert all(row.removed_words == [(1, 51)] for row in rows)


@pytest.mark.parametrize("ids", [(None, -(2**63), 2**63 - 1, 0), (7, 7, None, None)])
def test_handles_null_duplicate_and_extreme_doc_ids(spark, ids):
    texts = [
        f"{generate_text(i, 20 * i)} {generate_text(9, 40 * (i % 2))}"
        for i in range(1, 5)
    ]
    docs_df = table(spark, list(zip(ids, texts)), "doc_id bigint, text string")
    retained_words = {
        row.text: row.kept_text.split()
        for row in remove_repeated_passages(docs_df).collect()
    }
    assert [retained_words[text] for text in texts] == by_hand.deduplicate_substrings(
        texts, 35
    )
