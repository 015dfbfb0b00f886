import numpy as np
import pytest

from tests.llm import by_hand
from tests.llm.corpus import collect_by_id, make_corpus
from tidemark.llm import line_dedup
from tidemark.llm.cuckoo import CuckooFilter
from tidemark.llm.line_dedup import LineIndex


@pytest.mark.parametrize("room", [3600, 3])
def test_cuckoo_filter_has_no_false_negatives_after_removals_even_over_capacity(room):
    keys, absent_keys = np.random.default_rng(0).integers(
        -(2**63), 2**63, (2, max(room, 200))
    )
    cuckoo = CuckooFilter.with_room_for(room)
    cuckoo.add(keys)
    cuckoo = CuckooFilter.from_bytes(cuckoo.buckets.tobytes(), len(cuckoo.buckets))
    cuckoo.remove(keys[::2])
    assert cuckoo.contains(keys[1::2]).all()
    assert cuckoo.contains(np.append(keys[::2], absent_keys)).mean() < 0.01
    cuckoo.remove(keys[1::2])
    assert not cuckoo.buckets.any()
    with pytest.raises(KeyError):
        cuckoo.remove(keys[:1])


def make_lines(*numbers):
    return "\n".join(f"this is line {number}" for number in numbers)


def test_incremental_inserts_and_deletes_match_full_recompute(spark, tmp_path):
    def open_index():
        return LineIndex(spark, str(tmp_path), shards=2)

    def assert_matches_reference():
        actual = collect_by_id(
            open_index().deduplicate(make_corpus(spark, texts)), "kept_text"
        )
        assert actual == by_hand.deduplicate_lines(texts)

    texts = {
        10: make_lines(1, 2, 1),
        20: make_lines(1, 2, 3),
        30: make_lines(1, 3, 4),
        40: make_lines(5),
    }
    open_index().insert(make_corpus(spark, texts))
    # Covers a new line owner, a replay, an update, and enough shared lines to resize the filters.
    batch = {
        5: make_lines(4, *range(100, 300)),
        20: texts[20],
        30: make_lines(1, 4, 5, *range(100, 300)),
    }
    texts |= batch
    open_index().insert(make_corpus(spark, batch))
    assert_matches_reference()

    open_index().delete(make_corpus(spark, {10: None, 5: None, 99: None}))
    texts = {doc_id: texts[doc_id] for doc_id in (20, 30, 40)}
    assert_matches_reference()
    filters = open_index()._filters().collect()
    assert (
        sum(np.count_nonzero(np.frombuffer(row.slots, "<u2")) for row in filters) == 2
    )

    open_index().compact()
    texts[10] = make_lines(1, 2, 1)
    open_index().insert(make_corpus(spark, {10: texts[10]}))
    assert_matches_reference()


def test_failed_insert_leaves_index_unchanged(spark, tmp_path, monkeypatch):
    texts = {doc_id: make_lines(0, doc_id) for doc_id in range(1, 400)}
    index = LineIndex(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(index, "_refilter", lambda *_: 1 / 0)
        index.insert(make_corpus(spark, {0: make_lines(0, 7)}))
    index = LineIndex(spark, str(tmp_path))
    index.insert(make_corpus(spark, texts))
    assert collect_by_id(
        index.deduplicate(make_corpus(spark, texts)), "kept_text"
    ) == by_hand.deduplicate_lines(texts)


def test_index_reshards_as_shared_lines_grow_and_still_supports_deletes(
    spark, tmp_path, monkeypatch
):
    def count_keys_per_shard():
        filters = LineIndex(spark, str(tmp_path))._filters().collect()
        return [np.count_nonzero(np.frombuffer(row.slots, "<u2")) for row in filters]

    monkeypatch.setattr(line_dedup, "_MAX_KEYS_PER_SHARD", 100)
    first_batch = dict.fromkeys((1, 2), make_lines(*range(200)))
    second_batch = dict.fromkeys((3, 4), make_lines(200))
    index = LineIndex(spark, str(tmp_path), shards=2)
    index.insert(make_corpus(spark, first_batch))
    # The new shared line affects only one shard, but resharding must rebuild every filter.
    index.insert(make_corpus(spark, second_batch))
    sizes = count_keys_per_shard()
    assert len(sizes) == 6 and sum(sizes) == 201 and max(sizes) < 100

    index.delete(make_corpus(spark, {1: None}))
    texts = {2: first_batch[2], **second_batch}
    assert sum(count_keys_per_shard()) == 1
    assert collect_by_id(
        index.deduplicate(make_corpus(spark, texts)), "kept_text"
    ) == by_hand.deduplicate_lines(texts)


def test_ingest_deduplicates_against_earlier_batches(spark, tmp_path):
    first_batch = {1: make_lines(1, 2), 2: make_lines(3)}
    second_batch = {2: make_lines(1, 4), 3: make_lines(2, 3, 4, 5)}
    index = LineIndex(spark, str(tmp_path))
    index.insert(make_corpus(spark, first_batch))
    assert collect_by_id(
        index.ingest(make_corpus(spark, second_batch)), "kept_text"
    ) == [make_lines(4), make_lines(3, 5)]
