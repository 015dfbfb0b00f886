import random

import pytest

from tests.llm.corpus import make_corpus, table
from tests.support import collect_sorted_rows
from tidemark.llm import mixing
from tidemark.llm.mixing import (
    draw_copy_counts,
    rake,
    sample_mixture,
    tempered_targets,
    with_tokens_and_topic,
)

SCHEMA = "doc_id bigint, source string, lang string, topic string, n_tokens bigint"
TARGETS = {
    "source": {"web": 0.5, "books": 0.3, None: 0.2},
    "lang": {"north": 0.5, "south": 0.5},
    "topic": {"law": 0.25, "sport": 0.75},
}


@pytest.fixture
def docs(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(6000):
        source = rng.choice(["web"] * 6 + ["books", "books", "forum", None])
        lang = "north" if rng.random() < (0.8 if source == "web" else 0.4) else "south"
        rows.append(
            (doc_id, source, lang, rng.choice(["law", "sport"]), rng.randint(1, 50))
        )
    return table(spark, rows, SCHEMA)


def token_shares(pdf, dimension, weight_col):
    tokens = pdf.n_tokens * pdf[weight_col]
    return (tokens.groupby(pdf[dimension]).sum() / tokens.sum()).to_dict()


@pytest.mark.parametrize("token_share, max_rate", [(0.2, 1.0), (0.5, 1.0), (2.0, 9.0)])
def test_raking_matches_all_target_marginals(docs, token_share, max_rate):
    mixture = rake(docs, TARGETS, token_share, max_rate)
    sampled = draw_copy_counts(docs, mixture).toPandas()
    assert mixture.gap <= 1e-9 and sampled.rate.max() <= max_rate
    assert (sampled.rate @ sampled.n_tokens) / sampled.n_tokens.sum() == pytest.approx(
        token_share
    )
    for dimension, target in TARGETS.items():
        for value in filter(None, target):
            assert token_shares(sampled, dimension, "rate")[value] == pytest.approx(
                target[value]
            )
            assert (
                abs(token_shares(sampled, dimension, "copies")[value] - target[value])
                < 0.04
            )
    assert sample_mixture(docs.repartition(3), mixture).count() == sampled.copies.sum()


def test_raking_preserves_odds_ratio_of_2x2_table(spark):
    cells = [(0, "a", "x", None, 40), (1, "a", "y", None, 10), (2, "b", "x", None, 25)]
    docs = table(spark, [*cells, (3, "b", "y", None, 25)], SCHEMA)
    mixture = rake(
        docs, {"source": {"a": 1, "b": 1}, "lang": {"x": 1, "y": 1}}, token_share=0.3
    )
    tokens = [
        row.rate * row.n_tokens
        for row in sorted(draw_copy_counts(docs, mixture).collect())
    ]
    assert tokens == pytest.approx([10, 5, 5, 10])


def test_raking_handles_conflicting_absent_and_unspecified_targets(spark, caplog):
    rows = [(0, "a", "x", None, 50), (1, "b", "y", None, 50), (2, "c", "x", None, 100)]
    docs = table(
        spark, [*rows, (None, "a", "x", None, None), (4, "b", "y", None, -5)], SCHEMA
    )
    targets = {"source": {"a": 1, "b": 3, "absent": 4}, "lang": {"x": 1, "y": 1}}
    mixture = rake(docs, targets, token_share=0.1)
    rates = [
        rate
        for _, rate in collect_sorted_rows(
            draw_copy_counts(docs, mixture), "doc_id", "rate"
        )
    ]
    assert rates == pytest.approx([0.1, 0.1, 0.3, 0.0, 0.3])
    assert mixture.gap == pytest.approx(0.25) and "cannot all be met" in caplog.text


def test_tempered_targets_keep_rare_values_separate_and_cap_boost(spark):
    rows = [
        (0, "big", None, None, 9000),
        *((i, f"s{i}", None, None, 10) for i in range(100)),
    ]
    docs = table(spark, rows, SCHEMA)
    rare_sources = [row[1] for row in rows[1:]]
    uncapped = tempered_targets(docs, ["source", "lang"], exponent=0.5, max_boost=9)
    expected = {"big": 30 / 130, **dict.fromkeys(rare_sources, 1 / 130)}
    assert dict(uncapped["source"].collect()) == pytest.approx(expected)
    assert dict(uncapped["lang"].collect()) == {None: 1.0}
    capped = tempered_targets(docs, ["source"], exponent=0.5, max_boost=2)
    expected = {"big": 0.8, **dict.fromkeys(rare_sources, 0.002)}
    assert dict(capped["source"].collect()) == pytest.approx(expected)


def test_samples_long_tail_uniformly_and_downsamples_dominant_source(spark):
    rows = [(i, f"s{i}", None, None, 10 if i else 5000) for i in range(1001)]
    docs = table(spark, rows, SCHEMA)
    sampled = draw_copy_counts(docs, rake(docs, tempered_targets(docs)))
    dominant_rate, *tail_rates = (row.rate for row in sorted(sampled.collect()))
    assert dominant_rate == pytest.approx(0.325) and tail_rates == pytest.approx(
        [0.8125] * 1000
    )


def test_distributed_raking_matches_in_memory_raking(docs, monkeypatch):
    targets = {"source": TARGETS["source"], "lang": {"north": 1, "absent": 1}}
    in_memory = rake(docs, targets, token_share=0.5, max_sweeps=2)
    monkeypatch.setattr(mixing, "_CELLS_IN_MEMORY", 1)
    monkeypatch.setattr(mixing, "MAX_BROADCAST_ROWS", 1)
    distributed = rake(docs, targets, token_share=0.5, max_sweeps=2)
    expected, actual = (
        dict(draw_copy_counts(docs, mixture).select("doc_id", "rate").collect())
        for mixture in (in_memory, distributed)
    )
    assert actual == pytest.approx(expected) and distributed.gap == pytest.approx(
        in_memory.gap
    )


def test_texts_with_same_keyword_get_same_topic(spark):
    texts = ["Harbour ships leave harbour", "the harbour at sunset", "a b", None]
    rows = collect_sorted_rows(
        with_tokens_and_topic(make_corpus(spark, texts), 1000),
        "doc_id",
        "n_tokens",
        "topic",
    )
    assert [row[1] for row in rows] == [4, 4, 2, 0]
    assert rows[0][2] == rows[1][2] is not None and rows[2][2] is rows[3][2] is None


@pytest.mark.parametrize("dropped", [(), ("text",)])
def test_rows_with_null_ids_are_sampled_independently(spark, dropped):
    rows = [(None, "web", None, None, n, f"text {n}") for n in range(2000)]
    docs = table(spark, rows, f"{SCHEMA}, text string").drop(*dropped)
    mixture = rake(docs, {"source": {"web": 1}}, token_share=0.5)
    assert sample_mixture(docs, mixture).count() == pytest.approx(1000, abs=80)
