"""Tests for PII detection. All names, numbers and addresses are synthetic."""

import numpy as np
import pytest

from tests.llm.corpus import make_corpus, generate_text, collect_spans_by_id, table
from tidemark.llm import pii
from tidemark.llm.pii_examples import invent_example
from tidemark.llm.segment_crf import SegmentCRF, forward_backward
from tidemark.llm.spans import SPANS_SCHEMA

LENGTH, LONGEST, KINDS = 5, 3, 2


@pytest.fixture(scope="module")
def tagger(spark):
    return pii.fit_tagger(
        pii.bootstrap_training_examples(
            make_corpus(spark, [generate_text(0, 50), None])
        )
    )


def enumerate_segmentations(start=0):
    """Yield every labelled segmentation of the tokens from ``start`` onwards."""
    if start == LENGTH:
        yield []
        return
    stops = range(start + 1, min(start + LONGEST, LENGTH) + 1)
    for stop, label in [
        (start + 1, 0),
        *((s, y) for s in stops for y in range(1, KINDS + 1)),
    ]:
        yield from (
            [(start, stop, label), *rest] for rest in enumerate_segmentations(stop)
        )


@pytest.mark.parametrize("seed", range(20))
def test_forward_backward_and_decoding_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    weights = rng.normal(-0.5, 1.5, (LENGTH * LONGEST, KINDS))
    crf = SegmentCRF(weights, np.pad(rng.normal(size=(KINDS, KINDS)), (1, 0)))
    features = np.arange(LENGTH * LONGEST).reshape(LENGTH, LONGEST, 1)
    allowed = np.arange(LENGTH)[:, None] >= np.arange(LONGEST)
    scores = np.pad(weights.reshape(LENGTH, LONGEST, KINDS), ((0, 0), (0, 0), (1, 0)))
    scores[:, 1:, 0] = -1e4

    paths = list(enumerate_segmentations())
    segments, transitions = (
        np.zeros((len(paths), *array.shape)) for array in (scores, crf.steps)
    )
    for i, path in enumerate(paths):
        for (start, stop, label), next_segment in zip(path, [*path[1:], (0, 0, 0)]):
            segments[i, stop - 1, stop - 1 - start, label] = 1
            transitions[i, label, next_segment[2]] += 1
    path_scores = np.tensordot(segments, scores, 3) + np.tensordot(
        transitions, crf.steps, 2
    )
    path_probs = np.exp(path_scores) / np.exp(path_scores).sum()
    for actual, counts in zip(
        forward_backward(scores[None], crf.steps), (segments, transitions)
    ):
        np.testing.assert_allclose(
            actual.squeeze(), np.tensordot(path_probs, counts, 1), atol=1e-9
        )
    best = [segment for segment in paths[path_scores.argmax()] if segment[2]]
    assert crf.decode(crf.candidates(features, allowed)) == best


def test_predicts_exact_spans_on_held_out_examples(tagger):
    examples = [invent_example(seed) for seed in range(10**6, 10**6 + 500)]
    assert (
        sum(tagger.tag(text.encode()) == spans for text, spans in examples)
        >= 0.95 * 500
    )


def test_crf_detects_pii_missed_by_regex_without_false_positives(spark, tagger):
    texts = [
        "😀 Write to Dr. Ilse Varn at 48 Linden Avenue, or ring (212) 555-0147 today.",
        "mail ilse [at] example [dot] com or ilse@example.com, number 078-05-1120",
        "Released 2021-03-14 as version 2.0 under the General Public License, 1,250 copies.",
        None,
    ]
    spans = collect_spans_by_id(
        pii.find_personal_data(make_corpus(spark, texts), tagger), "spans"
    )
    assert [
        [(kind, t[a:b]) for kind, a, b in doc_spans]
        for t, doc_spans in zip(texts, spans)
    ] == [
        [
            ("person", "Ilse Varn"),
            ("address", "48 Linden Avenue"),
            ("phone", "(212) 555-0147"),
        ],
        [
            ("email", "ilse [at] example [dot] com"),
            ("email", "ilse@example.com"),
            ("national_id", "078-05-1120"),
        ],
        [],
        [],
    ]


@pytest.mark.parametrize(
    "lead, name",
    [
        ("my name is", "Tomáš Novák"),
        ("my name is", "Łukasz Nowak"),
        ("Dear", "Иван Петров"),
    ],
)
def test_detects_non_ascii_names_without_nearby_digits_or_titles(tagger, lead, name):
    text = f"{generate_text(1, 40)}. {lead} {name}, {generate_text(2, 40)}"
    assert [(kind, text[a:b]) for kind, a, b in tagger.tag(text.encode())] == [
        ("person", name)
    ]


def test_detects_entities_across_chunk_boundaries(tagger):
    spans = tagger.tag(b"ring (212) 555-0147 or else " * 2000)
    assert spans == [("phone", 28 * i + 5, 28 * i + 19) for i in range(2000)]


def test_tagger_learns_custom_entity_type_and_tags_nothing_without_labels(spark):
    rows = [(f"badge X{i} and room {i}", [("badge", 6, 10)]) for i in range(100, 400)]
    schema = f"text string, spans {SPANS_SCHEMA}"
    tagger = pii.fit_tagger(
        table(spark, [*rows, (None, None), ("a 12", [("cut", 2, 3)])], schema)
    )
    assert tagger.kinds == ["badge"] and tagger.tag(b"a badge X777 and 777") == [
        ("badge", 8, 12)
    ]
    assert pii.fit_tagger(table(spark, [], schema)).tag(b"badge X777") == []
