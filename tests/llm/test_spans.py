"""Check pattern spans against Python regex matches. All credentials and addresses are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm import by_hand
from tests.llm.corpus import collect_by_id, make_corpus, collect_spans_by_id
from tidemark.llm import pii, secret_scan
from tidemark.llm.spans import Pattern, add_spans, find_pattern_spans, redact

SECRET_FRAGMENTS = [
    *(
        "token",
        "API_KEY",
        "apikey",
        "Secret",
        "paſſword",
        "passwd",
        "=",
        " : ",
        '"',
        "'",
        " ",
    ),
    *("AKIA", "ABCD1234", "0123456789ab", "abcdef", "abc", "😀", "\n", "."),
]
PII_FRAGMENTS = [
    *(
        "ann",
        "@",
        ".",
        "a.bc",
        "x@y.z",
        "_",
        "+",
        "+44 ",
        " ",
        "-",
        "(",
        ")",
        "😀",
        "\n",
        "0",
    ),
    *("255", "256", "007.", "1.2.", "4111 1111 1111 1111", "5550 1234", "٣"),
]


def collect_matched_spans(spark, texts, patterns):
    docs_df = make_corpus(spark, texts).withColumn(
        "spans", find_pattern_spans(F.col("text"), patterns)
    )
    return collect_spans_by_id(docs_df, "spans")


@pytest.mark.parametrize(
    "pieces, patterns, plain",
    [
        (SECRET_FRAGMENTS, secret_scan.KNOWN_FORMS, by_hand.SECRET_PATTERNS),
        (PII_FRAGMENTS, pii.KNOWN_FORMS, by_hand.PII_PATTERNS),
    ],
)
def test_spans_match_reference_patterns_on_fuzzed_text(spark, pieces, patterns, plain):
    rng = random.Random(0)
    texts = ["".join(rng.choices(pieces, k=rng.randrange(600))) for _ in range(200)]
    expected = [by_hand.pattern_spans(text, plain) for text in texts]
    assert {span[0] for spans in expected for span in spans} == {
        p.kind for p in patterns
    }
    assert collect_matched_spans(spark, texts, patterns) == expected


def test_handles_long_character_runs_and_many_matches(spark):
    n = 200_000
    texts = [
        "7" * n + " a@b.c",
        "a" * n + " @",
        "x@" + "a." * n + "z",
        "é 1.2.3.4 " * 20_000,
    ]
    ip_spans = [("ip", 10 * i + 2, 10 * i + 9) for i in range(20_000)]
    expected = [[("email", n + 1, n + 6)], [], [("email", 0, 2 * n + 3)], ip_spans]
    assert collect_matched_spans(spark, texts, pii.KNOWN_FORMS) == expected


def test_add_spans_skips_contained_spans_and_redact_masks_all(spark):
    text = F.col("text")
    pattern_spans = find_pattern_spans(
        text, [Pattern("quote", "<[^>]*>"), Pattern("digits", "[0-9]+")]
    )
    spans = add_spans(pattern_spans, Pattern("word", "[a-z]+>?[a-z]*").find(text))
    docs_df = make_corpus(spark, ["😀<1 2 ab> cd <ef>gh!", "NONE", None]).withColumn(
        "spans", spans
    )
    kinds = [span[0] for span in collect_spans_by_id(docs_df, "spans")[0]]
    assert kinds == ["quote", "digits", "digits", "word", "quote", "word"]
    masked_df = docs_df.withColumn("masked", redact(text, F.col("spans")))
    assert collect_by_id(masked_df, "masked") == [
        "😀<QUOTE> <WORD> <QUOTE>!",
        "NONE",
        None,
    ]
