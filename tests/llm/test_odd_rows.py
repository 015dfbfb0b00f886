"""Tests for null and duplicate IDs, duplicate rows and column name collisions."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import FOOTER, BENCHMARK_ITEM, generate_text, table
from tests.support import collect_sorted_rows
from tidemark.llm import mixing, pii, secret_scan
from tidemark.llm.decontamination import find_leaks
from tidemark.llm.language import fit_language_model, identify_language
from tidemark.llm.line_dedup import remove_shared_lines
from tidemark.llm.repetition import judge_repetition
from tidemark.llm.simhash import drop_near_duplicates, group_near_duplicates
from tidemark.llm.substring_dedup import remove_repeated_passages

DUPLICATE_TEXT = f"{generate_text(1, 60)}\n{FOOTER}"
# The email address and password are synthetic test data.
ROWS = [
    (0, 1, DUPLICATE_TEXT),
    (1, 1, DUPLICATE_TEXT),
    (2, 2, f"{FOOTER}\n{BENCHMARK_ITEM}"),
    (3, 2, f"{generate_text(2, 60)} ann@example.org"),
    (4, None, f"{FOOTER}\npassword=swordfish"),
    (5, None, None),
]
CONFLICTING_COLUMNS = (
    "key row start hash n count high low shard lane number owner sign value draw rank root first "
    "input0 phrase regions item_id passage col _salt _key0 _fields0 _anchors0 a.b"
).split()


def mix(docs):
    enriched = mixing.with_tokens_and_topic(docs)
    return mixing.draw_copy_counts(
        enriched, mixing.rake(enriched, {"source": {None: 1}}, 1.0)
    )


def leaks(docs):
    return find_leaks(
        docs,
        table(docs.sparkSession, [(1, BENCHMARK_ITEM)], "item_id int, text string"),
    )


def secrets(docs):
    model = secret_scan.fit_randomness_model(
        secret_scan.bootstrap_training_samples(docs)
    )
    return secret_scan.find_secrets(docs, model)


def personal_data(docs):
    return pii.find_personal_data(
        docs, pii.fit_tagger(pii.bootstrap_training_examples(docs, n_invented=99))
    )


def languages(docs):
    return identify_language(docs, fit_language_model(docs))


@pytest.fixture
def docs(spark):
    df = table(spark, ROWS, "place int, doc_id int, text string")
    df = df.withColumns({"lang": F.lit("south"), "source": F.lit(None).cast("string")})
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


@pytest.mark.parametrize(
    "operator, column, expected",
    [
        (leaks, "leaks", [0, 0, 1, 0, 0, 0]),
        (remove_repeated_passages, "n_removed", [65, 65, 0, 0, 0, 0]),
        (judge_repetition, "kept", [True, True, False, True, False, False]),
        (mix, "copies", [1] * 6),
        (secrets, "spans", [0, 0, 0, 0, 1, 0]),
        (remove_shared_lines, "dropped_lines", [0, 0, 1, 0, 0, 0]),
        (personal_data, "pattern_spans", [0, 0, 0, 1, 0, 0]),
        (languages, "lang_pred", ["south"] * 5 + ["und"]),
    ],
)
def test_operator_preserves_all_rows_and_columns(docs, operator, column, expected):
    rows = sorted(
        operator(docs.withColumn(column, F.lit("old"))).collect(), key=lambda r: r.place
    )
    assert [(row.place, row.doc_id, row.text) for row in rows] == ROWS
    assert all(row[name] == "extra" for row in rows for name in CONFLICTING_COLUMNS)
    assert [
        len(v) if isinstance(v := row[column], list) else v for row in rows
    ] == expected


def test_near_dedup_handles_null_and_duplicate_ids(docs):
    groups = Counter(
        collect_sorted_rows(group_near_duplicates(docs), "doc_id", "component_id")
    )
    assert groups == {(None, None): 2, (1, 1): 2, (2, 2): 2}
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(collect_sorted_rows(deduplicated, "doc_id", "text")) == Counter(
        row[1:] for row in ROWS[1:]
    )
