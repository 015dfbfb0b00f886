"""Check full-table queries against SQL or Python references on sample, edge-case and empty data."""

import re
import zlib

import pyarrow.parquet as pq
import pytest

from tests.llm import by_hand
from tests.support import assert_results_equal, run_duckdb_query
from tidemark.llm import queries

SQL_QUERIES = [
    "repeated_passages",
    "repetition_quality",
    "archived_pages",
    "shared_lines",
]
SCAN_QUERIES = [
    "benchmark_leaks",
    "source_mixture",
    "secret_spans",
    "personal_data_spans",
    "predicted_languages",
]


@pytest.fixture(params=["small_data_dir", "odd_corpus_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def documents(data_dir):
    return pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pydict()


@pytest.mark.parametrize("name", SQL_QUERIES)
def test_query_matches_duckdb(spark, folder, name):
    assert_results_equal(
        getattr(queries, name)(spark, folder), run_duckdb_query(folder, name)
    )


@pytest.mark.parametrize("name", [*SQL_QUERIES, *SCAN_QUERIES, "near_duplicate_groups"])
def test_empty_tables_return_no_rows(spark, empty_corpus_dir, name):
    assert getattr(queries, name)(spark, empty_corpus_dir).collect() == []


def test_near_duplicate_groups_match_brute_force(spark, folder):
    docs = documents(folder)
    fingerprints = [by_hand.simhash(text) for text in docs["text"]]
    groups = by_hand.components(docs["doc_id"], fingerprints)
    expected = list(
        zip(docs["doc_id"], (f"{value:016x}" for value in fingerprints), groups)
    )
    assert sorted(queries.near_duplicate_groups(spark, folder).collect()) == expected


@pytest.mark.parametrize(
    "query, patterns",
    [
        (queries.secret_spans, by_hand.SECRET_PATTERNS),
        (queries.personal_data_spans, by_hand.PII_PATTERNS),
    ],
)
def test_span_reports_match_reference_and_do_not_flag_clean_texts(
    spark, data_dir, query, patterns
):
    texts = documents(data_dir)["text"]
    rows = sorted(query(spark, data_dir).collect())
    assert [row[1:-1] for row in rows] == [
        by_hand.span_report(text, patterns) for text in texts
    ]
    flagged_texts = [text for text, row in zip(texts, rows) if row.spans]
    assert flagged_texts and all(re.search("[0-9]", text) for text in flagged_texts)


def test_benchmark_leaks_flags_documents_containing_benchmark_items(spark, folder):
    items = pq.read_table(f"{folder}/benchmark.parquet")["text"].to_pylist()
    items = [item.lower() for item in items if item and len(item) > 20]
    texts = [(text or "").lower() for text in documents(folder)["text"]]
    actual = [
        row.contaminated
        for row in sorted(queries.benchmark_leaks(spark, folder).collect())
    ]
    assert any(actual) and actual == [
        any(item in text for item in items) for text in texts
    ]


def test_language_predictions_are_accurate_on_holdout_set(spark, data_dir):
    docs = documents(data_dir)
    rows = sorted(queries.predicted_languages(spark, data_dir).collect())
    assert [r.held_out for r in rows] == [
        zlib.crc32(b"%d" % i) % 4 == 2 for i in docs["doc_id"]
    ]
    is_correct = [
        row.lang_pred == lang for row, lang in zip(rows, docs["lang"]) if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
    assert all(0 <= row.score <= 1 for row in rows)
    assert sum(row.rejected for row in rows) <= 0.005 * len(rows)


def test_source_mixture_meets_token_budget_and_favours_rare_languages(spark, data_dir):
    mixture_pdf = queries.source_mixture(spark, data_dir).toPandas()
    expected_tokens = mixture_pdf.n_tokens * mixture_pdf.probability
    assert len(mixture_pdf) == len(documents(data_dir)["doc_id"])
    assert expected_tokens.sum() / mixture_pdf.n_tokens.sum() == pytest.approx(0.65)
    assert mixture_pdf.selected.mean() == pytest.approx(
        mixture_pdf.probability.mean(), abs=0.05
    )
    tokens_by_lang = mixture_pdf.groupby("lang").n_tokens.sum()
    assert (
        expected_tokens.groupby(mixture_pdf.lang).sum() / tokens_by_lang
    ).idxmin() == tokens_by_lang.idxmax()


@pytest.mark.parametrize("name", SCAN_QUERIES)
def test_returns_one_row_per_edge_case_document(spark, odd_corpus_dir, name):
    rows = getattr(queries, name)(spark, odd_corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == documents(odd_corpus_dir)["doc_id"]
