"""Tests for secret scanning. All keys and tokens are synthetic."""

import random
import re
import string

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import collect_by_id, make_corpus, collect_spans_by_id, table
from tidemark.llm.secret_scan import (
    find_secrets,
    fit_randomness_model,
    bootstrap_training_samples,
)
from tidemark.llm.tables import DOCUMENTS, read_corpus_table

WORDS = "get set user account name buffer request handler max value index factory config".split()


@pytest.fixture(scope="module")
def model(spark, small_data_dir):
    docs_df = read_corpus_table(spark, small_data_dir, DOCUMENTS)
    return fit_randomness_model(bootstrap_training_samples(docs_df))


def flagged_fraction(spark, model, tokens):
    spans = collect_by_id(
        find_secrets(make_corpus(spark, [f"see ({t})." for t in tokens]), model),
        "spans",
    )
    return sum(map(bool, spans)) / len(spans)


def test_model_distinguishes_unseen_random_strings_from_identifiers(spark, model):
    rng = random.Random(0)
    alphabets = [
        string.ascii_letters,
        string.ascii_uppercase,
        string.ascii_lowercase,
        "ABCDEF",
    ]
    keys = ["".join(rng.choices(a + string.digits, k=32)) for a in alphabets * 100]
    phrases = [rng.sample(WORDS, 4) for _ in range(100)]
    styles = ["".join, "_".join, lambda words: "_".join(words).upper()]
    styles += [lambda words: "".join(map(str.title, words))]
    assert flagged_fraction(spark, model, keys) >= 0.95
    assert (
        flagged_fraction(spark, model, [style(p) for p in phrases for style in styles])
        <= 0.01
    )


def test_markov_model_adds_only_spans_not_covered_by_patterns(spark, model):
    key = "q7Zr2Kx9Vb4Lw8Nd3Hs6Tj1F"
    texts = [f"é token: {key} and {key}", "4111111111111111", None]
    expected = [[("assign", 2, 33), ("random", 38, 62)], [], []]
    assert (
        collect_spans_by_id(find_secrets(make_corpus(spark, texts), model), "spans")
        == expected
    )


def test_training_labels_determine_randomness_scores(spark):
    rows = [
        ("abab" * 100, True),
        ("cdcd é" * 100, False),
        (None, True),
        ("ab", None),
        ("", False),
    ]
    schema = "sample string, is_random boolean"
    ratios = []
    for samples in (rows, []):
        model = fit_randomness_model(table(spark, samples, schema))
        ratio = model.log_likelihood_ratio(F.col("text"))
        ratios += collect_by_id(
            make_corpus(spark, ["ababab", "cdcdcd"]).withColumn("ratio", ratio), "ratio"
        )
    assert ratios[0] > 5 and ratios[1] < -5 and ratios[2:] == [0, 0]


def test_plans_have_no_python_udfs_and_scan_has_no_shuffle(spark, model, capsys):
    docs_df = spark.range(9).selectExpr("id AS doc_id", "string(id) AS text")
    bootstrap_training_samples(docs_df).explain()
    assert not re.search("Python|Arrow|Pandas|RDD", capsys.readouterr().out)
    find_secrets(docs_df, model).explain()
    assert not re.search("Python|Arrow|Pandas|RDD|Exchange", capsys.readouterr().out)
