"""Test column expressions against known values."""

import datetime
import math

import pytest
from pyspark.sql import functions as F
from tests.support import assert_close, day
from tidemark.functions import documents, series, statistics, text
from tidemark.functions.dates import local_date
from tidemark.functions.finance import annualized_return, sharpe_ratio
from tidemark.functions.numeric import finite_or_null, positive_or_null
from tidemark.models.stationarity import kpss


@pytest.fixture
def x(spark):
    return F.col("x")


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates an expression for each given value of column ``x``."""

    def evaluate(expression, values, data_type="double"):
        df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate


def test_invalid_numbers_become_null(apply, x):
    values = [1.5, 0.0, -2.0, math.nan, math.inf, -math.inf, None]
    assert apply(finite_or_null(x), values) == [1.5, 0.0, -2.0, None, None, None, None]
    assert apply(positive_or_null(x), values) == [1.5, *[None] * 6]


def test_parse_date_accepts_supported_formats(apply, x):
    date_strings = ["2-1-2013", "1/2/2013", "2013-01-02", "2013-01-02 09:15:00"]
    assert apply(text.parse_date(x), date_strings, "string") == [day("2013-01-02")] * 4
    assert apply(text.format_date(text.parse_date(x)), date_strings[:1], "string") == [
        "2013-01-02"
    ]


def test_parse_date_rejects_invalid_dates_and_formats(apply, x):
    date_strings = [
        "30-02-2020",
        "01-01-0000",
        "01-01-20",
        "001-01-2020",
        "01-01-2020\n",
        "2020-01-01",
    ]
    assert (
        apply(text.parse_date(x, text.DAY_FIRST), date_strings, "string") == [None] * 6
    )
    with pytest.raises(ValueError, match="Unknown date layouts"):
        text.parse_date(x, "yy.MM")


def test_local_date_rolls_over_at_local_midnight(apply, x):
    timestamps = [
        "2020-12-31T18:29:59Z",
        "2020-12-31T18:30:00Z",
        "1969-12-31T18:29:59Z",
    ]
    market_date = local_date(
        x.cast("timestamp"), datetime.timedelta(hours=5, minutes=30)
    )
    expected = [day("2020-12-31"), day("2021-01-01"), day("1969-12-31")]
    assert apply(market_date, timestamps, "string") == expected


def test_parse_document_returns_null_for_malformed_payloads(apply, x):
    # Synthetic payloads; all but the first two are intentionally invalid.
    payloads = [
        "[1, 2]",
        " [1, {}]\n",
        "[1, 2",
        "[1] x",
        "[1]]",
        "[1],[2]",
        "{}",
        "",
        None,
    ]
    parsed = apply(documents.parse_document(x, "array<int>"), payloads, "string")
    assert parsed == [[1, 2], [1, None], *[None] * 7]


def test_parallel_arrays_require_equal_lengths(apply, x):
    payloads = [
        '{"a": [1], "b": ["x"]}',
        '{"a": [], "b": []}',
        '{"a": [1], "b": []}',
        '{"a": []}',
    ]
    rows = apply(
        documents.parse_parallel_arrays(x, {"a": "int", "b": "string"}),
        payloads,
        "string",
    )
    assert rows == [[(1, "x")], [], None, None]


def test_correlation_strength_labels_at_thresholds(apply, x):
    assert apply(
        statistics.correlation_strength_label(x, F.lit(0.049)),
        [0.7, 0.1, 0.0, -0.1, -0.7],
    ) == [
        "strong_positive",
        "medium_to_weak_positive",
        "negligible",
        "medium_to_weak_negative",
        "strong_negative",
    ]
    assert apply(
        statistics.correlation_strength_label(F.lit(0.9), x), [0.05, None]
    ) == [None, None]


def test_aggregates_match_known_values(spark):
    df = spark.createDataFrame(
        [(1.0, 1.0), (2.0, 3.0), (3.0, 2.0), (4.0, 4.0), (5.0, None)]
    )
    result = df.toDF("x", "y").agg(
        statistics.correlation("x", "y"),
        statistics.correlation("x", F.lit(0.1)),
        statistics.rmse("x", "y"),
        statistics.mae("x", "y"),
        annualized_return("x"),
    )
    assert_close(result.first(), [0.8, None, math.sqrt(0.5), 0.5, None])


def test_sharpe_ratio_is_null_for_near_zero_or_missing_volatility(apply, x):
    ratios = apply(
        sharpe_ratio(F.lit(0.1), F.lit(0.04), x), [0.2, 1e-10, math.nan, None]
    )
    assert_close(ratios, [0.3, None, None, None])


def test_series_statistics_match_known_values(apply, x):
    arrays = [[1.0, 2.0, 3.0, 4.0, 5.0], [0.1] * 30, [], None]
    first, *rest = apply(series.autocorrelations(x, 2), arrays, "array<double>")
    assert first == pytest.approx([0.4, -0.1]) and rest == [None] * 3
    statistic = apply(kpss(x, lags=0).statistic, arrays, "array<double>")
    assert_close(statistic, [0.52, None, None, None])


def test_classify_stationarity_covers_all_adf_and_kpss_outcomes(apply, x):
    cases = [(0.05, 0.06), (0.06, 0.05), (0.05, 0.05), (0.06, 0.06), (None, 0.1)]
    outcome = F.struct(*series.classify_stationarity(x.adf, x.kpss).values())
    assert apply(outcome, cases, "struct<adf:double,kpss:double>") == [
        ("stationary", 0, False),
        ("non_stationary", 1, False),
        ("difference_stationary", 1, False),
        ("trend_stationary", 0, True),
        ("untested", None, None),
    ]
    assert apply(series.seasonality_label(x), [0.3, 0.31, None]) == [
        "low",
        "high",
        None,
    ]
