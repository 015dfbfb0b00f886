"""Test table and time series operators on small inputs."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_close,
    day,
    to_sorted_pandas,
    month,
    collect_sorted_rows,
)
from tidemark.operators import calendars, dedupe, ranking, tables, windows
from tidemark.operators.packing import pack_series, series_udf, unpack_series
from tidemark.operators.panel import Panel
from tidemark.operators.returns import daily_returns, performance, with_returns

PANEL = Panel(("key",), "date")
SCHEMA = "key int, date date, x double"


@pytest.fixture
def monthly(spark):
    """Return a factory for panels with one monthly series per value list, in reverse row order."""

    def build(*series):
        rows = [
            (key, month(i), x)
            for key, values in enumerate(series)
            for i, x in enumerate(values)
        ]
        return spark.createDataFrame(rows[::-1], SCHEMA)

    return build


def collect_ordered_values(df, expression):
    return [
        row[2]
        for row in collect_sorted_rows(
            df.select("key", "date", expression.alias("value"))
        )
    ]


def test_panel_requires_at_least_one_key():
    with pytest.raises(ValueError, match="at least one key"):
        Panel((), "date")


def test_first_return_of_year_uses_previous_year_close(spark):
    dates = ["2021-12-30", "2021-12-31", "2022-01-03", "2022-01-04"]
    rows = [(1, day(d), x) for d, x in zip(dates, [100.0, 100.1, 100.0, 100.2])]
    returns = daily_returns(spark.createDataFrame(rows, SCHEMA), PANEL, "x")
    expected = [(2021, 1, 0.286434, None), (2022, 2, 0.134068, 0.033664)]
    assert_close(
        collect_sorted_rows(performance(returns, [F.year("date").alias("year")])),
        expected,
        1e-6,
    )


def test_returns_handle_zero_and_extreme_prices(monthly):
    returns = with_returns(monthly([10.0, 0.0, 5.0], [1.0, 1e-30]), PANEL, "x")
    assert collect_ordered_values(returns, F.col("simple_return")) == [
        None,
        -1,
        None,
        None,
        -1,
    ]
    assert_close(
        collect_ordered_values(returns, F.col("log_return")),
        [*[None] * 4, math.log(1e-30)],
    )


def test_rolling_statistics_require_full_window(monthly):
    df = monthly([1.0, 2.0, 4.0, 8.0, None])
    assert_close(
        collect_ordered_values(df, windows.rolling_mean(PANEL, "x", 3)),
        [None, None, 7 / 3, 14 / 3, None],
    )
    stddevs = collect_ordered_values(df, windows.rolling_std(PANEL, "x", 3, shift=1))
    assert_close(stddevs, [None, None, None, 1.527525, 3.055050], 1e-6)
    assert_close(
        collect_ordered_values(df, windows.expanding_mean(PANEL, "x")),
        [1, 1.5, 7 / 3, 3.75, 3.75],
    )
    assert collect_ordered_values(df, windows.difference(PANEL, "x", rows=2)) == [
        None,
        None,
        3,
        6,
        None,
    ]


def test_gaps_are_interpolated_by_elapsed_days(spark):
    observations = {
        "2020-02-01": None,
        "2020-03-01": 5.0,
        "2020-04-15": 99.0,
        "2020-06-01": 8.0,
    }
    rows = [(1, day(d), x) for d, x in (observations | {"2020-07-01": None}).items()]
    grid = calendars.fill_missing_months(spark.createDataFrame(rows, SCHEMA), PANEL)
    filled = collect_ordered_values(grid, windows.interpolate(PANEL, "x"))
    assert_close(filled, [None, 5, 6.010870, 6.989130, 8, 8], 1e-6)


def test_fractional_split_sizes_round_exactly(monthly):
    df = monthly(*[[0.0] * n for n in (5, 15, 25, 30, 129)]).withColumns(
        {
            "early": windows.in_earliest(PANEL, 0.9),
            "late": windows.in_latest(PANEL, 0.1),
        }
    )
    counts = collect_sorted_rows(
        df.groupBy("key").agg(F.count_if("early"), F.count_if("late"))
    )
    assert [row[1:] for row in counts] == [(4, 1), (14, 2), (22, 3), (27, 3), (116, 13)]


def test_series_head_tail_does_not_duplicate_overlapping_rows(monthly):
    result = windows.series_head_tail(
        monthly([0.0] * 6, [0.0] * 2), PANEL, head=2, tail=1
    )
    assert collect_sorted_rows(result, "key", "serial_no") == [
        (0, 1),
        (0, 2),
        (0, 6),
        (1, 1),
        (1, 2),
    ]


def test_deduplication_keeps_latest_valid_record(spark):
    schema = "key int, x double, stamp int"
    first_batch = spark.createDataFrame(
        [(1, 9.0, 1), (1, 2.0, 2), (2, 1.0, 1), (None, 1.0, 1)], schema
    )
    second_batch = spark.createDataFrame(
        [(1, 3.0, 2), (2, None, 5), (3, None, 1)], schema
    )
    deduplicated = dedupe.keep_latest(
        first_batch.union(second_batch), ["key"], "x", "stamp"
    )
    assert collect_sorted_rows(deduplicated) == [(1, 3.0, 2), (2, 1.0, 1)]


def test_align_series_supports_inner_and_left_joins(monthly):
    dfs = [monthly([1.0, 2.0]), monthly([5.0], [6.0]).withColumnRenamed("x", "y")]
    assert collect_sorted_rows(calendars.align_series(dfs, PANEL), "x", "y") == [(1, 5)]
    assert collect_sorted_rows(
        calendars.align_series(dfs, PANEL, "left"), "x", "y"
    ) == [(1, 5), (2, None)]


def test_as_of_join_forward_fills_values(spark, monthly):
    changes = [
        (0, month(1), 4.0),
        (0, day("2013-03-02"), 5.0),
        (0, day("2013-03-09"), 6.0),
    ]
    rates = spark.createDataFrame(changes, "key int, date date, rate double")
    calendar = monthly([0.0] * 5, [0.0] * 2)
    expected_rates = [None, 4, 4, 6, 6]
    shared_rates = rates.toDF("name", "since", "rate")
    joined = calendars.join_as_of(
        calendar, "date", shared_rates, Panel(("name",), "since")
    )
    assert collect_ordered_values(joined, F.col("rate")) == [*expected_rates, None, 4]


def test_date_ranges_are_capped_at_end_date(spark):
    ranges = calendars.date_ranges(
        spark.range(1), day("2001-03-01"), day("2006-01-01"), years=2
    )
    bounds = [day(d) for d in ("2001-03-01", "2003-03-01", "2005-03-01", "2006-01-01")]
    assert collect_sorted_rows(ranges, "from_date", "to_date") == list(
        zip(bounds, bounds[1:])
    )


def test_conform_to_schema_renames_casts_and_nulls_invalid_values(spark):
    raw = spark.createDataFrame(
        [("1", "2.5", "a"), ("x", "NaN", "b")], ["Code", "x", "extra"]
    )
    typed = tables.conform_to_schema(raw, "code bigint, x double", {"Code": "code"})
    assert collect_sorted_rows(typed) == [(None, None), (1, 2.5)]


def test_drop_missing_supports_any_and_all(spark):
    df = spark.createDataFrame([(1, 1), (1, None), (None, None)], "a int, b int")
    assert collect_sorted_rows(tables.drop_missing(df)) == [(1, 1)]
    assert collect_sorted_rows(tables.drop_missing(df, how="all")) == [
        (1, None),
        (1, 1),
    ]


def test_series_udf_returns_null_for_short_or_invalid_series(monthly):
    @series_udf("scaled array<double>, inverse double", min_length=2)
    def rescale(values, factor):
        return {"scaled": values * factor, "inverse": 1 / values[:, 0]}

    df = monthly(
        [2.0, 4.0], [2.0, 4.0], [2.0, 4.0], [0.0, 1.0, 2.0], [7.0], [1.0, None]
    )
    packed = (
        pack_series(df, PANEL, ["x"])
        .coalesce(1)
        .withColumn("r", rescale("x", factor=F.col("key") % 2))
    )
    assert [row[1] for row in collect_sorted_rows(packed, "key", "r.inverse")] == [
        0.5
    ] * 3 + [None] * 3
    unpacked = unpack_series(packed, ["key"], date="date", x="r.scaled")
    assert collect_ordered_values(unpacked, F.col("x")) == [
        0,
        0,
        2,
        4,
        0,
        0,
        0,
        1,
        2,
        None,
        None,
        None,
    ]


@pytest.fixture(scope="module")
def crowd():
    """Return skewed data with many ties, one dominant group and some null group keys."""
    rng = np.random.default_rng(0)
    cost = rng.integers(0, 30, 3000)
    group = rng.choice(["large", "small", None], 3000, p=[0.9, 0.06, 0.04])
    gain = (cost // 2 + rng.integers(0, 9, 3000)).astype(float)
    return pd.DataFrame(
        {"id": rng.permutation(3000) * 7, "g": group, "cost": cost * 1.0, "gain": gain}
    )


def test_row_index_is_contiguous_across_partitions(spark, crowd):
    indexed = to_sorted_pandas(
        ranking.with_row_index(spark.createDataFrame(crowd), ["id"])
    )
    assert list(indexed.serial_no) == list(range(len(crowd)))


def test_medians_are_exact(spark, crowd):
    crowd = crowd.assign(root=np.sqrt(crowd.id))
    medians = ranking.exact_medians(
        spark.createDataFrame(crowd), ["g"], "id", ["gain", "root"]
    )
    expected = crowd.groupby("g", dropna=False)[["gain", "root"]].median()
    assert_close(to_sorted_pandas(medians)[["gain", "root"]], expected)


def test_pareto_front_keeps_ties(spark, crowd):
    df = spark.createDataFrame(crowd)
    front = to_sorted_pandas(
        ranking.pareto_front(df, ["g"], "id", F.col("gain"), F.col("cost"))
    )
    pairs = crowd.merge(
        crowd.drop(columns="id").drop_duplicates(), on="g", suffixes=("", "_other")
    )
    weakly_dominated = (pairs.gain_other >= pairs.gain) & (
        pairs.cost_other <= pairs.cost
    )
    differs = (pairs.gain_other != pairs.gain) | (pairs.cost_other != pairs.cost)
    assert list(front.id) == sorted(
        set(crowd.id) - set(pairs.id[weakly_dominated & differs])
    )
