"""Test the physical plan properties that keep jobs scalable."""

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import day
from tidemark.catalog import jobs
from tidemark.plans.funds.nav import nav_returns
from tidemark.plans.funds.performance import yearly_performance


def explain_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def test_partial_aggregation_precedes_first_of_two_shuffles(spark, small_data_dir):
    quotes = spark.read.parquet(f"{small_data_dir}/nav_quotes.parquet")
    plan = explain_plan(yearly_performance(nav_returns(quotes)))
    assert plan.count("Exchange") == 2
    assert "partial_max" in plan[plan.rindex("Exchange") :]


def test_top_holdings_limit_is_applied_before_shuffle(spark, small_data_dir):
    plan = explain_plan(jobs()["portfolio_selection"](spark, small_data_dir))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* Partial", plan)


@pytest.fixture
def written_plans(monkeypatch, configure):
    """Capture the physical plan of each DataFrame written to CSV or Parquet during the test."""
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plans = []
    for file_format in ("csv", "parquet"):

        def capture_and_write(
            writer,
            *args,
            original_write=getattr(DataFrameWriter, file_format),
            **kwargs,
        ):
            plans.append(explain_plan(writer._df))
            return original_write(writer, *args, **kwargs)

        monkeypatch.setattr(DataFrameWriter, file_format, capture_and_write)
    return plans


@pytest.mark.parametrize(
    "name", ["scheme_list_load", "nav_history_extract", "chunk_daily_returns"]
)
def test_each_json_payload_is_parsed_once(spark, small_data_dir, written_plans, name):
    jobs()[name](spark, small_data_dir)
    assert "".join(written_plans).count("parseJson") == 1


def test_date_filter_is_pushed_down_to_candle_scan(
    spark, small_data_dir, written_plans
):
    job = jobs()["instrument_daily_returns"]
    job(spark, small_data_dir, start=day("2020-03-01"), end=day("2020-03-31"))
    assert "GreaterThanOrEqual(candle_ts,2020-02-29" in written_plans[0]
    assert "LessThan(candle_ts,2020-03-31" in written_plans[0]
