"""Tests for reading, writing, upserting, materializing and fetching data."""

import logging
import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import odd_tables
from tests.support import (
    assert_results_equal,
    run_duckdb_query,
    day,
    to_sorted_pandas,
    arrival_time,
    collect_sorted_rows,
)
from tidemark.plans.funds import performance, responses, schemes
from tidemark.plans.inflation.series import inflation_imputed
from tidemark.plans.prices.candles import instrument_daily_returns
from tidemark.sources.csv_files import read_csv
from tidemark.sources.fetch import fetch_payloads
from tidemark.sources.keyed_table import KeyedTable
from tidemark.sources.outputs import Outputs
from tidemark.sources.schemas import CANDLES, INFLATION, SCHEMES, InputError
from tidemark.sources.tables import check_tables, read_table
from tidemark.workspace import _local_temp_folder, materialize


def test_csv_round_trip_is_lossless(spark, tmp_path, caplog):
    schema = "text string, x double, stamp timestamp, date date, last string"
    rows = [
        (t, 0.1 + 0.2, arrival_time(1e-7), day("1500-01-01"), t)
        for t in odd_tables.EDGE_CASE_STRINGS
    ]
    rows += [(None,) * 5, ("x" * 200_000, -math.inf, None, None, None)]
    df = spark.createDataFrame(rows, schema)
    outputs = Outputs(spark, str(tmp_path))
    with caplog.at_level(logging.INFO, "tidemark"):
        assert_results_equal(outputs.save_csv(df, "result"), df, atol=0)
    assert_results_equal(
        read_csv(spark, outputs.path("result.csv"), schema), df, atol=0
    )
    assert f"Wrote {len(rows)} rows" in caplog.text
    assert outputs.save_csv(df.limit(1), "result").count() == 1


def test_external_csv_is_read_by_header_and_drops_index_column(spark, tmp_path):
    (tmp_path / "schemes.csv").write_bytes(
        b',isinGrowth,schemeCode,schemeName,isinDivReinvestment\r\n0,A,7,"One, two",\r\n'
    )
    assert collect_sorted_rows(read_table(spark, str(tmp_path), SCHEMES)) == [
        (7, "One, two", "A", None)
    ]


def test_jobs_accept_csv_inputs(spark, odd_dir, tmp_path):
    folder = str(tmp_path)
    for table in (SCHEMES, INFLATION):
        Outputs(spark, folder).save_csv(read_table(spark, odd_dir, table), table.name)
    schemes.broker_fund_load(spark, odd_dir, folder)
    assert_results_equal(
        schemes.scheme_master(spark, folder), run_duckdb_query(odd_dir, "scheme_master")
    )
    assert_results_equal(
        inflation_imputed(spark, folder, folder), inflation_imputed(spark, odd_dir)
    )
    reasons = to_sorted_pandas(
        Outputs(spark, folder).load_parquet("misdated_figures")
    ).reason
    assert sorted(reasons) == ["mid_month_date", *["unreadable_date"] * 3]


def test_annual_performance_accepts_history_csv(spark, odd_dir, tmp_path):
    responses.nav_history_extract(spark, odd_dir, str(tmp_path))
    result_df = performance.annual_performance(
        spark, odd_dir, history_csv=f"{tmp_path}/nav_history.csv"
    )
    expected = [(1, 2022, 2), (1, 2024, 1), (777, 2024, 1)]
    assert collect_sorted_rows(result_df, "scheme_code", "year", "n_obs") == expected
    invalid_df = Outputs(spark, str(tmp_path)).load_parquet("unusable_responses")
    assert collect_sorted_rows(invalid_df.groupBy("problem").count()) == [
        ("no_data_array", 1),
        ("no_scheme_code", 1),
        ("not_a_json_object", 4),
        ("request_failed", 2),
    ]


def test_daily_returns_filter_by_symbol_and_date(spark, odd_dir, caplog):
    result_df = instrument_daily_returns(
        spark, odd_dir, symbols=["ONE", "NONE"], start=day("2025-12-31")
    )
    assert collect_sorted_rows(result_df, "instrument_token", "trade_date") == [
        (5, day("2026-01-01"))
    ]
    assert "Not in the instrument list: NONE" in caplog.text


def test_invalid_inputs_raise_descriptive_errors(spark, tmp_path):
    spark.range(1).toDF("scheme_code").write.parquet(f"{tmp_path}/schemes.parquet")
    string_schema = INFLATION.schema.replace("double", "string")
    spark.createDataFrame([], string_schema).write.parquet(
        f"{tmp_path}/inflation.parquet"
    )
    expected_errors = {
        CANDLES: "neither candles",
        SCHEMES: "lacks the columns",
        INFLATION: "cpi_yoy:string",
    }
    for table, message in expected_errors.items():
        with pytest.raises(InputError, match=message):
            check_tables(spark, str(tmp_path), table)


def test_save_does_not_overwrite_external_files_or_inputs(spark, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    (tmp_path / "notes.csv").write_text("kept")
    saved_df = outputs.save_csv(spark.range(3), "numbers")
    for name, message in {"notes": "no job wrote", "numbers": "both an input"}.items():
        with pytest.raises(InputError, match=message):
            outputs.save_csv(saved_df, name)
    assert (tmp_path / "notes.csv").read_text() == "kept" and saved_df.count() == 3


def test_save_does_not_overwrite_table_from_another_spark_app(spark, tmp_path):
    path = str(tmp_path / "prices.parquet")
    spark.range(3).write.parquet(path)
    with pytest.raises(InputError, match="no job wrote"):
        Outputs(spark, str(tmp_path)).save_parquet(spark.range(1), "prices")
    assert spark.read.parquet(path).count() == 3


def test_intermediate_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    df = materialize(spark.range(3))
    assert (
        set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
        and df.count() == 3
    )
    assert Outputs(spark).folder.startswith(checkpoint_dir)


def test_local_temp_folder_raises_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        _local_temp_folder("yarn")


def test_upsert_keeps_latest_row_across_compactions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, write int", ["id"], 1, max_changes=2
    )
    assert collect_sorted_rows(table.read()) == []
    expected, reads = {}, []
    for version in range(6):
        table.upsert(
            spark.range(version, 9, version + 1).withColumn("write", F.lit(version))
        )
        expected |= dict.fromkeys(range(version, 9, version + 1), version)
        reads.append((table.read(), sorted(expected.items())))
    assert all(collect_sorted_rows(df) == expected_rows for df, expected_rows in reads)
    assert len(list(tmp_path.glob("*-snapshot"))) == 2


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, x bigint", ["id"])
    table.replace(spark.range(2).withColumn("x", F.col("id")))
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            spark.range(99).selectExpr(
                "id", "if(id < 98, 5L, raise_error('stopped')) x"
            )
        )
    spark.range(9).selectExpr("id", "7L x").write.parquet(
        f"{tmp_path}/0000000003-snapshot"
    )
    assert collect_sorted_rows(table.read()) == [(0, 0), (1, 1)]
    table.upsert(spark.range(1).selectExpr("id", "5L x"))
    assert collect_sorted_rows(table.read()) == [(0, 5), (1, 1)]


def test_failed_request_does_not_abort_other_requests(spark):
    def fake_fetch(url, timeout):
        return 200, str(timeout / int(url))

    requests_df = spark.range(200).selectExpr("id", "string(id) AS url")
    payloads = to_sorted_pandas(
        fetch_payloads(requests_df, fetch=fake_fetch, timeout=4, concurrency=2)
    )
    assert (
        payloads.error[0].startswith("ZeroDivisionError") and payloads.body[2] == "2.0"
    )
    assert payloads.http_status.count() == 199 and payloads.fetched_at.count() == 200


def test_default_fetch_rejects_non_http_urls(spark):
    response = fetch_payloads(
        spark.createDataFrame([("file:///etc/hostname",)], ["url"])
    ).first()
    assert response.body is None and "Not an HTTP address" in response.error
