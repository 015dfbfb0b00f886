"""Test NAV history output and shuffle sizes using a synthetic scheme and API response."""

import json

import pandas as pd

from tests.support import append_parquet_file, arrival_time
from tests.test_merge_cost import rows_moved
from tidemark.plans.funds.responses import nav_history_extract, nav_items
from tidemark.plans.funds.schemes import ATTRIBUTES
from tidemark.sources.schemas import BROKER_FUNDS, NAV_PAYLOADS, SCHEMES


def test_output_stays_small_with_repeated_attributes(spark, tmp_path):
    days = pd.date_range("2020-01-01", periods=1000)
    data = [
        {"date": f"{day:%d-%m-%Y}", "nav": f"{10 + i / 7:.4f}"}
        for i, day in enumerate(days)
    ]
    body = json.dumps({"meta": {"scheme_code": 7}, "data": data})
    append_parquet_file(
        tmp_path, NAV_PAYLOADS, [(1, 7, "url", arrival_time(0), 200, body)]
    )
    append_parquet_file(tmp_path, SCHEMES, [(7, "Fund", "A", None)])
    append_parquet_file(
        tmp_path, BROKER_FUNDS, [("A", "House", "Fund", None, None, None, None)]
    )
    nav_history_extract(spark, str(tmp_path), str(tmp_path / "out"))
    part_files = list(tmp_path.glob("out/nav_history.csv/part-*"))
    assert list(pd.concat(map(pd.read_csv, part_files)).amc) == ["House"] * 1000
    assert sum(path.stat().st_size for path in part_files) < 15 * 1000


def test_nav_items_attribute_join_limits_shuffle_bytes(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    days = pd.date_range("2010-01-01", periods=5000)
    data = [
        {"date": f"{day:%d-%m-%Y}", "nav": f"{10 + i / 7:.4f}"}
        for i, day in enumerate(days)
    ]
    body = json.dumps({"meta": {"scheme_code": 7}, "data": data})
    payloads = spark.createDataFrame(
        [(1, 7, "url", arrival_time(0), 200, body)], NAV_PAYLOADS.schema
    )
    directory = spark.range(9).selectExpr(
        "id scheme_code", *[f"'A' {a}" for a in ATTRIBUTES]
    )
    with rows_moved(spark) as baseline_metrics:
        payloads.repartition(2).collect()
    with rows_moved(spark) as metrics:
        items = nav_items(payloads, directory).toArrow()
    assert len(items) == 5000 and items["nav"].null_count == 0
    # The body is shuffled twice: as raw text and as parsed data, which compresses about half as well.
    assert metrics["shuffled_bytes"] < 3.3 * baseline_metrics["shuffled_bytes"]
