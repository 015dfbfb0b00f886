"""Test that upserting a late-arriving row into a large store reads one bucket with minimal shuffle."""

import contextlib
import datetime
import json
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import append_parquet_file, arrival_time, collect_sorted_rows
from tidemark.plans.funds import updates
from tidemark.sources.keyed_table import KeyedTable
from tidemark.sources.outputs import Outputs
from tidemark.sources.schemas import (
    BROKER_FUNDS,
    CANDLES,
    NAV_PAYLOADS,
    SCHEMES,
    InputError,
)
from tidemark.streaming.nav import stream_nav_ingest
from tidemark.streaming.prices import stream_price_returns

SERIES, DAYS = 1000, 200
N_STORED_ROWS = SERIES * DAYS


@contextlib.contextmanager
def rows_moved(spark):
    """Collect input and shuffle write metrics for the Spark jobs run inside the context.

    ``per_task`` is the maximum, across stages, of the mean shuffle records read per task.
    """
    sc, metrics = spark.sparkContext, Counter()

    def run_marker_stage():
        job_group = uuid.uuid4().hex
        sc.setJobGroup(job_group, "marks a point among the stages")
        spark.range(1, numPartitions=1).collect()
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        return tracker.getJobInfo(tracker.getJobIdsForGroup(job_group)[0]).stageIds[0]

    first_stage_id = run_marker_stage()
    yield metrics
    for stage_id in range(first_stage_id, run_marker_stage()):
        if sc.statusTracker().getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.update(
                read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords()
            )
            metrics.update(shuffled_bytes=stage.shuffleWriteBytes())
            records_per_task = stage.shuffleReadRecords() / max(stage.numTasks(), 1)
            metrics["per_task"] = max(metrics["per_task"], records_per_task)


@pytest.mark.parametrize("job", [updates.nav_store_upsert, stream_nav_ingest])
def test_late_nav_upsert_limits_rows_read_and_shuffled(spark, tmp_path, configure, job):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    store = updates.nav_store(Outputs(spark, str(tmp_path)))
    expressions = (
        f"id DIV {DAYS}",
        f"DATE '2020-01-01' + int(id % {DAYS})",
        "1D",
        "TIMESTAMP '2021'",
    )
    store.replace(
        spark.range(N_STORED_ROWS).selectExpr(*expressions).toDF(*store.schema.names)
    )
    body = json.dumps(
        {"meta": {"scheme_code": 7}, "data": [{"date": "02-01-2020", "nav": "5"}]}
    )
    append_parquet_file(
        tmp_path, NAV_PAYLOADS, [(1, 7, "url", arrival_time(0), 200, body)]
    )
    append_parquet_file(tmp_path, SCHEMES, [(7, "Fund", "A", None)])
    append_parquet_file(
        tmp_path, BROKER_FUNDS, [("A", "House", "Fund", None, None, None, None)]
    )
    with rows_moved(spark) as metrics:
        job(spark, str(tmp_path), str(tmp_path))
    assert (
        0 < metrics["read"] < 1.3 * N_STORED_ROWS / store.buckets
        and 0 < metrics["shuffled"] < 50
    )
    changed = store.read().filter("nav != 1")
    assert collect_sorted_rows(changed, "scheme_code", "nav_date") == [
        (7, datetime.date(2020, 1, 2))
    ]


def test_late_candle_upsert_limits_rows_read_and_shuffled(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    expressions = (
        f"id DIV {DAYS}",
        f"timestamp_seconds(id % {DAYS} * 86400)",
        "1D",
        "TIMESTAMP '2021'",
    )
    columns = "instrument_token", "candle_ts", "close_price", "fetched_at"
    append_parquet_file(
        tmp_path,
        CANDLES,
        spark.range(N_STORED_ROWS).selectExpr(*expressions).toDF(*columns).toArrow(),
    )
    stream_price_returns(spark, str(tmp_path), str(tmp_path))
    late_candle_ts = datetime.datetime(1970, 1, 2, tzinfo=datetime.UTC)
    append_parquet_file(tmp_path, CANDLES, [(7, late_candle_ts, 2.0, arrival_time(0))])
    with rows_moved(spark) as metrics:
        result = stream_price_returns(spark, str(tmp_path), str(tmp_path))
    assert (
        0 < metrics["read"] < 2.6 * N_STORED_ROWS / 8
        and 0 < metrics["shuffled"] < 5 * DAYS
    )
    assert collect_sorted_rows(
        result.filter("simple_return != 0"), "simple_return"
    ) == [(-0.5,), (1.0,)]


def test_compacts_only_buckets_over_max_changes_and_expires_old_folders(
    spark, tmp_path
):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, x int", ["id"], buckets=4, max_changes=1
    )
    table.replace(spark.range(100).withColumn("x", F.lit(0)))
    for x in (1, 2):
        table.upsert(spark.range(1).withColumn("x", F.lit(x)))
    (compacted_bucket,) = (path.name for path in tmp_path.glob("*4-snapshot/bucket=*"))
    old_folders = sorted(map(str, tmp_path.glob(f"*[123]-*/{compacted_bucket}")))
    assert table.expired_folders() == old_folders and len(old_folders) == 3
    assert not any(
        folder in file for folder in old_folders for file in table.read().inputFiles()
    )
    reopened = KeyedTable(spark, str(tmp_path), "id bigint, x int", ["id"])
    assert collect_sorted_rows(reopened.read()) == [
        (0, 2),
        *((i, 0) for i in range(1, 100)),
    ]
    assert collect_sorted_rows(
        reopened.read(spark.range(-1, 2).selectExpr("int(id) id"))
    ) == [(0, 2), (1, 0)]
    assert collect_sorted_rows(reopened.read(spark.range(0))) == []


def test_unbucketed_store_raises_instead_of_reading_as_empty(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/0000000001-snapshot")
    (tmp_path / "0000000001-snapshot" / "_COMMITTED").touch()
    with pytest.raises(InputError, match="without buckets"):
        KeyedTable(spark, str(tmp_path), "id bigint", ["id"])


def test_large_bucket_is_written_by_multiple_tasks(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )
    expressions = (
        "id DIV 20",
        "timestamp_seconds(id % 20 * 86400)",
        "id + 1D",
        "TIMESTAMP '2021'",
    )
    columns = "instrument_token", "candle_ts", "close_price", "fetched_at"
    append_parquet_file(
        tmp_path,
        CANDLES,
        spark.range(10_000).selectExpr(*expressions).toDF(*columns).toArrow(),
    )
    assert stream_price_returns(spark, str(tmp_path), str(tmp_path)).count() == 9500
    files_per_bucket = Counter(
        path.parent for path in tmp_path.glob("price_returns/*/bucket=*/part-*")
    )
    assert min(files_per_bucket.values()) > 1
