"""Streaming results match batch regardless of arrival order, batch boundaries and restarts."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import (
    append_parquet_file,
    assert_results_equal,
    run_duckdb_query,
    arrival_time,
)
from tidemark.sources.schemas import (
    CANDLES,
    FOOD_INFLATION,
    INFLATION,
    NAV_PAYLOADS,
    NAV_QUOTES,
)
from tidemark.streaming.inflation import stream_forecast_errors
from tidemark.streaming.nav import stream_latest_nav, stream_nav_ingest
from tidemark.streaming.prices import stream_monthly_closes, stream_price_returns

# (streaming job, source table, last output table written)
STREAMS = [
    (stream_nav_ingest, NAV_PAYLOADS, "response_quarantine"),
    (stream_latest_nav, NAV_QUOTES, "latest_nav"),
    (stream_price_returns, CANDLES, "price_returns"),
    (stream_monthly_closes, CANDLES, "monthly_closes"),
    (stream_forecast_errors, INFLATION, "forecast_errors"),
]


def test_late_candle_updates_only_adjacent_rows(spark, tmp_path):
    input_dir = tmp_path / "feed"
    output_dir = tmp_path / "out"
    append_parquet_file(
        input_dir,
        CANDLES,
        [
            (1, arrival_time(24 * d), 10.0 + d, arrival_time(0))
            for d in range(0, 900, 100)
        ],
    )
    stream_price_returns(spark, str(input_dir), str(output_dir))
    append_parquet_file(
        input_dir, CANDLES, [(1, arrival_time(24 * 450), 7.0, arrival_time(1))]
    )
    result_df = stream_price_returns(spark, str(input_dir), str(output_dir))
    assert_results_equal(result_df, run_duckdb_query(input_dir, "stream_price_returns"))
    changes = pq.read_table(next(output_dir.glob("price_returns/*-changes")))
    assert sorted(changes["closing_value"].to_pylist()) == [7.0, 410.0, 510.0]
