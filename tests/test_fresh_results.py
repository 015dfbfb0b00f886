"""Check that results reflect fetched and updated inputs, and invalid inputs never overwrite them."""

import json

import pyarrow as pa
import pytest

from tests import odd_tables
from tests.support import (
    append_parquet_file,
    assert_close,
    assert_results_equal,
    arrival_time,
    collect_sorted_rows,
)
from tidemark.plans.funds import responses, workflow
from tidemark.plans.funds.history_files import FEED_COLUMNS
from tidemark.plans.funds.performance import annual_performance
from tidemark.sources.fetch import REQUESTS_PER_SAVE, live_service
from tidemark.sources.outputs import Outputs
from tidemark.sources.schemas import (
    BROKER_FUNDS,
    NAV_PAYLOADS,
    NAV_QUOTES,
    SCHEME_PAGES,
    SCHEMES,
    InputError,
)

METRICS = ("scheme_code", "year", "n_obs", "annualized_return", "annualized_volatility")
NAVS = {"31-12-2021": "100.1", "03-01-2022": "100.0", "04-01-2022": "100.2"}
EXPECTED = [(1, 2022, 2, 0.134068, 0.033664)]


def body(navs):
    items = [{"date": date, "nav": nav} for date, nav in navs.items()]
    return json.dumps({"meta": {"scheme_code": 1}, "data": items})


def stub_nav_service(navs):
    response_body = body(navs)
    return live_service(lambda url, timeout: (200, response_body), concurrency=1)


@pytest.fixture
def folders(tmp_path):
    """Return a data directory with one scheme and no NAVs, and an output directory path."""
    data_dir = tmp_path / "data"
    append_parquet_file(
        data_dir, SCHEMES, [(1, odd_tables.EDGE_CASE_STRINGS[3], "A", None)]
    )
    append_parquet_file(
        data_dir,
        SCHEME_PAGES,
        [(1, arrival_time(0), '[{"schemeCode": 1, "isinGrowth": "A"}]')],
    )
    append_parquet_file(
        data_dir, BROKER_FUNDS, [("A", "House", "Fund", None, None, None, None)]
    )
    return data_dir, tmp_path / "out"


def test_extract_and_workflow_use_fetched_responses(spark, folders):
    data_dir, out_dir = folders
    responses.nav_fetch_resume(
        spark, str(data_dir), str(out_dir), service=stub_nav_service(NAVS)
    )
    assert (
        responses.nav_history_extract(spark, str(data_dir), str(out_dir)).count() == 3
    )
    result_df = workflow.fund_performance_end_to_end(spark, str(data_dir), str(out_dir))
    assert_close(collect_sorted_rows(result_df, *METRICS), EXPECTED, atol=1e-6)

    scheme_list_files = set(out_dir.glob("scheme_list.csv/part-*"))
    append_parquet_file(
        data_dir,
        NAV_PAYLOADS,
        [(1, 1, "url", arrival_time(0), 200, body({"05-01-2022": "99"}))],
    )
    rerun_df = workflow.fund_performance_end_to_end(spark, str(data_dir), str(out_dir))
    assert collect_sorted_rows(rerun_df, "n_obs") == [(3,)]
    assert scheme_list_files == set(out_dir.glob("scheme_list.csv/part-*"))


def test_workflow_fetches_missing_navs(spark, folders):
    result_df = workflow.fund_performance_end_to_end(
        spark, *map(str, folders), service=stub_nav_service(NAVS)
    )
    assert_close(collect_sorted_rows(result_df, *METRICS), EXPECTED, atol=1e-6)


def test_history_csv_in_feed_format_matches_fetched_performance(spark, folders):
    data_dir, out_dir = map(str, folders)
    fetched_df = workflow.nav_fetch_to_performance(
        spark, data_dir, out_dir, service=stub_nav_service(NAVS)
    )
    assert_close(collect_sorted_rows(fetched_df, *METRICS), EXPECTED, atol=1e-6)
    saved_csv = "".join(
        path.read_text() for path in folders[1].glob("feed_history.csv/part-*")
    )
    assert (
        saved_csv.startswith(",".join(FEED_COLUMNS))
        and ",03-01-2022,100.0\n" in saved_csv
    )

    quotes = [
        *NAVS.items(),
        ("4-1-2022", "7"),
        ("05-01-2022", "N.A."),
        ("06-01-2022", "0"),
    ]
    lines = [f"{i},1{',' * 10}{date},{nav}" for i, (date, nav) in enumerate(quotes)]
    custom_csv_path = folders[0] / "own.csv"
    custom_csv_path.write_text("\n".join([",".join(["SNo.", *FEED_COLUMNS]), *lines]))
    for job in (workflow.nav_fetch_to_performance, annual_performance):
        assert_results_equal(
            job(spark, data_dir, history_csv=str(custom_csv_path)), fetched_df
        )


def test_rejects_invalid_input_before_writing_output(spark, folders):
    data_dir, out_dir = folders
    append_parquet_file(
        data_dir, NAV_QUOTES, pa.table({"scheme_code": [1], "nav_date": ["03-01-2022"]})
    )
    (data_dir / "short.csv").write_text("schemeCode_NAV,date\n1,03-01-2022\n")
    (data_dir / "unreadable.csv").write_text(
        "scheme_code,nav_date,nav,fetched_at\n1,3 Jan 22,9,\n"
    )
    expected_errors = {
        None: "lacks the columns fetched_at, nav",
        str(data_dir / "short.csv"): "lacks the columns .*nav",
        str(data_dir / "unreadable.csv"): "No row",
    }
    for history_csv, error_pattern in expected_errors.items():
        with pytest.raises(InputError, match=error_pattern):
            annual_performance(spark, str(data_dir), str(out_dir), history_csv)
    assert not out_dir.exists()


def test_interrupted_fetch_preserves_completed_batches_by_default(spark, folders):
    data_dir, out_dir = folders
    append_parquet_file(
        data_dir,
        SCHEMES,
        [(code, None, "A", None) for code in range(2, 3 * REQUESTS_PER_SAVE)],
    )
    services = iter([stub_nav_service(NAVS)])
    with pytest.raises(StopIteration):
        responses.nav_fetch_resume(
            spark,
            str(data_dir),
            str(out_dir),
            service=lambda batch: next(services)(batch),
        )
    saved_count = responses.load_saved_responses(Outputs(spark, str(out_dir))).count()
    assert saved_count == pytest.approx(REQUESTS_PER_SAVE, rel=0.25)


def test_performance_output_is_sorted_by_scheme_and_year(
    spark, data_dir, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    saved_df = annual_performance(spark, data_dir, str(tmp_path))
    rows = saved_df.select("_metadata.file_name", "scheme_code", "year").collect()
    keys = [tuple(row[1:]) for row in sorted(rows, key=lambda row: row.file_name)]
    assert keys == sorted(keys) and len({row.file_name for row in rows}) > 1
