"""Helpers for building small test inputs and comparing results."""

import datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.duckdb_sql import duckdb_sql
from tidemark.sources.schemas import Table


def day(iso_date: str) -> datetime.date:
    return datetime.date.fromisoformat(iso_date)


def month(index: int, first_year: int = 2013) -> datetime.date:
    return datetime.date(first_year + index // 12, index % 12 + 1, 1)


def arrival_time(hours: float) -> datetime.datetime:
    """Return an arrival timestamp offset by ``hours`` from 2026-01-01 00:00 UTC."""
    return datetime.datetime(2026, 1, 1, tzinfo=datetime.UTC) + datetime.timedelta(
        hours=hours
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted by all selected columns with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def append_parquet_file(
    data_dir: Path, table: Table, rows: list[tuple] | pa.Table
) -> None:
    """Append one Parquet file to a raw table in ``data_dir``."""
    if not isinstance(rows, pa.Table):
        schema = to_arrow_schema(StructType.fromDDL(table.schema))
        rows = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
    table_dir = data_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def run_duckdb_query(data_dir: str | Path, query_name: str) -> pa.Table:
    """Run one of the library's DuckDB queries against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(duckdb_sql(query_name)).to_arrow_table()


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def to_sorted_pandas(result: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert a result to pandas, sorted by its non-float columns and then its float columns."""
    table = _as_arrow(result)
    sort_columns = sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    )
    return table.sort_by([(name, "ascending") for name in sort_columns]).to_pandas()


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, atol: float = 1e-12
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual_table = _as_arrow(actual)
    expected_table = _as_arrow(expected)
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected_table.schema
    ]
    assert [column.null_count for column in actual_table] == [
        column.null_count for column in expected_table
    ]
    pd.testing.assert_frame_equal(
        to_sorted_pandas(actual_table),
        to_sorted_pandas(expected_table),
        rtol=1e-9,
        atol=atol,
    )


def assert_close(actual, expected, atol: float = 1e-9) -> None:
    """Assert that numbers match within tolerance, treating both None and NaN as null."""
    np.testing.assert_allclose(
        np.array(actual, dtype=float),
        np.array(expected, dtype=float),
        rtol=1e-7,
        atol=atol,
    )
