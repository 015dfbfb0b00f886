"""Locate, read and validate the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.sources import files
from tidemark.sources.csv_files import read_csv
from tidemark.sources.schemas import InputError, Table, require_columns


def table_paths(data_dir: str, *tables: Table) -> list[str]:
    """Return candidate file or directory paths: ``<name>.parquet``, then ``<name>.csv``."""
    return [
        files.join_path(data_dir, f"{t.name}.{ext}")
        for t in tables
        for ext in ("parquet", "csv")
    ]


def has_table(spark: SparkSession, data_dir: str, table: Table) -> bool:
    """Return whether the table exists in ``data_dir``."""
    return any(files.exists(spark, path) for path in table_paths(data_dir, table))


def locate_table(spark: SparkSession, data_dir: str, table: Table) -> str:
    """Return the table's path, or raise ``InputError`` if it does not exist."""
    for path in table_paths(data_dir, table):
        if files.exists(spark, path):
            return path
    raise InputError(
        f"{data_dir} holds neither {table.name}.parquet nor {table.name}.csv"
    )


def read_table(
    spark: SparkSession, data_dir: str, table: Table, csv_path: str | None = None
) -> DataFrame:
    """Read a raw table with its declared schema, from ``csv_path`` if given, else ``data_dir``.

    Raises ``InputError`` if a declared column is missing, since Spark would read it as null.
    """
    path = csv_path or locate_table(spark, data_dir, table)
    if csv_path or path.endswith(".csv"):
        return repartition_small_scan(
            read_csv(spark, path, table.schema, table.header_aliases), table
        )
    df = spark.read.schema(table.schema).parquet(path)
    require_columns(spark.read.parquet(path).columns, df.columns, path)
    return repartition_small_scan(df, table)


def repartition_small_scan(df: DataFrame, table: Table) -> DataFrame:
    """Repartition a scan with too few splits to keep the cores busy. Large scans are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if table.spread_by and 2 * df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism, *table.spread_by)
    return df


def check_tables(spark: SparkSession, data_dir: str, *tables: Table) -> None:
    """Raise ``InputError`` on a missing table, a missing column or a data type mismatch."""
    for table in tables:
        path = locate_table(spark, data_dir, table)
        if path.endswith(".csv"):
            actual_schema = read_csv(
                spark, path, table.schema, table.header_aliases
            ).schema
        else:
            actual_schema = spark.read.parquet(path).schema
        expected_schema = StructType.fromDDL(table.schema)
        require_columns(actual_schema.names, expected_schema.names, path)
        for field in expected_schema:
            if actual_schema[field.name].dataType != field.dataType:
                raise InputError(
                    f"{path} has {actual_schema[field.name].simpleString()}, "
                    f"but {field.simpleString()} is declared"
                )
