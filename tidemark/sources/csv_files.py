"""Lossless CSV I/O that preserves quotes, line breaks, whitespace, and nulls vs. empty strings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tidemark.functions.text import parse_date
from tidemark.sources.schemas import require_columns

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
_WRITE_OPTIONS = {
    **_DIALECT,
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    # Multiline CSV files are not splittable, so cap their size.
    "maxRecordsPerFile": 1_000_000,
}
_READ_OPTIONS = {
    **_DIALECT,
    "multiLine": True,
    # An unquoted empty field is always null. Spark also reads "" as null unless nullValue is
    # overridden, so use a pair of Unicode noncharacters as a sentinel.
    "nullValue": chr(0xFDD0) * 2,
}


def write_csv(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    compression: str | None = None,
) -> None:
    """Write a CSV directory with a header row in every file and no index column."""
    df.write.mode(mode).options(**_WRITE_OPTIONS).csv(path, compression=compression)


def reload_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read :func:`write_csv` output. A header that does not match ``schema`` is an error."""
    return spark.read.options(**_READ_OPTIONS, lineSep="\n", enforceSchema=False).csv(
        path, schema
    )


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from a CSV header."""
    return spark.read.options(**_READ_OPTIONS).csv(path).columns


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    header_aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the columns in ``schema`` from any CSV, matching them by header name.

    Extra columns, such as a saved row index, are ignored. Dates may use any format supported by
    ``parse_date``. Values of the wrong type become null.
    """
    target_schema = StructType.fromDDL(schema)
    aliases = header_aliases or {}
    header = [aliases.get(name, name) for name in read_csv_header(spark, path)]
    require_columns(header, target_schema.names, path)
    date_cols = [field.name for field in target_schema if field.dataType == DateType()]
    non_date_fields = {
        field.name: field for field in target_schema if field.name not in date_cols
    }
    read_schema = StructType(
        [non_date_fields.get(n, StructField(n, StringType())) for n in header]
    )
    df = (
        spark.read.options(**_READ_OPTIONS)
        .csv(path, read_schema)
        .select(*target_schema.names)
    )
    return df.withColumns({name: parse_date(F.trim(name)) for name in date_cols})
