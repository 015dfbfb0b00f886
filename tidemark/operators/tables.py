"""Reshape, clean and profile DataFrames."""

import datetime
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StructField,
    StructType,
)

from tidemark.functions.numeric import finite_or_null


def conform_to_schema(
    df: DataFrame, schema: str, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename, select and cast to ``schema``. Failed casts and non-finite values become null."""

    def cast_field(field: StructField) -> Column:
        value = F.col(field.name).try_cast(field.dataType)
        return (finite_or_null(value) if _is_floating(field) else value).alias(
            field.name
        )

    renamed_df = df.withColumnsRenamed(dict(renames or {}))
    return renamed_df.select(*map(cast_field, StructType.fromDDL(schema)))


def _is_floating(field: StructField) -> bool:
    return isinstance(field.dataType, DoubleType | FloatType)


def _is_numeric(field: StructField) -> bool:
    return isinstance(field.dataType, NumericType)


def with_column_no_inline(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column, evaluating an expensive expression (such as parsing) only once per row.

    The optimizer inlines projected expressions into downstream filters, but not generator output.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def drop_missing(
    df: DataFrame, subset: Sequence[str] | None = None, how: str = "any"
) -> DataFrame:
    """Drop rows where 'any' or 'all' of the ``subset`` columns (default: all columns) are null.

    Unlike ``dropna``, this filter is pushed down to Parquet scans and plans quickly on wide tables.
    """
    predicates = [f"`{name}` IS NOT NULL" for name in subset or df.columns]
    return df.filter({"any": " AND ", "all": " OR "}[how].join(predicates))


def between_dates(
    df: DataFrame, date_col: str, start: datetime.date, end: datetime.date
) -> DataFrame:
    """Filter to rows dated between ``start`` and ``end``, inclusive."""
    return df.filter(F.col(date_col).between(start, end))


def tag(df: DataFrame, **constants: object) -> DataFrame:
    """Add constant columns."""
    return df.withColumns({name: F.lit(value) for name, value in constants.items()})


def unpivot_quote_field(
    wide_df: DataFrame, date_col: str, field: str, tickers: Sequence[str]
) -> DataFrame:
    """Unpivot ``<field>_<ticker>`` columns into (date, ticker, field) rows."""
    columns = [F.col(f"{field}_{ticker}").alias(ticker) for ticker in tickers]
    return wide_df.unpivot(date_col, columns, "ticker", field)


def stage_counts(df: DataFrame, count_exprs: Mapping[str, Column]) -> DataFrame:
    """Compute each pipeline stage's row count and percentage of the first stage in one pass.

    ``count_exprs`` maps each stage to the number of rows that one row of ``df`` yields by then.
    """
    totals = df.agg(
        *[
            F.coalesce(F.sum(n.cast("bigint")), F.lit(0)).alias(s)
            for s, n in count_exprs.items()
        ]
    )
    first_count = F.col(next(iter(count_exprs)))
    stage_structs = [
        F.struct(
            F.lit(step).alias("step"),
            F.lit(stage).alias("stage"),
            F.col(stage).alias("n_rows"),
            F.try_divide(100.0 * F.col(stage), first_count).alias("pct_of_first"),
        )
        for step, stage in enumerate(count_exprs, start=1)
    ]
    return totals.select(F.inline(F.array(*stage_structs)))


def profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its type, row, null and exact distinct counts, and range.

    The range applies only to numeric columns. Distinct counts are skipped for floating-point ones.
    """

    def build_cell_struct(field: StructField) -> Column:
        value, null = F.col(field.name), F.lit(None)
        return F.struct(
            F.lit(field.name).alias("column_name"),
            value.isNull().alias("is_null"),
            (null if _is_floating(field) else value).cast("string").alias("text"),
            (value if _is_numeric(field) else null).cast("double").alias("number"),
        )

    long_df = df.select(F.inline(F.array(*map(build_cell_struct, df.schema))))
    column_stats = long_df.groupBy("column_name").agg(
        F.count("*").alias("n_rows"),
        F.count_if("is_null").alias("n_null"),
        F.count_distinct("text").alias("n_distinct"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
    )
    type_map = F.create_map(
        *[F.lit(part) for name_and_type in df.dtypes for part in name_and_type]
    )
    schema_df = df.sparkSession.tvf.explode(type_map).toDF("column_name", "data_type")
    n_distinct = F.when(
        ~F.col("data_type").isin("double", "float"), F.col("n_distinct")
    )
    return (
        schema_df.join(column_stats, "column_name", "left")
        .fillna(0, ["n_rows", "n_null", "n_distinct"])
        .withColumn("n_distinct", n_distinct)
    )
