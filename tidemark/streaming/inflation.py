"""Streaming forecast error metrics over inflation releases and revisions."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.statistics import mae, rmse
from tidemark.operators.dedupe import keep_latest
from tidemark.plans.inflation.panel import CUTOFF
from tidemark.plans.inflation.series import SERIES, cpi_figures
from tidemark.sources.keyed_table import KeyedTable
from tidemark.sources.outputs import Outputs
from tidemark.sources.schemas import INFLATION
from tidemark.streaming.feed import StreamOptions, run_stream, upsert_latest
from tidemark.workspace import materialize

_FIGURES_SCHEMA = (
    "series_id bigint, month_start date, figure double, released_at timestamp"
)
_ERRORS_SCHEMA = (
    "series_id bigint, forecast double, n_months int, rmse double, mae double"
)


def naive_forecast_errors(figures: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Compute RMSE and MAE per series, forecasting with the last value up to ``cutoff``."""
    is_train = F.col("month_start") <= cutoff
    forecast = F.last(F.when(is_train, F.col("figure")), ignorenulls=True).over(
        SERIES.so_far
    )
    holdout = figures.withColumn("forecast", forecast).filter(
        ~is_train & F.isnotnull("forecast")
    )
    return holdout.groupBy("series_id", "forecast").agg(
        F.count("*").cast("int").alias("n_months"),
        rmse("figure", "forecast").alias("rmse"),
        mae("figure", "forecast").alias("mae"),
    )


def stream_forecast_errors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime.date = CUTOFF,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Recompute naive forecast errors for each series with incoming releases."""
    outputs = Outputs(spark, output_dir)
    path = outputs.path("inflation_figures")
    figures_table = KeyedTable(spark, path, _FIGURES_SCHEMA, SERIES.row_key)
    name = f"forecast_errors_{cutoff:%Y_%m}"
    errors_table = KeyedTable(spark, outputs.path(name), _ERRORS_SCHEMA, SERIES.keys)

    def process_batch(releases: DataFrame) -> None:
        monthly = cpi_figures(releases).filter(F.dayofmonth("month_start") == 1)
        updates = materialize(
            keep_latest(monthly, SERIES.row_key, "figure", "released_at")
        )
        upsert_latest(figures_table, updates, "figure", "released_at")
        affected_series = updates.select("series_id").distinct()
        errors_table.upsert(
            naive_forecast_errors(figures_table.read(affected_series), cutoff)
        )

    run_stream(data_dir, INFLATION, outputs, name, process_batch, pace)
    return errors_table.read()
