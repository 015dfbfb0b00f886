"""Consume a raw table as a streaming file source."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tidemark.functions.documents import allow_duplicate_json_keys
from tidemark.operators.dedupe import detect_changes
from tidemark.sources import files
from tidemark.sources.keyed_table import KeyedTable
from tidemark.sources.outputs import Outputs
from tidemark.sources.schemas import InputError, Table
from tidemark.sources.tables import repartition_small_scan
from tidemark.workspace import sized_for


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and micro-batch size options for a stream.

    By default the stream processes all available files and stops. ``every`` sets a trigger
    interval, such as "5 minutes", to keep polling. ``max_files`` limits the files per micro-batch;
    the rest are processed in later batches.
    """

    every: str | None = None
    max_files: int | None = None


def run_stream(
    data_dir: str,
    table: Table,
    outputs: Outputs,
    name: str,
    process_batch: Callable[[DataFrame], None],
    options: StreamOptions = StreamOptions(),
) -> None:
    """Run ``process_batch`` on each batch of new Parquet files, resuming from checkpoint ``name``.

    Partition counts scale with the size of the source and the stored outputs at stream startup.
    """
    spark = outputs.spark
    source = f"{table.name}.parquet"
    if not files.exists(spark, files.join_path(data_dir, source)):
        raise InputError(f"{data_dir} holds no {source} to follow")
    allow_duplicate_json_keys(spark)
    reader = spark.readStream.schema(table.schema)
    if options.max_files:
        reader = reader.option("maxFilesPerTrigger", options.max_files)
    # A glob pattern lets the source be either a single file or a directory.
    stream = reader.parquet(files.join_path(data_dir, "{" + source + "}"))
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer = (
        stream.writeStream.foreachBatch(
            lambda batch, _: process_batch(repartition_small_scan(batch, table))
        )
        .option("checkpointLocation", outputs.path(f"_streams/{name}"))
        .trigger(**trigger)
    )
    with sized_for(spark, files.join_path(data_dir, source), outputs.folder):
        query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def upsert_latest(
    table: KeyedTable, batch: DataFrame, value_col: str, timestamp_col: str
) -> None:
    """Upsert the rows of a materialized batch that are new or supersede the stored row."""
    existing = table.read(batch.select(*table.keys))
    table.upsert(detect_changes(batch, existing, table.keys, value_col, timestamp_col))
