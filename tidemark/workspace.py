"""Helpers for the shared scratch directory, DataFrame materialization and partition sizing."""

import atexit
import math
import tempfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 100_000

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ADVISORY_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_MIN_SCAN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
# Approximate ratio of shuffle size to Parquet size for the same rows.
_SHUFFLE_EXPANSION_FACTOR = 4


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out. It then gets a temporary folder
    that lasts as long as the process.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and urlparse(configured_dir).path.rstrip("/") not in (
        current_dir or ""
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        sc.setCheckpointDir(configured_dir or _local_temp_folder(sc.master))
    return configured_dir or sc.getCheckpointDir()


def _local_temp_folder(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="tidemark-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def new_run_folder(spark: SparkSession) -> str:
    """Create a subdirectory of the shared directory that is deleted on application exit."""
    return files.make_session_folder(spark, shared_folder(spark))


def materialize(df: DataFrame, release_shuffles: bool = False) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so it survives executor loss.

    With ``release_shuffles``, Spark deletes the upstream shuffle files immediately.
    """
    shared_folder(df.sparkSession)
    if release_shuffles:
        # A DataFrame captures this setting when it is created.
        with _temporarily_enable(df.sparkSession, _SHUFFLE_CLEANUP_SETTING):
            df = df.select("*")
    return df.checkpoint()


def cleanup_shuffle_files(spark: SparkSession) -> None:
    """Trigger a JVM garbage collection to clean up unreferenced shuffle files, such as MLlib's.

    Spark detects them only during garbage collection, which it forces just every 30 minutes.
    """
    spark._jvm.System.gc()


@contextmanager
def _temporarily_enable(spark: SparkSession, setting: str) -> Iterator[None]:
    if spark.conf.get(setting) == "true":
        yield
        return
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, "false")


def write_table(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table, by default in the shared directory, and read it back.

    Like ``materialize`` this truncates the lineage, but it suits larger results: the table is
    compressed, supports column pruning and has a known size. Spark deletes the upstream shuffle
    files immediately, so they do not accumulate on executor disks during a long job.
    """
    spark = df.sparkSession
    path = path or files.join_path(new_run_folder(spark), "table")
    with _temporarily_enable(spark, _SHUFFLE_CLEANUP_SETTING):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, int]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def estimate_partitions(spark: SparkSession, *paths: str) -> int:
    """Estimate the shuffle partition count for ``paths`` from the advisory partition size."""
    java_utils = spark._jvm.org.apache.spark.network.util.JavaUtils
    advisory_bytes = java_utils.byteStringAsBytes(
        spark.conf.get(_ADVISORY_SIZE_SETTING)
    )
    n_bytes = sum(
        files.total_bytes(spark, path) for path in paths if files.exists(spark, path)
    )
    return math.ceil(_SHUFFLE_EXPANSION_FACTOR * n_bytes / advisory_bytes)


@contextmanager
def sized_for(spark: SparkSession, *paths: str) -> Iterator[None]:
    """Temporarily raise scan and shuffle partition counts to at least :func:`estimate_partitions`.

    Adaptive query execution coalesces small partitions but never splits those of an aggregation or
    window. With a fixed partition count, every task would sort a fixed fraction of the table.
    """
    target = estimate_partitions(spark, *paths)
    defaults = {
        _MIN_SCAN_PARTITIONS_SETTING: spark.sparkContext.defaultParallelism,
        _INITIAL_PARTITIONS_SETTING: shuffle_partitions(spark),
    }
    too_low = [
        name
        for name, n in defaults.items()
        if int(spark.conf.get(name, None) or n) < target
    ]
    with configured(spark, dict.fromkeys(too_low, target)):
        yield


def ensure_min_partitions(
    df: DataFrame, keys: Sequence[str], min_partitions: int
) -> DataFrame:
    """Ensure that a downstream join or aggregation on ``keys`` uses at least ``min_partitions``.

    Unlike :func:`sized_for`, this is part of the query plan, so it applies whenever ``df`` runs.
    """
    if min_partitions <= shuffle_partitions(df.sparkSession):
        return df
    return df.repartition(min_partitions, *keys)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count a saved or materialized ``df`` and broadcast it if it has at most ``max_rows`` rows."""
    return F.broadcast(df) if df.count() <= max_rows else df


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], object], max_workers: int | None = None
) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    ``max_workers`` limits the concurrency; by default all actions run at once.
    """
    shared_folder(spark)
    with ThreadPoolExecutor(max_workers or len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
