"""Upserts on plain Parquet, partitioned by a hash bucket of the first key column."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators.dedupe import keep_max_by, upsert_rows
from tidemark.operators.panel import task_count
from tidemark.sources import files
from tidemark.sources.schemas import InputError
from tidemark.workspace import (
    MAX_BROADCAST_ROWS,
    estimate_partitions,
    ensure_min_partitions,
)

_COMMITTED = "_COMMITTED"
_MIN_BUCKETS = 8


class KeyedTable:
    """A merge-on-read table with one row per key. Each bucket is a snapshot followed by deltas.

    Each write goes to a new versioned directory and is committed once its marker file, which lists
    the directories of every bucket, is fully written. An interrupted write therefore leaves the
    table unchanged, and an upsert writes only the changed rows. A bucket with more than
    ``max_changes`` deltas is compacted independently. Concurrent writers are not supported.

    The first write fixes the number of ``buckets``, which defaults to the shuffle partition count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        buckets: int | None = None,
        max_changes: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)
        self.buckets = (
            len(self._layout()) or buckets or max(task_count(spark), _MIN_BUCKETS)
        )
        self.max_changes = max_changes

    def exists(self) -> bool:
        """Return whether the table has a committed write."""
        return bool(self._layout())

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the returned DataFrame.

        ``keys_df`` must be saved or materialized and contain the first key column, plus optionally
        other key columns. If given, only matching rows are returned and other buckets are pruned.
        """
        layout = self._layout()
        if keys_df is None or not layout:
            return self._rows(enumerate(layout))
        first_key = F.col(self.keys[0])
        key_stats = (
            F.count("*"),
            F.collect_set(self._bucket()),
            F.min(first_key),
            F.max(first_key),
        )
        n_rows, bucket_ids, min_key, max_key = keys_df.agg(*key_stats).first()
        key_filter = F.broadcast(keys_df) if n_rows <= MAX_BROADCAST_ROWS else keys_df
        df = self._rows(((bucket, layout[bucket]) for bucket in bucket_ids), key_filter)
        return df.filter(first_key.between(min_key, max_key))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._commit(rows.select(*self.schema.names), replaced=range(self.buckets))

    def upsert(self, rows: DataFrame, notes: Sequence[str] = ()) -> DataFrame:
        """Upsert ``rows``, which must have unique, non-null keys, and return them as written.

        ``notes`` names extra columns that are stored with this commit only.
        """
        replaced = () if self.exists() else range(self.buckets)
        written = self._commit(rows.select(*self.schema.names, *notes), replaced)
        layout = enumerate(self._layout())
        if to_compact := {
            b: dirs for b, dirs in layout if len(dirs) > self.max_changes + 1
        }:
            self._commit(self._rows(to_compact.items()), list(to_compact))
        return written

    def expired_folders(self) -> list[str]:
        """List unreferenced directories, which can be deleted once earlier readers finish."""
        active = {
            self._part(name, b)
            for b, names in enumerate(self._layout())
            for name in names
        }
        all_paths = (
            self._part(n, b) for n in self._folder_names() for b in self._buckets_in(n)
        )
        return [path for path in all_paths if path not in active]

    def _bucket(self) -> Column:
        field = self.schema[self.keys[0]]
        return F.pmod(
            F.xxhash64(F.col(field.name).cast(field.dataType)), F.lit(self.buckets)
        )

    def _commit(self, rows: DataFrame, replaced: Sequence[int]) -> DataFrame:
        versions = [int(name.split("-")[0]) for name in self._folder_names()]
        name = f"{max(versions, default=0) + 1:010d}-{'snapshot' if replaced else 'changes'}"
        path = files.join_path(self.path, name)
        # Rebalancing splits large buckets across tasks, so no task sorts a fixed fraction of the
        # table.
        df = rows.withColumn("bucket", self._bucket()).hint("rebalance", "bucket")
        df.sortWithinPartitions("bucket", *self.keys).write.parquet(
            path, partitionBy="bucket"
        )
        layout = self._layout() or [[] for _ in range(self.buckets)]
        for bucket in replaced:
            layout[bucket] = []
        for bucket in self._buckets_in(name):
            layout[bucket].append(name)
        files.write_text(
            self.spark, files.join_path(path, _COMMITTED), json.dumps(layout) + "\n"
        )
        return self.spark.read.schema(rows.schema).parquet(path).select(*rows.columns)

    def _folder_names(self) -> list[str]:
        return [
            name
            for name in files.list_names(self.spark, self.path)
            if name[0].isdigit()
        ]

    def _buckets_in(self, name: str) -> list[int]:
        parts = files.list_names(self.spark, files.join_path(self.path, name))
        return [
            int(part.removeprefix("bucket="))
            for part in parts
            if part.startswith("bucket=")
        ]

    def _part(self, name: str, bucket: int) -> str:
        return files.join_path(self.path, f"{name}/bucket={bucket}")

    def _layout(self) -> list[list[str]]:
        """Read each bucket's directories, oldest first, from the latest complete commit marker."""
        for name in reversed(self._folder_names()):
            path = files.join_path(self.path, name)
            marker = files.read_text(self.spark, files.join_path(path, _COMMITTED))
            if marker and marker.endswith("\n"):
                return json.loads(marker)
            if marker == "" and any(
                n[:5] == "part-" for n in files.list_names(self.spark, path)
            ):
                raise InputError(
                    f"{self.path} was written without buckets; rebuild it elsewhere"
                )
        return []

    def _rows(
        self, buckets: Iterable[tuple[int, list[str]]], keys_df: DataFrame | None = None
    ) -> DataFrame:
        def read_paths(paths: list[str]) -> DataFrame:
            df = self.spark.read.schema(self.schema).parquet(*paths)
            df = df.withColumn("_file", F.col("_metadata.file_path"))
            return (
                df
                if keys_df is None
                else df.join(keys_df, keys_df.columns, "left_semi")
            )

        bucket_paths = [
            [self._part(name, b) for name in names] for b, names in buckets if names
        ]
        df = read_paths([paths[0] for paths in bucket_paths])
        if delta_paths := [path for paths in bucket_paths for path in paths[1:]]:
            min_partitions = (
                estimate_partitions(self.spark, self.path) if keys_df is None else 1
            )
            deltas = ensure_min_partitions(
                read_paths(delta_paths), self.keys, min_partitions
            )
            # Directories sort by version, so the maximum file path holds each key's latest row.
            df = upsert_rows(df, keep_max_by(deltas, self.keys, ["_file"]), self.keys)
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins with it.
        return (df if bucket_paths else df.limit(0)).select(*self.schema.names)
