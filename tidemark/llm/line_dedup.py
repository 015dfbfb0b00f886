"""Incremental, reversible line deduplication across documents.

A line's key is the line with leading and trailing ASCII whitespace stripped and A-Z lower-cased.
A key is shared if it meets the minimum length and appears in two or more documents. Shared lines
are kept only in their owner, the document with the smallest id that contains them. Keys are
compared by 128-bit hashes.
"""

import json
import math
import uuid
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from tidemark.functions.arrays import bind
from tidemark.llm.cuckoo import CuckooFilter
from tidemark.llm.rows import (
    explode_rows,
    row_key,
    text_or_empty,
    unique_column_name,
    utf8_bytes,
)
from tidemark.operators.joins import salted_lookup
from tidemark.sources import files
from tidemark.workspace import (
    broadcast_if_small,
    new_run_folder,
    shuffle_partitions,
    write_table,
)

_KEY = ["high", "low"]
_TABLE_SCHEMAS = {
    "references": "high bigint, low bigint, doc_id bigint, sign bigint",
    "counts": "high bigint, low bigint, n_before bigint, n_docs bigint, owner bigint, version int",
    "filters": "shard int, n_buckets int, room bigint, slots binary, version int",
}
_MAX_PROBES_PER_TASK = 1_000_000
_MAX_KEYS_PER_SHARD = 1_000_000
_MAX_BROADCAST_SHARDS = 2_000_000


def _line_keys(
    min_chars: int, text: bytes
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return line numbers and both hash halves for keys of at least ``min_chars`` code points."""
    line_numbers, digests = [], []
    for line_number, line in enumerate(text.lower().split(b"\n")):
        key = line.strip()
        if len(key) >= 4 * min_chars or len(key.decode(errors="replace")) >= min_chars:
            line_numbers.append(line_number)
            digests.append(xxh3_128_digest(key))
    hash_halves = np.frombuffer(b"".join(digests), "<i8")
    return np.array(line_numbers, np.int32), hash_halves[::2], hash_halves[1::2]


def _semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Left semi join ``rows`` to ``keys``, broadcasting ``keys`` if small to avoid a shuffle."""
    return rows.join(broadcast_if_small(keys), keys.columns, "left_semi")


def _net_references(references: DataFrame) -> DataFrame:
    """Sum signed references per key and document, dropping those that net to zero."""
    summed = references.groupBy(*_KEY, "doc_id").agg(F.sum("sign").alias("sign"))
    return summed.where(F.col("sign") != 0)


def _shared_status_delta() -> Column:
    """Return 1 if an updated count's key became shared, -1 if it is no longer shared, else 0."""
    return (F.col("n_docs") >= 2).cast("int") - (F.col("n_before") >= 2).cast("int")


def _materialize_shard_table(rows: DataFrame) -> DataFrame:
    """Materialize a table with one row per shard, and mark it for broadcast if it is small."""
    return broadcast_if_small(write_table(rows), _MAX_BROADCAST_SHARDS)


def _load_filter(filter_rows: pa.Table) -> CuckooFilter:
    return CuckooFilter.from_bytes(
        filter_rows["slots"][0].as_py(), filter_rows["n_buckets"][0].as_py()
    )


@dataclass(frozen=True)
class _State:
    """Metadata for one index version: its settings and part folders, oldest first.

    Filters written before version ``sharded_at`` use a different shard count and are invalid.
    """

    min_chars: int
    shards: int
    version: int = 0
    parts: tuple[str, ...] = ()
    n_shared: int = 0
    sharded_at: int = 0

    def next(self) -> "_State":
        part = f"{self.version + 1:08d}-{uuid.uuid4().hex}"
        return replace(self, version=self.version + 1, parts=(*self.parts, part))

    def grown(self, delta: int) -> "_State":
        """Return a state with ``delta`` more shared keys, resharded to 50% load if overfull."""
        state = replace(self, n_shared=self.n_shared + delta)
        required_shards = math.ceil(state.n_shared / _MAX_KEYS_PER_SHARD)
        if required_shards <= self.shards:
            return state
        return replace(state, shards=2 * required_shards, sharded_at=self.version)

    def with_shard(self, df: DataFrame) -> DataFrame:
        return df.withColumn("shard", F.pmod("high", F.lit(self.shards)).cast("int"))

    def newest(self, rows: DataFrame, key_cols: list[str]) -> DataFrame:
        """Return the latest version of each key across all parts."""
        if len(self.parts) < 2:
            return rows
        value_cols = [name for name in rows.columns if name not in key_cols]
        return rows.groupBy(*key_cols).agg(
            *(F.max_by(name, "version").alias(name) for name in value_cols)
        )


class LineIndex:
    """An index from lines to documents, stored in ``folder`` (a scratch folder by default).

    The index consists of three Parquet tables. ``references`` maps keys to documents, ``counts``
    stores each key's exact document count and owner, and ``filters`` stores a cuckoo filter of the
    shared keys for each shard. The filters let most lines skip the exact lookup, and the counts
    determine when a key is added to or removed from a filter.

    Each write appends only its changes and is committed by writing a log entry, so an interrupted
    write can be retried. Concurrent writers are not supported. An existing index keeps its stored
    ``min_chars`` and ``shards``. The shard count defaults to the number of shuffle partitions and
    grows with the number of shared keys, so that no task loads more than about a million of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        min_chars: int = 10,
        shards: int | None = None,
    ):
        self.spark = spark
        self.folder = folder or new_run_folder(spark)
        self._log = files.join_path(self.folder, "log")
        names = reversed(files.list_names(spark, self._log))
        entries = (
            files.read_text(spark, files.join_path(self._log, name)) for name in names
        )
        initial_state = _State(min_chars, shards or shuffle_partitions(spark))
        self._state = next(
            (_State(**json.loads(entry)) for entry in entries if entry), initial_state
        )

    def insert(self, docs: DataFrame) -> None:
        """Upsert documents by id. Replaying a batch is idempotent.

        Rows with the same id are treated as one document. Rows with a null id are not indexed.
        """
        self._insert(docs, self._lines(docs))

    def ingest(self, docs: DataFrame) -> DataFrame:
        """:meth:`insert` and then :meth:`deduplicate` a batch, hashing its lines only once."""
        lines = write_table(self._lines(docs))
        self._insert(docs, lines)
        return self._deduplicate(docs, lines)

    def delete(self, docs: DataFrame) -> None:
        """Delete documents by id, as if they were never inserted. Unknown ids are ignored."""
        self._apply(_net_references(self._retracted(docs)))

    def compact(self) -> None:
        """Compact all parts into one folder, so that later reads skip the older parts."""
        state = self._state.next()
        write_table(
            _net_references(self._read("references")), self._path(state, "references")
        )
        write_table(
            self._counts().where(F.col("n_docs") > 0), self._path(state, "counts")
        )
        write_table(self._filters(), self._path(state, "filters"))
        self._commit(replace(state, parts=state.parts[-1:]))

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Add ``n_lines``, ``n_dropped``, ``dropped_lines`` (line numbers) and ``kept_text``.

        ``docs`` is any subset of the indexed documents, with their original texts. After a
        deletion, lines that a document now owns or no longer shares are restored. A null or empty
        text counts as one empty line and is left unchanged. An owner keeps every occurrence of a
        repeated line, and a row with a null id keeps all its lines.
        Empty input yields no rows. Other columns pass through unless an output column replaces
        them.
        """
        return self._deduplicate(docs, write_table(self._lines(docs)))

    def _insert(self, docs: DataFrame, lines: DataFrame) -> None:
        references = lines.select(
            *_KEY, F.col("row.doc_id").cast("long").alias("doc_id")
        )
        added = references.distinct().withColumn("sign", F.lit(1).cast("long"))
        self._apply(
            _net_references(added.unionByName(self._retracted(docs)))
            if self._state.parts
            else added
        )

    def _deduplicate(self, docs: DataFrame, lines: DataFrame) -> DataFrame:
        candidates = write_table(self._probe(lines))
        shared = self._counts(candidates.select(*_KEY).distinct()).where(
            F.col("n_docs") >= 2
        )
        lines_with_owner = salted_lookup(
            candidates, shared.select(*_KEY, "owner"), _KEY, "row", "inner"
        )
        key_col = unique_column_name(docs, "key")
        dropped = F.col("dropped_lines")
        dropped_by_row = (
            lines_with_owner.where(F.col("row.doc_id") != F.col("owner"))
            .groupBy(F.col("row").alias(key_col))
            .agg(F.sort_array(F.collect_set("number")).alias("dropped_lines"))
        )

        def remove_dropped_lines(text_lines: Column) -> Column:
            kept_indices = F.array_except(
                F.sequence(F.lit(0), F.size(text_lines) - 1), dropped
            )
            return F.array_join(
                F.transform(kept_indices, lambda i: text_lines[i]), "\n"
            )

        text_lines = F.split(text_or_empty(), "\n")
        kept_text = F.when(dropped.isNull(), F.col("text")).otherwise(
            bind(text_lines, remove_dropped_lines)
        )
        output_cols = {
            "n_lines": F.size(text_lines).cast("long"),
            "n_dropped": F.coalesce(F.array_size(dropped), F.lit(0)).cast("long"),
            "dropped_lines": F.coalesce(dropped, F.array().cast("array<int>")),
            "kept_text": kept_text,
        }
        keyed_docs = docs.drop("dropped_lines").withColumn(key_col, row_key())
        return (
            keyed_docs.join(dropped_by_row, key_col, "left")
            .withColumns(output_cols)
            .drop(key_col)
        )

    def _lines(self, docs: DataFrame) -> DataFrame:
        hash_lines = partial(_line_keys, self._state.min_chars)
        docs_with_id = docs.dropna(subset="doc_id")
        schema = "number int, high bigint, low bigint"
        return explode_rows(
            docs_with_id, row_key().alias("row"), hash_lines, [utf8_bytes()], schema
        )

    def _probe(self, lines: DataFrame) -> DataFrame:
        """Return lines that match their shard's filter, salting shards skewed by hot keys."""
        rows_per_salt = min(
            lines.count() // self._state.shards + 1, _MAX_PROBES_PER_TASK
        )
        lines = self._state.with_shard(lines)
        n_salts = F.ceil(F.count("*") / rows_per_salt).alias("n_lanes")
        salt_counts = _materialize_shard_table(lines.groupBy("shard").agg(n_salts))
        salt = F.pmod(F.xxhash64("row", "number"), "n_lanes")
        all_salts = F.explode(F.sequence(F.lit(0), F.col("n_lanes") - 1))
        salted_lines = (
            lines.join(salt_counts, "shard").withColumn("lane", salt).drop("n_lanes")
        )
        filters = (
            self._filters().join(salt_counts, "shard").withColumn("lane", all_salts)
        )

        def probe_filter(batch: pa.Table, filter_rows: pa.Table) -> pa.Table:
            if not len(filter_rows) or not len(batch):
                return batch.slice(0, 0)
            return batch.filter(
                _load_filter(filter_rows).contains(batch["low"].to_numpy())
            )

        cogrouped = salted_lines.groupBy("shard", "lane").cogroup(
            filters.groupBy("shard", "lane")
        )
        return cogrouped.applyInArrow(probe_filter, salted_lines.schema).drop(
            "shard", "lane"
        )

    def _retracted(self, docs: DataFrame) -> DataFrame:
        references = _semi_join(self._read("references"), docs.select("doc_id"))
        return references.withColumn("sign", -F.col("sign"))

    def _apply(self, references: DataFrame) -> None:
        state = self._state.next()
        references = write_table(references, self._path(state, "references"))
        counts = write_table(
            self._recount(references, state), self._path(state, "counts")
        )
        state = state.grown(counts.agg(F.sum(_shared_status_delta())).first()[0] or 0)
        write_table(self._refilter(counts, state), self._path(state, "filters"))
        self._commit(state)

    def _recount(self, references: DataFrame, state: _State) -> DataFrame:
        """Return updated counts and owners for the affected keys.

        Stored references are only needed for keys whose owner was removed.
        """
        sign, doc_id = F.col("sign"), F.col("doc_id")
        deltas = references.groupBy(*_KEY).agg(
            F.sum(sign).alias("change"),
            F.min(F.when(sign > 0, doc_id)).alias("gained"),
            F.min(F.when(sign < 0, doc_id)).alias("lost"),
        )
        merged = deltas.join(self._counts(references.select(*_KEY)), _KEY, "left")
        owner_removed = F.col("lost") == F.col("owner")
        n_before = F.coalesce("n_docs", F.lit(0))
        orphaned_keys = merged.where(owner_removed).select(*_KEY)
        active_references = _net_references(
            _semi_join(self._read("references", state), orphaned_keys)
        )
        new_owners = active_references.groupBy(*_KEY).agg(F.min(doc_id).alias("heir"))
        return merged.join(new_owners, _KEY, "left").select(
            *_KEY,
            n_before.alias("n_before"),
            (n_before + F.col("change")).alias("n_docs"),
            F.when(owner_removed, F.col("heir"))
            .otherwise(F.least("owner", "gained"))
            .alias("owner"),
            F.lit(state.version).alias("version"),
        )

    def _refilter(self, counts: DataFrame, state: _State) -> DataFrame:
        """Return the changed filters, rebuilding any that lack capacity from the exact counts."""
        delta = _shared_status_delta()
        deltas = state.with_shard(counts.where(delta != 0)).select(
            "shard", "low", delta.alias("step")
        )
        shards_to_rebuild = _materialize_shard_table(self._without_room(deltas, state))
        count_history = state.with_shard(self._read("counts", state)).join(
            shards_to_rebuild, "shard", "left_semi"
        )
        latest_counts = state.newest(count_history, _KEY)
        shared = latest_counts.where(F.col("n_docs") >= 2).select(
            "shard", "low", F.lit(1).alias("step")
        )
        schema = to_arrow_schema(StructType.fromDDL(_TABLE_SCHEMAS["filters"]))
        version = state.version

        def update_filter(changes: pa.Table, filter_rows: pa.Table) -> pa.Table:
            if not len(changes):
                return schema.empty_table()
            keys = changes["low"].to_numpy()
            is_insert = changes["step"].to_numpy() > 0
            cuckoo_filter = (
                _load_filter(filter_rows)
                if filter_rows
                else CuckooFilter.with_room_for(2 * len(keys))
            )
            cuckoo_filter.remove(keys[~is_insert])
            cuckoo_filter.add(keys[is_insert])
            shard = changes["shard"][0].as_py()
            buckets = cuckoo_filter.buckets
            row = shard, len(buckets), cuckoo_filter.room, buckets.tobytes(), version
            return pa.table([[value] for value in row], schema=schema)

        changes = (
            deltas.join(shards_to_rebuild, "shard", "left_anti")
            .unionByName(shared)
            .groupBy("shard")
        )
        reusable_filters = (
            self._filters()
            .join(shards_to_rebuild, "shard", "left_anti")
            .groupBy("shard")
        )
        return changes.cogroup(reusable_filters).applyInArrow(
            update_filter, _TABLE_SCHEMAS["filters"]
        )

    def _without_room(self, steps: DataFrame, state: _State) -> DataFrame:
        """Return shards whose filters lack capacity for ``steps``, or all after resharding."""
        if state.shards != self._state.shards:
            return self.spark.range(state.shards).select(
                F.col("id").cast("int").alias("shard")
            )
        growth = steps.groupBy("shard").agg(F.sum("step").alias("growth"))
        shard_capacity = growth.join(
            self._filters().select("shard", "room"), "shard", "left"
        )
        return shard_capacity.where(
            F.col("growth") > F.coalesce("room", F.lit(0))
        ).select("shard")

    def _counts(self, keys: DataFrame | None = None) -> DataFrame:
        rows = self._read("counts")
        return self._state.newest(
            rows if keys is None else _semi_join(rows, keys), _KEY
        )

    def _filters(self) -> DataFrame:
        valid_filters = self._read("filters").where(
            F.col("version") >= self._state.sharded_at
        )
        return self._state.newest(valid_filters, ["shard"])

    def _read(self, table: str, state: _State | None = None) -> DataFrame:
        parts = (state or self._state).parts
        paths = [files.join_path(self.folder, f"{part}/{table}") for part in parts]
        rows = self.spark.read.schema(_TABLE_SCHEMAS[table]).parquet(*paths)
        # limit(0) tells the optimizer that a new index is empty, so it can eliminate joins with it.
        return rows if parts else rows.limit(0)

    def _path(self, state: _State, table: str) -> str:
        return files.join_path(self.folder, f"{state.parts[-1]}/{table}")

    def _commit(self, state: _State) -> None:
        entry_path = files.join_path(self._log, f"{state.version:08d}.json")
        files.write_text(self.spark, entry_path, json.dumps(asdict(state)))
        self._state = state


def remove_shared_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Index a corpus in a scratch folder and return the result of :meth:`LineIndex.deduplicate`.

    Rows with the same id count as one document, so duplicate rows do not make their lines shared.
    """
    return LineIndex(docs.sparkSession, min_chars=min_chars).ingest(docs)
