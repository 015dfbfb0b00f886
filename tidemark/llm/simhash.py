"""Near-duplicate document clustering with SimHash fingerprints (Charikar 2002).

The top levels of a vantage-point tree partition the distinct fingerprints into shards. Each
fingerprint is indexed in one shard and sent as a query to any others that the triangle inequality
cannot rule out. Each shard builds a subtree over its indexed points and runs an exact search for
all pairs within the distance threshold.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, groupby, islice, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidemark.llm.components import connected_components
from tidemark.llm.rows import (
    make_row_udf,
    row_key,
    map_partition_rows,
    uniform_draw,
    unique_column_name,
    utf8_bytes,
)
from tidemark.llm.vantage_tree import (
    NeighbourSearch,
    VantageTree,
    leaf_depth,
    level_masks,
)
from tidemark.operators.joins import salted_lookup, with_group_min
from tidemark.operators.panel import distribute
from tidemark.workspace import broadcast_if_small, shuffle_partitions, write_table

_SEED = 42
_SHINGLE_BATCH_SIZE = 50_000
# Minimum and maximum target number of indexed fingerprints per shard.
_SHARD_SIZES = (2_000, 1_000_000)
_SAMPLE_PER_SHARD = 32


def _compute_fingerprint(shingle_words: int, text: bytes) -> int:
    words = text.lower().split()
    shifted = (islice(words, i, None) for i in range(min(shingle_words, len(words))))
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED))
    votes = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        votes += 2 * bit_counts.astype(np.int64) - len(batch)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), "little", signed=True)


def simhash(shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of the ``text`` column.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. ASCII letters are
    lowercased, and every occurrence of a shingle counts. A text shorter than ``shingle_words`` is a
    single shingle. Null texts and texts with no words have fingerprint 0.
    """
    return make_row_udf(partial(_compute_fingerprint, shingle_words), "bigint")(
        utf8_bytes()
    )


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while ((node_parents := parents[nodes]) != nodes).any():
        parents[nodes] = parents[node_parents]
        nodes = parents[nodes]
    return nodes


def _union_sets(parents: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    while len(a):
        a = _find_roots(parents, a)
        b = _find_roots(parents, b)
        disjoint = a != b
        a, b = a[disjoint], b[disjoint]
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))


def _link_shard(
    masks: Sequence[int], max_distance: int, batches: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield at most one edge per fingerprint, preserving the shard's connected components.

    Indexed points arrive first and are held in memory. Queries from other shards are streamed and
    retained only if they match an indexed point. The edges do not depend on the order within
    either group.
    """
    by_slack = groupby(batches, itemgetter(1))
    slack, index_batches = next(by_slack)
    if slack < max_distance:
        return
    points = np.concatenate([batch for _, _, batch in index_batches]).view(np.uint64)
    search = NeighbourSearch(points, masks, max_distance)
    parents = np.arange(len(points))
    for pair in search.pairs(search.points, max_distance):
        _union_sets(parents, *pair)
    members = [(search.points.view(np.int64), np.arange(len(points)))]
    for _, slack, queries in chain.from_iterable(rows for _, rows in by_slack):
        neighbours = np.full(len(queries), -1)
        for query_idx, match_idx in search.pairs(queries.view(np.uint64), slack):
            unassigned = neighbours[query_idx] < 0
            neighbours[query_idx[unassigned]] = match_idx[unassigned]
            _union_sets(parents, neighbours[query_idx], match_idx)
        members.append((queries[neighbours >= 0], neighbours[neighbours >= 0]))
    fingerprints, neighbours = map(np.concatenate, zip(*members))
    roots = _find_roots(parents, neighbours)
    component_min = fingerprints[: len(points)].copy()
    np.minimum.at(component_min, roots, fingerprints)
    needs_edge = component_min[roots] != fingerprints
    yield from zip(
        fingerprints[needs_edge].tolist(), component_min[roots][needs_edge].tolist()
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 3,
    shard_size: int | None = None,
    max_sample: int = 2_000_000,
) -> DataFrame:
    """Return edges ``(a, b)`` that connect ``fingerprint`` values within ``max_distance`` bits.

    Values are deduplicated before comparison. A dense cluster produces a few edges per member
    rather than all pairs, with the same connected components. The top of the tree is built from a
    sample of a few dozen values per shard, capped at about ``max_sample`` in total. The sample and
    ``shard_size`` only affect how the work is partitioned.
    """
    distinct = write_table(fingerprints.select("fingerprint").dropna().distinct())
    n = distinct.count()
    size = shard_size or np.clip(
        n // shuffle_partitions(distinct.sparkSession), *_SHARD_SIZES
    )
    fraction = float(min(_SAMPLE_PER_SHARD / size, max_sample / max(n, 1), 1))
    sample = distinct.filter(uniform_draw(0, "fingerprint") < fraction).toArrow()[
        "fingerprint"
    ]
    masks = level_masks(n)
    tree = VantageTree(
        sample.to_numpy().view(np.uint64), masks, size * fraction, max_distance
    )

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch["fingerprint"].to_numpy()
            point_idx, shards, slack = tree.route(points.view(np.uint64), max_distance)
            assignments = pa.table(
                {"shard": shards, "slack": slack, "points": points[point_idx]}
            )
            grouped = assignments.group_by(["shard", "slack"], use_threads=False)
            yield from grouped.aggregate([("points", "list")]).to_batches()

    def link_partition(batches: Iterator[tuple]) -> Iterator[tuple]:
        for shard, rows in groupby(batches, itemgetter(0)):
            yield from _link_shard(masks[leaf_depth(shard) :], max_distance, rows)

    routed = distinct.mapInArrow(
        route_to_shards, "shard bigint, slack tinyint, points_list array<bigint>"
    )
    ordered = distribute(routed, "shard").sortWithinPartitions("shard", F.desc("slack"))
    return map_partition_rows(ordered, link_partition, "a bigint, b bigint")


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each ``row`` key (id, text hash), its ``fingerprint`` and its group's ``first`` key."""
    fingerprint = simhash(shingle_words).alias("fingerprint")
    fingerprints = write_table(docs.select(row_key().alias("row"), fingerprint))
    roots = connected_components(link_fingerprints(fingerprints, max_distance))
    joined = salted_lookup(
        fingerprints, roots.toDF("fingerprint", "root"), ["fingerprint"], "row"
    )
    rank = F.struct(F.col("row.doc_id").isNull().alias("no_id"), "row")
    ranked = joined.withColumns(
        {"root": F.coalesce("root", "fingerprint"), "rank": rank}
    )
    grouped = with_group_min(write_table(ranked), "root", "rank", "least")
    return grouped.select("row", "fingerprint", F.col("least.row").alias("first"))


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Documents are linked whenever their :func:`simhash` values differ by at most ``max_distance``
    bits; the search is exact. ``component_id`` is the smallest id in the connected component. Only
    these three columns are returned, so no text is shuffled.

    Null and empty texts are linked like any others. Rows with null ids are included, and a group
    with only null ids has a null ``component_id``. Duplicate rows get identical results, empty
    input returns no rows, and other columns are ignored.
    """
    component_id = F.col("first.doc_id").alias("component_id")
    grouped = _assign_groups(docs, shingle_words, max_distance)
    return grouped.select("row.doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per :func:`group_near_duplicates` group, choosing the smallest id.

    Ties are broken by the smaller text hash. All columns are preserved.

    Rows are selected using only ids and hashes. Text is shuffled only if there are too many dropped
    keys for Spark to broadcast, and aggregated only when a retained row has exact duplicates.
    """
    key = unique_column_name(docs, "key")
    group_cols = F.col("row").alias(key), (F.col("row") == F.col("first")).alias(
        "stays"
    )
    key_counts = (
        _assign_groups(docs, shingle_words, max_distance).groupBy(*group_cols).count()
    )
    affected_keys = write_table(key_counts.filter("NOT stays OR count > 1"))
    exact_duplicate_keys = broadcast_if_small(affected_keys.filter("stays").select(key))
    keyed = docs.withColumn(key, row_key())
    unaffected = keyed.join(affected_keys.select(key), key, "left_anti")
    deduplicated = keyed.join(exact_duplicate_keys, key, "left_semi").dropDuplicates(
        [key]
    )
    return unaffected.union(deduplicated).drop(key)
