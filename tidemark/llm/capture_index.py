"""A two-level index from URLs to their records in web archives.

The lower level is a sorted list of ``key JSON`` lines, compressed in blocks. The upper level is a
sparse block index with the first key and byte range of each block. A lookup binary-searches the
block index and reads only the blocks that may contain its key. The list is range-partitioned into
shards, each with its own block index, so a task only loads one at a time.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.llm import blobs
from tidemark.llm.rows import make_row_udf, map_partition_rows, text_or_empty
from tidemark.llm.warc import CAPTURES_SCHEMA
from tidemark.operators.panel import distribute
from tidemark.sources import files
from tidemark.workspace import write_table

# Regex groups: host, port, path and query.
_URL = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(\[[^\]]*\]|[^:/?#]*)(:\d*)?([^?#]*)\??([^#]*)"
_SHARD_MANIFEST = "shards.parquet"
# Keys in the shard manifest are truncated to this length, bounding its size without losing matches.
_BOUND_CHARS = 200


def url_key(url: Column) -> Column:
    """Build a SURT-style key that sorts a site's pages together: ``com,example,blog)/a?b=1&c=2``.

    Host labels are reversed and query parameters sorted. Case, the scheme, a leading ``www``,
    default ports, a trailing slash and the fragment are ignored. Any string yields a key.
    """
    normalized = F.regexp_replace(F.lower(F.trim(url)), r"[\x00-\x20]", "%20")
    host, port, path, query = (
        F.regexp_extract(normalized, _URL, group) for group in range(1, 5)
    )
    labels = F.split(F.regexp_replace(host, r"^www\d*\.|\.$", ""), r"\.")
    sorted_query = F.array_join(F.sort_array(F.split(query, "&")), "&")
    return F.concat(
        F.array_join(F.reverse(labels), ","),
        F.regexp_replace(port, "^:(80|443)?$", ""),
        F.lit(")/"),
        F.btrim(path, F.lit("/")),
        F.regexp_replace(sorted_query, "^(?=.)", "?"),
    )


def _write_shard(
    folder: str, block_lines: int, entries: Iterator[tuple]
) -> Iterator[tuple]:
    if not (block := list(islice(entries, block_lines))):
        return
    shard = blobs.unique_file_name()
    first_key = block[0][0]
    with (
        blobs.create(folder, f"{shard}.cdxj.gz") as data_file,
        blobs.create(folder, f"{shard}.idx") as index_file,
    ):
        while block:
            text = "".join(f"{key} {capture}\n" for key, capture in block)
            offset, length = blobs.append_member(data_file, text.encode())
            index_file.write(json.dumps([block[0][0], offset, length]).encode() + b"\n")
            last_key, block = block[-1][0], list(islice(entries, block_lines))
    yield first_key[:_BOUND_CHARS], last_key[:_BOUND_CHARS], shard


def write_index(captures: DataFrame, folder: str, block_lines: int = 1000) -> None:
    """Index the output of ``write_archives`` or ``scan_archives`` in ``folder``.

    The folder must not already contain an index. Captures of the same URL are ordered by page, so a
    hot URL can span several shards. A null URL is indexed as an empty string. The index is
    committed once its shard manifest is written.
    """
    keyed_df = captures.withColumn("key", url_key(text_or_empty("url")))
    sort_cols = ("key", "page_id")
    sorted_df = keyed_df.repartitionByRange(*sort_cols, "offset").sortWithinPartitions(
        *sort_cols
    )
    capture_json = F.to_json(
        F.struct(*StructType.fromDDL(CAPTURES_SCHEMA).names)
    ).alias("capture")
    write_partition = partial(_write_shard, folder, block_lines)
    schema = "first string, last string, shard string"
    manifest_df = map_partition_rows(
        sorted_df.select("key", capture_json), write_partition, schema
    )
    write_table(manifest_df, files.join_path(folder, _SHARD_MANIFEST))


def _read_block(file: pa.NativeFile, offset: int, length: int) -> list[list[str]]:
    lines = blobs.read_member(file, offset, length).decode().split("\n")
    return [line.split(" ", 1) for line in lines[:-1]]


def _search_shards(folder: str, ranges: Iterator[tuple]) -> Iterator[tuple]:
    """Yield entries in each (shard, low, high) range. Input is sorted, so blocks are read once."""
    key = itemgetter(0)
    for shard, shard_ranges in groupby(ranges, key):
        with blobs.open_random_access(folder, f"{shard}.idx") as file:
            block_index = [json.loads(line) for line in file.read().splitlines()]
        with blobs.open_random_access(folder, f"{shard}.cdxj.gz") as file:
            read_block = lru_cache(maxsize=2)(partial(_read_block, file))
            for _, low, high in shard_ranges:
                first_block = max(bisect_left(block_index, low, key=key) - 1, 0)
                for _, *byte_range in block_index[
                    first_block : bisect_right(block_index, high, key=key)
                ]:
                    block = read_block(*byte_range)
                    start = bisect_left(block, low, key=key)
                    for _, capture in block[start : bisect_right(block, high, key=key)]:
                        yield low, capture


def find_captures(urls: DataFrame, folder: str, prefix: bool = False) -> DataFrame:
    """Look up each ``url``, returning its lookup ``key`` and the ``CAPTURES_SCHEMA`` columns.

    With ``prefix``, match all keys that start with the URL's key, such as every page of a host.
    URLs are deduplicated by key, and those with no captures produce no rows. Only the shard
    manifest is collected to the driver: one small row for each task that wrote the index.
    """
    manifest_df = urls.sparkSession.read.parquet(
        files.join_path(folder, _SHARD_MANIFEST)
    )
    shards = sorted(map(tuple, manifest_df.collect()))

    def find_overlapping_shards(low: str, high: str) -> list[str]:
        start = bisect_left(shards, low[:_BOUND_CHARS], key=itemgetter(1))
        stop = bisect_right(shards, high[:_BOUND_CHARS], key=itemgetter(0))
        return [shard for _, _, shard in shards[start:stop]]

    keys_df = urls.select(url_key(text_or_empty("url")).alias("low")).distinct()
    ranges_df = keys_df.withColumn(
        "high", F.concat("low", F.lit(chr(0x10FFFF) if prefix else ""))
    )
    routed_df = ranges_df.withColumn(
        "shards", make_row_udf(find_overlapping_shards, "array<string>")("low", "high")
    )
    lookups_df = distribute(
        routed_df.select(F.explode("shards").alias("shard"), "low", "high"), "shard"
    )
    sorted_df = lookups_df.sortWithinPartitions("shard", "low")
    matches_df = map_partition_rows(
        sorted_df, partial(_search_shards, folder), "key string, capture string"
    )
    return matches_df.select(
        "key", F.inline(F.array(F.from_json("capture", CAPTURES_SCHEMA)))
    )
