"""Write web pages to WARC 1.1 archives, index their records and read them by offset."""

import base64
import datetime
import uuid
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import blobs
from tidemark.llm.rows import map_partition_rows, utf8_bytes
from tidemark.operators.joins import salted_lookup
from tidemark.operators.panel import distribute
from tidemark.workspace import write_table

CAPTURES_SCHEMA = "page_id bigint, url string, digest string, file string, offset bigint, length bigint"
RECORDS_SCHEMA = (
    "page_id bigint, url string, digest string, record_type string, refers_to bigint, "
    "payload binary"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_BLANK_LINE = b"\r\n\r\n"
_MAX_HEADER_BYTES = 1 << 20
# Archives are split into chunks of this size. One task reads a chunk's requested records in order.
_CHUNK_BYTES = 4 << 20


def _format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    headers = {**fields, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def _parse_header(record: bytes) -> tuple[dict[str, str], bytes]:
    """Return the header fields, keyed by lowercase name, and the bytes after the header."""
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = header.decode(errors="replace").split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("Not a WARC record")
    pairs = (line.partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in pairs}, body


def _parse_record_identifiers(
    fields: Mapping[str, str],
) -> tuple[int | None, str | None, str | None]:
    """Return the page ID, URL and hex SHA-1 payload digest, with None for any that are missing."""
    page_id = fields.get("page-id")
    url = fields.get("warc-target-uri")
    algorithm, _, digest = fields.get("warc-payload-digest", "").lower().partition(":")
    if algorithm != "sha1":
        digest = None
    elif len(digest) == 32:
        digest = base64.b32decode(digest, casefold=True).hex()
    return page_id and int(page_id), url and url.strip("<>"), digest


def _target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe="%:/?#[]@!$&'()*+,;=")


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {url}').urn}>"


def _format_page_record(
    date: str, page: dict, payload: bytes, original: dict | None
) -> bytes:
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(**page),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page['digest'])).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(**original),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_header = _HTTP_HEADER_TEMPLATE % len(payload) + _BLANK_LINE
    return _format_record(fields, http_header if original else http_header + payload)


def _write_warc_files(
    folder: str, date: str, file_bytes: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for first_row in rows:
        file_name = blobs.unique_file_name(".warc.gz")
        warcinfo = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
            "WARC-Date": date,
            "WARC-Filename": file_name,
            "Content-Type": "application/warc-fields",
        }
        with blobs.create(folder, file_name) as file:
            blobs.append_member(
                file, _format_record(warcinfo, b"software: tidemark\r\n")
            )
            for page, payload, original in chain([first_row], rows):
                byte_range = blobs.append_member(
                    file, _format_page_record(date, page, payload, original)
                )
                yield page["page_id"], page["url"], page[
                    "digest"
                ], file_name, *byte_range
                if file.tell() >= file_bytes:
                    break


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 1 << 30,
    captured_at: datetime.datetime | None = None,
) -> DataFrame:
    """Write a WARC record per row of ``page_id``, ``url`` and ``html`` and return the index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID (then
    URL) becomes the response record and the others become revisit records. Deduplication uses
    digests, so identical payloads need not be shuffled to the same task. Records are compressed
    individually, in files of about ``file_bytes``. The index follows ``CAPTURES_SCHEMA``, and only
    the files it lists are valid; a failed attempt may leave orphan files.

    A null ``html`` is written as an empty payload and a null ID sorts lowest. URLs in headers are
    percent-encoded and default to ``about:blank``. Duplicate rows produce duplicate records, empty
    input produces no files, and other columns are ignored.
    """
    page_id = F.col("page_id").cast("long")
    digest = F.sha1(utf8_bytes("html"))
    page = F.struct(page_id.alias("page_id"), "url", digest.alias("digest"))
    payloads = pages.select(page.alias("page"), utf8_bytes("html").alias("payload"))
    candidates = payloads.filter(F.octet_length("payload") >= min_revisit_bytes)
    candidates = write_table(candidates.select("page")).withColumn(
        "digest", F.col("page.digest")
    )
    groups = candidates.groupBy("digest").agg(
        F.max("page").alias("original"), F.count("*").alias("n")
    )
    duplicates = salted_lookup(
        candidates, groups.filter("n > 1"), ["digest"], "page", "inner"
    )
    revisits = duplicates.filter(F.col("page") != F.col("original")).select(
        "page", "original"
    )

    timestamp = (captured_at or datetime.datetime.now(datetime.UTC)).astimezone(
        datetime.UTC
    )
    write_partition = partial(
        _write_warc_files, folder, timestamp.strftime("%Y-%m-%dT%H:%M:%SZ"), file_bytes
    )
    records = payloads.join(write_table(revisits.distinct()), "page", "left")
    return write_table(map_partition_rows(records, write_partition, CAPTURES_SCHEMA))


def _scan_warc_files(folder: str, names: Iterator[tuple]) -> Iterator[tuple]:
    for (file_name,) in names:
        for header, *byte_range in blobs.scan_members(
            folder, file_name, _MAX_HEADER_BYTES
        ):
            fields, _ = _parse_header(header)
            if fields["warc-type"] in ("response", "revisit"):
                yield *_parse_record_identifiers(fields), file_name, *byte_range


def scan_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Index external archives, returning ``CAPTURES_SCHEMA`` rows for each ``file`` in ``folder``.

    Records must be compressed individually, as is standard. Each file is streamed by a single task.
    """
    file_names = distribute(archives.select("file").dropna().distinct(), "file")
    return write_table(
        map_partition_rows(
            file_names, partial(_scan_warc_files, folder), CAPTURES_SCHEMA
        )
    )


def _read_ranges(folder: str, rows: Iterator[tuple]) -> Iterator[tuple]:
    for file_name, byte_ranges in groupby(rows, itemgetter(0)):
        with blobs.open_random_access(folder, file_name) as file:
            for _, offset, length in byte_ranges:
                fields, body = _parse_header(blobs.read_member(file, offset, length))
                if body[int(fields["content-length"]) :] != _BLANK_LINE:
                    raise ValueError(f"{file_name} holds no whole record at {offset}")
                payload = body[: -len(_BLANK_LINE)].partition(_BLANK_LINE)[2]
                refers_to = fields.get("refers-to-page-id")
                yield *_parse_record_identifiers(fields), fields[
                    "warc-type"
                ], refers_to and int(refers_to), payload


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Read ``RECORDS_SCHEMA`` rows, with one range read per ``file``, ``offset`` and ``length``.

    Revisit payloads are empty until :func:`resolve_revisits` runs. A corrupt record fails the job.
    """
    chunks = captures.withColumn("piece", F.floor(F.col("offset") / _CHUNK_BYTES))
    ordered = distribute(chunks, "file", "piece").sortWithinPartitions("file", "offset")
    byte_ranges = ordered.select("file", "offset", "length")
    return map_partition_rows(
        byte_ranges, partial(_read_ranges, folder), RECORDS_SCHEMA
    )


def resolve_revisits(
    records: DataFrame, responses: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from the record in ``responses`` with the same digest.

    The columns are null if there is no match. Both inputs are read more than once.
    """
    is_revisit = F.col("record_type") == "revisit"
    originals = (
        responses.filter(~is_revisit)
        .select("digest", *columns)
        .dropDuplicates(["digest"])
    )
    revisits = records.filter(is_revisit).drop(*columns)
    resolved = salted_lookup(revisits, originals, ["digest"], "page_id")
    return records.filter(~is_revisit).unionByName(resolved)
