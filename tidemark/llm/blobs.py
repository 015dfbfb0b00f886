"""Writing and range-reading files of gzip members from inside tasks.

A folder is an absolute path that every executor has mounted, or a URI that PyArrow can open, such
as ``hdfs://``, ``s3://`` or ``gs://``.
"""

import gzip
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem

_BUFFER_BYTES = 1 << 20
_DECOMPRESS_CHUNK_BYTES = 1 << 14


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def unique_file_name(suffix: str = "") -> str:
    """A file name of this attempt's own, so that a retried task overwrites nothing."""
    return f"{uuid.uuid4().hex}{suffix}"


def create(folder: str, name: str) -> pa.NativeFile:
    """Open a new file for writing."""
    system, path = _resolve_filesystem(folder)
    system.create_dir(path)
    return system.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=_BUFFER_BYTES
    )


def open_random_access(folder: str, name: str) -> pa.NativeFile:
    """Open a file for reading at any offset."""
    system, path = _resolve_filesystem(folder)
    return system.open_input_file(f"{path}/{name}")


def append_member(file: pa.NativeFile, data: bytes) -> tuple[int, int]:
    """Compress ``data`` on its own and return its offset and length in the file."""
    return file.tell(), file.write(gzip.compress(data, compresslevel=3, mtime=0))


def read_member(file: pa.NativeFile, offset: int, length: int) -> bytes:
    """The content of the gzip member at ``offset``."""
    return gzip.decompress(file.read_at(length, offset))


def scan_members(
    folder: str, name: str, head_bytes: int
) -> Iterator[tuple[bytes, int, int]]:
    """The first ``head_bytes`` of content, the offset and the length of each member of a file."""
    system, path = _resolve_filesystem(folder)
    with system.open_input_stream(f"{path}/{name}", None, _BUFFER_BYTES) as file:
        offset, pending = 0, b""
        while pending := pending or file.read(_DECOMPRESS_CHUNK_BYTES):
            member, head, length = zlib.decompressobj(16 + zlib.MAX_WBITS), b"", 0
            while not member.eof:
                if not (data := pending or file.read(_DECOMPRESS_CHUNK_BYTES)):
                    raise ValueError(f"{name} ends inside a record")
                head += member.decompress(data)[: head_bytes - len(head)]
                pending = member.unused_data
                length += len(data) - len(pending)
            yield head, offset, length
            offset += length
