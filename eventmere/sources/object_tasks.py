"""Executor-side operations on individual objects, using Arrow file systems.

Spark's readers skip empty files and names that start with an underscore, and its writers choose
their own file names, so object-level operations use these helpers instead. The module is pickled
by value with each task, so executors do not need the library installed.
"""

import hashlib
import posixpath
import shutil
import uuid
from collections.abc import Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyarrow import fs

STAGING_FOLDER = "_drafts"

_CHUNK_BYTES = 8 * 2**20
_ROWS_PER_BATCH = 4096

Row = dict[str, Any]


class Folder:
    """A folder or bucket prefix whose objects are addressed by relative key."""

    def __init__(self, uri: str, s3_options: Mapping[str, Any]) -> None:
        if uri.startswith("file:"):
            self._system = fs.LocalFileSystem()
            root = uri.removeprefix("file:")
        elif uri.startswith(("s3:", "s3a:")):
            self._system = fs.S3FileSystem(**s3_options)
            root = uri.partition("://")[2]
        else:
            self._system, root = fs.FileSystem.from_uri(uri)
        self._prefix = root.rstrip("/") + "/"

    def entries(self, key: str) -> Iterator[Row]:
        """Yield the objects and folders directly under ``key``, across all listing pages."""
        selector = fs.FileSelector(self._prefix + key, allow_not_found=True)
        for info in self._system.get_file_info(selector):
            yield {
                "file_path": posixpath.join(key, info.base_name),
                "size_bytes": info.size,
                "modified_at": info.mtime,
                "is_folder": info.type == fs.FileType.Directory,
            }

    def open(self, key: str) -> pa.NativeFile:
        """Open an object as a raw byte stream, without inferring compression from its extension."""
        return self._system.open_input_stream(self._prefix + key, compression=None)

    def digests(self, key: str) -> Row:
        """Compute the object's ``etag`` (MD5) and ``sha256`` checksums, reading it in chunks."""
        hashes = {
            "etag": hashlib.md5(usedforsecurity=False),
            "sha256": hashlib.sha256(),
        }
        with self.open(key) as stream:
            while chunk := stream.read(_CHUNK_BYTES):
                for digest in hashes.values():
                    digest.update(chunk)
        return {name: digest.hexdigest() for name, digest in hashes.items()}

    def store(self, key: str, content: pa.NativeFile) -> None:
        """Write an object via a staging path, so a failed task leaves no partial target object."""
        path = self._prefix + key
        staging_path = f"{self._prefix}{STAGING_FOLDER}/{uuid.uuid4().hex}"
        for folder in (posixpath.dirname(path), posixpath.dirname(staging_path)):
            self._system.create_dir(folder)
        with content, self._system.open_output_stream(
            staging_path, compression=None
        ) as stream:
            shutil.copyfileobj(content, stream, _CHUNK_BYTES)
        self._system.move(staging_path, path)


def get_source_path(row: Row) -> str:
    """Return a listed file's ``source_path``, falling back to its ``file_path``."""
    return row.get("source_path") or row["file_path"]


def to_batches(rows: Iterator[Row], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow record batches, flushing at a row count or content size threshold."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("file_bytes", b""))
        if len(buffer) == _ROWS_PER_BATCH or buffered_bytes >= _CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
