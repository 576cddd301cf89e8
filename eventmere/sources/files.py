"""File utilities for any Hadoop-compatible file system available to Spark."""

import os
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    fs, path = resolve_path(spark, location)
    return fs.exists(path)


def require_exists(spark: SparkSession, location: str, description: str) -> None:
    """Raise ``FileNotFoundError`` if the path or glob pattern ``location`` matches nothing."""
    fs, path = resolve_path(spark, location)
    if not fs.globStatus(path):
        raise FileNotFoundError(f"The {description} does not exist: {location}")


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a single file."""
    fs, path = resolve_path(spark, location)
    return fs.exists(path) and fs.getFileStatus(path).isFile()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as an absolute URI, using the default file system if it has no scheme."""
    fs, path = resolve_path(spark, location)
    return fs.makeQualified(path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted URIs that match a glob pattern."""
    fs, path = resolve_path(spark, pattern)
    return _statuses_to_uris(spark, fs.globStatus(path))


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted URIs of a folder's direct children."""
    fs, path = resolve_path(spark, folder)
    return _statuses_to_uris(spark, fs.listStatus(path))


def rename(spark: SparkSession, location: str, target: str) -> None:
    """Rename a file, raising ``OSError`` on failure."""
    fs, path = resolve_path(spark, location)
    if not fs.rename(path, resolve_path(spark, target)[1]):
        raise OSError(f"Could not rename {location}")


def has_magic_bytes(spark: SparkSession, location: str, magic: bytes) -> bool:
    """Return whether a file starts with the ``magic`` bytes."""
    fs, path = resolve_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readNBytes(len(magic))) == magic
    finally:
        stream.close()


def create_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and its parents, unless they exist."""
    fs, path = resolve_path(spark, location)
    fs.mkdirs(path)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = resolve_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file, failing if it already exists.

    Only one concurrent writer succeeds: local disks use a hard link and HDFS uses a rename,
    neither of which overwrites a file. S3 has no atomic rename, so it lacks this guarantee.
    """
    fs, path = resolve_path(spark, location)
    _, temp_path = resolve_path(spark, f"{location}.{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    try:
        if fs.getUri().getScheme() == "file":
            os.link(*(fs.makeQualified(p).toUri().getPath() for p in (temp_path, path)))
        elif fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(location)
    finally:
        fs.delete(temp_path, False)


def _statuses_to_uris(spark: SparkSession, statuses: JavaObject | None) -> list[str]:
    """Convert file statuses to sorted URIs, fetched as one string to avoid a JVM call per file."""
    if not statuses:
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    return sorted(joined.split("\0"))
