"""Detect the format of plain files and check that Spark will not skip any data files."""

import re
from collections.abc import Iterator

from pyspark.sql import SparkSession

from eventmere.sources import files

_TEXT_EXTENSION_PATTERN = re.compile(
    r"\.(csv|json|jsonl|log|ndjson|tsv|txt)(\.(bz2|gz|zst))?\Z", re.IGNORECASE
)
# Metadata files and folders that Spark and this library write alongside data files.
_METADATA_NAMES = frozenset(
    "_SUCCESS _metadata _common_metadata _spark_metadata _temporary _commits _checkpoint _drafts "
    "_listing".split()
)
_PARQUET_MAGIC = b"PAR1"


def detect_file_format(spark: SparkSession, location: str) -> str:
    """Return ``parquet`` or ``text``, checking every file's extension or else its magic bytes.

    Raise ``ValueError`` if the location mixes both formats, or contains data under a name that
    Spark's readers would silently skip.
    """
    path_by_format = dict(_classify_files(spark, files.glob_paths(spark, location)))
    if len(path_by_format) > 1:
        raise ValueError(
            f"{location} mixes Parquet and text: {path_by_format['parquet']}, {path_by_format['text']}"
        )
    return next(iter(path_by_format), "text")


def _classify_files(spark: SparkSession, paths: list[str]) -> Iterator[tuple[str, str]]:
    for path in paths:
        name = path.rpartition("/")[2]
        if name in _METADATA_NAMES or (
            name.startswith(".") and not _TEXT_EXTENSION_PATTERN.search(name)
        ):
            continue
        if name.startswith(".") or (name.startswith("_") and "=" not in name):
            raise ValueError(
                f"Spark skips names that start with _ or a dot; rename {path}"
            )
        if name.endswith(".parquet"):
            yield "parquet", path
        elif _TEXT_EXTENSION_PATTERN.search(name):
            yield "text", path
        elif files.is_file(spark, path):
            yield (
                "parquet"
                if files.has_magic_bytes(spark, path, _PARQUET_MAGIC)
                else "text"
            ), path
        else:
            yield from _classify_files(spark, files.list_children(spark, path))
