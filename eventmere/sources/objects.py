"""List, read, hash and write whole files in parallel on the executors."""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventmere.results import observe_metrics
from eventmere.session import parallelism, ensure_min_partitions
from eventmere.sources import files, object_tasks
from eventmere.sources.locations import read_dataset
from eventmere.sources.object_tasks import (
    STAGING_FOLDER,
    Folder,
    Row,
    get_source_path,
    to_batches,
)
from eventmere.sources.scratch import Scratch

cloudpickle.register_pickle_by_value(object_tasks)

LISTING_FOLDER = "_listing"

_LISTING_SCHEMA = "file_path string, size_bytes bigint, modified_at timestamp"
# Maps Arrow S3 option names to Hadoop config keys under the "fs.s3a." prefix.
_S3_SETTINGS = {
    "endpoint_override": "endpoint",
    "region": "endpoint.region",
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
}


def address(spark: SparkSession, location: str) -> tuple[str, dict[str, str]]:
    """Return the URI and S3 options a task needs to open a ``Folder``, based on Spark's config."""
    if not location.startswith(("s3:", "s3a:")):
        location = files.qualify_path(spark, location)
    hadoop_conf = spark._jsc.hadoopConfiguration()
    bucket = urlsplit(location).netloc

    def get_s3_setting(name: str) -> str | None:
        return hadoop_conf.get(f"fs.s3a.bucket.{bucket}.{name}") or hadoop_conf.get(
            f"fs.s3a.{name}"
        )

    options = {
        option: value
        for option, name in _S3_SETTINGS.items()
        if (value := get_s3_setting(name))
    }
    if get_s3_setting("connection.ssl.enabled") == "false":
        options["scheme"] = "http"
    return location, options if location.startswith("s3") else {}


def list_files(
    spark: SparkSession,
    location: str,
    scratch: Scratch,
    include_folders: Sequence[str] | None = None,
    skip: Sequence[str] = (),
) -> DataFrame:
    """List all files under ``location`` breadth-first, listing each level's folders in parallel.

    If ``include_folders`` is given, list only those folders, without recursing. Folders in ``skip``
    are not traversed.
    """
    root_address = address(spark, location)

    def list_folders(rows: Iterator[Row]) -> Iterator[Row]:
        root = Folder(*root_address)
        for row in rows:
            yield from root.entries(row["file_path"])

    level_dfs, roots = [], include_folders or [""]
    folders_df = spark.createDataFrame(pa.table({"file_path": roots}))
    folder_count = len(roots)
    while folder_count:
        repartitioned_df = folders_df.repartition(min(folder_count, parallelism(spark)))
        entries_df = _map_rows(
            repartitioned_df, list_folders, f"{_LISTING_SCHEMA}, is_folder boolean"
        )
        entries_df, metrics = observe_metrics(
            entries_df.where(
                ~F.col("file_path").isin(STAGING_FOLDER, LISTING_FOLDER, *skip)
            ),
            folders=F.count_if("is_folder"),
        )
        level_dfs.append(scratch.keep(entries_df))
        folders_df = level_dfs[-1].where("is_folder")
        folder_count = 0 if include_folders else metrics.get["folders"]
    return (
        reduce(DataFrame.union, level_dfs).where(~F.col("is_folder")).drop("is_folder")
    )


def is_file_table(location: str) -> bool:
    """Return whether ``location`` is a Parquet table of paths and contents rather than a folder."""
    return location.rstrip("/").endswith(".parquet")


def open_files(
    spark: SparkSession,
    location: str,
    path_filter: Column,
    include_folders: Sequence[str] | None = None,
) -> "FileTable | FileTree":
    """Open the files in a folder or file table whose ``file_path`` matches ``path_filter``.

    ``include_folders`` limits the listing to the folders that can directly contain matching files.
    """
    if is_file_table(location):
        return FileTable(
            read_dataset(spark, location, "staged_files").where(path_filter)
        )
    files.require_exists(spark, location, "data folder")
    return FileTree(
        list_files(spark, location, Scratch(spark), include_folders).where(path_filter),
        location,
    )


class FileTable:
    """Files stored as rows of ``file_path`` and ``file_bytes``."""

    def __init__(self, rows: DataFrame) -> None:
        self._rows = rows.select("file_path", "file_bytes")

    def contents(self) -> DataFrame:
        """Return each file's ``file_path`` and ``file_bytes``."""
        return ensure_min_partitions(self._rows)

    def digests(self) -> DataFrame:
        """Return each file's ``file_path``, ``size_bytes``, ``etag`` (MD5) and ``sha256``."""
        return self._rows.select(
            "file_path",
            F.length("file_bytes").cast("bigint").alias("size_bytes"),
            F.md5("file_bytes").alias("etag"),
            F.sha2("file_bytes", 256).alias("sha256"),
        )

    def copy_to(self, target: str) -> DataFrame:
        """Lazily write each file under ``target``, returning ``file_path`` and ``is_stored``."""
        return _store_files(self.contents(), target)


class FileTree:
    """Files in a folder, described by a listing. Has the same interface as ``FileTable``.

    If the listing has a ``source_path``, it is the physical path and ``file_path`` the logical one.
    """

    def __init__(self, listing: DataFrame, location: str) -> None:
        self._place = address(listing.sparkSession, location)
        self.listing = listing

    def contents(self) -> DataFrame:
        """Return each file's ``file_path`` and ``file_bytes``."""
        root_address = self._place

        def read_files(rows: Iterator[Row]) -> Iterator[Row]:
            folder = Folder(*root_address)
            for row in rows:
                with folder.open(get_source_path(row)) as stream:
                    yield {**row, "file_bytes": stream.read()}

        return _map_rows(
            _repartition_listing(self.listing),
            read_files,
            "file_path string, file_bytes binary",
        )

    def digests(self) -> DataFrame:
        """Return the listing with each file's ``etag`` (MD5) and ``sha256`` checksums."""
        root_address = self._place

        def hash_files(rows: Iterator[Row]) -> Iterator[Row]:
            folder = Folder(*root_address)
            for row in rows:
                yield {**row, **folder.digests(get_source_path(row))}

        schema = f"{self.listing.schema.toDDL()}, etag string, sha256 string"
        return _map_rows(_repartition_listing(self.listing), hash_files, schema)

    def copy_to(self, target: str) -> DataFrame:
        """Lazily copy each file under ``target``. ``is_stored`` is false for missing files."""
        return _store_files(_repartition_listing(self.listing), target, self._place)


def _store_files(
    rows: DataFrame, target: str, source_address: tuple | None = None
) -> DataFrame:
    """Write files, streaming from ``source_address`` if given and otherwise from ``file_bytes``."""
    target_address = address(rows.sparkSession, target)

    def write_files(batch: Iterator[Row]) -> Iterator[Row]:
        source_folder = source_address and Folder(*source_address)
        target_folder = Folder(*target_address)
        for row in batch:
            path = row["file_path"]
            file_bytes = row.get("file_bytes")
            try:
                content = (
                    source_folder.open(get_source_path(row))
                    if source_folder
                    else pa.BufferReader(file_bytes)
                )
            except FileNotFoundError:
                yield {"file_path": path, "is_stored": False}
            else:
                target_folder.store(path, content)
                yield {"file_path": path, "is_stored": True}

    return _map_rows(rows, write_files, "file_path string, is_stored boolean")


def _repartition_listing(rows: DataFrame) -> DataFrame:
    """Repartition a listing for parallelism, since even a small one can represent a lot of I/O."""
    return rows.repartition(parallelism(rows.sparkSession), "file_path")


def _map_rows(
    rows: DataFrame,
    partition_func: Callable[[Iterator[Row]], Iterator[Row]],
    schema: str,
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_batches(
            partition_func(row for batch in batches for row in batch.to_pylist()),
            arrow_schema,
        )

    return rows.mapInArrow(map_batches, schema)
