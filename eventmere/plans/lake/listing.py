"""Maintain a listing table of a lake's objects, with their sizes and content hashes."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventmere.results import JobResult, finish_job, observe_metrics
from eventmere.schemas import DATASETS
from eventmere.sources import files
from eventmere.sources.objects import LISTING_FOLDER, FileTree, list_files
from eventmere.sources.scratch import Scratch
from eventmere.sources.table import Table

_STORED_OBJECT_SCHEMA = f"{DATASETS['lake_objects']}, sha256 string, status string"


def list_lake(spark: SparkSession, lake: str, listing: str | None = None) -> JobResult:
    """Create or refresh the ``listing`` table of all objects in ``lake`` without modifying them.

    Only objects that are new, or whose size or modification time changed, are read and hashed, as
    recorded in ``status``. Deleted objects are dropped. A single commit overwrites the listing,
    which ``summarise-lake`` and ``plan-sync`` read. By default it is stored in the lake, in a
    folder excluded from the listing.
    """
    files.require_exists(spark, lake, "lake")
    listing_table = Table(spark, listing or f"{lake}/{LISTING_FOLDER}")
    listing_prefix = files.qualify_path(spark, listing_table.location).removeprefix(
        f"{files.qualify_path(spark, lake)}/"
    )
    file_metadata = F.struct("size_bytes", "modified_at")
    previous_listing = listing_table.read(schema=_STORED_OBJECT_SCHEMA).select(
        F.col("object_key").alias("file_path"),
        file_metadata.alias("stamp"),
        "etag",
        "sha256",
    )
    status = (
        F.when(F.col("stamp").isNull(), "added")
        .when(F.col("stamp") == file_metadata, "unchanged")
        .otherwise("changed")
    )
    needs_hashing = F.col("status") != "unchanged"
    with Scratch(spark) as scratch:
        lake_files = list_files(spark, lake, scratch, skip=[listing_prefix])
        diff = lake_files.join(previous_listing, "file_path", "left").withColumn(
            "status", status
        )
        hashed_files = FileTree(
            diff.where(needs_hashing).drop("stamp", "etag", "sha256"), lake
        ).digests()
        current_listing = (
            diff.where(~needs_hashing).drop("stamp").unionByName(hashed_files)
        )
        objects, observation = observe_metrics(
            current_listing.withColumnRenamed("file_path", "object_key"),
            objects=F.count("*"),
            bytes=F.sum("size_bytes"),
            read=F.count_if(needs_hashing),
        )
        listing_table.replace(
            objects, columns=StructType.fromDDL(_STORED_OBJECT_SCHEMA).names
        )
    return finish_job("list_lake", listing_table.read(), **observation.get)
