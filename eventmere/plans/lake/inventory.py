"""Report storage usage, small files, scan cost and lifecycle actions from the lake's listing."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmere import periods
from eventmere.functions import utc
from eventmere.functions.values import empty_to_null
from eventmere.results import JobResult, finish_job
from eventmere.sources.locations import load, read_dataset

DOLLARS_PER_TERABYTE = 5.0
SMALL_OBJECT_BYTES = 2**20


class LifecycleRule(NamedTuple):
    """An action to apply to objects under ``prefix`` once they are ``days`` days old."""

    prefix: str
    action: str
    days: int


LIFECYCLE_RULES = (
    LifecycleRule("raw/", "archive", 30),
    LifecycleRule("raw/topic/", "delete", 14),
    LifecycleRule("tmp/", "delete", 1),
)


def summarise_lake(spark: SparkSession, listing: str) -> JobResult:
    """Summarise a ``listing`` written by ``list-lake`` by zone and file format."""
    return finish_job(
        "summarise_lake",
        summarise_listing(read_dataset(spark, listing, "lake_objects")),
    )


def summarise_listing(
    objects: DataFrame, dollars_per_terabyte: float = DOLLARS_PER_TERABYTE
) -> DataFrame:
    """Aggregate object counts, sizes and full-scan cost by zone and file format.

    Folder markers (keys ending in a slash) are excluded. Keys outside the known zones are grouped
    as ``other``.
    """
    key = F.col("object_key")
    size = F.col("size_bytes")
    zone = empty_to_null(F.regexp_extract(key, r"\A(raw|processed|curated)/", 1))
    file_format = F.lower(F.regexp_extract(key, r"\.([^./]*+)\z", 1))
    return (
        objects.where(~key.endswith("/"))
        .groupBy(
            F.coalesce(zone, F.lit("other")).alias("zone"),
            file_format.alias("file_format"),
        )
        .agg(
            F.count("*").alias("object_count"),
            F.count_if(size == 0).alias("empty_objects"),
            F.sum(size).alias("total_bytes"),
            F.max(size).alias("largest_bytes"),
            F.max("modified_at").alias("last_modified"),
        )
        .withColumn(
            "scan_cost_usd", F.col("total_bytes") * float(dollars_per_terabyte) / 1e12
        )
    )


def summarise_prefix_sizes(
    objects: DataFrame, small_object_bytes: int = SMALL_OBJECT_BYTES
) -> DataFrame:
    """Roll up object, byte and small-object counts for every folder prefix and the bucket root.

    Objects are pre-aggregated by folder, so only folder rows are exploded into ancestor prefixes.
    """
    folder = F.regexp_extract("object_key", r"(?s)\A.*/", 0)
    folder_stats = objects.groupBy(folder.alias("folder")).agg(
        F.count("*").alias("object_count"),
        F.sum("size_bytes").alias("total_bytes"),
        F.count_if(F.col("size_bytes") < small_object_bytes).alias("small_objects"),
    )
    depth = F.col("depth")
    ancestor = F.call_function("substring_index", F.col("folder"), F.lit("/"), depth)
    prefix = F.when(depth == 0, "").otherwise(F.concat(ancestor, F.lit("/")))
    depths = F.sequence(F.lit(0), F.regexp_count("folder", F.lit("/")))
    return (
        folder_stats.withColumn("depth", F.explode(depths))
        .groupBy(prefix.alias("prefix"), "depth")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("object_count", "total_bytes", "small_objects")
            )
        )
    )


def plan_lifecycle(
    objects: DataFrame, rules: Sequence[LifecycleRule], as_of: str | datetime
) -> DataFrame:
    """Return the objects due for action by ``as_of`` under the longest-prefix matching rule.

    This is a dry run; nothing is moved or deleted.
    """
    rule_matches = [
        F.when(
            F.col("object_key").startswith(prefix),
            F.struct(
                F.lit(prefix).alias("rule_prefix"),
                F.lit(action).alias("action"),
                utc.add_micros("modified_at", days * utc.DAY).alias("due_at"),
            ),
        )
        for prefix, action, days in sorted(rules, key=lambda rule: -len(rule.prefix))
    ]
    null_rule = F.lit(None).cast(
        "struct<rule_prefix: string, action: string, due_at: timestamp>"
    )
    return (
        objects.withColumn("rule", F.coalesce(*rule_matches, null_rule))
        .select(
            "object_key", "rule.rule_prefix", "rule.action", "size_bytes", "rule.due_at"
        )
        .where(F.col("due_at") <= utc.instant(as_of))
    )


def find_duplicate_objects(objects: DataFrame) -> DataFrame:
    """Find duplicate non-empty objects by ETag and size, and report the oldest copy's key."""
    return (
        objects.where(F.col("size_bytes") > 0)
        .groupBy("etag", "size_bytes")
        .agg(
            F.min(F.struct("modified_at", "object_key"))["object_key"].alias(
                "oldest_key"
            ),
            F.count("*").alias("copies"),
        )
        .where(F.col("copies") > 1)
        .withColumn("wasted_bytes", (F.col("copies") - 1) * F.col("size_bytes"))
    )


def lake_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake's storage usage by zone and file format."""
    return summarise_listing(load(spark, data_dir, "lake_objects"))


def lake_prefix_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of every folder prefix in the lake, at every depth."""
    return summarise_prefix_sizes(load(spark, data_dir, "lake_objects"))


def lake_lifecycle_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objects due for archiving or deletion at the end of the reporting period."""
    return plan_lifecycle(
        load(spark, data_dir, "lake_objects"), LIFECYCLE_RULES, periods.END
    )


def lake_duplicate_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake's duplicate objects and the storage they waste."""
    return find_duplicate_objects(load(spark, data_dir, "lake_objects"))
