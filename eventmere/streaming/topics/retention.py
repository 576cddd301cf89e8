"""Trim stored topics to a retention period."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmere import periods
from eventmere.functions import utc
from eventmere.operators.joins import lookup
from eventmere.policies import LIVE_GROUP, TOPIC_RETENTION_SECONDS
from eventmere.results import JobResult, finish_job
from eventmere.schemas import DATASETS, PARTITION_KEY
from eventmere.session import create_empty_df
from eventmere.sources.locations import dataset_path, read_dataset
from eventmere.sources.scratch import Scratch, materialize, new_scratch_path
from eventmere.sources.table import Part
from eventmere.streaming.topics.groups import get_committed_positions
from eventmere.streaming.topics.store import TopicStore, store_topics


def trim_topics(
    spark: SparkSession,
    topics: str,
    as_of: str | datetime,
    retention_seconds: int = TOPIC_RETENTION_SECONDS,
    commits: str | None = None,
    group: str = LIVE_GROUP,
) -> JobResult:
    """Delete the records that precede each partition's first record within the retention period.

    A log is only truncated from the start, so an old record that follows a newer one is retained.
    A single commit retires fully expired parts and rewrites only the partially expired ones. The
    result counts, per partition, the retained records, the expired records, and the expired records
    that ``group`` had not consumed according to ``commits``.
    """
    store = TopicStore(spark, topics)
    commit_history = (
        read_dataset(spark, commits, "group_commits")
        if commits
        else create_empty_df(spark, DATASETS["group_commits"])
    )
    cutoff = utc.add_micros(utc.instant(as_of), -retention_seconds * utc.SECOND)
    records = store.read_with_origin()
    offset = F.col("record_offset")
    start_offset = F.min(F.when(F.col("appended_at") > cutoff, offset)).alias(
        "start_offset"
    )
    is_expired = ~F.coalesce(offset >= F.col("start_offset"), F.lit(False))
    with Scratch(spark) as scratch:
        bounds = scratch.keep(
            records.groupBy(*PARTITION_KEY)
            .agg(start_offset)
            .join(
                get_committed_positions(commit_history, group),
                list(PARTITION_KEY),
                "left",
            )
        )
        expiry_stats = materialize(
            lookup(records, bounds, PARTITION_KEY, spread_by="record_offset")
            .groupBy(*PARTITION_KEY, "start_offset", store.origin_part().alias("part"))
            .agg(
                F.count_if(is_expired).alias("expired_records"),
                F.count_if(is_expired & (offset >= F.col("next_offset"))).alias(
                    "expired_unread"
                ),
                F.count_if(~is_expired).alias("survivors"),
            )
        )
        part_counts = (
            expiry_stats.groupBy("part").sum("expired_records", "survivors").collect()
        )
        if stale_parts := {
            Part(*part): n_retained
            for part, n_expired, n_retained in part_counts
            if n_expired
        }:
            boundary_records = store.read(
                [part for part, n_retained in stale_parts.items() if n_retained]
            )
            retained = lookup(
                boundary_records, bounds, PARTITION_KEY, "record_offset"
            ).where(~is_expired)
            store.add_records(
                retained, boundary_records.columns, retire=list(stale_parts)
            )
    total_expired = sum(n_expired for _, n_expired, _ in part_counts)
    return finish_job(
        "trim_topics",
        _summarise_retention(expiry_stats, store.read()),
        expired=total_expired,
    )


def _summarise_retention(expiry_stats: DataFrame, retained: DataFrame) -> DataFrame:
    key_columns = list(PARTITION_KEY)
    return (
        expiry_stats.groupBy(*key_columns, "start_offset")
        .agg(
            *(F.sum(name).alias(name) for name in ("expired_records", "expired_unread"))
        )
        .join(
            retained.groupBy(key_columns).agg(F.count("*").alias("kept_records")),
            key_columns,
            "left",
        )
        .fillna(0, "kept_records")
        .select(
            *key_columns,
            "start_offset",
            "kept_records",
            "expired_records",
            "expired_unread",
        )
    )


def topic_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the topics, trim them to the period's last week, and return per-partition counts."""
    topics = new_scratch_path(spark)
    store_topics(spark, dataset_path(data_dir, "topic_records"), topics)
    commits = dataset_path(data_dir, "group_commits")
    return trim_topics(spark, topics, periods.END, commits=commits).rows
