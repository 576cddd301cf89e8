"""Inspect topics and their consumer groups without consuming any records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmere.functions import utc
from eventmere.functions.strict_json import decode_utf8
from eventmere.functions.values import evaluate_once, all_not_null
from eventmere.operators.decoding import decode_valid_events
from eventmere.operators.joins import lookup
from eventmere.operators.ranking import top_k
from eventmere.operators.timeline import Timeline, max_before, last_before
from eventmere.results import JobResult, finish_job
from eventmere.schemas import PARTITION_KEY, RECORD_KEY
from eventmere.session import ensure_min_partitions
from eventmere.sources.locations import load, read_dataset
from eventmere.sources.scratch import materialize

_EVENT_KEY = ("event", "user_id", "item_id", "ts")
_GROUP_PARTITION_KEY = ("group_id", *PARTITION_KEY)


def peek_topics(spark: SparkSession, topics: str, count: int = 5) -> JobResult:
    """Return the first records of each topic without advancing any consumer group's offsets."""
    return finish_job(
        "peek_topics",
        get_first_records(read_dataset(spark, topics, "topic_records"), count),
    )


def get_first_records(records: DataFrame, count: int = 5) -> DataFrame:
    """Return each topic's first records by offset, then partition, decoded where valid UTF-8.

    A first pass over the offsets finds an upper bound, so that the Parquet scan can skip most values.
    """

    def first_per_topic(df: DataFrame) -> DataFrame:
        return top_k(df, ["topic"], ["record_offset", "partition_no"], count, "peek_no")

    max_offset = first_per_topic(records).agg(F.max("record_offset")).first()[0]
    return first_per_topic(
        records.where(F.col("record_offset") <= F.lit(max_offset))
    ).select(
        "topic",
        "peek_no",
        "partition_no",
        "record_offset",
        decode_utf8(F.col("record_key")).alias("key_text"),
        decode_utf8(F.col("record_value")).alias("value_text"),
        F.length("record_value").cast("bigint").alias("value_bytes"),
    )


def compute_consumer_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Compute each group's lag and rewinds per partition, and whether it fell behind retention.

    Lag is a record count rather than an offset difference, since offsets have gaps.
    """
    offset = F.col("record_offset")
    next_offset = F.col("next_offset")
    commit_history = Timeline.of(commits, _GROUP_PARTITION_KEY, ["commit_id"]).annotate(
        previous=last_before(next_offset)
    )
    committed_offsets = materialize(
        commit_history.rows.groupBy(*_GROUP_PARTITION_KEY).agg(
            F.max_by(next_offset, "commit_id").alias("next_offset"),
            F.count_if(next_offset < F.col("previous")).alias("rewinds"),
        )
    )
    # Pre-aggregate records between committed offsets so the join doesn't duplicate them per group.
    boundaries = committed_offsets.groupBy(*PARTITION_KEY).agg(
        F.collect_set(next_offset).alias("cuts")
    )
    offset_ranges = (
        lookup(records, boundaries, PARTITION_KEY, spread_by="record_offset")
        .groupBy(
            *PARTITION_KEY,
            F.size(F.filter("cuts", lambda boundary: boundary <= offset)),
        )
        .agg(
            F.min(offset).alias("first"),
            F.max(offset).alias("last"),
            F.count("*").alias("records"),
            F.min("appended_at").alias("oldest"),
        )
    )
    is_unread = F.col("first") >= next_offset
    backlog = (
        offset_ranges.join(committed_offsets, list(PARTITION_KEY))
        .groupBy(*_GROUP_PARTITION_KEY)
        .agg(
            (F.max("last") + 1).alias("end_offset"),
            F.sum(F.when(is_unread, F.col("records"))).alias("lag_records"),
            F.min(F.when(is_unread, F.col("oldest"))).alias("oldest_unread_at"),
            F.bool_and(F.col("first") > next_offset).alias("behind_retention"),
        )
    )
    return (
        committed_offsets.join(backlog, list(_GROUP_PARTITION_KEY), "left")
        .fillna({"lag_records": 0, "behind_retention": False})
        .select(
            *_GROUP_PARTITION_KEY,
            "next_offset",
            "end_offset",
            "lag_records",
            "oldest_unread_at",
            "rewinds",
            "behind_retention",
        )
    )


def compute_partition_stats(records: DataFrame) -> DataFrame:
    """Compute each partition's offset gaps, load and hottest key, to evaluate the partition key.

    Keys are compared as bytes, and ties go to the smallest key. ``load_ratio`` is a partition's
    record count divided by the mean for its topic.
    """
    per_key = records.groupBy(*PARTITION_KEY, "record_key").agg(
        F.count("*").alias("records"),
        F.min("record_offset").alias("low"),
        F.max("record_offset").alias("high"),
        F.sum(F.coalesce(F.length("record_value"), F.lit(0))).alias("value_bytes"),
    )
    has_key = all_not_null("record_key")
    record_count = F.col("records")
    per_partition = per_key.groupBy(*PARTITION_KEY).agg(
        F.sum(record_count).alias("record_count"),
        (F.max("high") - F.min("low") + 1 - F.sum(record_count)).alias(
            "missing_offsets"
        ),
        F.sum(F.when(has_key, 0).otherwise(record_count)).alias("keyless_records"),
        F.count("record_key").alias("unique_keys"),
        F.sum("value_bytes").alias("value_bytes"),
        F.min(
            F.when(has_key, F.struct((-record_count).alias("negated"), "record_key"))
        ).alias("top"),
    )
    mean_load = F.avg("record_count").over(Window.partitionBy("topic"))
    return per_partition.withColumns(
        {
            "top_key": decode_utf8(F.col("top.record_key")),
            "top_key_records": F.coalesce(-F.col("top.negated"), F.lit(0)),
            "load_ratio": F.col("record_count") / mean_load,
        }
    ).drop("top")


def reconcile_with_log(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Return the events whose counts differ between the raw log and the topics.

    Events are matched on type, user, item and timestamp string, so JSON whitespace and escaping
    don't affect the comparison.
    """
    logged = lines.select(F.col("line_text").cast("binary"), F.lit(True))
    published = records.select("record_value", F.lit(False))
    log_count = F.col("log_count")
    topic_count = F.col("topic_count")
    status = (
        F.when(topic_count == 0, "unpublished")
        .when(log_count == 0, "not_in_log")
        .when(topic_count > log_count, "extra_copies")
        .otherwise("fewer_copies")
    )
    payloads = ensure_min_partitions(logged.union(published).toDF("payload", "in_log"))
    return (
        decode_valid_events(payloads, "payload", _EVENT_KEY)
        .groupBy(*_EVENT_KEY)
        .agg(
            F.count_if("in_log").alias("log_count"),
            F.count_if(~F.col("in_log")).alias("topic_count"),
        )
        .where(log_count != topic_count)
        .withColumn("status", status)
    )


def find_out_of_order(records: DataFrame) -> DataFrame:
    """Return records preceded in their partition by one with the same key and a later event time."""

    def with_event_time(df: DataFrame) -> DataFrame:
        events = decode_valid_events(df, "record_value", ["ts"])
        return events.withColumn(
            "ts", evaluate_once(utc.parse_iso_timestamp(F.col("ts")))
        )

    keyed_records = records.where(all_not_null("record_key"))
    timeline = (
        Timeline.of(keyed_records, [*PARTITION_KEY, "record_key"], ["record_offset"])
        .transform(with_event_time)
        .annotate(latest_before=max_before(F.col("ts")))
    )
    late_records = timeline.rows.where(F.col("ts") < F.col("latest_before"))
    return late_records.select(*RECORD_KEY, "ts", "latest_before")


def topic_peek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five records of each topic."""
    return get_first_records(load(spark, data_dir, "topic_records"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer group's lag per partition."""
    return compute_consumer_lag(
        load(spark, data_dir, "group_commits"), load(spark, data_dir, "topic_records")
    )


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partition's offset gaps, load and hottest key."""
    return compute_partition_stats(load(spark, data_dir, "topic_records"))


def topic_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that producers dropped or duplicated."""
    return reconcile_with_log(
        load(spark, data_dir, "event_lines"), load(spark, data_dir, "topic_records")
    )


def topic_key_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that are out of event-time order for their key."""
    return find_out_of_order(load(spark, data_dir, "topic_records"))
