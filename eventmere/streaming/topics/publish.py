"""Publish the raw log to a stored topic, keyed by user and in log order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmere.functions import messages
from eventmere.functions.values import all_not_null
from eventmere.operators.decoding import validate_lines
from eventmere.operators.timeline import Timeline, count_before
from eventmere.results import JobResult, finish_job, observe_metrics
from eventmere.schemas import RECORD_KEY
from eventmere.sources import kafka
from eventmere.sources.lines import LINE_POSITION, read_lines
from eventmere.sources.locations import dataset_path
from eventmere.sources.scratch import Scratch, new_scratch_path
from eventmere.streaming.topics.store import TopicStore

_STORED_COLUMNS = (*RECORD_KEY, "record_key", "record_value", "appended_at", "origin")


def publish_log(
    spark: SparkSession,
    source: str,
    topics: str,
    topic: str,
    partitions: int | None = None,
    broker: str | None = None,
) -> JobResult:
    """Append the log's events to ``topic`` in the store ``topics``, and return their receipts.

    Records with the same key go to the same partition, in order; events without a user are
    distributed evenly. Offsets continue from the partition's end without gaps, and are assigned in
    parallel even for a single partition. All records are committed atomically, and receipts are
    built from the stored records. Invalid lines are quarantined. A rerun appends everything again.

    A new topic is created with ``partitions`` partitions (default one), and that count is fixed.
    If ``broker``, a list of Kafka servers, is set, the stored records are then also sent to Kafka;
    receipts show the store's offsets, not the broker's.
    """
    store = TopicStore(spark, topics)
    partitions, end_offsets = (
        _resolve_partition_count(store, topic, partitions),
        store.end_offsets(),
    )
    next_offsets = [
        end_offsets.get((topic, partition_no), 0) for partition_no in range(partitions)
    ]
    hash_key = F.coalesce(F.col("user_id"), F.col("line_id"))
    with Scratch(spark) as scratch:
        lines = validate_lines(read_lines(spark, source, scratch), ["event", "user_id"])
        lines, observation = observe_metrics(lines, blank=F.count_if("is_blank"))
        keyed = scratch.keep(
            lines.where(~F.col("is_blank")).select(
                *LINE_POSITION,
                "reason",
                F.struct("line_id", "event", "user_id").alias("origin"),
                F.lit(topic).alias("topic"),
                F.pmod(F.xxhash64(hash_key), F.lit(partitions))
                .cast("int")
                .alias("partition_no"),
                messages.record_key().alias("record_key"),
            )
        )
        records = _with_offsets(
            keyed.where(~all_not_null("reason")), next_offsets
        ).withColumns(
            {
                "record_value": F.col("line_text").cast("binary"),
                "appended_at": F.current_timestamp(),
            }
        )
        write = store.add_records(
            records.unionByName(
                keyed.where(all_not_null("reason")), allowMissingColumns=True
            ),
            columns=_STORED_COLUMNS,
            quarantine=LINE_POSITION,
            partitions={topic: partitions},
        )
    stored = store.read(write.parts)
    if broker:
        kafka.write_kafka(stored, broker)
    metrics = {
        "published": write.accepted,
        "quarantined": write.quarantined,
        **observation.get,
    }
    return finish_job("publish_log", _build_receipts(stored), **metrics)


def _resolve_partition_count(
    store: TopicStore, topic: str, requested: int | None
) -> int:
    existing = store.partition_count(topic)
    if requested is not None and requested < 1:
        raise ValueError("A topic needs at least one partition")
    if existing and requested and existing != requested:
        raise ValueError(
            f"{topic} has {existing} partitions; another number would break its key order"
        )
    return existing or requested or 1


def _with_offsets(events: DataFrame, next_offsets: list[int]) -> DataFrame:
    numbered = Timeline.of(events, ["partition_no"], ["line_id"]).annotate(
        earlier=count_before()
    )
    base_offset = F.get(F.lit(next_offsets), F.col("partition_no"))
    return numbered.rows.withColumn("record_offset", F.col("earlier") + base_offset)


def _build_receipts(records: DataFrame) -> DataFrame:
    return records.select("*", "origin.*").select(
        "line_id",
        "partition_no",
        "record_offset",
        F.col("record_key").cast("string"),
        F.col("record_value").cast("string"),
        messages.format_publish_receipt(F.col("record_offset")).alias("receipt"),
    )


def topic_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw log to a new topic with one partition, and return the receipts."""
    source = dataset_path(data_dir, "event_lines")
    return publish_log(spark, source, new_scratch_path(spark), "events").rows.drop(
        "partition_no"
    )
