"""Consume topics until they are idle: live, from the beginning, or as several groups at once."""

from collections import defaultdict
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmere import periods
from eventmere.functions import messages
from eventmere.operators.decoding import validate_events
from eventmere.plans.messaging.topics import compute_consumer_lag
from eventmere.policies import LIVE_GROUP, REPLAY_SUFFIX
from eventmere.results import JobResult, finish_job
from eventmere.schemas import PARTITION_KEY, RECORD_KEY
from eventmere.session import create_empty_df, run_in_parallel
from eventmere.sources.locations import BATCH_BYTES, dataset_path, load, read_dataset
from eventmere.sources.scratch import materialize, new_scratch_path
from eventmere.sources.table import Part, Table
from eventmere.streaming.runner import Batch, BatchHandler, skip_committed_batches
from eventmere.streaming.topics.groups import (
    ALL_TOPICS,
    ConsumerGroup,
    get_committed_positions,
    with_read_flag,
)
from eventmere.streaming.topics.store import Offsets, collect_offsets, end_offsets

_FIELDS = ("event", "user_id", "country", "ts")
_RECORD_SCHEMA = (
    "topic string, partition_no int, record_offset bigint, appended_at timestamp"
)
_DECODED_SCHEMA = (
    f"{_RECORD_SCHEMA}, event string, user_id bigint, country string, ts string"
)
_GROUP_EVENT_SCHEMA = (
    "group_id string, topic string, event string, appended_at timestamp"
)


def consume_topics(
    spark: SparkSession,
    topics_path: str,
    groups_dir: str,
    group: str = LIVE_GROUP,
    commits: str | None = None,
    from_beginning: bool = False,
    batch_bytes: int = BATCH_BYTES,
    topic: str = ALL_TOPICS,
) -> JobResult:
    """Decode the group's unread records, write them under ``groups_dir``, and exit when idle.

    A new group starts from its offsets in the ``commits`` history, or otherwise from the end
    offsets. ``from_beginning`` instead replays all records under a separate replay group and
    replaces that group's previous output on completion. ``topic`` is a comma-separated list of
    topic names, each with an optional trailing ``*`` wildcard. Values that aren't a single JSON
    object are quarantined. Returns all events the group has read, each with a display line.
    """
    consumer = ConsumerGroup(
        spark,
        topics_path,
        groups_dir,
        group + (REPLAY_SUFFIX if from_beginning else ""),
    )
    if from_beginning:
        consumer.move({})
        table_name = f"events-{consumer.moves}"
        output = Table(spark, f"{consumer.folder}/{table_name}")
        totals = consumer.consume(make_decode_handler(output), batch_bytes, topic)
        consumer.state.commit(notes={"output": table_name})
    else:
        consumer.subscribe(
            read_dataset(spark, commits, "group_commits") if commits else None
        )
        output = open_output_table(consumer)
        totals = consumer.consume(make_decode_handler(output), batch_bytes, topic)
    events = output.read(schema=_DECODED_SCHEMA).select(
        *RECORD_KEY,
        messages.format_event_type().alias("event"),
        messages.format_user_id().alias("user_id"),
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("country", "ts")),
        messages.format_record_line(F.col("record_offset")).alias("display_line"),
    )
    counts = {name: totals[name] for name in ("read", "quarantined")}
    return finish_job(
        "consume_topics", events, group=consumer.name, table=output.location, **counts
    )


def consume_as_groups(
    spark: SparkSession,
    topics_path: str,
    groups_dir: str,
    commits: str,
    batch_bytes: int = BATCH_BYTES,
) -> JobResult:
    """Run a separate stream for each group in ``commits`` and count the records each has read.

    A group that starts at the end of every partition needs no stream until more records arrive.
    A group that fails doesn't stop the others; its error is raised once they have finished.
    """
    committed_offsets = _collect_offsets_by_group(
        read_dataset(spark, commits, "group_commits")
    )
    groups = sorted(committed_offsets)
    latest_offsets = end_offsets(spark, topics_path)

    def consume_group(group: str) -> int:
        consumer = ConsumerGroup(spark, topics_path, groups_dir, group)
        consumer.subscribe(ends=latest_offsets | committed_offsets[group])
        if consumer.is_idle(latest_offsets):
            return 0
        return consumer.consume(
            make_decode_handler(open_output_table(consumer)), batch_bytes
        )["read"]

    def read_group_events(group: str) -> DataFrame:
        events = read_delivered_records(
            open_output_table(ConsumerGroup(spark, topics_path, groups_dir, group))
        )
        return events.select(
            F.lit(group), "topic", messages.format_event_type(), "appended_at"
        )

    read_counts = dict(zip(groups, run_in_parallel(spark, consume_group, groups)))
    summary = (
        reduce(
            DataFrame.union,
            map(read_group_events, groups),
            create_empty_df(spark, _GROUP_EVENT_SCHEMA),
        )
        .groupBy("group_id", "topic", "event")
        .agg(
            F.count("*").alias("record_count"),
            F.max("appended_at").alias("last_appended_at"),
        )
    )
    return finish_job("consume_as_groups", materialize(summary), read=read_counts)


def tail_topics(
    spark: SparkSession,
    topics_path: str,
    groups_dir: str,
    group: str,
    at: str | datetime | None = None,
) -> JobResult:
    """Subscribe a new group at the end offsets, now or as of ``at``, without consuming.

    A later ``consume_topics`` call delivers every record after that point. Returns the offsets.
    """
    consumer = ConsumerGroup(spark, topics_path, groups_dir, group)
    consumer.subscribe(at=at)
    return finish_job("tail_topics", consumer.positions(), group=group)


def show_lag(
    spark: SparkSession,
    topics_path: str,
    groups_dir: str | None = None,
    group: str = LIVE_GROUP,
    commits: str | None = None,
) -> JobResult:
    """Report consumer lag for ``group`` under ``groups_dir``, or for every group in ``commits``."""
    if (groups_dir is None) == (commits is None):
        raise ValueError("Give either the groups' home or a history of commits")
    if commits:
        history = read_dataset(spark, commits, "group_commits")
    else:
        positions = ConsumerGroup(spark, topics_path, groups_dir, group).positions()
        history = positions.withColumns(
            {"group_id": F.lit(group), "commit_id": F.lit(0)}
        )
    return finish_job(
        "show_lag",
        compute_consumer_lag(
            history, read_dataset(spark, topics_path, "topic_records")
        ),
    )


def open_output_table(consumer: ConsumerGroup) -> Table:
    """Return a group's event table, or the last completed replay's table for a replay group."""
    table_name = consumer.state.notes.get("output", "events")
    return Table(consumer.spark, f"{consumer.folder}/{table_name}")


def make_decode_handler(output: Table) -> BatchHandler:
    """Build an idempotent handler that decodes each batch and appends the events to ``output``."""

    def write_batch(records: DataFrame, batch: Batch) -> dict[str, int]:
        write = output.append(
            validate_events(records, "record_value", _FIELDS),
            batch.mark(),
            columns=[*RECORD_KEY, "appended_at", *_FIELDS],
            quarantine=[*RECORD_KEY, "appended_at", "record_key", "record_value"],
        )
        return {
            "read": write.accepted + write.quarantined,
            "quarantined": write.quarantined,
        }

    return skip_committed_batches(output, write_batch)


def read_delivered_records(
    output: Table, parts: Sequence[Part] | None = None
) -> DataFrame:
    """Read decoded and quarantined records, flagged by ``is_valid``, from all or some ``parts``."""
    decoded = output.read(parts, _DECODED_SCHEMA).withColumn("is_valid", F.lit(True))
    quarantined = output.read_quarantine(parts, _RECORD_SCHEMA).select(
        *RECORD_KEY, "appended_at", F.lit(False).alias("is_valid")
    )
    return decoded.unionByName(quarantined, allowMissingColumns=True)


def _collect_offsets_by_group(commits: DataFrame) -> dict[str, Offsets]:
    """Collect one committed offset per group and partition in a single pass over the history."""
    offsets = defaultdict(dict)
    for group, topic, partition_no, offset in get_committed_positions(
        commits
    ).collect():
        offsets[group][topic, partition_no] = offset
    return offsets


def _get_topic_and_commit_paths(data_dir: str) -> tuple[str, str]:
    return dataset_path(data_dir, "topic_records"), dataset_path(
        data_dir, "group_commits"
    )


def topic_consume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events the live group consumes, starting from its committed offsets."""
    topics_path, commits = _get_topic_and_commit_paths(data_dir)
    return consume_topics(
        spark, topics_path, new_scratch_path(spark), commits=commits
    ).rows


def topic_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay twice and return the second run's records, flagging those the live group has read."""
    topics_path = dataset_path(data_dir, "topic_records")
    groups_dir = new_scratch_path(spark)
    consume_topics(spark, topics_path, groups_dir, from_beginning=True)
    replay_group = consume_topics(
        spark, topics_path, groups_dir, from_beginning=True
    ).report["group"]
    live_offsets = collect_offsets(
        get_committed_positions(load(spark, data_dir, "group_commits"), LIVE_GROUP)
    )
    records = with_read_flag(
        read_delivered_records(
            open_output_table(
                ConsumerGroup(spark, topics_path, groups_dir, replay_group)
            )
        ),
        live_offsets,
    )
    return records.select(
        *RECORD_KEY, "is_valid", *_FIELDS, F.col("is_read").alias("seen_live")
    )


def topic_tail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe as of two weeks before the period end, catch up, and return per-partition stats."""
    topics_path = dataset_path(data_dir, "topic_records")
    groups_dir = new_scratch_path(spark)
    group = "tail-group"
    start_offsets = tail_topics(
        spark, topics_path, groups_dir, group, at=periods.LAST_TWO_WEEKS
    ).rows
    consume_topics(spark, topics_path, groups_dir, group)

    consumer = ConsumerGroup(spark, topics_path, groups_dir, group)
    partition_key = list(PARTITION_KEY)
    total_counts = load(spark, data_dir, "topic_records").groupBy(partition_key).count()
    read_counts = (
        read_delivered_records(open_output_table(consumer))
        .groupBy(partition_key)
        .agg(F.count("*").alias("records_read"))
    )
    return (
        total_counts.join(
            start_offsets.withColumnRenamed("next_offset", "start_offset"),
            partition_key,
            "left",
        )
        .join(read_counts, partition_key, "left")
        .join(consumer.positions(), partition_key)
        .fillna(0, ["start_offset", "records_read"])
        .withColumn("records_skipped", F.col("count") - F.col("records_read"))
        .select(
            *partition_key,
            "start_offset",
            "records_read",
            "records_skipped",
            "next_offset",
        )
    )


def consumer_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records each group consumes from its committed offsets, by topic and event type."""
    topics_path, commits = _get_topic_and_commit_paths(data_dir)
    return consume_as_groups(spark, topics_path, new_scratch_path(spark), commits).rows
