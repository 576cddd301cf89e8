"""Seek a consumer group to a timestamp or to offsets in selected topics, and resume consuming."""

import json
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmere import periods
from eventmere.functions import utc
from eventmere.operators.joins import lookup
from eventmere.policies import LIVE_GROUP
from eventmere.results import JobResult, finish_job
from eventmere.schemas import PARTITION_KEY
from eventmere.sources.locations import BATCH_BYTES, dataset_path, read_dataset
from eventmere.sources.scratch import new_scratch_path
from eventmere.sources.table import Table
from eventmere.streaming.topics.consume import (
    make_decode_handler,
    read_delivered_records,
    open_output_table,
)
from eventmere.streaming.topics.groups import ConsumerGroup, matches_topic
from eventmere.streaming.topics.store import Offsets, collect_offsets, offsets_to_df

_PARTITION_KEY_COLUMNS = list(PARTITION_KEY)


def seek_topics(
    spark: SparkSession,
    topics: str,
    home: str,
    topic: str,
    group: str = LIVE_GROUP,
    at: str | datetime | None = None,
    offsets: Mapping[str, Mapping[str, int]] | None = None,
    commits: str | None = None,
    label: str = "",
    batch_bytes: int = BATCH_BYTES,
) -> JobResult:
    """Reset the offsets of ``group`` in the topics matching ``topic``, and consume them until idle.

    The group starts at each partition's first record appended at or after ``at``, or at ``offsets``,
    e.g. ``{"web": {"0": 120}}``. A new group first loads its positions from ``commits``.
    Repeating a request only resumes it; pass a different ``label`` to seek again. The result
    reports each partition's previous offset and its counts of read, reread and skipped records.
    """
    if (at is None) == (offsets is None):
        raise ValueError("Give either a time or offsets to start from")
    records = read_dataset(spark, topics, "topic_records")
    consumer = ConsumerGroup(spark, topics, home, group)
    consumer.subscribe(
        read_dataset(spark, commits, "group_commits") if commits else None, ends={}
    )
    output = open_output_table(consumer)
    seek_plan = Table(spark, f"{consumer.folder}/seek")
    totals = consumer.resume(make_decode_handler(output), batch_bytes)

    request_key = json.dumps([topic, at, offsets, label], default=str, sort_keys=True)
    if consumer.state.notes.get("seek") != request_key:
        previous_positions = consumer.positions()
        start_offsets = (
            _get_offsets_for_time(records, at)
            if at
            else _override_start_offsets(previous_positions, offsets)
        )
        start_offsets = collect_offsets(start_offsets.where(matches_topic(topic)))
        seek_plan.replace(
            _summarise_seek(records, collect_offsets(previous_positions), start_offsets)
        )
        consumer.move(
            start_offsets, topic, seek=request_key, output_version=output.version
        )
    totals.update(consumer.consume(make_decode_handler(output), batch_bytes, topic))

    new_parts = [
        part
        for part in output.parts
        if part.version > consumer.state.notes["output_version"]
    ]
    read_counts = (
        lookup(
            read_delivered_records(output, new_parts),
            seek_plan.read(),
            _PARTITION_KEY_COLUMNS,
            spread_by="record_offset",
        )
        .groupBy(_PARTITION_KEY_COLUMNS)
        .agg(
            F.count("*").alias("records_read"),
            F.count_if(F.col("record_offset") < F.col("previous_offset")).alias(
                "records_reread"
            ),
        )
    )
    count_columns = ["records_read", "records_reread", "records_skipped"]
    summary = (
        seek_plan.read()
        .join(read_counts, _PARTITION_KEY_COLUMNS, "left")
        .join(consumer.positions(), _PARTITION_KEY_COLUMNS, "left")
        .fillna(0, count_columns)
        .select(
            *_PARTITION_KEY_COLUMNS,
            "previous_offset",
            "start_offset",
            *count_columns,
            "next_offset",
        )
    )
    return finish_job("seek_topics", summary, group=group, read=totals["read"])


def _get_offsets_for_time(records: DataFrame, at: str | datetime) -> DataFrame:
    offset = F.col("record_offset")
    first_offset = F.min(F.when(F.col("appended_at") >= utc.instant(at), offset))
    return records.groupBy(_PARTITION_KEY_COLUMNS).agg(
        F.coalesce(first_offset, F.max(offset) + 1)
    )


def _override_start_offsets(
    previous_positions: DataFrame, offsets: Mapping[str, Mapping[str, int]]
) -> DataFrame:
    """Override the previous positions with ``offsets``, leaving unlisted partitions unchanged."""
    overrides = {
        (topic, int(p)): offset
        for topic, by_partition in offsets.items()
        for p, offset in by_partition.items()
    }
    return offsets_to_df(
        previous_positions.sparkSession, collect_offsets(previous_positions) | overrides
    )


def _summarise_seek(
    records: DataFrame, previous_offsets: Offsets, start_offsets: Offsets
) -> DataFrame:
    for name, offsets in (
        ("previous_offset", previous_offsets),
        ("start_offset", start_offsets),
    ):
        positions = offsets_to_df(records.sparkSession, offsets).toDF(
            *_PARTITION_KEY_COLUMNS, name
        )
        records = records.join(F.broadcast(positions), _PARTITION_KEY_COLUMNS, "left")
    is_skipped = F.col("record_offset").between(
        F.col("previous_offset"), F.col("start_offset") - 1
    )
    return records.groupBy(
        *_PARTITION_KEY_COLUMNS, "previous_offset", "start_offset"
    ).agg(F.count_if(is_skipped).alias("records_skipped"))


def topic_seek_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewind the live group by a month in the web topics, and summarise what it consumes."""
    topics = dataset_path(data_dir, "topic_records")
    home = new_scratch_path(spark)
    commits = dataset_path(data_dir, "group_commits")
    return seek_topics(
        spark, topics, home, "web-*", at=periods.LAST_MONTH, commits=commits
    ).rows
