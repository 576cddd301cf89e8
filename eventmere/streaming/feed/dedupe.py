"""Deduplicate an at-least-once event stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmere.functions import utc
from eventmere.operators.joins import join_null_safe
from eventmere.results import JobResult, finish_job
from eventmere.schemas import EVENT_SCHEMA, EVENT_FIELDS
from eventmere.sources.locations import BATCH_BYTES, dataset_path, stream_dataset
from eventmere.sources.scratch import new_scratch_path
from eventmere.sources.table import Table
from eventmere.streaming.runner import Batch, drain_into


def dedupe_events(
    spark: SparkSession, source: str, target: str, batch_bytes: int = BATCH_BYTES
) -> JobResult:
    """Append the first occurrence of each event to the ``target`` table.

    Duplicates match on all seven event fields and can arrive arbitrarily far apart, so a state
    store would have to hold the whole feed. Each batch is anti-joined against the target instead.
    The target is partitioned by event date, and only the dates present in the batch are read.
    """
    table = Table(spark, target, partition_by=["event_date"])

    def append_new_events(batch_df: DataFrame, _: Batch) -> dict[str, int]:
        new_events = batch_df.groupBy(*EVENT_FIELDS).agg(F.min("seq").alias("seq"))
        if table.parts:
            event_dates = [
                day
                for (day,) in batch_df.select(utc.to_utc_date("ts"))
                .distinct()
                .collect()
            ]
            new_events = join_null_safe(
                new_events,
                table.read_partitions(event_dates),
                EVENT_FIELDS,
                "left_anti",
            )
        output_df = new_events.withColumn("event_date", utc.to_utc_date("ts")).hint(
            "rebalance", "event_date"
        )
        return {"new_events": table.append(output_df).accepted}

    totals = drain_into(
        table,
        stream_dataset(spark, source, "event_log", batch_bytes),
        append_new_events,
    )
    result_df = table.read(schema=f"{EVENT_SCHEMA}, seq bigint").drop("event_date")
    return finish_job("dedupe_events", result_df, new_events=totals["new_events"])


def stream_event_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire event log and return the deduplicated events."""
    return dedupe_events(
        spark, dataset_path(data_dir, "event_log"), new_scratch_path(spark)
    ).rows
