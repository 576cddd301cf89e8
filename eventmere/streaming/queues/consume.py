"""Drain a work queue, processing each message once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmere.functions import messages
from eventmere.operators.decoding import validate_events
from eventmere.operators.timeline import Timeline, count_before
from eventmere.results import JobResult, finish_job
from eventmere.schemas import MESSAGE_FIELDS
from eventmere.sources.locations import BATCH_BYTES, dataset_path, stream_dataset
from eventmere.sources.scratch import Scratch, new_scratch_path
from eventmere.sources.table import Table
from eventmere.streaming.queues.delivery import deduplicate_messages
from eventmere.streaming.runner import Batch, drain_into

_RESULT_SCHEMA = "message_id string, receipt_no bigint, event string, user_id string, display_line string"


def consume_queue(
    spark: SparkSession, queue: str, target: str, batch_bytes: int = BATCH_BYTES
) -> JobResult:
    """Process new messages into the ``target`` table and exit when the queue is idle.

    Each valid message gets a sequential receipt number and a display line. Committing that row
    also acknowledges the message, so a failure can neither separate the two nor create duplicates.
    Malformed messages are not acknowledged: they stay in the queue for ``work_queue`` to retry, and
    a full copy is written to the table's quarantine.
    """
    table = Table(spark, target)

    def process_batch(batch_df: DataFrame, _: Batch) -> dict[str, int]:
        existing_dfs = [table.read(), table.read_quarantine()] if table.exists else []
        last_receipt_no = table.notes.get("receipts", 0)
        with Scratch(spark) as scratch:
            rendered_df = scratch.keep(
                _render_messages(deduplicate_messages(batch_df, existing_dfs))
            )
            write = table.stage(
                _with_receipt_numbers(rendered_df, last_receipt_no),
                columns=[
                    "message_id",
                    "receipt_no",
                    "event",
                    "user_id",
                    "display_line",
                    "sent_at",
                ],
                quarantine=MESSAGE_FIELDS,
            )
        table.commit(write, notes={"receipts": last_receipt_no + write.accepted})
        return {"processed": write.accepted, "unreadable": write.quarantined}

    totals = drain_into(
        table,
        stream_dataset(spark, queue, "queue_messages", batch_bytes),
        process_batch,
    )
    result_df = table.read(schema=_RESULT_SCHEMA).drop("sent_at")
    return finish_job(
        "consume_queue",
        result_df,
        processed=totals["processed"],
        unreadable=totals["unreadable"],
    )


def _render_messages(messages_df: DataFrame) -> DataFrame:
    return validate_events(
        messages_df, "body", ["event", "user_id", "country", "ts"]
    ).select(
        *MESSAGE_FIELDS,
        "is_valid",
        "reason",
        messages.format_event_type().alias("event"),
        messages.format_user_id().alias("user_id"),
        messages.format_message_line().alias("display_line"),
    )


def _with_receipt_numbers(rendered_df: DataFrame, last_receipt_no: int) -> DataFrame:
    timeline = Timeline.of(
        rendered_df, ["is_valid"], ["sent_at", "message_id"]
    ).annotate(earlier=count_before())
    return timeline.rows.withColumn(
        "receipt_no", F.col("earlier") + last_receipt_no + 1
    )


def queue_consume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the work queue and return a numbered row for each processed message."""
    return consume_queue(
        spark, dataset_path(data_dir, "queue_messages"), new_scratch_path(spark)
    ).rows
