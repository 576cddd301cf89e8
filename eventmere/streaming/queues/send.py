"""Send the raw log's events to a work queue."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmere.functions import messages
from eventmere.operators.decoding import validate_lines
from eventmere.results import JobResult, finish_job, observe_metrics
from eventmere.schemas import MESSAGE_FIELDS
from eventmere.sources.lines import LINE_POSITION, read_lines
from eventmere.sources.locations import dataset_path
from eventmere.sources.scratch import Scratch, new_scratch_path
from eventmere.sources.table import Table

_RECEIPT_FIELDS = ("event", "user_id", "country")


def send_log(spark: SparkSession, source_path: str, queue_path: str) -> JobResult:
    """Append one message per event to the queue, creating it if needed, and return receipts.

    The body is the raw log line, and the event type is copied to a message attribute. Message IDs
    combine a run ID with the line number, so they are stable across task retries and unique across
    runs. Invalid lines go to the queue's quarantine.
    """
    queue = Table(spark, queue_path)
    created = not queue.exists
    envelope = {
        "message_id": F.concat_ws("-", F.lit(uuid.uuid4().hex), "line_id"),
        "body": F.col("line_text"),
        "attributes": messages.build_message_attributes(),
        "sent_at": F.current_timestamp(),
        "origin": F.struct("line_id", *_RECEIPT_FIELDS),
    }
    with Scratch(spark) as scratch:
        lines = validate_lines(read_lines(spark, source_path, scratch), _RECEIPT_FIELDS)
        lines, counts = observe_metrics(lines, blank=F.count_if("is_blank"))
        write = queue.append(
            lines.where(~F.col("is_blank")).withColumns(envelope),
            columns=[*MESSAGE_FIELDS, "origin"],
            quarantine=LINE_POSITION,
        )
    receipts = (
        queue.read(write.parts)
        .select("*", "origin.*")
        .select(
            "line_id",
            "message_id",
            "body",
            messages.get_declared_event_type(F.col("attributes")).alias("event_type"),
            messages.format_send_receipt().alias("receipt"),
        )
    )
    report = {"sent": write.accepted, "quarantined": write.quarantined, **counts.get}
    return finish_job("send_log", receipts, created=created, **report)


def queue_send_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send the raw log to a new queue and return the stored messages with their receipts."""
    return send_log(
        spark, dataset_path(data_dir, "event_lines"), new_scratch_path(spark)
    ).rows
