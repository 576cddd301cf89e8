"""Queue maintenance: purge settled messages, and expire or redrive dead letters."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmere import periods
from eventmere.functions import utc
from eventmere.operators.decoding import decode_events
from eventmere.policies import DEAD_LETTER_RETENTION_SECONDS
from eventmere.results import JobResult, finish_job, observe_metrics
from eventmere.schemas import DATASETS, MESSAGE_FIELDS
from eventmere.sources.locations import create_working_copy
from eventmere.sources.scratch import materialize
from eventmere.sources.table import Table
from eventmere.streaming.queues.dead_letters import EXPIRED, DeadLetterStore

REDRIVE_ACTIONS = (EXPIRED, "already_queued", "parked", "requeued")


def purge_queue(
    spark: SparkSession, queue_path: str, done_path: str, dlq_path: str | None = None
) -> JobResult:
    """Remove settled (completed or dead-lettered) messages from a stored queue.

    Consumers already skip settled messages, so purging only reduces the queue's size. Returns the
    pending messages.
    """
    queue = Table(spark, queue_path)
    settled = (
        Table(spark, done_path).read(schema="message_id string").select("message_id")
    )
    if dlq_path:
        settled = settled.union(
            DeadLetterStore(spark, dlq_path).settled().select("message_id")
        )
    deduplicated = queue.read().dropDuplicates(["message_id"])
    write = queue.rewrite(deduplicated.join(settled, "message_id", "left_anti"))
    return finish_job("purge_queue", queue.read(), waiting=write.accepted)


def expire_dead_letters(
    spark: SparkSession,
    dlq_path: str,
    as_of: str | datetime,
    retention_seconds: int = DEAD_LETTER_RETENTION_SECONDS,
) -> JobResult:
    """Remove the dead letters that were sent ``retention_seconds`` or more before ``as_of``.

    Age is measured from the original send time, not from when the message was dead-lettered. The
    retained messages are deduplicated, overwrite the store in a single commit, and are returned
    with their expiry time.
    """
    dlq = _open_existing_store(spark, dlq_path)
    expires_at = _expiry_time(retention_seconds)
    reason = F.when(expires_at <= utc.instant(as_of), EXPIRED)
    dead_letters, counts = observe_metrics(
        dlq.letters().withColumn("reason", reason), expired=F.count("reason")
    )
    retained_count = dlq.keep(dead_letters)
    retained_df = dlq.read().withColumn("expires_at", expires_at)
    return finish_job(
        "expire_dead_letters", retained_df, kept=retained_count, **counts.get
    )


def redrive_dead_letters(
    spark: SparkSession,
    dlq_path: str,
    queue_path: str,
    as_of: str | datetime,
    retention_seconds: int = DEAD_LETTER_RETENTION_SECONDS,
) -> JobResult:
    """Requeue retryable dead letters, leaving only malformed ones in the store.

    Messages are appended to the queue before they are removed from the store, and a message that a
    worker dead-lettered becomes deliverable only on removal. A failure between the two steps
    therefore loses nothing, and each message is still delivered once after a rerun. Returns the
    action taken for each message.
    """
    dlq = _open_existing_store(spark, dlq_path)
    queue = Table(spark, queue_path)
    queued_ids = (
        queue.read(schema=DATASETS["queue_messages"]).select("message_id").distinct()
    )
    decoded = decode_events(dlq.letters(), "body", ["event"])
    action_expr = (
        F.when(_expiry_time(retention_seconds) <= utc.instant(as_of), EXPIRED)
        .when(F.col("is_queued") & ~F.col("is_moved"), "already_queued")
        .when(~F.col("is_valid"), "parked")
        .otherwise("requeued")
    )
    action = F.col("action")
    plan, counts = observe_metrics(
        decoded.join(
            queued_ids.withColumn("is_queued", F.lit(True)), "message_id", "left"
        ).select(*dlq.letters().columns, action_expr.alias("action")),
        **{name: F.count_if(action == name) for name in REDRIVE_ACTIONS},
    )
    plan = materialize(plan)
    if counts.get["requeued"]:
        queue.append(plan.where(action == "requeued"), columns=MESSAGE_FIELDS)
    dlq.keep(
        plan.withColumn("reason", F.nullif(action, F.lit("parked"))).drop("action")
    )

    receive_count = F.when(action == "requeued", 0).otherwise(F.col("receive_count"))
    result_df = plan.select("message_id", action, receive_count.alias("receive_count"))
    return finish_job("redrive_dead_letters", result_df, **counts.get)


def _open_existing_store(spark: SparkSession, dlq_path: str) -> DeadLetterStore:
    dlq = DeadLetterStore(spark, dlq_path)
    if not dlq.exists:
        raise FileNotFoundError(f"The dead-letter store does not exist: {dlq_path}")
    return dlq


def _expiry_time(retention_seconds: int) -> Column:
    return utc.add_micros("sent_at", retention_seconds * utc.SECOND)


def dead_letter_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply retention to a copy of the dead letters at the period end and return those retained."""
    dlq_path = create_working_copy(spark, data_dir, "dead_letters")
    retained_df = expire_dead_letters(spark, dlq_path, periods.END).rows
    return retained_df.select(
        "message_id", "body", "sent_at", "receive_count", "error_text", "expires_at"
    )


def dead_letter_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the dead letters and the queue, redrive at the period end, and return each action."""
    dlq_path = create_working_copy(spark, data_dir, "dead_letters")
    queue_path = create_working_copy(spark, data_dir, "queue_messages")
    return redrive_dead_letters(spark, dlq_path, queue_path, periods.END).rows
