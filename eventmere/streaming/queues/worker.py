"""Process a queue with retries, moving repeated failures to a dead-letter queue (DLQ)."""

from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmere.functions.values import all_not_null
from eventmere.operators.decoding import decode_events
from eventmere.policies import MAX_RECEIVES
from eventmere.results import JobResult, finish_job
from eventmere.schemas import DATASETS, MESSAGE_FIELDS
from eventmere.sources.locations import BATCH_BYTES, dataset_path, load, stream_dataset
from eventmere.sources.scratch import materialize, new_scratch_path
from eventmere.sources.table import QUARANTINED, Part, Table
from eventmere.streaming.queues.dead_letters import DeadLetterStore
from eventmere.streaming.queues.delivery import deduplicate_messages
from eventmere.streaming.runner import Batch, drain_into

MessageHandler = Callable[[DataFrame], DataFrame]

_DONE_SCHEMA = "message_id string, sent_at timestamp, receive_count int"


def check_body(received: DataFrame) -> DataFrame:
    """Mark messages as failed if their body isn't exactly one JSON object."""
    error = F.when(~F.col("is_valid"), "bad_body").alias("error")
    return decode_events(received, "body", ["event"]).select(*received.columns, error)


def make_failure_replay_handler(receive_log: DataFrame) -> MessageHandler:
    """Build a handler that validates the body, then replays each message's recorded failures.

    Use it to simulate the effect of a receive limit on historical traffic.
    """
    failed = receive_log.where(~all_not_null("deleted_at"))
    failure_counts = materialize(
        failed.groupBy("message_id").agg(F.count("*").alias("failures"))
    )
    replayed_error = F.when(
        F.col("receive_count") <= F.col("failures"), "handler_failed"
    )

    def replay_failures(received: DataFrame) -> DataFrame:
        validated = check_body(received).join(failure_counts, "message_id", "left")
        return validated.withColumn("error", F.coalesce("error", replayed_error)).drop(
            "failures"
        )

    return replay_failures


def work_queue(
    spark: SparkSession,
    queue_path: str,
    done_path: str,
    dlq_path: str,
    handler: MessageHandler = check_body,
    max_receives: int = MAX_RECEIVES,
    batch_bytes: int = BATCH_BYTES,
) -> JobResult:
    """Deliver new messages to ``handler`` until each one succeeds or is dead-lettered.

    Spark commits whole batches, so a handler should not raise for a single message. It takes the
    messages with their ``receive_count`` and returns them with an ``error`` column that is null on
    success. Failed messages are retried. Each attempt is committed to the table at ``done_path``
    with its failures quarantined, so failures never block successes and a restart resumes at the
    same attempt. A dead-lettered message is not delivered again unless it is redriven.
    """
    if max_receives < 1:
        raise ValueError("A message must be received at least once")
    done_table = Table(spark, done_path)
    dlq = DeadLetterStore(spark, dlq_path)
    stream = stream_dataset(spark, queue_path, "queue_messages", batch_bytes)
    if not dlq.exists:
        dlq.create(DATASETS["dead_letters"])

    def read_last_failures() -> DataFrame:
        return done_table.read_quarantine(
            [Part(*part) for part in done_table.notes["failed"]]
        )

    def process_batch(batch_df: DataFrame, batch: Batch) -> Counter[str]:
        counts: Counter[str] = Counter()
        for attempt in range(1, max_receives + 1):
            if not batch.is_in(done_table, f"receive-{attempt}"):
                settled = [done_table.read()] if done_table.exists else []
                settled += [dlq.settled()] if dlq.parts else []
                pending = (
                    deduplicate_messages(batch_df, settled)
                    if attempt == 1
                    else read_last_failures()
                )
                counts["done"] += _process_receive_attempt(
                    pending, attempt, handler, done_table, batch
                )
            if not done_table.notes["failed"]:
                return counts
        if not batch.is_in(dlq):
            counts["dead"] = dlq.append(
                _to_dead_letters(read_last_failures()), batch.mark()
            ).accepted
        return counts

    totals = drain_into(done_table, stream, process_batch)
    return finish_job(
        "work_queue",
        _get_message_outcomes(done_table, dlq),
        done=totals["done"],
        dead=totals["dead"],
    )


def _process_receive_attempt(
    pending: DataFrame,
    attempt: int,
    handler: MessageHandler,
    done_table: Table,
    batch: Batch,
) -> int:
    handled = handler(
        pending.select(*MESSAGE_FIELDS, F.lit(attempt).alias("receive_count"))
    )
    write = done_table.stage(
        handled.withColumnRenamed("error", "reason"),
        columns=[
            name
            for name in handled.columns
            if name not in ("body", "attributes", "error")
        ],
        quarantine=[*MESSAGE_FIELDS, "receive_count"],
    )
    if write.accepted + write.quarantined != pending.count():
        raise ValueError("A handler must return exactly one row for each message")
    failed_parts = [part for part in write.parts if part.verdict == QUARANTINED]
    done_table.commit(
        write, notes={**batch.mark(f"receive-{attempt}"), "failed": failed_parts}
    )
    return write.accepted


def _to_dead_letters(failures: DataFrame) -> DataFrame:
    return failures.select(
        *MESSAGE_FIELDS,
        "receive_count",
        F.current_timestamp().alias("dead_at"),
        F.col("reason").alias("error_text"),
        F.lit(True).alias("is_moved"),
    )


def _get_message_outcomes(done_table: Table, dlq: Table) -> DataFrame:
    successes = done_table.read(schema=_DONE_SCHEMA).select(
        "message_id", F.lit("done"), "receive_count", F.lit(None).cast("string")
    )
    dead_letters = dlq.read(schema=DATASETS["dead_letters"]).select(
        "message_id", F.lit("dead"), "receive_count", "error_text"
    )
    return successes.union(dead_letters).toDF(
        "message_id", "status", "receive_count", "last_error"
    )


def queue_dead_letter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the queue, replaying its recorded failures, and return each message's outcome."""
    queue_path = dataset_path(data_dir, "queue_messages")
    scratch_dir = new_scratch_path(spark)
    handler = make_failure_replay_handler(load(spark, data_dir, "queue_receives"))
    return work_queue(
        spark, queue_path, f"{scratch_dir}/done", f"{scratch_dir}/dead_letters", handler
    ).rows
