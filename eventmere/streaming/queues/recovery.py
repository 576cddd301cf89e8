"""Recover from worker failures without losing a message."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmere import periods
from eventmere.policies import DEAD_LETTER_RETENTION_SECONDS, MAX_RECEIVES
from eventmere.results import JobResult, finish_job, observe_metrics
from eventmere.sources.locations import BATCH_BYTES, load, create_working_copy
from eventmere.sources.scratch import materialize, new_scratch_path
from eventmere.sources.table import Table
from eventmere.streaming.queues.dead_letters import EXPIRED, DeadLetterStore
from eventmere.streaming.queues.upkeep import purge_queue, redrive_dead_letters
from eventmere.streaming.queues.worker import (
    MessageHandler,
    check_body,
    make_failure_replay_handler,
    work_queue,
)

OUTCOMES = ("done", "expired", "recovered", "parked")

_ID_SCHEMA = "message_id string"


def recover_queue(
    spark: SparkSession,
    queue_path: str,
    done_path: str,
    dlq_path: str,
    as_of: str | datetime,
    handler: MessageHandler = check_body,
    retry_handler: MessageHandler = check_body,
    max_receives: int = MAX_RECEIVES,
    retention_seconds: int = DEAD_LETTER_RETENTION_SECONDS,
    batch_bytes: int = BATCH_BYTES,
) -> JobResult:
    """Drain a stored queue, expire old dead letters, redrive the valid ones, and drain again.

    The first drain uses ``handler`` and the second uses ``retry_handler``. Progress is checkpointed
    under ``done_path``, so a restart resumes at the first incomplete stage. Returns each message's
    outcome and receive count.
    """
    queue_args = (spark, queue_path, done_path, dlq_path)
    limits = (max_receives, batch_bytes)
    stages = [
        lambda: work_queue(*queue_args, handler, *limits),
        lambda: redrive_dead_letters(
            spark, dlq_path, queue_path, as_of, retention_seconds
        ),
        lambda: work_queue(*queue_args, retry_handler, *limits),
        lambda: purge_queue(*queue_args),
    ]
    progress = Table(spark, f"{done_path}/_recovery")
    for stage_index in range(progress.notes.get("next_stage", 0), len(stages)):
        stages[stage_index]()
        progress.commit(notes={"next_stage": (stage_index + 1) % len(stages)})
    outcomes_df, counts = observe_metrics(
        _get_message_outcomes(
            Table(spark, done_path), DeadLetterStore(spark, dlq_path)
        ),
        **{outcome: F.count_if(F.col("outcome") == outcome) for outcome in OUTCOMES},
    )
    return finish_job("recover_queue", materialize(outcomes_df), **counts.get)


def _get_message_outcomes(done_table: Table, dlq: DeadLetterStore) -> DataFrame:
    """Derive each message's outcome and receive count from its history in both stores."""
    history = (
        dlq.departures()
        .select("message_id", "reason")
        .union(done_table.read(schema=_ID_SCHEMA).select("message_id", F.lit("done")))
        .union(
            done_table.read_quarantine(schema=_ID_SCHEMA).select(
                "message_id", F.lit("failed")
            )
        )
        .union(dlq.letters().select("message_id", F.lit("parked")))
    )
    reason = F.col("reason")
    was_redriven = F.bool_or(reason.isin("requeued", "already_queued"))
    outcome = (
        F.when(
            F.bool_or(reason == "done"),
            F.when(was_redriven, "recovered").otherwise("done"),
        )
        .when(F.bool_or(reason == "parked"), "parked")
        .when(F.bool_or(reason == EXPIRED), EXPIRED)
    )
    receives = F.count_if(reason.isin("done", "failed")).cast("int")
    return history.groupBy("message_id").agg(
        outcome.alias("outcome"), receives.alias("receives")
    )


def queue_recovery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the queue from its recorded failures and return each message's outcome."""
    queue_path = create_working_copy(spark, data_dir, "queue_messages")
    scratch_dir = new_scratch_path(spark)
    queued_ids = load(spark, data_dir, "queue_messages").select("message_id").distinct()
    dlq = DeadLetterStore(spark, f"{scratch_dir}/dead_letters")
    dead_letters = load(spark, data_dir, "dead_letters").distinct()
    dlq.append(dead_letters.join(queued_ids, "message_id", "left_anti"))
    handler = make_failure_replay_handler(load(spark, data_dir, "queue_receives"))
    return recover_queue(
        spark, queue_path, f"{scratch_dir}/done", dlq.location, periods.END, handler
    ).rows
