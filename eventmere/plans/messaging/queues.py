"""Audit a work queue using its sent messages and the workers' receive log.

Both inputs are aggregated to one row per message before they are joined, so messages that are
redelivered many times or keep failing cannot skew the join.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmere.functions import utc
from eventmere.functions.messages import get_declared_event_type
from eventmere.functions.values import all_not_null
from eventmere.operators.decoding import decode_events
from eventmere.operators.ranking import top_k
from eventmere.operators.sketches import estimate_quantiles
from eventmere.operators.timeline import Timeline, sum_before
from eventmere.policies import MAX_RECEIVES
from eventmere.sources.locations import load
from eventmere.sources.scratch import materialize

LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def audit_deliveries(
    messages: DataFrame, receives: DataFrame, max_receives: int = MAX_RECEIVES
) -> DataFrame:
    """Return each message's delivery status, flagging duplicate processing and excess receives.

    Statuses are checked from most to least severe, and the first match applies. Receives of ids
    that were never sent are kept, so the receive counts reconcile with the workers' receive log.
    """
    receive_stats = receives.groupBy("message_id").agg(
        F.count("*").alias("receives"),
        F.count("deleted_at").alias("deletes"),
        F.min("received_at").alias("first_received_at"),
    )
    receive_count = F.col("receives")
    delete_count = F.col("deletes")
    status = (
        F.when(~all_not_null("sent_at"), "unknown_message")
        .when(receive_count == 0, "waiting")
        .when(delete_count >= 2, "processed_twice")
        .when(receive_count > max_receives, "over_limit")
        .when(delete_count == 1, "done")
        .when(receive_count == max_receives, "dead")
        .otherwise("retrying")
    )
    wait = utc.seconds_between("sent_at", "first_received_at")
    return (
        _get_first_send_times(messages)
        .join(receive_stats, "message_id", "full")
        .fillna(0, ["receives", "deletes"])
        .select(
            "message_id",
            receive_count,
            delete_count,
            status.alias("status"),
            wait.alias("wait_seconds"),
        )
    )


def compute_hourly_backlog(
    messages: DataFrame, receives: DataFrame, max_receives: int = MAX_RECEIVES
) -> DataFrame:
    """Count arrivals, departures and the backlog for each UTC hour in which the queue changes.

    A message leaves when it is first acknowledged or has failed ``max_receives`` times, whichever
    comes first, but never before it was sent.
    """
    failures = receives.where(~all_not_null("deleted_at"))
    first_failures = top_k(
        failures, ["message_id"], ["received_at"], max_receives, "failure_no"
    )
    terminal_failures = first_failures.where(F.col("failure_no") == max_receives)
    exit_times = (
        receives.where(all_not_null("deleted_at"))
        .select("message_id", F.col("deleted_at").alias("left_at"))
        .union(terminal_failures.select("message_id", "received_at"))
        .groupBy("message_id")
        .agg(F.min("left_at").alias("left_at"))
    )
    left_at = F.when(all_not_null("left_at"), F.greatest("left_at", "sent_at"))
    hourly_counts = materialize(
        _get_first_send_times(messages)
        .join(exit_times, "message_id", "left")
        .select(F.posexplode(F.array("sent_at", left_at)).alias("is_exit", "moment"))
        .where(all_not_null("moment"))
        .groupBy(utc.truncate_to_hour("moment").alias("hour_start"))
        .agg(
            F.sum(1 - F.col("is_exit")).alias("entered"),
            F.sum("is_exit").alias("departed"),
        )
    )
    net_change = F.col("entered") - F.col("departed")
    timeline = Timeline.of(hourly_counts, [], ["hour_start"]).annotate(
        backlog=sum_before(net_change)
    )
    return timeline.rows.withColumn("backlog", F.col("backlog") + net_change)


def summarise_failures(receives: DataFrame) -> DataFrame:
    """Count failed receives and recovered messages by worker and error class.

    Many recovered messages suggest an unhealthy worker; few suggest poison messages.
    """
    failures = (
        receives.where(~all_not_null("deleted_at"))
        .groupBy("message_id", "worker", _error_class())
        .agg(F.count("*").alias("failures"))
    )
    recovered = (
        receives.where(all_not_null("deleted_at"))
        .groupBy("message_id")
        .agg(F.count("*").alias("successes"))
    )
    workloads = receives.groupBy("worker").agg(F.count("*").alias("workload"))
    return (
        failures.join(recovered, "message_id", "left")
        .groupBy("worker", "error_class")
        .agg(
            F.sum("failures").alias("failures"),
            F.count("*").alias("messages"),
            F.count("successes").alias("recovered_messages"),
        )
        .join(workloads, "worker")
        .withColumn("failure_rate", F.col("failures") / F.col("workload"))
        .drop("workload")
    )


def estimate_latency(messages: DataFrame, receives: DataFrame) -> DataFrame:
    """Return approximate percentiles and the exact maximum of send-to-ack latency per send date."""
    ack_times = (
        receives.where(all_not_null("deleted_at"))
        .groupBy("message_id")
        .agg(F.min("deleted_at").alias("done_at"))
    )
    latency_ms = utc.floor_div(
        utc.micros_between("sent_at", "done_at"), utc.MILLISECOND
    )
    acknowledged = _get_first_send_times(messages).join(ack_times, "message_id")
    with_sent_date = acknowledged.withColumn("sent_date", utc.to_utc_date("sent_at"))
    return (
        estimate_quantiles(with_sent_date, "sent_date", latency_ms, LATENCY_QUANTILES)
        .select("sent_date", "count", *LATENCY_QUANTILES, "greatest")
        .withColumnsRenamed({"count": "message_count", "greatest": "max_ms"})
    )


def triage_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Count dead letters by error class and declared type, and how many a redrive could decode."""
    decoded = decode_events(
        dead_letters.dropDuplicates(["message_id"]), "body", ["event"]
    )
    event_type = get_declared_event_type(F.col("attributes")).alias("event_type")
    return decoded.groupBy(_error_class(), event_type).agg(
        F.count("*").alias("messages"),
        F.count_if("is_valid").alias("readable_messages"),
        F.min("dead_at").alias("first_dead_at"),
        F.max("dead_at").alias("last_dead_at"),
    )


def _error_class() -> Column:
    return F.substring_index("error_text", ":", 1).alias("error_class")


def _get_first_send_times(messages: DataFrame) -> DataFrame:
    return messages.groupBy("message_id").agg(F.min("sent_at").alias("sent_at"))


def _load_queue_history(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "queue_messages"), load(
        spark, data_dir, "queue_receives"
    )


def queue_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery status of every message."""
    return audit_deliveries(*_load_queue_history(spark, data_dir))


def queue_backlog_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly depth of the work queue."""
    return compute_hourly_backlog(*_load_queue_history(spark, data_dir))


def queue_worker_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed receives by worker and error class."""
    return summarise_failures(load(spark, data_dir, "queue_receives"))


def approx_queue_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of send-to-ack latency."""
    return estimate_latency(*_load_queue_history(spark, data_dir))


def dead_letter_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise why messages were dead-lettered, to decide what to fix before a redrive."""
    return triage_dead_letters(load(spark, data_dir, "dead_letters"))
