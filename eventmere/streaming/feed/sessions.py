"""Sessionize each user's events by inactivity gap."""

from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmere.functions import utc
from eventmere.functions.values import is_event, all_not_null
from eventmere.results import JobResult, finish_job
from eventmere.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from eventmere.sources.locations import BATCH_BYTES, dataset_path, stream_dataset
from eventmere.sources.scratch import new_scratch_path
from eventmere.streaming.runner import (
    Batch,
    drain_into,
    require_append_only,
    skip_committed_batches,
)

MAX_TIME_RANGES = 16

_SESSION_SCHEMA = (
    "user_id bigint, started_at timestamp, ended_at timestamp, "
    "event_count bigint, purchase_count bigint"
)


def track_sessions(
    spark: SparkSession,
    source: str,
    target: str,
    gap_seconds: int = 1_800,
    batch_bytes: int = BATCH_BYTES,
) -> JobResult:
    """Upsert sessions into ``target``. Inactivity longer than ``gap_seconds`` starts a new session.

    Spark's session windows are finalized at the watermark and put a user's events in one task.
    Instead, each batch is pre-aggregated to one span per user and gap-sized time bucket, since
    events in the same bucket always share a session. The spans are then merged with nearby stored
    sessions, so arbitrarily late events can still extend or merge sessions.
    """
    table = KeyedTable(
        spark, target, ["user_id", "started_at"], order_by=["started_at"]
    )
    require_append_only(source, table)
    gap_micros = gap_seconds * utc.SECOND

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> dict[str, int]:
        spans = _aggregate_spans(batch_df, gap_micros).withColumn(
            "is_stored", F.lit(False)
        )
        if table.exists:
            candidate_sessions = _find_candidate_sessions(table, batch_df, gap_micros)
            spans = spans.unionByName(
                candidate_sessions.withColumn("is_stored", F.lit(True))
            )
        return {
            "changed_rows": table.upsert(
                _merge_spans(spans, gap_micros), batch.mark()
            ).accepted
        }

    events = stream_dataset(spark, source, "event_log", batch_bytes)
    valid_events = events.where(all_not_null("user_id", "ts")).select(
        "user_id", "ts", "event"
    )
    totals = drain_into(
        table, valid_events, skip_committed_batches(table, upsert_batch)
    )
    return finish_job(
        "track_sessions",
        table.read(schema=_SESSION_SCHEMA),
        batches=totals["batches"],
        changed_rows=totals["changed_rows"],
    )


def _aggregate_spans(events: DataFrame, gap_micros: int) -> DataFrame:
    return (
        events.groupBy(
            "user_id", utc.periods_since_epoch("ts", gap_micros).alias("stretch")
        )
        .agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            F.count("*").alias("event_count"),
            F.count_if(is_event("purchase")).alias("purchase_count"),
        )
        .drop("stretch")
    )


def _find_candidate_sessions(
    table: KeyedTable, events: DataFrame, gap_micros: int
) -> DataFrame:
    """Return stored sessions for the batch's users within ``gap_micros`` of its event dates.

    Sessions only grow, so if one version passes these filters, all newer versions do too. The
    filters can therefore be pushed down to the Parquet scan, before selecting the latest version.
    """
    stored_sessions = table.read_with_origin().where(
        _overlaps_event_days(events, gap_micros)
    )
    users = events.select("user_id").distinct()
    return table.newest(stored_sessions.join(users, "user_id", "left_semi"))


def _overlaps_event_days(events: DataFrame, gap_micros: int) -> Column:
    """Build a predicate for sessions that overlap the event dates, padded by ``gap_micros``.

    The dates are covered by at most ``MAX_TIME_RANGES`` ranges, split at the largest gaps.
    """
    days = sorted(
        day
        for (day,) in events.select(utc.periods_since_epoch("ts", utc.DAY))
        .distinct()
        .collect()
    )
    gaps_desc = sorted(pairwise(days), key=lambda pair: pair[0] - pair[1])
    split_points = [day for pair in gaps_desc[: MAX_TIME_RANGES - 1] for day in pair]
    bounds = sorted(days[:1] + split_points + days[-1:])
    range_predicates = [
        (F.col("ended_at") >= F.timestamp_micros(F.lit(first * utc.DAY - gap_micros)))
        & (
            F.col("started_at")
            <= F.timestamp_micros(F.lit((last + 1) * utc.DAY + gap_micros))
        )
        for first, last in zip(bounds[::2], bounds[1::2])
    ]
    return reduce(or_, range_predicates, F.lit(False))


def _merge_spans(spans: DataFrame, gap_micros: int) -> DataFrame:
    """Return changed sessions, plus tombstones for stored sessions merged into an earlier span.

    Each user's window partition has at most two spans per time bucket, regardless of event count.
    """
    user_window = Window.partitionBy("user_id").orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = F.coalesce(
        utc.micros_between(max_previous_end, "started_at") <= gap_micros, F.lit(False)
    )
    sessionized_df = spans.withColumn(
        "opening", F.when(~is_same_session, F.col("started_at"))
    ).withColumn("session_start", F.max("opening").over(user_window))
    is_superseded = F.col("is_stored") & (F.col("started_at") != F.col("session_start"))
    start_times = F.array("session_start", F.when(is_superseded, F.col("started_at")))
    return (
        sessionized_df.withColumn("started_at", F.explode(start_times))
        .where(all_not_null("started_at"))
        .groupBy("user_id", "started_at")
        .agg(
            F.max("ended_at").alias("ended_at"),
            F.sum("event_count").alias("event_count"),
            F.sum("purchase_count").alias("purchase_count"),
            F.bool_or(F.col("started_at") != F.col("session_start")).alias(
                TOMBSTONE_COLUMN
            ),
            F.bool_and("is_stored").alias("is_untouched"),
        )
        .where(F.col(TOMBSTONE_COLUMN) | ~F.col("is_untouched"))
        .drop("is_untouched")
    )


def stream_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire event log and return the user sessions."""
    return track_sessions(
        spark, dataset_path(data_dir, "event_log"), new_scratch_path(spark)
    ).rows
