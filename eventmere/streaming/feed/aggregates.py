"""Running aggregates of the event feed: hourly counts and per-user profiles.

Both are streaming aggregations in update mode. They have no watermark, since late events must not
be dropped; state grows with the number of hours and users rather than events. Each micro-batch
upserts only the changed rows into the target table, so replay after a failure is idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmere.functions import utc
from eventmere.functions.values import (
    is_event,
    sum_money,
    is_signup_with_country,
    all_not_null,
)
from eventmere.results import JobResult, finish_job
from eventmere.sources.keyed_table import KeyedTable
from eventmere.sources.locations import BATCH_BYTES, dataset_path, stream_dataset
from eventmere.sources.scratch import new_scratch_path
from eventmere.streaming.runner import Batch, drain_into, require_append_only

LATE_AFTER = utc.HOUR


def aggregate_hourly_counts(events: DataFrame) -> DataFrame:
    """Aggregate event count, late count and total amount by UTC hour of ``ts`` and event type.

    An event is late if it is received more than ``LATE_AFTER`` after its window ends.
    """
    window_start = utc.truncate_to_hour("ts")
    is_late = F.col("received_at") > utc.add_micros(window_start, utc.HOUR + LATE_AFTER)
    return (
        events.where(all_not_null("ts"))
        .groupBy(window_start.alias("window_start"), "event")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(is_late).alias("late_count"),
            sum_money("amount").alias("total_amount"),
        )
    )


def build_user_profiles(events: DataFrame) -> DataFrame:
    """Aggregate each user's activity, country, login state and spending using event time.

    Country and login state come from the latest event that sets them, ordered by ``ts`` and then
    ``seq``, so a late-arriving older event never overwrites a newer one.
    """

    def get_latest_value(condition: Column, value: Column) -> Column:
        return F.max(F.when(condition, F.struct("ts", "seq", value.alias("value"))))[
            "value"
        ]

    logged_in = get_latest_value(is_event("login", "logout"), is_event("login"))
    purchase_total = sum_money(F.when(is_event("purchase"), F.col("amount")))
    return (
        events.where(all_not_null("user_id", "ts"))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("event_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            get_latest_value(is_signup_with_country(), F.col("country")).alias(
                "country"
            ),
            F.coalesce(logged_in, F.lit(False)).alias("logged_in"),
            F.count_if(is_event("purchase")).alias("purchase_count"),
            F.coalesce(purchase_total, F.lit(0.0)).alias("total_amount"),
        )
    )


def track_hourly_counts(
    spark: SparkSession, source: str, target: str, batch_bytes: int = BATCH_BYTES
) -> JobResult:
    """Upsert hourly counts into ``target``. Late events update their event-time window."""
    counts = aggregate_hourly_counts(
        stream_dataset(spark, source, "event_log", batch_bytes)
    )
    return _upsert_aggregates(
        "track_hourly_counts", counts, source, target, ["window_start", "event"]
    )


def track_user_profiles(
    spark: SparkSession, source: str, target: str, batch_bytes: int = BATCH_BYTES
) -> JobResult:
    """Incrementally upsert user profiles into the ``target`` table."""
    profiles = build_user_profiles(
        stream_dataset(spark, source, "event_log", batch_bytes)
    )
    return _upsert_aggregates(
        "track_user_profiles", profiles, source, target, ["user_id"]
    )


def _upsert_aggregates(
    job_name: str,
    aggregates: DataFrame,
    source: str,
    target: str,
    key_columns: Sequence[str],
) -> JobResult:
    table = KeyedTable(aggregates.sparkSession, target, key_columns)
    require_append_only(source, table)

    def upsert_batch(batch_df: DataFrame, _: Batch) -> dict[str, int]:
        return {"changed_rows": table.upsert(batch_df).accepted}

    totals = drain_into(table, aggregates, upsert_batch, output_mode="update")
    result_df = table.read(schema=aggregates.schema.toDDL())
    return finish_job(
        job_name,
        result_df,
        batches=totals["batches"],
        changed_rows=totals["changed_rows"],
    )


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire event log and return the hourly counts."""
    return track_hourly_counts(
        spark, dataset_path(data_dir, "event_log"), new_scratch_path(spark)
    ).rows


def stream_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire event log and return the user profiles."""
    return track_user_profiles(
        spark, dataset_path(data_dir, "event_log"), new_scratch_path(spark)
    ).rows
