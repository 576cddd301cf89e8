"""Join signups to subsequent purchases within a time window, regardless of arrival order."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmere.functions import utc
from eventmere.functions.values import is_event, all_not_null
from eventmere.operators.joins import grid_join
from eventmere.results import JobResult, finish_job
from eventmere.schemas import MONEY
from eventmere.sources.locations import BATCH_BYTES, dataset_path, stream_dataset
from eventmere.sources.scratch import new_scratch_path
from eventmere.sources.table import Table
from eventmere.streaming.runner import (
    Batch,
    drain_into,
    require_append_only,
    with_cached_batch,
)

_PAIR_SCHEMA = (
    "signup_seq bigint, purchase_seq bigint, user_id bigint, country string, "
    f"amount {MONEY}, delay_seconds double"
)


def match_new_user_purchases(
    spark: SparkSession,
    source: str,
    target: str,
    within_seconds: int = 3_600,
    batch_bytes: int = BATCH_BYTES,
) -> JobResult:
    """Join signups to purchases less than ``within_seconds`` later and append to ``target``.

    Either side can arrive arbitrarily late, so both are stored in a history table partitioned by
    event date rather than in join state that could never be evicted. Each batch is joined with
    itself and with the history partitions that overlap its join window.
    """
    pairs_table = Table(spark, target)
    require_append_only(source, pairs_table)
    history_table = Table(spark, f"{target}/_history", partition_by=["event_date"])
    window_micros = within_seconds * utc.SECOND

    def process_batch(batch_df: DataFrame, batch: Batch) -> dict[str, int]:
        pair_count = 0
        if not batch.is_in(pairs_table):
            pair_count = pairs_table.append(
                _find_new_pairs(batch_df, history_table, window_micros), batch.mark()
            ).accepted
        if not batch.is_in(history_table):
            dated_df = batch_df.withColumn("event_date", utc.to_utc_date("ts"))
            history_table.append(dated_df.hint("rebalance", "event_date"), batch.mark())
        return {"pairs": pair_count}

    events = (
        stream_dataset(spark, source, "event_log", batch_bytes)
        .where(is_event("signup", "purchase") & all_not_null("user_id", "ts"))
        .select("seq", "event", "user_id", "ts", "country", "amount")
    )
    totals = drain_into(pairs_table, events, with_cached_batch(process_batch))
    return finish_job(
        "match_new_user_purchases",
        pairs_table.read(schema=_PAIR_SCHEMA),
        pairs=totals["pairs"],
    )


def join_signups_to_purchases(
    signups: DataFrame, purchases: DataFrame, window_micros: int
) -> DataFrame:
    """Join each signup to the same user's purchases made less than ``window_micros`` after it.

    Timestamps are bucketed by the window length. A signup can only match purchases in its own
    bucket or the next, so joining on user and bucket avoids a cross join of each user's history.
    """
    time_bucket = utc.periods_since_epoch("ts", window_micros)
    bucketed_signups = signups.where(is_event("signup")).select(
        "user_id",
        "country",
        F.col("seq").alias("signup_seq"),
        F.col("ts").alias("signup_ts"),
        F.explode(F.array(time_bucket, time_bucket + 1)).alias("slot"),
    )
    bucketed_purchases = purchases.where(is_event("purchase")).select(
        "user_id",
        "amount",
        "ts",
        F.col("seq").alias("purchase_seq"),
        time_bucket.alias("slot"),
    )
    delay_micros = utc.micros_between("signup_ts", "ts")
    return (
        grid_join(
            bucketed_purchases,
            bucketed_signups,
            ["user_id", "slot"],
            "purchase_seq",
            "signup_seq",
        )
        .where((delay_micros >= 0) & (delay_micros < window_micros))
        .withColumn("delay_seconds", delay_micros / utc.SECOND)
        .select(
            "signup_seq",
            "purchase_seq",
            "user_id",
            "country",
            "amount",
            "delay_seconds",
        )
    )


def _find_new_pairs(
    batch_df: DataFrame, history_table: Table, window_micros: int
) -> DataFrame:
    if not history_table.parts:
        return join_signups_to_purchases(batch_df, batch_df, window_micros)
    date_bounds = [
        utc.to_utc_date(utc.add_micros("ts", offset))
        for offset in (-window_micros, window_micros)
    ]
    date_ranges = (
        batch_df.select(date_bounds).distinct().toDF("first", "last").collect()
    )
    partition_dates = {
        first + timedelta(n)
        for first, last in date_ranges
        for n in range((last - first).days + 1)
    }
    history_df = history_table.read_partitions(partition_dates).drop("event_date")
    new_signup_pairs = join_signups_to_purchases(
        batch_df, batch_df.unionByName(history_df), window_micros
    )
    return new_signup_pairs.union(
        join_signups_to_purchases(history_df, batch_df, window_micros)
    )


def stream_new_user_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire event log and return purchases made within an hour after a signup."""
    source = dataset_path(data_dir, "event_log")
    return match_new_user_purchases(spark, source, new_scratch_path(spark)).rows
