"""Incrementally load the curated daily sales table."""

from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmere import periods
from eventmere.functions import utc
from eventmere.functions.values import is_event, sum_money, all_not_null
from eventmere.results import JobResult, finish_job
from eventmere.sources.keyed_table import KeyedTable
from eventmere.sources.locations import dataset_path, read_dataset
from eventmere.sources.scratch import new_scratch_path
from eventmere.sources.table import Table


def load_daily_sales(
    spark: SparkSession,
    source: str,
    curated: str,
    batch: str,
    received_from: str | datetime | None = None,
    received_before: str | datetime | None = None,
) -> JobResult:
    """Add the events received in a span, known as ``batch``, to ``<curated>/daily_sales``.

    Distinct buyers can't be added up across loads, so each load first stores its totals per day and
    buyer. Only the days that it touches are then recomputed and replaced, however old they are.
    Both steps record the batch's name as they commit: a batch counts once, and a load that stopped
    between them is finished by running it again.
    """
    daily_buyer_sales = Table(
        spark, f"{curated}/daily_sales_by_buyer", partition_by=["sale_date"]
    )
    daily_sales = KeyedTable(spark, f"{curated}/daily_sales", ["sale_date"])
    batch_key = f"batch/{batch}"
    if batch_key in daily_sales.notes:
        return finish_job(
            "load_daily_sales", daily_sales.read(), already_loaded=True, days_replaced=0
        )

    if batch_key not in daily_buyer_sales.notes:
        events = read_dataset(spark, source, "event_log")
        if received_from:
            events = events.where(F.col("received_at") >= utc.instant(received_from))
        if received_before:
            events = events.where(F.col("received_at") < utc.instant(received_before))
        write = daily_buyer_sales.stage(
            _aggregate_by_day_and_buyer(events).hint("rebalance", "sale_date")
        )
        daily_buyer_sales.commit(
            write, notes={batch_key: [part.value for part in write.parts]}
        )

    affected_dates = daily_buyer_sales.notes[batch_key]
    daily_sales.upsert(
        _aggregate_by_day(daily_buyer_sales.read_partitions(affected_dates)),
        notes={batch_key: len(affected_dates)},
    )
    return finish_job(
        "load_daily_sales",
        daily_sales.read(),
        already_loaded=False,
        days_replaced=len(affected_dates),
    )


def _aggregate_by_day_and_buyer(events: DataFrame) -> DataFrame:
    sale_date = utc.to_utc_date("ts")
    return (
        events.where(is_event("purchase") & all_not_null("ts"))
        .groupBy(sale_date.alias("sale_date"), "user_id")
        .agg(
            F.count("*").alias("purchases"),
            F.sum("amount").alias("amount"),
            F.count_if(utc.to_utc_date("received_at") > sale_date).alias(
                "late_purchases"
            ),
        )
    )


def _aggregate_by_day(daily_buyer_sales: DataFrame) -> DataFrame:
    return daily_buyer_sales.groupBy("sale_date").agg(
        F.sum("purchases").alias("purchase_count"),
        F.count_distinct("user_id").alias("buyers"),
        sum_money("amount").alias("total_amount"),
        F.sum("late_purchases").alias("late_purchases"),
    )


def daily_sales_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the event log as a backfill and two weekly batches, and return the daily sales."""
    source = dataset_path(data_dir, "event_log")
    curated = new_scratch_path(spark)
    time_ranges = pairwise([None, periods.LAST_TWO_WEEKS, periods.LAST_WEEK, None])
    results = [
        load_daily_sales(spark, source, curated, f"load-{batch_number}", *time_range)
        for batch_number, time_range in enumerate(time_ranges, 1)
    ]
    return results[-1].rows
