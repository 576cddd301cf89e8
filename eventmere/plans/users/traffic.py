"""Traffic monitoring: hourly anomalies, hot keys and late-arriving events."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmere.functions import utc
from eventmere.functions.values import sum_money, all_not_null
from eventmere.operators.sketches import find_frequent_values
from eventmere.results import observe_metrics
from eventmere.sources.locations import load
from eventmere.sources.scratch import materialize

BASELINE_DAYS = 7
LATENESS_THRESHOLDS_SECONDS = (60, 600, 3_600, 6 * 3_600, 86_400, 7 * 86_400)


def flag_anomalous_hours(events: DataFrame, factor: int = 3) -> DataFrame:
    """Compare each hour's received event count with that hour's median over the prior seven days.

    An hour is a ``spike`` or a ``drop`` if either value exceeds ``factor`` times the other. Empty
    hours are filled with 0 to detect outages. After the first aggregation there is one row per hour.
    """
    hour = utc.periods_since_epoch("received_at", utc.HOUR).alias("hour")
    hourly_counts, hour_bounds = observe_metrics(
        events.groupBy(hour).agg(F.count("*").alias("event_count")),
        first=F.min("hour"),
        last=F.max("hour"),
    )
    hourly_counts = materialize(hourly_counts)
    all_hours = events.sparkSession.range(
        hour_bounds.get["first"], hour_bounds.get["last"] + 1
    ).toDF("hour")
    hour_of_day_window = Window.partitionBy(F.pmod("hour", F.lit(24))).orderBy("hour")
    baseline_window = hour_of_day_window.rowsBetween(-BASELINE_DAYS, -1)
    event_count = F.col("event_count")
    baseline = F.get(F.sort_array("earlier"), BASELINE_DAYS // 2)
    flag = F.when(event_count > factor * baseline, "spike").when(
        baseline > factor * event_count, "drop"
    )
    return (
        all_hours.join(hourly_counts, "hour", "left")
        .fillna(0, "event_count")
        .withColumn("earlier", F.collect_list(event_count).over(baseline_window))
        .where(F.size("earlier") == BASELINE_DAYS)
        .select(
            F.timestamp_micros(F.col("hour") * utc.HOUR).alias("hour_start"),
            event_count,
            baseline.alias("baseline"),
            flag.otherwise("normal").alias("flag"),
        )
    )


def find_heavy_hitters(events: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find users and items with at least ``min_share`` of the events, enough to cause skew."""
    return find_frequent_values(events, ["user_id", "item_id"], min_share)


def compute_lateness(
    events: DataFrame, thresholds: tuple[int, ...] = LATENESS_THRESHOLDS_SECONDS
) -> DataFrame:
    """Compute the count and amount of late events per event type and threshold in seconds.

    This shows what a consumer would drop if it used each threshold as its allowed lateness.
    """
    delay_micros = utc.micros_between("ts", "received_at")
    num_exceeded = sum(
        (delay_micros > seconds * utc.SECOND).cast("int") for seconds in thresholds
    )
    is_late = F.col("exceeded") > F.col("step")
    return (
        events.where(all_not_null("ts"))
        .groupBy("event", num_exceeded.alias("exceeded"))
        .agg(F.count("*").alias("events"), F.sum("amount").alias("amount"))
        .select(
            "*",
            F.posexplode(F.lit(sorted(thresholds))).alias("step", "allowance_seconds"),
        )
        .groupBy("event", "allowance_seconds")
        .agg(
            F.sum("events").alias("event_count"),
            F.sum(F.when(is_late, F.col("events")).otherwise(0)).alias("late_count"),
            sum_money(F.when(is_late, F.col("amount"))).alias("late_amount"),
        )
        .withColumn("late_share", F.col("late_count") / F.col("event_count"))
    )


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each hour of the event log as a spike, a drop or normal."""
    return flag_anomalous_hours(load(spark, data_dir, "event_log"))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users and items that account for at least 0.5% of the event log's rows."""
    return find_heavy_hitters(load(spark, data_dir, "event_log"))


def event_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the event log's late arrivals at thresholds from one minute to one week."""
    return compute_lateness(load(spark, data_dir, "event_log"))
