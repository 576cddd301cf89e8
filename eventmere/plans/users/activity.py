"""Exact active user counts by calendar period.

Events are first reduced to one row per user and day or week. Each user's window partition is
therefore bounded by the number of periods, regardless of how many events the user has.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmere.functions import utc
from eventmere.functions.values import is_event, all_not_null
from eventmere.sources.locations import load


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute the share of each signup cohort that logs in or buys in each week, from week 0.

    A user's cohort is the UTC week, starting Monday, of their earliest signup. Activity before that
    week is ignored, and weeks with no active users are omitted.
    """
    user_weeks = (
        events.where(
            is_event("signup", "login", "purchase") & all_not_null("user_id", "ts")
        )
        .groupBy("user_id", utc.truncate_to_week("ts").alias("week"))
        .agg(
            F.bool_or(is_event("signup")).alias("signed_up"),
            F.bool_or(~is_event("signup")).alias("is_active"),
        )
    )
    cohort_week = F.min(F.when(F.col("signed_up"), F.col("week"))).over(
        Window.partitionBy("user_id")
    )
    week_no = (F.datediff("week", "cohort_week") / 7).cast("int")
    # Every user has a row in week 0, the signup week, so its row count is the cohort size.
    cohort_size = F.when(F.col("week_no") == 0, F.col("users"))
    return (
        user_weeks.withColumn("cohort_week", cohort_week)
        .where(F.col("week") >= F.col("cohort_week"))
        .groupBy("cohort_week", week_no.alias("week_no"))
        .agg(F.count("*").alias("users"), F.count_if("is_active").alias("active_users"))
        .withColumn(
            "cohort_size", F.max(cohort_size).over(Window.partitionBy("cohort_week"))
        )
        .where(F.col("active_users") > 0)
        .select("cohort_week", "week_no", "cohort_size", "active_users")
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
    )


def count_active_users(
    events: DataFrame, window_days: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Count each day's active users, new users and distinct users over each trailing window.

    Each active day covers the interval until that user's next active day. A user's intervals never
    overlap, so plain sums over a small table of days and interval lengths give exact distinct
    counts without exploding each user's rows across every day of a window.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    interval_days = F.least(
        F.lead("day").over(user_window) - F.col("day"), F.lit(max(window_days))
    )
    interval_counts = (
        events.where(all_not_null("user_id", "ts"))
        .select(
            "user_id", utc.periods_since_epoch("ts", utc.DAY).cast("int").alias("day")
        )
        .distinct()
        .select(
            "day",
            interval_days.alias("reach"),
            F.lag("day").over(user_window).isNull().alias("is_new"),
        )
        .groupBy("day", "reach")
        .agg(F.count("*").alias("users"), F.count_if("is_new").alias("new_users"))
    )

    def sum_trailing_days(days: int, column: str = "users") -> Column:
        return F.sum(F.when(F.col("age") < days, F.col(column)))

    return (
        interval_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("reach") - 1))
        )
        .groupBy(
            F.date_from_unix_date(F.col("day") + F.col("age")).alias("activity_date")
        )
        .agg(
            sum_trailing_days(1).alias("daily_users"),
            *(sum_trailing_days(days).alias(f"users_{days}d") for days in window_days),
            sum_trailing_days(1, "new_users").alias("new_users"),
        )
        .where(all_not_null("daily_users"))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly retention for the event log's signup cohorts."""
    return compute_cohort_retention(load(spark, data_dir, "event_log"))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event log's daily, 7-day and 28-day active user counts."""
    return count_active_users(load(spark, data_dir, "event_log"))
