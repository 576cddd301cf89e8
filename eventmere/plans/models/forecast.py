"""Forecast each country's daily sales from a linear trend and day-of-week seasonality."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmere import periods
from eventmere.functions import utc
from eventmere.functions.values import sum_money, all_not_null
from eventmere.plans.sales.by_country import get_signup_countries
from eventmere.sources.locations import load


def forecast_next_week(
    purchases: DataFrame, signups: DataFrame, start_date: date, weeks: int
) -> DataFrame:
    """Fit ``weeks`` of history from ``start_date`` by least squares, and forecast the next week.

    Over whole weeks the fit has a closed form. The slope is derived from the amounts weighted by
    their week's offset from the midpoint, and each weekday's level from its mean. Both are plain
    sums, so days without sales need no rows and a single aggregation fits every country.
    """
    if weeks < 2:
        raise ValueError("A trend needs at least two weeks of history")
    day, amount = F.col("day"), F.col("amount")
    start = utc.instant(start_date.isoformat())
    in_history = (F.col("ts") >= start) & (
        F.col("ts") < utc.add_micros(start, 7 * weeks * utc.DAY)
    )
    daily_user_sales = (
        purchases.where(all_not_null("user_id", "amount") & in_history)
        .groupBy(
            "user_id", F.datediff(utc.to_utc_date("ts"), F.lit(start_date)).alias("day")
        )
        .agg(F.sum(amount).alias("amount"))
    )
    # Doubling the week offset makes it an integer, which keeps the weighted sum an exact decimal.
    doubled_offset = (2 * utc.floor_div(day, 7) - (weeks - 1)).cast("decimal(6,0)")
    weekday_totals = [
        sum_money(F.when(day % 7 == n, amount).otherwise(0)) for n in range(7)
    ]
    sum_squared_offsets = weeks * (weeks**2 - 1) / 12
    slope = sum_money(amount * doubled_offset) / (2 * 7 * 7 * sum_squared_offsets)
    models = (
        daily_user_sales.join(get_signup_countries(signups), "user_id")
        .groupBy("country")
        .agg(slope.alias("daily_trend"), F.array(*weekday_totals).alias("totals"))
    )
    days_from_midpoint = 7 * (weeks + 1) / 2
    return models.select("*", F.posexplode("totals").alias("weekday", "total")).select(
        "country",
        F.date_add(F.lit(start_date), F.col("weekday") + 7 * weeks).alias(
            "forecast_date"
        ),
        (F.col("total") / weeks + F.col("daily_trend") * days_from_midpoint).alias(
            "forecast_amount"
        ),
        "daily_trend",
    )


def sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each country's daily sales for the week after the reporting period."""
    purchases = load(spark, data_dir, "purchases")
    signups = load(spark, data_dir, "signups")
    weeks = (periods.END - periods.START).days // 7
    return forecast_next_week(purchases, signups, periods.START.date(), weeks)
