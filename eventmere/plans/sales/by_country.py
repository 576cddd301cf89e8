"""Attribute purchases to the buyer's signup country, since only signup events have a country."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmere.functions.values import (
    is_non_empty,
    is_event,
    sum_money,
    is_signup_with_country,
    all_not_null,
)
from eventmere.operators.joins import salted_join
from eventmere.operators.timeline import Timeline, last_before
from eventmere.sources.locations import load


def get_signup_countries(signups: DataFrame) -> DataFrame:
    """Return ``user_id`` and ``country`` for signups with a non-empty country."""
    return signups.where(is_non_empty("country")).select("user_id", "country")


def join_purchases_with_country(events: DataFrame) -> DataFrame:
    """Join purchases to the country of the buyer's last logged signup, dropping unmatched rows.

    The signup may come before or after the purchase. Signups are deduplicated per user first, so
    repeat signups never duplicate a purchase. The join is salted to handle skewed buyers.
    """
    user_countries = (
        events.where(is_signup_with_country())
        .groupBy("user_id")
        .agg(F.max_by("country", "seq").alias("country"))
    )
    columns = ["seq", "user_id", "item_id", "amount", "ts"]
    purchases = events.where(is_event("purchase") & all_not_null("user_id")).select(
        columns
    )
    purchases_with_country = salted_join(
        purchases, user_countries, ["user_id"], spread_by="seq"
    )
    return purchases_with_country.select(*columns, "country")


def aggregate_sales_by_country(events: DataFrame, order_by: str = "seq") -> DataFrame:
    """Aggregate purchases, buyers and amount by each buyer's last signup country per ``order_by``.

    A single per-user aggregation computes both the country and the spend, which avoids a join.
    """
    is_purchase = is_event("purchase")
    user_totals = (
        events.where((is_signup_with_country() | is_purchase) & all_not_null("user_id"))
        .groupBy("user_id")
        .agg(
            F.max_by("country", F.when(~is_purchase, F.col(order_by))).alias("country"),
            F.count_if(is_purchase).alias("purchases"),
            F.sum(F.when(is_purchase, F.col("amount"))).alias("amount"),
        )
    )
    return (
        user_totals.where(all_not_null("country") & (F.col("purchases") > 0))
        .groupBy("country")
        .agg(
            F.sum("purchases").alias("purchase_count"),
            F.count("*").alias("buyers"),
            sum_money("amount").alias("total_amount"),
        )
    )


def aggregate_sales_by_country_as_of(events: DataFrame) -> DataFrame:
    """Aggregate purchases and amount by the buyer's country as of purchase time (null if unknown).

    The as-of join orders each user's signups and purchases together and takes the latest signup
    before each purchase. This costs one sort, whereas a range join would pair every signup with
    every purchase. A purchase with a null timestamp sorts first and so matches no signup.
    """
    is_purchase = is_event("purchase")
    history = events.where(
        is_purchase | (is_signup_with_country() & all_not_null("user_id", "ts"))
    ).select(
        "user_id", "ts", is_purchase.alias("is_purchase"), "seq", "country", "amount"
    )
    attributed = Timeline.of(
        history, ["user_id"], ["ts", "is_purchase", "seq"]
    ).annotate(
        country_then=last_before(F.when(~F.col("is_purchase"), F.col("country")))
    )
    return (
        attributed.rows.where("is_purchase")
        .groupBy(F.col("country_then").alias("country"))
        .agg(
            F.count("*").alias("purchase_count"),
            sum_money("amount").alias("total_amount"),
        )
    )


def purchase_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event log's purchases, each with its buyer's signup country."""
    return join_purchases_with_country(load(spark, data_dir, "event_log"))


def sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event log's sales by country, highest total first."""
    totals = aggregate_sales_by_country(load(spark, data_dir, "event_log"))
    return totals.orderBy(F.desc("total_amount"), "country")


def sales_by_country_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event log's sales by the buyer's country at the time of each purchase."""
    return aggregate_sales_by_country_as_of(load(spark, data_dir, "event_log"))
