"""Summaries of the purchases table by the country in the signups table."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmere.functions import utc
from eventmere.functions.values import sum_money, all_not_null
from eventmere.operators.joins import salted_join
from eventmere.operators.ranking import top_k
from eventmere.operators.sketches import estimate_quantiles
from eventmere.plans.sales.by_country import get_signup_countries
from eventmere.results import JobResult, finish_job
from eventmere.schemas import MONEY
from eventmere.sources.locations import dataset_path, load, read_dataset
from eventmere.sources.scratch import new_scratch_path
from eventmere.sources.table import Table

AMOUNT_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def roll_up_sales(purchases: DataFrame, signups: DataFrame) -> DataFrame:
    """Aggregate sales and exact buyer counts by country and week, by country, by week and overall.

    After pre-aggregation, each buyer has one row per week and one country. Counting rows, or only
    each buyer's first week, then gives distinct buyers without a distinct aggregation.
    """
    weekly_buyer_sales = purchases.groupBy(
        "user_id", utc.truncate_to_week("ts").alias("week_start")
    ).agg(F.count("*").alias("purchases"), F.sum("amount").alias("amount"))
    week_no = F.row_number().over(Window.partitionBy("user_id").orderBy("week_start"))
    sales_cube = (
        weekly_buyer_sales.join(get_signup_countries(signups), "user_id", "left")
        .withColumn("is_first_week", all_not_null("user_id") & (week_no == 1))
        .cube("country", "week_start")
    )
    grains = F.array(*map(F.lit, ("country_week", "country", "week", "all")))
    buyer_count = F.when(F.grouping("week_start") == 0, F.count("user_id")).otherwise(
        F.count_if("is_first_week")
    )
    return sales_cube.agg(
        F.get(grains, F.grouping_id().cast("int")).alias("grain"),
        F.sum("purchases").alias("purchase_count"),
        buyer_count.alias("buyers"),
        sum_money("amount").alias("total_amount"),
    ).select(
        "grain", "country", "week_start", "purchase_count", "buyers", "total_amount"
    )


def build_sales_rollup(
    spark: SparkSession, purchases: str, signups: str, curated: str
) -> JobResult:
    """Overwrite ``<curated>/sales_rollup`` with sales by country and week, and their subtotals."""
    rollup_table = Table(spark, f"{curated}/sales_rollup")
    write = rollup_table.replace(
        roll_up_sales(
            read_dataset(spark, purchases, "purchases"),
            read_dataset(spark, signups, "signups"),
        )
    )
    return finish_job("build_sales_rollup", rollup_table.read(), rows=write.accepted)


def get_best_selling_items(
    purchases: DataFrame, signups: DataFrame, k: int = 10
) -> DataFrame:
    """Return each country's top ``k`` items by total amount, breaking ties by item id.

    Totals are net of refunds. Purchases without an item, an amount or a country are excluded.
    """
    buyer_item_sales = (
        purchases.where(all_not_null("user_id", "item_id", "amount"))
        .groupBy("user_id", "item_id")
        .agg(F.sum("amount").alias("amount"))
    )
    country_item_sales = (
        salted_join(
            buyer_item_sales,
            get_signup_countries(signups),
            ["user_id"],
            spread_by="item_id",
        )
        .groupBy("country", "item_id")
        .agg(F.sum("amount").alias("total_amount"), F.count("*").alias("buyers"))
    )
    top_items = top_k(
        country_item_sales,
        ["country"],
        [-F.col("total_amount"), "item_id"],
        k,
        "item_rank",
    )
    return top_items.select(
        "country",
        "item_rank",
        "item_id",
        F.col("total_amount").cast("double"),
        "buyers",
    )


def estimate_amount_quantiles(purchases: DataFrame, signups: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 purchase amounts per country, including the null country."""
    purchases_with_amount = purchases.where(all_not_null("amount")).select(
        "purchase_id", "user_id", "amount"
    )
    purchases_with_country = salted_join(
        purchases_with_amount,
        get_signup_countries(signups),
        ["user_id"],
        "purchase_id",
        how="left",
    )
    cents = (F.col("amount") * 100).cast("bigint")
    quantile_columns = [
        (F.col(name) * Decimal("0.01")).cast(MONEY).alias(name)
        for name in AMOUNT_QUANTILES
    ]
    estimates = estimate_quantiles(
        purchases_with_country, "country", cents, AMOUNT_QUANTILES
    )
    return estimates.select(
        "country", F.col("count").alias("purchase_count"), *quantile_columns
    )


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the curated sales rollup and return the stored table."""
    input_paths = dataset_path(data_dir, "purchases"), dataset_path(data_dir, "signups")
    return build_sales_rollup(spark, *input_paths, new_scratch_path(spark)).rows


def top_items_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's ten best-selling items."""
    return get_best_selling_items(
        load(spark, data_dir, "purchases"), load(spark, data_dir, "signups")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate purchase amount quantiles per country."""
    return estimate_amount_quantiles(
        load(spark, data_dir, "purchases"), load(spark, data_dir, "signups")
    )
