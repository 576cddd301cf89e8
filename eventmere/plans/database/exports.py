"""Export database tables and their aggregates to the processed zone as CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmere.functions.values import all_not_null
from eventmere.plans.sales.by_country import get_signup_countries
from eventmere.results import JobResult, finish_job, observe_metrics
from eventmere.sources.locations import dataset_path, read_dataset
from eventmere.sources.scratch import new_scratch_path
from eventmere.sources.table import Table


class ExportError(RuntimeError):
    """Raised when the exported files fail read-back validation."""


def export_sales(
    spark: SparkSession, purchases_source: str, signups_source: str, target: str
) -> JobResult:
    """Sum purchases by the buyer's signup country and overwrite the CSV at ``target``.

    Purchases by guests, unknown users and users without a country are dropped and reported. Totals
    are written as exact decimals. Pre-aggregating by user avoids join skew from high-volume buyers.
    """
    user_totals_df = (
        read_dataset(spark, purchases_source, "purchases")
        .groupBy("user_id")
        .agg(F.count("*").alias("purchases"), F.sum("amount").alias("amount"))
    )
    country_totals_df = (
        user_totals_df.join(
            get_signup_countries(read_dataset(spark, signups_source, "signups")),
            "user_id",
            "left",
        )
        .groupBy("country")
        .agg(
            F.sum("purchases").alias("purchases"), F.sum("amount").alias("total_amount")
        )
    )
    has_country = all_not_null("country")
    country_totals_df, metrics = observe_metrics(
        country_totals_df,
        counted=F.sum(F.when(has_country, F.col("purchases"))),
        dropped=F.sum(F.when(~has_country, F.col("purchases"))),
    )
    target_table = Table(spark, target, format="csv")
    target_table.replace(
        country_totals_df.where(has_country), columns=["country", "total_amount"]
    )
    exported_df = target_table.read().select(
        "country", F.col("total_amount").cast("double")
    )
    return finish_job(
        "export_sales", exported_df, **metrics.get, folder=target_table.folders()[0]
    )


def export_table(spark: SparkSession, source: str, target: str) -> JobResult:
    """Overwrite the CSV at ``target`` with every row of the table at ``source``.

    Nulls are written as empty fields and empty strings are quoted, so both round-trip. The staged
    files are read back to validate their row count before they are committed.
    """
    target_table = Table(spark, target, format="csv")
    staged_write = target_table.stage(read_dataset(spark, source))
    read_count = target_table.read_staged(staged_write).count()
    if read_count != staged_write.accepted:
        raise ExportError(
            f"Wrote {staged_write.accepted} rows but read back {read_count}"
        )
    target_table.commit(staged_write, retire=target_table.parts)
    return finish_job(
        "export_table",
        target_table.read(),
        rows=read_count,
        folder=target_table.folders()[0],
    )


def sales_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export sales by country, and return the CSV as read back."""
    sources = dataset_path(data_dir, "purchases"), dataset_path(data_dir, "signups")
    return export_sales(
        spark, *sources, f"{new_scratch_path(spark)}/processed/sales_by_country"
    ).rows


def table_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the signups table, and return the CSV as read back."""
    target = f"{new_scratch_path(spark)}/processed/signups"
    return export_table(spark, dataset_path(data_dir, "signups"), target).rows
