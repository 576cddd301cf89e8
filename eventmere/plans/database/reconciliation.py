"""Reconcile purchases between the event log and the database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmere.functions.values import is_event, all_not_null
from eventmere.sources.locations import load

_RECONCILIATION_KEYS = ("user_id", "item_id", "ts")


def reconcile_purchases(events_df: DataFrame, purchases_df: DataFrame) -> DataFrame:
    """Return one row per user, item and timestamp with mismatched row counts or amounts.

    The sources are unioned and aggregated rather than joined, so null keys match and duplicates
    are pre-aggregated before the shuffle. Amounts are compared as decimals.
    """
    log_df = events_df.where(is_event("purchase")).select(
        *_RECONCILIATION_KEYS, "amount", F.lit(True).alias("in_log")
    )
    table_df = purchases_df.select(
        *_RECONCILIATION_KEYS, "amount", F.lit(False).alias("in_log")
    )
    in_log, amount = F.col("in_log"), F.col("amount")
    status = (
        F.when(F.col("table_rows") == 0, "log_only")
        .when(F.col("log_rows") == 0, "table_only")
        .when(F.col("log_rows") != F.col("table_rows"), "count_differs")
        .when(~F.col("log_amount").eqNullSafe(F.col("table_amount")), "amount_differs")
    )
    return (
        log_df.union(table_df)
        .groupBy(*_RECONCILIATION_KEYS)
        .agg(
            F.count_if(in_log).alias("log_rows"),
            F.count_if(~in_log).alias("table_rows"),
            F.sum(F.when(in_log, amount)).alias("log_amount"),
            F.sum(F.when(~in_log, amount)).alias("table_amount"),
        )
        .withColumn("status", status)
        .where(all_not_null("status"))
        .withColumns(
            {
                name: F.col(name).cast("double")
                for name in ("log_amount", "table_amount")
            }
        )
    )


def purchase_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mismatches between the event log's purchases and the purchases table."""
    return reconcile_purchases(
        load(spark, data_dir, "event_log"), load(spark, data_dir, "purchases")
    )
