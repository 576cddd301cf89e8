"""Store the event log in the lake partitioned by date, and query it through the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmere import periods
from eventmere.functions import utc
from eventmere.schemas import DATASETS
from eventmere.sources import catalog
from eventmere.sources.locations import load
from eventmere.sources.scratch import new_scratch_path

ZONE = "processed"
TABLE = "event_log"

DAILY_COUNTS = """
SELECT received_date, event, count(*) AS event_count
FROM processed.event_log
GROUP BY received_date, event
"""


def write_daily_partitions(events: DataFrame, processed: str) -> None:
    """Append events to ``<processed>/event_log`` as plain Parquet partitioned by UTC received date.

    Rebalancing writes one file per small partition and splits large partitions across tasks.
    """
    events_with_date = events.withColumn(
        "received_date", utc.to_utc_date("received_at")
    )
    writer = events_with_date.hint("rebalance", "received_date").write.partitionBy(
        "received_date"
    )
    writer.parquet(f"{processed}/{TABLE}", mode="append")


def register_event_log_table(spark: SparkSession, processed: str) -> None:
    """Register the folders of ``store_days`` as the table ``processed.event_log``."""
    schema = f"{DATASETS[TABLE]}, received_date date"
    catalog.register_table(
        spark, ZONE, TABLE, f"{processed}/{TABLE}", schema, ["received_date"]
    )


def catalog_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by date and type via the catalog, including partitions added after registration."""
    events = load(spark, data_dir, "event_log")
    processed = new_scratch_path(spark)
    is_recent = F.col("received_at") >= utc.instant(periods.LAST_TWO_WEEKS)
    write_daily_partitions(events.where(~is_recent), processed)
    register_event_log_table(spark, processed)
    write_daily_partitions(events.where(is_recent), processed)
    catalog.recover_partitions(spark, ZONE, TABLE)
    return spark.sql(DAILY_COUNTS)
