"""Incrementally aggregate sales by country from topic records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmere.functions.values import is_event, all_not_null
from eventmere.operators.decoding import validate_events
from eventmere.operators.joins import lookup, estimate_size_bytes
from eventmere.plans.sales.by_country import get_signup_countries
from eventmere.results import JobResult, finish_job
from eventmere.schemas import RECORD_KEY
from eventmere.sources.locations import BATCH_BYTES, dataset_path, read_dataset
from eventmere.sources.scratch import Scratch, new_scratch_path
from eventmere.sources.table import Table
from eventmere.streaming.runner import Batch, skip_committed_batches
from eventmere.streaming.topics.groups import ConsumerGroup

_TOTALS_SCHEMA = "country string, purchase_count bigint, total_amount decimal(38,2)"
_QUARANTINE_COLUMNS = (*RECORD_KEY, "record_value")


def track_sales(
    spark: SparkSession,
    topics: str,
    signups: str,
    curated: str,
    batch_bytes: int = BATCH_BYTES,
) -> JobResult:
    """Merge each batch's purchases into ``<curated>/live_sales`` by the buyer's signup country.

    Undecodable values and purchases without a country are quarantined. The new totals, quarantined
    records and batch ID are committed atomically, so no batch is counted twice.
    """
    sales = Table(spark, f"{curated}/live_sales")
    countries = get_signup_countries(read_dataset(spark, signups, "signups"))
    countries_bytes = estimate_size_bytes(countries)

    def merge_batch(records: DataFrame, batch: Batch) -> dict[str, int]:
        with Scratch(spark) as scratch:
            merged = (
                _attribute_purchases(records, countries, countries_bytes, scratch)
                .unionByName(
                    sales.read(schema=_TOTALS_SCHEMA), allowMissingColumns=True
                )
                .groupBy("country", "reason", *_QUARANTINE_COLUMNS)
                .agg(
                    *(
                        F.sum(name).alias(name)
                        for name in ("purchase_count", "total_amount")
                    )
                )
            )
            write = sales.rewrite(
                merged,
                batch.mark(),
                columns=["country", "purchase_count", "total_amount"],
                quarantine=_QUARANTINE_COLUMNS,
            )
        return {"set_aside": write.quarantined}

    consumer = ConsumerGroup(spark, topics, f"{sales.location}/_consumer", "sales")
    totals = consumer.consume(skip_committed_batches(sales, merge_batch), batch_bytes)
    sales_df = sales.read(schema=_TOTALS_SCHEMA).withColumn(
        "total_amount", F.col("total_amount").cast("double")
    )
    return finish_job(
        "track_sales",
        sales_df,
        batches=totals["batches"],
        set_aside=totals["set_aside"],
    )


def _attribute_purchases(
    records: DataFrame, countries: DataFrame, countries_bytes: int, scratch: Scratch
) -> DataFrame:
    """Join purchases to countries. Only rejected records keep their keys, so they aren't aggregated."""
    events = validate_events(records, "record_value", ["event", "user_id", "amount"])
    purchases_or_invalid = events.where(is_event("purchase") | all_not_null("reason"))
    reason = F.coalesce("reason", F.when(~all_not_null("country"), "no_country"))
    return (
        lookup(
            purchases_or_invalid,
            countries,
            ["user_id"],
            "record_offset",
            "left",
            countries_bytes,
            scratch,
        )
        .withColumn("reason", reason)
        .select(
            "country",
            "reason",
            *(
                F.when(all_not_null("reason"), F.col(name)).alias(name)
                for name in _QUARANTINE_COLUMNS
            ),
            F.lit(1).alias("purchase_count"),
            F.col("amount").alias("total_amount"),
        )
    )


def stream_sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume all available topic records and return sales by country."""
    topics = dataset_path(data_dir, "topic_records")
    signups = dataset_path(data_dir, "signups")
    return track_sales(spark, topics, signups, new_scratch_path(spark)).rows
