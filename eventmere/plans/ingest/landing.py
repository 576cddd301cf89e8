"""Idempotently land the event feed in the raw zone as JSON Lines."""

from pyspark.sql import DataFrame, SparkSession

from eventmere.results import JobResult, finish_job
from eventmere.schemas import EVENT_FIELDS
from eventmere.sources.locations import dataset_path, read_dataset
from eventmere.sources.scratch import new_scratch_path
from eventmere.sources.table import Table


def land_events(spark: SparkSession, source: str, raw: str) -> JobResult:
    """Write the feed to ``<raw>/events`` as JSON Lines, unless that dataset already exists.

    The raw zone preserves the data as first received, so reruns are no-ops regardless of input.
    An interrupted run commits nothing and is safe to retry. Null fields are omitted from the JSON
    objects, and all other values round-trip exactly.
    """
    raw_table = Table(spark, f"{raw}/events", format="json")
    if raw_table.exists:
        return finish_job(
            "land_events", raw_table.read(), already_landed=True, written=0
        )
    events = read_dataset(spark, source, "event_log")
    write = raw_table.replace(events, columns=EVENT_FIELDS, suffix=".jsonl")
    return finish_job(
        "land_events", raw_table.read(), already_landed=False, written=write.accepted
    )


def raw_landing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the event log in a new raw zone, rerun the job, and return the rerun's rows."""
    source = dataset_path(data_dir, "event_log")
    raw = new_scratch_path(spark)
    land_events(spark, source, raw)
    return land_events(spark, source, raw).rows
