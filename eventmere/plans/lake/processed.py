"""Promote the raw log to the processed zone as clean, typed, deduplicated events."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmere.functions import utc
from eventmere.functions.values import empty_to_null, to_safe_folder_name, all_not_null
from eventmere.operators.decoding import validate_lines
from eventmere.results import JobResult, finish_job, observe_metrics
from eventmere.schemas import EVENT_FIELDS
from eventmere.sources.lines import LINE_POSITION, read_lines
from eventmere.sources.locations import dataset_path
from eventmere.sources.scratch import Scratch, new_scratch_path
from eventmere.sources.table import Table, Write

TYPE_PARTITION_COLUMN = "event_type"


def promote_raw(spark: SparkSession, raw: str, processed: str) -> JobResult:
    """Clean the log at ``raw`` and overwrite ``<processed>/events`` with the result.

    Events are partitioned by type. Rejected lines are quarantined with their position, text and
    rejection reason. The report accounts for every input line.
    """
    events_table = open_processed_events(spark, processed)
    with Scratch(spark) as scratch:
        write, metrics = stage_clean_events(
            read_lines(spark, raw, scratch), events_table
        )
    events_table.commit(write, retire=events_table.parts)
    return finish_job(
        "promote_raw", events_table.read().drop(TYPE_PARTITION_COLUMN), **metrics
    )


def open_processed_events(spark: SparkSession, processed: str) -> Table:
    """Return the table of clean events in the given processed zone."""
    return Table(spark, f"{processed}/events", partition_by=[TYPE_PARTITION_COLUMN])


def stage_clean_events(
    lines: DataFrame, events_table: Table
) -> tuple[Write, Mapping[str, Any]]:
    """Stage clean events and quarantined lines in a single pass, without committing them."""
    copies = F.col("copies")
    cleaned, observation = observe_metrics(
        clean_events(lines),
        lines=F.sum(copies),
        blank=F.sum(F.when(F.col("is_blank"), copies)),
        repeats=F.sum(F.when(~F.col("is_blank"), copies - 1)),
    )
    write = events_table.stage(
        cleaned.where(~F.col("is_blank")).withColumn(
            TYPE_PARTITION_COLUMN, to_safe_folder_name(F.col("event"))
        ),
        columns=["line_id", *EVENT_FIELDS, "event_date"],
        quarantine=LINE_POSITION,
    )
    return write, {
        **observation.get,
        "quarantined": write.quarantined,
        "kept": write.accepted,
    }


def clean_events(lines: DataFrame) -> DataFrame:
    """Normalise and deduplicate events, keeping the first occurrence and a count of ``copies``.

    In the same aggregation, each rejected line forms its own group with its ``reason``, and all
    blank lines collapse into one row, so the log is parsed and shuffled only once.
    """
    normalised = validate_lines(lines).withColumns(
        {
            "event": empty_to_null(F.lower(F.trim("event"))),
            "country": empty_to_null(F.upper(F.trim("country"))),
            "email": empty_to_null(F.lower(F.trim("email"))),
            "item_id": empty_to_null(F.trim("item_id")),
            "ts": utc.parse_iso_timestamp(F.col("ts")),
        }
    )
    reason = (
        F.when(~F.col("is_valid"), F.col("reason"))
        .when(~all_not_null("event"), "no_event")
        .when(~all_not_null("user_id"), "no_user_id")
        .when(~all_not_null("ts"), "no_real_ts")
    )
    is_rejected = all_not_null("reason")
    return (
        normalised.withColumn("reason", reason)
        .groupBy(
            "is_blank",
            "reason",
            *(
                F.when(~is_rejected, F.col(field)).alias(field)
                for field in EVENT_FIELDS
            ),
            *(
                F.when(is_rejected, F.col(name)).alias(name)
                for name in ("file_name", "line_text")
            ),
            F.when(is_rejected, F.col("line_id")).alias("rejected_line"),
        )
        .agg(F.min("line_id").alias("line_id"), F.count("*").alias("copies"))
        .withColumn("event_date", utc.to_utc_date("ts"))
        .drop("rejected_line")
    )


def raw_to_processed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the raw log to a new processed zone and return the stored events."""
    return promote_raw(
        spark, dataset_path(data_dir, "event_lines"), new_scratch_path(spark)
    ).rows
