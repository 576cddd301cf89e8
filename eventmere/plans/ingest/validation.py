"""Validate the raw log and the typed feed against the event schema and report quality metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmere.functions.values import is_non_empty, is_event, all_not_null
from eventmere.operators.decoding import BEYOND_LIMITS, validate_lines
from eventmere.operators.joins import lookup
from eventmere.results import JobResult, finish_job, observe_metrics
from eventmere.schemas import EVENT_FIELDS, EVENT_TYPES
from eventmere.sources.lines import load_lines, read_lines
from eventmere.sources.locations import load
from eventmere.sources.scratch import Scratch, materialize


def validate_log(spark: SparkSession, source: str) -> JobResult:
    """Report blank, valid and malformed line counts and the first malformed line per source file.

    ``oversized_lines`` counts the malformed lines that may have failed only because they exceed
    the parser's size or nesting limits.
    """
    metric_cols = ("line_count", "bad_lines", "oversized_lines")
    with Scratch(spark) as scratch:
        file_stats = validate_files(read_lines(spark, source, scratch))
        file_stats, observation = observe_metrics(
            file_stats, **{name: F.sum(name) for name in metric_cols}
        )
        return finish_job("validate_log", materialize(file_stats), **observation.get)


def validate_files(lines: DataFrame) -> DataFrame:
    """Count blank, valid and malformed lines per file, and find where strict mode would fail.

    The first malformed line's number is computed by counting the file's lines up to and including
    it. This rescans two narrow columns but avoids sorting every file to assign row numbers.
    """
    file_stats = materialize(
        validate_lines(lines, ["event"])
        .groupBy("file_name")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if("is_blank").alias("blank_lines"),
            F.count_if("is_valid").alias("event_count"),
            F.count("reason").alias("bad_lines"),
            F.count_if(F.col("reason") == BEYOND_LIMITS).alias("oversized_lines"),
            F.count_if(F.col("is_valid") & ~all_not_null("event")).alias(
                "untyped_events"
            ),
            F.count_if(is_event("signup")).alias("signup_count"),
            F.min(F.when(all_not_null("reason"), F.col("line_id"))).alias(
                "first_bad_id"
            ),
        )
    )
    first_bad_ids = file_stats.where(all_not_null("first_bad_id")).select(
        "file_name", "first_bad_id"
    )
    first_bad_lines = (
        lookup(
            lines.select("file_name", "line_id"),
            first_bad_ids,
            ["file_name"],
            spread_by="line_id",
        )
        .where(F.col("line_id") <= F.col("first_bad_id"))
        .groupBy("file_name")
        .agg(F.count("*").alias("first_bad_line"))
    )
    return file_stats.join(first_bad_lines, "file_name", "left").drop("first_bad_id")


def measure_quality(events: DataFrame) -> DataFrame:
    """Count missing fields, malformed countries, future timestamps and duplicates by event type.

    A signup requires a country and an email; a purchase requires an item and an amount. A
    well-formed country is two uppercase letters. A row may fail multiple checks.
    """
    distinct_events = events.groupBy(*EVENT_FIELDS).agg(
        F.count("*").alias("copies"),
        F.count_if(F.col("ts") > F.col("received_at")).alias("future_ts"),
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    is_incomplete = (
        is_event("signup") & ~(is_non_empty("country") & is_non_empty("email"))
    ) | (is_event("purchase") & ~(is_non_empty("item_id") & all_not_null("amount")))
    is_known = F.coalesce(is_event(*EVENT_TYPES), F.lit(False))
    return distinct_events.groupBy("event", is_known.alias("is_known")).agg(
        F.sum("copies").alias("row_count"),
        count_rows_where(~all_not_null("user_id")).alias("missing_user"),
        count_rows_where(~all_not_null("ts")).alias("missing_ts"),
        count_rows_where(is_incomplete).alias("missing_fields"),
        count_rows_where(~F.col("country").rlike(r"\A[A-Z]{2}\z")).alias("bad_country"),
        F.sum("future_ts").alias("future_ts"),
        F.sum(F.col("copies") - 1).alias("repeats"),
    )


def jsonl_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line counts and the first malformed line number for each raw log file."""
    return validate_files(load_lines(spark, data_dir)).drop("oversized_lines")


def event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event log's data quality metrics by event type."""
    return measure_quality(load(spark, data_dir, "event_log"))
