"""Query the sales CSV export and the raw log directly, without loading them into a table."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmere.functions.values import all_not_null
from eventmere.operators.decoding import validate_lines, decode_valid_events
from eventmere.operators.joins import lookup
from eventmere.operators.ranking import rank_descending
from eventmere.results import JobResult, finish_job, observe_metrics
from eventmere.sources.lines import read_lines, scan_lines
from eventmere.sources.locations import dataset_path
from eventmere.sources.sales_csv import REJECTION_REASONS, read_sales_csv
from eventmere.sources.scratch import Scratch, materialize


class _ValidatedSales(NamedTuple):
    accepted: DataFrame
    rejected: DataFrame
    reasons: dict[str, int]


def rank_countries(spark: SparkSession, sales: str) -> JobResult:
    """Rank the sales CSV rows by descending total; ties share a rank and nulls sort last.

    A country that is listed twice is ranked twice. The report counts rejected lines by reason.
    """
    accepted, rejected, rejection_counts = _validate_sales(spark, sales)
    ranked = rank_descending(accepted, "total_amount", "line_no", "sales_rank")
    result = ranked.select("sales_rank", "country", "total_amount").orderBy(
        "sales_rank"
    )
    return finish_job(
        "rank_countries", result, rejected, rejected_lines=rejection_counts
    )


def count_country_events(spark: SparkSession, sales: str, source: str) -> JobResult:
    """Count the rows per country in the join of the sales CSV and the log events that have a user.

    Both sides are pre-aggregated by country and their counts multiplied. This gives the same result
    without materialising the joined rows or shuffling a skewed country's events to one task.
    """
    accepted, rejected, rejection_counts = _validate_sales(spark, sales)
    sales_row_counts = accepted.groupBy("country").agg(F.count("*").alias("listings"))
    event_counts, skipped_line_metrics = observe_metrics(
        validate_lines(scan_lines(spark, source), ["user_id", "country"])
        .groupBy("country")
        .agg(
            F.count("user_id").alias("events"),
            F.count_if("is_blank").alias("blank"),
            F.count("reason").alias("bad"),
        ),
        blank_log_lines=F.sum("blank"),
        rejected_log_lines=F.sum("bad"),
    )
    result = (
        materialize(event_counts)
        .join(sales_row_counts, "country")
        .select("country", (F.col("events") * F.col("listings")).alias("event_count"))
        .orderBy(F.desc("event_count"))
    )
    return finish_job(
        "count_country_events",
        result,
        rejected,
        rejected_sales_lines=rejection_counts,
        **skipped_line_metrics.get,
    )


def join_sales_to_events(spark: SparkSession, sales: str, source: str) -> JobResult:
    """Join raw events to the sales CSV on country, with one row per event and matching total."""
    accepted, rejected, rejection_counts = _validate_sales(spark, sales)
    lines = read_lines(spark, source, Scratch(spark))
    events = decode_valid_events(lines, "line_text", ["event", "user_id", "country"])
    joined = lookup(events, accepted, ["country"], spread_by="line_id")
    result = joined.select("line_id", "event", "user_id", "country", "total_amount")
    return finish_job(
        "join_sales_to_events", result, rejected, rejected_sales_lines=rejection_counts
    )


def _validate_sales(spark: SparkSession, path: str) -> _ValidatedSales:
    lines, rejection_metrics = observe_metrics(
        read_sales_csv(spark, path),
        **{
            reason: F.count_if(F.col("reason") == reason)
            for reason in REJECTION_REASONS
        },
    )
    lines = materialize(lines)
    return _ValidatedSales(
        lines.where(~all_not_null("reason")).select(
            "line_no", "country", "total_amount"
        ),
        lines.where(all_not_null("reason")).select("line_no", "line_text", "reason"),
        rejection_metrics.get,
    )


def _get_sales_and_log_paths(data_dir: str) -> tuple[str, str]:
    return dataset_path(data_dir, "country_sales_csv"), dataset_path(
        data_dir, "event_lines"
    )


def sales_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the countries in the sales CSV, highest total first."""
    return rank_countries(spark, dataset_path(data_dir, "country_sales_csv")).rows


def events_per_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw events for each country in the sales CSV."""
    return count_country_events(spark, *_get_sales_and_log_paths(data_dir)).rows


def join_csv_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw events for countries in the sales CSV, each with its country's total."""
    return join_sales_to_events(spark, *_get_sales_and_log_paths(data_dir)).rows
