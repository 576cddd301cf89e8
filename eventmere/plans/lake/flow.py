"""Run the main pipeline: export the log, signups and sales, upload them, and query the lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmere.functions.values import is_non_empty, all_not_null
from eventmere.operators.decoding import decode_valid_events
from eventmere.plans.database.exports import export_sales
from eventmere.plans.ingest.extract import extract_events
from eventmere.plans.ingest.signup_arrays import parse_array_files
from eventmere.plans.lake.publish import publish_folder
from eventmere.plans.sales.from_files import rank_countries
from eventmere.results import JobResult, finish_job
from eventmere.sources import files
from eventmere.sources.lines import read_lines, scan_lines
from eventmere.sources.locations import dataset_path
from eventmere.sources.objects import FileTree
from eventmere.sources.scratch import Scratch, materialize, new_scratch_path
from eventmere.sources.table import Table


def run_flow(
    spark: SparkSession, source: str, signups: str, purchases: str, data: str, lake: str
) -> JobResult:
    """Export three datasets to the folder ``data``, upload them, and summarise the lake by country.

    The log at ``source`` is written to ``raw/events`` and its signups to ``processed/signups``,
    with malformed lines quarantined. Sales from the input tables are written to
    ``processed/sales_by_country``. Each dataset is overwritten in both ``data`` and the lake. A
    failure stops downstream stages.
    """
    raw_table = Table(spark, f"{data}/raw/events", format="text")
    with Scratch(spark) as scratch:
        lines = read_lines(spark, source, scratch).orderBy("line_id")
        raw_write = raw_table.replace(lines, columns=["line_text"], suffix=".jsonl")
    extract_report = extract_events(spark, source, f"{data}/processed/signups").report
    sales_result = export_sales(
        spark, purchases, signups, f"{data}/processed/sales_by_country"
    )
    publish_result = publish_folder(spark, data, lake)
    summary = materialize(_summarise_by_country(publish_result.rows, lake))

    def get_output_metrics(row_count: int, folder: str) -> dict[str, int]:
        return {
            "rows": row_count,
            "files": len(files.glob_paths(spark, f"{folder}/part-*")),
        }

    return finish_job(
        "run_flow",
        summary,
        log=get_output_metrics(raw_write.accepted, raw_table.folders()[0]),
        signups=get_output_metrics(
            extract_report["extracted"], extract_report["folder"]
        ),
        quarantined=extract_report["quarantined"],
        sales=get_output_metrics(
            sales_result.rows.count(), sales_result.report["folder"]
        ),
        upload=publish_result.report,
        countries=summary.count(),
    )


def _summarise_by_country(objects: DataFrame, lake: str) -> DataFrame:
    spark = objects.sparkSession
    ranked_countries = rank_countries(
        spark, f"{lake}/processed/sales_by_country.part-*.csv"
    ).rows
    file_paths = objects.select(F.col("object_key").alias("file_path"))
    array_files = FileTree(
        file_paths.where(F.col("file_path").startswith("processed/signups.part-")), lake
    )
    signup_counts = (
        parse_array_files(array_files.contents())
        .where(is_non_empty("country"))
        .groupBy("country")
        .agg(F.count("*").alias("signup_count"))
    )
    event_counts = (
        decode_valid_events(
            scan_lines(spark, f"{lake}/raw/events.part-*.jsonl"), "line_text"
        )
        .where(all_not_null("user_id"))
        .groupBy("country")
        .agg(F.count("*").alias("event_count"))
    )
    return (
        ranked_countries.join(signup_counts, "country", "full")
        .join(event_counts, "country", "left")
        .fillna(0, ["signup_count", "event_count"])
    )


def lake_flow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main pipeline on a new lake and return sales, signups and events by country."""
    input_paths = (
        dataset_path(data_dir, name) for name in ("event_lines", "signups", "purchases")
    )
    scratch_dir = new_scratch_path(spark)
    return run_flow(
        spark, *input_paths, f"{scratch_dir}/data", f"{scratch_dir}/lake"
    ).rows
