"""Ingest the shops' sales CSVs, which use different dialects, into one typed table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmere.functions import delimited
from eventmere.functions.strict_json import decode_utf8
from eventmere.functions.values import evaluate_once, all_not_null
from eventmere.results import JobResult, finish_job, observe_metrics
from eventmere.sources.locations import dataset_path
from eventmere.sources.objects import open_files
from eventmere.sources.sales_csv import parse_sale_fields
from eventmere.sources.scratch import new_scratch_path
from eventmere.sources.table import Table


def scan_csv_folder(spark: SparkSession, source: str, target: str) -> JobResult:
    """Load the sales from every ``.csv`` file under ``source`` into the table ``target``.

    Rejected records and skipped files are quarantined with a reason. Skipped files have a null
    ``record_no``.
    """
    files_df = open_files(spark, source, F.col("file_path").endswith(".csv")).contents()
    parsed_df, metrics = observe_metrics(
        parse_sales_files(files_df),
        skipped_files=F.count_if(~all_not_null("record_no")),
        rejected_records=F.count_if(all_not_null("record_no", "reason")),
    )
    target_table = Table(spark, target)
    write_result = target_table.replace(
        parsed_df,
        columns=["file_path", "record_no", "country", "total_amount"],
        quarantine=["file_path", "record_no", "record"],
    )
    return finish_job(
        "scan_csv_folder",
        target_table.read(),
        records=write_result.accepted,
        **metrics.get
    )


def parse_sales_files(files_df: DataFrame) -> DataFrame:
    """Parse CSV files into one row per record or invalid file; rejected rows have a ``reason``.

    A file's delimiter is the first of comma, semicolon, tab and pipe that yields a header with both
    ``country`` and ``total_amount``. Each file is split into records by a single task. The records
    are then rebalanced so that a large file does not cause stragglers downstream.
    """
    text, layout = F.col("text"), F.col("layout")
    decoded = F.regexp_replace(decode_utf8(F.col("file_bytes")), r"\A\ufeff", "")
    file_error = (
        F.when(text.isNull(), "not_utf8")
        .when(text == "", "empty_file")
        .when(layout.isNull(), "no_sales_header")
    )
    records = delimited.split_records(text, layout["delimiter"])
    records_df = (
        files_df.select("file_path", evaluate_once(decoded).alias("text"))
        .withColumn("layout", evaluate_once(_detect_layout(text)))
        .withColumn("problem", file_error)
        .select(
            "file_path",
            "layout",
            "problem",
            F.posexplode_outer(records).alias("record_no", "record"),
        )
        .where(all_not_null("problem") | (F.col("record_no") > 0))
        .hint("rebalance")
    )
    column_names = layout["names"]
    sales_df = parse_sale_fields(
        records_df.withColumn(
            "fields", delimited.split_fields(F.col("record"), layout["delimiter"])
        ),
        width=F.size(column_names),
        country_at=F.array_position(column_names, "country").cast("int") - 1,
        amount_at=F.array_position(column_names, "total_amount").cast("int") - 1,
    )
    return sales_df.withColumns(
        {
            "reason": F.coalesce("problem", "reason"),
            "record_no": F.col("record_no").cast("bigint"),
        }
    ).drop("layout", "problem")


def _detect_layout(text: Column) -> Column:
    def build_layout(delimiter: Column) -> Column:
        header = delimited.split_fields(
            delimited.get_first_record(text, delimiter), delimiter
        )
        column_names = F.transform(header, delimited.field_value)
        return F.struct(delimiter.alias("delimiter"), column_names.alias("names"))

    def has_required_columns(candidate: Column) -> Column:
        column_names = candidate["names"]
        return F.array_contains(column_names, "country") & F.array_contains(
            column_names, "total_amount"
        )

    candidates = F.array(
        *(build_layout(F.lit(delimiter)) for delimiter in delimited.DELIMITERS)
    )
    return F.get(F.filter(candidates, has_required_columns), 0)


def csv_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales from all staged CSV files."""
    return scan_csv_folder(
        spark, dataset_path(data_dir, "staged_files"), new_scratch_path(spark)
    ).rows
