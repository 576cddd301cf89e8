"""Load exported JSON array files of signups into a single typed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmere.functions import strict_json, utc
from eventmere.functions.values import evaluate_once, all_not_null
from eventmere.operators.decoding import cast_event_field, build_object_type
from eventmere.plans.ingest.extract import extract_events
from eventmere.results import JobResult, finish_job, observe_metrics
from eventmere.sources.locations import dataset_path
from eventmere.sources.objects import open_files
from eventmere.sources.scratch import new_scratch_path
from eventmere.sources.table import Table

_FIELDS = ("event", "user_id", "country", "email", "ts")


def scan_signup_arrays(spark: SparkSession, source: str, target: str) -> JobResult:
    """Load the objects from every ``.json`` file under ``source`` into the table ``target``.

    Non-object elements are quarantined. Files that aren't exactly one JSON array are quarantined
    with a null ``element_no``. No rows are loaded from a truncated file.
    """
    array_files = open_files(
        spark, source, F.col("file_path").endswith(".json")
    ).contents()
    parsed, observation = observe_metrics(
        parse_array_files(array_files),
        unreadable_files=F.count_if(~all_not_null("element_no")),
        other_elements=F.count_if(all_not_null("element_no", "reason")),
    )
    signups_table = Table(spark, target)
    position_cols = ["file_path", "element_no"]
    write = signups_table.replace(
        parsed, columns=[*position_cols, *_FIELDS], quarantine=position_cols
    )
    return finish_job(
        "scan_signup_arrays",
        signups_table.read(),
        objects=write.accepted,
        **observation.get,
    )


def parse_array_files(array_files: DataFrame) -> DataFrame:
    """Parse JSON array files into one row per element and one row per malformed file.

    Malformed files and non-object elements have a rejection ``reason``. Each file is exploded by a
    single task, so elements are then rebalanced to keep large files from skewing downstream work.
    """
    strict_json.allow_duplicate_keys(array_files.sparkSession)
    array_with_sentinel = evaluate_once(
        strict_json.parse_array_with_sentinel(F.col("file_bytes"))
    ).alias("sealed")
    elements = (
        array_files.select("file_path", array_with_sentinel)
        .select(
            "file_path", strict_json.unwrap_array(F.col("sealed")).alias("elements")
        )
        .withColumn("is_array", all_not_null("elements"))
        .select(
            "file_path",
            "is_array",
            F.posexplode_outer("elements").alias("index", "element"),
        )
        .hint("rebalance")
        .withColumn(
            "document", F.try_variant_get("element", "$", build_object_type(_FIELDS))
        )
    )
    document = F.col("document")
    is_malformed_file = ~F.col("is_array")
    reason = F.when(is_malformed_file, "not_one_json_array").when(
        document.isNull(), "not_an_object"
    )
    typed_elements = elements.where(all_not_null("index") | is_malformed_file).select(
        "file_path",
        (F.col("index").cast("bigint") + 1).alias("element_no"),
        *(
            cast_event_field(document[name], name, F.col("element")).alias(name)
            for name in _FIELDS
        ),
        reason.alias("reason"),
    )
    return typed_elements.withColumn("ts", utc.parse_iso_timestamp(F.col("ts")))


def signup_arrays_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objects parsed from all staged JSON array files."""
    return scan_signup_arrays(
        spark, dataset_path(data_dir, "staged_files"), new_scratch_path(spark)
    ).rows


def json_array_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw log's signups as JSON arrays and read them back."""
    export = extract_events(
        spark, dataset_path(data_dir, "event_lines"), new_scratch_path(spark)
    )
    scan_result = scan_signup_arrays(
        spark, export.report["folder"], new_scratch_path(spark)
    )
    return scan_result.rows.select(*_FIELDS)
