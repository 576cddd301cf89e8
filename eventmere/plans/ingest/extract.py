"""Extract the events of one type from the raw log into JSON array files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmere.functions.values import is_event, all_not_null
from eventmere.operators.decoding import validate_lines
from eventmere.results import JobResult, finish_job, observe_metrics
from eventmere.sources.json_arrays import ARRAY_FILE_BYTES, to_json_array_lines
from eventmere.sources.lines import LINE_POSITION, read_lines
from eventmere.sources.locations import dataset_path
from eventmere.sources.scratch import Scratch, new_scratch_path
from eventmere.sources.table import Table

_FIELDS = ("user_id", "country", "email", "ts")


class BadLineError(ValueError):
    """Raised in strict mode when a line is neither blank nor exactly one JSON object."""


def extract_events(
    spark: SparkSession,
    source: str,
    target: str,
    event: str = "signup",
    strict: bool = False,
    file_bytes: int = ARRAY_FILE_BYTES,
) -> JobResult:
    """Copy the log's events of one type, unchanged and in order, to ``<target>/arrays``.

    Lines are copied verbatim, preserving unknown and nested fields. ``<target>/events`` holds the
    same events as typed rows and quarantines malformed lines. Both outputs are overwritten. With
    ``strict``, a malformed line fails the run before the target is modified.
    """
    events_table = Table(spark, f"{target}/events")
    with Scratch(spark) as scratch:
        lines = read_lines(spark, source, scratch)
        if strict:
            require_valid_lines(lines)
        validated_lines, observation = observe_metrics(
            validate_lines(lines, ("event", *_FIELDS)).withColumn(
                "payload", F.col("line_text")
            ),
            lines=F.count("*"),
            blank=F.count_if("is_blank"),
            events=F.count_if("is_valid"),
            extracted_bytes=F.sum(F.when(is_event(event), F.octet_length("line_text"))),
        )
        write = events_table.replace(
            validated_lines.where(is_event(event) | all_not_null("reason")),
            columns=["line_id", *_FIELDS, "payload"],
            quarantine=LINE_POSITION,
        )

    events = events_table.read()
    metrics = observation.get
    arrays_table = Table(spark, f"{target}/arrays", format="text")
    array_lines = to_json_array_lines(
        events, "payload", "line_id", metrics["extracted_bytes"], file_bytes
    )
    arrays_table.replace(array_lines, suffix=".json")
    return finish_job(
        "extract_events",
        events,
        **metrics,
        extracted=write.accepted,
        quarantined=write.quarantined,
        folder=arrays_table.folders()[0],
    )


def require_valid_lines(lines: DataFrame) -> None:
    """Raise ``BadLineError`` for the first malformed line, if any."""
    malformed_lines = validate_lines(lines, ["event"]).where(all_not_null("reason"))
    first_malformed = malformed_lines.agg(
        F.min(F.struct("line_id", "file_name"))
    ).first()[0]
    if first_malformed:
        raise BadLineError(
            f"Line {first_malformed.line_id}, in {first_malformed.file_name}, is not one JSON object"
        )


def signup_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract signups from the raw log and return each with its exported JSON payload."""
    return extract_events(
        spark, dataset_path(data_dir, "event_lines"), new_scratch_path(spark)
    ).rows
