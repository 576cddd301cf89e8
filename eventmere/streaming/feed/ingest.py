"""Incrementally ingest raw log files into a typed table with exactly-once semantics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmere.functions import utc
from eventmere.operators.decoding import validate_lines
from eventmere.results import JobResult, finish_job, observe_metrics
from eventmere.schemas import EVENT_SCHEMA, EVENT_FIELDS
from eventmere.session import ensure_min_partitions
from eventmere.sources.lines import LINE_POSITION, number_lines, stream_lines
from eventmere.sources.locations import BATCH_BYTES, dataset_path
from eventmere.sources.scratch import Scratch, new_scratch_path
from eventmere.sources.table import Table
from eventmere.streaming.runner import (
    Batch,
    drain_into,
    require_append_only,
    skip_committed_batches,
)

_METRIC_NAMES = ("lines", "blank", "quarantined", "stored")


def ingest_log(
    spark: SparkSession, source: str, target: str, batch_bytes: int = BATCH_BYTES
) -> JobResult:
    """Append events from new files in ``source`` to the ``target`` table.

    Fields are typed but not cleaned, and ``line_text`` preserves the original JSON. Invalid lines
    are quarantined with their file and position; blank lines are counted and skipped.
    """
    table = Table(spark, target)
    require_append_only(source, table)

    def ingest_batch(batch_df: DataFrame, batch: Batch) -> dict[str, int]:
        line_offset = table.notes.get("lines", 0)
        with Scratch(spark) as scratch:
            if "line_id" in batch_df.columns:
                lines = ensure_min_partitions(batch_df)
            else:
                lines = number_lines(batch_df, scratch, after=line_offset)
            lines, metrics = observe_metrics(
                validate_lines(lines), lines=F.count("*"), blank=F.count_if("is_blank")
            )
            parsed_df = lines.where(~F.col("is_blank")).withColumn(
                "ts", utc.parse_iso_timestamp(F.col("ts"))
            )
            write = table.stage(
                parsed_df, [*LINE_POSITION, *EVENT_FIELDS], quarantine=LINE_POSITION
            )
        table.commit(
            write, notes={**batch.mark(), "lines": line_offset + metrics.get["lines"]}
        )
        return {
            **metrics.get,
            "quarantined": write.quarantined,
            "stored": write.accepted,
        }

    totals = drain_into(
        table,
        stream_lines(spark, source, batch_bytes),
        skip_committed_batches(table, ingest_batch),
    )
    result_df = table.read(
        schema=f"line_id bigint, file_name string, line_text string, {EVENT_SCHEMA}"
    )
    return finish_job(
        "ingest_log", result_df, **{name: totals[name] for name in _METRIC_NAMES}
    )


def stream_raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw log into a new table and return its typed rows."""
    result = ingest_log(
        spark, dataset_path(data_dir, "event_lines"), new_scratch_path(spark)
    )
    return result.rows.drop("line_text")
