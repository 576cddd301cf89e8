"""Compact many small log files into a few large files per day, preserving every line."""

import math

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from eventmere.functions import utc
from eventmere.results import JobResult, finish_job
from eventmere.session import parallelism
from eventmere.sources.lines import read_lines
from eventmere.sources.locations import dataset_path
from eventmere.sources.scratch import Scratch, materialize, new_scratch_path
from eventmere.sources.table import Table, Write

TARGET_FILE_BYTES = 256 * 2**20

# Spark pads the task number in a file name to five digits; beyond that, names sort out of order.
_MAX_FILES = 90_000


class CompactionError(RuntimeError):
    """Raised when the compacted output doesn't match the input. Existing files are unchanged."""


def compact_log(
    spark: SparkSession, source: str, target: str, file_bytes: int = TARGET_FILE_BYTES
) -> JobResult:
    """Compact the log into files of about ``file_bytes``, partitioned by UTC landing date.

    Reading a partition's files in name order yields its lines in their original order. Line and
    byte counts are verified on the staged files before a single commit publishes them. Each written
    partition is fully overwritten, so ``source`` must contain all of its lines; other partitions
    are unchanged. The result has one row per written partition.
    """
    target_table = Table(spark, target, format="text", partition_by=["landing_date"])
    with Scratch(spark) as scratch:
        lines = read_lines(spark, source, scratch).withColumn(
            "landing_date", utc.to_utc_date("landed_at")
        )
        source_stats = materialize(
            lines.groupBy("landing_date").agg(
                F.count_distinct("file_name").alias("source_files"),
                F.count("*").alias("line_count"),
                F.sum(F.octet_length("line_text") + 1).alias("text_bytes"),
            )
        )
        daily_stats = source_stats.collect()  # Safe to collect: one row per day
        repartitioned = _repartition_by_file_size(lines, daily_stats, file_bytes)
        write = target_table.stage(
            repartitioned, columns=["line_text"], order_by=["line_id"], suffix=".jsonl"
        )

    staged_stats = materialize(_get_staged_daily_stats(target_table, write))
    if mismatches := _to_daily_counts(daily_stats) ^ _to_daily_counts(
        staged_stats.collect()
    ):
        raise CompactionError(
            f"Counts differ for {sorted({str(day) for day, *_ in mismatches})}"
        )
    replaced_partitions = {part.partition for part in write.parts}
    target_table.commit(
        write,
        retire=[
            part for part in target_table.parts if part.partition in replaced_partitions
        ],
    )
    summary = source_stats.select("landing_date", "source_files").join(
        staged_stats, "landing_date"
    )
    return finish_job(
        "compact_log", summary, days=len(daily_stats), lines=write.accepted
    )


def _repartition_by_file_size(
    lines: DataFrame, daily_stats: list[Row], file_bytes: int
) -> DataFrame:
    """Hash-partition small days by date and range-partition large days by target file size."""
    lines = lines.select("landing_date", "line_id", "line_text")
    large_days = [day for day in daily_stats if day.text_bytes > file_bytes]
    is_large_day = F.col("landing_date").isin([day.landing_date for day in large_days])
    num_partitions = max(
        1, min(len(daily_stats) - len(large_days), parallelism(lines.sparkSession))
    )
    small_day_lines = lines.where(~is_large_day).repartition(
        num_partitions, "landing_date"
    )
    if not large_days:
        return small_day_lines
    lines_per_file = max(
        file_bytes * day.line_count / day.text_bytes for day in large_days
    )
    num_files = min(
        _MAX_FILES,
        math.ceil(sum(day.line_count for day in large_days) / lines_per_file),
    )
    large_day_lines = lines.where(is_large_day).repartitionByRange(
        num_files, "landing_date", "line_id"
    )
    return large_day_lines.union(small_day_lines)


def _get_staged_daily_stats(table: Table, write: Write) -> DataFrame:
    return (
        table.read_staged(write)
        .groupBy("landing_date", "_origin.file_name", "_origin.file_size")
        .count()
        .groupBy("landing_date")
        .agg(
            F.sum("count").alias("line_count"),
            F.sum("file_size").alias("text_bytes"),
            F.count("*").alias("output_files"),
        )
    )


def _to_daily_counts(daily_stats: list[Row]) -> set[tuple]:
    return {(day.landing_date, day.line_count, day.text_bytes) for day in daily_stats}


def raw_file_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw log and return file, line and byte counts per day."""
    return compact_log(
        spark, dataset_path(data_dir, "event_lines"), new_scratch_path(spark)
    ).rows
