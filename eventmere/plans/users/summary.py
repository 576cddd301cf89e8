"""Events and distinct users per event type: exact from the raw log, or estimated from sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmere.functions import utc
from eventmere.functions.values import all_not_null
from eventmere.operators.decoding import decode_events
from eventmere.results import JobResult, finish_job, observe_metrics
from eventmere.sources.lines import scan_lines
from eventmere.sources.locations import dataset_path, read_dataset
from eventmere.sources.scratch import materialize, new_scratch_path
from eventmere.sources.table import Table

# 2**14 registers: at most 16 KB per sketch, for a standard error of about 0.8%.
SKETCH_PRECISION = 14


def summarise_events(events: DataFrame, *extra_group_columns: str) -> DataFrame:
    """Count the ``total`` rows and exact ``unique_users`` for each event type."""
    return events.groupBy("event", *extra_group_columns).agg(
        F.count("*").alias("total"), F.count_distinct("user_id").alias("unique_users")
    )


def summarise_log(spark: SparkSession, source: str) -> JobResult:
    """Summarise the raw log by event type, most frequent first, and count the skipped lines."""
    events = decode_events(scan_lines(spark, source), "line_text", ["event", "user_id"])
    summary, line_metrics = observe_metrics(
        summarise_events(events, "is_valid"),
        lines=F.sum("total"),
        left_out=F.sum(F.when(~F.col("is_valid"), F.col("total"))),
    )
    valid_summary = materialize(summary.where("is_valid").drop("is_valid"))
    return finish_job(
        "summarise_log", valid_summary.orderBy(F.desc("total")), **line_metrics.get
    )


def estimate_unique_users(spark: SparkSession, source: str, curated: str) -> JobResult:
    """Store a HyperLogLog sketch per day and event type, and estimate distinct users from them.

    Sketches merge without double-counting users, so ``<curated>/user_sketches`` can be queried for
    any set of days without rescanning the events.
    """
    events = read_dataset(spark, source, "event_log").where(
        all_not_null("user_id", "ts")
    )
    sketch_table = Table(spark, f"{curated}/user_sketches")
    write = sketch_table.replace(
        events.groupBy(utc.to_utc_date("ts").alias("day"), "event").agg(
            F.count("*").alias("event_count"),
            F.hll_sketch_agg("user_id", SKETCH_PRECISION).alias("users"),
        )
    )
    return finish_job(
        "estimate_unique_users",
        merge_sketches(sketch_table.read()),
        sketches=write.accepted,
    )


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Return event counts and estimated distinct users per event type by day, week and overall."""
    period_starts = {
        "day": F.col("day"),
        "week": F.trunc("day", "week"),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start", "event")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("unique_users"),
        )
    )


def event_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and distinct users per event type in the raw log."""
    return summarise_log(spark, dataset_path(data_dir, "event_lines")).rows


def approx_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users in the event log by day, by week and overall."""
    return estimate_unique_users(
        spark, dataset_path(data_dir, "event_log"), new_scratch_path(spark)
    ).rows
