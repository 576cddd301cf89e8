"""Upsert signups from the event log into the signups table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmere.functions.values import is_event, all_not_null
from eventmere.results import JobResult, finish_job, observe_metrics
from eventmere.schemas import DATASETS
from eventmere.sources.locations import dataset_path, read_dataset, create_working_copy
from eventmere.sources.table import Table

_VALUE_COLUMNS = ("country", "email", "ts")
_COLUMNS = ("user_id", *_VALUE_COLUMNS)


def merge_signups(spark: SparkSession, source: str, target: str) -> JobResult:
    """Upsert signups into ``target``, inserting new users and updating those with a newer signup.

    The merged table replaces the old one in a single commit. ``<target>/_changes`` records this
    merge's changes and quarantines signups with no user ID or timestamp. The result is the merged
    table with each user's ``action``.
    """
    target_table = Table(spark, target)
    existing_df = target_table.read(schema=DATASETS["signups"])
    signups_df = read_dataset(spark, source, "event_log").where(is_event("signup"))
    is_valid = all_not_null("user_id", "ts")
    quarantine_df = signups_df.where(~is_valid).select(
        "seq", *_COLUMNS, F.lit("no_user_or_ts").alias("reason")
    )

    upserts_df = plan_upserts(existing_df, signups_df.where(is_valid))
    changelog_df, metrics = observe_metrics(
        upserts_df.unionByName(quarantine_df, allowMissingColumns=True),
        inserted=F.count_if(F.col("action") == "inserted"),
        updated=F.count_if(F.col("action") == "updated"),
    )
    changelog_table = Table(spark, f"{target}/_changes")
    write_result = changelog_table.replace(
        changelog_df, columns=[*_COLUMNS, "action"], quarantine=["seq", *_COLUMNS]
    )
    changes_df = changelog_table.read()
    if write_result.accepted or not target_table.exists:
        unchanged_df = existing_df.join(changes_df, "user_id", "left_anti")
        target_table.replace(unchanged_df.unionByName(changes_df.drop("action")))

    result_df = target_table.read().join(
        changes_df.select("user_id", "action"), "user_id", "left"
    )
    return finish_job(
        "merge_signups",
        result_df.fillna("unchanged", "action"),
        **metrics.get,
        unchanged=existing_df.count() - metrics.get["updated"],
        set_aside=write_result.quarantined,
    )


def plan_upserts(existing_df: DataFrame, signups_df: DataFrame) -> DataFrame:
    """Return each user's latest signup and its ``action``, if newer than any existing row."""
    latest = F.max(F.struct("ts", "seq", "country", "email")).alias("latest")
    existing_ts_df = existing_df.select(
        "user_id", F.col("ts").alias("stored_ts"), F.lit(True).alias("is_stored")
    )
    is_newer = ~all_not_null("stored_ts") | (F.col("latest.ts") > F.col("stored_ts"))
    action = F.when(F.col("is_stored"), "updated").otherwise("inserted")
    return (
        signups_df.groupBy("user_id")
        .agg(latest)
        .join(existing_ts_df, "user_id", "left")
        .where(is_newer)
        .select(
            "user_id",
            *(f"latest.{name}" for name in _VALUE_COLUMNS),
            action.alias("action"),
        )
    )


def signups_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the event log into a copy of the signups table; return it with each row's action."""
    target = create_working_copy(spark, data_dir, "signups")
    return merge_signups(spark, dataset_path(data_dir, "event_log"), target).rows
