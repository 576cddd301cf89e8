"""Track each user's country as an SCD Type 2 history for point-in-time sales attribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmere.functions.values import is_signup_with_country, all_not_null
from eventmere.operators.timeline import Timeline, count_before, last_before, next_row
from eventmere.results import JobResult, finish_job
from eventmere.sources.locations import dataset_path, read_dataset
from eventmere.sources.scratch import Scratch, new_scratch_path
from eventmere.sources.table import Table


def build_country_history(
    spark: SparkSession, source: str, processed: str
) -> JobResult:
    """Overwrite ``<processed>/user_country_history`` with one row per version of a user's country.

    A version is valid from the first signup with its country until the next signup with a different
    one; ``valid_to`` is exclusive, and null for the current version. Signups with the same
    timestamp are deduplicated per user, keeping the last one logged.
    """
    history_table = Table(spark, f"{processed}/user_country_history")
    signups = (
        read_dataset(spark, source, "event_log")
        .where(is_signup_with_country() & all_not_null("user_id", "ts"))
        .groupBy("user_id", "ts")
        .agg(F.max_by("country", "seq").alias("country"))
    )
    with Scratch(spark) as scratch:
        write = history_table.replace(_build_country_versions(scratch.keep(signups)))
    return finish_job(
        "build_country_history", history_table.read(), versions=write.accepted
    )


def _build_country_versions(signups: DataFrame) -> DataFrame:
    country_changes = (
        Timeline.of(signups, ["user_id"], ["ts"])
        .annotate(previous=last_before(F.col("country")))
        .where(~F.col("country").eqNullSafe(F.col("previous")))
        .annotate(earlier_moves=count_before(), next_move=next_row("ts"))
    )
    return country_changes.rows.select(
        "user_id",
        (F.col("earlier_moves") + 1).alias("version_no"),
        "country",
        F.col("ts").alias("valid_from"),
        F.col("next_move.ts").alias("valid_to"),
    )


def user_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user country history from the event log and return the stored table."""
    return build_country_history(
        spark, dataset_path(data_dir, "event_log"), new_scratch_path(spark)
    ).rows
