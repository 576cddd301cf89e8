"""Group accounts linked directly or transitively by shared signup emails."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmere.functions.values import empty_to_null, is_event, all_not_null
from eventmere.operators.components import connected_components
from eventmere.operators.joins import lookup
from eventmere.sources.locations import load
from eventmere.sources.scratch import Scratch, materialize


def group_accounts(events: DataFrame) -> DataFrame:
    """Return each signed-up user with the minimum user id and size of their connected component.

    Emails are trimmed and lowercased before matching. Accounts sharing an email are linked only to
    its minimum user id, so the number of edges is linear in the number of accounts using it.
    """
    normalized_email = empty_to_null(F.lower(F.trim("email"))).alias("email")
    signups = events.where(is_event("signup") & all_not_null("user_id")).select(
        "seq", "user_id", normalized_email
    )
    with Scratch(events.sparkSession) as scratch:
        components = materialize(
            connected_components(_build_account_edges(signups, scratch), scratch)
        )

    groups = components.groupBy("component").agg(
        F.min("node").alias("group_user_id"), F.count("*").alias("group_size")
    )
    members = lookup(components, groups, ["component"], spread_by="node")
    return (
        signups.select("user_id")
        .distinct()
        .join(members.withColumnRenamed("node", "user_id"), "user_id", "left")
        .select(
            "user_id",
            F.coalesce("group_user_id", "user_id").alias("group_user_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def _build_account_edges(signups: DataFrame, scratch: Scratch) -> DataFrame:
    signups_with_email = signups.where(all_not_null("email"))
    shared_emails = scratch.keep(
        signups_with_email.groupBy("email")
        .agg(
            F.min("user_id").alias("least_user"),
            F.max("user_id").alias("greatest_user"),
        )
        .where(F.col("least_user") < F.col("greatest_user"))
        .drop("greatest_user")
    )
    edges = lookup(signups_with_email, shared_emails, ["email"], spread_by="seq")
    return edges.select(F.col("least_user").alias("a"), F.col("user_id").alias("b"))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of linked accounts in the event log."""
    return group_accounts(load(spark, data_dir, "event_log"))
