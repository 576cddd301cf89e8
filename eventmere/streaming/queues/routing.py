"""Fan a work queue out into one queue per event type."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmere.functions import messages
from eventmere.operators.decoding import decode_events
from eventmere.results import JobResult, finish_job
from eventmere.schemas import DATASETS, EVENT_TYPES, MESSAGE_FIELDS
from eventmere.session import run_in_parallel
from eventmere.sources.locations import BATCH_BYTES, dataset_path, stream_dataset
from eventmere.sources.scratch import Scratch, new_scratch_path
from eventmere.sources.table import Table
from eventmere.streaming.queues.delivery import deduplicate_messages
from eventmere.streaming.runner import Batch, drain

OTHER_ROUTE = "other"
ROUTES = (*EVENT_TYPES, OTHER_ROUTE)


def route_queue(
    spark: SparkSession,
    queue_path: str,
    target_dir: str,
    batch_bytes: int = BATCH_BYTES,
) -> JobResult:
    """Copy each new message, unchanged, to ``<target_dir>/<route>`` by its event type attribute.

    The body never affects routing, but the result reports whether it matches the attribute. A
    retried batch skips messages already in any target queue, so a failure between queue writes
    creates no duplicates.
    """
    queues = {route: Table(spark, f"{target_dir}/{route}") for route in ROUTES}
    declared_type = messages.get_declared_event_type(F.col("attributes"))
    route_expr = F.when(declared_type.isin(*EVENT_TYPES), declared_type).otherwise(
        OTHER_ROUTE
    )

    def route_batch(batch_df: DataFrame, _: Batch) -> dict[str, int]:
        new_messages = deduplicate_messages(
            batch_df, (table.read() for table in queues.values() if table.exists)
        )
        with Scratch(spark) as scratch:
            routed_df = scratch.keep(new_messages.withColumn("route", route_expr))

            def write_route(route: str) -> int:
                route_messages = routed_df.where(F.col("route") == route)
                return (
                    queues[route]
                    .append(route_messages, columns=MESSAGE_FIELDS)
                    .accepted
                )

            return dict(zip(ROUTES, run_in_parallel(spark, write_route, ROUTES)))

    stream = stream_dataset(spark, queue_path, "queue_messages", batch_bytes)
    totals = drain(stream, f"{target_dir}/_checkpoint", route_batch)
    queue_dfs = [
        table.read(schema=DATASETS["queue_messages"]).withColumn("route", F.lit(route))
        for route, table in queues.items()
    ]
    body_matches = F.when(F.col("is_valid"), declared_type == messages.event_type())
    result_df = decode_events(
        reduce(DataFrame.union, queue_dfs), "body", ["event"]
    ).select(
        "message_id",
        declared_type.alias("event_type"),
        "route",
        body_matches.alias("body_agrees"),
    )
    return finish_job(
        "route_queue", result_df, **{route: totals[route] for route in ROUTES}
    )


def queue_attribute_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the work queue and return each message's destination."""
    return route_queue(
        spark, dataset_path(data_dir, "queue_messages"), new_scratch_path(spark)
    ).rows
