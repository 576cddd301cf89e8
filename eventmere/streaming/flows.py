"""End-to-end pipelines from the raw log to a consumer, via a topic or a work queue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmere.sources.locations import dataset_path
from eventmere.sources.scratch import new_scratch_path
from eventmere.streaming.queues.consume import consume_queue
from eventmere.streaming.queues.send import send_log
from eventmere.streaming.queues.upkeep import purge_queue
from eventmere.streaming.topics.consume import consume_topics
from eventmere.streaming.topics.publish import publish_log

NUM_PARTITIONS = 6


def topic_flow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw log to a partitioned topic, replay it, and count deliveries by event type."""
    base_dir = new_scratch_path(spark)
    topics_path = f"{base_dir}/topics"
    publish_log(
        spark,
        dataset_path(data_dir, "event_lines"),
        topics_path,
        "events",
        NUM_PARTITIONS,
    )
    return _count_deliveries(
        consume_topics(
            spark, topics_path, f"{base_dir}/groups", from_beginning=True
        ).rows
    )


def queue_flow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue the raw log, drain and purge the queue, and count processed messages by type."""
    base_dir = new_scratch_path(spark)
    queue_path = f"{base_dir}/queue"
    processed_path = f"{base_dir}/done"
    send_log(spark, dataset_path(data_dir, "event_lines"), queue_path)
    processed_df = consume_queue(spark, queue_path, processed_path).rows
    purge_queue(spark, queue_path, processed_path)
    return _count_deliveries(processed_df)


def _count_deliveries(deliveries: DataFrame) -> DataFrame:
    return deliveries.groupBy("event").agg(
        F.count("*").alias("deliveries"), F.count_distinct("user_id").alias("senders")
    )
