"""Kafka topics, addressed as ``kafka://<servers>/<topic>[,<topic>...][?start=<position>]``.

The position is an ISO 8601 timestamp, or offsets for all partitions like ``{"web": {"0": 120}}``.
Earlier records are not fetched. Requires Spark's Kafka connector on the classpath.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmere.schemas import PARTITION_KEY, RECORD_KEY

_SCHEME = "kafka://"
_TYPICAL_RECORD_BYTES = 256


def is_kafka(location: str) -> bool:
    """Return whether ``location`` refers to Kafka topics."""
    return location.startswith(_SCHEME)


def connection_options(location: str) -> dict[str, str]:
    """Build the connector options for reading all retained records from the start position."""
    address, _, start = location.removeprefix(_SCHEME).partition("?start=")
    servers, _, topics = address.partition("/")
    if not servers or not topics:
        raise ValueError("A broker location has the form kafka://<servers>/<topics>")
    options = {"kafka.bootstrap.servers": servers, "subscribe": topics}
    if not start or start.startswith("{"):
        return {**options, "startingOffsets": start or "earliest"}
    start_time = datetime.fromisoformat(start)
    millis = round(
        start_time.replace(tzinfo=start_time.tzinfo or timezone.utc).timestamp() * 1000
    )
    return {
        **options,
        "startingTimestamp": str(millis),
        "startingOffsetsByTimestampStrategy": "latest",
    }


def from_kafka_messages(messages_df: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the stored topic schema."""
    return messages_df.select(
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("record_offset"),
        F.col("key").alias("record_key"),
        F.col("value").alias("record_value"),
        F.col("timestamp").alias("appended_at"),
    )


def read_kafka(spark: SparkSession, location: str) -> DataFrame:
    """Read the retained records as a batch DataFrame."""
    return from_kafka_messages(
        spark.read.load(format="kafka", **connection_options(location))
    )


def stream_kafka(spark: SparkSession, location: str, batch_bytes: int) -> DataFrame:
    """Stream the retained records in micro-batches of roughly ``batch_bytes``."""
    rate_limit = {
        "maxOffsetsPerTrigger": str(max(1, batch_bytes // _TYPICAL_RECORD_BYTES))
    }
    return from_kafka_messages(
        spark.readStream.load(
            format="kafka", **connection_options(location), **rate_limit
        )
    )


def to_kafka_messages(records_df: DataFrame) -> DataFrame:
    """Map stored records to the connector's schema, sorted by offset within each partition.

    Kafka only preserves order per producer, so each Kafka partition is written by a single task.
    """
    sorted_df = records_df.repartition(*PARTITION_KEY).sortWithinPartitions(*RECORD_KEY)
    messages_df = sorted_df.select(*PARTITION_KEY, "record_key", "record_value")
    return messages_df.toDF("topic", "partition", "key", "value")


def write_kafka(records_df: DataFrame, servers: str) -> None:
    """Write records with at-least-once delivery, waiting for acks from all in-sync replicas."""
    options = {"kafka.bootstrap.servers": servers, "kafka.acks": "all"}
    to_kafka_messages(records_df).write.save(format="kafka", **options)
