"""Archive every topic record to the raw zone before retention removes it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmere.functions import utc
from eventmere.functions.values import to_safe_folder_name
from eventmere.results import JobResult, finish_job
from eventmere.schemas import DATASETS, RECORD_KEY
from eventmere.sources.locations import BATCH_BYTES, dataset_path
from eventmere.sources.scratch import new_scratch_path
from eventmere.sources.table import Table
from eventmere.streaming.runner import Batch, skip_committed_batches
from eventmere.streaming.topics.groups import ConsumerGroup

_PARTITION_COLUMNS = ("topic_folder", "append_date")


def archive_topics(
    spark: SparkSession, topics_path: str, raw_dir: str, batch_bytes: int = BATCH_BYTES
) -> JobResult:
    """Copy new records, byte for byte, to ``<raw_dir>/topic``, partitioned by topic and UTC date.

    The archive uses a dedicated consumer group, so each record is stored once and other groups'
    offsets are unaffected.
    """
    archive = Table(spark, f"{raw_dir}/topic", partition_by=_PARTITION_COLUMNS)

    def write_batch(records: DataFrame, batch: Batch) -> dict[str, int]:
        partitioned_df = (
            records.withColumn("topic_folder", to_safe_folder_name(F.col("topic")))
            .withColumn("append_date", utc.to_utc_date("appended_at"))
            .hint("rebalance", *_PARTITION_COLUMNS)
        )
        return {"archived": archive.append(partitioned_df, batch.mark()).accepted}

    consumer = ConsumerGroup(
        spark, topics_path, f"{archive.location}/_consumer", "archive"
    )
    totals = consumer.consume(skip_committed_batches(archive, write_batch), batch_bytes)
    result_df = archive.read(schema=f"{DATASETS['topic_records']}, append_date date")
    return finish_job(
        "archive_topics", result_df.drop("topic_folder"), archived=totals["archived"]
    )


def stream_topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topics and return each stored record's key and a hash of its value."""
    result = archive_topics(
        spark, dataset_path(data_dir, "topic_records"), new_scratch_path(spark)
    )
    return result.rows.select(
        *RECORD_KEY,
        "append_date",
        F.translate(F.hex("record_key"), "ABCDEF", "abcdef").alias("key_hex"),
        F.sha2("record_value", 256).alias("value_sha256"),
    )
