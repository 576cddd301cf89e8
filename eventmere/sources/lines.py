"""Read a log as numbered lines: ``line_id``, ``file_name``, ``landed_at`` and ``line_text``.

A log is either text files, or a Parquet table that already has those columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmere.operators.joins import lookup
from eventmere.operators.timeline import Timeline, sum_before
from eventmere.schemas import DATASETS
from eventmere.session import ensure_min_partitions
from eventmere.sources import locations
from eventmere.sources.formats import READ_OPTIONS
from eventmere.sources.plain_files import detect_file_format
from eventmere.sources.scratch import Scratch
from eventmere.sources.table import Table

LINE_POSITION = ("line_id", "file_name", "line_text")

_TEXT_SCHEMA = "line_text string"
_SPLIT_KEY = ["file_name", "split_start", "split_length"]
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"


def is_text_source(spark: SparkSession, location: str) -> bool:
    """Return whether the files at ``location`` are text rather than Parquet."""
    table = Table(spark, location)
    return (
        table.format if table.exists else detect_file_format(spark, location)
    ) != "parquet"


def scan_lines(
    spark: SparkSession, location: str, dataset: str = "event_lines"
) -> DataFrame:
    """Scan lines directly, for order-independent processing. Text sources have no ``line_id``."""
    if not is_text_source(spark, location):
        return ensure_min_partitions(locations.read_dataset(spark, location, dataset))
    paths = locations.resolve_data_paths(spark, location, dataset)
    options = {**READ_OPTIONS["text"], "recursiveFileLookup": "true"}
    return _with_file_metadata(spark.read.load(paths, "text", _TEXT_SCHEMA, **options))


def load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw log lines from ``data_dir``."""
    return scan_lines(spark, locations.dataset_path(data_dir, "event_lines"))


def read_lines(spark: SparkSession, location: str, scratch: Scratch) -> DataFrame:
    """Read lines with a ``line_id``. The result is valid for the lifetime of ``scratch``."""
    lines_df = scan_lines(spark, location)
    return (
        lines_df if "line_id" in lines_df.columns else number_lines(lines_df, scratch)
    )


def stream_lines(spark: SparkSession, location: str, batch_bytes: int) -> DataFrame:
    """Stream lines from files as they arrive, with the same columns as ``scan_lines``."""
    source = locations.resolve_stream_source(spark, location, "event_lines")
    if is_text_source(spark, location):
        return _with_file_metadata(
            locations.open_stream(spark, source, _TEXT_SCHEMA, batch_bytes, "text")
        )
    return locations.open_stream(spark, source, DATASETS["event_lines"], batch_bytes)


def number_lines(lines_df: DataFrame, scratch: Scratch, after: int = 0) -> DataFrame:
    """Assign sequential line IDs starting at ``after`` + 1, ordered by file name and position.

    Each file split is read sequentially, so a line's ID is its position in the split plus the line
    count of all preceding splits. The first pass only counts lines per split and stores no text.
    Both passes must produce the same splits, so the one split setting that depends on cluster size
    is pinned for the session. The job fails if the splits still differ.
    """
    spark = lines_df.sparkSession
    row_id = F.col("place")
    if spark.conf.get(_MIN_PARTITIONS_SETTING, None) is None:
        spark.conf.set(_MIN_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    indexed_df = lines_df.withColumn("place", F.monotonically_increasing_id())
    splits_df = indexed_df.groupBy(_SPLIT_KEY).agg(
        F.count("*").alias("size"), F.min(row_id).alias("first")
    )
    split_offsets = Timeline.of(scratch.keep(splits_df), [], _SPLIT_KEY).annotate(
        earlier=sum_before(F.col("size"))
    )
    index_in_split = row_id - F.col("first")
    line_id = F.when(
        index_in_split.between(0, F.col("size") - 1),
        F.col("earlier") + index_in_split + after + 1,
    )
    validated_id = line_id.otherwise(
        F.raise_error("The log was split differently while it was read")
    )
    joined_df = lookup(
        indexed_df,
        scratch.keep(split_offsets.rows),
        _SPLIT_KEY,
        spread_by="place",
        how="left",
    )
    return joined_df.select(
        validated_id.alias("line_id"), "file_name", "landed_at", "line_text"
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("_metadata.file_block_length").alias("split_length"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        "line_text",
    )
