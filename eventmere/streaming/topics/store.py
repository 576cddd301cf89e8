"""Topic storage, partitioned by topic, partition and append date, with files sorted by offset."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmere.functions import utc
from eventmere.functions.values import to_safe_folder_name
from eventmere.results import JobResult, finish_job
from eventmere.schemas import PARTITION_KEY
from eventmere.sources.locations import is_path, read_dataset
from eventmere.sources.table import Part, Table, Write

Offsets = dict[tuple[str, int], int]

PARTITION_COLUMNS = ("topic_folder", "partition_folder", "append_date")

_POSITION_SCHEMA = pa.schema(
    {"topic": pa.string(), "partition_no": pa.int32(), "next_offset": pa.int64()}
)


class TopicStore(Table):
    """A topic table that caches end offsets in commit metadata, so appends don't scan old records."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location, partition_by=PARTITION_COLUMNS)

    def end_offsets(self) -> Offsets:
        """Return the next offset to assign in each partition, even if retention has emptied it.

        Records are scanned only if another writer changed the table after the offsets were cached.
        """
        cached = {
            (topic, partition_no): end
            for topic, partition_no, end in self.notes.get("ends", ())
        }
        is_current = self.notes.get("ends_version", 0) == self.version
        return (
            cached
            if is_current
            else _merge_max_offsets(cached, scan_end_offsets(self.read()))
        )

    def partition_count(self, topic: str) -> int | None:
        """Return the number of partitions in ``topic``, or ``None`` for a new topic."""
        lower_bounds = [
            partition_no + 1
            for name, partition_no in self.end_offsets()
            if name == topic
        ]
        return self.notes.get(f"partitions/{topic}", max(lower_bounds, default=None))

    def add_records(
        self,
        records: DataFrame,
        columns: Sequence[str],
        quarantine: Sequence[str] = (),
        retire: Sequence[Part] = (),
        partitions: Mapping[str, int] | None = None,
    ) -> Write:
        """Commit ``records``, replacing the ``retire`` parts and saving the ``partitions`` counts."""
        write = self.stage(
            with_partition_columns(records),
            columns,
            quarantine,
            order_by=["record_offset"],
        )
        ends = _merge_max_offsets(
            self.end_offsets(), scan_end_offsets(self.read_staged(write))
        )
        metadata = {
            "ends": [(*partition, end) for partition, end in sorted(ends.items())],
            "ends_version": self.version + 1,
            **{
                f"partitions/{topic}": count
                for topic, count in (partitions or {}).items()
            },
        }
        self.commit(write, retire, metadata)
        return write


def store_topics(spark: SparkSession, source: str, topics: str) -> JobResult:
    """Copy the records at ``source`` to a new topic store, which jobs can publish to and trim."""
    store = TopicStore(spark, topics)
    records = read_dataset(spark, source, "topic_records")
    if store.exists:
        raise ValueError(f"{topics} is a table already")
    write = store.add_records(
        with_partition_columns(records).hint("rebalance", *PARTITION_COLUMNS),
        records.columns,
    )
    return finish_job(
        "store_topics", store.read().drop(*PARTITION_COLUMNS), records=write.accepted
    )


def with_partition_columns(records: DataFrame) -> DataFrame:
    """Add the partition columns. They are copies, so that each file can be read on its own."""
    values = (
        to_safe_folder_name(F.col("topic")),
        F.col("partition_no"),
        utc.to_utc_date("appended_at"),
    )
    return records.withColumns(dict(zip(PARTITION_COLUMNS, values)))


def end_offsets(spark: SparkSession, topics: str) -> Offsets:
    """Return each partition's end offset from a topic store, or by scanning any other source."""
    if is_path(topics) and (store := TopicStore(spark, topics)).exists:
        return store.end_offsets()
    return scan_end_offsets(read_dataset(spark, topics, "topic_records"))


def scan_end_offsets(records: DataFrame) -> Offsets:
    """Compute each partition's end offset (its highest offset plus one) from ``records``."""
    return collect_offsets(
        records.groupBy(*PARTITION_KEY).agg(F.max("record_offset") + 1)
    )


def collect_offsets(positions: DataFrame) -> Offsets:
    """Collect (topic, partition, offset) rows: one per partition, regardless of record count."""
    return {
        (topic, partition_no): offset
        for topic, partition_no, offset in positions.collect()
    }


def offsets_to_df(spark: SparkSession, offsets: Offsets) -> DataFrame:
    """Convert offsets to a DataFrame of ``topic``, ``partition_no`` and ``next_offset``."""
    rows = [
        dict(zip(_POSITION_SCHEMA.names, (*partition, offset)))
        for partition, offset in offsets.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, _POSITION_SCHEMA))


def _merge_max_offsets(left: Offsets, right: Offsets) -> Offsets:
    return left | {key: max(end, left.get(key, end)) for key, end in right.items()}
