"""Consumer groups: per-partition start offsets, consumed-offset tracking and streaming reads.

Files may arrive out of order or be rewritten, so a single offset can't track progress. Each group
stores a bitmap of consumed offsets, 64 per row, to deliver every record exactly once.
"""

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmere.functions import utc
from eventmere.operators.joins import lookup
from eventmere.schemas import DATASETS, PARTITION_KEY
from eventmere.session import ensure_min_partitions
from eventmere.sources import files
from eventmere.sources.locations import (
    BATCH_BYTES,
    is_path,
    open_stream,
    read_dataset,
    resolve_stream_source,
)
from eventmere.sources.scratch import Scratch
from eventmere.sources.table import Table, Write
from eventmere.streaming.runner import (
    Batch,
    BatchHandler,
    drain,
    skip_committed_batches,
    with_cached_batch,
)
from eventmere.streaming.topics.store import (
    Offsets,
    collect_offsets,
    offsets_to_df,
    end_offsets,
    scan_end_offsets,
)

ALL_TOPICS = "*"

_BLOCK_KEY = [*PARTITION_KEY, "block"]
_POSITION_SCHEMA = "topic string, partition_no int, next_offset bigint"
_READ_BITMAP_SCHEMA = (
    "topic string, partition_no int, block bigint, bits bigint, next_offset bigint"
)
_WRITES_BETWEEN_COMPACTIONS = 64


def get_committed_positions(commits: DataFrame, group: str | None = None) -> DataFrame:
    """Return the ``next_offset`` of a group's latest commit per partition, even if it was a rewind.

    If ``group`` is omitted, return the positions of all groups with a leading ``group_id`` column.
    """
    latest_offset = F.max_by("next_offset", "commit_id").alias("next_offset")
    if group is None:
        return commits.groupBy("group_id", *PARTITION_KEY).agg(latest_offset)
    return (
        commits.where(F.col("group_id") == group)
        .groupBy(*PARTITION_KEY)
        .agg(latest_offset)
    )


def matches_topic(topic: str) -> Column:
    """Return a predicate matching comma-separated topic names, each of which may end in ``*``."""
    topic_col = F.col("topic")
    patterns = topic.split(",")
    return _any_of(
        [
            topic_col.startswith(p[:-1]) if p[-1:] == "*" else topic_col == p
            for p in patterns
        ]
    )


def may_be_unread(start_offsets: Offsets) -> Column:
    """Build a Parquet pushdown filter that drops records below their topic's lowest start offset."""
    starts_by_topic = defaultdict(dict)
    for (topic, partition_no), start in start_offsets.items():
        starts_by_topic[topic][partition_no] = start
    return ~_any_of(
        [
            (F.col("topic") == topic)
            & F.col("partition_no").isin(list(partition_starts))
            & (F.col("record_offset") < min(partition_starts.values()))
            for topic, partition_starts in starts_by_topic.items()
        ]
    )


class ConsumerGroup:
    """A topic consumer that stores its state in its own directory under ``home``.

    Consuming neither deletes records nor affects other groups. A partition with no start offset,
    such as one created after the group subscribed, is read from the beginning.
    """

    def __init__(self, spark: SparkSession, topics: str, home: str, name: str) -> None:
        self.spark = spark
        self.topics = topics
        self.name = name
        slug = re.sub(r"[^a-z0-9]+", "-", name.lower())[:60]
        self.folder = f"{home}/{slug}-{_short_hash(name)}"
        self.state = Table(spark, f"{self.folder}/offsets")
        # The first release stored only positions; migrate them to start offsets.
        if (
            not self.state.exists
            and (legacy := Table(spark, f"{self.folder}/positions")).exists
        ):
            self.state.commit(
                notes=_serialise_start_offsets(
                    collect_offsets(legacy.read(schema=_POSITION_SCHEMA))
                )
            )

    @property
    def moves(self) -> int:
        """The number of times the group's offsets have been reset."""
        return self.state.notes.get("moves", 0)

    def starts(self) -> Offsets:
        """Return the start offsets set at subscription or by the latest reset."""
        return {
            (topic, partition_no): offset
            for topic, partition_no, offset in self.state.notes.get("starts", ())
        }

    def positions(self) -> DataFrame:
        """Return each partition's highest consumed offset plus one, or else its start offset."""
        starts_df = offsets_to_df(self.spark, self.starts())
        combined = starts_df.union(
            self.state.read(schema=_READ_BITMAP_SCHEMA).select(starts_df.columns)
        )
        return combined.groupBy(*PARTITION_KEY).agg(
            F.max("next_offset").alias("next_offset")
        )

    def is_idle(self, ends: Offsets) -> bool:
        """Return whether the current end offsets, ``ends``, guarantee there is nothing to consume."""
        start_offsets = self.starts()
        offset_ranges = [
            (start_offsets.get(partition), end) for partition, end in ends.items()
        ]
        has_lag = any(
            start is None or end is None or start < end for start, end in offset_ranges
        )
        if has_lag or self.state.notes.get("run"):
            return False
        # A stream also discovers plain files in subdirectories, which the end offsets don't cover.
        is_plain_dir = (
            is_path(self.topics) and not Table(self.spark, self.topics).exists
        )
        return not (is_plain_dir and files.glob_paths(self.spark, f"{self.topics}/*/*"))

    def subscribe(
        self,
        commits: DataFrame | None = None,
        at: str | datetime | None = None,
        ends: Offsets | None = None,
    ) -> None:
        """Save the group's start offsets. Later calls are no-ops, so a restart skips no records.

        The group starts at its committed position in ``commits``, falling back to the partition's
        end offset: as of the time ``at``, as given in ``ends``, or else the current one.
        """
        if self.state.exists:
            return
        if at:
            records = read_dataset(self.spark, self.topics, "topic_records")
            ends = scan_end_offsets(
                records.where(F.col("appended_at") < utc.instant(at))
            )
        elif ends is None:
            ends = end_offsets(self.spark, self.topics)
        committed = (
            {}
            if commits is None
            else collect_offsets(get_committed_positions(commits, self.name))
        )
        self.state.commit(notes=_serialise_start_offsets(ends | committed))

    def move(
        self, start_offsets: Offsets, topic: str = ALL_TOPICS, **notes: Any
    ) -> None:
        """Reset the matching topics to ``start_offsets`` and clear their consumed-offset bitmaps."""
        retained_bitmaps = self.state.read(schema=_READ_BITMAP_SCHEMA).where(
            ~matches_topic(topic)
        )
        write = (
            self.state.stage(retained_bitmaps)
            if self.state.parts and topic != ALL_TOPICS
            else None
        )
        notes |= {
            "run": None,
            "moves": self.moves + 1,
            **_serialise_start_offsets(self.starts() | start_offsets),
        }
        self.state.commit(write, self.state.parts, notes)

    def consume(
        self,
        handler: BatchHandler,
        batch_bytes: int = BATCH_BYTES,
        topic: str = ALL_TOPICS,
    ) -> Counter[str]:
        """Pass the matching topics' unread records to ``handler``, committing after each batch."""
        totals = self.resume(handler, batch_bytes)
        source = resolve_stream_source(self.spark, self.topics, "topic_records")
        self.state.commit(notes={"run": {"source": source, "topic": topic}})
        totals.update(self.resume(handler, batch_bytes))
        return totals

    def resume(
        self, handler: BatchHandler, batch_bytes: int = BATCH_BYTES
    ) -> Counter[str]:
        """Complete the pending run, if any, using its original source files."""
        if not (run := self.state.notes.get("run")):
            return Counter()
        start_offsets = self.starts()

        def process_batch(records: DataFrame, batch: Batch) -> Mapping[str, int]:
            write = self.state.stage(_to_offset_bitmaps(records), order_by=_BLOCK_KEY)
            with Scratch(self.spark) as scratch:
                counts = handler(
                    self._unread(ensure_min_partitions(records), write, scratch), batch
                )
            self.state.commit(write, notes=batch.mark())
            return counts

        stream = open_stream(
            self.spark, run["source"], DATASETS["topic_records"], batch_bytes
        )
        stream = stream.where(
            matches_topic(run["topic"]) & may_be_unread(start_offsets)
        )
        if start_offsets:
            stream = (
                with_read_flag(stream, start_offsets)
                .where(~F.col("is_read"))
                .drop("is_read")
            )
        checkpoint = (
            f"{self.folder}/checkpoint-{self.moves}-{_short_hash(run['topic'])}"
        )
        totals = drain(
            stream,
            checkpoint,
            skip_committed_batches(self.state, with_cached_batch(process_batch)),
        )
        self.state.commit(notes={"run": None})
        if len(self.state.parts) > _WRITES_BETWEEN_COMPACTIONS:
            self.state.rewrite(self.state.read().orderBy(*_BLOCK_KEY))
        return totals

    def _unread(
        self, records: DataFrame, bitmap_write: Write, scratch: Scratch
    ) -> DataFrame:
        """Drop consumed records, joining only the bitmaps that overlap this batch (usually none)."""
        if not self.state.parts:
            return records
        batch_bitmaps = self.state.read_staged(bitmap_write)
        min_block = F.lit(batch_bitmaps.agg(F.min("block")).first()[0])
        seen_bitmaps = (
            self.state.read()
            .where(F.col("block") >= min_block)
            .withColumnRenamed("bits", "seen")
        )
        overlaps = scratch.keep(
            seen_bitmaps.join(batch_bitmaps.select(*_BLOCK_KEY, "bits"), _BLOCK_KEY)
            .where(F.col("seen").bitwiseAND(F.col("bits")) != 0)
            .groupBy(_BLOCK_KEY)
            .agg(F.bit_or("seen").alias("seen"))
        )
        block, bit = _block_and_bit()
        keyed = records.withColumn("block", block)
        joined = lookup(keyed, overlaps, _BLOCK_KEY, "record_offset", "left").fillna(
            0, "seen"
        )
        return joined.where(F.col("seen").bitwiseAND(bit) == 0).select(records.columns)


def with_read_flag(records: DataFrame, offsets: Offsets) -> DataFrame:
    """Add ``is_read``, true when a record's offset is below its partition's entry in ``offsets``."""
    positions = F.broadcast(offsets_to_df(records.sparkSession, offsets))
    is_read = F.coalesce(F.col("record_offset") < F.col("next_offset"), F.lit(False))
    joined = records.join(positions, list(PARTITION_KEY), "left")
    return joined.select(*records.columns, is_read.alias("is_read"))


def _block_and_bit() -> tuple[Column, Column]:
    return F.shiftright("record_offset", 6), F.expr(
        "shiftleft(1L, int(record_offset & 63))"
    )


def _to_offset_bitmaps(records: DataFrame) -> DataFrame:
    block, bit = _block_and_bit()
    return records.groupBy(*PARTITION_KEY, block.alias("block")).agg(
        F.bit_or(bit).alias("bits"), (F.max("record_offset") + 1).alias("next_offset")
    )


def _serialise_start_offsets(start_offsets: Offsets) -> dict[str, list]:
    return {
        "starts": [
            (*partition, offset) for partition, offset in sorted(start_offsets.items())
        ]
    }


def _short_hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:12]


def _any_of(conditions: Sequence[Column]) -> Column:
    """OR the conditions as a balanced tree, which stays shallow even for thousands of topics."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    return _any_of(conditions[: len(conditions) // 2]) | _any_of(
        conditions[len(conditions) // 2 :]
    )
