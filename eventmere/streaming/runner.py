"""Run a stream until it is idle, with each batch taking effect exactly once.

Spark replays the last batch after an interruption. Tables record the batch ID in the same commit as
the batch's rows, so handlers can detect batches that were already committed.
"""

from collections import Counter
from collections.abc import Callable, Mapping
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import DataFrame

from eventmere.session import default_settings
from eventmere.sources import files
from eventmere.sources.table import Table

# State is never evicted, so keep it on disk rather than on the executor heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Batch:
    """A micro-batch identifier. The stream ID is checkpointed, so it is stable across restarts."""

    stream_id: str
    number: int

    def mark(self, step: str = "") -> dict[str, int]:
        """Return the commit marker to write with the rows of this batch or one of its steps."""
        return {self._note(step): self.number}

    def is_in(self, table: Table, step: str = "") -> bool:
        """Return whether ``table`` has already committed this batch or the given step of it."""
        return (
            self._note(step) in table.notes
            and table.notes[self._note(step)] >= self.number
        )

    def _note(self, step: str) -> str:
        return f"stream/{self.stream_id}/{step}"


BatchHandler = Callable[[DataFrame, Batch], Mapping[str, int]]


def drain(
    stream: DataFrame,
    checkpoint: str,
    handle: BatchHandler,
    output_mode: str = "append",
) -> Counter[str]:
    """Process all currently available batches with ``handle`` and sum the counts it returns."""
    totals: Counter[str] = Counter()
    stream_id: Future[str] = Future()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals.update(handle(batch_df, Batch(stream_id.result(), batch_id)), batches=1)

    writer = stream.writeStream.foreachBatch(process_batch).outputMode(output_mode)
    with default_settings(
        stream.sparkSession, _ROCKSDB_STATE_SETTINGS if output_mode == "update" else {}
    ):
        query = writer.trigger(availableNow=True).start(checkpointLocation=checkpoint)
    stream_id.set_result(str(query.id))
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return totals


def drain_into(
    table: Table, stream: DataFrame, handle: BatchHandler, output_mode: str = "append"
) -> Counter[str]:
    """Run ``drain`` with the checkpoint stored in the target table's directory."""
    return drain(stream, f"{table.location}/_checkpoint", handle, output_mode)


def require_append_only(source_path: str, target: Table) -> None:
    """Raise if the source table was rewritten since ``target`` first streamed from it.

    A rewrite redelivers existing rows under new file names. Topic and queue consumers deduplicate
    them by offset or ID, but a job that counts every row cannot.
    """
    spark = target.spark
    marker_path = f"{target.location}/_source_rewritten_at"
    source = Table(spark, source_path)
    if not source.exists:
        return
    if not files.exists(spark, marker_path):
        files.create_text_atomically(spark, marker_path, str(source.rewritten_at))
    if files.read_text(spark, marker_path) != str(source.rewritten_at):
        raise ValueError(
            f"{source_path} was rewritten, so it must be streamed into a new target"
        )


def with_cached_batch(handle: BatchHandler) -> BatchHandler:
    """Wrap ``handle`` to cache each batch, so multiple actions read the source only once."""

    def handle_cached(batch_df: DataFrame, batch: Batch) -> Mapping[str, int]:
        try:
            return handle(batch_df.persist(), batch)
        finally:
            batch_df.unpersist()

    return handle_cached


def skip_committed_batches(table: Table, handle: BatchHandler) -> BatchHandler:
    """Wrap ``handle`` to skip batches already committed to ``table``."""
    return lambda batch_df, batch: {} if batch.is_in(table) else handle(batch_df, batch)
