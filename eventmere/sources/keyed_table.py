"""A table with one current row per key and an upsert cost proportional to the change size."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmere.sources.table import Part, Table, Write

TOMBSTONE_COLUMN = "is_withdrawn"
MAX_WRITES_BEFORE_COMPACTION = 64


class KeyedTable(Table):
    """A merge-on-read table: changes are appended, and reads return the latest row for each key.

    The table is compacted when changed rows outnumber base rows, or when it reaches
    ``MAX_WRITES_BEFORE_COMPACTION`` writes. This bounds both write and read amplification.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: Sequence[str],
        order_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, location)
        self.key = list(key)
        self._order_by = order_by

    def read(
        self, parts: Iterable[Part] | None = None, schema: str | None = None
    ) -> DataFrame:
        """Return the current row for each key."""
        return self.newest(
            self.read_with_origin(
                parts, schema and f"{schema}, {TOMBSTONE_COLUMN} boolean"
            )
        )

    def newest(self, df: DataFrame) -> DataFrame:
        """Deduplicate to the latest row for each key and drop tombstones.

        ``df`` is the output of ``read_with_origin``, which the caller may filter first.
        """
        columns = [
            name for name in df.columns if name not in ("_origin", TOMBSTONE_COLUMN)
        ]
        if len(self.parts) > 1:
            values = F.struct(
                *(name for name in columns if name not in self.key), TOMBSTONE_COLUMN
            )
            latest = F.max_by(values, "_origin.write_id").alias("newest")
            df = df.groupBy(self.key).agg(latest).select(*self.key, "newest.*")
        return df.where(~F.col(TOMBSTONE_COLUMN)).select(columns)

    def upsert(
        self, changes_df: DataFrame, notes: Mapping[str, Any] | None = None
    ) -> Write:
        """Insert or replace one row per key. A row flagged ``is_withdrawn`` deletes its key."""
        base_rows = self.notes.get("base_rows", 0)
        changed_rows = self.notes.get("changed_rows", 0)
        if changed_rows > base_rows or len(self.parts) >= MAX_WRITES_BEFORE_COMPACTION:
            self.compact()
        write = self.stage(_with_tombstone_flag(changes_df), order_by=self._order_by)
        counter = "changed_rows" if self.parts else "base_rows"
        row_counts = {counter: self.notes.get(counter, 0) + write.accepted}
        self.commit(write, notes={"key": self.key, **row_counts, **(notes or {})})
        return write

    def compact(self) -> None:
        """Rewrite the table with only its current rows."""
        write = self.stage(_with_tombstone_flag(self.read()), order_by=self._order_by)
        self.commit(write, self.parts, {"base_rows": write.accepted, "changed_rows": 0})


def _with_tombstone_flag(df: DataFrame) -> DataFrame:
    return (
        df
        if TOMBSTONE_COLUMN in df.columns
        else df.withColumn(TOMBSTONE_COLUMN, F.lit(False))
    )
