"""Dead-letter storage, with a durable record of the messages removed from their queue.

Queue files are append-only, so a message is pending if it was sent and is not yet settled. It is
settled once it has been processed or dead-lettered by a worker. An expired dead letter stays
settled, while a redrive makes the message pending again.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmere.schemas import DATASETS
from eventmere.sources.table import Table

EXPIRED = "expired"

_REMOVAL_SCHEMA = (
    "message_id string, sent_at timestamp, is_moved boolean, reason string"
)


class DeadLetterStore(Table):
    """A dead-letter table. ``is_moved`` marks messages moved by a worker rather than imported.

    Each removal is recorded in the quarantine, in the same commit that removes the message.
    """

    def letters(self) -> DataFrame:
        """Return the current dead letters, deduplicated by ``message_id``."""
        stored_df = self._stored()
        preferred_record = F.max_by(F.struct(*stored_df.columns), "is_moved").alias(
            "letter"
        )
        return stored_df.groupBy("message_id").agg(preferred_record).select("letter.*")

    def departures(self) -> DataFrame:
        """Return the removed dead letters, each with its removal ``reason``."""
        return self.read_quarantine(schema=_REMOVAL_SCHEMA)

    def settled(self) -> DataFrame:
        """Return the ``message_id`` and ``sent_at`` of messages that must not be redelivered."""
        expired_df = self.departures().where(F.col("reason") == EXPIRED)
        combined_df = self._stored().unionByName(expired_df, allowMissingColumns=True)
        return combined_df.where("is_moved").select("message_id", "sent_at")

    def keep(self, dead_letters: DataFrame) -> int:
        """Retain only the dead letters with a null removal ``reason`` and return their count."""
        columns = dead_letters.drop("reason").columns
        removal_columns = ["message_id", "sent_at", "is_moved"]
        return self.rewrite(
            dead_letters, columns=columns, quarantine=removal_columns
        ).accepted

    def _stored(self) -> DataFrame:
        stored_df = self.read(schema=DATASETS["dead_letters"])
        is_moved = (
            F.col("is_moved") if "is_moved" in stored_df.columns else F.lit(False)
        )
        return stored_df.withColumn("is_moved", F.coalesce(is_moved, F.lit(False)))
