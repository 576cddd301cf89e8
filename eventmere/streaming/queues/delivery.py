"""Deduplicate at-least-once deliveries to get exactly-once semantics."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_messages(
    messages: DataFrame, prior_outputs: Iterable[DataFrame]
) -> DataFrame:
    """One row for each message of a batch whose id is in none of the ``earlier`` outputs.

    A job's own outputs are its memory, so there is no second store to keep in step. Copies share
    their ``sent_at``, and the batch's range of it lets Parquet skip the rest of the history.
    """
    deduplicated = messages.dropDuplicates(["message_id"])
    prior_keys = [df.select("message_id", "sent_at") for df in prior_outputs]
    if not prior_keys:
        return deduplicated
    micros = F.unix_micros("sent_at")
    bounds = [
        F.timestamp_micros(F.lit(ts))
        for ts in messages.agg(F.min(micros), F.max(micros)).first()
    ]
    seen = reduce(DataFrame.union, prior_keys).where(F.col("sent_at").between(*bounds))
    return deduplicated.join(seen, "message_id", "left_anti")
