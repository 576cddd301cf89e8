"""Store token IDs as Parquet list columns, laid out for predicate pushdown and column pruning.

``<location>/tokens`` holds one file per shard: a range of documents sorted by ``doc_id``, with
configurable row group and page sizes. Sorted IDs and offsets make the row-group statistics and
page indexes selective. ``<location>/shards`` records each shard's offset in the token stream. It
is written last, so a store without it is incomplete.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmere.llm.batches import limit_arrow_batch_size, split_text_batches
from eventmere.llm.corpus import text_or_empty
from eventmere.llm.tokenizing import Vocabulary, get_encoder
from eventmere.sources import files

_TOKENS_SCHEMA = "doc_id bigint, shard int, shard_start bigint, shard_stop bigint, token_ids array<int>"
_SHARDS_SCHEMA = "shard int, base bigint, n_tokens bigint, n_documents bigint"


@dataclass(frozen=True)
class StorageLayout:
    """Parquet encoding, compression, row group and page settings.

    ``dictionary`` encoding suits the token IDs of natural-language text. ``delta`` encoding needs
    no dictionary page, so each data page can be read on its own.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 32 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 512
    compression: str = "zstd"

    def options(self) -> dict[str, str]:
        """Return Spark's Parquet writer options. Columns without a dictionary are delta-encoded."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"The encoding must be dictionary or delta, not {self.encoding}"
            )
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#token_ids.list.element": str(
                self.encoding == "dictionary"
            ),
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_rows),
            "parquet.page.size.row.check.min": "1",
            "parquet.page.size.row.check.max": "64",
        }


def write_tokens(
    documents: DataFrame,
    location: str,
    vocabulary: Vocabulary,
    layout: StorageLayout = StorageLayout(),
) -> None:
    """Tokenize each ``text`` in full, append the end token, and write to a new ``location``.

    A null or empty text produces only the end token. Rows are not deduplicated. They are sorted by
    ``doc_id``, nulls first, with the text hash as a tiebreaker. Other columns are ignored. Empty
    input produces an empty store. There is at most one shard per shuffle partition.
    """
    spark = documents.sparkSession
    options = layout.options()
    vocab_broadcast = vocabulary.share(spark)
    end_id = vocabulary.end_id
    slice_bytes = vocabulary.slice_bytes
    limit_arrow_batch_size(spark)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        for batch in split_text_batches(batches, slice_bytes):
            encoded = get_encoder(vocab_broadcast).encode(batch["text"])
            raw_offsets = encoded.offsets.to_numpy()
            terminated_ids = np.insert(
                encoded.values.to_numpy(), raw_offsets[1:], end_id
            )
            offsets = raw_offsets + np.arange(len(raw_offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(len(batch), shard, np.int32),
                    "shard_start": tokens_written + offsets[:-1],
                    "shard_stop": tokens_written + offsets[1:],
                    "token_ids": pa.ListArray.from_arrays(offsets, terminated_ids),
                }
            )
            tokens_written += len(terminated_ids)

    # Sort before tokenizing, since the texts are smaller than their token IDs.
    (
        documents.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
        .withColumn("tie", F.xxhash64("text"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .mapInArrow(encode_shard, _TOKENS_SCHEMA)
        .write.options(**options)
        .parquet(f"{location}/tokens")
    )
    shard_sizes = (
        _stored(spark, location)
        .groupBy("shard")
        .agg(F.max("shard_stop").alias("n_tokens"), F.count("*").alias("n_documents"))
    )
    base = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shard_sizes.withColumn("base", base).write.parquet(f"{location}/shards")


def read_tokens(spark: SparkSession, location: str) -> DataFrame:
    """Read each document's ``doc_id``, stream offset ``start``, ``n_tokens`` and ``token_ids``.

    Filters on ``doc_id`` are pushed down to skip row groups and pages. Token IDs are read only if
    ``token_ids`` is selected.
    """
    return _join_shard_offsets(_read_shards(spark, location), _stored(spark, location))


def read_token_range(
    spark: SparkSession, location: str, start: int, stop: int
) -> DataFrame:
    """Return the rows of ``read_tokens`` clipped to the token stream range ``[start, stop)``."""
    shards = _read_shards(spark, location)
    base = F.col("base")
    overlapping = shards.where(
        (base < stop) & (base + F.col("n_tokens") > start) & F.lit(start < stop)
    )
    shard_info = F.struct("shard", "base")
    first, last = overlapping.agg(F.min(shard_info), F.max(shard_info)).first()
    if first is None:
        return read_tokens(spark, location).limit(0)
    shard = F.col("shard")
    tokens = _stored(spark, location).where(
        shard.between(first.shard, last.shard)
        & ((shard > first.shard) | (F.col("shard_stop") > start - first.base))
        & ((shard < last.shard) | (F.col("shard_start") < stop - last.base))
    )
    clipped_start = F.greatest("start", F.lit(start))
    length = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop)) - clipped_start
    ids = F.slice(
        "token_ids",
        (clipped_start - F.col("start") + 1).cast("int"),
        length.cast("int"),
    )
    return _join_shard_offsets(shards, tokens).select(
        "doc_id",
        clipped_start.alias("start"),
        length.alias("n_tokens"),
        ids.alias("token_ids"),
    )


def _stored(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).parquet(f"{location}/tokens")


def _read_shards(spark: SparkSession, location: str) -> DataFrame:
    files.require_exists(spark, f"{location}/shards/*.parquet", "finished token store")
    return spark.read.schema(_SHARDS_SCHEMA).parquet(f"{location}/shards")


def _join_shard_offsets(shards: DataFrame, tokens: DataFrame) -> DataFrame:
    """Convert shard-relative offsets to token stream offsets.

    ``shards`` is safe to broadcast: it has one small row per shuffle partition of the write job.
    """
    return tokens.join(F.broadcast(shards.select("shard", "base")), "shard").select(
        "doc_id",
        (F.col("base") + F.col("shard_start")).alias("start"),
        (F.col("shard_stop") - F.col("shard_start")).alias("n_tokens"),
        "token_ids",
    )
