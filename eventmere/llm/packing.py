"""Batch sequences of similar length using optimal length buckets and a per-batch token budget."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from eventmere.llm.batches import (
    limit_arrow_batch_size,
    chunk_by_size,
    sizes_to_offsets,
    split_text_batches,
)
from eventmere.llm.corpus import text_or_empty
from eventmere.llm.tokenizing import Vocabulary, get_encoder
from eventmere.operators.joins import join_null_safe
from eventmere.operators.skew import MAX_SLICES, split_at_boundaries
from eventmere.operators.timeline import Timeline, count_before
from eventmere.sources.scratch import materialize

MAX_LENGTH = 4096
BUCKETS = 16
BATCH_TOKENS = 65_536

_SEQUENCE_SCHEMA = "token_start bigint, n_tokens bigint"
_BATCH_ASSIGNMENT_SCHEMA = (
    "bucket int, padded_length bigint, batch_id bigint, slot bigint"
)
_SORT_COLUMNS = ("draw", "row")
_PADDING_CHUNK_SIZE = 2**20


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
    seed: int = 0,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize each ``text`` in full, assign its sequences to batches, and pad them.

    Returns the output of ``pack_lengths`` plus the padded ``input_ids``. The rows of a batch are
    contiguous in one partition and sorted by slot. A null or empty text produces a sequence
    containing only the end token.
    """
    _validate_limits(max_length, buckets, batch_tokens)
    limit_arrow_batch_size(documents.sparkSession)
    vocab_broadcast = vocabulary.share(documents.sparkSession)
    # Keep token IDs as binary until padding, so Spark copies them in bulk instead of per element.
    id_type = vocabulary.id_type()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, vocabulary.slice_bytes):
            encoded = get_encoder(vocab_broadcast).encode(batch["text"])
            doc_lengths = np.diff(encoded.offsets.to_numpy()) + 1
            flat_ids = encoded.flatten().to_numpy().astype(id_type)
            ids = np.insert(flat_ids, np.cumsum(doc_lengths - 1), vocabulary.end_id)
            n_sequences = -(-doc_lengths // max_length)
            doc_idx = np.repeat(np.arange(len(batch)), n_sequences)
            starts = (
                np.arange(len(doc_idx)) - sizes_to_offsets(n_sequences)[doc_idx]
            ) * max_length
            sizes = np.minimum(doc_lengths[doc_idx] - starts, max_length)
            buffers = [
                None,
                pa.py_buffer(sizes_to_offsets(sizes) * id_type.itemsize),
                pa.py_buffer(ids),
            ]
            binary_ids = pa.Array.from_buffers(
                pa.large_binary(), len(sizes), buffers
            ).cast(pa.binary())
            columns = [batch["doc_id"].take(doc_idx), starts, sizes, binary_ids]
            yield pa.record_batch(columns, ["doc_id", "token_start", "n_tokens", "ids"])

    def pad(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["padded_length"].to_numpy()
            for chunk in chunk_by_size(lengths, _PADDING_CHUNK_SIZE):
                input_ids = _pad_token_ids(
                    batch["ids"][chunk], id_type, lengths[chunk], pad_id
                )
                yield batch[chunk].drop_columns("ids").append_column(
                    "input_ids", input_ids
                )

    texts = documents.select("doc_id", text_or_empty().alias("text"))
    sequence_ddl = (
        f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {_SEQUENCE_SCHEMA}"
    )
    sequences = _with_row_ids(texts.mapInArrow(encode, f"{sequence_ddl}, ids binary"))
    plan = _Buckets.of(sequences, max_length, buckets, batch_tokens)
    ranked = _rank_and_partition_by_batch(plan.assign(sequences, seed), plan)
    schema = StructType.fromDDL(f"{sequence_ddl}, {_BATCH_ASSIGNMENT_SCHEMA}")
    input_ids_type = ArrayType(IntegerType(), False)
    return plan.place(ranked, "ids").mapInArrow(
        pad, schema.add("input_ids", input_ids_type)
    )


def pack_lengths(
    lengths: DataFrame,
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
    seed: int = 0,
) -> DataFrame:
    """Assign documents, given as ``doc_id`` and ``n_tokens``, to batches with minimal padding.

    Documents longer than ``max_length`` are split into several sequences without truncation.
    Returns one row per sequence: ``doc_id``, its ``token_start`` in the document, ``n_tokens``,
    ``bucket``, the bucket's ``padded_length``, ``batch_id`` and its ``slot`` in the batch. A batch
    holds at most ``batch_tokens`` tokens including padding, and only the last batch of a bucket
    can be partial. The order within each bucket is randomized using ``seed``.

    A null or negative length is treated as 0 and still takes a slot. Duplicate rows and rows with
    null IDs each take a slot. Other columns are ignored. Empty input produces empty output.
    """
    _validate_limits(max_length, buckets, batch_tokens)
    doc_length = F.greatest(F.col("n_tokens").cast("bigint"), F.lit(0))
    start = F.col("token_start")
    starts = F.sequence(
        F.lit(0), F.greatest(doc_length - 1, F.lit(0)), F.lit(max_length)
    )
    chunks = lengths.select(
        "doc_id", "n_tokens", F.explode(starts).alias("token_start")
    ).select(
        "doc_id",
        start,
        F.least(doc_length - start, F.lit(max_length)).alias("n_tokens"),
    )
    sequences = _with_row_ids(chunks)
    plan = _Buckets.of(sequences, max_length, buckets, batch_tokens)
    return plan.place(_rank_within_buckets(plan.assign(sequences, seed)))


def _validate_limits(max_length: int, buckets: int, batch_tokens: int) -> None:
    if not 1 <= max_length <= batch_tokens or buckets < 1:
        raise ValueError(
            "Packing needs a bucket, and a max_length from 1 up to batch_tokens"
        )


def _with_row_ids(df: DataFrame) -> DataFrame:
    # A unique row ID lets large groups of duplicate rows be split across slices. Materialize it
    # so that task retries can't change it.
    return materialize(df.withColumn("row", F.monotonically_increasing_id()))


@dataclass(frozen=True)
class _Buckets:
    """The padded length, batch size and first batch ID of each bucket.

    ``first_batch`` has one extra trailing element: the total number of batches.
    """

    padded: list[int]
    slots: list[int]
    first_batch: list[int]

    @classmethod
    def of(
        cls, sequences: DataFrame, max_length: int, buckets: int, batch_tokens: int
    ) -> "_Buckets":
        # Safe to collect: the histogram covers every sequence but has at most max_length rows.
        histogram = (
            sequences.groupBy(F.greatest("n_tokens", F.lit(1))).count().collect()
        )
        lengths, counts = np.array(sorted(histogram) or [(max_length, 0)], np.int64).T
        boundaries = find_optimal_boundaries(lengths, counts, buckets)
        bucket_sizes = np.diff(
            sizes_to_offsets(counts)[
                np.searchsorted(lengths, [0, *boundaries], "right")
            ]
        )
        slots = [batch_tokens // length for length in boundaries]
        first_batch = [
            0,
            *accumulate(-(-int(n) // size) for n, size in zip(bucket_sizes, slots)),
        ]
        return cls(boundaries, slots, first_batch)

    def assign(self, sequences: DataFrame, seed: int) -> DataFrame:
        """Add each sequence's ``bucket`` and ``draw``, its pseudorandom sort key in that bucket."""
        shorter_lengths = F.filter(
            F.lit(self.padded), lambda length: length < F.col("n_tokens")
        )
        sort_key = F.xxhash64("doc_id", "token_start", "n_tokens", F.lit(seed))
        return sequences.withColumns(
            {"bucket": F.size(shorter_lengths), "draw": sort_key}
        )

    def place(self, ranked: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Derive each sequence's batch ID and slot from its ``rank`` within the bucket."""
        batch_offset = F.call_function(
            "div", F.col("rank"), _lookup_by_bucket(self.slots)
        )
        return ranked.select(
            "doc_id",
            "token_start",
            "n_tokens",
            "bucket",
            _lookup_by_bucket(self.padded).alias("padded_length"),
            (_lookup_by_bucket(self.first_batch) + batch_offset).alias("batch_id"),
            (F.col("rank") % _lookup_by_bucket(self.slots)).alias("slot"),
            *passthrough_columns,
        )


def _lookup_by_bucket(values: list[int]) -> Column:
    return F.get(F.lit(values), F.col("bucket")).cast("bigint")


def _rank_within_buckets(bucketed: DataFrame) -> DataFrame:
    return (
        Timeline.of(bucketed, ["bucket"], _SORT_COLUMNS)
        .annotate(rank=count_before())
        .rows
    )


def _rank_and_partition_by_batch(bucketed: DataFrame, plan: _Buckets) -> DataFrame:
    """Rank rows like ``_rank_within_buckets``, and co-locate and sort the rows of each batch.

    Token IDs are shuffled only once: rows are first ranked without them to find where each run of
    whole batches starts. Run size scales with the corpus, which bounds the number of boundaries
    to broadcast.
    """
    rows_per_run = _lookup_by_bucket(plan.slots) * (
        plan.first_batch[-1] // MAX_SLICES + 1
    )
    run_starts = _rank_within_buckets(bucketed.select("bucket", *_SORT_COLUMNS)).where(
        F.col("rank") % rows_per_run == 0
    )
    sliced = split_at_boundaries(run_starts, ["bucket"], _SORT_COLUMNS).with_slice(
        bucketed, "run", _SORT_COLUMNS
    )
    rank_in_run = (
        F.row_number().over(Window.partitionBy("bucket", "run").orderBy(*_SORT_COLUMNS))
        - 1
    )
    # Slice 1 ends before a bucket's first row, so its first run is slice 2.
    return sliced.withColumn("rank", (F.col("run") - 2) * rows_per_run + rank_in_run)


def _pad_token_ids(
    binary_ids: pa.Array, id_type: np.dtype, lengths: np.ndarray, pad_id: int
) -> pa.ListArray:
    """Deserialize each sequence's token IDs and right-pad them to the corresponding length."""
    offsets = sizes_to_offsets(lengths)
    padded_ids = np.full(offsets[-1], pad_id, np.int32)
    for start, buffer in zip(offsets.tolist(), binary_ids.to_pylist()):
        ids = np.frombuffer(buffer, id_type)
        padded_ids[start : start + len(ids)] = ids
    return pa.ListArray.from_arrays(offsets, padded_ids)


def find_optimal_boundaries(
    lengths: np.ndarray, counts: np.ndarray, buckets: int
) -> list[int]:
    """Return at most ``buckets`` padded lengths that minimize padding for a length histogram.

    ``lengths`` must be in ascending order. Uses dynamic programming: ``cost[j]`` is the minimum
    padded size of the ``j`` shortest lengths with the buckets used so far, and each iteration tries
    every start index for one more bucket. Ties go to the earliest split point.
    """
    cum_counts = sizes_to_offsets(counts).astype(float)
    cost = np.concatenate(([0], cum_counts[1:] * lengths))
    backpointers = [np.zeros(len(cost), int)]
    for _ in range(1, min(buckets, len(lengths))):
        prev_cost = cost.copy()
        best_start = np.zeros(len(cost), int)
        for stop, length in enumerate(lengths, 1):
            candidate_costs = (
                prev_cost[:stop] + (cum_counts[stop] - cum_counts[:stop]) * length
            )
            best_start[stop] = candidate_costs.argmin()
            cost[stop] = candidate_costs[best_start[stop]]
        backpointers.append(best_start)
    boundaries, stop = [], len(lengths)
    while stop:
        boundaries.append(int(lengths[stop - 1]))
        stop = backpointers.pop()[stop]
    return boundaries[::-1]


def collate_batches(packed: DataFrame, tokens: DataFrame, pad_id: int = 0) -> DataFrame:
    """Join the output of ``pack_lengths`` with ``token_ids`` and collate it into padded batches.

    ``tokens`` must have one row per ``doc_id``. Returns one row per batch, bounded in size by the
    token budget: ``batch_id`` and the slot-ordered ``doc_ids``, unpadded ``lengths`` and padded
    ``input_ids``. Both inputs can be derived from a token store.
    """
    n_tokens = F.col("n_tokens").cast("int")
    ids = F.slice("token_ids", F.col("token_start").cast("int") + 1, n_tokens)
    padding = F.array_repeat(
        F.lit(pad_id), F.col("padded_length").cast("int") - n_tokens
    )
    row = F.struct("slot", "doc_id", "n_tokens", F.concat(ids, padding).alias("ids"))
    return (
        join_null_safe(packed, tokens.select("doc_id", "token_ids"), ["doc_id"])
        .groupBy("batch_id")
        .agg(F.sort_array(F.collect_list(row)).alias("rows"))
        .select("batch_id", "rows.doc_id", "rows.n_tokens", "rows.ids")
        .toDF("batch_id", "doc_ids", "lengths", "input_ids")
    )


def build_padding_report(packed: DataFrame) -> DataFrame:
    """Count sequences, batches, tokens and padding per bucket in the output of ``pack_lengths``."""
    return packed.groupBy("bucket", "padded_length").agg(
        F.count("*").alias("sequences"),
        (F.max("batch_id") - F.min("batch_id") + 1).alias("batches"),
        F.sum("n_tokens").alias("tokens"),
        F.sum(F.col("padded_length") - F.col("n_tokens")).alias("padding"),
    )
