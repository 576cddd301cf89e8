"""Weighted-term SimHash fingerprints (Charikar, 2002) and similarity search over them."""

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from eventmere.llm.batches import map_texts
from eventmere.llm.hamming import (
    PACK_SIZE,
    BlockTables,
    iter_pairs_within_radius,
    join_on_blocks,
)
from eventmere.operators.joins import lookup
from eventmere.sources.scratch import Scratch, materialize

_HASH_BATCH_SIZE = 4096


def fingerprint(text: Column) -> Column:
    """Compute the 64-bit SimHash of a text, or 0 if it is null or has no words.

    Terms are the lowercased words. Each is weighted by its length, capped at 12, times the bit
    length of its count. Length is a proxy for rarity, so fingerprints need no corpus statistics
    and are comparable across corpora.
    """

    def extract_weighted_terms(text: str) -> tuple[np.ndarray, np.ndarray]:
        term_counts = Counter(text.lower().split())
        lengths = np.minimum(np.fromiter(map(len, term_counts), np.int64), 12)
        _, frequency_weights = np.frexp(np.fromiter(term_counts.values(), float))
        hashes = map(xxh64_intdigest, map(str.encode, term_counts))
        return np.fromiter(hashes, np.uint64), lengths * frequency_weights

    return simhash(text, extract_weighted_terms)


def simhash(
    text: Column, featurize: Callable[[str], tuple[np.ndarray, np.ndarray]]
) -> Column:
    """Compute a SimHash as the weighted bitwise majority of the feature hashes. Tied bits are 0."""

    def compute_majority_bits(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        hash_bytes = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
        bit_weights = np.zeros(64)
        for start in range(0, len(hashes), _HASH_BATCH_SIZE):
            chunk = slice(start, start + _HASH_BATCH_SIZE)
            bits = np.unpackbits(hash_bytes[chunk].ravel(), bitorder="little").reshape(
                -1, 64
            )
            bit_weights += np.einsum("i,ij", weights[chunk].astype(np.int32), bits)
        return 2 * bit_weights > weights.sum()

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        bits = [compute_majority_bits(*featurize(text)) for text in texts.to_pylist()]
        return pa.array(np.packbits(bits, bitorder="little").view("<i8"))

    return map_texts(text, compute_fingerprints, "bigint")


def hamming_similarity(a: Column, b: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints (about 0.5 for unrelated texts)."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / 64


def as_hex(value: Column | str) -> Column:
    """Format a fingerprint as an unsigned, 16-digit lowercase hex string."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def find_near_pairs(
    df: DataFrame, radius: int = 3, pack_size: int = PACK_SIZE
) -> DataFrame:
    """Return each ``fingerprint`` pair ``a < b`` within ``radius``, with its Hamming ``distance``.

    Null fingerprints and other columns are ignored. Identical fingerprints are not paired.
    """
    with Scratch(df.sparkSession) as scratch:
        distinct_df, tables = _prepare_distinct_fingerprints(df, radius, scratch)

        def emit_pairs(tiles: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for left, right in iter_pairs_within_radius(tiles, tables):
                yield pa.record_batch([left.field(0), right.field(0)], ["a", "b"])

        tiles_df = join_on_blocks(distinct_df, tables, scratch, pack_size)
        return materialize(
            tiles_df.mapInArrow(emit_pairs, "a bigint, b bigint").select(
                F.least("a", "b").alias("a"),
                F.greatest("a", "b").alias("b"),
                F.bit_count(F.col("a").bitwiseXOR(F.col("b"))).alias("distance"),
            )
        )


def count_neighbours(
    df: DataFrame, radius: int = 3, pack_size: int = PACK_SIZE
) -> DataFrame:
    """Add ``n_near``, the number of other rows with a ``fingerprint`` within ``radius``.

    Identical fingerprints and duplicate rows are counted; a null fingerprint has no neighbours.
    An existing ``n_near`` is replaced and other columns are preserved. ``df`` is read twice, so
    pass a materialized DataFrame.
    """
    with Scratch(df.sparkSession) as scratch:
        distinct_df, tables = _prepare_distinct_fingerprints(df, radius, scratch)

        def emit_partial_counts(
            tiles: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for pair in iter_pairs_within_radius(tiles, tables):
                src = pa.concat_arrays(pair)
                dst = pa.concat_arrays(pair[::-1])
                values, index = np.unique(
                    src.field("fingerprint").to_numpy(), return_inverse=True
                )
                counts = np.bincount(index, dst.field("copies").to_numpy()).astype(
                    np.int64
                )
                yield pa.record_batch({"fingerprint": values, "near": counts})

        counts_df = materialize(
            join_on_blocks(distinct_df, tables, scratch, pack_size)
            .mapInArrow(emit_partial_counts, "fingerprint bigint, near bigint")
            .union(
                distinct_df.where(F.col("copies") > 1).select(
                    "fingerprint", F.col("copies") - 1
                )
            )
            .groupBy("fingerprint")
            .agg(F.sum("near").alias("near"))
        )
    keyed_df = df.drop("n_near").select(F.struct("*").alias("row"), "fingerprint")
    joined_df = lookup(keyed_df, counts_df, ["fingerprint"], spread_by=None, how="left")
    return joined_df.select("row.*", F.coalesce("near", F.lit(0)).alias("n_near"))


def _prepare_distinct_fingerprints(
    df: DataFrame, radius: int, scratch: Scratch
) -> tuple[DataFrame, BlockTables]:
    non_null_df = df.select("fingerprint").dropna()
    distinct_df = scratch.keep(
        non_null_df.groupBy("fingerprint").agg(F.count("*").alias("copies"))
    )
    return distinct_df, BlockTables.sized_for(radius, distinct_df.count())
