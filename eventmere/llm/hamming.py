"""Find all pairs of 64-bit fingerprints within a Hamming radius (Manku, Jain and Das Sarma, 2007).

Fingerprints are split into more blocks than the radius, and a matching pair differs in at most
``radius`` of them. Each combination of ``blocks - radius`` blocks defines a table that uses those
blocks as its prefix. Candidates are joined on that prefix, and their distance is then verified.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmere.llm.batches import chunk_by_size, sizes_to_offsets
from eventmere.operators.joins import lookup
from eventmere.sources.scratch import Scratch

PACK_SIZE = 512

_MAX_TABLES = 128
_PAIR_BATCH_SIZE = 2**18


@dataclass(frozen=True)
class BlockTables:
    """Permutation tables for a Hamming radius. Any ``blocks > radius`` finds the same pairs."""

    radius: int
    blocks: int

    @classmethod
    def sized_for(cls, radius: int, num_fingerprints: int) -> "BlockTables":
        """Choose the fewest tables that give about one random fingerprint per bucket."""
        if not 0 <= radius < 64:
            raise ValueError("The radius must be from 0 to 63 bits")
        blocks = radius + 1
        while 2 ** (64 - 64 * radius / blocks) < num_fingerprints and blocks < 64:
            if comb(blocks + 1, radius) > _MAX_TABLES:
                break
            blocks += 1
        return cls(radius, blocks)

    def leading_blocks(self) -> list[tuple[tuple[int, int], ...]]:
        """Return each table's prefix blocks as (lowest bit, width) tuples."""
        boundaries = [64 * index // self.blocks for index in range(self.blocks + 1)]
        blocks = [(low, high - low) for low, high in pairwise(boundaries)]
        return list(combinations(blocks, self.blocks - self.radius))

    def first_table(self, xor_bits: np.ndarray) -> np.ndarray:
        """Return the index of the first table in which each pair collides, given its XOR."""
        table_ids = np.zeros(len(xor_bits), np.int32)
        for table_id, blocks in reversed(list(enumerate(self.leading_blocks()))):
            mask = sum((2**width - 1) << low for low, width in blocks)
            table_ids[xor_bits & np.uint64(mask) == 0] = table_id
        return table_ids


def join_on_blocks(
    distinct_df: DataFrame,
    tables: BlockTables,
    scratch: Scratch,
    pack_size: int = PACK_SIZE,
) -> DataFrame:
    """Self-join rows with distinct ``fingerprint`` values on each table's prefix.

    Candidates are returned as tiles (``left`` and ``right`` arrays) for
    ``iter_pairs_within_radius`` to expand. Skewed buckets are salted into packs of about
    ``pack_size`` rows, with one tile per pair of packs, so no task processes the whole bucket and
    no pair is missed.
    """
    prefixes = F.posexplode(F.array(*map(_leading_bits, tables.leading_blocks())))
    entries_df = distinct_df.select(
        F.struct("*").alias("row"), prefixes.alias("table", "bits")
    )
    bucket_keys = ["table", "bits"]
    num_packs = F.col("packs")
    pack_id = F.col("pack")
    pack_counts_df = entries_df.groupBy(bucket_keys).agg(
        F.ceil(F.count("*") / pack_size).alias("packs")
    )
    packs_df = (
        lookup(
            entries_df,
            scratch.keep(pack_counts_df.where(num_packs > 1)),
            bucket_keys,
            "row",
            how="left",
        )
        .fillna(1, "packs")
        .groupBy(
            *bucket_keys,
            "packs",
            F.pmod(F.xxhash64("row.fingerprint"), num_packs).alias("pack")
        )
        .agg(F.collect_list("row").alias("rows"))
        .where((num_packs > 1) | (F.size("rows") > 1))
    )
    packs_df = scratch.keep(packs_df)
    right_id = F.explode(F.sequence(pack_id, num_packs - 1))
    left_id = F.explode(F.sequence(F.lit(0), pack_id))
    left_df = packs_df.select(
        *bucket_keys,
        pack_id.alias("i"),
        right_id.alias("j"),
        packs_df.rows.alias("left")
    )
    right_df = packs_df.select(
        *bucket_keys,
        left_id.alias("i"),
        pack_id.alias("j"),
        packs_df.rows.alias("right")
    )
    tiles_df = left_df.join(right_df.hint("merge"), [*bucket_keys, "i", "j"])
    return tiles_df.select(
        "table", (F.col("i") == F.col("j")).alias("mirrored"), "left", "right"
    )


def iter_pairs_within_radius(
    tiles: Iterator[pa.RecordBatch], tables: BlockTables
) -> Iterator[tuple[pa.StructArray, pa.StructArray]]:
    """Yield batches of row pairs within the radius, each pair exactly once across all tiles."""
    for batch in tiles:
        left, right = batch["left"].flatten(), batch["right"].flatten()
        a, b = (
            side.field("fingerprint").to_numpy().view(np.uint64)
            for side in (left, right)
        )
        left_sizes, right_sizes = (
            batch[side].value_lengths().to_numpy() for side in ("left", "right")
        )
        left_offsets = sizes_to_offsets(left_sizes)
        right_offsets = sizes_to_offsets(right_sizes)
        tile_ids = np.repeat(np.arange(len(batch)), left_sizes)
        table_ids, is_diagonal = (
            batch[name].to_numpy(False)[tile_ids] for name in ("table", "mirrored")
        )
        for chunk in chunk_by_size(
            left_sizes.astype(np.int64) * right_sizes, _PAIR_BATCH_SIZE
        ):
            left_rows = np.arange(left_offsets[chunk.start], left_offsets[chunk.stop])
            pair_counts = right_sizes[tile_ids[left_rows]]
            i = np.repeat(left_rows, pair_counts)
            j = np.repeat(
                right_offsets[tile_ids[left_rows]] - sizes_to_offsets(pair_counts)[:-1],
                pair_counts,
            )
            j += np.arange(len(j))
            within_radius = np.bitwise_count(a[i] ^ b[j]) <= tables.radius
            i, j = i[within_radius], j[within_radius]
            dedup_mask = (tables.first_table(a[i] ^ b[j]) == table_ids[i]) & (
                ~is_diagonal[i] | (a[i] < b[j])
            )
            yield left.take(i[dedup_mask]), right.take(j[dedup_mask])


def _leading_bits(blocks: tuple[tuple[int, int], ...]) -> Column:
    bits = F.lit(0).cast("bigint")
    for low, width in blocks:
        block = F.shiftrightunsigned(
            F.shiftleft("fingerprint", 64 - low - width), 64 - width
        )
        bits = F.shiftleft(bits, width).bitwiseOR(block)
    return bits
