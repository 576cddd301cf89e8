"""Detect skewed keys and compute the range boundaries that split them across tasks.

The fixed-size sample only affects how work is partitioned. Operators that use it process every
row and return the same result regardless of the sample.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmere.session import parallelism

SLICES_PER_TASK = 8
SAMPLES_PER_SLICE = 16
MAX_SLICES = 32_768


@dataclass(frozen=True)
class SkewedKeys:
    """The skewed keys of a dataset, each with sorted boundaries that split it into even slices.

    There are at most about ``MAX_SLICES`` boundaries in total, regardless of data size, so the
    table is safe to broadcast. Keys are matched by hash; a collision only slices a non-skewed key.
    """

    keys: tuple[str, ...]
    table: DataFrame
    most_cuts: int

    def with_slice_count(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the slice count for each row's key, which is 1 for non-skewed keys."""
        counted_df = self._attach(df, output_col, F.size("cuts") + 1)
        return counted_df.withColumn(output_col, F.coalesce(output_col, F.lit(1)))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with skewed keys and rows with non-skewed keys."""
        counted_df = self.with_slice_count(df, "_slices")
        is_skewed = F.col("_slices") > 1
        return counted_df.where(is_skewed).drop("_slices"), counted_df.where(
            ~is_skewed
        ).drop("_slices")

    def with_slice(
        self, df: DataFrame, output_col: str, order_by: Sequence[str]
    ) -> DataFrame:
        """Add each row's slice ID: 0 for non-skewed keys, else from 1 in ``order_by`` order."""
        boundaries = F.col("_cuts")
        slice_id = F.col(output_col)
        df = self._attach(df, "_cuts", F.col("cuts"))
        df = df.withColumns(
            {output_col: boundaries.isNotNull().cast("int"), "_at": F.struct(*order_by)}
        )
        # Binary search over the boundaries, unrolled so that it stays in whole-stage codegen.
        for bit in reversed(range(self.most_cuts.bit_length())):
            reached_boundary = F.get(boundaries, slice_id + (2**bit - 2)) <= F.col(
                "_at"
            )
            df = df.withColumn(
                output_col, slice_id + F.when(reached_boundary, 2**bit).otherwise(0)
            )
        return df.drop("_cuts", "_at")

    def _attach(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        if not self.keys:
            return df.withColumn(output_col, self.table.select(value).scalar())
        lookup_df = self.table.select("_key_hash", value.alias(output_col))
        hashed_df = df.withColumn("_key_hash", _key_hash(self.keys))
        return hashed_df.join(F.broadcast(lookup_df), "_key_hash", "left").drop(
            "_key_hash"
        )


def find_skewed_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    num_slices: int | None = None,
) -> SkewedKeys | None:
    """Sample ``df`` for keys larger than one slice, returning ``None`` if there are none.

    ``num_slices`` is the target slice count for the whole dataset and defaults to a few per task.
    """
    spark = df.sparkSession
    row_count = df.count()
    num_slices = min(MAX_SLICES, num_slices or SLICES_PER_TASK * parallelism(spark))
    fraction = min(1.0, num_slices * SAMPLES_PER_SLICE / max(row_count, 1))
    sort_key = F.struct(*order_by) if order_by else F.lit(0)
    every_nth_sample = F.filter(
        "sampled", lambda _, index: (index + 1) % SAMPLES_PER_SLICE == 0
    )
    boundaries_df = (
        df.select(_key_hash(keys).alias("_key_hash"), sort_key.alias("position"))
        .sample(fraction, seed=0)
        .groupBy("_key_hash")
        .agg(F.sort_array(F.collect_list("position")).alias("sampled"))
        .where(F.size("sampled") >= SAMPLES_PER_SLICE)
        .select("_key_hash", every_nth_sample.alias("cuts"))
    )
    # Collect the boundaries so that later stages and retried tasks all see the same values.
    arrow_table = boundaries_df.toArrow()
    if arrow_table.num_rows == 0:
        return None
    max_boundaries = max(len(boundaries) for boundaries in arrow_table["cuts"])
    return SkewedKeys(
        tuple(keys),
        spark.createDataFrame(arrow_table, boundaries_df.schema),
        max_boundaries,
    )


def split_at_boundaries(
    starts_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> SkewedKeys:
    """Build ``SkewedKeys`` from explicit boundaries: each row of ``starts_df`` starts a new slice.

    The boundaries are collected and broadcast, so there should be at most about ``MAX_SLICES``.
    """
    boundaries_df = starts_df.groupBy(_key_hash(keys).alias("_key_hash")).agg(
        F.sort_array(F.collect_list(F.struct(*order_by))).alias("cuts")
    )
    arrow_table = boundaries_df.toArrow()
    max_boundaries = max(
        (len(boundaries) for boundaries in arrow_table["cuts"]), default=0
    )
    boundaries_df = starts_df.sparkSession.createDataFrame(
        arrow_table, boundaries_df.schema
    )
    return SkewedKeys(tuple(keys), boundaries_df, max_boundaries)


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys) if keys else F.lit(0)
