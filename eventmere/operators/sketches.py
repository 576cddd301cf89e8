"""Approximate quantiles and frequent values using mergeable sketches.

Each task builds sketches of bounded size, and only the sketches are shuffled. They are merged in
two stages so that no single task receives a sketch from every task of a very large scan.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

MERGE_GROUPS = 256
# About 200 KB per KLL sketch (Karnin, Lang and Liberty, 2016), for a rank error of about 0.04%.
KLL_SIZE = 8_192


def estimate_quantiles(
    df: DataFrame, key: str, value: Column, probabilities: Mapping[str, float]
) -> DataFrame:
    """Estimate an integer column's quantiles per key, with exact ``count`` and ``greatest`` (max).

    The sketches store 64-bit integers, so every estimate is an observed value. Converting to
    doubles would not guarantee that for large values.
    """
    partial_df = _group_for_partial_merge(df, key).agg(
        F.count("*").alias("count"),
        F.max(value).alias("greatest"),
        F.kll_sketch_agg_bigint(value, KLL_SIZE).alias("sketch"),
    )
    merged_df = partial_df.groupBy(key).agg(
        F.sum("count").alias("count"),
        F.max("greatest").alias("greatest"),
        F.kll_merge_agg_bigint("sketch", KLL_SIZE).alias("sketch"),
    )
    quantiles = {
        name: F.kll_sketch_get_quantile_bigint("sketch", F.lit(probability))
        for name, probability in probabilities.items()
    }
    return merged_df.withColumns(quantiles).drop("sketch")


def find_frequent_values(
    df: DataFrame, dimensions: Sequence[str], min_share: float
) -> DataFrame:
    """Find the values that account for at least ``min_share`` of each dimension's non-null rows.

    The sketches are sized to keep the frequency error below 25% of ``min_share``. Filtering at 75%
    therefore finds every value that reaches ``min_share`` and reports none below half of it.
    """
    k = F.lit(math.ceil(2 / min_share))
    max_items_tracked = F.lit(math.ceil(16 / min_share))
    values_df = (
        df.select(*(F.col(name).cast("string") for name in dimensions))
        .unpivot([], list(dimensions), "dimension", "key_value")
        .dropna()
    )
    partial_df = _group_for_partial_merge(values_df, "dimension").agg(
        F.count("*").alias("total_rows"),
        F.call_function(
            "approx_top_k_accumulate", F.col("key_value"), max_items_tracked
        ).alias("sketch"),
    )
    merged_df = partial_df.groupBy("dimension").agg(
        F.sum("total_rows").alias("total_rows"),
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
    )
    top_items = F.inline(F.call_function("approx_top_k_estimate", F.col("sketch"), k))
    estimates_df = merged_df.select(
        "dimension", top_items.alias("key_value", "estimated_rows"), "total_rows"
    )
    return estimates_df.where(
        F.col("estimated_rows") >= 0.75 * min_share * F.col("total_rows")
    )


def _group_for_partial_merge(df: DataFrame, key: str) -> GroupedData:
    return df.withColumn("_group", F.spark_partition_id() % MERGE_GROUPS).groupBy(
        key, "_group"
    )
