"""Test skew-safe operators against plain Python loops, with a third of the rows on one hot key."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventmere.operators.components import connected_components
from eventmere.operators.joins import grid_join, lookup, salted_join, skew_join
from eventmere.operators.ranking import rank_descending, top_k
from eventmere.operators.timeline import (
    Timeline,
    count_before,
    first_before,
    max_before,
    group_sum,
    last_before,
    next_row,
    sum_before,
)
from eventmere.session import default_settings
from eventmere.sources.scratch import Scratch
from tests.support import collect_multiset, create_df, collect_tuples

SCHEMA = "key string, time bigint, id bigint, value bigint"


@pytest.fixture(scope="module")
def skewed() -> list[tuple]:
    rng = random.Random(3)
    keys = [*["hot"] * 30, *[None] * 10, *map(str, range(50))]
    return [
        (
            rng.choice(keys),
            rng.choice([5, 5, 5, 1, 9]),
            row_id,
            rng.choice([None] * 40 + [1, -2, 7]),
        )
        for row_id in rng.sample(range(10**15), 3_000)
    ]


@pytest.mark.parametrize("keys", [["key"], []])
def test_timeline_matches_sequential_scan_per_group(spark, skewed, keys):
    value_col = F.col("value")
    annotated = Timeline.of(
        create_df(spark, SCHEMA, skewed), keys, ["time", "id"]
    ).annotate(
        count=count_before(),
        total=sum_before(value_col),
        greatest=max_before(value_col),
        first=first_before(value_col),
        last=last_before(value_col),
        following=next_row("id"),
        whole=group_sum(value_col),
    )
    assert annotated.has_heavy_keys

    groups, expected = {}, []
    for row in sorted(skewed, key=lambda row: row[1:3]):
        groups.setdefault(row[0] if keys else None, []).append(row)
    for group in groups.values():
        preceding = []
        values = [row[3] for row in group if row[3] is not None]
        group_total = sum(values) if values else None
        for index, row in enumerate(group):
            max_first_last = (
                (max(preceding), preceding[0], preceding[-1])
                if preceding
                else (None, None, None)
            )
            next_id = group[index + 1][2] if index + 1 < len(group) else None
            expected.append(
                (*row, index, sum(preceding), *max_first_last, next_id, group_total)
            )
            preceding += [] if row[3] is None else [row[3]]
    assert collect_multiset(
        annotated.rows.withColumn("following", F.col("following.id"))
    ) == collect_multiset(expected)


def test_timeline_splits_hot_key_with_identical_timestamps(spark):
    df = spark.range(90_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id) AS key", "5 AS time"
    )
    slice_sizes_df = (
        Timeline.of(df, ["key"], ["time", "id"]).placed.groupBy("key", "_slice").count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 0.08 * 90_000


def count_rows_per_block(df, keys):
    numbered = Timeline.of(df, keys, ["id"]).annotate(place=count_before())
    with_blocks = numbered.transform(
        lambda df: df.withColumn("block", F.expr("place div 70"))
    )
    return with_blocks.per_block(
        "block", lambda df, group_cols: df.groupBy(group_cols).count()
    )


def test_timeline_aggregates_blocks_across_slices(spark, skewed):
    key_counts = Counter(row[0] for row in skewed)
    expected = Counter(
        (key, index // 70) for key, size in key_counts.items() for index in range(size)
    )
    counts_df = count_rows_per_block(create_df(spark, SCHEMA, skewed), ["key"])
    assert collect_multiset(counts_df) == collect_multiset(
        (*block, size) for block, size in expected.items()
    )


def test_timeline_aggregates_blocks_of_unskewed_keys_with_single_shuffle(spark):
    counts_df = count_rows_per_block(
        spark.range(9_000).withColumn("key", F.col("id") % 3_000), ["key"]
    )
    assert (
        counts_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("join", [salted_join, lookup])
def test_salted_joins_match_plain_join(spark, skewed, join, how):
    fact_df = create_df(spark, SCHEMA, skewed)
    dim_df = create_df(
        spark, "key string, label int", [("hot", 1), ("hot", 2), ("3", 3), (None, 4)]
    )
    assert collect_multiset(
        join(fact_df, dim_df, ["key"], "id", how)
    ) == collect_multiset(fact_df.join(dim_df, "key", how))


@pytest.mark.usefixtures("no_broadcast")
def test_salted_join_distributes_hot_key_across_partitions(spark):
    fact_df = spark.range(40_000).withColumn(
        "key", F.col("id") % 100 * F.floor(F.col("id") / 36_000)
    )
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = salted_join(fact_df, spark.range(100).toDF("key"), ["key"], "id")
        partition_sizes = [
            size
            for _, size in collect_tuples(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 40_000
    assert max(partition_sizes) < 20_000


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_matches_plain_join(spark, skewed, how):
    fact_df = create_df(spark, SCHEMA, skewed)
    dim_df = create_df(
        spark, "key string, label int", [("hot", 1), ("3", 3), (None, 4)]
    )
    assert collect_multiset(
        skew_join(fact_df, dim_df, ["key"], how)
    ) == collect_multiset(fact_df.join(dim_df, "key", how))


@pytest.mark.usefixtures("no_broadcast")
def test_lookup_keeps_duplicate_hot_key_rows_in_their_partitions(spark):
    fact_df = spark.range(0, 40_000, 1, 4).selectExpr("if(id % 10 = 0, id, 0) AS key")
    joined_df = lookup(
        fact_df, spark.range(40_000).toDF("key"), ["key"], spread_by=None
    )
    partition_sizes = [
        size
        for _, size in collect_tuples(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 40_000
    assert max(partition_sizes) < 10_000


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("sizes", [(20_000, 3), (3, 20_000), (300, 200)])
def test_grid_join_distributes_hot_key_on_either_side(spark, sizes):
    left_df, right_df = (
        spark.range(n).toDF(c).withColumn("key", F.col(c) * 0)
        for n, c in zip(sizes, "ab")
    )
    with default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        pairs = grid_join(left_df, right_df, ["key"], "a", "b").withColumn(
            "task", F.spark_partition_id()
        )
        pairs = collect_tuples(pairs)
    assert len({pair[:3] for pair in pairs}) == len(pairs) == 60_000
    assert max(collect_multiset(pair[3:] for pair in pairs).values()) < 36_000


def test_top_k_applies_partial_limit_before_shuffle(spark, skewed):
    top_df = top_k(create_df(spark, SCHEMA, skewed), ["key"], ["id"], 2, "place")
    hot_key_ids = sorted(row[2] for row in skewed if row[0] == "hot")
    assert sorted(
        collect_tuples(top_df.where("key = 'hot'").select("place", "id"))
    ) == [
        (1, hot_key_ids[0]),
        (2, hot_key_ids[1]),
    ]
    assert (
        "row_number(), 2, Partial"
        in top_df._jdf.queryExecution().executedPlan().toString()
    )


def test_top_k_supports_large_k(spark):
    df = spark.range(5_000).withColumn("key", F.col("id") < 4_000)
    top_df = top_k(df, ["key"], [-F.col("id")], 1_500, "place")
    hot_key_rows = [(4_000 - rank, True, rank) for rank in range(1, 1_501)]
    assert collect_multiset(top_df) == collect_multiset(
        hot_key_rows + [(5_000 - rank, False, rank) for rank in range(1, 1_001)]
    )


def test_rank_descending_ranks_ties_equally_with_nulls_last(spark):
    values = [*[None, -0.0, 0.0] * 40, *(float(i // 3) for i in range(-60, 60))]
    df = create_df(spark, "id int, value double", enumerate(values))
    ranked_df = rank_descending(df, "value", "id", "rank").drop("id")
    non_null_values = [value for value in values if value is not None]
    expected = [
        (v, 1 + sum(v is None or other > v for other in non_null_values))
        for v in values
    ]
    assert collect_multiset(ranked_df) == collect_multiset(expected)


def collect_connected_components(spark, edges) -> set[frozenset]:
    with Scratch(spark) as scratch:
        labels = collect_tuples(
            connected_components(create_df(spark, "a bigint, b bigint", edges), scratch)
        )
    assert len(labels) == len(dict(labels))
    return {
        frozenset(node for node, node_label in labels if node_label == label)
        for _, label in labels
    }


def test_connected_components_on_long_chain_star_and_cycle(spark):
    chain = [(node, node + 1) for node in range(300)]
    star = [(2**63 - 1, leaf) for leaf in range(1_000, 1_200)]
    cycle = [(-1, -2), (-2, -3), (-3, -1), (-1, -2)]
    assert collect_connected_components(
        spark, [*chain, *star, *cycle, (5_000, 5_000)]
    ) == {
        frozenset(range(301)),
        frozenset([2**63 - 1, *range(1_000, 1_200)]),
        frozenset([-1, -2, -3]),
    }


@pytest.mark.usefixtures("no_broadcast")
def test_connected_components_without_broadcast_joins(spark):
    edges = [(99, leaf) for leaf in range(40)] + [(39, 200), (200, 201), (300, 301)]
    assert collect_connected_components(spark, edges) == {
        frozenset([*range(40), 99, 200, 201]),
        frozenset([300, 301]),
    }
