"""Cluster buyers by preference, modelling each cluster as a probability distribution over items.

Clusters are fitted by hard expectation-maximisation. Every step is linear in the number of
purchases, with no item-item or user-item cross join. ``user_items`` has one row per buyer and item.
``assignments`` has one row per buyer with their cluster id (``taste``) and item count (``items``).
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmere.operators.joins import lookup, salted_join
from eventmere.results import observe_metrics
from eventmere.sources.scratch import Scratch

# Strength of the global popularity prior that smooths each cluster, as a pseudo-count of buyers.
PRIOR_WEIGHT = 10.0

# Sum weights and log-probabilities as fixed-point integers so ties don't depend on row order.
_FIXED_POINT_SCALE = 1_000_000


class ClusterModel(NamedTuple):
    """Each item's global ``popularity`` and per-cluster probabilities (``chances``)."""

    items: DataFrame
    count: int
    size_bytes: int

    def with_chances(self, user_items: DataFrame, how: str = "inner") -> DataFrame:
        """Join each row to its item's popularity and per-cluster probabilities."""
        return lookup(
            user_items, self.items, ["item_id"], "user_id", how, self.size_bytes
        )

    def assign(self, user_items: DataFrame) -> DataFrame:
        """Assign each buyer to the cluster that maximises the likelihood of their items."""
        sum_exprs = ", ".join(
            f"sum(floor({_FIXED_POINT_SCALE} * ln(chances[{n}])))"
            for n in range(self.count)
        )
        best_cluster = F.coalesce(
            F.array_position("fits", F.array_max("fits")) - 1, F.lit(0)
        )
        return (
            self.with_chances(user_items, how="left")
            .groupBy("user_id")
            .agg(
                F.expr(f"array({sum_exprs})").alias("fits"), F.count("*").alias("items")
            )
            .select("user_id", best_cluster.cast("int").alias("taste"), "items")
        )


def init_cluster_assignments(user_items: DataFrame, num_clusters: int) -> DataFrame:
    """Seed each cluster with the buyers of one best seller, leaving other buyers unassigned."""
    best_sellers = (
        user_items.groupBy("item_id")
        .count()
        .orderBy(F.desc("count"), "item_id")
        .take(num_clusters)
    )
    seed_items = F.lit([row.item_id for row in best_sellers]).cast("array<string>")
    seed_index = F.nullif(F.array_position(seed_items, F.col("item_id")), F.lit(0)) - 1
    return user_items.groupBy("user_id").agg(
        F.max(seed_index).alias("taste"), F.count("*").alias("items")
    )


def fit_cluster_model(
    user_items: DataFrame, assignments: DataFrame, num_clusters: int, scratch: Scratch
) -> ClusterModel:
    """Estimate each cluster's item distribution from the purchases of its assigned buyers."""
    # Down-weight buyers of many items, such as point-of-sale accounts: each item is a weaker signal.
    sum_exprs = ", ".join(
        f"sum(if(taste = {n}, weight, 0))" for n in range(num_clusters)
    )
    weighted_assignments = assignments.withColumn(
        "weight", F.floor(_FIXED_POINT_SCALE / F.sqrt("items"))
    )
    item_weights, observation = observe_metrics(
        salted_join(user_items, weighted_assignments, ["user_id"], spread_by="item_id")
        .groupBy("item_id")
        .agg(
            F.count("*").alias("buyers"), F.expr(f"array({sum_exprs})").alias("weights")
        ),
        buyers=F.sum("buyers"),
        size_bytes=F.sum(F.octet_length("item_id") + 8 * (num_clusters + 4)),
        **{f"taste_{n}": F.expr(f"sum(weights[{n}])") for n in range(num_clusters)},
    )
    item_weights = scratch.keep(item_weights)
    totals = observation.get
    prior = PRIOR_WEIGHT * _FIXED_POINT_SCALE
    probabilities = F.zip_with(
        "weights",
        F.lit([totals[f"taste_{n}"] + prior for n in range(num_clusters)]),
        lambda weight, total: (weight + prior * F.col("popularity")) / total,
    )
    items = item_weights.withColumn(
        "popularity", F.col("buyers") / totals["buyers"]
    ).select("item_id", "popularity", probabilities.alias("chances"))
    return ClusterModel(items, num_clusters, totals["size_bytes"])


def blend_with_popularity(probability: Column, cluster_weight: float) -> Column:
    """Return the weighted average of an item's cluster probability and global ``popularity``."""
    return cluster_weight * probability + (1 - cluster_weight) * F.col("popularity")
