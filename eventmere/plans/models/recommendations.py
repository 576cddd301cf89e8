"""Recommend items to each buyer based on purchase history.

Buyers are clustered by their purchases, and each is recommended their cluster's highest-scoring
items that they don't already own. The clusters are first validated on the last days of the history;
if they predict that holdout no better than overall popularity, everyone is recommended the best
sellers instead.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmere import periods
from eventmere.functions import utc
from eventmere.functions.values import all_not_null
from eventmere.operators.joins import lookup
from eventmere.operators.ranking import top_k
from eventmere.operators.timeline import Timeline, count_before
from eventmere.plans.models.tastes import (
    ClusterModel,
    blend_with_popularity,
    fit_cluster_model,
    init_cluster_assignments,
)
from eventmere.results import JobResult, finish_job
from eventmere.session import parallelism
from eventmere.sources.locations import dataset_path, read_dataset
from eventmere.sources.scratch import Scratch, new_scratch_path
from eventmere.sources.table import Table

CLUSTER_WEIGHT = 0.6
VALIDATION_DAYS = 7

_RANKS_PER_BUCKET = 1024


def recommend_items(
    spark: SparkSession,
    purchases: str,
    curated: str,
    cutoff: str | datetime,
    count: int = 5,
    tastes: int = 16,
) -> JobResult:
    """Recommend ``count`` unowned items to each user with a purchase before ``cutoff``.

    Results are written to ``<curated>/item_recommendations``. Later purchases are only used to
    report the hit rate, alongside a baseline that recommends the items with the most buyers.
    ``tastes`` is the number of buyer clusters.
    """
    valid_purchases = read_dataset(spark, purchases, "purchases").where(
        all_not_null("user_id", "item_id", "ts")
    )
    is_history = F.col("ts") < utc.instant(cutoff)
    is_validation = F.min("ts") >= utc.add_micros(
        utc.instant(cutoff), -VALIDATION_DAYS * utc.DAY
    )
    output_table = Table(spark, f"{curated}/item_recommendations")
    with Scratch(spark) as scratch:
        history = valid_purchases.where(is_history).groupBy("user_id", "item_id")
        user_items = scratch.keep(history.agg(is_validation.alias("is_trial")))
        assignments, cluster_weight = _fit_cluster_assignments(
            user_items, tastes, scratch
        )
        rankings = _rank_items_by_cluster(
            fit_cluster_model(user_items, assignments, tastes, scratch),
            cluster_weight,
            scratch,
        )

        output_table.replace(
            _get_top_unowned_items(assignments, rankings, user_items, count)
        )
        baseline = _get_top_unowned_items(
            assignments.withColumn("taste", F.lit(tastes)), rankings, user_items, count
        )
        report = _compute_hit_rates(
            valid_purchases.where(~is_history),
            user_items,
            output_table.read(),
            baseline,
        )
    return finish_job(
        "recommend_items", output_table.read(), taste_weight=cluster_weight, **report
    )


def _fit_cluster_assignments(
    user_items: DataFrame, num_clusters: int, scratch: Scratch
) -> tuple[DataFrame, float]:
    """Return each buyer's cluster, and the cluster weight selected on the validation set."""
    training = user_items.where(~F.col("is_trial"))
    initial_model = fit_cluster_model(
        training,
        init_cluster_assignments(training, num_clusters),
        num_clusters,
        scratch,
    )
    assignments = scratch.keep(initial_model.assign(training))
    refined_model = fit_cluster_model(training, assignments, num_clusters, scratch)

    # Clusters that only fit noise lower the likelihood, so any positive gain justifies using them.
    gain = F.log(
        blend_with_popularity(F.get("chances", "taste"), CLUSTER_WEIGHT)
        / F.col("popularity")
    )
    validation = refined_model.with_chances(user_items.where("is_trial")).join(
        assignments, "user_id"
    )
    cluster_weight = (
        CLUSTER_WEIGHT
        if validation.agg(F.sum(gain / F.sqrt("items")) > 0).first()[0]
        else 0.0
    )
    return scratch.keep(refined_model.assign(user_items)), cluster_weight


def _rank_items_by_cluster(
    model: ClusterModel, cluster_weight: float, scratch: Scratch
) -> DataFrame:
    """Rank items per cluster (zero-based ``place``), with an extra cluster for overall popularity."""
    blended = F.transform(
        "chances", lambda prob: blend_with_popularity(prob, cluster_weight)
    )
    scores = F.posexplode(F.array_append(blended, F.col("popularity"))).alias(
        "taste", "score"
    )
    scored = model.items.select("item_id", scores).withColumn(
        "negated", -F.col("score")
    )
    ranked = Timeline.of(scored, ["taste"], ["negated", "item_id"]).annotate(
        place=count_before()
    )
    return scratch.keep(ranked.rows.drop("negated"))


def _get_top_unowned_items(
    assignments: DataFrame, rankings: DataFrame, user_items: DataFrame, count: int
) -> DataFrame:
    """Return the ``count`` highest-ranked items that each buyer does not own.

    For a buyer of n items, only the top n + ``count`` ranks need checking. These are split into
    buckets and repartitioned across tasks, so a buyer of the whole catalogue does not cause skew.
    """
    bucket_start = F.col("first_place")
    max_rank = F.col("items") + count - 1
    bucket_starts = F.sequence(F.lit(0), max_rank, F.lit(_RANKS_PER_BUCKET))
    bucket_ranks = F.sequence(
        bucket_start, F.least(bucket_start + _RANKS_PER_BUCKET - 1, max_rank)
    )
    candidate_ranks = (
        assignments.withColumn("first_place", F.explode(bucket_starts))
        .repartition(parallelism(assignments.sparkSession), "user_id", bucket_start)
        .select("user_id", "taste", F.explode(bucket_ranks).alias("place"))
    )
    candidates = lookup(
        candidate_ranks, rankings, ["taste", "place"], spread_by="user_id"
    )
    unowned = candidates.join(user_items, ["user_id", "item_id"], "left_anti")
    top_items = top_k(unowned, ["user_id"], ["place"], count, "item_rank")
    return top_items.select("user_id", "item_rank", "item_id", "score")


def _compute_hit_rates(
    test_purchases: DataFrame,
    user_items: DataFrame,
    recommended: DataFrame,
    baseline: DataFrame,
) -> dict[str, float | None]:
    """Compute the share of buyers who bought a recommended item, for the model and the baseline.

    Only existing buyers who later bought a known item they did not already own are evaluated.
    """
    join_keys = ["user_id", "item_id"]
    new_user_items = (
        test_purchases.select(join_keys)
        .distinct()
        .join(user_items, join_keys, "left_anti")
        .join(user_items.select("user_id").distinct(), "user_id", "left_semi")
        .join(user_items.select("item_id").distinct(), "item_id", "left_semi")
    )
    per_buyer = (
        new_user_items.join(
            recommended.select(*join_keys, F.lit(1).alias("hit")), join_keys, "left"
        )
        .join(
            baseline.select(*join_keys, F.lit(1).alias("baseline_hit")),
            join_keys,
            "left",
        )
        .fillna(0, ["hit", "baseline_hit"])
        .groupBy("user_id")
        .agg(F.max("hit").alias("hit"), F.max("baseline_hit").alias("baseline_hit"))
    )
    rates = per_buyer.agg(
        F.count("*").alias("judged_buyers"),
        F.avg("hit").alias("hit_rate"),
        F.avg("baseline_hit").alias("baseline_hit_rate"),
    )
    return rates.first().asDict()


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five items per buyer, training on purchases before the period's last two weeks."""
    purchases = dataset_path(data_dir, "purchases")
    return recommend_items(
        spark, purchases, new_scratch_path(spark), periods.LAST_TWO_WEEKS
    ).rows
