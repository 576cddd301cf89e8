"""Segment buyers by recency, frequency and monetary value (RFM)."""

import math
from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmere import periods
from eventmere.functions import utc
from eventmere.functions.values import sum_money, all_not_null
from eventmere.results import JobResult, finish_job, observe_metrics
from eventmere.session import run_in_parallel
from eventmere.sources.locations import dataset_path, read_dataset
from eventmere.sources.scratch import Scratch, new_scratch_path
from eventmere.sources.table import Table

RFM_FEATURES = ("recency_days", "purchase_count", "total_amount")
CELLS_PER_STDDEV = 32
RESTARTS = 4
TOLERANCE = 3e-3

_MIN_STDDEV = 1e-12


def segment_buyers(
    spark: SparkSession,
    purchases: str,
    target: str,
    as_of: str | datetime,
    segments: int = 5,
) -> JobResult:
    """Cluster buyers with k-means on log-transformed, standardised RFM features.

    Initial centroids come from k-means restarts on a fine grid with cells weighted by buyer count,
    so the cost of the restarts does not depend on the number of buyers. The centroids are then
    refined on all buyers until they converge. ``<target>/model`` stores the scaling parameters and
    centroids, one row per feature, and ``<target>/segments`` each buyer with the nearest centroid.
    """
    model_table = Table(spark, f"{target}/model")
    segments_table = Table(spark, f"{target}/segments")
    buyers, observation = observe_metrics(
        _build_rfm_features(
            read_dataset(spark, purchases, "purchases"), utc.instant(as_of)
        ),
        buyers=F.count("*"),
        **{f"mean_{name}": F.avg(_log_transform(name)) for name in RFM_FEATURES},
        **{
            f"deviation_{name}": F.stddev_pop(_log_transform(name))
            for name in RFM_FEATURES
        },
    )
    with Scratch(spark) as scratch:
        buyers = scratch.keep(buyers)
        metrics = observation.get
        scaling = [
            (name, metrics[f"mean_{name}"], metrics[f"deviation_{name}"])
            for name in RFM_FEATURES
        ]
        features = [_standardise(*params) for params in scaling]
        centroids = (
            _fit_centroids(buyers.select(features), segments, scratch)
            if metrics["buyers"]
            else []
        )
        model_table.replace(_build_model_summary(spark, scaling, centroids))
        segments_table.replace(
            buyers.withColumn("segment", _nearest_centroid_index(features, centroids))
        )
    return finish_job(
        "segment_buyers",
        segments_table.read(),
        buyers=metrics["buyers"],
        segments=len(centroids),
    )


def _build_rfm_features(purchases: DataFrame, as_of: Column) -> DataFrame:
    return (
        purchases.where(all_not_null("user_id") & (F.col("ts") < as_of))
        .groupBy("user_id")
        .agg(
            (utc.micros_between(F.max("ts"), as_of) / utc.DAY).alias("recency_days"),
            F.count("*").alias("purchase_count"),
            F.coalesce(sum_money("amount"), F.lit(0.0)).alias("total_amount"),
        )
    )


def _log_transform(feature: str) -> Column:
    return F.log1p(F.greatest(F.col(feature).cast("double"), F.lit(0.0)))


def _standardise(feature: str, mean: float, stddev: float) -> Column:
    is_constant = stddev < _MIN_STDDEV
    return (
        F.lit(0.0) if is_constant else (_log_transform(feature) - mean) / stddev
    ).alias(feature)


def _fit_centroids(
    points: DataFrame, num_clusters: int, scratch: Scratch
) -> list[list[float]]:
    cells = scratch.keep(
        points.groupBy(
            *(F.floor(F.col(name) * CELLS_PER_STDDEV) for name in RFM_FEATURES)
        )
        .agg(
            *(F.avg(name).alias(name) for name in RFM_FEATURES),
            F.count("*").alias("weight"),
        )
        .select(*RFM_FEATURES, "weight")
    )
    vectors = VectorAssembler(inputCols=RFM_FEATURES, outputCol="features").transform(
        cells
    )

    def fit(seed: int) -> tuple[float, list[list[float]]]:
        # The block solver fails when there are fewer distinct points than clusters.
        k_means = KMeans(
            k=num_clusters, weightCol="weight", solver="row", maxIter=100, tol=TOLERANCE
        )
        model = k_means.setSeed(seed).fit(vectors)
        centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
        return model.summary.trainingCost, centroids

    return _refine_centroids(
        points, min(run_in_parallel(points.sparkSession, fit, range(RESTARTS)))[1]
    )


def _refine_centroids(
    points: DataFrame, centroids: list[list[float]]
) -> list[list[float]]:
    while True:
        nearest = _nearest_centroid_index(
            [F.col(name) for name in RFM_FEATURES], centroids
        )
        means = {
            row[0]: list(row[1:])
            for row in points.groupBy(nearest).avg(*RFM_FEATURES).collect()
        }
        new_centroids = [
            means.get(cluster, centroid) for cluster, centroid in enumerate(centroids)
        ]
        if max(map(math.dist, centroids, new_centroids)) <= TOLERANCE:
            return new_centroids
        centroids = new_centroids


def _build_model_summary(
    spark: SparkSession,
    scaling: list[tuple[str, float, float]],
    centroids: list[list[float]],
) -> DataFrame:
    feature_structs = [
        F.struct(
            F.lit(feature).alias("measure"),
            F.lit(mean).alias("mean"),
            F.lit(stddev).alias("deviation"),
            F.lit([centroid[i] for centroid in centroids])
            .cast("array<double>")
            .alias("centres"),
        )
        for i, (feature, mean, stddev) in enumerate(scaling)
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*feature_structs)))


def _nearest_centroid_index(
    features: list[Column], centroids: list[list[float]]
) -> Column:
    distances = F.array(
        *(
            sum((value - coord) ** 2 for value, coord in zip(features, centroid))
            for centroid in centroids
        )
    ).cast("array<double>")
    return F.array_position(distances, F.array_min(distances)).cast("int") - 1


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign buyers to five RFM segments as of the end of the reporting period."""
    purchases = dataset_path(data_dir, "purchases")
    return segment_buyers(spark, purchases, new_scratch_path(spark), periods.END).rows
