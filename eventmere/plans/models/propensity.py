"""Train a purchase propensity model on event histories and score each user."""

import math
from datetime import datetime

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from eventmere import periods
from eventmere.functions import utc
from eventmere.functions.values import is_event, all_not_null
from eventmere.operators.timeline import Timeline, sum_before
from eventmere.results import JobResult, finish_job, observe_metrics
from eventmere.sources.locations import dataset_path, read_dataset
from eventmere.sources.scratch import Scratch, new_scratch_path
from eventmere.sources.table import Table

FEATURES = (
    "events",
    "purchases",
    "recent_events",
    "recent_purchases",
    "latest_events",
    "idle_days",
    "known_days",
)
REGULARISATION = 0.001
# Digits beyond this precision only reflect floating-point summation order.
WEIGHT_DECIMALS = 5


def score_propensity(
    spark: SparkSession,
    source: str,
    target: str,
    cutoff: str | datetime,
    horizon_days: int = 14,
) -> JobResult:
    """Predict the probability that each user seen before ``cutoff`` buys within the horizon.

    A logistic regression is trained on features as of one horizon earlier, so all its labels
    precede the cutoff. Its weights are written to ``<target>/model`` and read back to compute
    ``<target>/scores``. Later events only populate the ``bought`` label, which is used to report
    the ROC AUC of the model and of a baseline that ranks users by recent activity.
    """
    events = read_dataset(spark, source, "event_log").where(
        all_not_null("user_id", "ts")
    )
    cutoff_ts = utc.instant(cutoff)
    horizon_micros = horizon_days * utc.DAY

    model_table = Table(spark, f"{target}/model")
    weights = _fit_weights(
        _build_user_features(
            events, utc.add_micros(cutoff_ts, -horizon_micros), horizon_micros
        )
    )
    model_table.replace(spark.createDataFrame(pa.Table.from_pylist([weights])))

    scores_table = Table(spark, f"{target}/scores")
    score = _predict_probability(model_table.read().first())
    scores_table.replace(
        _build_user_features(events, cutoff_ts, horizon_micros).select(
            "user_id", score.alias("score"), "bought", "recent_events"
        )
    )
    scores = scores_table.read()
    metrics = _compute_auc_scores(
        scores, auc=F.col("score"), baseline_auc=F.col("recent_events")
    )
    return finish_job("score_propensity", scores.drop("recent_events"), **metrics)


def _build_user_features(
    events: DataFrame, as_of: Column, horizon_micros: int
) -> DataFrame:
    """Build each user's ``FEATURES`` at ``as_of`` and the ``bought`` label for the next horizon."""
    age = utc.micros_between("ts", as_of)
    is_past = age > 0
    is_purchase = is_event("purchase")
    is_recent = is_past & (age <= horizon_micros)
    is_latest = is_past & (age <= horizon_micros // 4)
    return (
        events.where(F.col("ts") < utc.add_micros(as_of, horizon_micros))
        .groupBy("user_id")
        .agg(
            F.count_if(is_past).alias("events"),
            F.count_if(is_past & is_purchase).alias("purchases"),
            F.count_if(is_recent).alias("recent_events"),
            F.count_if(is_recent & is_purchase).alias("recent_purchases"),
            F.count_if(is_latest).alias("latest_events"),
            (F.min(F.when(is_past, age)) / utc.DAY).alias("idle_days"),
            (F.least(F.max(age), F.lit(2 * horizon_micros)) / utc.DAY).alias(
                "known_days"
            ),
            F.bool_or(F.coalesce(~is_past & is_purchase, F.lit(False))).alias("bought"),
        )
        .where(F.col("events") > 0)
    )


def _fit_weights(user_features: DataFrame) -> dict[str, float]:
    """Fit the intercept and feature weights; use the smoothed base rate if all labels are equal."""
    features = [F.log1p(name).alias(name) for name in FEATURES]
    examples = user_features.select(
        *features, F.col("bought").cast("double").alias("label")
    )
    examples, observation = observe_metrics(
        examples, users=F.count("*"), buyers=F.sum("label")
    )
    with Scratch(user_features.sparkSession) as scratch:
        examples = scratch.keep(examples)
        user_count = observation.get["users"]
        buyer_count = observation.get["buyers"]
        if buyer_count in (0, user_count):
            odds = (buyer_count + 1) / (user_count - buyer_count + 1)
            return {"intercept": math.log(odds), **dict.fromkeys(FEATURES, 0.0)}
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
            examples
        )
        model = LogisticRegression(regParam=REGULARISATION, tol=1e-5).fit(vectors)
    weights = zip(("intercept", *FEATURES), (model.intercept, *model.coefficients))
    return {name: round(float(weight), WEIGHT_DECIMALS) for name, weight in weights}


def _predict_probability(weights: Row) -> Column:
    log_odds = sum(
        (weights[name] * F.log1p(name) for name in FEATURES), F.lit(weights.intercept)
    )
    return 1 / (1 + F.exp(-log_odds))


def _compute_auc_scores(
    scores: DataFrame, **score_cols: Column
) -> dict[str, float | None]:
    """Compute the ROC AUC of each score column against ``bought``, counting ties as half."""
    label_counts = (
        scores.select(
            "bought",
            *(value.cast("double").alias(name) for name, value in score_cols.items()),
        )
        .unpivot("bought", list(score_cols), "ranking", "level")
        .groupBy("ranking", "level")
        .agg(
            F.count_if("bought").cast("double").alias("buyers"),
            F.count_if(~F.col("bought")).alias("others"),
        )
    )
    ranked = Timeline.of(label_counts, ["ranking"], ["level"]).annotate(
        below=sum_before(F.col("others"))
    )
    auc_scores = (
        ranked.rows.withColumn(
            "wins", F.col("buyers") * (F.col("below") + F.col("others") / 2)
        )
        .groupBy("ranking")
        .agg(F.try_divide(F.sum("wins"), F.sum("buyers") * F.sum("others")))
    )
    return {**dict.fromkeys(score_cols), **dict(auc_scores.collect())}


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's purchase probability and outcome for the period's last two weeks."""
    source = dataset_path(data_dir, "event_log")
    return score_propensity(
        spark, source, new_scratch_path(spark), periods.LAST_TWO_WEEKS
    ).rows
