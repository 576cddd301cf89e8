"""Tag toxic spans with a conditional random field (CRF), and score documents by its marginals."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmere.llm.batches import to_lowercase_code_points, map_texts
from eventmere.llm.corpus import drop_rows, row_key, text_or_empty
from eventmere.llm.crf import Tagger, Tokens, minimise
from eventmere.llm.token_labels import label_tokens
from eventmere.results import observe_metrics
from eventmere.session import ensure_min_partitions
from eventmere.sources.scratch import Scratch

THRESHOLD = 0.3

_TAGGER_RESULT_TYPE = "struct<n_tokens: bigint, mass: double, spans: array<struct<start: bigint, stop: bigint>>>"
_CALIBRATION_PENALTY = 0.05
_MIN_MARGINAL = 0.02


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and logistic calibration weights (intercept, toxic mass and toxic density)."""

    tagger: Tagger
    calibration: tuple[float, ...] = (-4.0, 5.0, 0.0)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_toxic: int = 2500,
    max_clean: int = 7500,
) -> ToxicityModel:
    """Train on the full text of at most ``max_toxic`` toxic and ``max_clean`` clean documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Rows with a null ID or label are ignored, and
    conflicting labels resolve to toxic. Without any labels, the model predicts every text as clean.
    """
    with Scratch(documents.sparkSession) as scratch:
        valid_labels, class_counts = observe_metrics(
            labels.select("doc_id", F.col("toxic").cast("boolean"))
            .dropna()
            .groupBy("doc_id")
            .agg(F.max("toxic").alias("toxic"))
            .join(documents.select("doc_id").distinct(), "doc_id"),
            toxic=F.count_if("toxic"),
            clean=F.count_if(~F.col("toxic")),
        )
        sampled_labels = _stratified_sample(
            scratch.keep(valid_labels), F.col("toxic"), max_toxic, max_clean
        )
        texts = documents.select("doc_id", text_or_empty().alias("text"))
        sample = scratch.keep(
            texts.join(F.broadcast(sampled_labels), "doc_id").drop("doc_id").distinct()
        )
        sample = ensure_min_partitions(sample)
        tagger = fit_tagger(scratch.keep(label_tokens(sample, scratch)))
        tagged = sample.select("toxic", _tag_text(F.col("text"), tagger).alias("tags"))
        examples = np.array(
            sorted(tagged.select("toxic", *_build_calibration_features()).collect()),
            float,
        )
    return ToxicityModel(
        tagger, _calibrate(examples.reshape(-1, 4), **class_counts.get)
    )


def fit_tagger(
    sequences: DataFrame, max_tagged: int = 5000, max_untagged: int = 10_000
) -> Tagger:
    """Fit the CRF to sentences or snippets, given as arrays of ``words`` and boolean ``tags``.

    Trains on at most ``max_tagged`` sequences with a toxic token and ``max_untagged`` without.
    """
    aligned = sequences.select("words", "tags").where(F.size("words") == F.size("tags"))
    sample = _stratified_sample(
        aligned, F.array_contains("tags", True), max_tagged, max_untagged
    ).toArrow()
    words = pc.list_flatten(sample["words"]).fill_null("").to_pylist()
    code_points, offsets = to_lowercase_code_points(words, str.isalnum)
    seq_idx = np.repeat(
        np.arange(len(sample)), pc.list_value_length(sample["words"]).to_numpy()
    )
    tags = pc.list_flatten(sample["tags"]).fill_null(False).to_numpy()
    return Tagger.fit(Tokens.of(code_points, offsets[:-1], seq_idx), tags)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``predicted`` and ``spans`` for each row.

    ``predicted`` is 1 if the score is at least ``threshold``. A span holds the zero-based ``start``
    and ``stop`` code point offsets of consecutive words with a toxic probability above 0.5. Results
    depend only on the full ``text``. A null or empty text has no spans and gets the baseline score.
    Duplicate rows are preserved and other columns are ignored. Empty input produces empty output.
    """
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return _score_documents(documents, model).select(
        "key.doc_id", "score", predicted, "tags.spans"
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that ``score_toxicity`` predicts as clean, preserving all columns."""
    toxic = _score_documents(documents, model).where(F.col("score") >= threshold)
    return drop_rows(documents, toxic, row_key("text"))


def _score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    logit = sum(
        weight * feature
        for weight, feature in zip(model.calibration, _build_calibration_features())
    )
    tags = _tag_text(F.col("text"), model.tagger).alias("tags")
    tagged = documents.select(row_key("text").alias("key"), tags)
    return tagged.withColumn("score", 1 / (1 + F.exp(-logit)))


def _stratified_sample(
    df: DataFrame, is_toxic: Column, toxic: int, clean: int
) -> DataFrame:
    """Sample at most ``toxic`` toxic and ``clean`` clean rows, independently of partitioning."""
    sort_key = F.xxhash64(*df.columns)
    toxic_rows, clean_rows = (
        df.where(cond).orderBy(sort_key) for cond in (is_toxic, ~is_toxic)
    )
    return toxic_rows.limit(toxic).union(clean_rows.limit(clean))


def _tag_text(text: Column, tagger: Tagger) -> Column:
    """Return a struct of the text's token count, toxic mass and toxic spans.

    ``mass`` is the sum of squared marginals. Small marginals are excluded so that text length
    alone doesn't inflate it.
    """

    def tag_batch(texts: pa.Array) -> pa.Array:
        code_points, offsets = to_lowercase_code_points(texts.to_pylist(), str.isalnum)
        starts, stops = (
            np.flatnonzero(np.diff(code_points != 0, prepend=False)).reshape(-1, 2).T
        )
        n_tokens = np.diff(np.searchsorted(starts, offsets))
        doc_idx = np.repeat(np.arange(len(texts)), n_tokens)
        tokens = Tokens.of(code_points, starts, doc_idx)
        marginals = tagger.marginals(tokens)
        token_mass = np.where(marginals > _MIN_MARGINAL, marginals**2, 0)

        is_toxic = marginals > 0.5
        span_continues = is_toxic & np.roll(is_toxic, -1) & tokens.continues
        is_first = is_toxic & ~np.roll(span_continues, 1)
        is_last = is_toxic & ~span_continues
        doc_starts = offsets[doc_idx[is_first]]
        span_bounds = {
            "start": starts[is_first] - doc_starts,
            "stop": stops[is_last] - doc_starts,
        }
        spans = pa.record_batch(span_bounds).to_struct_array()
        columns = {
            "n_tokens": n_tokens,
            "mass": np.bincount(doc_idx, token_mass, len(texts)).astype(float),
            "spans": pa.ListArray.from_arrays(
                np.searchsorted(starts[is_first], offsets), spans
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    return map_texts(text, tag_batch, _TAGGER_RESULT_TYPE)


def _build_calibration_features() -> list[Column]:
    mass = F.col("tags.mass")
    n_tokens = F.greatest("tags.n_tokens", F.lit(1))
    return [F.lit(1.0), F.log1p(mass), F.log1p(100 * mass / n_tokens)]


def _calibrate(examples: np.ndarray, toxic: int, clean: int) -> tuple[float, ...]:
    """Fit a logistic regression to (label, features) rows, reweighted to the true class balance."""
    labels, features = examples[:, 0], examples[:, 1:]
    weights = np.where(
        labels, toxic / max(labels.sum(), 1), clean / max((1 - labels).sum(), 1)
    )
    weights *= len(examples) / max(toxic + clean, 1)
    prior = np.array(ToxicityModel.calibration)

    def loss_and_gradient(coefs: np.ndarray) -> tuple[float, np.ndarray]:
        logit = features @ coefs
        l2_grad = _CALIBRATION_PENALTY * (coefs - prior)
        log_norm = np.logaddexp(0, logit)
        grad = (weights * (np.exp(logit - log_norm) - labels)) @ features
        return (
            weights @ (log_norm - labels * logit) + l2_grad @ (coefs - prior) / 2,
            grad + l2_grad,
        )

    return tuple(minimise(loss_and_gradient, prior).tolist())
