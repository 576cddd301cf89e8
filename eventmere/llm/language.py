"""Language identification that combines text, markup and URL evidence using Bayes' rule.

posterior ∝ P(language | URL) · P(declared language | language) · P(text | language)

The URL prior uses hierarchical Dirichlet smoothing, from corpus to TLD (such as ``de``) to domain
to host. Each level sums the text-only posteriors of its other rows. Text evidence dominates for
long texts, while short texts rely on their declared language and the prior.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmere.llm.batches import (
    SLICE_BYTES,
    to_lowercase_code_points,
    map_texts,
    split_text_batches,
)
from eventmere.llm.corpus import drop_rows, row_key, text_or_empty
from eventmere.llm.main_text import main_text
from eventmere.operators.joins import lookup
from eventmere.results import observe_metrics
from eventmere.sources.scratch import materialize

UNDETERMINED = "und"

# Country-code TLDs grouped by their dominant language.
_COUNTRY_TLDS = {
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl co es mx pe uy",
    "fr": "fr mc",
    "it": "it",
    "ja": "jp",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "zh": "cn tw",
}
_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_DOMAIN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"
_LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]+)""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]+)""",
)
_BUCKET_BITS = 16
_SMOOTHING_WEIGHT = 0.01


@dataclass(frozen=True)
class TextModel:
    """Per-language log-likelihood ratios of hashed letter trigrams against a uniform baseline."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray


@dataclass(frozen=True)
class EvidenceWeights:
    """Reliability of the declared language and country TLD, and the prior's weight in rows."""

    declared: float = 0.9
    suffix: float = 0.7
    prior_rows: float = 10.0


def fit_text_model(
    documents_df: DataFrame, sample_per_language: int = 2000
) -> TextModel:
    """Fit a letter trigram model on about ``sample_per_language`` texts per ``lang`` value.

    Rows without a label or text contribute nothing. There is no limit on the number of languages,
    and each adds 256 KB to the model.
    """
    normalized_df = documents_df.select(
        "doc_id", _extract_primary_subtag("lang").alias("lang"), "text"
    )
    labelled_df = normalized_df.dropna(subset="lang")
    doc_counts = dict(sorted(labelled_df.groupBy("lang").count().collect()))
    if not doc_counts:
        return TextModel((), np.zeros((0, 2**_BUCKET_BITS), np.float32))
    language_id = (
        F.array_position(F.lit(list(doc_counts)), F.col("lang")).cast("int") - 1
    )
    sample_key = F.pmod(
        F.xxhash64("doc_id", "text"),
        F.get(F.lit(list(doc_counts.values())), language_id),
    )

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, SLICE_BYTES):
            buckets, offsets = _hash_trigrams(batch["text"])
            language_ids = np.repeat(batch["language"].to_numpy(), np.diff(offsets))
            flat_indexes = (language_ids.astype(np.int64) << _BUCKET_BITS) + buckets
            yield pa.record_batch(
                [*np.unique(flat_indexes, return_counts=True)], ["cell", "uses"]
            )

    sparse_counts = (
        labelled_df.where(sample_key < sample_per_language)
        .select(language_id.alias("language"), text_or_empty().alias("text"))
        .mapInArrow(count_trigrams, "cell bigint, uses bigint")
        .groupBy("cell")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    counts = np.zeros((len(doc_counts), 2**_BUCKET_BITS))
    counts.flat[sparse_counts["cell"].to_numpy()] = sparse_counts["uses"].to_numpy()
    has_trigrams = counts.any(axis=1)
    ratios = counts[has_trigrams] / counts[has_trigrams].mean(axis=1, keepdims=True)
    log_ratios = np.log((1 - _SMOOTHING_WEIGHT) * ratios + _SMOOTHING_WEIGHT).astype(
        np.float32
    )
    return TextModel(
        tuple(lang for lang, is_trained in zip(doc_counts, has_trigrams) if is_trained),
        log_ratios,
    )


def identify_languages(
    texts_df: DataFrame,
    model: TextModel,
    id_column: str = "doc_id",
    weights: EvidenceWeights = EvidenceWeights(),
) -> DataFrame:
    """Identify each row's language from ``text``, ``declared`` (a language tag) and ``host``.

    Returns ``id_column``, the most likely ``language``, its posterior as ``confidence``, and the
    text-only prediction ``text_language``. Text that is null, has no letters or matches no known
    language is labelled ``und``. Null declarations are ignored, and null hosts share one prior.
    Ties are broken alphabetically. Duplicate rows each count, other columns are ignored, and empty
    input produces empty output.
    """
    languages = [*model.languages, UNDETERMINED]
    host = F.regexp_replace(F.lower(text_or_empty("host")), r"\.$", "")
    domain = F.coalesce(F.nullif(F.regexp_extract(host, _DOMAIN, 1), F.lit("")), host)
    evidence_df = materialize(
        texts_df.select(
            F.col(id_column).alias("id"),
            _text_posterior(F.col("text"), model).alias("own"),
            _extract_primary_subtag("declared").alias("declared"),
            F.regexp_extract(host, r"\.([a-z]{2,24})$", 1).alias("suffix"),
            F.xxhash64(domain).alias("domain"),
            F.xxhash64(host).alias("host"),
        )
    )
    declared = F.col("declared")
    hint = F.when(declared.isin(languages), declared).when(
        declared.isNotNull(), UNDETERMINED
    )
    joint = F.zip_with(
        _apply_language_hint(F.col("prior"), languages, hint, weights.declared),
        "own",
        _multiply,
    )

    def get_top_language(scores_column: str) -> Column:
        position = F.array_position(scores_column, F.array_max(scores_column)).cast(
            "int"
        )
        return F.coalesce(F.element_at(F.lit(languages), position), F.lit(UNDETERMINED))

    return (
        _with_host_prior(evidence_df, languages, weights)
        .withColumn("joint", joint)
        .select(
            F.col("id").alias(id_column),
            get_top_language("joint").alias("language"),
            F.coalesce(F.array_max("joint") / _sum_weights("joint"), F.lit(0.0)).alias(
                "confidence"
            ),
            get_top_language("own").alias("text_language"),
        )
    )


def identify_pages(
    pages_df: DataFrame, model: TextModel, weights: EvidenceWeights = EvidenceWeights()
) -> DataFrame:
    """Run ``identify_languages`` per ``page_id``, using the main text, markup and ``url``."""
    declarations = (
        F.nullif(F.regexp_extract("html", pattern, 1), F.lit(""))
        for pattern in _LANGUAGE_DECLARATION_PATTERNS
    )
    texts_df = pages_df.select(
        "page_id",
        main_text(F.col("html")).alias("text"),
        F.coalesce(*declarations).alias("declared"),
        F.regexp_extract("url", _HOST, 1).alias("host"),
    )
    return identify_languages(texts_df, model, "page_id", weights)


def identify_documents(
    documents_df: DataFrame,
    model: TextModel,
    weights: EvidenceWeights = EvidenceWeights(),
) -> DataFrame:
    """Run ``identify_languages`` per ``doc_id``; ``lang`` is the declaration, ``source`` the host."""
    return identify_languages(
        _select_evidence(documents_df, F.col("doc_id")), model, "doc_id", weights
    )


def filter_by_language(
    documents_df: DataFrame,
    model: TextModel,
    wanted: Collection[str] | None = None,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Keep documents identified as a ``wanted`` language with at least ``min_confidence``.

    Documents are classified as in ``identify_documents``, and all columns are preserved. ``wanted``
    defaults to every language in the model. If the model is empty, the input is returned unchanged.
    """
    if not model.languages:
        return documents_df
    key = row_key("text", "lang", "source")
    is_wanted = F.col("language").isin(
        list(model.languages if wanted is None else wanted)
    )
    predictions_df = identify_languages(
        _select_evidence(documents_df, key.alias("key")), model, "key"
    )
    rejected_df = predictions_df.where(
        ~is_wanted | (F.col("confidence") < min_confidence)
    )
    return drop_rows(documents_df, rejected_df, key)


def _select_evidence(documents_df: DataFrame, id_column: Column) -> DataFrame:
    declared = F.col("lang").alias("declared")
    host = F.col("source").alias("host")
    return documents_df.select(id_column, "text", declared, host)


def _extract_primary_subtag(column: str) -> Column:
    """Extract the primary language subtag (``en`` from ``EN-us``), or null if absent or ``und``."""
    tag = F.lower(F.regexp_extract(column, r"^\s*([A-Za-z]{2,8})(?![A-Za-z])", 1))
    return F.when(~tag.isin("", UNDETERMINED), tag)


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter, and per-text offsets."""
    letters, offsets = to_lowercase_code_points(texts.to_pylist(), str.isalpha)
    hashes = np.zeros(len(letters), np.uint32)
    for shift in (1, 0, -1):
        hashes = (hashes + np.roll(letters, shift)) * np.uint32(0x9E3779B1)
    positions = np.flatnonzero(letters != 0)
    return (hashes[positions] >> (32 - _BUCKET_BITS)).astype(np.intp), np.searchsorted(
        positions, offsets
    )


def _text_posterior(text: Column, model: TextModel) -> Column:
    """Compute per-language likelihoods normalized to sum to 1, with the uniform baseline last.

    Returns null for text with no letters.
    """

    def compute_posteriors(texts: pa.Array) -> pa.Array:
        buckets, offsets = _hash_trigrams(texts)
        has_letters = np.diff(offsets) > 0
        log_scores = np.zeros((len(texts), len(model.languages) + 1))
        for language_id, log_ratios in enumerate(model.log_ratios):
            log_scores[has_letters, language_id] = np.add.reduceat(
                log_ratios[buckets], offsets[:-1][has_letters]
            )
        # Each letter appears in three trigrams, so divide by 3 to avoid overcounting it.
        posteriors = np.exp((log_scores - log_scores.max(axis=1, keepdims=True)) / 3)
        posteriors /= posteriors.sum(axis=1, keepdims=True)
        return pa.array(list(posteriors), pa.list_(pa.float64()), mask=~has_letters)

    return map_texts(text, compute_posteriors, "array<double>")


def _with_host_prior(
    evidence_df: DataFrame, languages: list[str], weights: EvidenceWeights
) -> DataFrame:
    """Add a leave-one-out ``prior``, since a row's own text already counts in the likelihood."""
    vote_sums = [F.sum(F.get("votes", index)) for index in range(len(languages))]
    scored_df = evidence_df.where(F.col("own").isNotNull()).withColumnRenamed(
        "own", "votes"
    )
    host_votes_df, metrics = observe_metrics(
        scored_df.groupBy("suffix", "domain", "host").agg(
            F.array(*vote_sums).alias("votes")
        ),
        bytes=F.count("*") * (8 * len(languages) + 64),
        **{f"votes_{index}": total for index, total in enumerate(vote_sums)},
    )
    host_votes_df = materialize(host_votes_df)
    corpus_prior = F.lit(
        [metrics.get[f"votes_{index}"] + 1.0 for index in range(len(languages))]
    )
    tld_languages = [
        (tld, lang) for lang in languages for tld in _COUNTRY_TLDS.get(lang, "").split()
    ]
    tld_hint = F.coalesce(
        *(F.when(F.col("suffix") == tld, lang) for tld, lang in tld_languages),
        F.lit(""),
    )

    result_df = evidence_df.withColumn(
        "prior", _apply_language_hint(corpus_prior, languages, tld_hint, weights.suffix)
    )
    for level in ("suffix", "domain", "host"):
        level_votes_df = host_votes_df.groupBy(level).agg(
            F.array(*vote_sums).alias("votes")
        )
        other_votes = F.zip_with(
            "votes", "own", lambda total, own: F.greatest(total - own, F.lit(0.0))
        )
        prior_scale = F.array_repeat(
            weights.prior_rows / _sum_weights("prior"), len(languages)
        )
        smoothed = F.zip_with(
            other_votes, F.zip_with("prior", prior_scale, _multiply), lambda a, b: a + b
        )
        result_df = lookup(
            result_df,
            level_votes_df,
            [level],
            "id",
            how="left",
            table_bytes=metrics.get["bytes"],
        )
        result_df = result_df.withColumn("prior", smoothed).drop("votes")
    return result_df


def _apply_language_hint(
    prior: Column, languages: list[str], hint: Column, reliability: float
) -> Column:
    """Reweight ``prior`` by a language hint that is correct with probability ``reliability``."""
    odds = reliability / (1 - reliability) * max(len(languages) - 1, 1)
    factors = F.array(
        *(F.when(hint == lang, odds).otherwise(1.0) for lang in languages)
    )
    return F.zip_with(prior, factors, _multiply)


def _multiply(a: Column, b: Column) -> Column:
    return a * b


def _sum_weights(column: str) -> Column:
    return F.aggregate(column, F.lit(0.0), lambda total, weight: total + weight)
