"""Score texts with a class-based bigram model (Brown et al., 1992).

P(word | previous word) = P(word's class | previous word's class) * P(word | its class)

Exact word counts for the training texts are kept in a distributed table. The most frequent words
are clustered first, one reassignment at a time. The remaining words above a frequency threshold are
then reassigned in parallel in a Spark aggregation (following Uszkoreit and Brants, 2008). Rare words
have too little context to cluster individually, so they are grouped by suffix, which also assigns
a class to unseen words.

Tasks receive the counts and classes of the most common words. They treat every other word as unseen
and fall back to its suffix class. Joins with the remaining counts and classes correct the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmere.llm.batches import (
    BATCH_BYTES,
    limit_arrow_batch_size,
    split_text_batches,
)
from eventmere.llm.corpus import text_or_empty
from eventmere.llm.exchange import count_class_bigrams, exchange_classes
from eventmere.operators.joins import salted_join
from eventmere.sources.scratch import Scratch, materialize

DISCOUNT = 0.5
UNIGRAM_PRIOR = 0.5

_END, _OTHER, _FIRST_WORD = 0, 1, 2
_SUFFIX_LENGTH = 3
_MIN_COUNT_TO_REASSIGN = 30
_BLOOM_FILTER_BITS = 2**26
_TOKEN_CONTEXTS_TYPE = (
    "array<struct<word: string, previous: string, before: int, own: int, after: int>>"
)
_PARTIAL_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double, "
    f"rare array<struct<word: string, uses: bigint>>, places {_TOKEN_CONTEXTS_TYPE}"
)


@dataclass(frozen=True)
class ClusteringUnits:
    """The units assigned to classes: end-of-text, a catch-all, each listed word and each suffix."""

    words: pa.Array
    endings: pa.Array

    def __len__(self) -> int:
        return _FIRST_WORD + len(self.words) + len(self.endings)

    def of(self, words: pa.Array) -> np.ndarray:
        """Return the unit id of each word."""
        suffix_index = pc.index_in(
            pc.utf8_slice_codeunits(words, -_SUFFIX_LENGTH), self.endings
        )
        unit_index = pc.coalesce(
            pc.index_in(words, self.words), pc.add(suffix_index, len(self.words))
        )
        return pc.add(unit_index, _FIRST_WORD).fill_null(_OTHER).to_numpy()

    def stream(
        self, words: pa.DictionaryArray, text_indices: np.ndarray, n_texts: int
    ) -> np.ndarray:
        """Return the unit id of every token in a batch, including end-of-text tokens."""
        unit_ids = np.full(len(words) + n_texts, _END)
        unit_ids[np.arange(len(words)) + text_indices] = self.of(words.dictionary)[
            words.indices.to_numpy()
        ]
        return unit_ids


@dataclass(frozen=True)
class _Sieve:
    """A Bloom filter that removes most non-matching words before a join."""

    bits: np.ndarray

    @classmethod
    def of(cls, words_df: DataFrame) -> "_Sieve":
        """Build a Bloom filter from the ``word`` column."""
        n_bits = min(64 * (words_df.count() + 1), _BLOOM_FILTER_BITS)

        def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    [*cls._hash(batch["word"], n_bits)], ["slot", "bit"]
                )

        hashed = words_df.select("word").mapInArrow(
            hash_words, "slot bigint, bit bigint"
        )
        slot_masks = _collect_record_batch(hashed.groupBy("slot").agg(F.bit_or("bit")))
        bits = np.zeros(n_bits // 64, np.int64)
        bits[slot_masks[0].to_numpy()] = slot_masks[1].to_numpy()
        return cls(bits)

    def passes(self, words: pa.DictionaryArray) -> np.ndarray:
        """Test each word for membership. False positives are possible."""
        if not self.bits.any():
            return np.zeros(len(words), bool)
        slots, bits = self._hash(words.dictionary, 64 * len(self.bits))
        return (self.bits[slots] & bits != 0)[words.indices.to_numpy()]

    @staticmethod
    def _hash(words: pa.Array, n_bits: int) -> tuple[np.ndarray, np.ndarray]:
        word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        positions = (hash_array(word_bytes, categorize=False) % n_bits).astype(np.int64)
        return positions // 64, 1 << positions % 64


@dataclass(frozen=True)
class ClassModel:
    """A fitted model. The fit parameters bound the size of all but the two ``rare_`` tables.

    ``rare_classes`` holds the ``word_class`` of each reassigned ``word`` that is not in ``units``.
    """

    units: ClusteringUnits
    unit_classes: np.ndarray
    transitions: np.ndarray
    common_counts: pa.RecordBatch
    rare_counts: DataFrame
    rare_classes: DataFrame
    n_tokens: int
    n_types: int


def fit_class_model(
    documents: DataFrame,
    classes: int = 48,
    core_words: int = 1500,
    max_suffixes: int = 1000,
    sweeps: int = 6,
    common_words: int = 2**18,
) -> ClassModel:
    """Count all words and bigrams in the ``text`` column and cluster the words into ``classes``.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended; a
    null text has only that token. The initial clustering uses up to ``core_words`` words and
    ``max_suffixes`` suffixes. Every other word with at least 30 occurrences is assigned a class from
    its own bigrams. ``common_words`` limits how many counts and classes are sent to every task
    instead of being joined, and does not affect scores.
    """
    if classes < 2:
        raise ValueError(
            "The model needs a class for the end of a text and one for words"
        )
    limit_arrow_batch_size(documents.sparkSession)
    texts = documents.select(text_or_empty().alias("text"))
    partial_counts = texts.mapInArrow(_count_words, "word string, count bigint")
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    # Safe to collect: N tokens produce fewer than sqrt(2N) distinct counts.
    histogram = sorted(
        counts.groupBy("count").agg(F.count("*")).collect(), reverse=True
    )
    frequencies, type_counts = np.array(histogram, np.int64).reshape(-1, 2).T
    words = counts.where(F.col("word") != "")
    count = F.col("count")
    is_core, is_common = (
        count > int(frequencies[type_counts.cumsum() > max_words].max(initial=1))
        for max_words in (core_words, common_words)
    )
    top_suffixes = (
        words.where(~is_core)
        .groupBy(F.right("word", F.lit(_SUFFIX_LENGTH)).alias("ending"))
        .agg(F.sum("count").alias("count"))
        .orderBy(count.desc(), "ending")
        .limit(max_suffixes)
    )
    units = ClusteringUnits(
        _collect_record_batch(words.where(is_core))[0].sort(),
        _collect_record_batch(top_suffixes)[0],
    )
    unit_classes, transitions = _cluster_units(texts, units, classes, sweeps)
    candidates = words.where(~is_core & (count >= _MIN_COUNT_TO_REASSIGN))
    reassigned = materialize(
        _reassign_words(texts, candidates, units, unit_classes, transitions)
    )
    common_classes = _collect_record_batch(reassigned.where(is_common))
    unit_classes = np.insert(
        unit_classes,
        _FIRST_WORD + len(units.words),
        common_classes["word_class"].to_numpy(),
    )
    units = ClusteringUnits(
        pa.concat_arrays([units.words, common_classes["word"]]), units.endings
    )
    rare_classes = reassigned.where(~is_common).drop("count")
    return ClassModel(
        units,
        unit_classes,
        _count_transitions(texts, units, unit_classes, classes, rare_classes),
        common_counts=_collect_record_batch(words.where(is_common)),
        rare_counts=words.where(~is_common),
        rare_classes=rare_classes,
        n_tokens=int(frequencies @ type_counts),
        n_types=int(type_counts.sum()),
    )


def score_texts(documents: DataFrame, model: ClassModel) -> DataFrame:
    """Score each document with a fitted model.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.
    ``score`` is the log10 probability of the full text under the model, and ``base_score`` is the
    same under a unigram model with additive smoothing. A null or empty text is a single end-of-text
    token. Duplicate rows and rows with null ids are scored individually, other columns are ignored,
    and empty input gives empty output. A model fitted on empty input still gives finite scores.
    """
    units = model.units
    unit_classes = model.unit_classes
    log_transitions = _compute_log_transitions(model.transitions)
    unigram_total = model.n_tokens + UNIGRAM_PRIOR * (model.n_types + 1)
    n_end_tokens = model.transitions[_END].sum()
    broadcast_counts = documents.sparkSession.sparkContext.broadcast(
        model.common_counts
    )
    bloom_filter = _Sieve.of(model.rare_classes)

    def compute_partial_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, BATCH_BYTES):
            (words, text_indices), n_texts = _split_words(batch["text"]), len(batch)
            n_tokens = np.bincount(text_indices, minlength=n_texts) + 1
            token_classes = unit_classes[units.stream(words, text_indices, n_texts)]
            transition_scores = log_transitions[
                np.roll(token_classes, 1), token_classes
            ]
            common_indices = pc.index_in(
                words.dictionary, broadcast_counts.value["word"]
            )
            counts = (
                broadcast_counts.value["count"]
                .take(common_indices)
                .fill_null(0)
                .to_numpy()
            )
            word_ids = words.indices.to_numpy()
            n_known, base_scores, emission_scores = (
                np.bincount(text_indices, word_values[word_ids], n_texts)
                for word_values in (
                    counts > 0,
                    np.log10((counts + UNIGRAM_PRIOR) / unigram_total),
                    np.log10(np.where(counts > 0, counts - DISCOUNT, DISCOUNT)),
                )
            )
            is_rare = (counts == 0)[word_ids]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": n_tokens,
                    "n_known": n_known.astype(np.int64) + (n_end_tokens > 0),
                    "base_score": base_scores
                    + np.log10((n_end_tokens + UNIGRAM_PRIOR) / unigram_total),
                    "score": emission_scores
                    + np.add.reduceat(transition_scores, n_tokens.cumsum() - n_tokens),
                    "rare": _count_words_per_text(
                        words.filter(is_rare), text_indices[is_rare], n_texts
                    ),
                    "places": _extract_token_contexts(
                        words, text_indices, n_texts, token_classes, bloom_filter
                    ),
                }
            )

    texts = documents.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    partial_scores = texts.mapInArrow(compute_partial_scores, _PARTIAL_SCORES_SCHEMA)
    scratch = Scratch(documents.sparkSession)
    # Materialize the row ids before using them so that task retries can't change them.
    partial_scores = scratch.keep(
        partial_scores.withColumn("row", F.monotonically_increasing_id())
    )
    count, occurrences = F.col("count"), F.col("uses")
    corrections = {
        "n_known": occurrences,
        "base_score": occurrences * F.log10(count / UNIGRAM_PRIOR + 1),
        "score": occurrences * F.log10(count / DISCOUNT - 1),
    }
    rare_words = salted_join(
        partial_scores.select("row", F.inline("rare")),
        model.rare_counts,
        ["word"],
        "row",
    )
    count_corrections = rare_words.select(
        "row", *(value.alias(name) for name, value in corrections.items())
    )
    transition_score = F.get(_array_literal(log_transitions.ravel()), F.col("cell"))
    class_corrections = _compute_bigram_deltas(
        partial_scores, model.rare_classes, len(log_transitions), scratch
    )
    class_corrections = class_corrections.select(
        "row", (count * transition_score).alias("score")
    )
    row_corrections = (
        count_corrections.unionByName(class_corrections, allowMissingColumns=True)
        .groupBy("row")
        .agg(*(F.sum(name).alias(f"more_{name}") for name in corrections))
    )
    totals = [
        (F.col(n) + F.coalesce(f"more_{n}", F.lit(0))).alias(n) for n in corrections
    ]
    scores = (
        partial_scores.drop("rare")
        .join(row_corrections, "row", "left")
        .select("doc_id", "n_tokens", *totals)
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def _split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize texts, returning the dictionary-encoded words and each word's text index."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    is_nonempty = pc.not_equal(words, "")
    text_indices = pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy()
    return words.filter(is_nonempty).dictionary_encode(), text_indices


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-batch word counts, using the empty string as the end-of-text token."""
    for batch in split_text_batches(batches, BATCH_BYTES):
        words, _ = _split_words(batch["text"])
        yield pa.record_batch(
            {"word": words.dictionary, "count": np.bincount(words.indices)}
        )
        end_token = pa.array([""], words.dictionary.type)
        yield pa.record_batch({"word": end_token, "count": [len(batch)]})


def _cluster_units(
    texts: DataFrame, units: ClusteringUnits, classes: int, sweeps: int
) -> tuple[np.ndarray, np.ndarray]:
    bigrams = _count_bigrams(texts, units)
    unit_classes = exchange_classes(bigrams, classes, sweeps)
    return unit_classes, count_class_bigrams(bigrams, unit_classes, classes)


def _reassign_words(
    texts: DataFrame,
    candidates: DataFrame,
    units: ClusteringUnits,
    unit_classes: np.ndarray,
    transitions: np.ndarray,
) -> DataFrame:
    """Assign each candidate ``word`` the most likely ``word_class`` given its neighbours."""
    classes = len(transitions)
    bloom_filter = _Sieve.of(candidates)

    def count_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, BATCH_BYTES):
            words, text_indices = _split_words(batch["text"])
            token_classes = unit_classes[units.stream(words, text_indices, len(batch))]
            selected = np.flatnonzero(bloom_filter.passes(words))
            positions = selected + text_indices[selected]
            row_offsets = (
                2 * classes * words.indices.to_numpy()[selected].astype(np.int64)
            )
            cells = np.append(
                row_offsets + token_classes[positions - 1],
                row_offsets + classes + token_classes[positions + 1],
            )
            cells, counts = np.unique(cells, return_counts=True)
            word_ids, starts = np.unique(cells // (2 * classes), return_index=True)
            columns = [
                values.astype(np.int32) for values in (cells % (2 * classes), counts)
            ]
            list_arrays = [
                pa.ListArray.from_arrays(np.append(starts, len(cells)), c)
                for c in columns
            ]
            yield pa.record_batch(
                [words.dictionary.take(word_ids), *list_arrays],
                ["word", "cell", "uses"],
            )

    # A cell index encodes a neighbour's side (left or right) and class.
    log_transitions = _compute_log_transitions(transitions)
    cell = F.col("cell")
    log_likelihoods = [
        F.sum(
            F.col("uses")
            * F.get(
                _array_literal(
                    np.append(log_transitions[:, class_id], log_transitions[class_id])
                ),
                cell,
            )
        )
        for class_id in range(1, classes)
    ]
    # Even frequent words have only one row per batch, so both aggregations can share one shuffle.
    best_classes = (
        texts.mapInArrow(
            count_neighbours, "word string, cell array<int>, uses array<int>"
        )
        .repartition("word")
        .select("word", F.inline(F.arrays_zip("cell", "uses")))
        .groupBy("word", "cell")
        .agg(F.sum("uses").alias("uses"))
        .groupBy("word")
        .agg(F.array(*log_likelihoods).alias("fits"))
        .withColumn(
            "word_class", F.array_position("fits", F.array_max("fits")).cast("int")
        )
    )
    return candidates.join(best_classes.drop("fits"), "word")


def _compute_log_transitions(transitions: np.ndarray) -> np.ndarray:
    """Return log10(P(class | previous class) / total weight of the words in the class).

    Transition probabilities are interpolated with the class priors (Witten-Bell smoothing). A
    word's weight is its count minus ``DISCOUNT``. For a class with n observed words, the reserved
    mass is split evenly among n + 1 unseen words. The end-of-text token has its own class.
    """
    class_counts = transitions.sum(axis=0)
    priors = (class_counts + 1) / (class_counts + 1).sum()
    prior_weights = np.count_nonzero(transitions, axis=1)[:, None] + 1
    probabilities = (transitions + prior_weights * priors) / (
        class_counts[:, None] + prior_weights
    )
    return np.log10(probabilities / np.append(1, class_counts[1:] + DISCOUNT))


def _count_bigrams(texts: DataFrame, units: ClusteringUnits) -> np.ndarray:
    """Return the unit bigram count matrix, pre-aggregating each partition before the shuffle."""
    n_units = len(units)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_units**2, np.int64)
        for batch in split_text_batches(batches, BATCH_BYTES):
            unit_ids = units.stream(*_split_words(batch["text"]), len(batch))
            np.add.at(counts, np.roll(unit_ids, 1) * n_units + unit_ids, 1)
        for cells in np.array_split(np.flatnonzero(counts), 16):
            yield pa.record_batch({"cell": cells, "count": counts[cells]})

    return _sum_cell_counts(
        texts.mapInArrow(count_partition, "cell bigint, count bigint"), n_units
    )


def _count_transitions(
    texts: DataFrame,
    units: ClusteringUnits,
    unit_classes: np.ndarray,
    classes: int,
    rare_classes: DataFrame,
) -> np.ndarray:
    """Return the class transition count matrix."""
    bloom_filter = _Sieve.of(rare_classes)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, BATCH_BYTES):
            (words, text_indices), n_texts = _split_words(batch["text"]), len(batch)
            token_classes = unit_classes[units.stream(words, text_indices, n_texts)]
            counts = np.bincount(np.roll(token_classes, 1) * classes + token_classes)
            # Store the counts for the whole batch in its first row.
            counts = pa.ListArray.from_arrays([0] + [len(counts)] * n_texts, counts)
            contexts = _extract_token_contexts(
                words, text_indices, n_texts, token_classes, bloom_filter
            )
            yield pa.record_batch({"counts": counts, "places": contexts})

    with Scratch(texts.sparkSession) as scratch:
        partial_counts = texts.mapInArrow(
            count_partition, f"counts array<bigint>, places {_TOKEN_CONTEXTS_TYPE}"
        )
        partial_counts = scratch.keep(
            partial_counts.withColumn("row", F.monotonically_increasing_id())
        )
        deltas = _compute_bigram_deltas(
            partial_counts, rare_classes, classes, scratch
        ).drop("row")
        cell_counts = partial_counts.select(
            F.posexplode("counts").alias("cell", "count")
        )
        return _sum_cell_counts(cell_counts.union(deltas), classes)


def _sum_cell_counts(cell_counts: DataFrame, size: int) -> np.ndarray:
    """Sum ``count`` by the flat index ``cell`` and collect the totals into a square matrix."""
    matrix = np.zeros(size**2)
    for batch in cell_counts.groupBy("cell").agg(F.sum("count")).toArrow().to_batches():
        matrix[batch[0].to_numpy()] = batch[1].to_numpy()
    return matrix.reshape(size, size)


def _extract_token_contexts(
    words: pa.DictionaryArray,
    text_indices: np.ndarray,
    n_texts: int,
    token_classes: np.ndarray,
    bloom_filter: _Sieve,
) -> pa.ListArray:
    """Return each text's tokens that match ``bloom_filter``, with their own and adjacent classes.

    ``previous`` is the preceding word if it also matches the filter, and null otherwise.
    """
    selected = np.flatnonzero(bloom_filter.passes(words))
    positions = selected + text_indices[selected]
    decoded_words = words.take(selected).dictionary_decode()
    previous_indices = pa.array(
        np.arange(len(positions)) - 1, mask=np.diff(positions, prepend=-2) > 1
    )
    columns = {"word": decoded_words, "previous": decoded_words.take(previous_indices)}
    for name, shift in (("before", -1), ("own", 0), ("after", 1)):
        columns[name] = token_classes[positions + shift].astype(np.int32)
    offsets = np.searchsorted(text_indices[selected], np.arange(n_texts + 1))
    return pa.ListArray.from_arrays(offsets, pa.record_batch(columns).to_struct_array())


def _compute_bigram_deltas(
    partial_results: DataFrame, rare_classes: DataFrame, classes: int, scratch: Scratch
) -> DataFrame:
    """Return the class bigram count deltas caused by reassigning the words in ``places``.

    The output columns are ``row``, ``cell`` and ``count``. A bigram's first word is reassigned
    before its second, so the deltas sum correctly even when both words change class.
    """
    contexts = partial_results.select("row", F.inline("places"))
    reassigned = salted_join(contexts, rare_classes, ["word"], "row")
    # With no previous word, use the word itself as the join key, as null keys would cause skew.
    reassigned = reassigned.withColumn("word", F.coalesce("previous", "word"))
    previous_classes = rare_classes.withColumnRenamed("word_class", "previous_class")
    reassigned = salted_join(
        scratch.keep(reassigned), previous_classes, ["word"], "row", "left"
    )
    previous_class = F.coalesce(
        F.when(F.col("previous").isNotNull(), F.col("previous_class")), "before"
    )
    deltas = [
        F.struct(cell.alias("cell"), F.lit(delta).alias("count"))
        for word_class, delta in ((F.col("own"), -1), (F.col("word_class"), 1))
        for cell in (
            previous_class * classes + word_class,
            word_class * classes + F.col("after"),
        )
    ]
    return reassigned.select("row", F.inline(F.array(*deltas)))


def _array_literal(values: np.ndarray) -> Column:
    """Build a numeric array from one literal; ``lit`` would make a JVM call per element."""
    return F.split(F.lit(" ".join(map(repr, values.tolist()))), " ").cast(
        "array<double>"
    )


def _count_words_per_text(
    words: pa.DictionaryArray, text_indices: np.ndarray, n_texts: int
) -> pa.ListArray:
    """Return each text's distinct words and their occurrence counts."""
    packed_keys, counts = np.unique(
        text_indices << 32 | words.indices.to_numpy(), return_counts=True
    )
    entries = pa.record_batch(
        {"word": words.dictionary.take(packed_keys & 0xFFFFFFFF), "uses": counts}
    )
    offsets = np.searchsorted(packed_keys >> 32, np.arange(n_texts + 1))
    return pa.ListArray.from_arrays(offsets, entries.to_struct_array())


def _collect_record_batch(df: DataFrame) -> pa.RecordBatch:
    table = df.toArrow()
    return pa.record_batch(
        [column.combine_chunks() for column in table], table.column_names
    )
