"""Test the class model against naive counts and the exchange algorithm for local optimality."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from eventmere.llm.class_model import fit_class_model, score_texts
from eventmere.llm.exchange import count_class_bigrams, exchange_classes
from tests.llm.samples import EDGE_CASE_DOCUMENTS, documents, make_prose
from tests.support import collect_tuples


def tokenise_text(text):
    return [word.decode() for word in (text or "").encode().lower().split()] + [""]


def test_exchange_algorithm_reaches_local_optimum():
    stream = np.random.default_rng(8).zipf(1.5, 3_000) % 14
    bigrams = np.zeros((14, 14))
    np.add.at(bigrams, (np.roll(stream, 1), stream), 1)

    def log_likelihood(assignments):
        table = count_class_bigrams(bigrams, assignments, 4)
        cells = table[table > 0]
        sizes = table.sum(axis=0)[table.any(axis=0)]
        return cells @ np.log(cells) - 2 * sizes @ np.log(sizes)

    assignments = exchange_classes(bigrams, 4, sweeps=50)
    assert list(assignments == 0) == [True] + [False] * 13
    moves = [
        np.where(np.arange(14) == w, c, assignments)
        for w in range(1, 14)
        for c in (1, 2, 3)
    ]
    assert max(map(log_likelihood, moves)) == pytest.approx(
        log_likelihood(assignments), abs=1e-5
    )


@pytest.mark.parametrize("common_words", [0, 50, 10**6])
def test_scores_match_reference_implementation(spark, common_words):
    training_rows = [
        *EDGE_CASE_DOCUMENTS,
        *((n, make_prose(n, 40, "de").title()) for n in range(10, 40)),
    ]
    model = fit_class_model(
        documents(spark, training_rows), 5, 30, 20, common_words=common_words
    )
    words = model.units.words.to_pylist()
    suffixes = model.units.endings.to_pylist()
    rare_classes = dict(collect_tuples(model.rare_classes))

    def get_class(token):
        if token in rare_classes:
            return rare_classes[token]
        if token in words:
            return model.unit_classes[2 + words.index(token)]
        if token[-3:] in suffixes:
            return model.unit_classes[2 + len(words) + suffixes.index(token[-3:])]
        return model.unit_classes[1] if token else 0

    stream = [token for row in training_rows for token in tokenise_text(row[1])]
    token_counts = Counter(stream)
    classes = list(map(get_class, stream))
    class_counts = Counter(classes)
    transition_counts = Counter(pairwise([0, *classes]))
    n_successors = Counter(prev_class for prev_class, _ in transition_counts)
    assert (model.n_tokens, model.n_types) == (len(stream), len(token_counts))

    def log_probability(prev_token, token):
        prev_class = get_class(prev_token)
        token_class = get_class(token)
        backoff = (
            (n_successors[prev_class] + 1)
            * (class_counts[token_class] + 1)
            / (len(stream) + 5)
        )
        transition_prob = (transition_counts[prev_class, token_class] + backoff) / (
            class_counts[prev_class] + n_successors[prev_class] + 1
        )
        return math.log10(
            transition_prob
            * (
                abs(token_counts[token] - 0.5) / (class_counts[token_class] + 0.5)
                if token
                else 1
            )
        )

    rows = [
        *EDGE_CASE_DOCUMENTS,
        (50, make_prose(50, 40, "de")),
        (51, make_prose(51, 40, "fr")),
    ]
    expected = []
    for doc_id, text, *_ in rows:
        tokens, total = tokenise_text(text), len(stream) + 0.5 * (len(token_counts) + 1)
        base_score = sum(
            math.log10((token_counts[token] + 0.5) / total) for token in tokens
        )
        score = sum(log_probability(*pair) for pair in pairwise(["", *tokens]))
        expected.append(
            (
                doc_id or 0,
                len(tokens),
                sum(t in token_counts for t in tokens),
                base_score,
                score,
            )
        )
    actual = collect_tuples(
        score_texts(documents(spark, rows), model).drop("perplexity").fillna(0)
    )
    assert np.array(sorted(actual)) == pytest.approx(np.array(sorted(expected)))


def test_learned_word_order_generalises_to_held_out_texts(spark):
    def make_sentences(seed, order):
        rng = random.Random(seed)
        return " ".join(f"{kind}{rng.randrange(9)}" for kind in order * 10)

    model = fit_class_model(
        documents(spark, [(n, make_sentences(n, "abc")) for n in range(60)]), 6
    )
    held_out_df = documents(
        spark, [(1, make_sentences(100, "abc")), (2, make_sentences(100, "cba"))]
    )
    ordered_row, reversed_row = (
        score_texts(held_out_df, model).orderBy("doc_id").collect()
    )
    assert ordered_row.score > ordered_row.base_score + 10
    assert reversed_row.score < reversed_row.base_score - 10
    assert ordered_row.perplexity == pytest.approx(9.3, rel=0.1)


def test_non_core_words_are_reassigned_from_suffix_class(spark):
    rng = random.Random(9)
    forms = ["0", "1", "2", "x-same", "y-same"]
    texts = [
        " ".join(kind + rng.choices(forms, [4, 4, 4, 1, 1])[0] for kind in "abc" * 20)
        for _ in range(60)
    ]
    model = fit_class_model(
        documents(spark, list(enumerate(texts))), classes=8, core_words=9
    )
    words = pa.array([kind + form for kind in "abc" for form in forms])
    a, b, c = map(set, model.unit_classes[model.units.of(words)].reshape(3, 5))
    assert not (a & b or a & c or b & c)


def test_frequent_words_are_reassigned_regardless_of_vocabulary_size(spark):
    def make_phrase(n):
        return f"{'ab'[n % 2]} {n:x}-ed {'cd'[n % 2]}"

    rows = [
        (n, " ".join(map(make_phrase, range(n, n + 1_000))))
        for n in range(0, 66_000, 1_000)
    ]
    rows.append((-1, "a x c b y d " * 20_000))
    training_df = documents(spark, rows).crossJoin(spark.range(30))
    model = fit_class_model(training_df, classes=7, core_words=6)
    assert len(model.units.words) + model.rare_classes.count() == 66_006
    word_classes = model.unit_classes[
        model.units.of(pa.array(f"{n:x}-ed" for n in range(66_000)))
    ]
    assert not set(word_classes[::2]) & set(word_classes[1::2])


def test_joined_and_broadcast_classes_give_same_model(spark):
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    broadcast_model, join_model = (
        fit_class_model(docs, 5, 10, 20, common_words=n) for n in (10**6, 0)
    )
    assert (
        broadcast_model.rare_classes.count() == 0
        and join_model.rare_classes.count() > 100
    )
    assert (broadcast_model.transitions == join_model.transitions).all()
    broadcast_scores, join_scores = (
        sorted(r.score for r in score_texts(docs, m).collect())
        for m in (broadcast_model, join_model)
    )
    assert broadcast_scores == pytest.approx(join_scores, rel=1e-9)


def test_empty_tables(spark):
    model = fit_class_model(documents(spark, []))
    assert score_texts(documents(spark, []), model).count() == 0
    (scored,) = score_texts(documents(spark, [(1, "two words")]), model).collect()
    assert (scored.n_tokens, scored.n_known, scored.base_score) == (3, 0, 0)
    assert -10 < scored.score < 0
