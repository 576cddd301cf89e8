"""Test the CRF against brute force, and toxicity scoring on held-out texts with made-up insults."""

import random
from itertools import product

import numpy as np
import pytest

from eventmere.llm.crf import forward_backward
from eventmere.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_tagger,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_prose,
    with_clashing_columns,
)
from tests.support import collect_multiset, create_df, collect_tuples

LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_toxic_text(seed, suffixes):
    rng = random.Random(seed)
    words = make_prose(seed).split()
    for _ in range(3):
        words.insert(
            rng.randrange(60), rng.choice(["blork", f"grum{rng.choice(suffixes)}"])
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, make_prose(n) if n % 5 else make_toxic_text(n, "abcdef"))
        for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [(0, 0), (1, None), (None, 1)]
    return fit_toxicity(
        documents(spark, rows),
        with_clashing_columns(create_df(spark, LABELS_SCHEMA, labels)),
    )


@pytest.mark.parametrize("coupling", [-3.0, 0.0, 6.0])
def test_forward_backward_matches_brute_force(coupling):
    scores = np.random.default_rng(7).normal(-1, 3, 11)
    has_next = np.array([1, 1, 1, 0, 0, 1, 1, 1, 1, 1, 0], bool)
    taggings = np.array(list(product([0, 1], repeat=11)))
    pair_counts = (taggings * np.roll(taggings, -1, axis=1)) @ has_next
    weights = np.exp(taggings @ scores + coupling * pair_counts)

    result = forward_backward(np.tile(scores, 300), coupling, np.tile(has_next, 300))
    assert result.marginals == pytest.approx(
        np.tile(weights @ taggings / weights.sum(), 300)
    )
    assert result.neighbours == pytest.approx(
        300 * weights @ pair_counts / weights.sum()
    )
    assert result.log_partition == pytest.approx(300 * np.log(weights.sum()))


def test_classifies_held_out_texts_with_unseen_word_forms(spark, model):
    rows = [
        (n, make_prose(n) if n % 2 else make_toxic_text(n, "uvwxyz"))
        for n in range(1_000, 1_200)
    ]
    predictions_df = score_toxicity(documents(spark, rows), model).select(
        "doc_id", "predicted"
    )
    assert collect_multiset(predictions_df) == collect_multiset(
        (n, 1 - n % 2) for n, _ in rows
    )


def test_spans_use_code_point_offsets_in_short_and_long_texts(spark, model):
    long_text = make_prose(1, 30_000)
    rows = [(1, "😀 İ thing, BLORK! thing"), (2, f"{long_text} blork"), (3, "blork")]
    scored_rows = sorted(
        collect_tuples(score_toxicity(documents(spark, rows).coalesce(1), model))
    )
    assert [[tuple(span.values()) for span in row[-1]] for row in scored_rows] == [
        [(11, 16)],
        [(len(long_text) + 1, len(long_text) + 6)],
        [(0, 5)],
    ]


def test_tagger_learns_context_dependent_phrases_from_token_labels(spark):
    phrases = [
        (["wet", "sock"], True),
        (["wet", "day"], False),
        (["one", "sock"], False),
    ]
    clean_tags = [False] * 3
    sequences = [
        (
            [*make_prose(n, 3).split(), *words, *make_prose(-n, 3).split()],
            [*clean_tags, tag, tag, *clean_tags],
        )
        for n, (words, tag) in enumerate(phrases * 60)
    ]
    tagger = fit_tagger(
        create_df(spark, "words array<string>, tags array<boolean>", sequences)
    )
    text = "thing wet day thing one sock thing wet sock thing"
    ((*_, spans),) = collect_tuples(
        score_toxicity(documents(spark, [(1, text)]), ToxicityModel(tagger))
    )
    assert [text[span["start"] : span["stop"]] for span in spans] == ["wet sock"]


def test_detects_insult_inside_long_compound_word(spark):
    # The compound words and the embedded insult are synthetic.
    def make_text(n):
        infix = "blork" if n % 5 == 0 else make_prose(-n, 1)
        compounds = (
            f"thingamajig{make_prose(n + k, 1)}{infix}{make_prose(n - k, 1)}"
            for k in (7, 8, 9)
        )
        return " ".join(
            f"{make_prose(3 * n + k, 9)} {word}" for k, word in enumerate(compounds)
        )

    labels_df = create_df(
        spark, LABELS_SCHEMA, [(n, int(n % 5 == 0)) for n in range(300)]
    )
    model = fit_toxicity(
        documents(spark, [(n, make_text(n)) for n in range(300)]), labels_df
    )
    held_out_df = documents(spark, [(n, make_text(n)) for n in range(1_000, 1_100)])
    predictions_df = score_toxicity(held_out_df, model).select("doc_id", "predicted")
    assert collect_multiset(predictions_df) == collect_multiset(
        (n, int(n % 5 == 0)) for n in range(1_000, 1_100)
    )


def test_keeps_edge_case_documents_and_drops_only_toxic_ones(spark, model):
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_DOCUMENTS,
            (1, make_toxic_text(1, "a")),
            (None, make_toxic_text(2, "b")),
        ],
    )
    scores = [score for _, score, *_ in collect_tuples(score_toxicity(docs_df, model))]
    assert len(scores) == len(EDGE_CASE_DOCUMENTS) + 2 and all(
        0 <= score <= 1 for score in scores
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert collect_multiset(
        row[:5] for row in collect_tuples(filtered_df)
    ) == collect_multiset(EDGE_CASE_DOCUMENTS)
    assert score_toxicity(documents(spark, []), model).count() == 0


@pytest.mark.parametrize("labels", [[], [(1, 0), (4, 0), (5, 0)]])
def test_model_trained_without_toxic_examples_drops_nothing(spark, labels):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    model = fit_toxicity(docs_df, create_df(spark, LABELS_SCHEMA, labels))
    assert drop_toxic(docs_df, model).count() == len(EDGE_CASE_DOCUMENTS)
