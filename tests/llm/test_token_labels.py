"""Test detection of words that indicate toxicity. All texts and toxic words are synthetic."""

from itertools import count
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from eventmere.llm.corpus import extract_words
from eventmere.llm.token_labels import find_toxic_words
from eventmere.session import default_settings
from eventmere.sources.scratch import Scratch
from tests.support import NO_BROADCAST_CONF, create_df, collect_tuples

EDGE_CASE_ROWS = [
    (True, None),
    (False, None),
    (True, ""),
    (False, "?!"),
    (None, "blork"),
]

_unique_chars = map(chr, count(0x4E00))


def uses(word, toxic=0, clean=0):
    """Return the given numbers of toxic and clean rows, each pairing ``word`` with a unique token."""
    return [(n < toxic, f"{word} {next(_unique_chars)}") for n in range(toxic + clean)]


def create_labeled_words_df(spark, rows):
    labeled_df = create_df(spark, "toxic boolean, text string", rows)
    return labeled_df.select("toxic", extract_words(F.col("text")).alias("words"))


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"]
)
def test_aggregates_rare_variants_and_ignores_duplicates_and_similar_clean_words(
    spark, settings
):
    variants = [f"grum{suffix}" for suffix in "abcdef"]
    rows = [
        *uses("thing", toxic=5, clean=400),
        *uses("blork", toxic=40),
        *uses("fork", clean=2),
        *(row for variant in variants for row in uses(variant, toxic=3)),
        *uses("grumz", clean=1),
        *uses("spam", toxic=1) * 50,
        *EDGE_CASE_ROWS,
    ]
    with default_settings(spark, settings), Scratch(spark) as scratch:
        toxic_words = sorted(
            word
            for (word,) in collect_tuples(
                find_toxic_words(create_labeled_words_df(spark, rows), scratch)
            )
        )
    assert toxic_words == ["blork", *variants, "grumz"]


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS, uses("thing", clean=20)])
def test_finds_no_words_without_toxic_occurrences(spark, rows):
    with Scratch(spark) as scratch:
        assert (
            find_toxic_words(create_labeled_words_df(spark, rows), scratch).count() == 0
        )


def test_subwords_are_aggregated_or_filtered_before_shuffle(spark, capsys):
    rows = uses("blork", toxic=40) + uses("thing", clean=400)
    with Scratch(spark) as scratch, patch.object(
        scratch, "keep", wraps=scratch.keep
    ) as keep_spy:
        find_toxic_words(create_labeled_words_df(spark, rows), scratch).explain()
        for call in keep_spy.call_args_list:
            call.args[0].explain()
    *plans_above_explode, _ = capsys.readouterr().out.split("Generate explode(")
    assert plans_above_explode
    for plan in plans_above_explode:
        before_shuffle = plan.rpartition("Exchange hashpartitioning")[2]
        assert "partial_sum" in before_shuffle or "BroadcastHashJoin" in before_shuffle
