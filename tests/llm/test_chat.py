"""Tests for chat windows, verified by parsing them in plain Python. All turns are synthetic."""

import random
import re
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from eventmere.llm.chat import (
    TOKENS_PER_TURN,
    escape,
    format_conversations,
    parse_turns,
    unescape,
)
from tests.llm.samples import with_clashing_columns
from tests.support import create_df, collect_tuples

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def collect_windows(spark, rows, **options):
    turns = with_clashing_columns(create_df(spark, TURN_SCHEMA, rows))
    windows = (
        format_conversations(turns, count_tokens=F.length, **options)
        .toArrow()
        .to_pylist()
    )
    return sorted(
        windows, key=lambda window: (window["conv_id"] or 0, window["first_turn"])
    )


def turns_in(window):
    return re.findall(r"<turn>(.*?)<say>(.*?)</turn>\n", window["text"], re.DOTALL)


def extract_loss_targets(window):
    return [
        window["text"][span["start"] :][: span["length"]]
        for span in window["loss_spans"]
    ]


def count_turn_tokens(turns):
    return sum(len(text) + TOKENS_PER_TURN for _, text in turns)


def test_windows_respect_token_budget_repeat_history_and_train_on_each_response_once(
    spark,
):
    rng, conversations = random.Random(1), {}
    for conv_id, length in enumerate([1, 2, 5, 9, 30, 30, 1_500]):
        roles = ["system"] * (conv_id % 2 == 0) + ["user", "assistant"] * length
        sizes = [
            8,
            *rng.choices(
                [0, 2, 5, 12, 40, 70, 150], [2, 9, 9, 9, 2, 1, 1], k=len(roles)
            ),
        ]
        conversations[conv_id] = [
            (r, "".join(rng.choices("ab é😀\n", k=n))) for r, n in zip(roles, sizes)
        ]
    rows = [
        (c, 3 * n, *turn)
        for c, conversation in conversations.items()
        for n, turn in enumerate(conversation)
    ]
    all_windows = collect_windows(
        spark, rng.sample(rows, len(rows)), budget=100, history=30
    )

    assert {window["conv_id"] for window in all_windows} == set(conversations)
    for conv_id, windows in groupby(all_windows, key=lambda window: window["conv_id"]):
        conversation, seen, history = conversations[conv_id], [], []
        for window in windows:
            turns = turns_in(window)
            repeated, new = turns[: window["n_repeated"]], turns[window["n_repeated"] :]
            system = conversation[:1] if seen and conversation[0][0] == "system" else []
            while history and count_turn_tokens(history) > min(
                30, 100 - count_turn_tokens(system + new)
            ):
                history = history[1:]
            assert repeated == system + history
            assert (window["first_turn"], window["n_new"]) == (len(seen), len(new))
            assert extract_loss_targets(window) == [
                text for role, text in new if role == "assistant"
            ]
            assert (window["n_tokens"], window["over_budget"]) == (
                count_turn_tokens(turns),
                count_turn_tokens(turns) > 100,
            )
            assert not window["over_budget"] or len(new) == 1
            seen = seen + new
            history = [turn for turn in new if turn[0] != "system"]
            assert window["is_last"] == (len(seen) == len(conversation))
        assert seen == conversation


def test_escaping_covers_all_delimiters_and_round_trips(spark):
    rng = random.Random(2)
    fragments = [
        "<",
        "\\",
        "/",
        "turn>",
        "say>",
        "<turn>",
        "</turn>\n",
        "<say>",
        "$1",
        "x",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(2_000)]
    escaped = escape(F.col("text"))
    df = create_df(spark, "text string", zip(texts)).select(
        "text", escaped, unescape(escaped)
    )
    for text, escaped_text, unescaped_text in collect_tuples(df):
        assert unescaped_text == text
        assert not re.search("</?turn>|<say>", escaped_text)

    turns = [(1, turn_index, text, text) for turn_index, text in enumerate(texts[:50])]
    formatted = format_conversations(create_df(spark, TURN_SCHEMA, turns))
    ((parsed,),) = collect_tuples(formatted.select(parse_turns(F.col("text"))))
    assert parsed == [{"role": text, "text": text} for text in texts[:50]]


def test_nulls_ties_and_duplicates_are_ordered_deterministically(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "assistant", "twice"),
        (None, 1, "assistant", "twice"),
        (None, 1, "user", None),
        (None, 0, None, ""),
        (2, 0, "system", "x" * 200_000),
        (2, 1, "assistant", "whole"),
    ]
    null_id_window, long_window = collect_windows(spark, rows)
    assert turns_in(null_id_window) == [
        ("", ""),
        ("user", ""),
        *[("assistant", "twice")] * 2,
        ("user", "last"),
    ]
    assert turns_in(long_window) == [("system", "x" * 200_000), ("assistant", "whole")]
    assert (long_window["over_budget"], extract_loss_targets(long_window)) == (
        True,
        ["whole"],
    )


def test_short_conversations_are_shuffled_once(spark, capsys):
    rows = [(conv_id, turn, "user", "hi") for conv_id in range(40) for turn in range(3)]
    format_conversations(create_df(spark, TURN_SCHEMA, rows)).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_handles_empty_input_avoids_python_udfs_and_validates_history(spark, capsys):
    assert collect_windows(spark, []) == []
    format_conversations(
        create_df(spark, TURN_SCHEMA, [(1, 0, "user", "hi")])
    ).explain()
    assert not re.search("Python|Pandas|InArrow", capsys.readouterr().out)
    with pytest.raises(ValueError, match="twice the history"):
        collect_windows(spark, [], budget=100, history=51)
