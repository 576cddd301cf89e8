"""Test spaced-seed search against brute-force alignment, using synthetically edited texts."""

import random
import re

import pytest

from eventmere.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from eventmere.session import default_settings
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_prose,
    with_clashing_columns,
)
from tests.support import NO_BROADCAST_CONF, collect_multiset, create_df, collect_tuples


def benchmark(spark, rows):
    return with_clashing_columns(create_df(spark, "item_id bigint, text string", rows))


def find_all_overlaps(doc, item, min_matches, window=15):
    for shift in range(-len(item), len(doc)):
        match_positions = [
            pos
            for pos, word in enumerate(item, shift)
            if 0 <= pos < len(doc) and doc[pos] == word
        ]
        starts = range(-window, len(doc)) if len(match_positions) >= min_matches else ()
        if any(
            sum(start <= pos < start + window for pos in match_positions) >= min_matches
            for start in starts
        ):
            yield shift


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF])
def test_spaced_seed_search_matches_brute_force(spark, settings):
    rng = random.Random(3)
    items = [
        make_prose(100 + size, size).split() for size in (6, 9, 12, 14, 15, 16, 40)
    ]
    texts = []
    for seed in range(250):
        passage = list(rng.choice(items))
        for pos in rng.sample(
            range(len(passage)), rng.randrange(len(passage) // 3 + 2)
        ):
            passage[pos] = "replaced"
        head, tail = (
            make_prose(seed + n, rng.choice([0, 20])).split() for n in (1_000, 2_000)
        )
        texts.append(head + passage[rng.choice([0, 0, 2]) :] + tail)
    min_matches = [SpacedSeeds().matches_needed(len(item)) for item in items]
    assert min_matches == [6, 8, 10, 12, 12, 12, 12]
    expected = [
        (doc_id, item_id, shift)
        for doc_id, doc in enumerate(texts)
        for item_id, item in enumerate(items)
        for shift in find_all_overlaps(doc, item, min_matches[item_id])
    ]
    assert 80 < len(expected) < 200

    docs = documents(spark, list(enumerate(", ".join(text).upper() for text in texts)))
    with default_settings(spark, settings):
        overlaps_df = find_overlaps(
            docs, benchmark(spark, enumerate(map(" ".join, items)))
        )
        assert collect_multiset(
            overlaps_df.selectExpr("doc_id", "item_id", "doc_start - item_start")
        ) == collect_multiset(expected)


def test_edge_case_rows_are_flagged_by_their_own_text(spark, capsys):
    suffix = " ".join(EDGE_CASE_DOCUMENTS[-1][1].split()[-20:])
    items = [
        (2, make_prose(1)),
        (2, make_prose(1)),
        (3, make_prose(1)),
        (None, make_prose(3)),
        (4, suffix),
    ]
    items = benchmark(spark, [*items, (5, None), (6, ""), (7, make_prose(2, 5))])
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    flagged = collect_tuples(flag_contaminated(docs, items))
    assert len(flagged) == len(EDGE_CASE_DOCUMENTS)
    assert collect_multiset(
        row for row in flagged if row[1:] != (False, 0, None, 0)
    ) == collect_multiset(
        [
            (1, True, 2, 2, 60),
            (1, True, 2, 2, 60),
            (None, True, 1, None, 60),
            (8, True, 1, 4, 20),
        ]
    )
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert collect_multiset(
        row[:5] for row in collect_tuples(clean_df)
    ) == collect_multiset([EDGE_CASE_DOCUMENTS[2], *EDGE_CASE_DOCUMENTS[4:-1]])
    find_overlaps(docs, items).explain()
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_finds_passage_at_any_offset_in_long_text(spark):
    item = make_prose(1, 15)
    starts = range(2_030, 2_052)
    docs = documents(
        spark,
        [
            (start, f"{make_prose(2, start)} {item} {make_prose(3, 2_100)}")
            for start in starts
        ],
    )
    overlaps_df = find_overlaps(docs, benchmark(spark, [(1, item)])).drop("key")
    assert collect_multiset(overlaps_df) == collect_multiset(
        (start, 1, start, 0, 15) for start in starts
    )


def test_empty_tables(spark):
    assert (
        flag_contaminated(
            documents(spark, []), benchmark(spark, [(1, make_prose(1))])
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            documents(spark, EDGE_CASE_DOCUMENTS[:3]), benchmark(spark, [])
        ).count()
        == 3
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        SpacedSeeds(masks=("111111",))
