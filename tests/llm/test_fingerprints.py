"""Test SimHash, block tables and near-duplicate grouping against brute-force implementations."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from eventmere.llm.fingerprints import (
    as_hex,
    count_neighbours,
    fingerprint,
    hamming_similarity,
    find_near_pairs,
)
from eventmere.llm.hamming import BlockTables, iter_pairs_within_radius, join_on_blocks
from eventmere.llm.near_duplicates import (
    drop_near_duplicates,
    group_near_duplicates,
    cluster_fingerprints,
)
from eventmere.session import default_settings
from eventmere.sources.scratch import Scratch
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_prose,
    with_clashing_columns,
)
from tests.support import NO_BROADCAST_CONF, collect_multiset, create_df, collect_tuples


def bitwise_majority(weighted_hashes):
    votes = [
        sum(w if h >> bit & 1 else -w for h, w in weighted_hashes) for bit in range(64)
    ]
    return sum(1 << bit for bit, vote in enumerate(votes) if vote > 0)


def shingle_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    return bitwise_majority(
        [(xxh64_intdigest(shingle.encode(), 42), 1) for shingle in shingles]
    )


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def group_by_hamming_distance(values, radius):
    groups = []
    for value in set(values):
        connected_groups = [
            g for g in groups if any(distance(value, other) <= radius for other in g)
        ]
        groups = [g for g in groups if g not in connected_groups] + [
            frozenset({value}.union(*connected_groups))
        ]
    return set(groups)


@pytest.fixture(scope="module")
def values():
    """Return fingerprints forming a dense cluster, a random-walk chain and isolated outliers."""
    rng = random.Random(6)

    def flip_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    fingerprints = [flip_bits(2**63, rng.randrange(6)) for _ in range(300)] + [
        rng.getrandbits(64)
    ]
    for _ in range(40):
        fingerprints.append(flip_bits(fingerprints[-1], rng.choice([4, 4, 4, 5])))
    return [
        value - 2**63
        for value in fingerprints + [rng.getrandbits(64) for _ in range(50)]
    ]


def test_fingerprint_matches_weighted_simhash(spark):
    def reference_fingerprint(text):
        term_counts = Counter((text or "").lower().split()).items()
        weighted_hashes = [
            (xxh64_intdigest(t.encode()), min(len(t), 12) * n.bit_length())
            for t, n in term_counts
        ]
        return f"{bitwise_majority(weighted_hashes):016x}"

    actual_df = documents(spark, EDGE_CASE_DOCUMENTS).select(
        "text", as_hex(fingerprint(F.col("text")))
    )
    assert collect_multiset(actual_df) == collect_multiset(
        (row[1], reference_fingerprint(row[1])) for row in EDGE_CASE_DOCUMENTS
    )


def test_similarity_decreases_as_texts_diverge(spark):
    edited = [
        f"{make_prose(1, n_shared)} {make_prose(2, 400 - n_shared, 'de')}"
        for n_shared in (400, 390, 200, 0)
    ]
    df = create_df(
        spark, "a string, b string", [(make_prose(1, 400), text) for text in edited]
    )
    identical, similar, half_shared, unrelated = collect_tuples(
        df.select(hamming_similarity(fingerprint(df.a), fingerprint(df.b)))
    )
    assert (1.0,) == identical >= similar > half_shared > unrelated


@pytest.mark.parametrize(("radius", "blocks"), [(0, 1), (3, 4), (4, 7)])
def test_block_join_yields_each_near_pair_once_with_bounded_tiles(
    spark, values, radius, blocks
):
    tables = BlockTables(radius, blocks)
    distinct = sorted(set(values))
    df = create_df(spark, "fingerprint bigint", zip(distinct))
    tiles = join_on_blocks(df, tables, Scratch(spark), pack_size=16).toArrow()
    assert all(len(pack) <= 40 for pack in tiles["left"])
    actual = [
        tuple(sorted(pair))
        for sides in iter_pairs_within_radius(tiles.to_batches(), tables)
        for pair in zip(*(side.field(0).to_pylist() for side in sides))
    ]
    assert collect_multiset(actual) == collect_multiset(
        pair for pair in combinations(distinct, 2) if distance(*pair) <= radius
    )


def test_block_count_grows_with_fingerprint_count():
    tables = [BlockTables.sized_for(4, 10**power) for power in (3, 6, 8, 9, 10)]
    assert [table.blocks for table in tables] == [5, 6, 7, 8, 9]


def test_pairs_and_neighbour_counts(spark, values):
    df = with_clashing_columns(
        create_df(spark, "fingerprint bigint", zip([*values, None, None]))
    )
    pairs = combinations(sorted(set(values)), 2)
    assert collect_multiset(find_near_pairs(df)) == collect_multiset(
        (a, b, d) for a, b in pairs if (d := distance(a, b)) <= 3
    )
    expected = [(a, sum(distance(a, b) <= 3 for b in values) - 1) for a in values]
    counts_df = count_neighbours(df, pack_size=32)
    assert counts_df.columns == [*df.columns, "n_near"]
    assert collect_multiset(
        counts_df.select("fingerprint", "n_near")
    ) == collect_multiset([*expected, (None, 0), (None, 0)])
    assert (
        count_neighbours(df.limit(0)).count()
        == find_near_pairs(df.limit(0)).count()
        == 0
    )


def test_spanning_forests_preserve_connected_components(spark, values):
    df = create_df(spark, "fingerprint bigint", zip(set(values)))
    labels = collect_tuples(
        cluster_fingerprints(df, 4, Scratch(spark), 32).select(
            "fingerprint", "component"
        )
    )
    actual = {
        frozenset(v for v, label in labels if label == component)
        for _, component in labels
    }
    assert actual == {
        group for group in group_by_hamming_distance(values, 4) if len(group) > 1
    }


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF])
def test_keeps_one_row_per_near_duplicate_group(spark, settings):
    edited = [
        (20 + n, f"{make_prose(9, 500).upper()} {make_prose(n, 4 * n)}")
        for n in range(12)
    ]
    rows = [*EDGE_CASE_DOCUMENTS[:-1], (8, make_prose(8, 5_000)), *edited]
    rows += [(None, make_prose(9, 500)), (40, "a b"), (41, "A\tB ")]
    fingerprints = [shingle_simhash(row[1]) for row in rows]
    groups, canonical_ids = group_by_hamming_distance(fingerprints, 4), {}
    for group in groups:
        ids = [
            row[0]
            for row, value in zip(rows, fingerprints)
            if value in group and row[0] is not None
        ]
        canonical_ids |= dict.fromkeys(group, min(ids, default=None))
    assert max(map(len, groups)) > 2

    docs = documents(spark, rows)
    with default_settings(spark, settings):
        grouped = collect_multiset(
            group_near_duplicates(docs).withColumn("fingerprint", as_hex("fingerprint"))
        )
        deduplicated_df = drop_near_duplicates(docs)
        assert deduplicated_df.columns == docs.columns
        assert collect_multiset(deduplicated_df.select("doc_id")) == collect_multiset(
            (canonical_ids[min(group)],) for group in groups
        )
    assert grouped == collect_multiset(
        (row[0], f"{v:016x}", canonical_ids[v]) for row, v in zip(rows, fingerprints)
    )


def test_empty_input_produces_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).count() == 0
