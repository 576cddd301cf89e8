"""Test batch packing and check length-bucket boundaries against exhaustive search."""

import random
import re
from collections import defaultdict
from dataclasses import replace
from itertools import combinations, pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventmere.llm.packing import (
    collate_batches,
    find_optimal_boundaries,
    pack_documents,
    pack_lengths,
    build_padding_report,
)
from eventmere.llm.tokenizing import word_vocabulary
from eventmere.session import default_settings
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_prose,
    with_clashing_columns,
)
from tests.support import collect_multiset, create_df, collect_tuples


@settings(deadline=None, database=None)
@given(
    histogram=st.dictionaries(
        st.integers(1, 60), st.integers(1, 50), min_size=1, max_size=9
    ),
    buckets=st.integers(1, 5),
)
def test_bucket_boundaries_minimise_padding(histogram, buckets):
    def total_padded_length(boundaries):
        return sum(
            n * min(b for b in boundaries if b >= size) for size, n in histogram.items()
        )

    lengths, counts = np.array(sorted(histogram.items())).T
    optimal_boundaries = find_optimal_boundaries(lengths, counts, buckets)
    candidates = combinations(lengths[:-1], min(buckets, len(lengths)) - 1)
    assert len(optimal_boundaries) <= buckets
    assert total_padded_length(optimal_boundaries) == min(
        total_padded_length([*splits, lengths[-1]]) for splits in candidates
    )


def test_packs_each_token_once_and_fills_batches_to_token_budget(spark):
    rng = random.Random(4)
    lengths = [(n, rng.choice([10, rng.randrange(1, 150)])) for n in range(900)]
    lengths += [(1, 10)] * 200 + [(None, 64), (900, None), (901, 0)]
    lengths_df = with_clashing_columns(
        create_df(spark, "doc_id bigint, n_tokens bigint", lengths)
    )
    limits = {"max_length": 64, "buckets": 4, "batch_tokens": 256}
    packed_df = pack_lengths(lengths_df, **limits)
    packed_rows = collect_tuples(packed_df)

    assert collect_multiset(row[:3] for row in packed_rows) == collect_multiset(
        (doc_id, start, min(64, (total or 0) - start))
        for doc_id, total in lengths
        for start in range(0, total or 1, 64)
    )
    batches = defaultdict(list)
    boundaries = sorted({row[4] for row in packed_rows})
    for *_, n_tokens, bucket, padded_length, batch_id, slot in packed_rows:
        assert (
            padded_length
            == boundaries[bucket]
            == min(b for b in boundaries if b >= n_tokens)
        )
        batches[batch_id, padded_length].append(slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    for (batch_id, padded_length), slots in batches.items():
        assert sorted(slots) == list(range(len(slots)))
        assert len(slots) * padded_length <= 256
        assert (
            len(slots) == 256 // padded_length
            or (batch_id + 1, padded_length) not in batches
        )
    assert collect_multiset(
        pack_lengths(lengths_df.repartition(7), **limits)
    ) == collect_multiset(packed_rows)
    assert sum(
        row[-1] for row in collect_tuples(build_padding_report(packed_df))
    ) == sum(r[4] - r[2] for r in packed_rows)


def test_collated_batches_contain_each_token_id_once(spark):
    rows = [(1, 5, [1, 2, 3, 4, 5]), (None, 3, [6, 7, 8])]
    tokens_df = create_df(
        spark, "doc_id bigint, n_tokens bigint, token_ids array<int>", rows
    )
    packed_df = pack_lengths(tokens_df, max_length=4, buckets=2, batch_tokens=8)
    batches = sorted(collect_tuples(collate_batches(packed_df, tokens_df, pad_id=-1)))
    assert [
        sorted(zip(lengths, ids, doc_ids)) for _, doc_ids, lengths, ids in batches
    ] == [
        [(1, [5], 1)],
        [(3, [6, 7, 8, -1], None), (4, [1, 2, 3, 4], 1)],
    ]


def test_pack_documents_returns_padded_token_ids_grouped_by_batch(spark):
    vocabulary = word_vocabulary()
    encode = Tokenizer.from_file(vocabulary.path).encode
    expected = []
    for doc_id, text, *_ in EDGE_CASE_DOCUMENTS:
        ids = [*encode(text or "", add_special_tokens=False).ids, vocabulary.end_id]
        expected += [
            (doc_id, start, *ids[start : start + 64])
            for start in range(0, len(ids), 64)
        ]
    limits = {"max_length": 64, "buckets": 2, "batch_tokens": 256}
    rows = pack_documents(
        documents(spark, EDGE_CASE_DOCUMENTS), vocabulary, pad_id=-1, **limits
    ).collect()
    assert collect_multiset(
        (r.doc_id, r.token_start, *r.input_ids[: r.n_tokens]) for r in rows
    ) == collect_multiset(expected)
    assert all(
        r.input_ids[r.n_tokens :] == [-1] * (r.padded_length - r.n_tokens) for r in rows
    )
    assert all(
        b.slot == 0 or (b.batch_id, b.slot) == (a.batch_id, a.slot + 1)
        for a, b in pairwise(rows)
    )


def test_edge_case_documents_are_packed_without_truncation(spark):
    vocabulary = word_vocabulary()
    encode = Tokenizer.from_file(vocabulary.path).encode
    token_counts = [
        (row[0], len(encode(row[1] or "", add_special_tokens=False)) + 1)
        for row in EDGE_CASE_DOCUMENTS
    ]
    packed_df = pack_documents(documents(spark, EDGE_CASE_DOCUMENTS), vocabulary)
    assert collect_multiset(packed_df.select("doc_id", "n_tokens")) == collect_multiset(
        (doc_id, min(4096, total - start))
        for doc_id, total in token_counts
        for start in range(0, total, 4096)
    )
    assert pack_documents(documents(spark, []), vocabulary).count() == 0


def test_token_ids_are_shuffled_once_with_broadcast_disabled(
    spark, no_broadcast, capsys
):
    docs = documents(spark, [(doc_id, make_prose(doc_id)) for doc_id in range(20)])
    pack_documents(docs, word_vocabulary()).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert sum("ids#" in columns for columns in exchange_inputs) == 1


def test_multi_batch_slices_preserve_slots_and_large_token_ids(spark, monkeypatch):
    monkeypatch.setattr("eventmere.llm.packing.MAX_SLICES", 20)
    vocabulary = replace(word_vocabulary(), end_id=70_000)
    encode = Tokenizer.from_file(vocabulary.path).encode
    rows = [
        (doc_id, make_prose(doc_id, doc_id % 40))
        for doc_id in [*range(200), *[7] * 100]
    ]
    ids = {n: [*encode(text, add_special_tokens=False).ids, 70_000] for n, text in rows}
    lengths_df = create_df(
        spark, "doc_id bigint, n_tokens bigint", [(n, len(ids[n])) for n, _ in rows]
    )
    limits = {"max_length": 64, "buckets": 3, "batch_tokens": 128}
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        packed_df = pack_documents(documents(spark, rows), vocabulary, **limits)
        packed_rows = packed_df.withColumn("task", F.spark_partition_id()).collect()

    assert collect_multiset(row[:7] for row in packed_rows) == collect_multiset(
        pack_lengths(lengths_df, **limits)
    )
    assert all(
        r.input_ids[: r.n_tokens] == ids[r.doc_id][r.token_start :][:64]
        for r in packed_rows
    )
    assert len({(r.batch_id, r.task) for r in packed_rows}) == len(
        {r.batch_id for r in packed_rows}
    )
    assert len({r.task for r in packed_rows}) > 1
