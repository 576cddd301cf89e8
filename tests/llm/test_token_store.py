"""Test the token store against the reference tokenizer and check its Parquet file layout."""

import random
from dataclasses import replace
from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from eventmere.llm.token_store import (
    StorageLayout,
    read_token_range,
    read_tokens,
    write_tokens,
)
from eventmere.llm.tokenizing import Vocabulary, word_vocabulary
from eventmere.session import default_settings
from tests.llm.samples import EDGE_CASE_DOCUMENTS, documents, make_prose
from tests.support import collect_multiset, collect_tuples

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def byte_vocabulary():
    return Vocabulary(
        str(Path(word_vocabulary().path).with_name("byte_bpe_50k.json")), 50_256
    )


@pytest.mark.parametrize("vocabulary", [word_vocabulary, byte_vocabulary])
def test_edge_case_round_trip_matches_reference_tokenizer(spark, tmp_path, vocabulary):
    vocabulary, rng = vocabulary(), random.Random(5)
    fragments = [*" \n\t\x1c\x85\u00a0\u2028\u0301'sAΣé1.😀", "'ll", "<|startoftext|>"]
    rows = EDGE_CASE_DOCUMENTS + [
        (n, "".join(rng.choices(fragments, k=12))) for n in range(400, 10, -1)
    ]
    with default_settings(spark, NO_COALESCE_CONF):
        write_tokens(documents(spark, rows), str(tmp_path), vocabulary)

    doc_ids, starts, token_counts, token_ids = zip(
        *collect_tuples(read_tokens(spark, str(tmp_path)).orderBy("start"))
    )
    encode = Tokenizer.from_file(vocabulary.path).encode
    assert collect_multiset(zip(doc_ids, map(tuple, token_ids))) == collect_multiset(
        (
            row[0],
            (*encode(row[1] or "", add_special_tokens=False).ids, vocabulary.end_id),
        )
        for row in rows
    )
    assert doc_ids == (None, None, *sorted(doc_ids[2:]))
    assert token_counts == tuple(map(len, token_ids))
    assert starts == (0, *accumulate(token_counts[:-1]))


@pytest.mark.parametrize(
    ("encoding", "written"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_files_have_expected_encoding_row_groups_and_page_indexes(
    spark, tmp_path, encoding, written
):
    layout = StorageLayout(
        encoding, row_group_bytes=2**15, page_bytes=2**12, page_rows=16
    )
    docs = documents(spark, [(n, make_prose(n)) for n in range(1_000)])
    write_tokens(docs, str(tmp_path), word_vocabulary(), layout)
    metadata = pq.read_metadata(next((tmp_path / "tokens").glob("*.parquet")))
    assert metadata.num_row_groups > 2
    doc_id_column, *_, token_ids_column = map(
        metadata.row_group(0).column, range(metadata.num_columns)
    )
    assert written in token_ids_column.encodings
    assert "DELTA_BINARY_PACKED" in doc_id_column.encodings
    assert doc_id_column.has_column_index and token_ids_column.has_offset_index


def test_range_reads_predicate_pushdown_and_column_pruning(spark, tmp_path, capsys):
    store_path = str(tmp_path)
    rows = [(n, make_prose(n, 5)) for n in range(40)]
    with default_settings(spark, NO_COALESCE_CONF):
        write_tokens(documents(spark, rows), store_path, word_vocabulary())

    def collect_tokens(df):
        return [
            token
            for *_, ids in sorted(collect_tuples(df), key=lambda row: row[1])
            for token in ids
        ]

    all_tokens = collect_tokens(read_tokens(spark, store_path))
    for start, stop in [(0, 1), (3, 250), (200, 10**6), (9, 9), (10**6, 10**7)]:
        assert (
            collect_tokens(read_token_range(spark, store_path, start, stop))
            == all_tokens[start:stop]
        )
    read_tokens(spark, store_path).where("doc_id = 7").select(
        "start", "n_tokens"
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,7)" in plan and "token_ids" not in plan


def test_empty_store_has_no_rows_and_incomplete_store_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_tokens(spark, str(tmp_path))
    write_tokens(documents(spark, []), str(tmp_path), word_vocabulary())
    assert read_tokens(spark, str(tmp_path)).count() == 0


def test_per_word_encoding_rejects_whitespace_sensitive_tokenizer(spark):
    with pytest.raises(ValueError, match="White space matters"):
        replace(byte_vocabulary(), by_word=True).share(spark)
