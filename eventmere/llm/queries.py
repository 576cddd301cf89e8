"""Queries that run each operator with production settings on the full tables of a data directory."""

import zlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmere.llm.class_model import fit_class_model, score_texts
from eventmere.llm.corpus import in_fold, load_table
from eventmere.llm.decontamination import flag_contaminated
from eventmere.llm.fingerprints import as_hex
from eventmere.llm.language import fit_text_model, identify_documents, identify_pages
from eventmere.llm.main_text import extract_main_text
from eventmere.llm.near_duplicates import group_near_duplicates
from eventmere.llm.packing import pack_documents
from eventmere.llm.token_store import read_tokens, write_tokens
from eventmere.llm.tokenizing import word_vocabulary
from eventmere.llm.toxicity import fit_toxicity, score_toxicity
from eventmere.session import ensure_min_partitions
from eventmere.sources.scratch import new_scratch_path


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, and report each one's longest match."""
    documents = load_table(spark, data_dir, "documents")
    return flag_contaminated(documents, load_table(spark, data_dir, "benchmark"))


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bucket, batch, slot and padded token IDs of every document's sequences."""
    return pack_documents(
        _load_repartitioned(spark, data_dir, "documents"), word_vocabulary()
    )


def stored_token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then read back each one's offset, length and CRC-32."""

    def compute_checksums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_lists = batch["token_ids"]
            ids, bounds = token_lists.values.to_numpy(), pairwise(
                token_lists.offsets.to_numpy()
            )
            crcs = pa.array(
                (zlib.crc32(ids[a:b].astype("<u4")) for a, b in bounds), pa.int64()
            )
            yield batch.drop_columns("token_ids").append_column("ids_crc32", crcs)

    store_path = new_scratch_path(spark)
    write_tokens(
        load_table(spark, data_dir, "documents"), store_path, word_vocabulary()
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return read_tokens(spark, store_path).mapInArrow(compute_checksums, schema)


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the language of every document and web page, keyed by ``doc_id`` or ``page_id``."""
    model = fit_text_model(load_table(spark, data_dir, "documents"))
    documents = identify_documents(
        _load_repartitioned(spark, data_dir, "documents"), model
    )
    pages = identify_pages(_load_repartitioned(spark, data_dir, "pages"), model)
    return documents.unionByName(pages, allowMissingColumns=True).select(
        "doc_id", *pages.columns
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's toxicity score and toxic spans, holding out 25% of the labels."""
    documents = _load_repartitioned(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = fit_toxicity(
        documents, load_table(spark, data_dir, "labels").where(~held_out)
    )
    scores = score_toxicity(documents, model)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "spans"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's fingerprint and the minimum ID in its near-duplicate group."""
    groups = group_near_duplicates(_load_repartitioned(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", as_hex("fingerprint"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(_load_repartitioned(spark, data_dir, "pages"))


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's log probability and perplexity, holding out 20% from training."""
    documents = _load_repartitioned(spark, data_dir, "documents")
    held_out = in_fold(1, 5)
    model = fit_class_model(documents.where(~held_out))
    return score_texts(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def _load_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return ensure_min_partitions(load_table(spark, data_dir, name))
