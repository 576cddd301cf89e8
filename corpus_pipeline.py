"""Turn raw documents into training batches: filter, deduplicate, decontaminate and pack.

Each stage takes the Spark session, the previous stage's output, and the data directory. See each
operator's docstring for how it handles nulls, empty texts, duplicate rows and empty tables. Filter
stages return the retained rows unchanged, including any extra columns.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from eventmere.llm.corpus import load_table
from eventmere.llm.decontamination import drop_contaminated
from eventmere.llm.language import fit_text_model, filter_by_language
from eventmere.llm.near_duplicates import drop_near_duplicates
from eventmere.llm.packing import pack_documents
from eventmere.llm.tokenizing import word_vocabulary
from eventmere.llm.toxicity import drop_toxic, fit_toxicity
from eventmere.sources.scratch import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is unlikely to be in a corpus language.

    If no row has a ``lang`` label, the language model has no training data and all rows are kept.
    """
    return filter_by_language(docs, fit_text_model(docs))


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the documents in ``labels`` and drop documents it scores as toxic."""
    return drop_toxic(docs, fit_toxicity(docs, load_table(spark, sf_dir, "labels")))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest id per cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` passage, even with some words replaced."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document tokens into padded batches of similar-length sequences."""
    # Use a small cache: earlier stages fill the executor heaps, leaving little memory for Python.
    return pack_documents(docs, replace(word_vocabulary(), cache_bytes=4 * 2**20))


STAGES = [
    ("language_id", filter_languages),
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
