"""Helpers for reading corpus tables, joining per-document results and filtering documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmere.operators.joins import lookup
from eventmere.sources.locations import dataset_path, read_dataset
from eventmere.sources.scratch import materialize


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return read_dataset(spark, dataset_path(data_dir, name))


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def extract_words(text: Column) -> Column:
    """Split ``text`` into lowercase alphanumeric tokens."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``n_folds`` equals ``fold``.

    Evaluates to false for a null ``doc_id``.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def row_key(*columns: str) -> Column:
    """Build a compact join key from ``doc_id`` (nullable, not unique) and a hash of ``columns``."""
    content_hash = F.xxhash64(*columns, *(F.col(name).isNull() for name in columns))
    return F.struct(F.col("doc_id").alias("doc_id"), content_hash.alias("content"))


def join_results(documents: DataFrame, results: DataFrame, key: Column) -> DataFrame:
    """Left join documents to ``results`` on ``key``, nesting each document in a ``row`` struct.

    Documents are shuffled only if ``results`` is too large to broadcast, and even then rows with
    a hot key stay in their partitions.
    """
    keyed = documents.select(F.struct("*").alias("row"), key.alias("key"))
    return lookup(keyed, results, ["key"], spread_by=None, how="left")


def drop_rows(documents: DataFrame, rejected: DataFrame, key: Column) -> DataFrame:
    """Drop documents whose ``key`` appears in ``rejected``, preserving all columns."""
    rejected_keys = materialize(
        rejected.select("key", F.lit(True).alias("rejected")).distinct()
    )
    return (
        join_results(documents, rejected_keys, key)
        .where(F.col("rejected").isNull())
        .select("row.*")
    )
