"""Equi-joins for data with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmere.operators.skew import SkewedKeys, find_skewed_keys
from eventmere.sources.scratch import Scratch

BROADCAST_LIMIT_SETTING = "spark.eventmere.broadcastLimitBytes"
BROADCAST_LIMIT = 32 * 2**20
_BYTES_PER_FIELD = 8


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def salted_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, salting the skewed keys of ``facts`` to spread them across tasks.

    Each skewed key gets salt buckets in proportion to its row count, and only its rows in ``table``
    are replicated. The salt hashes ``spread_by`` (e.g. a row ID), so it is stable across retries.
    """
    skewed_keys = find_skewed_keys(facts, keys)
    if skewed_keys is None:
        return facts.join(table, list(keys), how)
    facts, table = _salt(facts, table, skewed_keys, spread_by, "_salt")
    return facts.join(table, [*keys, "_salt"], how).drop("_salt")


def skew_join(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left join without shuffling the skewed keys.

    ``table`` must have one small row per key. Its rows for the skewed keys, at most one per slice,
    are broadcast. Unlike salting, this also works when all fact rows for a key are identical.
    """
    skewed_keys = find_skewed_keys(facts, keys)
    if skewed_keys is None:
        return facts.join(table, list(keys), how)
    (skewed_df, non_skewed_df), (skewed_lookup_df, _) = skewed_keys.split(
        facts
    ), skewed_keys.split(table)
    skewed_joined_df = skewed_df.join(F.broadcast(skewed_lookup_df), list(keys), how)
    return skewed_joined_df.union(non_skewed_df.join(table, list(keys), how))


def grid_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_spread_by: str,
    right_spread_by: str,
) -> DataFrame:
    """Run an inner join, salting each side on its own skewed keys if it has any."""
    left_skewed_keys = find_skewed_keys(left, keys)
    right_skewed_keys = find_skewed_keys(right, keys)
    if left_skewed_keys:
        left, right = _salt(left, right, left_skewed_keys, left_spread_by, "_left_salt")
    if right_skewed_keys:
        right, left = _salt(
            right, left, right_skewed_keys, right_spread_by, "_right_salt"
        )
    salt_cols = [name for name in ("_left_salt", "_right_salt") if name in left.columns]
    return left.join(right, [*keys, *salt_cols]).drop(*salt_cols)


def _salt(
    skewed_df: DataFrame,
    other_df: DataFrame,
    skewed_keys: SkewedKeys,
    spread_by: str,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    row_salt = F.pmod(F.hash(spread_by), F.col(salt_col))
    all_salts = F.sequence(F.lit(0), F.col(salt_col) - 1)
    return (
        skewed_keys.with_slice_count(skewed_df, salt_col).withColumn(
            salt_col, row_salt
        ),
        skewed_keys.with_slice_count(other_df, salt_col).withColumn(
            salt_col, F.explode(all_salts)
        ),
    )


def estimate_size_bytes(table: DataFrame) -> int:
    """Estimate the uncompressed size of ``table`` in bytes."""
    overhead = _BYTES_PER_FIELD * len(table.columns)
    return (
        table.agg(
            F.sum(F.octet_length(F.struct("*").cast("string")) + overhead)
        ).first()[0]
        or 0
    )


def lookup(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str | None,
    how: str = "inner",
    table_bytes: int | None = None,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Join a lookup table, using a broadcast join if it is small enough and a salted join if not.

    The table size is estimated unless ``table_bytes`` gives an upper bound. Salting samples
    ``facts`` first, so pass ``scratch`` if they are expensive to recompute. If no column
    distinguishes the fact rows of a key, pass ``None`` for ``spread_by`` to use ``skew_join``.
    """
    limit = int(
        table.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(BROADCAST_LIMIT))
    )
    if (estimate_size_bytes(table) if table_bytes is None else table_bytes) <= limit:
        return facts.join(F.broadcast(table), list(keys), how)
    facts = scratch.keep(facts) if scratch else facts
    if spread_by is None:
        return skew_join(facts, table, keys, how)
    return salted_join(facts, table, keys, spread_by, how)
