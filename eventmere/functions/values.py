"""Predicates and aggregates shared across jobs."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

_SAFE_NAME_PATTERN = r"\A[a-z0-9][a-z0-9._-]{0,99}\z"


def is_event(*event_types: str) -> Column:
    """Check whether ``event`` is one of ``event_types`` (case- and whitespace-sensitive)."""
    return F.col("event").isin(*event_types)


def all_not_null(*col_names: str) -> Column:
    """Check whether all the given columns are non-null."""
    return reduce(and_, (F.col(col_name).isNotNull() for col_name in col_names))


def is_non_empty(col_name: str) -> Column:
    """Check whether a string column is neither null nor empty."""
    return F.col(col_name).isNotNull() & (F.col(col_name) != "")


def is_signup_with_country() -> Column:
    """Check whether an event is a signup with a non-empty country."""
    return is_event("signup") & is_non_empty("country")


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def sum_money(amount: Column | str) -> Column:
    """Sum decimal amounts before casting to double, so the result is independent of row order."""
    return F.sum(amount).cast("double")


def to_safe_folder_name(text: Column) -> Column:
    """Return ``text`` if it is a portable directory name, otherwise its MD5 hash."""
    return F.when(text.rlike(_SAFE_NAME_PATTERN), text).otherwise(F.md5(text))


def evaluate_once(expr: Column) -> Column:
    """Force ``expr`` to be evaluated only once per row.

    Predicate pushdown inlines an expression into every filter on its result. The optimizer cannot
    inline through a generator, so a single-row ``explode`` avoids repeating expensive parsing.
    """
    return F.explode(F.array(expr))
