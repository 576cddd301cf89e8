"""Column expressions for parsing CSV (RFC 4180) with a per-row delimiter.

Spark's CSV reader assumes one delimiter and one header for a whole directory, and does not expose a
record's position in its file. Use these functions for inputs where those limitations matter.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventmere.functions.values import empty_to_null

DELIMITERS = (",", ";", "\t", "|")

# In these patterns "~" is a placeholder for the delimiter.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf'({_QUOTED}|(?!")[^~]*+)[~]'
_LENIENT_FIELD = rf"(?:{_QUOTED}?)?+(?:[^~\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?:\r?\n)*+({_LENIENT_FIELD}(?:[~]{_LENIENT_FIELD})*+)"
_DECIMAL = r"\A-?\d++(?:\.\d++)?\z"


def _build_pattern(template: str, delimiter: Column) -> Column:
    return F.replace(F.lit(template), F.lit("~"), delimiter)


def get_first_record(text: Column, delimiter: Column) -> Column:
    """Return the first record of a file's text, without its line terminator."""
    return F.call_function(
        "regexp_extract", text, _build_pattern(_RECORD, delimiter), F.lit(1)
    )


def split_records(text: Column, delimiter: Column) -> Column:
    """Split a file's text into records, preserving quoted line breaks and skipping empty lines."""
    return F.array_remove(
        F.regexp_extract_all(text, _build_pattern(_RECORD, delimiter), 1), ""
    )


def split_fields(record: Column, delimiter: Column) -> Column:
    """Split a record into fields without unquoting them.

    Return null if a quote is unclosed or a field has text after its closing quote.
    """
    terminated = F.concat(record, delimiter)
    is_well_formed = F.regexp_like(
        terminated, _build_pattern(rf"\A(?:{_FIELD})++\z", delimiter)
    )
    return F.when(
        is_well_formed,
        F.regexp_extract_all(terminated, _build_pattern(_FIELD, delimiter), 1),
    )


def field_value(field: Column) -> Column:
    """Return the unquoted field value, or null if it is empty."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return empty_to_null(F.when(field.startswith('"'), unquoted).otherwise(field))


def is_decimal(text: Column) -> Column:
    """Check whether the text is digits with an optional leading minus and fractional part."""
    return text.rlike(_DECIMAL)
