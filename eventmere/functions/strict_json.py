"""Strict JSON (RFC 8259) parsing on top of Spark's variant type.

``from_json`` is too lenient for an audit trail: it accepts single quotes, ignores content after the
first value, and cannot distinguish ``7`` from ``"7"``. The variant parser preserves JSON types and
is lenient only about trailing content, which ``parse_with_sentinel`` guards against.
"""

import secrets

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from eventmere.schemas import MONEY

_SENTINEL = secrets.randbits(62)
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_STRING_OR_NUMBER = rf'"({_STRING_BODY})"|(-?\d[\d.eE+-]*+)'
_STRING_OR_LONG_DIGITS = rf'("{_STRING_BODY}")|(\d{{17}})\d++'


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Spark only supports this per session."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def decode_utf8(payload: Column) -> Column:
    """Decode a binary or string payload as UTF-8, returning null if it is invalid."""
    return F.try_validate_utf8(payload.cast("string"))


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only JSON whitespace."""
    return text.rlike(r"\A[ \t\r\n]*+\z")


def parse_with_sentinel(payload: Column) -> Column:
    """Parse ``[payload, sentinel]``, where the sentinel is a random number a payload cannot forge.

    The sentinel is the second element only if the payload was exactly one JSON value.
    """
    return F.try_parse_json(
        F.concat(F.lit("["), decode_utf8(payload), F.lit(f",{_SENTINEL}]"))
    )


def get_json_field(parsed: Column, field_name: str) -> Column:
    """Extract a field, as a variant, from the object in a ``parse_with_sentinel`` result."""
    return F.try_variant_get(parsed, f"$[0].{field_name}", "variant")


def unwrap_value(parsed: Column, data_type: str) -> Column:
    """Extract the value from a ``parse_with_sentinel`` result.

    Return null if the payload is malformed or cannot be cast to ``data_type``.
    """
    has_sentinel = F.try_variant_get(parsed, "$[1]", "bigint") == _SENTINEL
    return F.when(has_sentinel, F.try_variant_get(parsed, "$[0]", data_type))


def parse_array_with_sentinel(payload: Column) -> Column:
    """Parse a JSON array into one variant per element.

    Use this instead of ``parse_with_sentinel`` for arrays too large for a single variant.
    """
    wrapped_json = F.concat(F.lit("["), decode_utf8(payload), F.lit(f",[{_SENTINEL}]]"))
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.from_json(wrapped_json, "array<array<variant>>", strict_options)


def unwrap_array(parsed: Column) -> Column:
    """Extract the elements from a ``parse_array_with_sentinel`` result.

    Return null unless the payload was exactly one array.
    """
    has_sentinel = F.get(F.get(parsed, 1), 0).try_cast("bigint") == _SENTINEL
    return F.when(has_sentinel, F.get(parsed, 0))


def as_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def as_integer(value: Column) -> Column:
    """Return a variant's number if it fits 64 bits with no fraction or exponent, otherwise null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_money(value: Column, number_literal: Column) -> Column:
    """Cast a variant to ``MONEY``, rounding to the nearest cent with ties away from zero.

    Return null on overflow or non-numeric input. A variant stores a number with an exponent as a
    double, so the original ``number_literal`` is cast instead to avoid losing precision.
    """
    data_type = F.schema_of_variant(value)
    is_inexact = (data_type == "DOUBLE") & F.abs(value.try_cast("double")).between(
        1e-3, 1e17
    )
    is_number = data_type.isin("BIGINT", "DOUBLE") | data_type.startswith("DECIMAL")
    return F.when(is_inexact, number_literal.try_cast(MONEY)).when(
        is_number, value.try_cast(MONEY)
    )


def extract_number_literal(text: Column, field_name: str) -> Column:
    """Extract the number in ``field_name`` from a valid JSON object, exactly as written."""
    quoted_json = F.regexp_replace(text, _STRING_OR_NUMBER, '"$1$2"')
    return F.try_variant_get(F.try_parse_json(quoted_json), f"$.{field_name}", "string")


def truncate_long_numbers(text: Column) -> Column:
    """Truncate numbers in JSON text to fit 64 bits. Use only when types matter and values don't."""
    truncated = F.regexp_replace(text, _STRING_OR_LONG_DIGITS, "$1$2")
    return F.when(text.rlike(r"\d{18}"), truncated).otherwise(text)


def json_type(value: Column) -> Column:
    """Return a variant's JSON type; ``integer`` is a 64-bit number with no fraction or exponent."""
    data_type = F.schema_of_variant(value)
    return (
        F.when(data_type == "STRING", "string")
        .when(data_type == "BIGINT", "integer")
        .when(data_type == "BOOLEAN", "boolean")
        .when(data_type == "VOID", "null")
        .when(data_type.startswith("OBJECT"), "object")
        .when(data_type.startswith("ARRAY"), "array")
        .when(data_type.isNotNull(), "number")
    )


def exceeds_parser_limits(payload: Column) -> Column:
    """Check whether a brace-enclosed payload may be too large or deep to parse, even if valid.

    Spark's limits are 1,000 characters per number, 50,000 per key, 1,000 nesting levels, and 16 MB.
    """
    text = decode_utf8(payload)
    without_strings = F.regexp_replace(text, rf'"{_STRING_BODY}"', "")
    keys = F.regexp_extract_all(
        text, F.lit(rf'"({_STRING_BODY})"\s*+:|"{_STRING_BODY}"?'), 1
    )
    exceeds_limit = (
        (F.octet_length(text) > 16_000_000)
        | without_strings.rlike(r"(?<![\d.eE+-])[\d.eE+-]{1000}")
        | (F.regexp_count(without_strings, F.lit(r"[\[{]")) >= 1000)
        | F.exists(keys, lambda key: F.length(key) >= 50_000)
    )
    return (
        (F.octet_length(payload) > 1000)
        & text.rlike(r"(?s)\A\s*+\{.*\}\s*+\z")
        & exceeds_limit
    )
