"""Decode JSON payloads into typed event columns, parsing each payload once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmere.functions import strict_json
from eventmere.functions.values import evaluate_once
from eventmere.schemas import EVENT_FIELDS

NOT_AN_OBJECT = "not_one_json_object"
BEYOND_LIMITS = "beyond_parser_limits"


def with_json(
    df: DataFrame, output_col: str, payload: Column, data_type: str
) -> DataFrame:
    """Parse ``payload`` into ``output_col``; null unless it strictly matches ``data_type``."""
    strict_json.allow_duplicate_keys(df.sparkSession)
    parsed_df = df.withColumn(
        output_col, evaluate_once(strict_json.parse_with_sentinel(payload))
    )
    return parsed_df.withColumn(
        output_col, strict_json.unwrap_value(F.col(output_col), data_type)
    )


def build_object_type(fields: Sequence[str]) -> str:
    """Build a DDL struct type with each field as a variant, which preserves its JSON type."""
    return "struct<" + ", ".join(f"{field}: variant" for field in fields) + ">"


def cast_event_field(value: Column, field: str, payload: Column) -> Column:
    """Cast a variant to the event field's type; null if missing, null or of the wrong JSON type."""
    if field == "user_id":
        return strict_json.as_integer(value)
    if field == "amount":
        number_literal = strict_json.extract_number_literal(
            payload.cast("string"), field
        )
        return strict_json.as_money(value, number_literal)
    return strict_json.as_string(value)


def decode_events(
    df: DataFrame, payload_col: str, fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Add ``is_valid`` and the event's ``fields`` from a column of JSON text or bytes.

    A payload is valid if it is exactly one strict UTF-8 JSON object. Invalid rows are kept with
    null fields. ``ts`` remains a string because some jobs must output its original text.
    """
    parsed_df = with_json(
        df, "_document", F.col(payload_col), build_object_type(fields)
    )
    document = F.col("_document")
    decoded = F.struct(
        document.isNotNull().alias("is_valid"),
        *(
            cast_event_field(document[name], name, F.col(payload_col)).alias(name)
            for name in fields
        ),
    )
    return parsed_df.select("*", F.inline(F.array(decoded))).drop("_document")


def decode_valid_events(
    df: DataFrame, payload_col: str, fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Decode only the rows that ``decode_events`` considers valid.

    Use this when not all ``fields`` may be needed: as plain projections, unused ones are pruned.
    """
    strict_json.allow_duplicate_keys(df.sparkSession)
    wrapped = F.col("_sealed")
    payload = F.col(payload_col)
    is_object = strict_json.unwrap_value(wrapped, "struct<>").isNotNull()
    parsed_df = df.withColumn(
        "_sealed", evaluate_once(strict_json.parse_with_sentinel(payload))
    ).where(is_object)
    typed_cols = {
        name: cast_event_field(strict_json.get_json_field(wrapped, name), name, payload)
        for name in fields
    }
    return parsed_df.withColumns(typed_cols).drop("_sealed")


def validate_events(
    df: DataFrame, payload_col: str, fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Apply ``decode_events`` and add a quarantine ``reason`` for each invalid payload."""
    decoded_df = decode_events(df, payload_col, fields)
    return decoded_df.withColumn(
        "reason", F.when(~F.col("is_valid"), _get_invalid_reason(payload_col))
    )


def validate_lines(
    lines_df: DataFrame, fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Decode log lines, marking each as ``is_valid``, ``is_blank`` or invalid with a ``reason``."""
    is_blank = strict_json.is_blank(F.col("line_text"))
    is_invalid = ~F.col("is_valid")
    return decode_events(lines_df, "line_text", fields).withColumns(
        {
            "is_blank": is_invalid & is_blank,
            "reason": F.when(is_invalid & ~is_blank, _get_invalid_reason("line_text")),
        }
    )


def _get_invalid_reason(payload_col: str) -> Column:
    exceeds_limits = strict_json.exceeds_parser_limits(F.col(payload_col))
    return F.when(exceeds_limits, BEYOND_LIMITS).otherwise(NOT_AN_OBJECT)
