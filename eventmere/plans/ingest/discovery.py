"""Infer the raw log's schema to detect schema drift and query unknown fields."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmere.functions import strict_json, utc
from eventmere.functions.values import evaluate_once, all_not_null
from eventmere.operators.decoding import with_json
from eventmere.results import JobResult, finish_job, observe_metrics
from eventmere.sources.lines import load_lines, scan_lines
from eventmere.sources.scratch import materialize

_FIELD_MAP_TYPE = "map<string, variant>"


def discover_log(spark: SparkSession, source: str) -> JobResult:
    """List the keys and JSON types in the log at ``source`` to detect schema drift."""
    return finish_job("discover_log", discover_fields(scan_lines(spark, source)))


def discover_fields(lines_df: DataFrame) -> DataFrame:
    """Profile each top-level key and JSON type pair: its frequency and first and last seen time."""
    fields_df = _explode_fields(
        lines_df, strict_json.truncate_long_numbers(F.col("line_text"))
    )
    field_stats_df = fields_df.groupBy(
        "field_name", strict_json.json_type(F.col("value")).alias("json_type")
    ).agg(
        F.count("*").alias("line_count"),
        F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("lines_opened"),
        F.min("landed_at").alias("first_seen"),
        F.max("landed_at").alias("last_seen"),
    )
    field_stats_df, metrics = observe_metrics(
        field_stats_df, valid_lines=F.sum("lines_opened")
    )
    return (
        materialize(field_stats_df)
        .where(all_not_null("field_name"))
        .withColumn("share", F.col("line_count") / metrics.get["valid_lines"])
        .select(
            "field_name", "json_type", "line_count", "share", "first_seen", "last_seen"
        )
    )


def infer_table(lines_df: DataFrame) -> DataFrame:
    """Parse valid lines into one column per key, most frequent first; missing keys become null.

    Types are inferred from all lines, not a sample: ``bigint``, ``double``, ``boolean`` or
    ``timestamp`` if every value fits, and otherwise ``string``, with nested values as JSON text.
    Keys that differ only in case get a numeric suffix.
    """
    value = F.col("value")
    is_timestamp = utc.parse_iso_timestamp(strict_json.as_string(value)).isNotNull()
    value_type = F.when(is_timestamp, "instant").otherwise(strict_json.json_type(value))
    fields = (
        _explode_fields(lines_df, F.col("line_text"))
        .where(all_not_null("field_name"))
        .groupBy("field_name", value_type.alias("kind"))
        .count()
        .groupBy("field_name")
        .agg(F.collect_set("kind").alias("kinds"), F.sum("count").alias("lines"))
        .orderBy(F.desc("lines"), "field_name")
        .collect()  # Collects only the output schema, one row per column.
    )
    columns, used_names = [], set()
    for field in fields:
        name = _make_unique_name(field.field_name, used_names)
        used_names.add(name.lower())
        columns.append(
            _cast_to_inferred_type(
                F.col("fields")[field.field_name], field.kinds
            ).alias(name)
        )
    return _parse_objects(lines_df, F.col("line_text")).select(*columns)


def _parse_objects(lines_df: DataFrame, text: Column) -> DataFrame:
    parsed_df = with_json(lines_df, "fields", text, _FIELD_MAP_TYPE)
    return parsed_df.withColumn("fields", evaluate_once(F.col("fields"))).where(
        all_not_null("fields")
    )


def _explode_fields(lines_df: DataFrame, text: Column) -> DataFrame:
    """Explode each valid line into one row per key; an empty object yields one null-key row."""
    entry = F.posexplode_outer("fields").alias("position", "field_name", "value")
    return _parse_objects(lines_df, text).select("landed_at", entry)


def _cast_to_inferred_type(value: Column, observed_types: Collection[str]) -> Column:
    non_null_types = set(observed_types) - {"null"}
    if non_null_types == {"instant"}:
        return utc.parse_iso_timestamp(value.cast("string"))
    if non_null_types == {"boolean"}:
        return value.cast("boolean")
    if non_null_types == {"integer"}:
        return value.cast("bigint")
    if non_null_types and non_null_types <= {"integer", "number"}:
        return value.cast("double")
    return value.cast("string")


def _make_unique_name(key: str, used_names: Collection[str]) -> str:
    name, suffix = key, 1
    while not name or name.lower() in used_names:
        suffix += 1
        name = f"{key}_{suffix}"
    return name


def json_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields and JSON types of the raw log."""
    return discover_fields(load_lines(spark, data_dir))


def json_inferred_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw log as a table with an inferred schema."""
    return infer_table(load_lines(spark, data_dir))
