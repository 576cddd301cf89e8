"""Read a sales export: a CSV whose header is followed by ``country,total_amount`` records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmere.functions import delimited
from eventmere.operators.timeline import Timeline, count_before
from eventmere.sources.lines import is_text_source
from eventmere.sources.locations import resolve_data_paths, read_dataset

BROKEN_QUOTING = "broken_quoting"
WRONG_FIELD_COUNT = "wrong_field_count"
AMOUNT_NOT_DECIMAL = "amount_not_decimal"
REJECTION_REASONS = (BROKEN_QUOTING, WRONG_FIELD_COUNT, AMOUNT_NOT_DECIMAL)


def read_sales_csv(spark: SparkSession, location: str) -> DataFrame:
    """Parse non-header records into ``country``, ``total_amount`` and a rejection ``reason``.

    ``location`` holds CSV files, or a Parquet table of one file's ``line_no`` and ``line_text``.
    CSV files are split and numbered by record, so quoted newlines stay within one ``line_text``.
    """
    delimiter = F.lit(",")
    if is_text_source(spark, location):
        paths = resolve_data_paths(spark, location)
        files_df = spark.read.text(paths, wholetext=True, recursiveFileLookup=True)
        exploded = F.posexplode(delimited.split_records(F.col("value"), delimiter))
        indexed_df = files_df.select(
            "_metadata.file_path", exploded.alias("place", "line_text")
        )
        timeline = Timeline.of(indexed_df, [], ["file_path", "place"]).annotate(
            line_no=count_before()
        )
        lines = timeline.rows.where(F.col("place") > 0).withColumn(
            "line_no", F.col("line_no") + 1
        )
    else:
        lines = read_dataset(spark, location, "country_sales_csv")
        lines = lines.join(
            lines.agg(F.min("line_no").alias("line_no")), "line_no", "left_anti"
        )
    fields = delimited.split_fields(
        F.regexp_replace("line_text", r"\r\z", ""), delimiter
    )
    records = lines.select("line_no", "line_text", fields.alias("fields"))
    return parse_sale_fields(
        records, width=F.lit(2), country_at=F.lit(0), amount_at=F.lit(1)
    )


def parse_sale_fields(
    records: DataFrame, width: Column, country_at: Column, amount_at: Column
) -> DataFrame:
    """Replace the ``fields`` array with typed sale columns and a ``reason`` for invalid records."""
    fields = F.col("fields")
    amount = delimited.field_value(F.get(fields, amount_at))
    reason = (
        F.when(fields.isNull(), BROKEN_QUOTING)
        .when(F.size(fields) != width, WRONG_FIELD_COUNT)
        .when(~delimited.is_decimal(amount), AMOUNT_NOT_DECIMAL)
    )
    sale_columns = {
        "country": delimited.field_value(F.get(fields, country_at)),
        "total_amount": amount.try_cast("double"),
        "reason": reason,
    }
    return records.withColumns(sale_columns).drop("fields")
