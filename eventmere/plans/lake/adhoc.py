"""Run ad hoc SQL directly against the lake's files and catalog tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmere.functions import utc
from eventmere.functions.values import all_not_null
from eventmere.operators.decoding import decode_valid_events
from eventmere.plans.ingest.discovery import infer_table
from eventmere.results import JobResult, finish_job
from eventmere.schemas import EVENT_FIELDS
from eventmere.sources.catalog import temporary_views
from eventmere.sources.inferred_csv import read_inferred_csv
from eventmere.sources.lines import scan_lines
from eventmere.sources.locations import dataset_path, read_dataset
from eventmere.sources.sales_csv import read_sales_csv
from eventmere.sources.table import Table

COUNTRY_OVERVIEW = """
WITH spending AS (
    SELECT user_id, sum(amount) AS amount FROM shop_purchases GROUP BY user_id
), booked AS (
    SELECT country, CAST(sum(amount) AS DOUBLE) AS booked_amount
    FROM spending JOIN shop_signups USING (user_id)
    GROUP BY country
), reported AS (
    SELECT country, max(total_amount) AS reported_amount FROM sales_export GROUP BY country
), logged AS (
    SELECT country, count(*) AS logged_signups
    FROM raw_events
    WHERE event = 'signup'
    GROUP BY country
)
SELECT country, reported_amount, booked_amount, coalesce(logged_signups, 0) AS logged_signups
FROM reported
LEFT JOIN booked USING (country)
LEFT JOIN logged USING (country)
WHERE country IS NOT NULL
"""

COUNT_BY_EVENT = "SELECT event, count(*) AS n FROM raw_events GROUP BY 1"


def read_events(spark: SparkSession, location: str) -> DataFrame:
    """Read a log's valid lines with the event schema, parsing ``ts`` as a timestamp."""
    events = decode_valid_events(scan_lines(spark, location), "line_text").select(
        *EVENT_FIELDS
    )
    return events.withColumn("ts", utc.parse_iso_timestamp(F.col("ts")))


def read_sales(spark: SparkSession, location: str) -> DataFrame:
    """Read the valid rows of a sales export."""
    sales = read_sales_csv(spark, location).where(~all_not_null("reason"))
    return sales.select("country", "total_amount")


def read_inferred_json(spark: SparkSession, location: str) -> DataFrame:
    """Read a log's valid lines with an inferred schema."""
    return infer_table(scan_lines(spark, location))


READERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "csv": read_inferred_csv,
    "events": read_events,
    "jsonl": read_inferred_json,
    "sales": read_sales,
    "table": read_dataset,
}


def run_sql(
    spark: SparkSession,
    query: str,
    views: Mapping[str, str] | None = None,
    target: str | None = None,
    format: str = "csv",
) -> JobResult:
    """Run ``query`` and return its result, exporting it to ``target`` if one is given.

    ``views`` maps temporary view names to ``<reader>:<location>``, where the reader is a key of
    ``READERS``. The views are scoped to this call. Catalog tables can be referenced directly.
    """
    loaded_views = {
        name: _load_view(spark, view_spec) for name, view_spec in (views or {}).items()
    }
    with temporary_views(spark, loaded_views):
        result = spark.sql(query)
    if target is None:
        return finish_job("run_sql", result)
    export_table = Table(spark, target, format)
    write = export_table.replace(result)
    return finish_job(
        "run_sql",
        export_table.read(),
        exported=write.accepted,
        folder=export_table.folders()[0],
    )


def _load_view(spark: SparkSession, view_spec: str) -> DataFrame:
    reader, _, location = view_spec.partition(":")
    if reader not in READERS:
        raise ValueError(
            f"A view must start with one of {sorted(READERS)}, not {reader!r}"
        )
    return READERS[reader](spark, location)


def adhoc_lake_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum reported total, booked sales and logged signup count per country."""
    views = {
        "raw_events": f"events:{dataset_path(data_dir, 'event_lines')}",
        "sales_export": f"sales:{dataset_path(data_dir, 'country_sales_csv')}",
        "shop_signups": f"table:{dataset_path(data_dir, 'signups')}",
        "shop_purchases": f"table:{dataset_path(data_dir, 'purchases')}",
    }
    return run_sql(spark, COUNTRY_OVERVIEW, views).rows


def count_by_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by type by running SQL directly against the raw log."""
    views = {"raw_events": f"events:{dataset_path(data_dir, 'event_lines')}"}
    return run_sql(spark, COUNT_BY_EVENT, views).rows
