"""Run the end-to-end lake pipeline: raw lines, processed events and curated summaries."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmere.plans.lake.processed import (
    TYPE_PARTITION_COLUMN,
    open_processed_events,
    stage_clean_events,
)
from eventmere.plans.sales.by_country import aggregate_sales_by_country
from eventmere.plans.users.summary import summarise_events
from eventmere.results import JobResult, finish_job
from eventmere.sources.lines import read_lines
from eventmere.sources.locations import dataset_path, fingerprint
from eventmere.sources.scratch import Scratch, new_scratch_path
from eventmere.sources.table import Table, Write


def run_lake(
    spark: SparkSession,
    source: str,
    lake: str | None = None,
    raw: str | None = None,
    processed: str | None = None,
    curated: str | None = None,
) -> JobResult:
    """Process the log at ``source`` through all three zones and return both curated datasets.

    Each zone's location defaults to a prefix under ``lake``. Each stage records its input version,
    so a restart skips completed stages and a changed source rebuilds them all. A failure stops
    downstream stages. The report includes input and output row counts for every stage.
    """
    if lake is None and None in (raw, processed, curated):
        raise ValueError("Give either a lake or a location for each zone")
    raw_table = Table(spark, f"{raw or f'{lake}/raw'}/event_lines")
    events_table = open_processed_events(spark, processed or f"{lake}/processed")
    curated = curated or f"{lake}/curated"
    summary_table = Table(spark, f"{curated}/event_summary")
    sales_table = Table(spark, f"{curated}/sales_by_country")

    def stage_raw_lines() -> Write:
        with Scratch(spark) as scratch:
            return raw_table.stage(read_lines(spark, source, scratch))

    def stage_sales_by_country() -> Write:
        sales_events = events_table.read().where(
            F.col(TYPE_PARTITION_COLUMN).isin("signup", "purchase")
        )
        return sales_table.stage(
            aggregate_sales_by_country(sales_events, order_by="line_id")
        )

    stage_metrics = {
        "raw": _run_stage(raw_table, fingerprint(spark, source), stage_raw_lines),
        "processed": _run_stage(
            events_table,
            raw_table,
            lambda: stage_clean_events(raw_table.read(), events_table)[0],
        ),
        "event_summary": _run_stage(
            summary_table,
            events_table,
            lambda: summary_table.stage(summarise_events(events_table.read())),
        ),
        "sales_by_country": _run_stage(
            sales_table, events_table, stage_sales_by_country
        ),
    }
    return finish_job(
        "run_lake",
        _union_summary_and_sales(summary_table.read(), sales_table.read()),
        **stage_metrics,
    )


def _run_stage(
    target: Table, upstream: Table | str, build: Callable[[], Write]
) -> dict[str, Any]:
    """Rebuild ``target`` unless it is up to date with ``upstream``, a table or a fingerprint."""
    is_table = isinstance(upstream, Table)
    upstream_version = (
        f"{upstream.location}@{upstream.version}" if is_table else upstream
    )
    is_current = target.notes.get("built_from") == upstream_version
    if not is_current:
        write = build()
        target.commit(
            write,
            target.parts,
            {"built_from": upstream_version, "rows": write.accepted},
        )
    rows_in = (upstream if is_table else target).notes["rows"]
    return {"rows_in": rows_in, "rows_out": target.notes["rows"], "skipped": is_current}


def _union_summary_and_sales(summary: DataFrame, sales: DataFrame) -> DataFrame:
    by_event = summary.select(
        F.lit("event_summary"),
        "event",
        "total",
        "unique_users",
        F.lit(None).cast("double"),
    )
    by_country = sales.select(
        F.lit("sales_by_country"), "country", "purchase_count", "buyers", "total_amount"
    )
    return by_event.union(by_country).toDF(
        "dataset", "group_name", "event_count", "unique_users", "total_amount"
    )


def raw_to_curated_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new lake from the raw log, and return its event summary and sales by country."""
    return run_lake(
        spark, dataset_path(data_dir, "event_lines"), new_scratch_path(spark)
    ).rows
