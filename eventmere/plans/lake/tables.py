"""Create, register, inspect and compact lake tables."""

from pyspark.sql import SparkSession

from eventmere.results import JobResult, finish_job
from eventmere.sources import catalog
from eventmere.sources.keyed_table import KeyedTable
from eventmere.sources.locations import open_table, read_dataset
from eventmere.sources.table import Table


def store_table(spark: SparkSession, source: str, target: str) -> JobResult:
    """Copy the rows at ``source`` to a new table, which jobs can merge into, trim or expire."""
    table = Table(spark, target)
    if table.exists:
        raise ValueError(f"{target} is a table already")
    write_result = table.append(read_dataset(spark, source))
    return finish_job("store_table", table.read(), rows=write_result.accepted)


def register_files(
    spark: SparkSession,
    location: str,
    zone: str,
    name: str,
    schema: str,
    partition_by: str = "",
    format: str = "parquet",
) -> JobResult:
    """Register files as the external table ``zone.name``; rerun to discover new partitions.

    ``schema`` is a DDL string of all columns. ``partition_by`` is a comma-separated list of the
    partition columns.
    """
    partition_cols = partition_by.replace(",", " ").split()
    catalog.register_table(spark, zone, name, location, schema, partition_cols, format)
    return finish_job(
        "register_files",
        spark.table(catalog.quoted(zone, name)),
        table=f"{zone}.{name}",
    )


def name_table(spark: SparkSession, table: str, zone: str, name: str) -> JobResult:
    """Register a job's output in the catalog as ``zone.name``, exposing only its current version.

    Tools that read the table's directory directly would also get rows from superseded versions.
    """
    lake_table = open_table(spark, table)
    if isinstance(lake_table, KeyedTable):
        raise ValueError(
            f"{table} holds changes by key; name a copy made with store_table"
        )
    lake_table.name_in_catalog(zone, name)
    return finish_job(
        "name_table", spark.table(catalog.quoted(zone, name)), table=f"{zone}.{name}"
    )


def show_quarantine(spark: SparkSession, table: str) -> JobResult:
    """Return the quarantined rows of ``table`` with their rejection reasons."""
    rejected = open_table(spark, table).read_quarantine()
    return finish_job("show_quarantine", rejected, rows=rejected.count())


def compact_table(spark: SparkSession, table: str) -> JobResult:
    """Compact a table built from many small appends, and report its obsolete folders.

    These can be deleted once no reader or interrupted run still depends on an earlier version.
    """
    lake_table = open_table(spark, table)
    lake_table.compact()
    return finish_job(
        "compact_table",
        lake_table.read(),
        obsolete_folders=lake_table.obsolete_folders(),
    )
