"""Register data lake folders as external tables in the Spark catalog, without copying files."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from eventmere.sources import files
from eventmere.sources.formats import READ_OPTIONS


def quoted(*names: str) -> str:
    """Return a dot-separated SQL identifier with each part quoted in backticks."""
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def create_zone_schema(spark: SparkSession, zone: str, table_location: str) -> None:
    """Create the schema ``zone`` in the parent folder of ``table_location``, unless it exists."""
    schema_location = files.qualify_path(spark, table_location).rpartition("/")[0]
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quoted(zone)} LOCATION ?", [schema_location]
    )


def register_table(
    spark: SparkSession,
    zone: str,
    name: str,
    location: str,
    schema: str,
    partition_by: Sequence[str] = (),
    format: str = "parquet",
) -> None:
    """Register the files at ``location`` as ``zone.name``, replacing any existing registration."""
    location = files.qualify_path(spark, location)
    create_zone_schema(spark, zone, location)
    unregister_table(spark, zone, name)
    options = {"path": location, **READ_OPTIONS[format]}
    options_sql = ", ".join(f"{option} :{option}" for option in options)
    partition_columns = ", ".join(map(quoted, partition_by))
    partition_clause = (
        f"PARTITIONED BY ({partition_columns})" if partition_columns else ""
    )
    spark.sql(
        f"CREATE TABLE {quoted(zone, name)} ({schema}) USING {format} "
        f"OPTIONS ({options_sql}) {partition_clause}",
        options,
    )
    if partition_by:
        recover_partitions(spark, zone, name)


def recover_partitions(spark: SparkSession, zone: str, name: str) -> None:
    """Register partitions that exist in storage but are missing from the catalog."""
    spark.catalog.recoverPartitions(quoted(zone, name))


def unregister_table(spark: SparkSession, zone: str, name: str) -> None:
    """Drop an external table. Reject a managed table, as dropping it would delete its files."""
    table = quoted(zone, name)
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{zone}.{name} is not an external table")
        spark.sql(f"DROP TABLE {table}")


@contextmanager
def temporary_views(
    spark: SparkSession, views: Mapping[str, DataFrame]
) -> Iterator[None]:
    """Register DataFrames as temporary views and drop them on exit. Fail if a name is in use."""
    with ExitStack() as cleanup:
        for name, df in views.items():
            df.createTempView(name)
            cleanup.callback(spark.catalog.dropTempView, name)
        yield
