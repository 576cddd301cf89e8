"""Parallel reads from, and loads into, a database table named as ``jdbc:<url>#<table>``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType

CONNECTIONS_SETTING = "spark.eventmere.jdbcConnections"
DEFAULT_CONNECTIONS = 16
ROWS_PER_REQUEST = 10_000


def is_jdbc(location: str) -> bool:
    """Return whether ``location`` refers to a JDBC table."""
    return location.startswith("jdbc:")


def read_jdbc(spark: SparkSession, location: str) -> DataFrame:
    """Read a table over parallel connections, range-partitioned by its first integer column."""
    url, table = _parse_jdbc_location(location)
    properties = {"fetchsize": str(ROWS_PER_REQUEST)}
    df = spark.read.jdbc(url, table, properties=properties)
    int_columns = [
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    ]
    if not int_columns:
        raise ValueError(f"{table} has no integer column by which to split the scan")
    bounds_query = f'(SELECT MIN("{int_columns[0]}") AS low, MAX("{int_columns[0]}") AS high FROM {table}) extremes'
    lower_bound, upper_bound = spark.read.jdbc(url, bounds_query).first()
    if lower_bound is None:
        return df
    return spark.read.jdbc(
        url,
        table,
        int_columns[0],
        lower_bound,
        upper_bound,
        _get_max_connections(spark),
        properties=properties,
    )


def create_jdbc_table(rows: DataFrame, location: str) -> None:
    """Write ``rows`` to a new table with the same schema. Fail if the table already exists."""
    url, table = _parse_jdbc_location(location)
    writer = rows.write.options(
        batchsize=ROWS_PER_REQUEST,
        numPartitions=_get_max_connections(rows.sparkSession),
    )
    writer.jdbc(url, table, mode="errorifexists")


def _get_max_connections(spark: SparkSession) -> int:
    return int(spark.conf.get(CONNECTIONS_SETTING, str(DEFAULT_CONNECTIONS)))


def _parse_jdbc_location(location: str) -> tuple[str, str]:
    url, _, table = location.rpartition("#")
    if not url or not table:
        raise ValueError("A database location has the form jdbc:<url>#<table>")
    return url, table
