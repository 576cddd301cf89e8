"""Helpers to build test inputs, compare results and simulate job crashes."""

import itertools
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventmere.equivalent_sql import get_equivalent_sql
from eventmere.operators.joins import BROADCAST_LIMIT_SETTING
from eventmere.results import JobResult
from eventmere.schemas import DATASETS
from eventmere.sources.table import Table

NO_BROADCAST_CONF = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_file_counter = itertools.count()


def at(timestamp: str = "2025-03-03", **offset: float) -> datetime:
    """Return a UTC datetime, optionally offset by ``timedelta`` arguments such as ``days``."""
    return datetime.fromisoformat(timestamp).replace(tzinfo=timezone.utc) + timedelta(
        **offset
    )


def create_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing fields with nulls.

    ``schema`` is a dataset name or a DDL string.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(DATASETS.get(schema, schema)))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Build a DataFrame from the same inputs as ``create_arrow_table``."""
    return spark.createDataFrame(create_arrow_table(schema, rows))


def write_rows(directory: Path, schema: str, rows: Iterable[Mapping | Sequence]) -> str:
    """Write the rows to a new Parquet file in ``directory`` and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(schema, rows),
        directory / f"{next(_file_counter):06d}.parquet",
    )
    return str(directory)


def write_files(directory: Path, contents: Mapping[str, str | bytes]) -> str:
    """Write files under ``directory`` and return the directory path."""
    for name, content in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


def list_data_files(directory: str) -> list[Path]:
    """List the Spark part files in a directory, sorted by name."""
    return sorted(Path(directory.removeprefix("file:")).glob("part-*"))


def collect_tuples(rows: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving order, with timestamps in UTC."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Collect rows into a multiset for order-independent comparison."""
    return Counter(collect_tuples(rows) if isinstance(rows, DataFrame) else rows)


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a statement in DuckDB, with a view for each dataset in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for dataset in DATASETS:
            path = Path(data_dir) / f"{dataset}.parquet"
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {dataset} AS SELECT * FROM '{pattern}'")
        return pa.table(connection.sql(statement))


def assert_matches_sql(df: DataFrame, query: Callable, data_dir: str | Path) -> None:
    """Assert that ``df`` has the columns and rows returned by the equivalent SQL of ``query``."""
    expected, actual = run_sql(get_equivalent_sql(query), data_dir), df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.num_rows == expected.num_rows
    sort_keys = [(name, "ascending") for name in actual.schema.names]
    expected, actual = expected.sort_by(sort_keys), actual.sort_by(sort_keys)
    for field in actual.schema:
        values = expected[field.name].to_pylist()
        if pa.types.is_floating(field.type):
            values = [value and pytest.approx(value, rel=1e-12) for value in values]
        assert actual[field.name].to_pylist() == values, field.name


class Stopped(Exception):
    """Raised to simulate a crash of the whole application."""


@contextmanager
def stopping(should_stop: Callable[[Table, str], bool]) -> Iterator[None]:
    """Patch ``Table.commit`` to raise ``Stopped`` if ``should_stop(table, phase)`` is true.

    ``phase`` is ``"before"`` or ``"after"`` the commit.
    """
    original_commit = Table.commit

    def commit_with_crash(table: Table, *args: object, **kwargs: object) -> None:
        if should_stop(table, "before"):
            raise Stopped
        original_commit(table, *args, **kwargs)
        if should_stop(table, "after"):
            raise Stopped

    with patch.object(Table, "commit", commit_with_crash):
        yield


def run_with_simulated_crashes(job: Callable[[], JobResult]) -> JobResult:
    """Retry a job to completion, crashing after each table's first commit and before its second."""
    crash_points = set()

    def should_stop(table: Table, phase: str) -> bool:
        is_new = table.version == 1 and (table.location, phase) not in crash_points
        if is_new:
            crash_points.add((table.location, phase))
        return is_new

    with stopping(should_stop):
        while True:
            previous_crash_count = len(crash_points)
            try:
                result = job()
            except (Stopped, StreamingQueryException):
                if len(crash_points) == previous_crash_count:
                    raise
            else:
                assert crash_points, "the job committed nothing"
                return result
