"""Read datasets from any supported location.

A location is one of: a Parquet file, folder or glob pattern; a table written by this library;
``catalog:<schema>.<table>``; ``jdbc:<url>#<table>``; ``kafka://<servers>/<topics>``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventmere.schemas import DATASETS
from eventmere.sources import files, jdbc, kafka
from eventmere.sources.formats import READ_OPTIONS
from eventmere.sources.keyed_table import KeyedTable
from eventmere.sources.scratch import new_scratch_path
from eventmere.sources.table import ACCEPTED, Table

BATCH_BYTES = 16 * 2**30

_CATALOG_PREFIX = "catalog:"
# By default, Spark's file stream source skips files that are much older than the newest one.
_MAX_FILE_AGE = "36500d"


def dataset_path(data_dir: str, dataset: str) -> str:
    """Return the path under ``data_dir`` for a dataset in ``schemas.DATASETS``."""
    return f"{data_dir.rstrip('/')}/{dataset}.parquet"


def load(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Load a dataset from ``data_dir``."""
    return read_dataset(spark, dataset_path(data_dir, dataset), dataset)


def create_working_copy(spark: SparkSession, data_dir: str, dataset: str) -> str:
    """Copy a dataset to a scratch table and return its path, for jobs that modify their input."""
    location = new_scratch_path(spark)
    Table(spark, location).append(load(spark, data_dir, dataset))
    return location


def read_dataset(
    spark: SparkSession, location: str, dataset: str | None = None
) -> DataFrame:
    """Read the data at ``location``, applying the schema of ``dataset`` if given."""
    schema = StructType.fromDDL(DATASETS[dataset]) if dataset else None
    if location.startswith(_CATALOG_PREFIX):
        df = spark.table(location.removeprefix(_CATALOG_PREFIX))
    elif jdbc.is_jdbc(location):
        df = jdbc.read_jdbc(spark, location)
    elif kafka.is_kafka(location):
        df = kafka.read_kafka(spark, location)
    elif (table := open_table(spark, location)).exists:
        df = table.read()
    else:
        _require_plain_files(spark, location, dataset)
        return spark.read.load(location, "parquet", schema)
    return df.to(schema) if schema else df


def is_path(location: str) -> bool:
    """Return whether ``location`` is a file path rather than a catalog, JDBC or Kafka location."""
    return not (
        location.startswith(_CATALOG_PREFIX)
        or jdbc.is_jdbc(location)
        or kafka.is_kafka(location)
    )


def open_table(spark: SparkSession, location: str) -> Table:
    """Open a stored table, returning a ``KeyedTable`` if its metadata defines a key."""
    table = Table(spark, location)
    return (
        KeyedTable(spark, location, table.notes["key"])
        if "key" in table.notes
        else table
    )


def resolve_data_paths(
    spark: SparkSession, location: str, dataset: str | None = None
) -> list[str]:
    """Return a stored table's current data folders, or ``[location]`` for plain files."""
    table = Table(spark, location)
    if table.exists:
        return table.folders()
    _require_plain_files(spark, location, dataset)
    return [location]


def resolve_stream_source(
    spark: SparkSession, location: str, dataset: str | None = None
) -> str:
    """Resolve ``location`` to a source for a streaming read.

    A stored table resolves to a glob over the folders committed so far, which excludes uncommitted
    writes. A single file also resolves to a glob, because Spark only monitors folders.
    """
    if kafka.is_kafka(location):
        return location
    table = Table(spark, location)
    if (
        table.partition_by and table.rewritten_at
    ):  # some of a write's partitions may be superseded
        folders = (
            folder.removeprefix(f"{table.location}/data/") for folder in table.folders()
        )
        return f"{table.location}/data/{{{','.join(folders)}}}"
    if table.exists:
        write_ids = ",".join(sorted({part.write_id for part in table.parts}))
        return f"{table.location}/data/write_id={{{write_ids}}}/row_verdict={ACCEPTED}"
    _require_plain_files(spark, location, dataset)
    if files.is_file(spark, location):
        folder, _, name = files.qualify_path(spark, location).rpartition("/")
        return f"{folder}/{{{name}}}"
    return location


def open_stream(
    spark: SparkSession,
    source: str,
    schema: str,
    batch_bytes: int,
    format: str = "parquet",
) -> DataFrame:
    """Stream a source returned by ``resolve_stream_source``.

    Each micro-batch contains about ``batch_bytes`` and, for file sources, at least one file.
    """
    if kafka.is_kafka(source):
        return kafka.stream_kafka(spark, source, batch_bytes)
    options = {
        **READ_OPTIONS[format],
        "maxBytesPerTrigger": str(batch_bytes),
        "maxFileAge": _MAX_FILE_AGE,
        "recursiveFileLookup": "true",
    }
    return spark.readStream.load(source, format, schema, **options)


def stream_dataset(
    spark: SparkSession, location: str, dataset: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the dataset at ``location`` in size-limited micro-batches."""
    source = resolve_stream_source(spark, location, dataset)
    return open_stream(spark, source, DATASETS[dataset], batch_bytes)


def fingerprint(spark: SparkSession, location: str) -> str:
    """Hash the file metadata at ``location`` to detect changes without reading the data."""
    listing_df = spark.read.load(
        resolve_data_paths(spark, location), "binaryFile", recursiveFileLookup=True
    )
    combined_hash = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return str(listing_df.agg(combined_hash).first()[0])


def _require_plain_files(
    spark: SparkSession, location: str, dataset: str | None
) -> None:
    """Raise ``FileNotFoundError`` if ``location`` is missing or has only uncommitted writes."""
    description = f"{dataset} dataset" if dataset else "dataset"
    files.require_exists(spark, location, description)
    if files.glob_paths(spark, f"{location}/data/write_id=*"):
        raise FileNotFoundError(f"The {description} was never finished: {location}")
