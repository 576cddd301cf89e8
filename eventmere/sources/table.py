"""Versioned output tables with atomic commits.

Spark's overwrite mode deletes the old files first, so an interrupted job loses data. Here each
write goes to a new directory and becomes visible only once a numbered commit file lists it::

    <table>/data/write_id=00000002-<id>/row_verdict=accepted/[<partition>=<value>/]part-*.parquet
    <table>/data/write_id=00000002-<id>/row_verdict=quarantined/...
    <table>/_commits/00000002.json

Readers therefore see either the old version or the new one, and rejected rows are written in the
same pass and commit as accepted rows. Files are never deleted: ``obsolete_folders`` lists what a
lifecycle rule may reclaim. Commit files must be retained. Each commit records a delta; periodic
commits also include a full snapshot, which limits log replay when a table is opened.
"""

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventmere.results import observe_metrics
from eventmere.session import default_settings, create_empty_df, parallelism
from eventmere.sources import catalog, files
from eventmere.sources.catalog import quoted
from eventmere.sources.formats import READ_OPTIONS, WRITE_OPTIONS, WRITE_SETTINGS

ACCEPTED = "accepted"
QUARANTINED = "quarantined"

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PLAIN_DATA_GLOB = "{*.parquet,*.csv,*.json,*.jsonl,part-*,*=*}"
_ORIGIN_SCHEMA = "struct<write_id: string, file_name: string, file_size: bigint>"


class ConcurrentCommitError(RuntimeError):
    """Another writer committed first. This commit had no effect, and the job can be retried."""


class Part(NamedTuple):
    """A directory of data files. ``partition`` is a path such as ``day=2025-03-03``, or empty."""

    write_id: str
    verdict: str
    partition: str

    @property
    def version(self) -> int:
        """The table version this part was written for."""
        return int(self.write_id.partition("-")[0])

    @property
    def value(self) -> str | None:
        """The value of the last partition column, as a string."""
        raw_value = self.partition.rpartition("=")[2]
        return None if raw_value == _NULL_PARTITION else raw_value


@dataclass(frozen=True)
class Write:
    """The parts, schemas and row counts of a single write."""

    parts: tuple[Part, ...]
    schemas: dict[str, Any]
    accepted: int
    quarantined: int


class Table:
    """A snapshot of a table taken when it is opened, plus commits made through this instance.

    ``format`` and ``partition_by`` apply only to new tables; existing tables keep their own.
    ``rewritten_at`` is the last version that removed any parts, or 0 if all commits were appends.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self.format = format
        self.partition_by = list(partition_by)
        self.parts: list[Part] = []
        self.notes: dict[str, Any] = {}
        self.rewritten_at = 0
        self._schemas: dict[str, Any] = {}
        self._snapshot_at = 0
        self.version = self._latest_version()
        if self.version:
            latest_commit = self._read_commit(self.version)
            for version in range(latest_commit["snapshot_at"], self.version):
                self._apply(self._read_commit(version))
            self._apply(latest_commit)

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit. Uncommitted writes are ignored."""
        return self.version > 0

    def read(
        self, parts: Iterable[Part] | None = None, schema: str | None = None
    ) -> DataFrame:
        """Read the accepted rows in ``parts``, or in the whole table by default.

        If the table was never written, return an empty DataFrame with ``schema``, or raise
        ``FileNotFoundError`` if no schema is given.
        """
        return self._scan(self.folders(parts), self._schema(ACCEPTED, schema))

    def read_partitions(self, values: Iterable[object]) -> DataFrame:
        """Read accepted rows for the partition ``values``, without listing other partitions."""
        partition_values = {None if value is None else str(value) for value in values}
        return self.read(
            [part for part in self.parts if part.value in partition_values]
        )

    def read_with_origin(
        self, parts: Iterable[Part] | None = None, schema: str | None = None
    ) -> DataFrame:
        """Read accepted rows with an ``_origin`` struct of write ID, file name and file size."""
        return self._scan(
            self.folders(parts), self._schema(ACCEPTED, schema), with_origin=True
        )

    def origin_part(self) -> Column:
        """Return a struct column identifying the ``Part`` of each ``read_with_origin`` row."""
        return F.struct(
            "_origin.write_id", F.lit(ACCEPTED), F.expr(self._partition_sql())
        )

    def read_staged(self, write: Write) -> DataFrame:
        """Read a staged write with its ``_origin`` column, for validation before committing."""
        schema = StructType.fromJson(write.schemas[ACCEPTED])
        return self._scan(self.folders(write.parts), schema, with_origin=True)

    def read_quarantine(
        self, parts: Iterable[Part] | None = None, schema: str | None = None
    ) -> DataFrame:
        """Read the quarantined rows, each with its rejection ``reason``."""
        return self._scan(
            self.folders(parts, QUARANTINED), self._schema(QUARANTINED, schema)
        )

    def folders(
        self, parts: Iterable[Part] | None = None, verdict: str = ACCEPTED
    ) -> list[str]:
        """Return the data directories, for tools that read the files directly."""
        selected_parts = self.parts if parts is None else parts
        return [
            self._folder(part) for part in selected_parts if part.verdict == verdict
        ]

    def create(self, schema: str) -> None:
        """Commit an empty initial version with the given ``schema``."""
        self.commit(Write((), {ACCEPTED: StructType.fromDDL(schema).jsonValue()}, 0, 0))

    def append(
        self,
        rows: DataFrame,
        notes: Mapping[str, Any] | None = None,
        **stage_options: Any,
    ) -> Write:
        """Append ``rows`` to the table. ``stage_options`` are forwarded to ``stage``."""
        write = self.stage(rows, **stage_options)
        self.commit(write, notes=notes)
        return write

    def replace(
        self,
        rows: DataFrame,
        notes: Mapping[str, Any] | None = None,
        **stage_options: Any,
    ) -> Write:
        """Overwrite the whole table with ``rows``, which may be derived from the table itself."""
        write = self.stage(rows, **stage_options)
        self.commit(write, retire=self.parts, notes=notes)
        return write

    def rewrite(
        self,
        rows: DataFrame,
        notes: Mapping[str, Any] | None = None,
        **stage_options: Any,
    ) -> Write:
        """Overwrite the accepted rows, preserving existing quarantined rows."""
        write = self.stage(rows, **stage_options)
        self.commit(
            write, [part for part in self.parts if part.verdict == ACCEPTED], notes
        )
        return write

    def compact(self) -> None:
        """Compact the accepted rows into as few evenly sized files as needed."""
        self.rewrite(self.read().hint("rebalance", *self.partition_by))

    def stage(
        self,
        rows: DataFrame,
        columns: Sequence[str] | None = None,
        quarantine: Sequence[str] = (),
        order_by: Sequence[str] = (),
        suffix: str | None = None,
    ) -> Write:
        """Write ``columns`` of ``rows`` to a new directory, invisible to readers until committed.

        If ``quarantine`` is set, rows with a non-null ``reason`` are quarantined with its columns.
        ``order_by`` sorts the rows within each file. ``suffix`` overrides the file extension.
        """
        self._refuse_plain_files()
        accepted_columns = list(
            dict.fromkeys([*(columns or rows.columns), *self.partition_by])
        )
        rejected_columns = [*quarantine, "reason"] if quarantine else []
        schemas = {
            verdict: rows.select(*map(quoted, names)).schema.jsonValue()
            for verdict, names in (
                (ACCEPTED, accepted_columns),
                (QUARANTINED, rejected_columns),
            )
            if names
        }
        is_rejected = F.col("reason").isNotNull() if quarantine else F.lit(False)
        rows, metrics = observe_metrics(
            rows, accepted=F.count_if(~is_rejected), quarantined=F.count_if(is_rejected)
        )

        write_id = f"{self.version + 1:08d}-{uuid.uuid4().hex[:12]}"
        write_dir = f"{self.location}/data/write_id={write_id}"
        partition_columns = self.partition_by
        output_columns = [F.col(quoted(name)) for name in accepted_columns]
        if quarantine:
            rows = rows.withColumn(
                "row_verdict", F.when(is_rejected, QUARANTINED).otherwise(ACCEPTED)
            )
            partition_columns = ["row_verdict", *partition_columns]
            extra_columns = [
                name for name in rejected_columns if name not in accepted_columns
            ]
            output_columns += [
                F.when(is_rejected, F.col(name)).alias(name) for name in extra_columns
            ]
            output_columns += [F.col("row_verdict")]
        else:
            write_dir += f"/row_verdict={ACCEPTED}"
        if order_by:
            rows = rows.sortWithinPartitions(*partition_columns, *order_by)
        with default_settings(rows.sparkSession, WRITE_SETTINGS):
            writer = rows.select(output_columns).write.options(
                **WRITE_OPTIONS[self.format]
            )
            writer.save(write_dir, self.format, partitionBy=partition_columns)
        parts = self._written_parts(write_id)
        for part_dir in self.folders(parts) if suffix else ():
            for path in files.glob_paths(self.spark, f"{part_dir}/part-*"):
                files.rename(self.spark, path, path.rpartition(".")[0] + suffix)
        return Write(parts, schemas, **metrics.get)

    def commit(
        self,
        write: Write | None = None,
        retire: Iterable[Part] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically add a staged write, remove the ``retire`` parts and update ``notes``.

        Notes are table metadata that jobs use to track progress, such as the last committed batch.
        """
        version = self.version + 1
        retired_parts = set(retire).intersection(self.parts)
        log_entry = {
            "format": self.format,
            "partition_by": self.partition_by,
            "schemas": write.schemas if write else {},
            "notes": notes or {},
            "added": write.parts if write else (),
            "retired": sorted(retired_parts),
            "rewritten_at": version if retired_parts else self.rewritten_at,
            "rewritten_before": self.rewritten_at,
            "snapshot_at": self._snapshot_at,
        }
        # Snapshot every sqrt(state size) commits to balance write cost against log replay cost.
        if (version - self._snapshot_at) ** 2 >= len(self.parts) + len(self.notes):
            snapshot = {
                "parts": self.parts,
                "notes": self.notes,
                "schemas": self._schemas,
            }
            log_entry.update(snapshot_at=version, earlier=snapshot)
        try:
            files.create_text_atomically(
                self.spark, self._commit_file(version), json.dumps(log_entry)
            )
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"{self.location} changed since it was opened"
            ) from error
        self.version = version
        self._apply(log_entry)
        if "catalog_name" in self.notes:
            self._show_in_catalog(*self.notes["catalog_name"])

    def name_in_catalog(self, zone: str, name: str) -> None:
        """Register the view ``zone.name`` over the current rows, refreshed on every commit."""
        schema_ddl = f"{self._schema(ACCEPTED, None).toDDL()}, write_id string, row_verdict string"
        data_dir = f"{self.location}/data"
        partition_columns = ["write_id", "row_verdict", *self.partition_by]
        catalog.create_zone_schema(self.spark, zone, self.location)
        catalog.register_table(
            self.spark,
            zone,
            _backing_table_name(name),
            data_dir,
            schema_ddl,
            partition_columns,
            self.format,
        )
        self.commit(notes={"catalog_name": [zone, name]})

    def obsolete_folders(self) -> list[str]:
        """List directories from earlier versions that the current version no longer references."""
        retired_parts, version = [], self.rewritten_at
        while version:
            log_entry = self._read_commit(version)
            retired_parts += log_entry["retired"]
            version = log_entry["rewritten_before"]
        return sorted(self._folder(Part(*part)) for part in retired_parts)

    def _show_in_catalog(self, zone: str, name: str) -> None:
        active_part_keys = ["NULL"] + [
            f"'{p.write_id}/{p.partition}'" for p in self.parts
        ]
        catalog.recover_partitions(self.spark, zone, _backing_table_name(name))
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {quoted(zone, name)} AS "
            f"SELECT {', '.join(map(quoted, self._schema(ACCEPTED, None).names))} "
            f"FROM {quoted(zone, _backing_table_name(name))} WHERE row_verdict = '{ACCEPTED}' "
            f"AND concat(write_id, '/', {self._partition_sql()}) IN ({', '.join(active_part_keys)})"
        )

    def _partition_sql(self) -> str:
        """Build a SQL expression that evaluates to a row's ``Part.partition``."""
        path_segments = "".join(
            f", '{name}=' || nvl(string({name}), '{_NULL_PARTITION}')"
            for name in self.partition_by
        )
        return f"concat_ws('/'{path_segments})"

    def _refuse_plain_files(self) -> None:
        """Raise if creating the table would hide existing data files at its location."""
        if not self.exists and files.glob_paths(
            self.spark, f"{self.location}/{_PLAIN_DATA_GLOB}"
        ):
            raise ValueError(
                f"{self.location} holds plain files; copy them with store_table first"
            )

    def _apply(self, log_entry: Mapping[str, Any]) -> None:
        if snapshot := log_entry.get("earlier"):
            self.parts = [Part(*part) for part in snapshot["parts"]]
            self.notes, self._schemas = snapshot["notes"], snapshot["schemas"]
        retired_parts = {Part(*part) for part in log_entry["retired"]}
        self.parts = [part for part in self.parts if part not in retired_parts]
        self.parts += (Part(*part) for part in log_entry["added"])
        self.notes = {**self.notes, **log_entry["notes"]}
        self._schemas = {**self._schemas, **log_entry["schemas"]}
        self.format, self.partition_by = log_entry["format"], log_entry["partition_by"]
        self.rewritten_at, self._snapshot_at = (
            log_entry["rewritten_at"],
            log_entry["snapshot_at"],
        )

    def _schema(self, verdict: str, fallback_ddl: str | None) -> StructType:
        if verdict in self._schemas:
            return StructType.fromJson(self._schemas[verdict])
        if fallback_ddl is None:
            raise FileNotFoundError(
                f"No {verdict} rows were ever stored in {self.location}"
            )
        return StructType.fromDDL(fallback_ddl)

    def _scan(
        self, paths: list[str], schema: StructType, with_origin: bool = False
    ) -> DataFrame:
        if paths:
            options = {**READ_OPTIONS[self.format], "basePath": f"{self.location}/data"}
            # Cap listing parallelism; Spark would otherwise launch one task per directory.
            with default_settings(
                self.spark, {_LISTING_PARALLELISM_SETTING: str(parallelism(self.spark))}
            ):
                df = self.spark.read.load(paths, self.format, schema, **options)
            origin_expr = (
                "struct(write_id, _metadata.file_name, _metadata.file_size) AS _origin"
            )
        else:
            df = create_empty_df(self.spark, schema)
            origin_expr = f"CAST(NULL AS {_ORIGIN_SCHEMA}) AS _origin"
        return df.selectExpr(
            *map(quoted, schema.names), *([origin_expr] if with_origin else [])
        )

    def _written_parts(self, write_id: str) -> tuple[Part, ...]:
        partition_columns = ["row_verdict", *self.partition_by]
        pattern = "/".join(f"{column}=*" for column in partition_columns)
        part_dirs = files.glob_paths(
            self.spark, f"{self.location}/data/write_id={write_id}/{pattern}"
        )
        parts = []
        for part_dir in part_dirs:
            verdict, *partition = part_dir.split("/")[-len(partition_columns) :]
            parts.append(
                Part(
                    write_id, verdict.removeprefix("row_verdict="), "/".join(partition)
                )
            )
        return tuple(parts)

    def _folder(self, part: Part) -> str:
        prefix = f"write_id={part.write_id}/row_verdict={part.verdict}"
        return f"{self.location}/data/{prefix}/{part.partition}".rstrip("/")

    def _commit_file(self, version: int) -> str:
        return f"{self.location}/_commits/{version:08d}.json"

    def _read_commit(self, version: int) -> dict[str, Any]:
        log_entry = json.loads(files.read_text(self.spark, self._commit_file(version)))
        if (
            "parts" in log_entry
        ):  # Legacy format: the first release wrote a snapshot in every commit
            snapshot_fields = {
                "earlier": log_entry,
                "snapshot_at": version,
                "rewritten_before": 0,
            }
            return {**log_entry, **snapshot_fields, "added": [], "retired": []}
        return log_entry

    def _latest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so there is no need to list every commit file.
        """
        version, step = 0, 1
        while step:
            if files.exists(self.spark, self._commit_file(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


def _backing_table_name(view_name: str) -> str:
    """Return the name of the view's backing table, which covers the files of all versions."""
    return f"{view_name}_all_files"
