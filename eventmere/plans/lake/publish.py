"""Upload a data folder's raw logs and processed exports to the lake."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmere.functions.values import all_not_null
from eventmere.plans.lake.listing import list_lake
from eventmere.results import JobResult, finish_job, log, observe_metrics
from eventmere.sources import files
from eventmere.sources.locations import dataset_path, read_dataset
from eventmere.sources.objects import FileTable, FileTree, is_file_table, open_files
from eventmere.sources.scratch import Scratch, new_scratch_path
from eventmere.sources.table import Table

_ZONES = ("raw", "processed")
_PUBLISHABLE_PATH_PATTERN = r"\A(?:raw/[^/]*\.jsonl|processed/[^/]*\.(?:csv|json))\z"
_EXPORT_PART_PATTERN = r"\A(.*)\.part-\d{6}\.\w+\z"
_MAX_NAMES_IN_WARNING = 20


def is_publishable(path_col: str) -> Column:
    """Match ``.jsonl`` paths directly in ``raw/`` and CSV or JSON paths in ``processed/``."""
    return F.col(path_col).rlike(_PUBLISHABLE_PATH_PATTERN)


def publish_folder(spark: SparkSession, source: str, lake: str) -> JobResult:
    """Upload each publishable file byte for byte, keyed by its path, and return the lake listing.

    The current files of an export that a job wrote to ``<zone>/<name>`` are also published, in
    order, as ``<zone>/<name>.part-000001.csv`` and so on. The lake is created if it is missing, and
    objects with the same key are overwritten. Missing inputs are skipped with a warning. The
    listing's hashes are computed from the stored bytes and reused for unmodified objects.
    """
    files.create_folder(spark, lake)
    try:
        source_files = _open_publishable_files(spark, source)
    except FileNotFoundError as error:
        log.warning("Nothing to publish. %s", error)
        report = {"stored": 0, "missing": 1}
    else:
        report = _upload(source_files.copy_to(lake))
        if isinstance(source_files, FileTree):
            _truncate_stale_parts(source_files.listing, lake)
    listing = list_lake(spark, lake)
    rows = listing.rows.select("object_key", "size_bytes", "sha256")
    return finish_job("publish_folder", rows, **report, hashed=listing.report["read"])


def _open_publishable_files(spark: SparkSession, source: str) -> FileTable | FileTree:
    if is_file_table(source):
        return open_files(spark, source, is_publishable("file_path"))
    root = files.qualify_path(spark, source)
    path = F.col("file_path")
    commit_dirs = files.glob_paths(
        spark, f"{root}/{{{','.join(_ZONES)}}}/{{*,*/arrays}}/_commits"
    )
    tables = [
        Table(spark, commit_dir.removesuffix("/_commits")) for commit_dir in commit_dirs
    ]
    export_dirs = [
        folder.removeprefix(f"{root}/")
        for table in tables
        if table.format != "parquet"
        for folder in table.folders()
    ]
    is_part = path.rlike(r"/write_id=.*/part-[^/]*\z")
    candidates = open_files(
        spark, source, is_publishable("file_path") | is_part, [*_ZONES, *export_dirs]
    )

    export = F.substring_index(path, "/", 2)
    extension = F.substring_index(path, ".", -1)
    part_number = F.row_number().over(Window.partitionBy(export).orderBy(path))
    part_key = F.format_string("%s.part-%06d.%s", export, part_number, extension)
    key = F.when(is_part, part_key).otherwise(path)
    listing = candidates.listing.select(
        path.alias("source_path"), key.alias("file_path"), "size_bytes"
    )
    return FileTree(listing.where(is_publishable("file_path")), source)


def _truncate_stale_parts(published: DataFrame, lake: str) -> None:
    """Empty the leftover part files of exports that now have fewer parts than before."""
    path = F.col("file_path")
    export = F.regexp_extract(path, _EXPORT_PART_PATTERN, 1)
    is_part = path.rlike(_EXPORT_PART_PATTERN)
    exports = published.where(path != F.col("source_path")).select(
        export.alias("export")
    )
    empty_content = F.when(path.endswith(".json"), "[]").otherwise("").cast("binary")
    stale_parts = (
        open_files(published.sparkSession, lake, is_part, _ZONES)
        .listing.where(F.col("size_bytes") != F.length(empty_content))
        .join(published.select("file_path"), "file_path", "left_anti")
        .withColumns({"export": export, "file_bytes": empty_content})
        .join(exports.distinct(), "export")
    )
    FileTable(stale_parts).copy_to(lake).write.save(format="noop", mode="append")


def _upload(uploads: DataFrame) -> dict[str, int]:
    is_stored = F.col("is_stored")
    path = F.col("file_path")
    uploads, observation = observe_metrics(
        uploads,
        missing=F.count_if(~is_stored),
        **{
            zone: F.count_if(is_stored & path.startswith(f"{zone}/")) for zone in _ZONES
        },
    )
    with Scratch(uploads.sparkSession) as scratch:
        missing_files = scratch.keep(uploads.where(~is_stored))
        metrics = observation.get
        if metrics["missing"]:
            names = [row.file_path for row in missing_files.take(_MAX_NAMES_IN_WARNING)]
            log.warning(
                "Skipped %d missing files, among them %s", metrics["missing"], names
            )
    for zone in _ZONES:
        if not metrics[zone]:
            log.warning("The data folder has nothing to publish in %s/", zone)
    return {
        "stored": sum(metrics[zone] for zone in _ZONES),
        "missing": metrics["missing"],
    }


def plan_sync(spark: SparkSession, source: str, listing: str) -> JobResult:
    """Classify publishable files as new, changed, unchanged or only in the lake.

    Files are compared with the lake's ``listing`` by size and MD5, never by timestamp. The ETag of
    a multipart upload is not a plain MD5, so such objects count as changed. Nothing is copied.
    """
    local = (
        _open_publishable_files(spark, source)
        .digests()
        .select("file_path", "size_bytes", "etag")
    )
    remote = read_dataset(spark, listing, "lake_objects").where(
        is_publishable("object_key")
    )
    joined = local.toDF("object_key", "local_bytes", "md5").join(
        remote.withColumnRenamed("size_bytes", "remote_bytes"), "object_key", "full"
    )
    is_unchanged = (F.col("local_bytes") == F.col("remote_bytes")) & (
        F.col("md5") == F.col("etag")
    )
    action = (
        F.when(~all_not_null("remote_bytes"), "upload")
        .when(~all_not_null("local_bytes"), "remote_only")
        .when(is_unchanged, "skip")
        .otherwise("overwrite")
    )
    plan = joined.select(
        "object_key", action.alias("action"), "local_bytes", "remote_bytes"
    )
    return finish_job("plan_sync", plan)


def lake_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged files to a new lake, and return its listing."""
    return publish_folder(
        spark, dataset_path(data_dir, "staged_files"), new_scratch_path(spark)
    ).rows


def lake_sync_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actions needed to sync the staged files to the lake."""
    source = dataset_path(data_dir, "staged_files")
    listing = dataset_path(data_dir, "lake_objects")
    return plan_sync(spark, source, listing).rows
