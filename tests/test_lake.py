"""Tests for data lake zones, uploads, compaction, the catalog and ad hoc SQL."""

import hashlib
import random
from pathlib import Path
from unittest.mock import Mock, patch

import pytest

from eventmere.plans.lake.adhoc import run_sql
from eventmere.plans.lake.catalog_events import (
    register_event_log_table,
    write_daily_partitions,
)
from eventmere.plans.lake.compaction import CompactionError, compact_log
from eventmere.plans.lake.curated import raw_to_curated_job, run_lake
from eventmere.plans.lake.listing import list_lake
from eventmere.plans.lake.processed import open_processed_events, promote_raw
from eventmere.plans.lake.publish import is_publishable, publish_folder
from eventmere.plans.lake.tables import name_table, register_files
from eventmere.sources import catalog
from eventmere.sources.locations import dataset_path, read_dataset
from eventmere.sources.object_tasks import Folder
from eventmere.sources.objects import address, open_files
from eventmere.sources.table import Table
from tests.support import (
    Stopped,
    assert_matches_sql,
    at,
    collect_multiset,
    list_data_files,
    create_df,
    run_with_simulated_crashes,
    stopping,
    collect_tuples,
    write_files,
    write_rows,
)

# Synthetic test data, including the malformed line.
LOG = """\
{"event":" Signup","user_id":1,"country":"ar ","ts":"2025-03-03T10:00:00Z"}
{"event":"signup","user_id":1,"country":"AR","email":"","ts":"2025-03-03T07:00:00-03:00"}

{"event":"reset","user_id":1,"ts":"2025-03-03T10:00:00Z"}
{"event":"login","user_id":"1","ts":"2025-03-03T10:00:00Z"}
{"event":"login","user_id":"1","ts":"2025-03-03T10:00:00Z"}
{"event":"login","user_id":1,"ts":"today"}
{"event":" "}
{"event":
"""


def test_promotion_accounts_for_every_line_and_is_idempotent(spark, tmp_path):
    raw_path = write_files(tmp_path / "raw", {"events.jsonl": LOG})
    processed_path = str(tmp_path / "processed")
    promote_raw(spark, raw_path, processed_path)
    result = promote_raw(spark, raw_path, processed_path)

    assert result.report == {
        "lines": 9,
        "blank": 1,
        "repeats": 1,
        "quarantined": 5,
        "kept": 2,
    }
    assert collect_multiset(result.rows.select("line_id", "event")) == collect_multiset(
        [(1, "signup"), (4, "reset")]
    )
    table = open_processed_events(spark, processed_path)
    assert [Path(folder).name for folder in table.folders()] == [
        "event_type=reset",
        "event_type=signup",
    ]
    assert sorted(
        collect_tuples(table.read_quarantine().select("line_id", "reason"))
    ) == [
        (5, "no_user_id"),
        (6, "no_user_id"),
        (7, "no_real_ts"),
        (8, "no_event"),
        (9, "not_one_json_object"),
    ]
    assert [path.read_text() for path in Path(raw_path).iterdir()] == [LOG]


def test_lake_skips_completed_stages_on_resume(spark, odd_dir, tmp_path):
    zones = {
        zone: str(tmp_path / f"{zone}-bucket")
        for zone in ("raw", "processed", "curated")
    }
    result = run_with_simulated_crashes(
        lambda: run_lake(spark, dataset_path(odd_dir, "event_lines"), **zones)
    )
    assert_matches_sql(result.rows, raw_to_curated_job, odd_dir)
    assert all(stage["skipped"] for stage in result.report.values())
    assert (
        result.report["processed"]["rows_in"] == result.report["raw"]["rows_out"] == 600
    )


def test_lake_is_rebuilt_when_its_source_changes(spark, tmp_path):
    source = write_files(tmp_path / "in", {"a.jsonl": LOG})
    lake_path = str(tmp_path / "lake")
    run_lake(spark, source, lake_path)
    purchase = '{"event":"purchase","user_id":1,"amount":5,"ts":"2025-03-03T11:00:00Z"}'
    write_files(tmp_path / "in", {"b.jsonl": purchase})
    assert ("sales_by_country", "AR", 1, 1, 5.0) in collect_tuples(
        run_lake(spark, source, lake_path).rows
    )


def test_publish_overwrites_matching_keys_and_preserves_other_objects(spark, tmp_path):
    published_files = {
        "raw/events.jsonl": b"\xff{",
        "raw/_e ñ.jsonl": b"",
        "processed/s.csv": b"new",
    }
    excluded_files = dict.fromkeys(
        ["raw/old/a.jsonl", "raw/a.csv", "processed/S.CSV", "notes.json"], b"x"
    )
    source = write_files(tmp_path / "data folder", published_files | excluded_files)
    lake_path = write_files(
        tmp_path / "lake", {"processed/s.csv": b"older", "curated/kept": b"k"}
    )
    result = publish_folder(spark, source, lake_path)

    expected = published_files | {"curated/kept": b"k"}
    assert collect_multiset(result.rows) == collect_multiset(
        (key, len(content), hashlib.sha256(content).hexdigest())
        for key, content in expected.items()
    )
    assert all(
        (tmp_path / "lake" / key).read_bytes() == content
        for key, content in expected.items()
    )
    assert result.report == {"stored": 3, "missing": 0, "hashed": 4}
    rerun = publish_folder(spark, source, lake_path)
    assert (rerun.report["hashed"], collect_multiset(rerun.rows)) == (
        3,
        collect_multiset(result.rows),
    )


def test_publish_truncates_stale_part_files_when_export_shrinks(spark, tmp_path):
    export_table = Table(spark, f"{tmp_path}/data/processed/ids", format="csv")
    for parts in (3, 1):
        export_table.replace(spark.range(parts, numPartitions=parts))
        publish_folder(spark, f"{tmp_path}/data", f"{tmp_path}/lake")
    parts = sorted((tmp_path / "lake" / "processed").iterdir())
    assert [(part.name, part.read_text()) for part in parts] == [
        ("ids.part-000001.csv", "id\n0\n"),
        ("ids.part-000002.csv", ""),
        ("ids.part-000003.csv", ""),
    ]


def test_listing_refresh_reads_only_new_and_changed_objects(spark, tmp_path):
    lake_path = write_files(
        tmp_path / "lake", {"a/_same": "", "a/b/grows": "1", "goes": "x"}
    )
    listing_path = str(tmp_path / "listing")
    assert list_lake(spark, lake_path, listing_path).report == {
        "objects": 3,
        "bytes": 2,
        "read": 3,
    }
    (tmp_path / "lake" / "goes").unlink()
    write_files(tmp_path / "lake", {"a/b/grows": "12", "new one": "n"})
    with pytest.raises(Stopped), stopping(lambda *_: True):
        list_lake(spark, lake_path, listing_path)
    assert "goes" in dict(
        collect_tuples(read_dataset(spark, listing_path).select("object_key", "etag"))
    )

    refreshed = list_lake(spark, lake_path, listing_path)
    assert refreshed.report == {"objects": 3, "bytes": 3, "read": 2}
    assert collect_multiset(
        refreshed.rows.select("object_key", "etag", "status")
    ) == collect_multiset(
        [
            ("a/_same", hashlib.md5(b"").hexdigest(), "unchanged"),
            ("a/b/grows", hashlib.md5(b"12").hexdigest(), "changed"),
            ("new one", hashlib.md5(b"n").hexdigest(), "added"),
        ]
    )


def test_object_tasks_use_spark_s3a_endpoint_and_credentials():
    # The endpoint and credentials are dummy values.
    hadoop_conf = {
        "fs.s3a.endpoint": "store.test:9000",
        "fs.s3a.connection.ssl.enabled": "false",
        "fs.s3a.access.key": "anyone",
        "fs.s3a.bucket.lake.access.key": "reader",
        "fs.s3a.secret.key": "secret",
    }
    mock_spark = Mock()
    mock_spark._jsc.hadoopConfiguration.return_value = hadoop_conf
    with patch("pyarrow.fs.S3FileSystem") as mock_filesystem:
        Folder(*address(mock_spark, "s3a://lake/shop")).open("raw/a.jsonl")
    mock_filesystem.assert_called_once_with(
        endpoint_override="store.test:9000",
        scheme="http",
        access_key="reader",
        secret_key="secret",
    )
    assert mock_filesystem().open_input_stream.call_args.args == (
        "lake/shop/raw/a.jsonl",
    )


def test_missing_inputs_are_skipped(spark, tmp_path, caplog):
    result = publish_folder(spark, str(tmp_path / "missing"), str(tmp_path / "lake"))
    assert result.rows.count() == 0
    assert "Nothing to publish" in caplog.text

    source = write_files(tmp_path / "data", {"raw/a.jsonl": "a", "raw/b.jsonl": "b"})
    source_files = open_files(spark, source, is_publishable("file_path"))
    (tmp_path / "data" / "raw" / "a.jsonl").unlink()
    copy_results = source_files.copy_to(str(tmp_path / "lake"))
    assert collect_multiset(copy_results) == collect_multiset(
        [("raw/a.jsonl", False), ("raw/b.jsonl", True)]
    )
    assert publish_folder(spark, source, str(tmp_path / "lake")).report["stored"] == 1
    assert "nothing to publish in processed/" in caplog.text


def test_compaction_preserves_content_and_order_and_splits_only_large_partitions(
    spark, tmp_path
):
    rng = random.Random(6)
    lines = [
        (
            line_id,
            rng.choice("abc"),
            at(days=rng.choice([0] * 60 + [1] * 30 + [2])),
            text,
        )
        for line_id in rng.sample(range(10**12), 4_000)
        for text in [rng.choice(["", "\t", "\ufeffé\r", f'{{"n":{line_id}}}'])]
    ]
    source = write_rows(tmp_path / "in", "event_lines", lines)
    target = str(tmp_path / "out")
    summary = sorted(
        collect_tuples(compact_log(spark, source, target, file_bytes=2_000).rows)
    )

    for day, (row, folder) in enumerate(
        zip(summary, Table(spark, target).folders(), strict=True)
    ):
        texts = [
            text for _, _, landed_at, text in sorted(lines) if landed_at == at(days=day)
        ]
        content, files = "".join(
            text + "\n" for text in texts
        ).encode(), list_data_files(folder)
        assert b"".join(path.read_bytes() for path in files) == content
        assert row == (at(days=day).date(), 3, len(texts), len(content), len(files))
        assert len(content) / 4_000 <= len(files) <= 1 + len(content) / 500


def test_compaction_overwrites_only_affected_partitions_after_validation(
    spark, tmp_path
):
    def run_compaction(name, *lines):
        rows = [
            (line_id, "f", at(days=day), text)
            for line_id, (day, text) in enumerate(lines)
        ]
        compact_log(
            spark,
            write_rows(tmp_path / name, "event_lines", rows),
            str(tmp_path / "out"),
        )

    run_compaction("first", (0, "a"), (1, "b"))
    run_compaction("second", (1, "c"))
    with pytest.raises(CompactionError, match="2025-03-03"):
        run_compaction("third", (0, "one line that\nwould become two"))
    lines_df = Table(spark, str(tmp_path / "out")).read().select("line_text")
    assert collect_multiset(lines_df) == collect_multiset([("a",), ("c",)])


def test_catalog_recovers_new_partitions_and_keeps_files_on_drop(spark, tmp_path):
    def write_partition(day):
        write_daily_partitions(
            create_df(spark, "event_log", [{"seq": day, "received_at": at(days=day)}]),
            str(tmp_path),
        )

    write_partition(0)
    register_event_log_table(spark, str(tmp_path))
    write_partition(1)
    assert spark.table("processed.event_log").count() == 1
    catalog.recover_partitions(spark, "processed", "event_log")
    assert spark.table("processed.event_log").count() == 2

    catalog.unregister_table(spark, "processed", "event_log")
    register_event_log_table(spark, str(tmp_path))
    assert collect_tuples(
        run_sql(spark, "SELECT count(*) FROM processed.event_log").rows
    ) == [(2,)]


def test_registered_table_reads_only_current_version(spark, tmp_path):
    raw_path = write_files(tmp_path / "raw", {"a.jsonl": LOG})
    processed_path = str(tmp_path / "processed")
    promote_raw(spark, raw_path, processed_path)
    name_table(spark, f"{processed_path}/events", "clean", "events")
    login = '{"event":"login","user_id":1,"ts":"2025-03-03T11:00:00Z"}'
    promote_raw(
        spark, write_files(tmp_path / "raw", {"b.jsonl": login}), processed_path
    )
    catalog_df = spark.table("clean.events")
    assert (catalog_df.count(), collect_multiset(catalog_df)) == (
        3,
        collect_multiset(open_processed_events(spark, processed_path).read()),
    )


def test_unregister_rejects_managed_table(spark):
    spark.range(1).write.saveAsTable("default.managed")
    with pytest.raises(ValueError, match="not an external table"):
        catalog.unregister_table(spark, "default", "managed")


def test_sql_joins_csv_json_and_catalog_tables_and_exports_the_result(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {"log/a.jsonl": LOG, "sales/s.csv": "country,total_amount\nAR,1200.0\n"},
    )
    schema = "country string, total_amount double"
    register_files(spark, f"{folder}/sales", "curated", "sales", schema, format="csv")
    query = """
        SELECT s.country, count(e.user_id), max(c.total_amount)
        FROM s JOIN e ON s.country = e.country JOIN curated.sales c ON c.country = s.country
        GROUP BY 1
    """
    views = {"s": f"csv:{folder}/sales/s.csv", "e": f"jsonl:{folder}/log"}
    result = run_sql(spark, query, views, target=f"{folder}/out")
    assert collect_tuples(result.rows) == [("AR", 1, 1200.0)]
    assert result.report["exported"] == 1
    assert not spark.catalog.tableExists("s")
