"""Tests for table storage, scratch space, and the file, JDBC and Kafka readers.

The malformed strings and the database and broker URLs are synthetic.
"""

import random
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameReader

from eventmere.plans.lake.tables import compact_table, show_quarantine, store_table
from eventmere.session import default_settings
from eventmere.sources import jdbc, kafka
from eventmere.sources.inferred_csv import read_inferred_csv
from eventmere.sources.keyed_table import KeyedTable
from eventmere.sources.lines import read_lines, scan_lines
from eventmere.sources.locations import read_dataset
from eventmere.sources.scratch import Scratch, shared_folder
from eventmere.sources.table import ConcurrentCommitError, Part, Table, Write
from tests.support import (
    at,
    collect_multiset,
    list_data_files,
    create_df,
    collect_tuples,
    write_files,
    write_rows,
)


def test_staged_write_is_visible_only_after_commit(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    write = table.stage(spark.range(3))
    assert not Table(spark, str(tmp_path)).exists
    with pytest.raises(FileNotFoundError):
        read_dataset(spark, str(tmp_path))
    table.commit(write)
    assert collect_multiset(read_dataset(spark, str(tmp_path))) == collect_multiset(
        [(0,), (1,), (2,)]
    )


def test_replace_marks_folders_obsolete_without_deleting_files(spark, tmp_path):
    write_files(tmp_path, {"unrelated.txt": "stays"})
    table = Table(spark, str(tmp_path))
    table.append(spark.range(2))
    table.append(spark.range(2, 4))
    snapshot_df = table.read()
    old_folders = table.folders()
    table.replace(snapshot_df.where("id > 2"))

    assert collect_tuples(Table(spark, str(tmp_path)).read()) == [(3,)]
    assert snapshot_df.count() == 4
    assert table.obsolete_folders() == old_folders
    assert (tmp_path / "unrelated.txt").exists()


def test_table_creation_rejects_existing_data_files_or_table(spark, tmp_path):
    parquet_path = write_rows(tmp_path / "plain", "id bigint", [(1,)])
    with pytest.raises(ValueError, match="store_table"):
        Table(spark, parquet_path).append(spark.range(1))
    assert collect_tuples(
        store_table(spark, parquet_path, str(tmp_path / "stored")).rows
    ) == [(1,)]
    with pytest.raises(ValueError, match="a table already"):
        store_table(spark, parquet_path, str(tmp_path / "stored"))


def test_task_retries_write_and_count_rows_exactly_once(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost after all its rows were handed on")

    table = Table(spark, str(tmp_path))
    write = table.append(spark.range(1_000).mapInArrow(fail_first_attempt, "id bigint"))
    assert write.accepted == 1_000
    assert collect_multiset(table.read()) == collect_multiset(
        (n,) for n in range(1_000)
    )


def test_table_opens_at_latest_version(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for version in range(1, 20):
        table.commit(notes={"last": version})
        assert Table(spark, str(tmp_path)).notes == {"last": version}


def test_stale_writer_cannot_overwrite_committed_data(spark, tmp_path):
    first_writer = Table(spark, str(tmp_path))
    stale_writer = Table(spark, str(tmp_path))
    first_writer.append(spark.range(1))
    with pytest.raises(ConcurrentCommitError):
        stale_writer.replace(spark.range(5))
    assert read_dataset(spark, str(tmp_path)).count() == 1


def test_exactly_one_concurrent_commit_succeeds(spark, tmp_path):
    for trial in range(40):
        writers = [Table(spark, str(tmp_path)) for _ in range(3)]
        with ThreadPoolExecutor(3) as pool:
            futures = [
                pool.submit(w.commit, notes={str(trial): n})
                for n, w in enumerate(writers)
            ]
        (winner,) = (
            index for index, future in enumerate(futures) if not future.exception()
        )
        assert Table(spark, str(tmp_path)).notes[str(trial)] == winner


def test_commit_log_writes_full_snapshots_infrequently(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    parts = [Part(f"{index:08d}-x", "accepted", "") for index in range(200)]
    for index, part in enumerate(parts):
        table.commit(Write((part,), {}, 0, 0), retire=parts[:3] if index == 150 else ())
    reopened = Table(spark, str(tmp_path))
    assert (reopened.parts, reopened.obsolete_folders()) == (
        parts[3:],
        table.folders(parts[:3]),
    )
    commits = [path.read_text() for path in (tmp_path / "_commits").iterdir()]
    assert len(commits) == 200
    assert sum(parts[5].write_id in commit for commit in commits) < 30


def test_quarantine_is_stored_separately_and_survives_compaction(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_by=["day"])
    df = create_df(
        spark,
        "id int, day date, text string, reason string",
        [(1, at().date(), "a", None), (2, None, "b", None), (3, None, "c", "broken")],
    )
    for _ in range(2):
        write = table.append(df, columns=["id"], quarantine=["text"])
    assert (write.accepted, write.quarantined) == (2, 1)
    assert collect_tuples(table.read_partitions([None])) == [(2, None)] * 2

    compacted = compact_table(spark, str(tmp_path))
    assert collect_multiset(compacted.rows) == collect_multiset(
        [(1, at().date()), (2, None)] * 2
    )
    assert len(compacted.report["obsolete_folders"]) == 4
    assert (
        collect_tuples(show_quarantine(spark, str(tmp_path)).rows)
        == [("c", "broken")] * 2
    )


def test_keyed_table_upserts_match_reference_dict_and_stay_compact(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    expected = {}
    rng = random.Random(2)
    for step in range(8):
        changes = [
            (key, step, rng.random() < 0.3) for key in rng.sample([None, *range(8)], 4)
        ]
        table.upsert(
            create_df(spark, "key int, value int, is_withdrawn boolean", changes)
        )
        expected.update(
            (key, None if is_deleted else value) for key, value, is_deleted in changes
        )
    active_rows = [(key, value) for key, value in expected.items() if value is not None]
    assert collect_multiset(read_dataset(spark, str(tmp_path))) == collect_multiset(
        active_rows
    )
    assert len(table.parts) <= 4


@pytest.mark.parametrize("format", ["csv", "json"])
def test_text_formats_round_trip_losslessly(spark, tmp_path, format):
    rng = random.Random(4)
    tokens = [*',"\\\n\r\t #\x00\x85 \ufeffé😀', "\r\n", "null", "NA", '""']
    texts = [
        None,
        "",
        *tokens,
        *("".join(rng.choices(tokens, k=3)) for _ in range(3_000)),
    ]
    timestamps = [
        None,
        at(microseconds=1),
        at("1969-12-31T23:59:59.5"),
        at("1582-10-10"),
        at("9999-12-30"),
    ]
    amounts = [None, Decimal("0.00"), Decimal("-9999999999999999.99")]
    rows = [
        (text, rng.choice(timestamps), rng.choice(amounts), rng.choice(texts))
        for text in texts
    ]
    rows.append((None, None, None, None))
    table = Table(spark, str(tmp_path), format)
    table.replace(
        create_df(
            spark, "first string, ts timestamp, amount decimal(18,2), last string", rows
        )
    )
    assert collect_multiset(table.read()) == collect_multiset(rows)
    assert all(
        path.suffix == f".{format}" for path in list_data_files(table.folders()[0])
    )


def test_text_lines_are_numbered_in_order_across_files_and_splits(spark, tmp_path):
    lines = [f"line {index}" if index % 7 else "" for index in range(3_000)]
    lines_by_file = {
        "a.jsonl": lines[:5],
        "b/c.jsonl": lines[5:2_900],
        "d.jsonl": lines[2_900:],
    }
    folder = write_files(
        tmp_path,
        {
            name: "\n".join(file_lines) + "\n"
            for name, file_lines in lines_by_file.items()
        },
    )
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "900",
        "spark.sql.files.openCostInBytes": "1",
    }
    with default_settings(spark, small_split_conf), Scratch(spark) as scratch:
        numbered_df = read_lines(spark, folder, scratch).select("line_id", "line_text")
        assert sorted(collect_tuples(numbered_df)) == list(enumerate(lines, 1))
        parquet_files = [
            path for path in numbered_df.inputFiles() if path.endswith(".parquet")
        ]
        assert "line_text" not in spark.read.parquet(*parquet_files).columns


def test_scan_lines_detects_format_and_rejects_mixed_formats_or_hidden_data_files(
    spark, tmp_path
):
    table_dir = Path(
        write_rows(tmp_path / "table", "event_lines", [(7, "a", at(), "{}")])
    )
    log_dir = write_files(
        tmp_path / "log", {"000000_0": next(table_dir.iterdir()).read_bytes()}
    )
    assert collect_tuples(
        scan_lines(spark, log_dir).select("line_id", "line_text")
    ) == [(7, "{}")]
    write_files(tmp_path / "log", {"later/000001_0": "{}"})
    with pytest.raises(ValueError, match="mixes Parquet and text"):
        scan_lines(spark, log_dir)

    raw_dir = write_files(tmp_path / "raw", {"events": "{}", "_SUCCESS": ""})
    assert scan_lines(spark, raw_dir).count() == 1
    write_files(tmp_path / "raw", {"day/_more.jsonl": "{}"})
    with pytest.raises(ValueError, match="day/_more.jsonl"):
        scan_lines(spark, raw_dir)


def test_csv_files_with_different_layouts_are_unioned_by_name(spark, tmp_path):
    files = {
        "plain.csv": "country,total_amount\nAR,1200\n",
        "swapped [1]+%.csv": "\ufefftotal_amount,country\r\n850.5,UY\r\n",
        "semicolons.csv": "country;total_amount\nCL;7\n",
        "deep/quoted.csv": '"a,b,c";country;day\n1;PE;2025-03-03\n',
        "breaks.csv": 'country,total_amount\n"A\nR",\n',
        "empty.csv": "",
    }
    df = read_inferred_csv(spark, write_files(tmp_path, files))
    assert collect_multiset(
        df.select("country", "total_amount", "`a,b,c`", "day")
    ) == collect_multiset(
        [
            ("AR", 1200.0, None, None),
            ("UY", 850.5, None, None),
            ("CL", 7.0, None, None),
            ("PE", None, 1, at().date()),
            ("A\nR", None, None, None),
        ]
    )


def test_csv_delimiter_and_schema_are_inferred(spark, tmp_path):
    folder = write_files(
        tmp_path, {"sales.csv": 'country;total_amount\n"A;R";1200.5\nUY;850\n'}
    )
    df = read_inferred_csv(spark, f"{folder}/sales.csv")
    assert df.dtypes == [("country", "string"), ("total_amount", "double")]
    assert collect_tuples(df) == [("A;R", 1200.5), ("UY", 850.0)]


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    retained_df = Scratch(spark).keep(spark.range(2))
    initial_paths = set(checkpoint_dir.iterdir())
    with Scratch(spark) as scratch:
        scratch.keep(spark.range(2))
        assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
    assert set(checkpoint_dir.iterdir()) == initial_paths
    assert retained_df.count() == 2


def test_cluster_requires_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)


def test_kafka_messages_map_to_topic_records_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records_df = kafka.from_kafka_messages(
        create_df(spark, schema, [(b"7", b"{}", "web", 2, 40, at())])
    )
    expected_df = create_df(spark, "topic_records", [("web", 2, 40, b"7", b"{}", at())])
    assert (records_df.dtypes, collect_tuples(records_df)) == (
        expected_df.dtypes,
        collect_tuples(expected_df),
    )

    options = kafka.connection_options("kafka://a:9092,b:9092/web,app")
    assert (options["kafka.bootstrap.servers"], options["subscribe"]) == (
        "a:9092,b:9092",
        "web,app",
    )


def test_kafka_url_sets_starting_offsets_or_timestamp():
    assert kafka.connection_options("kafka://a/web")["startingOffsets"] == "earliest"
    offsets = '{"web": {"0": 120}}'
    assert (
        kafka.connection_options(f"kafka://a/web?start={offsets}")["startingOffsets"]
        == offsets
    )
    options = kafka.connection_options("kafka://a/web?start=1970-01-01T00:00:02")
    assert (options["subscribe"], options["startingTimestamp"]) == ("web", "2000")


def test_kafka_messages_are_ordered_by_offset_within_each_partition(spark):
    offsets = random.Random(1).sample(range(60), 60)
    records = [("web", offset % 3, offset, None, bytes([offset])) for offset in offsets]
    messages = collect_tuples(
        kafka.to_kafka_messages(create_df(spark, "topic_records", records))
    )
    for partition in range(3):
        actual_offsets = [
            value[0]
            for _, partition_id, _, value in messages
            if partition_id == partition
        ]
        assert actual_offsets == list(range(partition, 60, 3))


def test_jdbc_read_is_range_partitioned_on_first_integer_column(spark):
    table_df = create_df(
        spark, "country string, user_id bigint", [("AR", 5), ("UY", 900)]
    )
    bounds_df = create_df(spark, "low bigint, high bigint", [(5, 900)])
    with patch.object(
        DataFrameReader, "jdbc", side_effect=[table_df, bounds_df, table_df]
    ) as mock_jdbc:
        assert (
            read_dataset(spark, "jdbc:example://host/shop#events.signups") is table_df
        )
    expected = (
        "jdbc:example://host/shop",
        "events.signups",
        "user_id",
        5,
        900,
        jdbc.DEFAULT_CONNECTIONS,
    )
    assert mock_jdbc.call_args.args == expected
    with pytest.raises(ValueError, match="jdbc:<url>#<table>"):
        read_dataset(spark, "jdbc:example://host/shop")
