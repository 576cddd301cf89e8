"""Tests for topic publishing, consumption and retention, including micro-batches and crash recovery.

All events are synthetic, including the deliberately malformed lines.
"""

import json
from itertools import groupby
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from eventmere.sources.locations import dataset_path, load, read_dataset
from eventmere.sources.table import Table
from eventmere.streaming.runner import drain
from eventmere.streaming.topics.archive import archive_topics
from eventmere.streaming.topics.consume import (
    consume_as_groups,
    consume_topics,
    consumer_groups_job,
    open_output_table,
    tail_topics,
    topic_consume_job,
)
from eventmere.streaming.topics.groups import ConsumerGroup, may_be_unread
from eventmere.streaming.topics.publish import publish_log
from eventmere.streaming.topics.retention import trim_topics
from eventmere.streaming.topics.sales import stream_sales_by_country, track_sales
from eventmere.streaming.topics.seek import seek_topics
from eventmere.streaming.topics.store import TopicStore
from tests.support import (
    Stopped,
    assert_matches_sql,
    at,
    collect_multiset,
    create_df,
    run_with_simulated_crashes,
    stopping,
    collect_tuples,
    write_files,
    write_rows,
)


def records(spark, offsets, partition=0, topic="web"):
    rows = [
        (topic, partition, offset, None, b"{}", at(days=offset)) for offset in offsets
    ]
    return create_df(spark, "topic_records", rows).coalesce(1)


def collect_offsets(result):
    return sorted(collect_tuples(result.rows.select("partition_no", "record_offset")))


def history(base_dir, commits):
    """Write (group, topic, partition, offset) commits with increasing sequence numbers."""
    rows = [(seq, *commit, at()) for seq, commit in enumerate(commits)]
    return write_rows(base_dir / "commits", "group_commits", rows)


def test_publish_partitions_by_key_in_order_with_contiguous_offsets(spark, tmp_path):
    events = [{"user_id": i % 30 if i % 3 else 7} for i in range(300)] + [{}] * 20
    source = write_files(
        tmp_path / "log", {"a.jsonl": "\n".join([*map(json.dumps, events), "", "{"])}
    )
    topics_path = str(tmp_path / "topics")
    results = [
        publish_log(spark, source, topics_path, "web", partitions=3) for _ in range(2)
    ]
    assert results[1].report == {"published": 320, "quarantined": 1, "blank": 1}

    published = sorted(
        (partition, offset, run, line_id, key)
        for run, result in enumerate(results)
        for line_id, partition, offset, key, *_ in collect_tuples(result.rows)
    )
    for _, partition_records in groupby(published, key=lambda record: record[0]):
        _, offsets, *source_columns, _ = zip(*partition_records)
        assert offsets == tuple(range(len(offsets)))
        assert list(zip(*source_columns)) == sorted(zip(*source_columns))
    key_partitions = {(key, partition) for partition, *_, key in published if key}
    assert len(key_partitions) == len(dict(key_partitions))
    assert {partition for partition, *_, key in published if key is None} == {0, 1, 2}


def test_offsets_continue_after_all_records_expire(spark, tmp_path):
    source = write_files(tmp_path / "log", {"a.jsonl": "{}\n{}\n"})
    topics_path = str(tmp_path / "topics")
    publish_log(spark, source, topics_path, "web")
    assert trim_topics(spark, topics_path, as_of="9000-01-01").report == {"expired": 2}
    assert trim_topics(spark, topics_path, as_of="9000-01-01").report == {"expired": 0}
    assert collect_offsets(publish_log(spark, source, topics_path, "web")) == [
        (0, 2),
        (0, 3),
    ]
    assert collect_offsets(publish_log(spark, source, topics_path, "app")) == [
        (0, 0),
        (0, 1),
    ]


def test_missing_log_or_topic_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        publish_log(spark, str(tmp_path / "missing"), str(tmp_path / "topics"), "web")
    with pytest.raises(FileNotFoundError):
        consume_topics(spark, str(tmp_path / "topics"), str(tmp_path / "groups"))


def test_micro_batch_consumption_matches_sql_after_crashes(spark, odd_dir, tmp_path):
    topics_path = dataset_path(odd_dir, "topic_records")
    commits_path = dataset_path(odd_dir, "group_commits")
    result = run_with_simulated_crashes(
        lambda: consume_topics(
            spark, topics_path, str(tmp_path), commits=commits_path, batch_bytes=1
        )
    )
    assert_matches_sql(result.rows, topic_consume_job, odd_dir)


def test_new_group_reads_only_records_committed_after_subscribing(spark, tmp_path):
    store = Table(spark, str(tmp_path / "topics"))
    groups_path = str(tmp_path / "groups")
    store.append(records(spark, [0, 1]))
    assert collect_tuples(
        tail_topics(spark, store.location, groups_path, "late").rows
    ) == [("web", 0, 2)]
    store.append(records(spark, [5]))
    store.append(records(spark, [0], partition=1))
    store.stage(records(spark, [6]))

    assert collect_offsets(
        consume_topics(spark, store.location, groups_path, "late")
    ) == [(0, 5), (1, 0)]
    assert (
        consume_topics(spark, store.location, groups_path, "late").report["read"] == 0
    )
    for _ in range(2):
        replay = consume_topics(
            spark, store.location, groups_path, "late", from_beginning=True
        )
        assert collect_offsets(replay) == [(0, 0), (0, 1), (0, 5), (1, 0)]
    positions_df = ConsumerGroup(spark, store.location, groups_path, "late").positions()
    assert collect_multiset(positions_df) == collect_multiset(
        [("web", 0, 6), ("web", 1, 1)]
    )


def test_trim_between_crash_and_restart_causes_no_duplicates(spark, tmp_path):
    store = Table(spark, str(tmp_path / "topics"))
    groups_path = str(tmp_path / "groups")
    store.append(records(spark, [0]))
    tail_topics(spark, store.location, groups_path, "group")
    store.append(records(spark, [1, 2, 3]))
    unchanged_parts = store.append(records(spark, [4, 5])).parts
    crash_after_output = stopping(
        lambda table, phase: table.location.endswith("events") and phase == "after"
    )
    with pytest.raises(Exception, match=Stopped.__name__), crash_after_output:
        consume_topics(spark, store.location, groups_path, "group", batch_bytes=1)

    trim_topics(spark, store.location, as_of=at(days=2), retention_seconds=1)
    assert read_dataset(spark, store.location).count() == 4
    assert set(unchanged_parts) < set(Table(spark, store.location).parts)
    resumed = consume_topics(spark, store.location, groups_path, "group", batch_bytes=1)
    assert collect_offsets(resumed) == [(0, offset) for offset in range(1, 6)]


def test_failing_group_does_not_block_other_groups(spark, odd_dir, tmp_path):
    topics_path = dataset_path(odd_dir, "topic_records")
    commits_path = dataset_path(odd_dir, "group_commits")
    failing_group = ConsumerGroup(spark, topics_path, str(tmp_path), "analytics-group")
    crash_on_output = stopping(
        lambda table, _: table.location == f"{failing_group.folder}/events"
    )
    with pytest.raises(Exception, match=Stopped.__name__), crash_on_output:
        consume_as_groups(spark, topics_path, str(tmp_path), commits_path)

    result = consume_as_groups(spark, topics_path, str(tmp_path), commits_path)
    assert [group for group, count in result.report["read"].items() if count] == [
        failing_group.name
    ]
    assert_matches_sql(result.rows, consumer_groups_job, odd_dir)


def test_commits_are_scanned_once_for_all_groups(spark, tmp_path):
    store = Table(spark, str(tmp_path / "topics"))
    store.append(records(spark, [0, 1, 2]))
    commits_path = history(
        tmp_path, [("a", "web", 0, 0), ("b", "web", 0, 1), ("c", "web", 0, 2)]
    )
    df_class = type(store.read())
    with patch.object(
        df_class, "collect", autospec=True, side_effect=df_class.collect
    ) as mock_collect:
        result = consume_as_groups(
            spark, store.location, f"{tmp_path}/groups", commits_path
        )
    assert result.report["read"] == {"a": 3, "b": 2, "c": 1}
    scanned_files = [
        path
        for call in mock_collect.call_args_list
        for path in call.args[0].inputFiles()
    ]
    assert sum(commits_path in path for path in scanned_files) == 1


def test_group_summaries_use_a_single_write(spark, tmp_path):
    store = Table(spark, str(tmp_path / "topics"))
    store.append(records(spark, [0, 1]))
    commits_path = history(
        tmp_path, [("a", "web", 0, 0), ("b", "web", 0, 1), ("c", "web", 0, 2)]
    )
    original_write = DataFrameWriter.parquet
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=original_write
    ) as mock_write:
        result = consume_as_groups(
            spark, store.location, f"{tmp_path}/groups", commits_path
        )
    assert sorted(collect_tuples(result.rows.select("group_id", "record_count"))) == [
        ("a", 2),
        ("b", 1),
    ]
    assert mock_write.call_count == 1


def test_caught_up_group_starts_no_stream_until_new_records_arrive(spark, tmp_path):
    store = Table(spark, str(tmp_path / "topics"))
    store.append(records(spark, [0, 1]))
    commits_path = history(tmp_path, [("level", "web", 0, 2), ("ahead", "web", 0, 9)])

    def consume_and_count_streams():
        with patch(
            "eventmere.streaming.topics.groups.drain", wraps=drain
        ) as mock_drain:
            result = consume_as_groups(
                spark, store.location, f"{tmp_path}/groups", commits_path
            )
        return result.report["read"], mock_drain.call_count

    assert consume_and_count_streams() == ({"level": 0, "ahead": 0}, 0)
    store.append(records(spark, [2]))
    assert consume_and_count_streams() == ({"level": 1, "ahead": 0}, 1)
    store.append(records(spark, [0], partition=1))
    assert consume_and_count_streams() == ({"level": 1, "ahead": 1}, 2)


def test_group_caught_up_on_root_directory_still_reads_subdirectories(spark, tmp_path):
    topics_path = write_rows(
        tmp_path / "topics", "topic_records", collect_tuples(records(spark, [0]))
    )
    write_rows(
        tmp_path / "topics" / "later",
        "topic_records",
        collect_tuples(records(spark, [1])),
    )
    commits_path = history(tmp_path, [("a", "web", 0, 1)])
    result = consume_as_groups(spark, topics_path, f"{tmp_path}/groups", commits_path)
    assert result.report["read"] == {"a": 1}


def test_groups_handle_offset_rewinds_duplicates_and_undecodable_values(
    spark, tmp_path
):
    values = [b'{"event":"login"}', None, b"", b"\xff", b'{"event":"login"}']
    rows = [
        ("web", p, n, None, v, at(days=n)) for p in (0, 1) for n, v in enumerate(values)
    ]
    offset_commits = [
        ("a", "web", 0, 5),
        ("a", "web", 0, 1),
        ("A", "web", 1, 4),
        ("", "gone", 0, 0),
    ]
    for _ in range(2):
        topics_path = write_rows(tmp_path / "topics", "topic_records", rows)
        commits_path = history(tmp_path, offset_commits)
    result = consume_as_groups(spark, topics_path, f"{tmp_path}/groups", commits_path)
    assert result.report["read"] == {"": 0, "A": 2, "a": 8}
    assert sorted(collect_tuples(result.rows)) == [
        ("A", "web", "login", 2, at(days=4)),
        ("a", "web", "?", 6, at(days=3)),
        ("a", "web", "login", 2, at(days=4)),
    ]


def test_archive_writes_each_record_exactly_once_across_crashes(
    spark, odd_dir, tmp_path
):
    topics_path = dataset_path(odd_dir, "topic_records")
    result = run_with_simulated_crashes(
        lambda: archive_topics(spark, topics_path, str(tmp_path), batch_bytes=1)
    )
    assert collect_multiset(result.rows.drop("append_date")) == collect_multiset(
        load(spark, odd_dir, "topic_records")
    )


def test_live_sales_do_not_double_count_batches(spark, odd_dir, tmp_path):
    input_paths = dataset_path(odd_dir, "topic_records"), dataset_path(
        odd_dir, "signups"
    )
    result = run_with_simulated_crashes(
        lambda: track_sales(spark, *input_paths, str(tmp_path), batch_bytes=1)
    )
    assert_matches_sql(result.rows, stream_sales_by_country, odd_dir)
    quarantined_rows = collect_tuples(
        Table(spark, f"{tmp_path}/live_sales").read_quarantine()
    )
    assert len(quarantined_rows) == len(set(quarantined_rows))
    assert {row[-1] for row in quarantined_rows} == {
        "no_country",
        "not_one_json_object",
    }


def test_append_preserves_partition_count_without_reading_existing_records(
    spark, tmp_path
):
    lines = "".join(f'{{"user_id":{user_id}}}\n' for user_id in range(20))
    source = write_files(tmp_path / "log", {"a.jsonl": lines})
    topics_path = tmp_path / "topics"
    first_df = publish_log(spark, source, str(topics_path), "web", partitions=6).rows
    key_partitions = collect_multiset(first_df.select("record_key", "partition_no"))
    for data_file in topics_path.rglob("*.parquet"):
        data_file.write_bytes(b"made unreadable for the test")
    second_df = publish_log(spark, source, str(topics_path), "web").rows
    assert (
        collect_multiset(second_df.select("record_key", "partition_no"))
        == key_partitions
    )
    assert second_df.where("record_offset = 0").count() == 0
    with pytest.raises(ValueError, match="has 6 partitions"):
        publish_log(spark, source, str(topics_path), "web", partitions=2)


def test_trim_rewrites_only_date_partitions_spanning_the_cutoff(spark, tmp_path):
    rows = [
        ("web", 0, offset, None, b"{}", at(hours=12 * offset)) for offset in range(6)
    ]
    store = TopicStore(spark, f"{tmp_path}/topics")
    records_df = create_df(spark, "topic_records", rows)
    *_, last_day_part = store.add_records(records_df, records_df.columns).parts
    with patch.object(
        TopicStore, "read", autospec=True, side_effect=Table.read
    ) as mock_read:
        result = trim_topics(
            spark, store.location, as_of=at(hours=25), retention_seconds=0
        )
    assert collect_tuples(result.rows) == [("web", 0, 3, 3, 3, 0)]
    assert [part.value for part in mock_read.call_args_list[0].args[1]] == [
        "2025-03-04"
    ]
    unchanged_part, rewritten_part = TopicStore(spark, store.location).parts
    assert (unchanged_part, rewritten_part.value) == (last_day_part, "2025-03-04")
    for expected_offsets in ([(0, 3), (0, 4), (0, 5)], []):
        replay = consume_topics(
            spark, store.location, f"{tmp_path}/groups", from_beginning=True
        )
        assert collect_offsets(replay) == expected_offsets
        trim_topics(spark, store.location, as_of="9000-01-01")


def test_minimum_start_offset_is_pushed_down_to_scan(spark, odd_dir, capsys):
    load(spark, odd_dir, "topic_records").where(
        may_be_unread({("web", 0): 70, ("web", 1): 40})
    ).explain("formatted")
    assert "GreaterThanOrEqual(record_offset,40)" in capsys.readouterr().out


def test_late_and_redelivered_records_are_archived_once(spark, tmp_path):
    store = Table(spark, str(tmp_path / "topics"))
    for offsets in (range(5, 130, 2), range(5), range(130)):
        store.append(records(spark, offsets).withColumn("appended_at", F.lit(at())))
        archived = archive_topics(spark, store.location, str(tmp_path / "raw"))
    assert archived.report == {"archived": 62}
    assert collect_offsets(archived) == [(0, offset) for offset in range(130)]


def test_group_resumes_from_positions_in_first_release_format(spark, tmp_path):
    store = Table(spark, str(tmp_path / "topics"))
    groups_path = str(tmp_path / "groups")
    store.append(records(spark, [0, 1, 2]))
    positions_df = create_df(
        spark, "topic string, partition_no int, next_offset bigint", [("web", 0, 2)]
    )
    Table(
        spark, f"{ConsumerGroup(spark, '', groups_path, 'old').folder}/positions"
    ).append(positions_df)
    assert collect_offsets(
        consume_topics(spark, store.location, groups_path, "old")
    ) == [(0, 2)]


def test_failed_replay_preserves_previous_output(spark, tmp_path):
    store = Table(spark, str(tmp_path / "topics"))
    groups_path = str(tmp_path / "groups")
    store.append(records(spark, [0, 1]))
    group = consume_topics(
        spark, store.location, groups_path, from_beginning=True
    ).report["group"]
    with pytest.raises(FileNotFoundError):
        consume_topics(
            spark, str(tmp_path / "mistyped"), groups_path, from_beginning=True
        )
    assert (
        open_output_table(ConsumerGroup(spark, store.location, groups_path, group))
        .read()
        .count()
        == 2
    )


def test_seek_is_idempotent_and_affects_only_selected_topics(spark, tmp_path):
    store = Table(spark, str(tmp_path / "topics"))
    groups_path = str(tmp_path / "groups")
    store.append(records(spark, [0, 1, 2]).union(records(spark, [0], topic="app")))
    tail_topics(spark, store.location, groups_path, "group")
    store.append(records(spark, [3]).union(records(spark, [1], topic="app")))

    def seek(**position):
        return seek_topics(
            spark, store.location, groups_path, "web", "group", **position
        )

    result = run_with_simulated_crashes(lambda: seek(at=at(days=1)))
    assert sorted(collect_tuples(result.rows)) == [
        ("app", 0, 1, None, 0, 0, 0, 1),
        ("web", 0, 3, 1, 3, 2, 0, 4),
    ]
    assert seek(at=at(days=1)).report["read"] == 0
    assert seek(offsets={"web": {"0": 2}}).report["read"] == 2
    assert (
        consume_topics(spark, store.location, groups_path, "group", topic="w*").report[
            "read"
        ]
        == 0
    )
    assert (
        consume_topics(spark, store.location, groups_path, "group").report["read"] == 1
    )
