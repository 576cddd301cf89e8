"""Test that event feed streams match batch results regardless of batching, ordering and crashes.

All events, including the deliberately malformed lines, are synthetic.
"""

import random

import pytest

from eventmere.sources.locations import dataset_path
from eventmere.sources.table import Table
from eventmere.streaming.feed.aggregates import (
    stream_hourly_counts,
    stream_user_profiles,
    track_hourly_counts,
    track_user_profiles,
)
from eventmere.streaming.feed.dedupe import dedupe_events
from eventmere.streaming.feed.ingest import ingest_log, stream_raw_ingest
from eventmere.streaming.feed.new_user_purchases import (
    match_new_user_purchases,
    stream_new_user_purchases,
)
from eventmere.streaming.feed.sessions import stream_activity_sessions, track_sessions
from tests.odd_rows import build_edge_case_datasets
from tests.support import (
    assert_matches_sql,
    at,
    collect_multiset,
    create_df,
    run_with_simulated_crashes,
    collect_tuples,
    write_files,
    write_rows,
)


@pytest.mark.parametrize(
    ("job", "query"),
    [
        (track_hourly_counts, stream_hourly_counts),
        (track_user_profiles, stream_user_profiles),
        (track_sessions, stream_activity_sessions),
        (match_new_user_purchases, stream_new_user_purchases),
    ],
)
def test_out_of_order_batches_match_sql_across_restarts(
    spark, odd_dir, tmp_path, job, query
):
    source = dataset_path(odd_dir, "event_log")
    result = run_with_simulated_crashes(
        lambda: job(spark, source, str(tmp_path), batch_bytes=1)
    )
    assert_matches_sql(result.rows, query, odd_dir)


def test_dedupe_keeps_one_row_per_event_with_matching_seq(spark, odd_dir, tmp_path):
    source = dataset_path(odd_dir, "event_log")
    deduplicated_df = run_with_simulated_crashes(
        lambda: dedupe_events(spark, source, str(tmp_path), batch_bytes=1)
    ).rows
    events_by_seq = {
        seq: tuple(event) for seq, *event, _ in build_edge_case_datasets()["event_log"]
    }
    assert collect_multiset(deduplicated_df.drop("seq")) == collect_multiset(
        set(events_by_seq.values())
    )
    assert all(
        events_by_seq[seq] == tuple(event)
        for *event, seq in collect_tuples(deduplicated_df)
    )


def test_ingest_stores_each_line_exactly_once_across_restarts(spark, odd_dir, tmp_path):
    source = dataset_path(odd_dir, "event_lines")
    result = run_with_simulated_crashes(
        lambda: ingest_log(spark, source, str(tmp_path), batch_bytes=1)
    )
    assert_matches_sql(result.rows.drop("line_text"), stream_raw_ingest, odd_dir)


def test_ingest_reads_only_new_text_files(spark, tmp_path):
    source = write_files(
        tmp_path / "log", {"b.jsonl": '{"user_id":1}\n\n{"user_id":2}\n'}
    )
    target = str(tmp_path / "events")
    assert ingest_log(spark, source, target).report["stored"] == 2
    write_files(tmp_path / "log", {"a.jsonl": 'noise\n{"user_id":3}'})
    result = ingest_log(spark, source, target)

    assert result.report == {"lines": 2, "blank": 0, "quarantined": 1, "stored": 1}
    assert sorted(collect_tuples(result.rows.select("line_id", "user_id"))) == [
        (1, 1),
        (3, 2),
        (5, 3),
    ]
    ((line_id, file_name, text, _),) = collect_tuples(
        Table(spark, target).read_quarantine()
    )
    assert (line_id, file_name.rpartition("/")[2], text) == (4, "a.jsonl", "noise")


def test_late_events_extend_and_merge_sessions_across_days(spark, tmp_path):
    rng = random.Random(8)
    long_session_events = [(1, 1_800 * step) for step in range(200)]
    sparse_events = [
        (2, 86_400 * rng.randrange(60) + 900 * rng.randint(-3, 3)) for _ in range(200)
    ]
    events = rng.sample(long_session_events + sparse_events, 400)
    for batch_index in range(4):
        rows = [
            {"user_id": user, "ts": at(seconds=seconds)}
            for user, seconds in events[batch_index::4]
        ]
        source = write_rows(tmp_path / "feed", "event_log", rows)

    expected = []
    for user, seconds in sorted(events):
        if expected and expected[-1][0] == user and seconds - expected[-1][2] <= 1_800:
            expected[-1][2:] = seconds, expected[-1][3] + 1
        else:
            expected.append([user, seconds, seconds, 1])
    sessions_df = track_sessions(
        spark, source, str(tmp_path / "sessions"), batch_bytes=1
    ).rows
    assert collect_multiset(sessions_df) == collect_multiset(
        (user, at(seconds=start), at(seconds=end), count, 0)
        for user, start, end, count in expected
    )


def test_rejects_rewritten_source_to_avoid_double_counting(spark, tmp_path):
    source = Table(spark, str(tmp_path / "feed"))
    target = str(tmp_path / "counts")
    for expected_count in (1, 2):
        source.append(
            create_df(spark, "event_log", [{"ts": at(), "received_at": at()}])
        )
        counts_df = track_hourly_counts(spark, source.location, target).rows
        assert collect_tuples(counts_df.select("event_count")) == [(expected_count,)]
    assert list(
        (tmp_path / "counts").rglob("*.changelog")
    ), "the state is not kept in RocksDB"
    source.compact()
    with pytest.raises(ValueError, match="rewritten"):
        track_hourly_counts(spark, source.location, target)
