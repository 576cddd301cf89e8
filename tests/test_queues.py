"""Tests for queue send, consume, retry and redrive, with small batches and simulated crashes."""

import pytest
from pyspark.sql import functions as F

from eventmere import periods
from eventmere.sources.locations import (
    dataset_path,
    load,
    read_dataset,
    create_working_copy,
)
from eventmere.sources.table import Table
from eventmere.streaming.queues.consume import consume_queue
from eventmere.streaming.queues.recovery import recover_queue
from eventmere.streaming.queues.routing import queue_attribute_routing, route_queue
from eventmere.streaming.queues.send import send_log
from eventmere.streaming.queues.upkeep import (
    expire_dead_letters,
    purge_queue,
    redrive_dead_letters,
)
from eventmere.streaming.queues.worker import (
    check_body,
    queue_dead_letter_job,
    make_failure_replay_handler,
    work_queue,
)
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

# Synthetic test data: message body -> (type attribute, send receipt, display line).
MESSAGE_CASES = {
    '{"event":"signup","user_id":0,"country":"","ts":"t"}': (
        "signup",
        "Enviado [signup  ] user_id=0 country=",
        "signup   | user_id=0, ts=t",
    ),
    '{"event":"password_reset","user_id":"7","country":"AR","ts":""}': (
        "password_reset",
        "Enviado [password_reset] user_id=- country=AR",
        "password_reset | user_id=-, country=AR",
    ),
    '{"event":"🔑","country":5}': (
        "🔑",
        "Enviado [🔑       ] user_id=-",
        "🔑        | user_id=-",
    ),
    '{"event":""}': ("", "Enviado [        ] user_id=-", "         | user_id=-"),
    '{"event":null}': (
        "unknown",
        "Enviado [?       ] user_id=-",
        "?        | user_id=-",
    ),
}


@pytest.fixture
def log(tmp_path) -> str:
    return write_files(
        tmp_path / "log", {"events.jsonl": "\n".join([*MESSAGE_CASES, " ", "noise"])}
    )


def test_send_creates_queue_then_appends_with_unique_ids(spark, log, tmp_path):
    queue = str(tmp_path / "queue")
    first = send_log(spark, log, queue)
    second = send_log(spark, log, queue)
    assert first.report == {"created": True, "sent": 5, "quarantined": 1, "blank": 1}
    assert not second.report["created"]
    assert sorted(collect_tuples(second.rows.drop("message_id"))) == [
        (line_id, body, *expected[:2])
        for line_id, (body, expected) in enumerate(MESSAGE_CASES.items(), 1)
    ]
    messages_df = read_dataset(spark, queue, "queue_messages")
    assert messages_df.dropna().select("message_id").distinct().count() == 10


def test_each_message_is_processed_and_numbered_exactly_once_across_crashes(
    spark, tmp_path
):
    bodies = [*MESSAGE_CASES, "noise"]
    messages = [(f"m{n}", bodies[n % 6], None, at(days=n % 4)) for n in range(90)]
    for batch in (messages[:50] * 2, messages[30:70], messages[::-1]):
        queue = write_rows(tmp_path / "queue", "queue_messages", batch)
    target = str(tmp_path / "done")
    rows = collect_tuples(
        run_with_simulated_crashes(
            lambda: consume_queue(spark, queue, target, batch_bytes=1)
        ).rows
    )

    assert sorted(row[1] for row in rows) == list(range(1, 76))
    assert {row[0]: row[-1] for row in rows} == {
        message_id: MESSAGE_CASES[body][2]
        for message_id, body, *_ in messages
        if body in MESSAGE_CASES
    }
    assert collect_multiset(
        Table(spark, target).read_quarantine().select("body")
    ) == collect_multiset([("noise",)] * 15)
    assert consume_queue(spark, queue, target).report == {
        "processed": 0,
        "unreadable": 0,
    }
    with pytest.raises(FileNotFoundError):
        consume_queue(spark, str(tmp_path / "missing"), target)


def test_worker_writes_each_message_to_exactly_one_table_across_crashes(
    spark, odd_dir, tmp_path
):
    paths = (
        dataset_path(odd_dir, "queue_messages"),
        str(tmp_path / "done"),
        str(tmp_path / "dead"),
    )
    handler = make_failure_replay_handler(load(spark, odd_dir, "queue_receives"))
    result = run_with_simulated_crashes(
        lambda: work_queue(spark, *paths, handler, batch_bytes=1)
    )
    assert_matches_sql(result.rows, queue_dead_letter_job, odd_dir)


def test_handler_that_drops_rows_fails_without_message_loss(spark, log, tmp_path):
    def drop_signups(received):
        return check_body(received.where(~F.col("body").contains("signup")))

    queue, done, dlq = (str(tmp_path / name) for name in ("queue", "done", "dead"))
    send_log(spark, log, queue)
    with pytest.raises(Exception, match="one row for each message"):
        work_queue(spark, queue, done, dlq, drop_signups)
    assert work_queue(spark, queue, done, dlq).report == {"done": 5, "dead": 0}
    purge_queue(spark, queue, done)
    assert work_queue(spark, queue, done, dlq).report == {"done": 0, "dead": 0}


def test_routing_creates_no_duplicates_across_crashes(spark, odd_dir, tmp_path):
    queue = dataset_path(odd_dir, "queue_messages")
    result = run_with_simulated_crashes(
        lambda: route_queue(spark, queue, str(tmp_path), batch_bytes=1)
    )
    assert_matches_sql(result.rows, queue_attribute_routing, odd_dir)
    logins_df = read_dataset(spark, f"{tmp_path}/login", "queue_messages")
    assert logins_df.exceptAll(load(spark, odd_dir, "queue_messages")).count() == 0


def test_dead_letter_succeeds_after_purge_and_redrive(spark, log, tmp_path):
    def fail_signups(received):
        return received.withColumn(
            "error", F.when(F.col("body").contains("signup"), "Outage")
        )

    queue, done, dlq = (str(tmp_path / name) for name in ("queue", "done", "dead"))
    send_log(spark, log, queue)
    assert work_queue(spark, queue, done, dlq, fail_signups, 2).report == {
        "done": 4,
        "dead": 1,
    }
    dead_letters_df = read_dataset(spark, dlq).select("receive_count", "error_text")
    assert collect_tuples(dead_letters_df) == [(2, "Outage")]
    assert purge_queue(spark, queue, done, dlq).report == {"waiting": 0}

    assert redrive_dead_letters(spark, dlq, queue, as_of=at()).report["requeued"] == 1
    retry_result = work_queue(spark, queue, done, dlq)
    assert retry_result.report == {"done": 1, "dead": 0}
    assert collect_multiset(
        retry_result.rows.select("status", "receive_count")
    ) == collect_multiset([("done", 1)] * 5)


def fail_all(received):
    return received.withColumn("error", F.lit("Outage"))


@pytest.mark.parametrize("stop_in_redrive", [False, True])
def test_redrive_does_not_require_purge(spark, log, tmp_path, stop_in_redrive):
    queue, done, dlq = (str(tmp_path / name) for name in ("queue", "done", "dead"))
    send_log(spark, log, queue)
    assert work_queue(spark, queue, done, dlq, fail_all, 1).report == {
        "done": 0,
        "dead": 5,
    }
    if stop_in_redrive:
        with pytest.raises(Stopped), stopping(lambda table, _: table.location == dlq):
            redrive_dead_letters(spark, dlq, queue, as_of=at())
        assert work_queue(spark, queue, done, dlq).report == {"done": 0, "dead": 0}
    assert redrive_dead_letters(spark, dlq, queue, as_of=at()).report["requeued"] == 5
    assert work_queue(spark, queue, done, dlq).report == {"done": 5, "dead": 0}
    assert read_dataset(spark, dlq).count() == 0


def test_expired_dead_letters_are_never_redelivered(spark, log, tmp_path):
    queue, done, dlq = (str(tmp_path / name) for name in ("queue", "done", "dead"))
    send_log(spark, log, queue)
    work_queue(spark, queue, done, dlq, fail_all, 1)
    assert expire_dead_letters(spark, dlq, "9000-01-01").report == {
        "kept": 0,
        "expired": 5,
    }
    Table(spark, queue).compact()
    assert work_queue(spark, queue, done, dlq).report == {"done": 0, "dead": 0}
    assert purge_queue(spark, queue, done, dlq).report == {"waiting": 0}
    assert work_queue(spark, queue, done, dlq).report == {"done": 0, "dead": 0}


def test_recovery_assigns_each_message_one_outcome_across_crashes(spark, tmp_path):
    def fail_selected_messages(received):
        error = F.when(F.col("message_id").startswith("unlucky"), "Outage")
        return check_body(received).withColumn("error", F.coalesce("error", error))

    older_ts, newer_ts = at(), at(seconds=1)
    queue, done, dlq = (str(tmp_path / name) for name in ("queue", "done", "dead"))
    messages = [("fine", "{}", None, older_ts)] * 2 + [
        ("unlucky", "{}", None, newer_ts),
        ("unlucky and old", "{}", None, older_ts),
        ("broken", "{", None, newer_ts),
    ]
    Table(spark, queue).append(create_df(spark, "queue_messages", messages))
    Table(spark, dlq).append(
        create_df(spark, "dead_letters", [("foreign", "{}", None, newer_ts, 9)])
    )
    result = run_with_simulated_crashes(
        lambda: recover_queue(
            spark, queue, done, dlq, at(days=1), fail_selected_messages, max_receives=2
        )
    )
    assert sorted(collect_tuples(result.rows)) == [
        ("broken", "parked", 2),
        ("fine", "done", 1),
        ("foreign", "recovered", 1),
        ("unlucky", "recovered", 3),
        ("unlucky and old", "expired", 2),
    ]
    assert result.report == {"done": 1, "expired": 1, "recovered": 2, "parked": 1}
    assert [read_dataset(spark, path).count() for path in (queue, done, dlq)] == [
        0,
        3,
        1,
    ]


def test_interrupted_redrive_resumes_without_loss_or_duplicates(spark, odd_dir):
    def copy_tables():
        return [
            create_working_copy(spark, odd_dir, name)
            for name in ("dead_letters", "queue_messages")
        ]

    def collect_message_ids(paths):
        return [
            collect_multiset(read_dataset(spark, path).select("message_id"))
            for path in paths
        ]

    baseline_paths = copy_tables()
    crashed_paths = copy_tables()
    assert (
        redrive_dead_letters(
            spark, *baseline_paths, as_of=periods.LAST_TWO_WEEKS
        ).report["requeued"]
        > 0
    )
    with pytest.raises(Stopped), stopping(
        lambda table, _: table.location == crashed_paths[0]
    ):
        redrive_dead_letters(spark, *crashed_paths, as_of=periods.LAST_TWO_WEEKS)
    rerun = redrive_dead_letters(spark, *crashed_paths, as_of=periods.LAST_TWO_WEEKS)
    assert rerun.report["requeued"] == 0
    assert collect_message_ids(crashed_paths) == collect_message_ids(baseline_paths)


def test_dead_letter_expiration_is_idempotent(spark, odd_dir):
    dlq = create_working_copy(spark, odd_dir, "dead_letters")
    first_report = expire_dead_letters(spark, dlq, periods.END).report
    assert all(first_report.values())
    assert expire_dead_letters(spark, dlq, periods.END).report == {
        **first_report,
        "expired": 0,
    }
