"""Edge-case tests for reports, using small inputs and hand-computed expected results.

All rows, including the malformed payloads, are synthetic.
"""

from decimal import Decimal

import pytest

from eventmere import periods, registry
from eventmere.plans.sales.daily import load_daily_sales
from eventmere.sources.table import Table
from tests.support import (
    at,
    collect_multiset,
    run_with_simulated_crashes,
    collect_tuples,
    write_rows,
)

QUERIES = registry.queries()
MONDAY = at().date()


@pytest.fixture
def report(spark, tmp_path):
    def run_report(query_name, **datasets):
        for dataset, rows in datasets.items():
            write_rows(tmp_path / query_name / f"{dataset}.parquet", dataset, rows)
        return collect_multiset(QUERIES[query_name](spark, str(tmp_path / query_name)))

    return run_report


def log(*events):
    """Build event log rows from (event, user ID, offset in seconds[, country and/or amount])."""
    rows = []
    for seq, (event, user_id, seconds, *extra) in enumerate(events, 1):
        ts = None if seconds is None else at(seconds=seconds)
        row = {
            "seq": seq,
            "event": event,
            "user_id": user_id,
            "ts": ts,
            "received_at": ts or at(),
        }
        for value in extra:
            row |= (
                {"country": value}
                if isinstance(value, str)
                else {"amount": Decimal(value)}
            )
        rows.append(row)
    return rows


def day(offset):
    return at(days=offset).date()


def test_purchase_country_uses_last_logged_signup_or_as_of_join(report):
    events = log(
        ("signup", 1, 20, "AR"),
        ("signup", 1, 20, "UY"),
        ("signup", 1, 10, "CL"),
        ("signup", 1, 15, ""),
        ("purchase", 1, 9, 1),
        ("purchase", 1, 19, 2),
        ("purchase", 1, 20, 4),
        ("purchase", 2, 30, 8, "PE"),
    )
    assert report("purchase_country", event_log=events) == collect_multiset(
        (seq, 1, None, amount, at(seconds=seconds), "CL")
        for seq, amount, seconds in [(5, 1, 9), (6, 2, 19), (7, 4, 20)]
    )
    assert report("sales_by_country_asof", event_log=events) == collect_multiset(
        [(None, 2, 9.0), ("CL", 1, 2.0), ("UY", 1, 4.0)]
    )


def test_country_history_merges_only_consecutive_duplicates(report):
    signups = [(40, "AR"), (10, "PE"), (10, "AR"), (20, "AR"), (30, "UY"), (35, "")]
    events = log(*(("signup", 1, *signup) for signup in signups))
    assert report("user_country_history", event_log=events) == collect_multiset(
        [
            (1, 1, "AR", at(seconds=10), at(seconds=30)),
            (1, 2, "UY", at(seconds=30), at(seconds=40)),
            (1, 3, "AR", at(seconds=40), None),
        ]
    )


def test_rollup_counts_distinct_buyers_across_weeks(report):
    purchases = [
        (1, 1, "a", Decimal(5), at(days=7, microseconds=-1)),
        (2, 1, "a", Decimal(-2), at(days=7)),
        (3, None, "a", None, at()),
    ]
    assert report(
        "sales_rollup", purchases=purchases, signups=[(1, "AR")]
    ) == collect_multiset(
        [
            ("country_week", "AR", MONDAY, 1, 1, 5.0),
            ("country_week", "AR", day(7), 1, 1, -2.0),
            ("country_week", None, MONDAY, 1, 0, None),
            ("country", "AR", None, 2, 1, 3.0),
            ("country", None, None, 1, 0, None),
            ("week", None, MONDAY, 2, 1, 5.0),
            ("week", None, day(7), 1, 1, -2.0),
            ("all", None, None, 3, 1, 3.0),
        ]
    )


def test_top_items_break_ties_by_id_and_are_limited_to_ten(report):
    sales = [(1, item, 1) for item in "kjihgfedcba"] + [
        (2, "k", 1),
        (1, "a", -1),
        (3, "z", 9),
    ]
    purchases = [
        (n, user_id, item, Decimal(amount))
        for n, (user_id, item, amount) in enumerate(sales)
    ]
    signups = [(1, "AR"), (2, "AR"), (3, "")]
    tied_rows = [("AR", rank, item, 1.0, 1) for rank, item in enumerate("bcdefghij", 2)]
    actual = report("top_items_per_country", purchases=purchases, signups=signups)
    assert actual == collect_multiset([("AR", 1, "k", 2.0, 2), *tied_rows])


def test_session_ends_at_next_login_or_logout(report):
    events = log(
        ("purchase", 1, 0, 1),
        ("login", 1, 0),
        ("purchase", 1, 0, 2),
        ("login", 1, 5),
        ("logout", 1, 6),
        ("purchase", 1, 7, 4),
        ("login", 1, 8),
    )
    assert report("login_sessions", event_log=events) == collect_multiset(
        [
            (2, 1, at(), at(seconds=5), "login", 1, 2.0),
            (4, 1, at(seconds=5), at(seconds=6), "logout", 0, 0.0),
            (7, 1, at(seconds=8), None, "open", 0, 0.0),
        ]
    )


def test_funnel_requires_ordered_steps_within_one_week(report):
    week_seconds = 604_800
    step_offsets = {
        1: (0, week_seconds - 1),
        2: (1, week_seconds),
        3: (week_seconds, week_seconds),
        4: (9, 8),
    }
    events = log(
        *(("signup", user_id, 0, "AR") for user_id in step_offsets),
        *(("login", user_id, login) for user_id, (login, _) in step_offsets.items()),
        *(
            ("purchase", user_id, purchase)
            for user_id, (_, purchase) in step_offsets.items()
        ),
        ("signup", 1, 0, "UY"),
    )
    assert report("signup_funnel", event_log=events) == collect_multiset(
        [("AR", 4, 3, 1, 0.25)]
    )


def test_cohorts_use_utc_weeks_and_ignore_pre_signup_activity(report):
    week_seconds = 604_800
    events = log(
        ("signup", 1, week_seconds - 1),
        ("signup", 2, 0),
        ("signup", 2, week_seconds),
        ("login", 1, -1),
        ("login", 1, 0),
        ("purchase", 1, week_seconds),
        ("login", 2, week_seconds),
        ("logout", 2, 2 * week_seconds),
        ("login", 3, 0),
    )
    assert report("cohort_retention", event_log=events) == collect_multiset(
        [(MONDAY, 0, 2, 1, 0.5), (MONDAY, 1, 2, 2, 1.0)]
    )


def test_trailing_windows_count_calendar_days(report):
    visits = [(1, 0), (2, 6), (2, 7), (3, 27), (3, 28)]
    events = log(*((None, user_id, 86_400 * days) for user_id, days in visits))
    assert report("rolling_active_users", event_log=events) == collect_multiset(
        [
            (day(0), 1, 1, 1, 1),
            (day(6), 1, 2, 2, 1),
            (day(7), 1, 1, 2, 0),
            (day(27), 1, 1, 3, 1),
            (day(28), 1, 1, 2, 0),
        ]
    )


def test_transitions_order_events_by_timestamp_then_sequence(report):
    events = log(
        ("b", 1, 3), ("a", 1, 0), ("a", 1, 0.5), (None, 1, 1), ("", 1, 3), ("a", 2, 0)
    )
    assert report("event_transitions", event_log=events) == collect_multiset(
        [("a", "a", 1, 0.5, 0.5), ("a", "b", 1, 0.5, 2.5), ("b", "", 1, 1.0, 0.0)]
    )


def test_anomaly_differs_from_median_by_more_than_factor_of_three(report):
    counts = {24 * days + hour: 1 for days in range(4) for hour in range(3)} | {
        168: 3,
        170: 4,
    }
    events = log(
        *(("login", 1, 3_600 * hour) for hour, n in counts.items() for _ in range(n))
    )
    assert report("traffic_anomalies", event_log=events) == collect_multiset(
        [
            (at(hours=168), 3, 1, "normal"),
            (at(hours=169), 0, 1, "drop"),
            (at(hours=170), 4, 1, "spike"),
        ]
    )


def test_new_user_purchases_are_within_one_hour_after_signup(report):
    purchases = [("purchase", 1, seconds, 5) for seconds in (99, 100, 3_699.5, 3_700)]
    events = log(
        *purchases,
        ("signup", 1, 100, "AR"),
        ("signup", None, 100),
        ("purchase", None, 100),
    )
    assert report("stream_new_user_purchases", event_log=events) == collect_multiset(
        [(5, 2, 1, "AR", 5, 0.0), (5, 3, 1, "AR", 5, 3_599.5)]
    )


def test_event_is_late_if_received_over_one_hour_after_window_end(report):
    events = log(("a", 1, 0, 2), ("a", 1, 3_599), (None, 1, 3_600), ("a", 1, None))
    events[0]["received_at"], events[1]["received_at"] = at(hours=2), at(
        hours=2, microseconds=1
    )
    assert report("stream_hourly_counts", event_log=events) == collect_multiset(
        [(at(), "a", 2, 1, 2.0), (at(hours=1), None, 1, 0, None)]
    )


def test_out_of_order_event_does_not_overwrite_newer_profile_state(report):
    events = log(
        ("signup", 1, 9, "AR"),
        ("logout", 1, 5),
        ("login", 1, 5),
        ("signup", 1, 2, "UY"),
        ("logout", 1, 4),
        ("purchase", 2, 0),
        ("purchase", 2, None, 7),
    )
    assert report("stream_user_profiles", event_log=events) == collect_multiset(
        [
            (1, 5, at(seconds=2), at(seconds=9), "AR", True, 0, 0.0),
            (2, 1, at(), at(), None, False, 1, 0.0),
        ]
    )


def test_daily_load_is_idempotent_resumable_and_overwrites_only_affected_days(
    spark, tmp_path
):
    events = log(
        ("purchase", 1, 0, 5), ("purchase", 2, 86_400, 3), ("purchase", 1, 60, -1)
    )
    events[2]["received_at"] = at(days=9)
    source = write_rows(tmp_path / "log", "event_log", events)
    curated = str(tmp_path / "curated")
    initial_load = run_with_simulated_crashes(
        lambda: load_daily_sales(spark, source, curated, "a", None, at(days=9))
    )
    assert collect_multiset(initial_load.rows) == collect_multiset(
        [(day(0), 1, 1, 5.0, 0), (day(1), 1, 1, 3.0, 0)]
    )

    for already_loaded, days_replaced in ((False, 1), (True, 0)):
        late_load = load_daily_sales(spark, source, curated, "b", at(days=9))
        assert late_load.report == {
            "already_loaded": already_loaded,
            "days_replaced": days_replaced,
        }
        assert collect_multiset(late_load.rows) == collect_multiset(
            [(day(0), 2, 1, 4.0, 1), (day(1), 1, 1, 3.0, 0)]
        )
    table = Table(spark, f"{curated}/daily_sales")
    assert {"batch/a", "batch/b"} <= table.notes.keys()
    assert collect_tuples(table.read(table.parts[-1:]).select("sale_date")) == [
        (day(0),)
    ]


def test_quality_report_counts_overlapping_defects(report):
    events = log(
        ("signup", 1, 0, "ar"),
        ("signup", 1, 0, "ar"),
        ("Login", None, 9),
        (None, 1, None),
    )
    events[2]["received_at"] = at()
    assert report("event_quality_report", event_log=events) == collect_multiset(
        [
            ("signup", True, 2, 0, 0, 2, 2, 0, 1),
            ("Login", False, 1, 1, 0, 0, 0, 1, 0),
            (None, False, 1, 0, 1, 0, 0, 0, 0),
        ]
    )


def test_reconciliation_is_null_safe_and_reports_only_mismatches(report):
    events = log(
        ("purchase", None, 0),
        ("purchase", 1, 0),
        ("purchase", 2, 0, 4),
        ("purchase", 3, 0),
    )
    user_amounts = [
        (None, None),
        (1, Decimal(0)),
        (2, Decimal(2)),
        (2, Decimal(2)),
        (4, None),
    ]
    purchases = [
        (n, user_id, None, amount, at())
        for n, (user_id, amount) in enumerate(user_amounts)
    ]
    assert report(
        "purchase_reconciliation", event_log=events, purchases=purchases
    ) == collect_multiset(
        [
            (1, None, at(), 1, 1, None, 0.0, "amount_differs"),
            (2, None, at(), 1, 2, 4.0, 4.0, "count_differs"),
            (3, None, at(), 1, 0, None, None, "log_only"),
            (4, None, at(), 0, 1, None, None, "table_only"),
        ]
    )


def test_lake_reports(report):
    expired_ts = at("2025-04-14")
    unexpired_ts = at("2025-04-14", seconds=1)
    objects = [
        ("raw/topic/a.JSON", 2**20, "e", expired_ts),
        ("raw/topic/b.json", 0, "e", unexpired_ts),
        ("raw//", 0, "e", at()),
        ("rawer", 10**12, "e", at()),
    ]
    assert report("lake_inventory", lake_objects=objects) == collect_multiset(
        [
            ("raw", "json", 2, 1, 2**20, 2**20, unexpired_ts, 5.24288e-06),
            ("other", "", 1, 0, 10**12, 10**12, at(), 5.0),
        ]
    )
    assert report("lake_prefix_sizes", lake_objects=objects) == collect_multiset(
        [
            ("", 0, 4, 10**12 + 2**20, 2),
            ("raw/", 1, 3, 2**20, 2),
            ("raw//", 2, 1, 0, 1),
            ("raw/topic/", 2, 2, 2**20, 1),
        ]
    )
    assert report("lake_lifecycle_plan", lake_objects=objects) == collect_multiset(
        [
            ("raw/topic/a.JSON", "raw/topic/", "delete", 2**20, periods.END),
            ("raw//", "raw/", "archive", 0, at(days=30)),
        ]
    )


def test_topic_reports(report):
    later = '{"ts":"2025-03-03T00:00:01Z"}'
    earlier = '{"ts":"2025-03-02T21:00:00-03:00"}'
    records = [
        ("web", 0, 5, b"7", later.encode(), at(days=3)),
        ("web", 0, 6, b"7", earlier.encode(), at(days=2)),
        ("web", 0, 9, None, b"\xff", at(days=4)),
        ("web", 1, 5, None, None, at()),
    ]
    history = [("a", 0, 9), ("a", 0, 6), ("b", 0, 4), ("c", 0, 10), ("c", 2, 0)]
    commits = [
        (n, group, "web", *position, at())
        for n, (group, *position) in enumerate(history)
    ]
    assert report(
        "consumer_lag", topic_records=records, group_commits=commits
    ) == collect_multiset(
        [
            ("a", "web", 0, 6, 10, 2, at(days=2), 1, False),
            ("b", "web", 0, 4, 10, 3, at(days=2), 0, True),
            ("c", "web", 0, 10, 10, 0, None, 0, False),
            ("c", "web", 2, 0, None, 0, None, 0, False),
        ]
    )
    assert report("topic_peek", topic_records=records) == collect_multiset(
        [
            ("web", 1, 0, 5, "7", later, 29),
            ("web", 2, 1, 5, None, None, None),
            ("web", 3, 0, 6, "7", earlier, 34),
            ("web", 4, 0, 9, None, None, 1),
        ]
    )
    assert report("topic_partition_health", topic_records=records) == collect_multiset(
        [
            ("web", 0, 3, 2, 1, 1, 64, "7", 2, 1.5),
            ("web", 1, 1, 0, 1, 0, 0, None, 0, 0.5),
        ]
    )
    assert report("topic_key_order_audit", topic_records=records) == collect_multiset(
        [("web", 0, 6, at(), at(seconds=1))]
    )
    lines = [
        (n, "log", at(), text) for n, text in enumerate([later, f" {later}", "{}", "{"])
    ]
    assert report(
        "topic_log_reconciliation", topic_records=records, event_lines=lines
    ) == collect_multiset(
        [
            (None, None, None, "2025-03-03T00:00:01Z", 2, 1, "fewer_copies"),
            (None, None, None, "2025-03-02T21:00:00-03:00", 0, 1, "not_in_log"),
            (None, None, None, None, 1, 0, "unpublished"),
        ]
    )


def test_queue_reports(report):
    histories = {
        "a": "",
        "b": "xx",
        "c": "xxx",
        "d": "xxxo",
        "e": "oo",
        "f": "o",
        "unknown": "o",
    }
    attempts = [
        (message_id, n, outcome)
        for message_id, outcomes in histories.items()
        for n, outcome in enumerate(outcomes)
    ]
    tables = {
        "queue_messages": [(message_id, "{}", None, at()) for message_id in "aabcdef"],
        "queue_receives": [
            (
                receipt,
                message_id,
                "w",
                at(hours=n),
                *([at(hours=n)] if outcome == "o" else [None, "E: x"]),
            )
            for receipt, (message_id, n, outcome) in enumerate(attempts)
        ],
    }
    assert report("queue_delivery_audit", **tables) == collect_multiset(
        [
            ("a", 0, 0, "waiting", None),
            ("b", 2, 0, "retrying", 0.0),
            ("c", 3, 0, "dead", 0.0),
            ("d", 4, 1, "over_limit", 0.0),
            ("e", 2, 2, "processed_twice", 0.0),
            ("f", 1, 1, "done", 0.0),
            ("unknown", 1, 1, "unknown_message", None),
        ]
    )
    assert report("queue_backlog_hourly", **tables) == collect_multiset(
        [(at(), 6, 2, 4), (at(hours=2), 0, 2, 2)]
    )
    assert report("queue_worker_failures", **tables) == collect_multiset(
        [("w", "E", 8, 3, 1, 8 / 13)]
    )
