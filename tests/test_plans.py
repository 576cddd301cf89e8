"""Check that report query plans prune columns, push down filters and use only equi-joins."""

import re

import pytest

from eventmere import registry

QUERIES = registry.queries()


@pytest.mark.parametrize(
    ("name", "columns", "pushed_filter"),
    [
        (
            "sales_by_country",
            "seq event user_id country amount",
            "EqualTo(event,purchase)",
        ),
        (
            "sales_by_country_asof",
            "seq event user_id country amount ts",
            "EqualTo(event,signup)",
        ),
        (
            "login_sessions",
            "seq event user_id amount ts",
            "In(event, [login,logout,purchase])",
        ),
        (
            "signup_funnel",
            "seq event user_id country ts",
            "In(event, [login,purchase,signup])",
        ),
        ("event_transitions", "seq event user_id ts", "IsNotNull(event)"),
        ("cohort_retention", "event user_id ts", "In(event, [login,purchase,signup])"),
        ("rolling_active_users", "user_id ts", "IsNotNull(ts)"),
        (
            "top_items_per_country",
            "user_id item_id amount country",
            "IsNotNull(item_id)",
        ),
        (
            "approx_queue_latency",
            "message_id sent_at deleted_at",
            "IsNotNull(deleted_at)",
        ),
        ("sales_forecast", "user_id amount ts country", "GreaterThanOrEqual(ts,"),
    ],
)
def test_scans_prune_columns_and_push_down_filters(
    spark, odd_dir, capsys, name, columns, pushed_filter
):
    QUERIES[name](spark, odd_dir).explain("formatted")
    plan = capsys.readouterr().out
    scanned_columns = re.findall(
        r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))
    )
    assert set(scanned_columns) == set(columns.split())
    assert pushed_filter in plan
    assert "Cartesian" not in plan
    assert "NestedLoop" not in plan


def test_count_by_event_parses_only_event_field(spark, odd_dir, capsys):
    QUERIES["count_by_event"](spark, odd_dir).explain("formatted")
    assert set(re.findall(r"\$\[0\]\.(\w+)", capsys.readouterr().out)) == {"event"}
