"""End-to-end CLI tests that process one day of a small shop's events, from log to report.

The shop data and the deliberately malformed sales line are synthetic.
"""

import json
from decimal import Decimal

import pytest

from eventmere import registry
from eventmere.cli import build_parser, main
from tests.support import write_files, write_rows

SIGNUP_COUNTRY_BY_USER = {1: "AR", 2: "UY", 3: "CL"}
SPEND_BY_USER = {1: 1200, 2: 850}
EVENTS = [
    *(
        {"event": "signup", "user_id": user, "country": country}
        for user, country in SIGNUP_COUNTRY_BY_USER.items()
    ),
    *({"event": "login", "user_id": user} for user in SPEND_BY_USER),
    *(
        {"event": "purchase", "user_id": user, "amount": amount}
        for user, amount in SPEND_BY_USER.items()
    ),
    {"event": "logout", "user_id": 1},
]


@pytest.fixture
def log(tmp_path) -> str:
    lines = [json.dumps({**event, "ts": "2025-03-03T10:00:00Z"}) for event in EVENTS]
    return (
        write_files(tmp_path / "raw", {"events.jsonl": "\n".join(lines)})
        + "/events.jsonl"
    )


@pytest.fixture
def run(spark, capsys):
    """Provide a CLI runner that returns the printed rows, without table borders, and the report."""

    def run_command(*args: str, **options: object) -> tuple[list[str], dict]:
        main(
            [
                *args,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ),
            ]
        )
        *table_lines, report = capsys.readouterr().out.splitlines()
        rows = [
            " ".join(line.replace("|", " ").split())
            for line in table_lines
            if line.startswith("|")
        ]
        return rows[1:], json.loads(report)

    return run_command


def test_summarises_log_and_extracts_signups(run, log, tmp_path):
    rows, report = run("summarise-log", source=log)
    assert [rows[0], *sorted(rows[1:3]), rows[3]] == [
        "signup 3 3",
        "login 2 2",
        "purchase 2 2",
        "logout 1 1",
    ]
    assert report == {"lines": 8, "left_out": 0}
    _, report = run(
        "extract-events", "--strict", source=log, target=tmp_path / "signups"
    )
    assert (report["events"], report["extracted"]) == (8, 3)


def test_extract_export_publish_and_query_the_lake(run, log, tmp_path):
    signups_path = write_rows(
        tmp_path / "signups", "signups", SIGNUP_COUNTRY_BY_USER.items()
    )
    sales = [
        (user, user, "item", Decimal(amount)) for user, amount in SPEND_BY_USER.items()
    ]
    purchases_path = write_rows(tmp_path / "purchases", "purchases", sales)
    export_path = tmp_path / "processed" / "sales"
    lake_path = tmp_path / "lake"
    run("extract-events", source=log, target=tmp_path / "processed" / "signups")
    run(
        "export-sales",
        purchases=purchases_path,
        signups=signups_path,
        target=export_path,
    )
    assert run("publish-folder", source=tmp_path, lake=lake_path)[1]["stored"] == 3

    scan_result = run(
        "scan-signup-arrays",
        source=lake_path / "processed",
        target=tmp_path / "scanned",
    )
    assert scan_result[1]["objects"] == 3
    for location in (export_path, lake_path / "processed" / "*.csv"):
        assert run("rank-countries", sales=location)[0] == ["1 AR 1200.0", "2 UY 850.0"]
    joined_rows, _ = run(
        "count-country-events", sales=export_path, source=lake_path / "raw"
    )
    assert sorted(joined_rows) == ["AR 1", "UY 1"]


def test_report_commands_on_local_directories(run, log, tmp_path_factory, tmp_path):
    listing_path = tmp_path_factory.mktemp("listing")
    assert run("list-lake", lake=tmp_path, listing=listing_path)[1]["objects"] == 1
    assert run("summarise-lake", listing=listing_path)[0][0].startswith("raw jsonl 1 0")
    assert (
        run("plan-sync", source=tmp_path, listing=listing_path)[0][0].split()[1]
        == "skip"
    )
    assert run("validate-log", source=log)[1]["line_count"] == 8
    fields = {row.split()[0] for row in run("discover-log", source=log)[0]}
    assert fields == {"event", "user_id", "country", "amount", "ts"}


def test_export_and_ranking_preserve_embedded_newline(run, tmp_path):
    signups_path = write_rows(tmp_path / "signups", "signups", [(1, "A\nR")])
    purchases_path = write_rows(
        tmp_path / "purchases", "purchases", [(1, 1, "item", Decimal(5))]
    )
    run(
        "export-sales",
        purchases=purchases_path,
        signups=signups_path,
        target=tmp_path / "sales",
    )
    assert run("rank-countries", sales=tmp_path / "sales")[0] == [r"1 A\nR 5.0"]


def test_ranking_reports_rejected_lines(run, tmp_path):
    files = {
        "a.csv": "country,total_amount\r\nAR,5\r\nJP\r\n",
        "b.csv": "country,total_amount\nUY,5",
    }
    rows, report = run("rank-countries", sales=write_files(tmp_path, files))
    assert sorted(rows[:2]) == ["1 AR 5.0", "1 UY 5.0"]
    assert rows[-1].startswith("3 JP")
    assert report["rejected_lines"]["wrong_field_count"] == 1


def test_topic_commands_end_to_end(run, log, tmp_path):
    receipts, _ = run(
        "publish-log", source=log, topics=tmp_path / "topics", topic="web", partitions=1
    )
    assert max(receipts).endswith("Publicado: logout user_id=1 (offset=7)")
    paths = {"topics": tmp_path / "topics", "home": tmp_path / "groups"}
    assert run("consume-topics", **paths)[1]["read"] == 0
    lines, report = run("consume-topics", "--from-beginning", **paths)
    assert report["read"] == 8
    assert sorted(lines)[2].endswith(
        "[offset=2] signup user_id=3, country=CL, ts=2025-03-03T10:00:00Z"
    )
    assert len(run("peek-topics", topics=paths["topics"], count=3)[0]) == 3
    run("publish-log", source=log, topics=paths["topics"], topic="web")
    assert run("show-lag", **paths)[0][0].startswith("analytics-group web 0 8 16 8")


def test_queue_commands_end_to_end(run, log, tmp_path):
    paths = {name: tmp_path / name for name in ("queue", "done", "dead_letters")}
    assert run("send-log", source=log, queue=paths["queue"])[1]["sent"] == 8
    handler = "eventmere.streaming.queues.worker:check_body"
    assert run("work-queue", **paths, handler=handler)[1] == {"done": 8, "dead": 0}
    assert run("purge-queue", **paths)[1] == {"waiting": 0}


def test_runs_custom_sql_and_built_in_queries(run, log, odd_dir, tmp_path):
    views = json.dumps({"log": f"jsonl:{log}"})
    assert run("run-sql", query="SELECT sum(amount) FROM log", views=views)[0] == [
        "2050"
    ]
    _, report = run(
        "query", "topic_peek", odd_dir, target=tmp_path / "peek", format="csv"
    )
    assert report["rows"] == 17


def test_missing_input_exits_with_error_message(run, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        run("rank-countries", sales=tmp_path / "missing.csv")
    assert "does not exist" in capsys.readouterr().err


@pytest.mark.parametrize("command", ["query", *sorted(registry.discover_jobs())])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([command.replace("_", "-"), "--help"])
    assert "usage:" in capsys.readouterr().out
