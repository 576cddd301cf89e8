"""Tests for landing, extracting and scanning raw files. Emails and malformed lines are synthetic."""

import csv
import io
import json
import random
from decimal import Decimal

import pytest

from eventmere.plans.ingest.csv_folder import scan_csv_folder
from eventmere.plans.ingest.discovery import discover_fields, infer_table
from eventmere.plans.ingest.extract import BadLineError, extract_events
from eventmere.plans.ingest.landing import land_events
from eventmere.plans.ingest.signup_arrays import scan_signup_arrays
from eventmere.plans.ingest.validation import validate_log
from eventmere.sources.table import Table
from tests.support import (
    Stopped,
    at,
    collect_multiset,
    list_data_files,
    create_df,
    stopping,
    collect_tuples,
    write_files,
    write_rows,
)


def create_event_lines_df(spark, *texts):
    return create_df(
        spark,
        "event_lines",
        [(n, "log", at(days=n), text) for n, text in enumerate(texts)],
    )


def test_landing_is_idempotent_and_recovers_from_crash(spark, tmp_path):
    event = {
        "seq": 1,
        "event": "purchase",
        "user_id": 0,
        "amount": Decimal("8.50"),
        "ts": at(),
    }
    source = write_rows(tmp_path / "feed", "event_log", [event])
    raw_path = str(tmp_path / "new" / "raw")
    with pytest.raises(Stopped), stopping(lambda *_: True):
        land_events(spark, source, raw_path)

    assert land_events(spark, source, raw_path).report == {
        "already_landed": False,
        "written": 1,
    }
    rerun = land_events(spark, str(tmp_path / "missing"), raw_path)
    assert rerun.report == {"already_landed": True, "written": 0}
    (folder,) = Table(spark, f"{raw_path}/events").folders()
    assert "".join(path.read_text() for path in list_data_files(folder)) == (
        '{"event":"purchase","user_id":0,"amount":8.50,"ts":"2025-03-03T00:00:00.000000Z"}\n'
    )


def test_extraction_preserves_signup_content_and_order(spark, tmp_path):
    events = [
        {"event": "login" if i % 3 else "signup", "user_id": i, "extra": {"é": [i]}}
        for i in range(900)
    ]
    text = "\r\n".join([*map(json.dumps, events), " ", '{"event":"signup"'])
    source = write_files(tmp_path / "log", {"events.jsonl": text})
    target = str(tmp_path / "out")
    report = extract_events(spark, source, target, file_bytes=4_000).report

    arrays = [
        json.loads(path.read_bytes()) for path in list_data_files(report["folder"])
    ]
    assert len(arrays) > 2
    assert sum(arrays, []) == events[::3]
    counts = [
        report[name]
        for name in ("lines", "blank", "quarantined", "events", "extracted")
    ]
    assert counts == [902, 1, 1, 900, 300]
    quarantine_df = (
        Table(spark, f"{target}/events")
        .read_quarantine()
        .select("line_id", "line_text")
    )
    assert collect_tuples(quarantine_df) == [(902, '{"event":"signup"')]

    no_match_report = extract_events(spark, source, target, event="logout").report
    assert [
        path.read_text() for path in list_data_files(no_match_report["folder"])
    ] == ["[]\n"]


def test_extraction_fails_before_writing_on_strict_violation_or_missing_source(
    spark, tmp_path
):
    source = write_files(tmp_path / "log", {"events.jsonl": "{}\n\nnoise\n"})
    with pytest.raises(BadLineError, match="Line 3"):
        extract_events(spark, source, str(tmp_path / "out"), strict=True)
    with pytest.raises(FileNotFoundError):
        extract_events(spark, str(tmp_path / "missing"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_discovery_infers_types_from_literals_and_keeps_last_duplicate_key(spark):
    large_int_literal = "1" + "0" * 45
    lines_df = create_event_lines_df(
        spark,
        f'{{"n":{large_int_literal}}}',
        f'{{"n":{large_int_literal}.0}}',
        '{"n":"1","n":1e0}',
        "{}",
        '{"n":01}',
    )
    assert collect_multiset(discover_fields(lines_df)) == collect_multiset(
        [
            ("n", "integer", 1, 0.25, at(), at()),
            ("n", "number", 2, 0.5, at(days=1), at(days=2)),
        ]
    )


def test_infer_table_creates_typed_column_per_key(spark):
    first_event = {
        "id": 1,
        "x": 1,
        "ok": True,
        "ts": "2025-03-03T00:00:00Z",
        "mixed": 1,
        "a.b": {"c": [1]},
    }
    second_event = {
        "id": 2,
        "x": 2.5,
        "ts": None,
        "mixed": "two",
        "ID": "upper",
        "": None,
    }
    lines_df = create_event_lines_df(
        spark, json.dumps(first_event), "noise", json.dumps(second_event)
    )
    null_row = dict.fromkeys(["id", "x", "ok", "ts", "mixed", "a.b", "ID_2", "_2"])
    assert infer_table(lines_df).toArrow().to_pylist() == [
        {
            **null_row,
            "id": 1,
            "x": 1.0,
            "ok": True,
            "ts": at(),
            "mixed": "1",
            "a.b": '{"c":[1]}',
        },
        {**null_row, "id": 2, "x": 2.5, "mixed": "two", "ID_2": "upper"},
    ]


def test_infer_table_keeps_all_columns_of_wide_schema(spark):
    wide_event = {f"key{i}": i for i in range(2_000)}
    inferred_df = infer_table(
        create_event_lines_df(spark, json.dumps(wide_event), '{"event":"login"}')
    )
    assert set(inferred_df.columns) == {"event", *wide_event}
    assert collect_multiset(inferred_df.select("event", "key1999")) == collect_multiset(
        [(None, 1999), ("login", None)]
    )


def test_log_file_validation_counts_oversized_lines_separately(spark, tmp_path):
    oversized_lines = [
        '{"n":' + "1" * 1_200 + "}",
        '{"n":' + "[" * 1_100 + "]" * 1_100 + "}",
        '{"' + "k" * 60_000 + '":1}',
        '{"note":"' + "x" * 21_000_000 + '"}',
    ]
    malformed_line = '{"note":"' + "x" * 60_000 + '",}'
    logs = {
        "a.jsonl": f'{{"event":"signup"}}\n\n{malformed_line}\n{{}}',
        "b.jsonl": "\n".join(oversized_lines),
    }
    result = validate_log(spark, write_files(tmp_path, logs))
    assert result.report == {"line_count": 8, "bad_lines": 5, "oversized_lines": 4}
    counts_df = result.rows.select(
        "event_count", "blank_lines", "oversized_lines", "first_bad_line"
    )
    assert collect_multiset(counts_df) == collect_multiset([(2, 1, 0, 3), (0, 0, 4, 1)])


def test_csv_scan_round_trips_across_dialects(spark, tmp_path):
    rng, files, expected = random.Random(5), {}, []
    texts = [
        "",
        "NA",
        " AR ",
        'Isla "Ñ", Sur',
        "two\nlines",
        "a\r\n\r\nb",
        ";|\t",
        "\\",
    ]
    amounts = {
        "": None,
        "12": 12.0,
        "-0.50": -0.5,
        "1e3": False,
        "n/a": False,
        "5.": False,
    }
    for file_no in range(40):
        path = f"deep/_sales {file_no}.csv"
        buffer = io.StringIO(newline="")
        fieldnames = rng.sample(["country", "total_amount", "a;b,\nc"], 3)
        writer = csv.DictWriter(
            buffer,
            fieldnames,
            delimiter=rng.choice(",;\t|"),
            lineterminator=rng.choice(["\n", "\r\n", "\r\n\n"]),
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        )
        writer.writeheader()
        for record_no in range(1, rng.randrange(12)):
            country = rng.choice(texts)
            amount = rng.choice(list(amounts))
            writer.writerow(
                {
                    "country": country,
                    "total_amount": amount,
                    "a;b,\nc": rng.choice(texts),
                }
            )
            if amounts[amount] is not False:
                expected.append((path, record_no, country or None, amounts[amount]))
        files[path] = rng.choice(["", "\ufeff"]) + buffer.getvalue()
    source = write_files(tmp_path / "in", files)
    assert collect_multiset(
        scan_csv_folder(spark, source, str(tmp_path / "out")).rows
    ) == collect_multiset(expected)


def test_csv_scan_quarantines_invalid_files_and_records_with_reasons(spark, tmp_path):
    files = {
        "empty.csv": "",
        "latin.csv": b"country,total_amount\n\xd1,1\n",
        "visits.csv": "country,visits\nAR,1\n",
        "upper.CSV": "country,total_amount\nAR,1\n",
        "mixed.csv": 'country,total_amount\nAR\n5" disk,2\n"A"R,3\nUY,x\nCL,5\n"cut,6\nPE,7',
    }
    target = str(tmp_path / "out")
    result = scan_csv_folder(spark, write_files(tmp_path / "in", files), target)
    assert collect_multiset(result.rows) == collect_multiset(
        [("mixed.csv", 2, '5" disk', 2.0), ("mixed.csv", 5, "CL", 5.0)]
    )
    assert result.report == {"records": 2, "skipped_files": 3, "rejected_records": 4}
    assert collect_multiset(
        Table(spark, target).read_quarantine().drop("record")
    ) == collect_multiset(
        [
            ("empty.csv", None, "empty_file"),
            ("latin.csv", None, "not_utf8"),
            ("visits.csv", None, "no_sales_header"),
            ("mixed.csv", 1, "wrong_field_count"),
            ("mixed.csv", 3, "broken_quoting"),
            ("mixed.csv", 4, "amount_not_decimal"),
            ("mixed.csv", 6, "broken_quoting"),
        ]
    )


def test_signup_scan_reads_only_objects_from_valid_json_arrays(spark, tmp_path):
    signup = {
        "event": "signup",
        "user_id": 1,
        "email": "a@shop.test",
        "ts": "2025-03-02T21:00:00-03:00",
    }
    elements = [
        None,
        signup,
        [signup],
        {"user_id": "1", "country": "", "ts": "today"},
        5,
    ]
    files = {
        "good.json": json.dumps(elements, indent=2),
        "none.json": "[]",
        "empty.json": "",
        "cut.json": json.dumps([signup])[:-1],
        "two.json": json.dumps([signup]) * 2,
        "object.json": json.dumps(signup),
        "comma.json": "[{},]",
        "joined.json": "[{}],[{}]",
        "quotes.json": "[{'event':'signup'}]",
        "nan.json": '[{"amount":NaN}]',
        "escape.json": '[{"event":"a\\q,"x":1}]',
        "null.json": "null",
        "latin.json": b'[{"country":"\xd1"}]',
        "repeated.json": '[{"event":"login","event":"signup"}]',
    }
    result = scan_signup_arrays(
        spark, write_files(tmp_path / "in", files), str(tmp_path / "out")
    )
    assert collect_multiset(result.rows) == collect_multiset(
        [
            ("good.json", 2, "signup", 1, None, "a@shop.test", at()),
            ("good.json", 4, None, None, "", None, None),
            ("repeated.json", 1, "signup", None, None, None, None),
        ]
    )
    assert result.report == {"objects": 3, "unreadable_files": 11, "other_elements": 3}
