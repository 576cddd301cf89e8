"""Test JSON and timestamp parsing against Python's parsers. The malformed inputs are synthetic."""

import json
import random
import re
from contextlib import suppress
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventmere.functions import utc
from eventmere.operators.decoding import decode_events
from eventmere.plans.ingest.signup_arrays import parse_array_files
from eventmere.schemas import EVENT_FIELDS
from tests.support import collect_multiset, create_df, collect_tuples

VALID_PAYLOAD = '{"event":"purchase","user_id":10,"amount":-1.255e1,"x":[{"y":null},"\\"é"],"ts":"t"}'
EDGE_CASE_PAYLOADS = [
    *(
        '{"event":"a"}{"event":"b"}',
        '{"event":"a"},{"event":"b"}',
        '{"event":"a"}]',
        "{},1]",
        "{} x",
    ),
    *(
        "{'event':'a'}",
        "{event:1}",
        '{"a":1,}',
        '{"a":[1,]}',
        '{"a":NaN}',
        '{"a":-Infinity}',
    ),
    *(
        '{"a":01}',
        '{"a":+1}',
        '{"a":.5}',
        '{"a":1.}',
        '{"a":"\t"}',
        r'{"a":"\x"}',
        "{}/**/",
    ),
    *(
        "\ufeff{}",
        "\x0c{}",
        "\xa0{}",
        "{}\x00",
        " \t{}\r\n",
        "",
        "null",
        '"{}"',
        "[{}]",
    ),
    *(
        '{"event":"a","event":"b"}',
        '{"event":"a","event":1}',
        '{"country":{"a":1,"a":2},"ts":"t"}',
    ),
    *(
        r'{"\u0065vent":"\ud83d\ude00"}',
        '{"Event":"a"}',
        '{"inner":{"event":"a"}}',
        '{"":1}',
    ),
    *(
        f'{{"user_id":{n}}}'
        for n in (2**63 - 1, 2**63, -(2**63), "-0", "7.0", "7e0", '"7"', "true")
    ),
    *(
        f'{{"note":"1 \\" 2","amount":{number}}}'
        for number in (
            *(
                "1.005",
                "-1.005",
                "1005e-3",
                "1E2",
                "1e400",
                "1e-400",
                "0.004999",
                "true",
                '"1"',
            ),
            *(
                "9999999999999999.994",
                "9999999999999999.995",
                "1234567890123456.78e0",
                10**40,
            ),
            "2.674" + "9" * 50,
        )
    ),
]


def decode_reference(payload: bytes | None) -> tuple:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        event = json.loads(
            (payload or b"").decode(),
            parse_float=Decimal,
            parse_constant=reject_constant,
        )
    except ValueError:
        event = None
    if not isinstance(event, dict):
        return (False, *[None] * len(EVENT_FIELDS))

    def convert_field(field: str, value: object) -> object:
        if field == "user_id":
            return value if type(value) is int and -(2**63) <= value < 2**63 else None
        if field == "amount":
            is_valid = type(value) in (int, Decimal) and abs(value) < Decimal(
                "9999999999999999.995"
            )
            return (
                Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
                if is_valid
                else None
            )
        return value if isinstance(value, str) else None

    return (True, *(convert_field(field, event.get(field)) for field in EVENT_FIELDS))


def assert_decoding_matches_reference(spark, payloads):
    decoded_df = decode_events(
        create_df(spark, "payload binary", [(p,) for p in payloads]), "payload"
    )
    assert collect_tuples(decoded_df) == [
        (payload, *decode_reference(payload)) for payload in payloads
    ]


def test_edge_case_payloads_match_reference(spark):
    invalid_utf8 = [
        None,
        b'{"event":"\xff"}',
        b'{"event":"\xed\xa0\x80"}',
        "{}".encode("utf-16"),
    ]
    assert_decoding_matches_reference(
        spark, [text.encode() for text in EDGE_CASE_PAYLOADS] + invalid_utf8
    )


def generate_corrupted_payloads(valid_payload: str, count: int) -> list[bytes]:
    rng, payloads = random.Random(1), []
    for _ in range(count):
        chars = list(valid_payload)
        for _ in range(rng.randint(1, 2)):
            chars[rng.randrange(len(chars))] = rng.choice(
                [*'{}[]",:\\ 0.-e', "", "},{", '":"']
            )
        payloads.append("".join(chars).encode())
    return payloads


def test_corrupted_events_match_reference(spark):
    assert_decoding_matches_reference(
        spark, generate_corrupted_payloads(VALID_PAYLOAD, 5_000)
    )


def test_corrupted_arrays_match_reference(spark):
    contents = generate_corrupted_payloads(
        f'[{VALID_PAYLOAD},\n 7, {{"event":"a","event":"b"}}]', 3_000
    )
    expected = []
    for index, content in enumerate(contents):
        with suppress(ValueError):
            elements = enumerate(json.loads(content), 1)
            expected += [
                (str(index), n) for n, element in elements if isinstance(element, dict)
            ]

    files = [(str(index), content) for index, content in enumerate(contents)]
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    parsed_df = parse_array_files(
        create_df(spark, "file_path string, file_bytes binary", files)
    )
    assert collect_multiset(
        parsed_df.where("reason IS NULL").select("file_path", "element_no")
    ) == collect_multiset(expected)


scalars = st.none() | st.booleans() | st.integers() | st.floats() | st.text()
values = st.recursive(
    scalars,
    lambda inner: st.lists(inner) | st.dictionaries(st.text(), inner),
    max_leaves=4,
)
events = st.dictionaries(st.sampled_from(EVENT_FIELDS) | st.text(), values)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(st.lists(events, min_size=5, max_size=20), st.booleans())
def test_generated_events_match_reference(spark, batch, ascii_only):
    assert_decoding_matches_reference(
        spark, [json.dumps(e, ensure_ascii=ascii_only).encode() for e in batch]
    )


def test_payload_is_parsed_once_regardless_of_filters(spark):
    payloads_df = spark.range(9).select(F.col("id").cast("string").alias("payload"))
    decoded_df = decode_events(payloads_df, "payload", ["event", "user_id"])
    query_execution = decoded_df.where(
        "is_valid AND event = 'a' AND user_id > 0"
    )._jdf.queryExecution()
    assert query_execution.optimizedPlan().toString().count("parseJson") == 1


def test_parses_only_valid_iso_timestamps(spark):
    dates = [
        "2024-02-29",
        "2025-02-29",
        "2025-04-31",
        "2025-13-01",
        "0000-01-01",
        "1582-10-10",
        "25-1-1",
    ]
    times = [
        "T00:00:00",
        "T23:59:59.999999",
        "T24:00:00",
        "T10:00:60",
        "T10:00:00.1234567",
        " 10:00:00",
    ]
    zones = [
        "Z",
        "z",
        "",
        "+00:00",
        "-03:30",
        "+23:59",
        "+24:00",
        "+01:60",
        "+0100",
        "Z\n",
    ]
    timestamp_strings = [
        date + time + zone for date in dates for time in times for zone in zones
    ] + ["", "Z"]

    def parse_reference(text: str) -> datetime | None:
        pattern = (
            r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)"
        )
        try:
            return datetime.fromisoformat(text) if re.fullmatch(pattern, text) else None
        except ValueError:
            return None

    input_df = create_df(spark, "text string", [(text,) for text in timestamp_strings])
    parsed_df = input_df.select("text", utc.parse_iso_timestamp(F.col("text")))
    assert collect_tuples(parsed_df) == [
        (text, parse_reference(text)) for text in timestamp_strings
    ]
