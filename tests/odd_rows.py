"""Small datasets sampled from a few values, so that ties, nulls and boundary cases are common.

All data is synthetic, including the emails and the deliberately malformed text.
"""

import hashlib
import json
import random
from datetime import datetime
from decimal import Decimal

from tests.support import at

EVENT_TYPES = [
    *["signup", "login", "purchase", "logout"] * 4,
    "Signup",
    " login",
    "",
    None,
    "🔑 reset",
]
USER_IDS = [*[7] * 6, 0, 1, 2, 3, 4, -5, 2**63 - 1, None]
COUNTRIES = [
    "AR",
    "AR",
    "UY",
    "NA",
    "ar",
    " UY",
    "",
    None,
    "AR\n",
    'Isla "Ñ", Sur',
    "españa",
]
EMAILS = ["a@shop.test", " A@SHOP.TEST ", "ñ@shop.test", "Ñ@shop.test", "", " ", None]
ITEMS = [*(f"i{number}" for number in range(12)), "", " i1", "é", "😀", "\uffee", None]
AMOUNTS = [
    *map(Decimal, ["0.10", "0.20", "850", "-12.50", "0", "9999999999999999.99"]),
    None,
]
TIMESTAMP_STRINGS = [
    "2025-03-03T10:00:00Z",
    "2025-03-03T07:00:00-03:00",
    "2025-03-03T23:59:59.999999Z",
    "2025-03-09T02:30:00.5+05:30",
    "1970-01-01T00:00:00Z",
    "2025-02-30T10:00:00Z",
    "2025-03-03 10:00:00",
    "",
    1741000000,
    None,
]
MALFORMED_PAYLOADS = [
    "",
    " ",
    "\t",
    "null",
    "7",
    '[{"event":"signup"}]',
    '{"event":"sig',
    "{}{}",
    '{"a":1,}',
]
ERRORS = [
    None,
    "",
    "Timeout",
    "Timeout: slow: very",
    ": no class",
    " Timeout: padded\ntrace",
]
PATHS = [
    "raw/a.jsonl",
    "raw/_b c.jsonl",
    "raw/.jsonl",
    "raw/ñ%20#?.jsonl",
    "raw/A.JSONL",
    "raw/topic/x.tar.GZ",
    "raw/topic/",
    "raw//y",
    "raw",
    "processed/s.csv",
    "processed/s.json",
    "processed/s.jsonl",
    "processed/v1.0/old.",
    "curated/z",
    "tmp/t.csv",
    "/lead.csv",
]
SALES_LINES = [
    "country,total_amount",
    "AR,1200.0",
    "UY,850",
    "AR,850.00",
    '"Isla ""Ñ"", Sur",-3',
    "NA,",
    ",5",
    '"",6',
    "",
    "ar",
    "ar,1,2",
    "ar,1e3",
    "ar, 4",
    ' UY,"0"',
]


def build_edge_case_datasets() -> dict[str, list]:
    """Generate deterministic rows for every dataset, keyed by dataset name."""
    rng = random.Random(7)
    choice = rng.choice

    def random_timestamp() -> datetime:
        day = choice(
            ["2025-03-09", "2025-04-07", "2025-04-14", "2025-04-21", "2025-04-27"]
        )
        seconds = choice(
            [-1800, -1e-6, 0, 0, 1800, 1801, 3599, 3600, 7200, 7201, 86_399]
        )
        return at(day, seconds=seconds)

    def random_event_time() -> datetime | None:
        return choice(
            [
                *(random_timestamp() for _ in range(14)),
                None,
                at("1969-12-31T23:30:00.5"),
            ]
        )

    def random_payload() -> str:
        if rng.random() < 0.15:
            return choice(MALFORMED_PAYLOADS)
        fields = {
            "event": choice([*EVENT_TYPES, 5]),
            "user_id": choice([*USER_IDS, "7", 7.0, 2**63, True]),
            "country": choice([*COUNTRIES, ["AR"]]),
            "email": choice(EMAILS),
            "item_id": choice(["i1", " i1", 1]),
            "amount": choice([0.125, -0.125, 850, 1e17, "850", None]),
            "ts": choice(TIMESTAMP_STRINGS),
            "previous": {"event": "signup"},
        }
        sampled_fields = {
            key: value for key, value in fields.items() if rng.random() < 0.85
        }
        return json.dumps(
            choice([*[sampled_fields] * 30, {}]), ensure_ascii=choice([True, False])
        )

    def random_message(index: int) -> tuple:
        attributes = [
            {
                "name": choice(["event_type", "event_type", "trace", None]),
                "string_value": choice(EVENT_TYPES),
            }
            for _ in range(choice([0, 1, 2]))
        ]
        return (
            f"m{index}",
            choice(payloads),
            choice([attributes, attributes, None]),
            random_timestamp(),
        )

    payloads = [random_payload() for _ in range(250)]
    value_pools = (EVENT_TYPES, USER_IDS, COUNTRIES, EMAILS, ITEMS, AMOUNTS)
    events = [(*map(choice, value_pools), random_event_time()) for _ in range(400)] + [
        (None,) * 7
    ] * 5
    sales = [(user, item, amount, ts) for _, user, _, _, item, amount, ts in events]
    partitions = [("web", 0), ("web", 0), ("web", 1), ("Web/ñ=1", 0), ("", 3)]
    values = [*(text.encode() for text in payloads), *[None, b'{"event":"\xff"}'] * 5]
    keys = [b"7", b"7", b"1", b"", b"\xff", None]
    consumer_groups = ["analytics-group", "analytics-group-replay", "Analytics group/ñ"]
    messages = [random_message(index) for index in range(90)]
    dead_letters = [
        (*message, choice([3, 3, 5]), random_timestamp(), choice(ERRORS))
        for message in messages[40:]
    ]
    contents = {path: choice([b"", b"x", b"\xff\x00"]) for path in PATHS}
    ids = rng.sample(range(-500, 10**12, 7), 600)
    return {
        "event_log": [(seq, *choice(events), random_timestamp()) for seq in ids],
        "event_lines": [
            (line_id, choice("aaAbcd"), random_timestamp(), choice(payloads))
            for line_id in ids
        ],
        "signups": [
            (user, choice(COUNTRIES), choice(EMAILS), random_event_time())
            for user in range(1, 7)
        ]
        + [(7, "AR", None, at("2025-04-27", seconds=86_399)), (0, "NA", "", None)],
        "purchases": [(purchase_id, *choice(sales)) for purchase_id in ids[:400]],
        "country_sales_csv": [
            (5 + 3 * index, line) for index, line in enumerate(SALES_LINES)
        ][::-1],
        "staged_files": [
            (path, random_timestamp(), contents[path]) for path in PATHS[1:]
        ],
        "lake_objects": [
            (
                path,
                choice([len(content), 2**20]),
                hashlib.md5(content).hexdigest(),
                random_timestamp(),
            )
            for path, content in contents.items()
            if path != "processed/s.json"
        ],
        "topic_records": [
            (
                *choice(partitions),
                offset,
                choice(keys),
                choice(values),
                random_timestamp(),
            )
            for offset in rng.sample(range(10, 900), 400)
        ]
        + [
            ("old", 0, 4, None, None, at()),
            ("new", 0, 4, None, None, at("2025-04-27")),
        ],
        "group_commits": [
            (
                commit_id,
                choice(consumer_groups),
                *choice([*partitions[:4], ("gone", 0)]),
                choice([0, 300, 600]),
                at(),
            )
            for commit_id in ids[:200]
        ],
        "queue_messages": [choice(messages[:70]) for _ in range(150)],
        "queue_receives": [
            (
                receive_id,
                choice(messages)[0],
                choice("uvw"),
                random_timestamp(),
                choice([None, None, random_timestamp()]),
                choice(ERRORS),
            )
            for receive_id in ids[:250]
        ],
        "dead_letters": [choice(dead_letters) for _ in range(120)],
    }
