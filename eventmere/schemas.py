"""Schemas for all input datasets."""

EVENT_TYPES = ("signup", "login", "purchase", "logout")
EVENT_FIELDS = ("event", "user_id", "country", "email", "item_id", "amount", "ts")

PARTITION_KEY = ("topic", "partition_no")
RECORD_KEY = (*PARTITION_KEY, "record_offset")
MESSAGE_FIELDS = ("message_id", "body", "attributes", "sent_at")

MONEY = "decimal(18,2)"

EVENT_SCHEMA = (
    "event string, user_id bigint, country string, email string, item_id string, "
    f"amount {MONEY}, ts timestamp"
)

_MESSAGE_SCHEMA = (
    "message_id string, body string, "
    "attributes array<struct<name: string, data_type: string, string_value: string>>, "
    "sent_at timestamp"
)

DATASETS = {
    "event_log": f"seq bigint, {EVENT_SCHEMA}, received_at timestamp",
    "event_lines": "line_id bigint, file_name string, landed_at timestamp, line_text string",
    "signups": "user_id bigint, country string, email string, ts timestamp",
    "purchases": (
        f"purchase_id bigint, user_id bigint, item_id string, amount {MONEY}, ts timestamp"
    ),
    "country_sales_csv": "line_no bigint, line_text string",
    "staged_files": "file_path string, modified_at timestamp, file_bytes binary",
    "lake_objects": "object_key string, size_bytes bigint, etag string, modified_at timestamp",
    "topic_records": (
        "topic string, partition_no int, record_offset bigint, record_key binary, "
        "record_value binary, appended_at timestamp"
    ),
    "group_commits": (
        "commit_id bigint, group_id string, topic string, partition_no int, "
        "next_offset bigint, committed_at timestamp"
    ),
    "queue_messages": _MESSAGE_SCHEMA,
    "queue_receives": (
        "receipt_id bigint, message_id string, worker string, received_at timestamp, "
        "deleted_at timestamp, error_text string"
    ),
    "dead_letters": f"{_MESSAGE_SCHEMA}, receive_count int, dead_at timestamp, error_text string",
}
