"""Partition keys, attributes and display formats for events sent to topics and queues.

The functions read the decoded columns ``event``, ``user_id``, ``country`` and ``ts`` (as a string).
"""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventmere.functions.values import is_non_empty

# Placeholders for missing fields, and templates for receipts and console output.
MISSING_EVENT_PLACEHOLDER = "?"
MISSING_USER_PLACEHOLDER = "-"
UNKNOWN_EVENT_TYPE = "unknown"
EVENT_WIDTH = 8
TYPE_ATTRIBUTE = "event_type"
PUBLISH_RECEIPT = "Publicado: {event} | user_id={user} (offset={offset})"
SEND_RECEIPT = "Enviado [{event}] user_id={user}{country}"
MESSAGE_LINE = "{event} | user_id={user}{country}{ts}"
RECORD_LINE = "[offset={offset}] {message}"


def format_event_type() -> Column:
    """Return the raw event type, or a placeholder if it is null."""
    return F.coalesce("event", F.lit(MISSING_EVENT_PLACEHOLDER))


def format_user_id() -> Column:
    """Return the user id as a string, or a placeholder if it is null."""
    return F.coalesce(F.col("user_id").cast("string"), F.lit(MISSING_USER_PLACEHOLDER))


def record_key() -> Column:
    """Return the key that routes a user's records to one partition, or null without a user id."""
    return F.col("user_id").cast("string").cast("binary")


def event_type() -> Column:
    """Return the event type for queue messages, defaulting to ``UNKNOWN_EVENT_TYPE``."""
    return F.coalesce("event", F.lit(UNKNOWN_EVENT_TYPE))


def build_message_attributes() -> Column:
    """Build the message attributes that let a queue route the event without reading its body."""
    return F.array(
        F.struct(
            F.lit(TYPE_ATTRIBUTE).alias("name"),
            F.lit("String").alias("data_type"),
            event_type().alias("string_value"),
        )
    )


def get_declared_event_type(attributes: Column) -> Column:
    """Return the value of a message's first event type attribute, or ``UNKNOWN_EVENT_TYPE``."""
    position = F.array_position(attributes["name"], TYPE_ATTRIBUTE).cast("int")
    return F.coalesce(
        F.get(attributes["string_value"], position - 1), F.lit(UNKNOWN_EVENT_TYPE)
    )


def format_publish_receipt(offset: Column) -> Column:
    """Format the receipt for a record published to a topic."""
    return _format_template(
        PUBLISH_RECEIPT, event=_pad_event_type(), user=format_user_id(), offset=offset
    )


def format_send_receipt() -> Column:
    """Format the receipt for a message sent to a queue. An empty-string country is still shown."""
    country = F.concat(F.lit(" country="), "country")
    return _format_template(
        SEND_RECEIPT, event=_pad_event_type(), user=format_user_id(), country=country
    )


def format_message_line() -> Column:
    """Format an event as a human-readable line, omitting a null or empty country or timestamp."""
    optional_fields = {
        name: F.when(is_non_empty(name), F.concat(F.lit(f", {name}="), name))
        for name in ("country", "ts")
    }
    return _format_template(
        MESSAGE_LINE, event=_pad_event_type(), user=format_user_id(), **optional_fields
    )


def format_record_line(offset: Column) -> Column:
    """Format a topic record with ``format_message_line``, prefixed with its offset."""
    return _format_template(RECORD_LINE, offset=offset, message=format_message_line())


def _pad_event_type() -> Column:
    event = format_event_type()
    return F.rpad(event, F.greatest(F.length(event), F.lit(EVENT_WIDTH)), " ")


def _format_template(template: str, **values: Column) -> Column:
    """Build the column equivalent of ``template.format(**values)``, rendering nulls as empty."""
    parts = []
    for literal, field_name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if field_name:
            parts.append(values[field_name].cast("string"))
    return F.concat_ws("", *parts)
