"""UTC date and time arithmetic on epoch microseconds, independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_ISO_TIME = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?"
    r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)\z"
)


def instant(ts: str | datetime) -> Column:
    """Create a timestamp literal. Values without a time zone are interpreted as UTC."""
    if isinstance(ts, str):
        ts = datetime.fromisoformat(ts)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return F.timestamp_micros(F.lit((ts - _EPOCH) // timedelta(microseconds=1)))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with ``Z`` or a UTC offset; return null for any other input."""
    length = F.length(text)
    local_ts = F.concat(F.left(text, length - 6), F.lit("Z")).try_cast("timestamp")
    sign = F.when(text.substr(-6, 1) == "-", -1).otherwise(1)
    hours, minutes = (text.substr(start, 2).try_cast("bigint") for start in (-5, -2))
    parsed = F.when(text.endswith("Z"), text.try_cast("timestamp")).otherwise(
        add_micros(local_ts, -sign * (hours * HOUR + minutes * MINUTE))
    )
    return F.when(text.rlike(_ISO_TIME), parsed)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Floor-divide integers exactly, even for values beyond double precision."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def periods_since_epoch(ts: Column | str, period_micros: int) -> Column:
    """Count the whole periods of ``period_micros`` microseconds between the epoch and ``ts``."""
    return floor_div(F.unix_micros(ts), period_micros)


def truncate_to_hour(ts: Column | str) -> Column:
    """Truncate ``ts`` to the start of its UTC hour."""
    return F.timestamp_micros(periods_since_epoch(ts, HOUR) * HOUR)


def to_utc_date(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return F.date_from_unix_date(periods_since_epoch(ts, DAY).cast("int"))


def truncate_to_week(ts: Column | str) -> Column:
    """Return the Monday of the UTC week containing ``ts``."""
    return F.trunc(to_utc_date(ts), "week")


def add_micros(ts: Column | str, micros: Column | int) -> Column:
    """Add a fixed number of microseconds to ``ts``, unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(ts) + micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return micros_between(start, end) / SECOND
