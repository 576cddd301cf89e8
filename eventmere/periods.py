"""The eight-week reporting period for the built-in queries. Jobs take their period as arguments."""

from datetime import datetime, timezone

START = datetime(2025, 3, 3, tzinfo=timezone.utc)
LAST_MONTH = datetime(2025, 3, 28, tzinfo=timezone.utc)
LAST_TWO_WEEKS = datetime(2025, 4, 14, tzinfo=timezone.utc)
LAST_WEEK = datetime(2025, 4, 21, tzinfo=timezone.utc)
END = datetime(2025, 4, 28, tzinfo=timezone.utc)
