"""Column expressions for classifying and ordering hits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, struct

PAGE_VIEW = "page_view"
FORM_START = "form_start"


def has_event_name(*names: str | None) -> Column:
    """Check whether the event name is in `names`. None represents an untracked goal and never matches."""
    return col("event_name").isin([name for name in names if name])


def is_page_view() -> Column:
    """Check whether the hit is a page view."""
    return col("event_name") == PAGE_VIEW


def has_event_date() -> Column:
    """Check whether the row has a non-null event date."""
    return col("event_date").isNotNull()


def arrived_late() -> Column:
    """Check whether the hit was received after its event date."""
    return col("received_ts").cast("date") > col("event_date")


def hit_sort_key(*extra_columns: Column | str) -> Column:
    """Build a struct that orders hits by timestamp, then id. Its min or max includes that hit's `extra_columns`."""
    return struct("event_ts", "event_id", *extra_columns)
