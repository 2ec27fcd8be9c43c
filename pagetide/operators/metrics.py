"""Defines the metrics that `reports.report` can compute from hits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, try_divide, when

from pagetide.functions.events import has_event_name, is_page_view
from pagetide.settings import Site


@dataclass(frozen=True)
class Metric:
    """A named aggregate over hits: the sum of `value` or, if `is_distinct`, the count of its distinct non-null values."""

    name: str
    value: Column
    is_distinct: bool = False

    def aggregate(self) -> Column:
        """Return the metric's aggregate expression. Assumes the hits are deduplicated."""
        return (count_distinct if self.is_distinct else F.sum)(self.value).alias(
            self.name
        )


def count(name: str, condition: Column | None = None) -> Metric:
    """Count the hits that match `condition`, or all hits if it is omitted."""
    return Metric(
        name, lit(1) if condition is None else when(condition, 1).otherwise(0)
    )


def distinct(name: str, value: Column) -> Metric:
    """Count distinct non-null values exactly."""
    return Metric(name, value, is_distinct=True)


def page_views() -> Metric:
    """Count page views."""
    return count("page_views", is_page_view())


def engaged_views(site: Site) -> Metric:
    """Count page views that meet the site's engagement time threshold."""
    return count(
        "engaged_views",
        is_page_view() & (col("engagement_seconds") >= site.engaged_seconds),
    )


def engagement_seconds() -> Metric:
    """Sum engagement time. Nulls count as 0 and negative values are included as is."""
    return Metric("engagement_seconds", coalesce(col("engagement_seconds"), lit(0)))


def conversions(site: Site) -> Metric:
    """Count the hits that match any of the site's goals."""
    return count("conversions", has_event_name(*site.goals))


def downloads(site: Site) -> Metric:
    """Count downloads."""
    return count("downloads", has_event_name(site.download_goal))


def form_submissions(site: Site) -> Metric:
    """Count form submissions."""
    return count("form_submissions", has_event_name(site.form_goal))


def total_users() -> Metric:
    """Count distinct users."""
    return distinct("total_users", col("user_id"))


def sessions() -> Metric:
    """Count distinct sessions."""
    return distinct("sessions", col("session_id"))


def engagement_duration() -> Column:
    """Return a report row's engagement seconds per user, or null if it has no users."""
    return try_divide("engagement_seconds", "total_users").alias("engagement_duration")
