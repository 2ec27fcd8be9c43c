"""Queries for page, program and keyword performance, and for relationships between pages."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pagetide.functions.times import DateRange
from pagetide.jobs.reach import ExactReachStore
from pagetide.jobs.title_history import TitleHistory
from pagetide.operators import co_reading, content, renames, site_graph
from pagetide.sources import scratch
from pagetide.sources.dataset import Dataset

HISTORY_MERGED_FROM = date(2024, 2, 19)
REACH_RANGES = (
    DateRange(date(2024, 1, 1), date(2024, 3, 31)),
    DateRange(date(2024, 2, 7), date(2024, 2, 22)),
    DateRange(date(2024, 2, 15), date(2024, 3, 5)),
    DateRange(date(2024, 2, 29), date(2024, 2, 29)),
)


def engaged_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and rate of engaged views by page and day."""
    data = Dataset(spark, data_dir)
    return content.engaged_views(data.hits, data.site)


def goal_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conversions for each configured goal by page, day and corrected channel."""
    data = Dataset(spark, data_dir)
    return content.goal_conversions(data.hits, data.site)


def time_on_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, exact median and 90th percentile of time per view for each page."""
    data = Dataset(spark, data_dir)
    return content.time_on_page(data.hits, data.site)


def page_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each page's daily views with its previous week and flag spikes."""
    data = Dataset(spark, data_dir)
    return content.page_trends(data.hits, data.site)


def content_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how quickly each page accumulates views."""
    data = Dataset(spark, data_dir)
    return content.content_lifetime(data.hits, data.site)


def media_coverage_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lift in each page's views around its peak day of media coverage."""
    data = Dataset(spark, data_dir)
    return content.media_coverage_lift(data.hits, data.outlets, data.site)


def weekly_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pages by views per week and channel, with their previous week's rank."""
    data = Dataset(spark, data_dir)
    return content.weekly_top_pages(data.hits, data.site)


def program_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly audience metrics and downloads by program and content type."""
    data = Dataset(spark, data_dir)
    return content.program_performance(data.hits, data.snapshots, data.site)


def keyword_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages, views, users and conversions by keyword."""
    data = Dataset(spark, data_dir)
    return content.keyword_performance(data.hits, data.snapshots, data.site)


def related_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's top five related pages by session co-occurrence."""
    data = Dataset(spark, data_dir)
    return co_reading.related_pages(data.hits, data.site)


def page_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group titles that belong to the same renamed or moved page."""
    data = Dataset(spark, data_dir)
    return site_graph.page_identity_groups(data.hits, data.site)


def page_title_history(
    spark: SparkSession, data_dir: str, merge_from: date = HISTORY_MERGED_FROM
) -> DataFrame:
    """Load each URL's title history before `merge_from`, merge the remaining days, and return the dated versions."""
    data = Dataset(spark, data_dir)
    history = TitleHistory(spark, scratch.new_path(spark, "titles"), data.site)
    history.merge(data.hits.filter(col("event_date") < merge_from))
    history.merge(data.hits.filter(col("event_date") >= merge_from))
    return history.read()


def traffic_across_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each URL's daily traffic with its title as of that day and a page id that is stable across renames."""
    data = Dataset(spark, data_dir)
    history = TitleHistory(spark, scratch.new_path(spark, "titles"), data.site)
    history.merge(data.hits)
    return renames.traffic_across_renames(data.hits, history.read(), data.pages)


def exact_campaign_reach(
    spark: SparkSession, data_dir: str, ranges: Sequence[DateRange] = REACH_RANGES
) -> DataFrame:
    """Count exact distinct users per date range, for each campaign and for all pages, from stored daily bitmaps."""
    data = Dataset(spark, data_dir)
    store = ExactReachStore(spark, scratch.new_path(spark, "user_sets"))
    store.add(data.hits)
    return store.reach(data.table("campaign_pages"), ranges)


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each stored URL's redirect chain, including loops and broken redirects."""
    return site_graph.resolve_redirects(Dataset(spark, data_dir).snapshots)


def internal_link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each stored page's importance in the site's internal link graph."""
    return site_graph.internal_link_rank(Dataset(spark, data_dir).snapshots)
