"""Queries for audience metrics, session behavior and conversion attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagetide.operators import audience, crawlers, journeys, sessions
from pagetide.sources.dataset import Dataset


def monthly_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views per calendar month."""
    return audience.monthly_views(Dataset(spark, data_dir).hits)


def sitewide_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute key sitewide metrics by day, week and month."""
    data = Dataset(spark, data_dir)
    return audience.sitewide_metrics(data.hits, data.site)


def new_returning_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and returning users by page and day."""
    data = Dataset(spark, data_dir)
    return audience.new_returning_users(data.hits, data.site)


def city_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate views, users and engagement by country, region, city and source."""
    return audience.city_traffic(Dataset(spark, data_dir).hits)


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly audience metrics to region, country and global level."""
    return audience.geography_rollup(Dataset(spark, data_dir).hits)


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for weekly cohorts of new users, by acquisition channel."""
    data = Dataset(spark, data_dir)
    return audience.retention_cohorts(data.hits, data.site)


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact daily, 7-day and 28-day active users by country."""
    return audience.rolling_active_users(Dataset(spark, data_dir).hits)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per session, with its user, timestamps, channel, landing and exit pages, and totals."""
    data = Dataset(spark, data_dir)
    return sessions.session_summary(data.hits, data.site)


def landing_page_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bounce rate, session depth and conversion by landing page and corrected channel."""
    data = Dataset(spark, data_dir)
    return sessions.landing_page_performance(data.hits, data.site)


def signup_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions at each funnel step (page view, email form start, submission) by channel and device."""
    data = Dataset(spark, data_dir)
    return sessions.signup_funnel(data.hits, data.site)


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute next-page transitions and exits for each page."""
    data = Dataset(spark, data_dir)
    return sessions.page_transitions(data.hits, data.site)


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute conversions to channels using first-touch, last-touch and linear models."""
    data = Dataset(spark, data_dir)
    return journeys.multi_touch_attribution(data.hits, data.site)


def markov_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's removal effect on conversion using a Markov chain."""
    data = Dataset(spark, data_dir)
    return journeys.markov_channel_attribution(data.hits, data.site)


def automated_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect crawler-like users and sessions, and measure how much they inflate each page's metrics."""
    data = Dataset(spark, data_dir)
    return crawlers.CrawlerAudit(data.hits, data.site).findings()
