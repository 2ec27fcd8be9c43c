"""Approximate queries backed by bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagetide.jobs.reach import ReachStore
from pagetide.operators import sketches
from pagetide.sources import scratch
from pagetide.sources.dataset import Dataset


def approx_page_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each page's weekly, monthly and overall distinct users from stored daily sketches."""
    data = Dataset(spark, data_dir)
    store = ReachStore(spark, scratch.new_path(spark, "reach"))
    store.summarise(data.hits, data.site)
    return store.page_reach()


def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of time on page by week, channel and device."""
    return sketches.engagement_quantiles(Dataset(spark, data_dir).hits)


def approx_top_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the referrer URLs with a significant share of all views (heavy hitters)."""
    return sketches.top_referrers(Dataset(spark, data_dir).hits)


def approx_channel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the user overlap between each pair of corrected channels."""
    data = Dataset(spark, data_dir)
    return sketches.channel_overlap(data.hits, data.site)
