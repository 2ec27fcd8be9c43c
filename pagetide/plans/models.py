"""Queries for prediction, segmentation, recommendation and topic models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pagetide.models import forecast, page_text, propensity, recommendations, segments
from pagetide.sources.dataset import Dataset

HELD_OUT_PAGES_FROM = date(2024, 3, 8)
HELD_OUT_HITS_FROM = date(2024, 2, 26)


def page_type_model(
    spark: SparkSession, data_dir: str, test_from: date = HELD_OUT_PAGES_FROM
) -> DataFrame:
    """Predict the probability that each stored page is a report from its body text."""
    data = Dataset(spark, data_dir)
    return page_text.page_type_model(data.snapshots, data.site, test_from)


def content_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from page text and report traffic per topic."""
    data = Dataset(spark, data_dir)
    return page_text.content_topics(data.snapshots, data.hits, data.site)


def conversion_propensity(
    spark: SparkSession, data_dir: str, score_from: date = HELD_OUT_HITS_FROM
) -> DataFrame:
    """Predict each recent session's conversion probability from its first hit."""
    data = Dataset(spark, data_dir)
    return propensity.conversion_propensity(data.hits, data.site, score_from)


def page_recommendations(
    spark: SparkSession, data_dir: str, train_until: date = HELD_OUT_HITS_FROM
) -> DataFrame:
    """Recommend five unread pages for each known user."""
    data = Dataset(spark, data_dir)
    return recommendations.page_recommendations(data.hits, data.site, train_until)


def audience_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by reading volume, visit frequency, engagement and conversions."""
    data = Dataset(spark, data_dir)
    return segments.audience_segments(data.hits, data.site)


def channel_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily sessions per channel for the last two weeks of warehouse data."""
    return forecast.channel_forecast(Dataset(spark, data_dir).table("traffic_all"))
